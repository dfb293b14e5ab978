-- Rate and value per month and currency where no sync has run.
SELECT month_start, currency, any_value(month_rate)::DOUBLE AS jpy_rate, count(*) AS entries,
       0::BIGINT AS revalued, sum(yen)::DOUBLE AS total_jpy
FROM {{rated_entries}}
GROUP BY ALL
