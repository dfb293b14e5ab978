-- Monthly mean dollar prices, up to midnight at the start of the last day.
WITH latest AS (
    SELECT symbol, make_timestamp(epoch_us(ts)) AS clock,
           arg_max(usd_price, (fetched_at, payload_id, element_no)) AS usd_price
    FROM {{landed_ticks}}
    WHERE symbol IS NOT NULL
    GROUP BY ALL
)
SELECT symbol, date_trunc('month', clock)::DATE AS month_start,
       try_cast(avg(usd_price) AS DECIMAL(20, 8)) AS price, count(*) AS ticks
FROM latest
WHERE clock <= last_day(clock)::TIMESTAMP
GROUP BY ALL
HAVING price <> 0
