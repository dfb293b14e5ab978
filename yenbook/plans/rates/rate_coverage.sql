-- Which currency-months have a rate, and the length of each gap.
WITH grid AS (
    SELECT currency, month_start, coalesce(jpy_rate > 0, false) AS has_rate, coalesce(entries, 0) AS entries
    FROM (SELECT * FROM (SELECT DISTINCT currency FROM ledger WHERE currency <> 'JPY'), {{ledger_months}})
    LEFT JOIN {{monthly_jpy_rates}} AS rates USING (currency, month_start)
    LEFT JOIN (SELECT currency, month_start, count(*) AS entries FROM {{marked_entries}} GROUP BY ALL)
        USING (currency, month_start)
),
runs AS (
    SELECT *, month_start - to_months(row_number() OVER (PARTITION BY currency, has_rate ORDER BY month_start)) AS run
    FROM grid
)
SELECT currency, month_start, has_rate, entries,
       if(has_rate, 0, count(*) OVER (PARTITION BY currency, has_rate, run))::INT AS gap_months
FROM runs
