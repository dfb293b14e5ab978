-- Monthly income and spending per category path.
SELECT month_start,
       CASE WHEN category_name IS NULL THEN '' WHEN category2_name <> '' THEN category_name || '｜' || category2_name
            ELSE category_name END AS category_path,
       count(*) AS entries,
       sum(if(sign = 1, yen, 0))::DECIMAL(30, 4) AS in_jpy, sum(if(sign = -1, yen, 0))::DECIMAL(30, 4) AS out_jpy,
       out_jpy::DOUBLE / nullif(sum(out_jpy) OVER (PARTITION BY month_start), 0) AS out_share
FROM {{marked_entries}}
WHERE NOT is_transfer
GROUP BY month_start, category_path
