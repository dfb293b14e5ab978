-- Monthly totals by the category that the id names, or else by the entry's own text.
SELECT month_start, coalesce(named.category_name, category2_name, '') AS category, count(*) AS entries,
       sum(if(sign = 1, yen, 0))::DECIMAL(30, 4) AS in_jpy, sum(if(sign = -1, yen, 0))::DECIMAL(30, 4) AS out_jpy,
       sum(if(flow_type = 'CF', yen, 0))::DECIMAL(30, 4) AS cf_jpy, sum(yen)::DECIMAL(30, 4) AS total_jpy
FROM {{marked_entries}} AS entries LEFT JOIN entry_categories AS named ON named.id = category_id
WHERE category <> '資金移動'
GROUP BY ALL
