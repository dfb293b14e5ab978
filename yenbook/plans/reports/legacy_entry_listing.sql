-- Each month's entries in date order, with the category that the id names, without transfers.
SELECT month_start, row_number() OVER (PARTITION BY month_start ORDER BY trade_date, entries.id) AS list_position,
       entries.id, trade_date AS date, account_name AS account, flow_type AS type, category_id,
       coalesce(named.category_name, '') AS category_name, amount, currency, rate, jpy_amount, memo, segment
FROM {{marked_entries}} AS entries LEFT JOIN entry_categories AS named ON named.id = category_id
WHERE named.category_name IS DISTINCT FROM '資金移動'
