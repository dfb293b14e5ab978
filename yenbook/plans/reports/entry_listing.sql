-- Each month's entries in date order, without transfers.
SELECT month_start, row_number() OVER (PARTITION BY month_start ORDER BY trade_date, id) AS list_position, id,
       trade_date AS date, account_name AS account, flow_type AS type,
       COLUMNS('^(category.*|amount|currency|rate|jpy_amount|content|memo|segment)$')
FROM {{marked_entries}}
WHERE NOT is_transfer
