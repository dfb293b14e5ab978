-- Accounts ranked by net flow per month and view.
WITH viewed AS (
    SELECT *, unnest(['total', split_part(segment, '_', 1)]) AS view_name
    FROM (
        SELECT *, count(*) OVER (PARTITION BY month_start, account_name, segment) AS frequency,
               list_position(map_values({{segment_labels}}), segment) AS preference
        FROM {{marked_entries}}
        WHERE segment IS NOT NULL AND NOT is_transfer
    )
),
accounts AS (
    SELECT month_start, view_name, account_name, first(segment ORDER BY frequency DESC, preference) AS segment,
           sum(sign * yen)::DECIMAL(30, 4) AS total_jpy, count(*) AS cnt, max(trade_date) AS last_date,
           bool_and(sign <> 0 AND jpy_amount IS NULL) AS unvalued
    FROM viewed
    GROUP BY month_start, view_name, account_name
)
SELECT accounts.* EXCLUDE (unvalued), total_jpy::DOUBLE / coalesce(nullif(rate_month_avg, 0), 1) AS total_usd,
       row_number() OVER (
           PARTITION BY accounts.month_start, view_name ORDER BY unvalued DESC, total_jpy DESC, account_name
       ) AS list_position
FROM accounts LEFT JOIN fx_monthly AS fx ON fx.month_start = accounts.month_start AND currency = 'USD'
