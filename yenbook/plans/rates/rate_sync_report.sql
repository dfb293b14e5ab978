-- Per month, which codes a sync of all months writes and how many entries it revalues.
WITH universe AS MATERIALIZED {{currency_universe}},
written AS (
    SELECT month_start, code FROM {{triangulated_rates}} AS rates JOIN universe ON code = currency AND kind = 'fiat'
    UNION
    SELECT month_start, code FROM {{mean_coin_prices}} AS prices JOIN universe ON code = symbol AND kind = 'crypto'
    UNION
    SELECT month_start, unnest(['USDT', 'USDC']) FROM {{synced_fx_rates}} WHERE currency = 'USD'
),
months AS (
    SELECT month_start, coalesce(codes, []) AS refreshed, coalesce(entries, 0)::BIGINT AS revalued,
           (SELECT coalesce(list(DISTINCT code ORDER BY code), []) FROM universe) AS needed
    FROM (SELECT month_start, list(code ORDER BY code) AS codes FROM written GROUP BY ALL)
    FULL JOIN (SELECT month_start, sum(revalued) AS entries FROM {{rate_sync}} GROUP BY ALL) USING (month_start)
)
SELECT month_start, refreshed, [code FOR code IN needed IF NOT list_contains(refreshed, code)] AS not_refreshed,
       revalued
FROM months
