-- Every currency that needs a rate, with its kind.
WITH mentions AS {{code_mentions}}
SELECT code, if(lower(type) IN ('crypto', 'pegged_usd'), lower(type), 'fiat') AS kind, true AS from_master
FROM mentions
WHERE place = 'master'
UNION
SELECT code, CASE WHEN code IN ('BTC', 'ETH') THEN 'crypto' WHEN code IN ('USDT', 'USDC') THEN 'pegged_usd'
            ELSE 'fiat' END, false
FROM mentions
WHERE place IN ('ledger', 'rates') AND code NOT IN (SELECT code FROM mentions WHERE place = 'master')
