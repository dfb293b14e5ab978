-- Every price tick, with the time it was fetched.
WITH elements AS (
    SELECT payload_id, fetched_at, try_cast(element.key AS INT) + 1 AS element_no, symbol AS coin_id,
           [if(json_type(n) IN ('BIGINT', 'UBIGINT', 'DOUBLE'), try_cast(n::VARCHAR AS DOUBLE), NULL)
            FOR n IN [json_extract(element.value, '$[0]'), json_extract(element.value, '$[1]')]] AS pair
    FROM {{checked_payloads}} AS payloads, json_each(document -> 'prices') AS element
    WHERE kind = 'chart' AND json_type(document -> 'prices') = 'ARRAY'
)
SELECT payload_id, fetched_at, element_no, coin_id, MAP {'bitcoin': 'BTC', 'ethereum': 'ETH'}[coin_id] AS symbol,
       make_timestamptz(pair[1]::BIGINT * 1000) AS ts, pair[2] AS usd_price
FROM elements
WHERE pair[1] = floor(pair[1]) AND pair[1] >= 0 AND pair[1] < 253402300800000 AND isfinite(pair[2])
