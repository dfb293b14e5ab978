-- Every fiat quote, with the request it answered.
WITH payloads AS {{checked_payloads}},
days AS (
    SELECT payload_id, day.key AS day, day.value AS members
    FROM payloads, json_each(document -> 'rates') AS day
    WHERE kind = 'timeseries' AND regexp_full_match(day.key, '\d{4}-\d\d-\d\d') AND day.key >= '0001'
    UNION ALL
    SELECT payload_id, request_date::VARCHAR, document -> 'rates' FROM payloads WHERE kind = 'snapshot'
),
found AS (
    SELECT payload_id, day, member.key AS currency, member.value
    FROM days, json_each(members) AS member
    WHERE json_type(members) = 'OBJECT'
    UNION ALL
    SELECT payload_id, request_date::VARCHAR, symbol, document -> 'result'
    FROM payloads
    WHERE kind = 'convert' AND symbol IS NOT NULL
)
SELECT payload_id, fetched_at, kind, base, symbol, try_cast(day AS DATE) AS quote_date, currency,
       try_cast(value::VARCHAR AS DOUBLE) AS quote
FROM found JOIN payloads USING (payload_id)
WHERE quote_date IS NOT NULL AND json_type(value) IN ('BIGINT', 'UBIGINT', 'DOUBLE') AND isfinite(quote)
