-- One receipt per typed entry. Any ascending new ids above the old ones would do; these leave no gaps.
WITH requests AS (
    SELECT request_id, received_at, coalesce(valid.reject_reason, valued.reject_reason) AS reject_reason,
           source_hash, rate, jpy_amount
    FROM (SELECT DISTINCT request_id, received_at FROM entry_requests)
    JOIN {{entry_validation}} AS valid USING (request_id)
    LEFT JOIN {{entry_valuation}} AS valued USING (request_id)
),
created AS (
    SELECT source_hash, request_id AS creator,
           (SELECT coalesce(max(id), 0) FROM ledger) + row_number() OVER (ORDER BY received_at, request_id) AS new_id
    FROM (
        SELECT * FROM requests ANTI JOIN ledger USING (source_hash)
        WHERE reject_reason IS NULL
        QUALIFY row_number() OVER (PARTITION BY source_hash ORDER BY received_at, request_id) = 1
    )
)
SELECT request_id,
       CASE WHEN reject_reason IS NOT NULL THEN 'rejected' WHEN creator = request_id THEN 'created'
            ELSE 'existing' END AS status,
       reject_reason, coalesce(ledger.id, new_id) AS entry_id, source_hash, requests.rate, requests.jpy_amount
FROM requests LEFT JOIN ledger USING (source_hash) LEFT JOIN created USING (source_hash)
