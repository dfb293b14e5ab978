-- One row per hash among the bookable staged rows.
SELECT source_hash, max(staged.id) AS staged_id, arg_max_null(category2, staged.id) AS category2,
       count(*) AS copies, any_value(ledger.id) AS ledger_id
FROM {{hashed_staged_rows}} AS staged LEFT JOIN ledger USING (source_hash)
WHERE dated
GROUP BY source_hash
