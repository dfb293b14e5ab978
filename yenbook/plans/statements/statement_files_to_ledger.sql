-- What becomes of each upload's records when they are loaded straight into the ledger.
WITH staged_rows AS MATERIALIZED {{uploads_as_staged_rows}},
fates AS (
    SELECT upload_id, staged_rows.id, valued.jpy_amount,
           CASE WHEN valued.id IS NULL THEN 'bad_date' WHEN staged_id IS NULL THEN 'superseded'
                WHEN ledger_id IS NULL THEN 'inserted' ELSE 'updated' END AS fate
    FROM staged_rows
    LEFT JOIN {{statement_valuation}} AS valued ON valued.id = staged_rows.id
    LEFT JOIN {{statement_dedupe}} AS kept ON staged_id = staged_rows.id
)
SELECT upload_id, source_file,
       CASE WHEN upload_id IN {{rejected_upload_ids}} THEN 'rejected' WHEN count(id) = 0 THEN 'empty'
            ELSE 'loaded' END AS status,
       count(id) AS staged,
       count(*) FILTER (fate = 'bad_date') AS bad_date,
       count(*) FILTER (fate = 'superseded') AS superseded,
       count(*) FILTER (fate = 'updated') AS updated,
       count(*) FILTER (fate = 'inserted') AS inserted,
       coalesce(sum(jpy_amount) FILTER (fate IN ('updated', 'inserted')), 0)::DECIMAL(30, 4) AS written_jpy
FROM statement_files LEFT JOIN fates USING (upload_id)
GROUP BY upload_id, source_file
