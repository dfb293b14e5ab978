-- The uploads' records as staged rows, later uploads having higher ids.
SELECT row_number() OVER (ORDER BY uploaded_at, upload_id, row_num) AS id, records.*
FROM {{statement_import}} AS records JOIN statement_files USING (upload_id)
