-- How often each header occurs in the sound uploads, and the field it supplies.
WITH sound AS (
    SELECT upload_id, list_distinct(arg_min(cells, row_num)) AS headers, max(row_num) AS records
    FROM {{upload_lines}}
    WHERE upload_id NOT IN {{rejected_upload_ids}}
    GROUP BY upload_id
),
used AS (SELECT unnest(headers) AS header, records, uploaded_at FROM sound JOIN statement_files USING (upload_id))
SELECT header, field, count(*) AS uploads, sum(records)::BIGINT AS records,
       min(uploaded_at) AS first_seen, max(uploaded_at) AS last_seen
FROM used LEFT JOIN {{header_aliases}} USING (header)
GROUP BY header, field
