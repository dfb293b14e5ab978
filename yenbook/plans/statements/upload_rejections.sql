-- The rejected uploads, each with its first line that is badly quoted or not as wide as the header.
WITH lines AS (
    SELECT *, len(cells) = arg_min(len(cells), row_num) OVER (PARTITION BY upload_id) AS has_header_width
    FROM {{upload_lines}}
)
SELECT upload_id, source_file, if(bool_and(well_quoted), 'cell_count', 'broken_quoting') AS reject_reason,
       min(row_num) AS faulty_row_num
FROM lines JOIN statement_files USING (upload_id)
WHERE NOT (well_quoted AND has_header_width)
GROUP BY upload_id, source_file
