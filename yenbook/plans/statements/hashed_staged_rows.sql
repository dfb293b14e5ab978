-- Every staged row with its content hash, and whether its date can be booked.
WITH printed AS (
    SELECT *, [regexp_replace(n::VARCHAR, '\.?0+$', '') FOR n IN [amount, rate, jpy_amount]] AS figures
    FROM staged_rows
)
SELECT * EXCLUDE (figures),
       md5(array_to_string([coalesce(text, '') FOR text IN [
           source_file, row_num::VARCHAR, trade_date, account_name, flow_type, category_name,
           figures[1], currency, figures[2], figures[3], content, memo, segment
       ]], ':')) AS source_hash,
       id IN (SELECT id FROM {{statement_normalize}} WHERE reject_reason IS NULL) AS dated
FROM printed
