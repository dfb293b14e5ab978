-- All pairs of staged files that share four fifths of their records.
WITH records AS (
    SELECT *, count(*) OVER (PARTITION BY source_file) AS size
    FROM (SELECT DISTINCT source_file, to_json([trade_date, account_name, amount::VARCHAR, currency, content]) AS record
        FROM staged_rows)
)
SELECT a.source_file AS file_a, b.source_file AS file_b, count(*) AS shared_records,
       count(*) / (a.size + b.size - count(*)) AS similarity
FROM records AS a JOIN records AS b ON a.record = b.record AND a.source_file < b.source_file
GROUP BY file_a, file_b, a.size, b.size
HAVING 5 * count(*) >= 4 * (a.size + b.size - count(*))
