-- The cleaned records of the sound uploads.
WITH lines AS (SELECT * FROM {{upload_lines}} WHERE upload_id NOT IN {{rejected_upload_ids}}),
records AS (
    SELECT upload_id, row_num, map(list(field), list(text)) AS texts, map(list(field), list(number)) AS numbers
    FROM {{picked_cells}}
    GROUP BY upload_id, row_num
)
SELECT upload_id, source_file, row_num,
       texts['trade_date'] AS trade_date,
       texts['account_name'] AS account_name,
       upper(coalesce(texts['flow_type'], 'IN')) AS flow_type,
       texts['category_name'] AS category_name,
       texts['category2'] AS category2,
       try_cast(numbers['amount'] AS DECIMAL(20, 8)) AS amount,
       upper(texts['currency']) AS currency,
       try_cast(numbers['rate'] AS DECIMAL(20, 8)) AS rate,
       try_cast(numbers['jpy_amount'] AS DECIMAL(24, 8)) AS jpy_amount,
       texts['content'] AS content,
       texts['memo'] AS memo,
       texts['segment'] AS segment
FROM lines JOIN statement_files USING (upload_id) LEFT JOIN records USING (upload_id, row_num)
WHERE row_num > 0
