-- The first three staged rows of each file.
SELECT source_file, row_number() OVER (PARTITION BY source_file ORDER BY row_num, id)::INT AS list_position,
       id, trade_date, account_name, category_name, category2, amount, currency, segment, source_hash
FROM {{hashed_staged_rows}}
QUALIFY list_position <= 3
