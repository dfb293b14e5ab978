-- The figures that give no number, or are more than a plain figure once remark, currency and sign are peeled off.
WITH peeled AS (
    SELECT *, translate(text, '０１２３４５６７８９．，－＋（）', '0123456789.,-+()') AS narrow,
           '([A-Z]{0,2}\p{Sc}|[A-Z]{3,4}|[Yy]en|円|元|ドル|ユーロ|ウォン|\\)?\p{Zs}*' AS money,
           regexp_replace(narrow, '^[-+]?\p{Zs}*' || money || '[-+]?\p{Zs}*', '') AS headless,
           regexp_replace(headless, '\p{Zs}*' || money || '(\([^\p{N}()百千万億兆]*\))?$', '') AS figure
    FROM {{picked_cells}}
    WHERE field IN ('amount', 'rate', 'jpy_amount')
)
SELECT upload_id, source_file, row_num, field, text AS cell,
       if(field = 'jpy_amount', try_cast(number AS DECIMAL(24, 8)), try_cast(number AS DECIMAL(20, 8))) AS value,
       CASE
           WHEN value IS NULL THEN 'unreadable'
           WHEN value = 0 OR regexp_full_match(figure, '(\d+|[1-9]\d?\d?([,''\p{Zs}]\d\d\d)+)(\.\d+)?') THEN NULL
           WHEN value > 0 AND regexp_matches(narrow, '[▲△▼▽]|^\PN*([−ー\p{Pd}]|\([^)]*\pN[^)]*\))') THEN 'sign_lost'
           WHEN regexp_matches(narrow, '\d[\p{Zs}(]*([十百千万億兆]|[eE]\+?\d|([kKmMbB]|bn)([^A-Za-z]|$))') THEN 'scale_lost'
           ELSE 'unusual_form'
       END AS finding
FROM peeled JOIN statement_files USING (upload_id)
WHERE finding IS NOT NULL
