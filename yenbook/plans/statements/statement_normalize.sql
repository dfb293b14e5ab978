-- Staged rows as ledger fields.
WITH parts AS (
    SELECT *,
           regexp_extract(replace(trade_date, '/', '-'), '^(\d{4})-(\d\d?)-(\d\d?)$', ['y', 'm', 'd']) AS part,
           CASE WHEN part['y'] > '0000' THEN try(make_date(part['y']::INT, part['m']::INT, part['d']::INT)) END AS day,
           upper(regexp_replace(coalesce(currency, ''), '[ \x{3000}]', '', 'g')) AS code
    FROM staged_rows
)
SELECT id,
       CASE WHEN coalesce(part['y'], '') = '' THEN 'date_shape' WHEN day IS NULL THEN 'date_value' END AS reject_reason,
       day AS trade_date,
       coalesce(account_name, '') AS account_name,
       upper(coalesce(flow_type, '')) AS flow_type,
       nullif(category_name, '') AS category_name,
       nullif(category2, '') AS category2_name,
       coalesce(amount, 0)::DECIMAL(20, 8) AS amount,
       coalesce(MAP {'': 'JPY', '円': 'JPY'}[code], {{currency_aliases}}[code], code) AS currency,
       coalesce(content, '') AS content,
       coalesce(memo, '') AS memo,
       {{segment_labels}}[segment] AS segment
FROM parts
