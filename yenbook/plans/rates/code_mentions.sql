-- Every mention of a foreign currency, with its cleaned code.
WITH mentions AS (
    SELECT 'ledger' AS place, currency AS spelling FROM ledger
    UNION ALL SELECT 'rates', currency FROM fx_monthly
    UNION ALL SELECT 'rates', symbol FROM crypto_monthly
    UNION ALL BY NAME SELECT if(enabled IS FALSE, 'disabled', 'master') AS place, code AS spelling, type
    FROM currency_master
),
cleaned AS (SELECT *, upper(trim(spelling, {{white_space}})) AS cleaned FROM mentions)
SELECT * FROM (SELECT *, coalesce({{currency_aliases}}[cleaned], cleaned) AS code FROM cleaned)
WHERE code NOT IN ('', 'JPY')
