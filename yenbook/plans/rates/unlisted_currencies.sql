-- Codes in use that no enabled master row classifies.
SELECT code, count(*) FILTER (place = 'ledger') AS ledger_entries, count(*) FILTER (place = 'rates') AS rate_rows,
       count(DISTINCT spelling) FILTER (place IN ('ledger', 'rates')) AS spellings,
       bool_or(place = 'disabled') AS disabled
FROM {{code_mentions}}
GROUP BY code
HAVING spellings > 0 AND NOT bool_or(place = 'master')
