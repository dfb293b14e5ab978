-- The accounts that each account reaches through matches.
WITH RECURSIVE links AS MATERIALIZED (
    SELECT DISTINCT account_name AS reached, other_account FROM {{transfer_matches}} WHERE other_account <> ''
),
reach AS (
    SELECT account_name, account_name AS reached FROM ledger WHERE account_name <> ''
    UNION
    SELECT account_name, other_account FROM reach JOIN links USING (reached)
)
SELECT account_name, min(reached) AS group_name, count(*) AS group_size FROM reach GROUP BY account_name
