-- Each change, checked against the state it finds.
WITH changes AS (
    SELECT *, row_number() OVER (PARTITION BY user_id ORDER BY received_at, change_id) AS step
    FROM (SELECT DISTINCT * FROM user_changes)
)
SELECT change_id, user_id, op,
       CASE WHEN user_id IS NULL THEN 'no_user_id'
            WHEN op = 'delete' THEN NULL
            WHEN op = 'update' THEN if(person IS NULL, 'not_found', NULL)
            WHEN op <> 'create' THEN 'unknown_op'
            WHEN (name <> '' AND email <> '') IS NOT TRUE THEN 'name_or_email_missing'
            WHEN person IS NOT NULL THEN 'id_taken' END AS reject_reason
FROM changes LEFT JOIN {{user_states}} AS states ON id = user_id AND done = step - 1
