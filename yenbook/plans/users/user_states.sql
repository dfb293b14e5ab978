-- Each user id's state before its first change and after every one. An absent user is null.
WITH RECURSIVE steps AS (
    SELECT *, row_number() OVER (PARTITION BY user_id ORDER BY received_at, change_id) AS step
    FROM (SELECT DISTINCT * FROM user_changes WHERE user_id IS NOT NULL)
),
states AS (
    SELECT id, 0::BIGINT AS done,
           CASE WHEN name IS NOT NULL THEN struct_pack(name, email, role, mfa_enabled, active, last_login) END AS person
    FROM (SELECT id FROM app_users UNION SELECT user_id FROM steps) LEFT JOIN app_users USING (id)
    UNION ALL
    SELECT id, step,
           CASE WHEN op = 'delete' THEN NULL
                WHEN op = 'create' AND person IS NULL AND name <> '' AND email <> '' THEN struct_pack(
                    name, email, role := coalesce(role, 'viewer'), mfa_enabled := coalesce(mfa_enabled, false),
                    active := coalesce(active, true), last_login := NULL::TIMESTAMPTZ)
                WHEN op = 'update' AND person IS NOT NULL THEN struct_pack(
                    name := coalesce(name, person.name), email := coalesce(email, person.email),
                    role := coalesce(role, person.role), mfa_enabled := coalesce(mfa_enabled, person.mfa_enabled),
                    active := coalesce(active, person.active), last_login := person.last_login)
                ELSE person END
    FROM states JOIN steps ON user_id = id AND step = done + 1
)
SELECT * FROM states
