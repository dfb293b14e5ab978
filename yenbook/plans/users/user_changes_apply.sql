-- The users present after their last change.
SELECT id, person.*
FROM (SELECT * FROM {{user_states}} QUALIFY done = max(done) OVER (PARTITION BY id))
WHERE person IS NOT NULL
