-- The coin price ticks.
SELECT * EXCLUDE (fetched_at) FROM {{landed_ticks}}
