-- The sync of 2025-11-10 19:10 UTC. Months do not affect each other, so the open ones come from a full sync.
WITH rate_payloads AS (SELECT * FROM rate_payloads WHERE fetched_at <= TIMESTAMPTZ '2025-11-10 19:10:00+00')
SELECT *, true AS is_open FROM {{rate_sync}} WHERE month_start IN ('2025-10-01', '2025-11-01')
UNION ALL
SELECT *, false FROM {{unsynced_totals}} WHERE month_start NOT IN ('2025-10-01', '2025-11-01')
