-- Fetch outcomes per kind and month.
WITH sampled AS (SELECT payload_id FROM {{landed_quotes}} WHERE quote > 0 UNION SELECT payload_id FROM {{landed_ticks}})
SELECT kind, date_trunc('month', request_date)::DATE AS month_start,
       coalesce(fault, if(sampled.payload_id IS NULL, 'no_samples', 'ok')) AS outcome,
       count(*) AS payloads, max(fetched_at) AS last_fetched_at
FROM {{checked_payloads}} AS checked LEFT JOIN sampled USING (payload_id)
GROUP BY ALL
