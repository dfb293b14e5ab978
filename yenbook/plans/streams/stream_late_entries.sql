-- Typed entries per day received, by how late they are for their month.
WITH requests AS (
    SELECT DISTINCT request_id, make_timestamp(epoch_us(received_at))::DATE AS received_day,
           date_diff('month', valid.trade_date, received_day) AS delay
    FROM entry_requests JOIN {{entry_validation}} AS valid USING (request_id)
)
SELECT received_day, count(*) AS requests, count(*) - count(delay) AS undated,
       count(*) FILTER (delay IN (0, 1)) AS open_month,
       count(*) FILTER (delay > 1) AS closed_month, count(*) FILTER (delay < 0) AS future_month
FROM requests
GROUP BY received_day
