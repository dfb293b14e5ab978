-- Daily bars from the latest positive tick of each instant.
WITH latest AS (
    SELECT coin_id, ts, arg_max(usd_price, (fetched_at, payload_id, element_no)) AS price
    FROM {{landed_ticks}}
    WHERE coin_id IS NOT NULL AND usd_price > 0
    GROUP BY ALL
)
SELECT coin_id, make_timestamp(epoch_us(ts))::DATE AS tick_day, count(*) AS ticks, first(price ORDER BY ts) AS open_usd,
       max(price) AS high_usd, min(price) AS low_usd, last(price ORDER BY ts) AS close_usd, avg(price) AS mean_usd
FROM latest
GROUP BY ALL
