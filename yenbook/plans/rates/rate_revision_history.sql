-- Every nightly run replayed in full: the rates it derives for the first time or from a sample new to it.
WITH fetches AS (SELECT make_timestamp(epoch_us(fetched_at))::DATE AS day FROM rate_payloads),
days AS (SELECT unnest(generate_series(min(day), max(day) + 1, INTERVAL 1 DAY)) AS day FROM fetches),
runs AS (
    SELECT epoch_us(day + INTERVAL 1150 MINUTE) AS run,
           unnest([date_trunc('month', day), date_trunc('month', day) - INTERVAL 1 MONTH])::DATE AS month_start
    FROM days
),
quotes AS (
    SELECT * FROM {{landed_quotes}}
    WHERE kind = 'snapshot' AND base = 'EUR' AND quote_date = last_day(quote_date) AND quote > 0
),
samples AS (
    SELECT 'fiat' AS kind, other.currency AS code, other.quote_date::TIMESTAMP AS clock,
           yen.quote / other.quote AS value, epoch_us(fetched_at) AS fetched, payload_id, 0 AS element_no
    FROM quotes AS yen JOIN quotes AS other USING (payload_id, fetched_at)
    WHERE yen.currency = 'JPY' AND other.currency <> 'JPY' AND value < 1e12
    UNION ALL
    SELECT 'crypto', symbol, make_timestamp(epoch_us(ts)) AS clock, usd_price, epoch_us(fetched_at), payload_id, element_no
    FROM {{landed_ticks}}
    WHERE symbol IS NOT NULL AND clock <= last_day(clock)::TIMESTAMP
),
winners AS (
    SELECT kind, code, month_start, run, arg_max(value, (fetched, payload_id, element_no)) AS value, max(fetched) AS fetched
    FROM samples JOIN runs ON month_start = date_trunc('month', clock)::DATE AND fetched <= run
    GROUP BY kind, code, month_start, run, clock
),
derived AS (
    SELECT kind, code, month_start, run, avg(value) AS rate, max(fetched) > run - 86400000000 AS is_news
    FROM winners
    GROUP BY kind, code, month_start, run
    HAVING kind = 'fiat' OR try_cast(rate AS DECIMAL(20, 8)) <> 0
    QUALIFY is_news OR run = min(run) OVER (PARTITION BY kind, code, month_start)
)
SELECT kind, code, month_start, (row_number() OVER history)::INT AS version_no, make_timestamptz(run) AS run_at,
       make_timestamptz(lead(run) OVER history) AS replaced_at, rate
FROM derived
WINDOW history AS (PARTITION BY kind, code, month_start ORDER BY run)
