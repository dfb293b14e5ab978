-- Yen rates along the shortest chain of snapshot quotes.
WITH RECURSIVE latest AS (
    SELECT date_trunc('month', quote_date)::DATE AS month_start, base, currency, quote
    FROM {{landed_quotes}}
    WHERE kind = 'snapshot' AND quote > 0 AND currency <> base
    QUALIFY row_number() OVER (
        PARTITION BY month_start, list_sort([base, currency]) ORDER BY quote_date DESC, fetched_at DESC, payload_id DESC
    ) = 1
),
links AS MATERIALIZED (
    SELECT month_start, unnest([base, currency]) AS currency, unnest([currency, base]) AS via,
           unnest([quote, 1 / quote]) AS worth
    FROM latest
),
rings AS (
    SELECT DISTINCT month_start, 0 AS hops, ['JPY'] AS codes, ['JPY'] AS known FROM links
    UNION ALL
    SELECT month_start, hops + 1, list(DISTINCT currency), known || list(DISTINCT currency)
    FROM rings JOIN links USING (month_start)
    WHERE list_contains(codes, via) AND NOT list_contains(known, currency)
    GROUP BY month_start, hops, known
),
distances AS (SELECT month_start, hops, unnest(codes) AS code FROM rings),
steps AS MATERIALIZED (
    SELECT links.month_start, currency, far.hops, min(via) AS via, arg_min(worth, via) AS worth
    FROM links
    JOIN distances AS far ON (far.month_start, far.code) = (links.month_start, currency)
    JOIN distances AS near ON (near.month_start, near.code, near.hops) = (links.month_start, via, far.hops - 1)
    GROUP BY ALL
),
priced AS (
    SELECT month_start, currency, hops, via, worth AS jpy_rate FROM steps WHERE hops = 1
    UNION ALL
    SELECT steps.month_start, steps.currency, steps.hops, steps.via, worth * jpy_rate
    FROM priced JOIN steps ON steps.month_start = priced.month_start AND steps.via = priced.currency
)
SELECT * FROM priced
