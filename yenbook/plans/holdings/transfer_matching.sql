-- Legs that choose each other are paired.
WITH choices AS (FROM {{transfer_matches}} QUALIFY row_number() OVER (PARTITION BY id ORDER BY days, other_id) = 1)
SELECT legs.id, leg,
       CASE WHEN own.id IS NULL THEN 'unmatched' WHEN back.id IS NULL THEN 'contested' ELSE 'paired' END AS status,
       back.id AS partner_id, back.days::INT AS lag_days
FROM {{transfer_legs}} AS legs
LEFT JOIN choices AS own ON own.id = legs.id
LEFT JOIN choices AS back ON back.id = own.other_id AND back.other_id = legs.id
