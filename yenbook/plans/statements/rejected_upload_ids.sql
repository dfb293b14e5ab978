-- The uploads with broken quoting or lines of unequal width.
SELECT upload_id
FROM {{upload_lines}}
GROUP BY upload_id
HAVING NOT bool_and(well_quoted) OR count(DISTINCT len(cells)) > 1
