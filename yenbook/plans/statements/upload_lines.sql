-- Each upload's non-blank lines as lists of cleaned cells. Line 0 is the header.
WITH pieces AS (
    SELECT upload_id, unnest(found) AS piece, generate_subscripts(found, 1) AS piece_no
    FROM (
        SELECT upload_id,
               regexp_extract_all(regexp_replace(body, '^\x{FEFF}', '') || chr(10), '("[^"]*"|[^,\r\n])*[,\r\n]')
                   AS found
        FROM statement_files
    )
),
cells AS (
    SELECT upload_id, piece_no, trim(piece[:-2], {{white_space}}) AS cell,
           count(*) FILTER (WHERE NOT ends_with(piece, ',')) OVER (
               PARTITION BY upload_id ORDER BY piece_no ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING
           ) AS line
    FROM pieces
)
SELECT upload_id,
       (row_number() OVER (PARTITION BY upload_id ORDER BY line) - 1)::INT AS row_num,
       list(if(cell LIKE '"%', trim(replace(cell[2:-2], '""', '"'), {{white_space}}), cell) ORDER BY piece_no) AS cells,
       bool_and(regexp_full_match(cell, '[^"]*|"([^"]|"")*"')) AS well_quoted
FROM cells
GROUP BY upload_id, line
HAVING count(*) > 1 OR max(cell) <> ''
