-- Per record of a sound upload and staging field, the cell that supplies it and the number in that cell.
WITH cells AS (
    SELECT upload_id, row_num, unnest(cells) AS cell, generate_subscripts(cells, 1) AS place
    FROM {{upload_lines}}
    WHERE upload_id NOT IN {{rejected_upload_ids}}
),
headers AS (SELECT upload_id, cell AS header, max(place) AS place FROM cells WHERE row_num = 0 GROUP BY ALL),
picked AS (
    SELECT upload_id, row_num, field, arg_min(cell, priority) AS text,
           -- DuckDB has no NFKC, so this covers the full-width forms only.
           regexp_replace(translate(text, '０１２３４５６７８９．－', '0123456789.-'), '[^0-9.-]', '', 'g') AS bare
    FROM cells JOIN headers USING (upload_id, place) JOIN {{header_aliases}} USING (header)
    WHERE cell <> '' AND row_num > 0
    GROUP BY upload_id, row_num, field
)
SELECT upload_id, row_num, field, text, if(regexp_full_match(bare, '-?\d+(\.\d+)?'), bare, NULL) AS number
FROM picked
