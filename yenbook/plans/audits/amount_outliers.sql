-- Entries more than ten median absolute deviations from their peers. Two more places keep the medians exact.
WITH centred AS (
    SELECT *, median(jpy_amount::DECIMAL(30, 6)) OVER peers AS middle
    FROM {{marked_entries}}
    WHERE sign <> 0 AND jpy_amount IS NOT NULL AND NOT is_deleted
    WINDOW peers AS (PARTITION BY account_name, flow_type, category2_name)
    QUALIFY count(*) OVER peers >= 10
),
spread AS (
    SELECT *, median(abs(jpy_amount - middle)) OVER (PARTITION BY account_name, flow_type, category2_name) AS mad
    FROM centred
)
SELECT id, jpy_amount, middle::DOUBLE AS median_jpy, mad::DOUBLE AS mad_jpy,
       (jpy_amount - middle)::DOUBLE / mad AS score
FROM spread
WHERE mad > 0 AND abs(jpy_amount - middle) > 10 * mad
