-- Each patch once, with its checked fields as typed values and whether all of those are sound.
SELECT DISTINCT *,
       CASE WHEN regexp_full_match(trade_date, '\d{4}-\d\d-\d\d') AND trade_date >= '0001'
            THEN try_cast(trade_date AS DATE) END AS new_date,
       CASE WHEN regexp_full_match(amount, '[+-]?\d+(\.\d+)?')
            THEN try_cast(amount AS DECIMAL(20, 8)) END AS new_amount,
       CASE WHEN regexp_full_match(rate, '[+-]?\d+(\.\d+)?') THEN try_cast(rate AS DECIMAL(20, 8)) END AS new_rate,
       coalesce(segment, '') IN ('', 'corporate', 'personal', 'corporate_invest', 'personal_invest')
           AND (coalesce(trade_date, '') = '' OR new_date IS NOT NULL)
           AND (coalesce(amount, '') = '' OR new_amount IS NOT NULL)
           AND (coalesce(rate, '') = '' OR new_rate IS NOT NULL) AS sound
FROM entry_patches
