-- Each payload once, with the fault that makes it unusable, or else its document.
WITH parsed AS (SELECT DISTINCT *, try_cast(body AS JSON) AS parsed FROM rate_payloads)
SELECT *,
       CASE WHEN http_status IS DISTINCT FROM 200 THEN 'http_error'
            WHEN json_type(parsed) IS DISTINCT FROM 'OBJECT' THEN 'bad_json'
            WHEN (parsed -> 'success')::VARCHAR = 'false' THEN 'refused' END AS fault,
       CASE WHEN fault IS NULL THEN parsed END AS document
FROM parsed
