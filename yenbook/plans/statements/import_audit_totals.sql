-- The import audit over all files.
SELECT count(*) AS files, coalesce(sum(COLUMNS(* EXCLUDE (source_file))), 0)::BIGINT AS '\0'
FROM {{import_audit}}
