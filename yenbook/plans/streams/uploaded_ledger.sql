-- The ledger after all uploads are committed. New ids depend on how the uploads are batched.
WITH staged_rows AS MATERIALIZED {{uploads_as_staged_rows}}
SELECT * EXCLUDE (action) FROM {{statement_commit}}
