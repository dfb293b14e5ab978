-- The edited entries in their final state.
SELECT * FROM {{entry_patch_apply}} WHERE patches > 0
