-- The sends and receipts.
SELECT *, MAP {'資金移動(送金)': 'send', '資金移動(受取)': 'receipt'}[category2_name] AS leg
FROM {{marked_entries}}
WHERE leg IS NOT NULL AND NOT is_deleted
