-- Every character with Unicode's White_Space property, as one text.
SELECT string_agg(chr(code::INT), '')
FROM unnest([9, 10, 11, 12, 13, 32, 133, 160, 5760] || range(8192, 8203) || [8232, 8233, 8239, 8287, 12288]) AS t(code)
