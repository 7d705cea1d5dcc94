-- The characters that trimming removes.
SELECT string_agg(chr(code::INT), '')
FROM range(1, 12289) AS codes(code)
WHERE regexp_matches(chr(code::INT), '[\pZ\x09-\x0d\x1c-\x1f\x85]')
