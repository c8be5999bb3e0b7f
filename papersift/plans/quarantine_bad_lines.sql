-- Delivery lines that cannot be landed, with the first reason that applies.
WITH l AS (SELECT line_no, line, CASE WHEN json_valid(line) THEN line END AS j FROM delivery_lines),
v AS (SELECT line_no, line, j,
             CASE WHEN regexp_full_match(coalesce(line, ''), '[\s\x{0B}\x{1C}-\x{1F}\x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]*') THEN 'blank'
                  WHEN j IS NULL OR json_type(j) <> 'OBJECT' THEN 'malformed'
                  WHEN json_type(j, '$.id') IS NULL OR json_type(j, '$.id') = 'NULL' THEN 'missing_id'
                  WHEN json_type(j, '$.id') <> 'VARCHAR'
                       OR regexp_full_match(json_extract_string(j, '$.id'), '[\s\x{0B}\x{1C}-\x{1F}\x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]*') THEN 'bad_id' END AS reason,
             regexp_replace(json_extract_string(j, '$.id'), '^[\s\x{0B}\x{1C}-\x{1F}\x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]+|[\s\x{0B}\x{1C}-\x{1F}\x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]+$', '', 'g') AS id
      FROM l)
SELECT line_no, line, reason FROM v WHERE reason IS NOT NULL
