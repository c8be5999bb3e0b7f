-- Accepted distinct delivery lines, stamped 2024-07-01T00:00:00 and numbered by (id, line) into 10,000-line shards.
WITH l AS (SELECT line_no, line, CASE WHEN json_valid(line) THEN line END AS j FROM delivery_lines),
v AS (SELECT line_no, line, j,
             CASE WHEN regexp_full_match(coalesce(line, ''), '[\s\x{0B}\x{1C}-\x{1F}\x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]*') THEN 'blank'
                  WHEN j IS NULL OR json_type(j) <> 'OBJECT' THEN 'malformed'
                  WHEN json_type(j, '$.id') IS NULL OR json_type(j, '$.id') = 'NULL' THEN 'missing_id'
                  WHEN json_type(j, '$.id') <> 'VARCHAR'
                       OR regexp_full_match(json_extract_string(j, '$.id'), '[\s\x{0B}\x{1C}-\x{1F}\x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]*') THEN 'bad_id' END AS reason,
             regexp_replace(json_extract_string(j, '$.id'), '^[\s\x{0B}\x{1C}-\x{1F}\x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]+|[\s\x{0B}\x{1C}-\x{1F}\x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]+$', '', 'g') AS id
      FROM l),
acc AS (SELECT DISTINCT line, id, j FROM v WHERE reason IS NULL),
n AS (SELECT *, row_number() OVER (ORDER BY id, line) - 1 AS ordinal FROM acc)
SELECT id, json_extract_string(j, '$.title') AS title, json_extract_string(j, '$.categories') AS categories,
       json_extract_string(j, '$.abstract') AS abstract, json_extract_string(j, '$.update_date') AS update_date,
       CAST(coalesce(json_array_length(j, '$.versions'), 0) AS INTEGER) AS version_count,
       TIMESTAMP '2024-07-01 00:00:00' AS landed_at,
       CAST((ordinal // 10000 + 1) * 10 AS VARCHAR) || 'k' AS shard
FROM n
