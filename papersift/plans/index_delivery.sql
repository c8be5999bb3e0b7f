-- The store, with hashing-encoder vectors, of the landed records and a delivery landed 2024-07-01T00:00:00.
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
lake AS (SELECT id, abstract, TRY_CAST(CASE WHEN regexp_full_match(landed_at, '\d{4}-\d{2}-\d{2}T\d{2}:\d{2}:\d{2}(\.\d{1,6})?')
                                      THEN landed_at END AS TIMESTAMP) AS ts FROM paper_records
         UNION ALL SELECT id, json_extract_string(j, '$.abstract'), TIMESTAMP '2024-07-01 00:00:00' FROM acc),
cur AS (SELECT * FROM (SELECT *, row_number() OVER (PARTITION BY id ORDER BY ts DESC NULLS LAST, abstract DESC NULLS LAST) AS rn FROM lake) WHERE rn = 1),
s AS (SELECT id, abstract, ts, CASE WHEN abstract IS NOT NULL THEN list_transform(list_transform(string_split(regexp_replace(abstract, '([.!?]) +', '\1' || chr(31), 'g'), chr(31)),
                      lambda x: regexp_replace(x, '^[\s\x{0B}\x{1C}-\x{1F}\x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]+|[\s\x{0B}\x{1C}-\x{1F}\x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]+$', '', 'g')), lambda s: regexp_replace(s, '[\r\n]', ' ', 'g')) END AS sentences FROM cur)
SELECT id AS doc_id, abstract AS text, sentences, ts AS ingested_at, list_transform(sentences, lambda s: list_transform(range(384), lambda i: coalesce(list_sum(list_transform(list_filter(list_transform(regexp_extract_all(lower(s), '[\pL\pN]+'), lambda w: ('0x' || substr(md5(w), 1, 8))::BIGINT), lambda x: x % 384 = i), lambda x: CASE WHEN x >= 2147483648 THEN -1.0::DOUBLE ELSE 1.0::DOUBLE END)), 0.0::DOUBLE))) AS embeddings FROM s
