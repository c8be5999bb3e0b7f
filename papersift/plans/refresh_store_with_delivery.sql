-- The store after a delivery: delivered papers replaced whole (no vectors), the others kept.
WITH cur AS (
    SELECT * EXCLUDE (rn) FROM (
        SELECT *, TRY_CAST(CASE WHEN regexp_full_match(landed_at, '\d{4}-\d{2}-\d{2}T\d{2}:\d{2}:\d{2}(\.\d{1,6})?')
                                THEN landed_at END AS TIMESTAMP) AS ts,
               row_number() OVER (PARTITION BY id ORDER BY ts DESC NULLS LAST, abstract DESC NULLS LAST,
                                  title DESC NULLS LAST, update_date DESC NULLS LAST,
                                  categories DESC NULLS LAST) AS rn
        FROM paper_records)
    WHERE rn = 1),
l AS (SELECT line_no, line, CASE WHEN json_valid(line) THEN line END AS j FROM delivery_lines),
v AS (SELECT line_no, line, j,
             CASE WHEN regexp_full_match(coalesce(line, ''), '[\s\x{0B}\x{1C}-\x{1F}\x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]*') THEN 'blank'
                  WHEN j IS NULL OR json_type(j) <> 'OBJECT' THEN 'malformed'
                  WHEN json_type(j, '$.id') IS NULL OR json_type(j, '$.id') = 'NULL' THEN 'missing_id'
                  WHEN json_type(j, '$.id') <> 'VARCHAR'
                       OR regexp_full_match(json_extract_string(j, '$.id'), '[\s\x{0B}\x{1C}-\x{1F}\x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]*') THEN 'bad_id' END AS reason,
             regexp_replace(json_extract_string(j, '$.id'), '^[\s\x{0B}\x{1C}-\x{1F}\x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]+|[\s\x{0B}\x{1C}-\x{1F}\x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]+$', '', 'g') AS id
      FROM l),
runs AS (SELECT doc_id, arg_max(embeddings, embedded_at) AS embeddings
         FROM doc_vectors WHERE model_id = 'enc-mini-16' GROUP BY doc_id),
latest AS (SELECT * FROM (SELECT id, json_extract_string(j, '$.abstract') AS abstract,
                                 row_number() OVER (PARTITION BY id ORDER BY line_no DESC) AS r
                          FROM v WHERE reason IS NULL) WHERE r = 1),
target AS (SELECT cur.id AS doc_id, cur.abstract AS text, CASE WHEN cur.abstract IS NOT NULL THEN list_transform(list_transform(string_split(regexp_replace(cur.abstract, '([.!?]) +', '\1' || chr(31), 'g'), chr(31)),
                      lambda x: regexp_replace(x, '^[\s\x{0B}\x{1C}-\x{1F}\x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]+|[\s\x{0B}\x{1C}-\x{1F}\x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]+$', '', 'g')), lambda s: regexp_replace(s, '[\r\n]', ' ', 'g')) END AS sentences, runs.embeddings
           FROM cur LEFT JOIN runs ON runs.doc_id = cur.id)
SELECT doc_id, text, sentences, embeddings, 'lake' AS origin FROM target
WHERE doc_id NOT IN (SELECT id FROM latest)
UNION ALL
SELECT id AS doc_id, abstract AS text, CASE WHEN abstract IS NOT NULL THEN list_transform(list_transform(string_split(regexp_replace(abstract, '([.!?]) +', '\1' || chr(31), 'g'), chr(31)),
                      lambda x: regexp_replace(x, '^[\s\x{0B}\x{1C}-\x{1F}\x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]+|[\s\x{0B}\x{1C}-\x{1F}\x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]+$', '', 'g')), lambda s: regexp_replace(s, '[\r\n]', ' ', 'g')) END AS sentences, NULL::FLOAT[][] AS embeddings, 'delivery' AS origin
FROM latest
