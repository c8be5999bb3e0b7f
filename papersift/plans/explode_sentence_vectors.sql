-- One row per vector of each paper's latest enc-mini-16 run, beside its sentence.
WITH cur AS (
    SELECT * EXCLUDE (rn) FROM (
        SELECT *, TRY_CAST(CASE WHEN regexp_full_match(landed_at, '\d{4}-\d{2}-\d{2}T\d{2}:\d{2}:\d{2}(\.\d{1,6})?')
                                THEN landed_at END AS TIMESTAMP) AS ts,
               row_number() OVER (PARTITION BY id ORDER BY ts DESC NULLS LAST, abstract DESC NULLS LAST,
                                  title DESC NULLS LAST, update_date DESC NULLS LAST,
                                  categories DESC NULLS LAST) AS rn
        FROM paper_records)
    WHERE rn = 1),
runs AS (SELECT doc_id, max(embedded_at) AS embedded_at, arg_max(embeddings, embedded_at) AS embeddings
         FROM doc_vectors WHERE model_id = 'enc-mini-16' GROUP BY doc_id),
s AS (SELECT id, CASE WHEN abstract IS NOT NULL THEN list_transform(list_transform(string_split(regexp_replace(abstract, '([.!?]) +', '\1' || chr(31), 'g'), chr(31)),
                      lambda x: regexp_replace(x, '^[\s\x{0B}\x{1C}-\x{1F}\x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]+|[\s\x{0B}\x{1C}-\x{1F}\x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]+$', '', 'g')), lambda s: regexp_replace(s, '[\r\n]', ' ', 'g')) END AS sentences FROM cur),
v AS (SELECT doc_id, CAST(generate_subscripts(embeddings, 1) - 1 AS INTEGER) AS pos, unnest(embeddings) AS embedding FROM runs)
SELECT v.doc_id, v.pos, v.embedding, s.sentences[v.pos + 1] AS sentence
FROM v LEFT JOIN s ON s.id = v.doc_id
