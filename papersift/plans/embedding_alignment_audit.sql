-- Per paper and encoder: current sentence count against the latest run's vector count.
WITH cur AS (
    SELECT * EXCLUDE (rn) FROM (
        SELECT *, TRY_CAST(CASE WHEN regexp_full_match(landed_at, '\d{4}-\d{2}-\d{2}T\d{2}:\d{2}:\d{2}(\.\d{1,6})?')
                                THEN landed_at END AS TIMESTAMP) AS ts,
               row_number() OVER (PARTITION BY id ORDER BY ts DESC NULLS LAST, abstract DESC NULLS LAST,
                                  title DESC NULLS LAST, update_date DESC NULLS LAST,
                                  categories DESC NULLS LAST) AS rn
        FROM paper_records)
    WHERE rn = 1),
enc AS (SELECT model_id FROM models WHERE kind = 'encoder' AND active),
ids AS (SELECT DISTINCT id FROM paper_records),
latest AS (SELECT doc_id, model_id, CAST(len(arg_max(embeddings, embedded_at)) AS INTEGER) AS vector_count
           FROM doc_vectors GROUP BY doc_id, model_id),
pairs AS (SELECT id AS doc_id, model_id FROM ids, enc UNION SELECT doc_id, model_id FROM latest),
s AS (SELECT id, CAST(len(CASE WHEN abstract IS NOT NULL THEN list_transform(list_transform(string_split(regexp_replace(abstract, '([.!?]) +', '\1' || chr(31), 'g'), chr(31)),
                      lambda x: regexp_replace(x, '^[\s\x{0B}\x{1C}-\x{1F}\x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]+|[\s\x{0B}\x{1C}-\x{1F}\x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]+$', '', 'g')), lambda s: regexp_replace(s, '[\r\n]', ' ', 'g')) END) AS INTEGER) AS sentence_count FROM cur)
SELECT p.doc_id, p.model_id, s.sentence_count, l.vector_count,
       CASE WHEN p.doc_id NOT IN (SELECT id FROM ids) THEN 'orphan'
            WHEN s.sentence_count IS NOT NULL AND l.vector_count IS NULL THEN 'missing'
            WHEN s.sentence_count IS NULL AND l.vector_count IS NULL THEN 'no_text'
            WHEN s.sentence_count = l.vector_count THEN 'ok'
            ELSE 'mismatch' END AS status
FROM pairs p LEFT JOIN latest l USING (doc_id, model_id) LEFT JOIN s ON s.id = p.doc_id
