-- Per shard of 10,000 papers and active encoder: papers with text, and those whose vectors match their sentences.
WITH cur AS (
    SELECT * EXCLUDE (rn) FROM (
        SELECT *, TRY_CAST(CASE WHEN regexp_full_match(landed_at, '\d{4}-\d{2}-\d{2}T\d{2}:\d{2}:\d{2}(\.\d{1,6})?')
                                THEN landed_at END AS TIMESTAMP) AS ts,
               row_number() OVER (PARTITION BY id ORDER BY ts DESC NULLS LAST, abstract DESC NULLS LAST,
                                  title DESC NULLS LAST, update_date DESC NULLS LAST,
                                  categories DESC NULLS LAST) AS rn
        FROM paper_records)
    WHERE rn = 1),
enc AS (SELECT DISTINCT model_id FROM models WHERE kind = 'encoder' AND active),
latest AS (SELECT doc_id, model_id, len(arg_max(embeddings, embedded_at)) AS vectors FROM doc_vectors GROUP BY doc_id, model_id),
s AS (SELECT id, CAST(((row_number() OVER (ORDER BY id) - 1) // 10000 + 1) * 10 AS VARCHAR) || 'k' AS shard,
             len(CASE WHEN abstract IS NOT NULL THEN list_transform(list_transform(string_split(regexp_replace(abstract, '([.!?]) +', '\1' || chr(31), 'g'), chr(31)),
                      lambda x: regexp_replace(x, '^[\s\x{0B}\x{1C}-\x{1F}\x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]+|[\s\x{0B}\x{1C}-\x{1F}\x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]+$', '', 'g')), lambda s: regexp_replace(s, '[\r\n]', ' ', 'g')) END) AS sentences FROM cur)
SELECT shard, enc.model_id, count(sentences) AS papers, count(*) FILTER (vectors = sentences) AS aligned,
       CASE WHEN count(sentences) > 0 THEN count(*) FILTER (vectors = sentences) / count(sentences) END AS coverage
FROM s CROSS JOIN enc LEFT JOIN latest ON latest.doc_id = s.id AND latest.model_id = enc.model_id
GROUP BY shard, enc.model_id
