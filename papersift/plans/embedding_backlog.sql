-- Papers an embedding run of enc-mini-16 still has to process.
WITH cur AS (
    SELECT * EXCLUDE (rn) FROM (
        SELECT *, TRY_CAST(CASE WHEN regexp_full_match(landed_at, '\d{4}-\d{2}-\d{2}T\d{2}:\d{2}:\d{2}(\.\d{1,6})?')
                                THEN landed_at END AS TIMESTAMP) AS ts,
               row_number() OVER (PARTITION BY id ORDER BY ts DESC NULLS LAST, abstract DESC NULLS LAST,
                                  title DESC NULLS LAST, update_date DESC NULLS LAST,
                                  categories DESC NULLS LAST) AS rn
        FROM paper_records)
    WHERE rn = 1),
runs AS (SELECT doc_id, arg_max(embedded_at, embedded_at) AS embedded_at, arg_max(len(embeddings), embedded_at) AS n
         FROM doc_vectors WHERE model_id = 'enc-mini-16' GROUP BY doc_id),
t AS (SELECT id, ts, len(list_transform(string_split(regexp_replace(abstract, '([.!?]) +', '\1' || chr(31), 'g'), chr(31)),
                      lambda x: regexp_replace(x, '^[\s\x{0B}\x{1C}-\x{1F}\x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]+|[\s\x{0B}\x{1C}-\x{1F}\x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]+$', '', 'g'))) AS sentence_count FROM cur WHERE abstract IS NOT NULL)
SELECT t.id AS doc_id,
       CASE WHEN runs.embedded_at IS NULL THEN 'missing'
            WHEN runs.embedded_at < t.ts THEN 'stale'
            WHEN runs.n <> t.sentence_count THEN 'mismatch' END AS reason
FROM t LEFT JOIN runs ON runs.doc_id = t.id
WHERE reason IS NOT NULL
