-- The store with the papers of one source embedded anew by the hashing encoder.
WITH cur AS (
    SELECT * EXCLUDE (rn) FROM (
        SELECT *, TRY_CAST(CASE WHEN regexp_full_match(landed_at, '\d{4}-\d{2}-\d{2}T\d{2}:\d{2}:\d{2}(\.\d{1,6})?')
                                THEN landed_at END AS TIMESTAMP) AS ts,
               row_number() OVER (PARTITION BY id ORDER BY ts DESC NULLS LAST, abstract DESC NULLS LAST,
                                  title DESC NULLS LAST, update_date DESC NULLS LAST,
                                  categories DESC NULLS LAST) AS rn
        FROM paper_records)
    WHERE rn = 1),
runs AS (SELECT doc_id, arg_max(embeddings, embedded_at) AS embeddings FROM doc_vectors WHERE model_id = 'enc-mini-16' GROUP BY doc_id),
src AS (SELECT id AS doc_id, source FROM (SELECT *, row_number() OVER (PARTITION BY id ORDER BY stored_at DESC, source DESC) AS rn FROM lake_files) WHERE rn = 1),
store AS (SELECT coalesce(cur.id, runs.doc_id) AS doc_id, abstract, embeddings, runs.doc_id IS NOT NULL AS embedded
          FROM cur FULL OUTER JOIN runs ON runs.doc_id = cur.id),
tagged AS (SELECT store.*, source, coalesce(source = 's3a://lake/daily/2024-06' AND abstract IS NOT NULL, false) AS chosen
           FROM store LEFT JOIN src USING (doc_id))
SELECT doc_id, source, 'hash-384' AS model_id, list_transform(CASE WHEN abstract IS NOT NULL THEN list_transform(list_transform(string_split(regexp_replace(abstract, '([.!?]) +', '\1' || chr(31), 'g'), chr(31)),
                      lambda x: regexp_replace(x, '^[\s\x{0B}\x{1C}-\x{1F}\x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]+|[\s\x{0B}\x{1C}-\x{1F}\x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]+$', '', 'g')), lambda s: regexp_replace(s, '[\r\n]', ' ', 'g')) END, lambda s: list_transform(range(384), lambda i: coalesce(list_sum(list_transform(list_filter(list_transform(regexp_extract_all(lower(s), '[\pL\pN]+'), lambda w: ('0x' || substr(md5(w), 1, 8))::BIGINT), lambda x: x % 384 = i), lambda x: CASE WHEN x >= 2147483648 THEN -1.0::DOUBLE ELSE 1.0::DOUBLE END)), 0.0::DOUBLE))) AS embeddings FROM tagged WHERE chosen
UNION ALL
SELECT doc_id, source, CASE WHEN embedded THEN 'enc-mini-16' END, embeddings::DOUBLE[][] FROM tagged WHERE NOT chosen
