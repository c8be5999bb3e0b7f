-- Every asked question answered from its top paper (stored enc-mini-16 vectors) by the lexical reader, gated at 0.5.
WITH cur AS (
    SELECT * EXCLUDE (rn) FROM (
        SELECT *, TRY_CAST(CASE WHEN regexp_full_match(landed_at, '\d{4}-\d{2}-\d{2}T\d{2}:\d{2}:\d{2}(\.\d{1,6})?')
                                THEN landed_at END AS TIMESTAMP) AS ts,
               row_number() OVER (PARTITION BY id ORDER BY ts DESC NULLS LAST, abstract DESC NULLS LAST,
                                  title DESC NULLS LAST, update_date DESC NULLS LAST,
                                  categories DESC NULLS LAST) AS rn
        FROM paper_records)
    WHERE rn = 1),
q AS (SELECT DISTINCT question_id, text, id_pattern FROM questions),
qv AS (SELECT DISTINCT question_id, embedding::DOUBLE[] AS qvec FROM question_vectors WHERE model_id = 'enc-mini-16'),
qq AS (SELECT q.question_id, q.id_pattern, qv.qvec FROM q JOIN qv USING (question_id)),
runs AS (SELECT doc_id, arg_max(embeddings, embedded_at) AS embeddings
         FROM doc_vectors WHERE model_id = 'enc-mini-16' GROUP BY doc_id),
sv AS (SELECT doc_id, unnest(embeddings)::DOUBLE[] AS vec FROM runs WHERE doc_id IN (SELECT id FROM paper_records)),
pairs AS (SELECT qq.question_id, sv.doc_id, list_dot_product(qq.qvec, sv.vec) AS d,
                 sqrt(list_dot_product(qq.qvec, qq.qvec)) * sqrt(list_dot_product(sv.vec, sv.vec)) AS n
          FROM qq JOIN sv ON qq.id_pattern IS NULL OR regexp_matches(sv.doc_id, qq.id_pattern)),
docs AS (SELECT question_id, doc_id, max(round(d / n, 6)) AS score FROM pairs WHERE n <> 0 GROUP BY question_id, doc_id),
ranked AS (SELECT *, row_number() OVER (PARTITION BY question_id ORDER BY score DESC, doc_id) AS rank FROM docs),
cited AS (SELECT question_id, list(doc_id ORDER BY rank) AS cited FROM ranked WHERE rank <= 1 GROUP BY question_id),
rows AS (SELECT q.question_id, q.text AS question, coalesce(cited.cited, []::VARCHAR[]) AS cited
         FROM q LEFT JOIN cited USING (question_id)),
ctxrows AS (SELECT r.question_id, c.rank, cur.abstract AS text
                 FROM (SELECT question_id, generate_subscripts(cited, 1) AS rank, unnest(cited) AS doc_id FROM rows) c
                 JOIN rows r USING (question_id) LEFT JOIN cur ON cur.id = c.doc_id),
g AS (SELECT question_id,
             string_agg(coalesce(regexp_replace(text, '^[\s\x{0B}\x{1C}-\x{1F}\x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]+|[\s\x{0B}\x{1C}-\x{1F}\x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]+$', '', 'g'), ''), ' ' ORDER BY rank) AS e
      FROM ctxrows GROUP BY question_id),
x AS (SELECT rows.question_id, rows.cited, coalesce(g.e, '') AS context,
             list_distinct(regexp_extract_all(lower(rows.question), '[\pL\pN]+')) AS qt
      FROM rows LEFT JOIN g USING (question_id)),
s AS (SELECT question_id, qt, CASE WHEN context IS NOT NULL THEN list_transform(list_transform(string_split(regexp_replace(context, '([.!?]) +', '\1' || chr(31), 'g'), chr(31)),
                      lambda x: regexp_replace(x, '^[\s\x{0B}\x{1C}-\x{1F}\x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]+|[\s\x{0B}\x{1C}-\x{1F}\x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]+$', '', 'g')), lambda s: regexp_replace(s, '[\r\n]', ' ', 'g')) END AS sentences FROM x WHERE len(qt) > 0 AND context <> ''),
u AS (SELECT question_id, qt, generate_subscripts(sentences, 1) AS pos, unnest(sentences) AS sentence FROM s),
scored AS (SELECT question_id, pos, sentence,
                  len(list_intersect(list_distinct(regexp_extract_all(lower(sentence), '[\pL\pN]+')), qt)) / len(qt) AS share
           FROM u),
best AS (SELECT question_id, arg_max(sentence, (share, -pos)) AS answer, CAST(max(share) AS DOUBLE) AS confidence
         FROM scored GROUP BY question_id)
SELECT x.question_id, x.cited, x.context, best.answer, best.confidence,
       coalesce(best.confidence >= 0.5, false) AS confident, 'lexical-reader' AS reader_id
FROM x LEFT JOIN best USING (question_id)
