-- Every asked question answered by the offline generator from a prompt holding its top three papers.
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
cited AS (SELECT question_id, list(doc_id ORDER BY rank) AS cited FROM ranked WHERE rank <= 3 GROUP BY question_id),
rows AS (SELECT q.question_id, q.text AS question, coalesce(cited.cited, []::VARCHAR[]) AS cited
         FROM q LEFT JOIN cited USING (question_id)),
t AS (SELECT r.question_id, c.rank, cur.abstract AS text
      FROM (SELECT question_id, generate_subscripts(cited, 1) AS rank, unnest(cited) AS doc_id FROM rows) c
      JOIN rows r USING (question_id) LEFT JOIN cur ON cur.id = c.doc_id),
g AS (SELECT question_id, string_agg(text, chr(10) ORDER BY rank) FILTER (WHERE text IS NOT NULL) AS gen
      FROM t GROUP BY question_id),
v AS (SELECT rows.question_id, rows.cited, string_split(coalesce(g.gen, ''), '[[halt]]')[1] AS sources
      FROM rows LEFT JOIN g USING (question_id))
SELECT question_id, cited,
       array_to_string(list_filter(regexp_split_to_array(trim(regexp_replace(sources, '\s+', ' ', 'g')), ' '),
                                   lambda w: w <> '')[1:256], ' ') AS answer,
       'context-echo' AS generator_id
FROM v
