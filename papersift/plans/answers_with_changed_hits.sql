-- The hits of search_documents against the papers that each logged answer cites.
WITH q AS (SELECT DISTINCT question_id, mode, k, id_pattern FROM questions),
qv AS (SELECT DISTINCT question_id, embedding FROM question_vectors WHERE model_id = 'enc-mini-16'),
qq AS (SELECT q.question_id, coalesce(q.k, CASE WHEN q.mode = 'extractive' THEN 1 ELSE 3 END) AS k,
              q.id_pattern, qv.embedding::DOUBLE[] AS qvec
       FROM q JOIN qv USING (question_id)),
runs AS (SELECT doc_id, arg_max(embeddings, embedded_at) AS embeddings
         FROM doc_vectors WHERE model_id = 'enc-mini-16' GROUP BY doc_id),
sv AS (SELECT doc_id, unnest(embeddings)::DOUBLE[] AS vec FROM runs
       WHERE doc_id IN (SELECT id FROM paper_records)),
pairs AS (SELECT qq.question_id, qq.k, sv.doc_id,
                 list_dot_product(qq.qvec, sv.vec) AS d,
                 sqrt(list_dot_product(qq.qvec, qq.qvec)) * sqrt(list_dot_product(sv.vec, sv.vec)) AS n
          FROM qq JOIN sv ON qq.id_pattern IS NULL OR regexp_matches(sv.doc_id, qq.id_pattern)),
docs AS (SELECT question_id, k, doc_id, max(round(d / n, 6)) AS score
         FROM pairs WHERE n <> 0 GROUP BY question_id, k, doc_id),
ranked AS (SELECT question_id, doc_id, score, k,
                  row_number() OVER (PARTITION BY question_id ORDER BY score DESC, doc_id) AS rank
           FROM docs),
hits AS (SELECT question_id, list(doc_id ORDER BY rank) AS hits FROM ranked WHERE rank <= k GROUP BY question_id),
answers AS (SELECT DISTINCT answer_id, question_id, cited FROM answer_log)
SELECT answer_id, question_id, coalesce(hits, []::VARCHAR[]) AS hits,
       list_filter(cited, lambda c, i: NOT list_contains(coalesce(hits, []::VARCHAR[]), c) AND list_position(cited, c) = i) AS dropped,
       list_filter(coalesce(hits, []::VARCHAR[]), lambda h: NOT list_contains(cited, h)) AS added
FROM answers JOIN (SELECT DISTINCT question_id FROM qq) USING (question_id) LEFT JOIN hits USING (question_id)
