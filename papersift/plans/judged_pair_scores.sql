-- Every judged pair with its current grade and best-sentence cosine.
WITH g AS (SELECT question_id, doc_id, arg_max(grade, (judged_at, grade)) AS grade
           FROM relevance GROUP BY question_id, doc_id),
qv AS (SELECT DISTINCT question_id, embedding::DOUBLE[] AS qvec FROM question_vectors WHERE model_id = 'enc-mini-16'),
runs AS (SELECT doc_id, arg_max(embeddings, embedded_at) AS embeddings
         FROM doc_vectors WHERE model_id = 'enc-mini-16' GROUP BY doc_id),
sv AS (SELECT doc_id, unnest(embeddings)::DOUBLE[] AS vec FROM runs),
s AS (SELECT g.question_id, g.doc_id,
             max(CASE WHEN sqrt(list_dot_product(qv.qvec, qv.qvec)) * sqrt(list_dot_product(sv.vec, sv.vec)) <> 0
                      THEN round(list_dot_product(qv.qvec, sv.vec)
                                 / (sqrt(list_dot_product(qv.qvec, qv.qvec)) * sqrt(list_dot_product(sv.vec, sv.vec))), 6)
                 END) AS score
      FROM g JOIN qv USING (question_id) JOIN sv USING (doc_id) GROUP BY g.question_id, g.doc_id)
SELECT g.question_id, g.doc_id, CAST(g.grade AS INTEGER) AS grade, s.score
FROM g LEFT JOIN s USING (question_id, doc_id)
