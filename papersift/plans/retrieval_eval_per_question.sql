-- Search hits judged against current relevance grades: recall and reciprocal rank.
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
           FROM docs)
, hits AS (SELECT question_id, CAST(rank AS INTEGER) AS rank, doc_id, score FROM ranked WHERE rank <= k),
g AS (SELECT question_id, doc_id, arg_max(grade, (judged_at, grade)) AS grade FROM relevance GROUP BY question_id, doc_id),
rel AS (SELECT question_id, doc_id FROM g WHERE grade >= 1),
per_rel AS (SELECT question_id, count(*) AS relevant FROM rel GROUP BY question_id),
per_hit AS (SELECT h.question_id, count(*) AS hits, count(rel.doc_id) AS relevant_hits,
                   min(CASE WHEN rel.doc_id IS NOT NULL THEN h.rank END) AS first_rank
            FROM hits h LEFT JOIN rel USING (question_id, doc_id) GROUP BY h.question_id),
qs AS (SELECT question_id FROM per_rel UNION SELECT question_id FROM per_hit)
SELECT qs.question_id, coalesce(per_rel.relevant, 0) AS relevant, coalesce(per_hit.hits, 0) AS hits,
       coalesce(per_hit.relevant_hits, 0) AS relevant_hits,
       CASE WHEN coalesce(per_rel.relevant, 0) > 0 THEN coalesce(per_hit.relevant_hits, 0) / per_rel.relevant END AS recall,
       coalesce(1.0 / per_hit.first_rank, 0.0) AS reciprocal_rank
FROM qs LEFT JOIN per_rel USING (question_id) LEFT JOIN per_hit USING (question_id)
