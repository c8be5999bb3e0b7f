-- Mean recall at ten and mean reciprocal rank per active encoder, without id pre-filters.
WITH enc AS (SELECT model_id FROM models WHERE kind = 'encoder' AND active),
q AS (SELECT DISTINCT question_id FROM questions),
qv AS (SELECT DISTINCT v.question_id, v.model_id, v.embedding::DOUBLE[] AS qvec
       FROM question_vectors v JOIN enc USING (model_id) WHERE v.question_id IN (SELECT question_id FROM q)),
runs AS (SELECT doc_id, model_id, arg_max(embeddings, embedded_at) AS embeddings
         FROM doc_vectors WHERE model_id IN (SELECT model_id FROM enc) GROUP BY doc_id, model_id),
sv AS (SELECT doc_id, model_id, unnest(embeddings)::DOUBLE[] AS vec FROM runs
       WHERE doc_id IN (SELECT id FROM paper_records)),
pairs AS (SELECT qv.model_id, qv.question_id, sv.doc_id,
                 list_dot_product(qv.qvec, sv.vec) AS d,
                 sqrt(list_dot_product(qv.qvec, qv.qvec)) * sqrt(list_dot_product(sv.vec, sv.vec)) AS n
          FROM qv JOIN sv USING (model_id)),
docs AS (SELECT model_id, question_id, doc_id, max(round(d / n, 6)) AS score
         FROM pairs WHERE n <> 0 GROUP BY model_id, question_id, doc_id),
ranked AS (SELECT *, row_number() OVER (PARTITION BY model_id, question_id ORDER BY score DESC, doc_id) AS rank
           FROM docs),
hits AS (SELECT * FROM ranked WHERE rank <= 10),
g AS (SELECT question_id, doc_id, arg_max(grade, (judged_at, grade)) AS grade FROM relevance GROUP BY question_id, doc_id),
rel AS (SELECT question_id, doc_id FROM g WHERE grade >= 1),
per_rel AS (SELECT question_id, count(*) AS relevant FROM rel GROUP BY question_id),
counted AS (SELECT DISTINCT qv.model_id, qv.question_id, per_rel.relevant
            FROM qv JOIN per_rel USING (question_id)),
found AS (SELECT h.model_id, h.question_id, count(*) AS relevant_hits, min(h.rank) AS first_rank
          FROM hits h JOIN rel USING (question_id, doc_id) GROUP BY h.model_id, h.question_id),
per_q AS (SELECT c.model_id, c.question_id, coalesce(f.relevant_hits, 0) / c.relevant AS recall,
                 coalesce(1.0 / f.first_rank, 0.0) AS rr
          FROM counted c LEFT JOIN found f USING (model_id, question_id))
SELECT model_id, count(*) AS questions, avg(recall) AS recall_at_10, avg(rr) AS mrr
FROM per_q GROUP BY model_id
