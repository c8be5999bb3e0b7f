-- The ten sentence vectors closest to each question by cosine.
WITH qv AS (SELECT DISTINCT question_id, embedding::DOUBLE[] AS qvec FROM question_vectors
            WHERE model_id = 'enc-mini-16' AND question_id IN (SELECT question_id FROM questions)),
runs AS (SELECT doc_id, arg_max(embeddings, embedded_at) AS embeddings
         FROM doc_vectors WHERE model_id = 'enc-mini-16' GROUP BY doc_id),
sv AS (SELECT doc_id, CAST(generate_subscripts(embeddings, 1) - 1 AS INTEGER) AS pos,
              unnest(embeddings)::DOUBLE[] AS vec
       FROM runs WHERE doc_id IN (SELECT id FROM paper_records)),
pairs AS (SELECT qv.question_id, sv.doc_id, sv.pos,
                 list_dot_product(qv.qvec, sv.vec) AS d,
                 sqrt(list_dot_product(qv.qvec, qv.qvec)) * sqrt(list_dot_product(sv.vec, sv.vec)) AS n
          FROM qv, sv),
scored AS (SELECT question_id, doc_id, pos, round(d / n, 6) AS score FROM pairs WHERE n <> 0),
ranked AS (SELECT *, row_number() OVER (PARTITION BY question_id ORDER BY score DESC, doc_id, pos) AS rank FROM scored)
SELECT question_id, CAST(rank AS INTEGER) AS rank, doc_id, pos, score FROM ranked WHERE rank <= 10
