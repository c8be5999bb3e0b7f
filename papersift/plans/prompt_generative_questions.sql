-- The prompt of every generative question, from the texts of its top papers.
WITH cur AS (
    SELECT * EXCLUDE (rn) FROM (
        SELECT *, TRY_CAST(CASE WHEN regexp_full_match(landed_at, '\d{4}-\d{2}-\d{2}T\d{2}:\d{2}:\d{2}(\.\d{1,6})?')
                                THEN landed_at END AS TIMESTAMP) AS ts,
               row_number() OVER (PARTITION BY id ORDER BY ts DESC NULLS LAST, abstract DESC NULLS LAST,
                                  title DESC NULLS LAST, update_date DESC NULLS LAST,
                                  categories DESC NULLS LAST) AS rn
        FROM paper_records)
    WHERE rn = 1),
tpl AS (SELECT *, regexp_split_to_array(body, '\{context\}|\{question\}') AS parts,
               regexp_extract_all(body, '\{(context|question)\}', 1) AS names
        FROM prompt_templates WHERE template_id = 'grounded_fallback'),
q AS (SELECT DISTINCT question_id, mode, k, id_pattern, text FROM questions WHERE mode = 'generative'),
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
h AS (SELECT question_id, list(doc_id ORDER BY rank) AS cited,
             string_agg(abstract, chr(10) ORDER BY rank) FILTER (WHERE abstract IS NOT NULL) AS context
      FROM ranked LEFT JOIN cur ON cur.id = doc_id WHERE rank <= k GROUP BY question_id),
v AS (SELECT q.question_id, coalesce(h.cited, []) AS cited, coalesce(h.context, '') AS context, coalesce(q.text, '') AS question
      FROM q LEFT JOIN h USING (question_id))
SELECT v.question_id, v.cited,
       tpl.user_open || tpl.parts[1]
       || CASE WHEN tpl.names[1] = 'context' THEN v.context ELSE v.question END || tpl.parts[2]
       || CASE WHEN tpl.names[2] = 'context' THEN v.context ELSE v.question END || tpl.parts[3]
       || tpl.turn_close || tpl.assistant_open AS prompt
FROM v, tpl
