-- Chat prompts of generative answers from the grounded_fallback template, substituted in one pass.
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
a AS (SELECT DISTINCT answer_id, question_id, cited FROM answer_log WHERE mode = 'generative'),
c AS (SELECT answer_id, generate_subscripts(cited, 1) AS rank, unnest(cited) AS doc_id FROM a),
t AS (SELECT c.answer_id, c.rank, cur.abstract AS text FROM c LEFT JOIN cur ON cur.id = c.doc_id),
g AS (SELECT answer_id, string_agg(text, chr(10) ORDER BY rank) FILTER (WHERE text IS NOT NULL) AS gen
      FROM t GROUP BY answer_id),
q AS (SELECT DISTINCT question_id, text FROM questions),
v AS (SELECT a.answer_id, coalesce(g.gen, '') AS context, coalesce(q.text, '') AS question
      FROM a LEFT JOIN g USING (answer_id) LEFT JOIN q USING (question_id))
SELECT v.answer_id,
       tpl.user_open || tpl.parts[1]
       || CASE WHEN tpl.names[1] = 'context' THEN v.context ELSE v.question END || tpl.parts[2]
       || CASE WHEN tpl.names[2] = 'context' THEN v.context ELSE v.question END || tpl.parts[3]
       || tpl.turn_close || tpl.assistant_open AS prompt
FROM v, tpl
