-- The context sentence sharing most of the question's distinct tokens, and that share.
WITH cur AS (
    SELECT * EXCLUDE (rn) FROM (
        SELECT *, TRY_CAST(CASE WHEN regexp_full_match(landed_at, '\d{4}-\d{2}-\d{2}T\d{2}:\d{2}:\d{2}(\.\d{1,6})?')
                                THEN landed_at END AS TIMESTAMP) AS ts,
               row_number() OVER (PARTITION BY id ORDER BY ts DESC NULLS LAST, abstract DESC NULLS LAST,
                                  title DESC NULLS LAST, update_date DESC NULLS LAST,
                                  categories DESC NULLS LAST) AS rn
        FROM paper_records)
    WHERE rn = 1),
a AS (SELECT DISTINCT answer_id, question_id, cited FROM answer_log WHERE mode = 'extractive'),
c AS (SELECT answer_id, generate_subscripts(cited, 1) AS rank, unnest(cited) AS doc_id FROM a),
t AS (SELECT c.answer_id, c.rank, cur.abstract AS text FROM c LEFT JOIN cur ON cur.id = c.doc_id),
g AS (SELECT answer_id,
             string_agg(coalesce(regexp_replace(text, '^[\s\x{0B}\x{1C}-\x{1F}\x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]+|[\s\x{0B}\x{1C}-\x{1F}\x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]+$', '', 'g'), ''), ' ' ORDER BY rank) AS e
      FROM t GROUP BY answer_id),
q AS (SELECT DISTINCT question_id, text FROM questions),
x AS (SELECT a.answer_id, list_distinct(regexp_extract_all(lower(q.text), '[\pL\pN]+')) AS qt,
             coalesce(g.e, '') AS context
      FROM a LEFT JOIN q USING (question_id) LEFT JOIN g USING (answer_id)),
s AS (SELECT answer_id, qt, CASE WHEN context IS NOT NULL THEN list_transform(list_transform(string_split(regexp_replace(context, '([.!?]) +', '\1' || chr(31), 'g'), chr(31)),
                      lambda x: regexp_replace(x, '^[\s\x{0B}\x{1C}-\x{1F}\x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]+|[\s\x{0B}\x{1C}-\x{1F}\x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]+$', '', 'g')), lambda s: regexp_replace(s, '[\r\n]', ' ', 'g')) END AS sentences FROM x WHERE len(qt) > 0 AND context <> ''),
u AS (SELECT answer_id, qt, generate_subscripts(sentences, 1) AS pos, unnest(sentences) AS sentence FROM s),
scored AS (SELECT answer_id, pos, sentence,
                  len(list_intersect(list_distinct(regexp_extract_all(lower(sentence), '[\pL\pN]+')), qt)) / len(qt) AS share
           FROM u),
best AS (SELECT answer_id, arg_max(sentence, (share, -pos)) AS answer, max(share) AS confidence
         FROM scored GROUP BY answer_id)
SELECT a.answer_id, best.answer, CAST(best.confidence AS DOUBLE) AS confidence
FROM a LEFT JOIN best USING (answer_id)
