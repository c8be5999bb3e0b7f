-- Per answer, the extractive and generative contexts in rank order.
WITH cur AS (
    SELECT * EXCLUDE (rn) FROM (
        SELECT *, TRY_CAST(CASE WHEN regexp_full_match(landed_at, '\d{4}-\d{2}-\d{2}T\d{2}:\d{2}:\d{2}(\.\d{1,6})?')
                                THEN landed_at END AS TIMESTAMP) AS ts,
               row_number() OVER (PARTITION BY id ORDER BY ts DESC NULLS LAST, abstract DESC NULLS LAST,
                                  title DESC NULLS LAST, update_date DESC NULLS LAST,
                                  categories DESC NULLS LAST) AS rn
        FROM paper_records)
    WHERE rn = 1),
a AS (SELECT DISTINCT answer_id, cited FROM answer_log),
c AS (SELECT answer_id, generate_subscripts(cited, 1) AS rank, unnest(cited) AS doc_id FROM a),
t AS (SELECT c.answer_id, c.rank, cur.abstract AS text FROM c LEFT JOIN cur ON cur.id = c.doc_id),
g AS (SELECT answer_id,
             string_agg(coalesce(regexp_replace(text, '^[\s\x{0B}\x{1C}-\x{1F}\x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]+|[\s\x{0B}\x{1C}-\x{1F}\x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]+$', '', 'g'), ''), ' ' ORDER BY rank) AS e,
             string_agg(text, chr(10) ORDER BY rank) FILTER (WHERE text IS NOT NULL) AS gen
      FROM t GROUP BY answer_id)
SELECT a.answer_id, coalesce(g.e, '') AS extractive_context, coalesce(g.gen, '') AS generative_context
FROM a LEFT JOIN g USING (answer_id)
