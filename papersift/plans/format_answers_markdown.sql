-- Each extractive answer as the question page shows it, full or hedged by its confidence.
WITH cur AS (
    SELECT * EXCLUDE (rn) FROM (
        SELECT *, TRY_CAST(CASE WHEN regexp_full_match(landed_at, '\d{4}-\d{2}-\d{2}T\d{2}:\d{2}:\d{2}(\.\d{1,6})?')
                                THEN landed_at END AS TIMESTAMP) AS ts,
               row_number() OVER (PARTITION BY id ORDER BY ts DESC NULLS LAST, abstract DESC NULLS LAST,
                                  title DESC NULLS LAST, update_date DESC NULLS LAST,
                                  categories DESC NULLS LAST) AS rn
        FROM paper_records)
    WHERE rn = 1),
a AS (SELECT DISTINCT answer_id, cited, answer, confidence FROM answer_log WHERE mode = 'extractive'),
c AS (SELECT answer_id, generate_subscripts(cited, 1) AS rank, unnest(cited) AS doc_id FROM a),
t AS (SELECT c.answer_id, c.rank, cur.abstract AS text FROM c LEFT JOIN cur ON cur.id = c.doc_id),
g AS (SELECT answer_id,
             string_agg(coalesce(regexp_replace(text, '^[\s\x{0B}\x{1C}-\x{1F}\x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]+|[\s\x{0B}\x{1C}-\x{1F}\x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]+$', '', 'g'), ''), ' ' ORDER BY rank) AS e
      FROM t GROUP BY answer_id),
f AS (SELECT a.answer_id, coalesce(a.answer, '') AS ans, a.confidence,
             '[' || coalesce(array_to_string(list_transform(a.cited, lambda x: '''' || x || ''''), ', '), '') || ']' AS ids,
             coalesce(printf('%.2f', round(CAST(a.confidence AS DECIMAL(38, 18)), 2)), 'n/a') AS cert,
             coalesce(g.e, '') AS ctx
      FROM a LEFT JOIN g USING (answer_id))
SELECT answer_id,
       CASE WHEN coalesce(confidence >= 0.5, false)
            THEN '### Answer' || chr(10) || 'The answer to your question is:' || chr(10) || ans || chr(10) || chr(10) || chr(10) ||
                 '### Metadata' || chr(10) || 'Metadata of the answer:' || chr(10) || '  - Document ID(s): ' || ids || chr(10) ||
                 '  - Certainty: ' || cert || chr(10) || '### Context' || chr(10) ||
                 'Here is the context which was used to find the answer:' || chr(10) || ctx
            ELSE 'Sorry, I cannot answer this question, becasue I am not certain enough.' || chr(10) ||
                 'This would be the answer if I was more certain:' || chr(10) || ans || chr(10) ||
                 ' (certainty: ' || cert || ', docs: ' || ids || ')' || chr(10) END AS markdown
FROM f
