-- The current text of each cited paper, in citation order.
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
c AS (SELECT answer_id, CAST(generate_subscripts(cited, 1) AS INTEGER) AS rank, unnest(cited) AS doc_id FROM a)
SELECT c.answer_id, c.rank, c.doc_id, cur.abstract AS text FROM c JOIN cur ON cur.id = c.doc_id
