-- Every judged paper with its current text, and whether the lake holds it.
WITH cur AS (
    SELECT id, abstract, row_number() OVER (
        PARTITION BY id
        ORDER BY TRY_CAST(CASE WHEN regexp_full_match(landed_at, '\d{4}-\d{2}-\d{2}T\d{2}:\d{2}:\d{2}(\.\d{1,6})?')
                               THEN landed_at END AS TIMESTAMP) DESC NULLS LAST, abstract DESC NULLS LAST) AS rn
    FROM paper_records)
SELECT w.doc_id, cur.id IS NOT NULL AS found, cur.abstract AS text
FROM (SELECT DISTINCT doc_id FROM relevance) w
LEFT JOIN cur ON cur.id = w.doc_id AND cur.rn = 1
