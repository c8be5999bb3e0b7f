-- Answers citing a paper whose text was another one when the answer was given.
WITH cur AS (
    SELECT * EXCLUDE (rn) FROM (
        SELECT *, TRY_CAST(CASE WHEN regexp_full_match(landed_at, '\d{4}-\d{2}-\d{2}T\d{2}:\d{2}:\d{2}(\.\d{1,6})?')
                                THEN landed_at END AS TIMESTAMP) AS ts,
               row_number() OVER (PARTITION BY id ORDER BY ts DESC NULLS LAST, abstract DESC NULLS LAST,
                                  title DESC NULLS LAST, update_date DESC NULLS LAST,
                                  categories DESC NULLS LAST) AS rn
        FROM paper_records)
    WHERE rn = 1),
landings AS (SELECT id, abstract, TRY_CAST(CASE WHEN regexp_full_match(landed_at, '\d{4}-\d{2}-\d{2}T\d{2}:\d{2}:\d{2}(\.\d{1,6})?')
                                              THEN landed_at END AS TIMESTAMP) AS ts FROM paper_records),
cites AS (SELECT DISTINCT answer_id, question_id, answered_at, unnest(cited) AS doc_id FROM answer_log),
known AS (SELECT cites.*, abstract, row_number() OVER (PARTITION BY answer_id, doc_id ORDER BY ts DESC, abstract DESC NULLS LAST) AS rn
          FROM cites JOIN landings ON id = doc_id AND ts <= answered_at)
SELECT answer_id, question_id, doc_id, answered_at, cur.ts AS revised_at
FROM known JOIN cur ON cur.id = doc_id
WHERE known.rn = 1 AND known.abstract IS DISTINCT FROM cur.abstract
