-- Per question, the distinct paper ids passing its id pre-filter.
WITH q AS (SELECT DISTINCT question_id, id_pattern FROM questions),
ids AS (SELECT DISTINCT id FROM paper_records)
SELECT q.question_id, q.id_pattern,
       (SELECT count(*) FROM ids WHERE q.id_pattern IS NULL OR regexp_matches(ids.id, q.id_pattern)) AS candidates
FROM q
