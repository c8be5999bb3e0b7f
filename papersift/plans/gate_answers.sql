-- Every answer with its confidence and whether it reaches 0.5.
SELECT DISTINCT answer_id, confidence, coalesce(confidence >= 0.5, false) AS confident FROM answer_log
