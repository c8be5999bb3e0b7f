-- Folded question texts (NFC, lower case, white space runs to one space) asked under two or more ids.
WITH q AS (SELECT question_id, asked_at,
                  regexp_replace(regexp_replace(lower(nfc_normalize(text)), '[\s\x{0B}\x{1C}-\x{1F}\x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]+', ' ', 'g'),
                                 '^ | $', '', 'g') AS question_key
           FROM questions WHERE text IS NOT NULL)
SELECT question_key, count(DISTINCT question_id) AS questions, count(*) AS asks,
       min(question_id) AS first_question_id, min(asked_at) AS first_asked_at, max(asked_at) AS last_asked_at
FROM q GROUP BY question_key HAVING count(DISTINCT question_id) >= 2
