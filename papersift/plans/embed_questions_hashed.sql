-- The hashing encoder's 384-wide vector of each distinct question's whole text.
WITH q AS (SELECT DISTINCT question_id, text FROM questions WHERE text IS NOT NULL),
h AS (SELECT question_id, list_transform(regexp_extract_all(lower(text), '[\pL\pN]+'), lambda w: ('0x' || substr(md5(w), 1, 8))::BIGINT) AS hs FROM q)
SELECT question_id, list_transform(range(384), lambda i: coalesce(list_sum(list_transform(list_filter(hs, lambda x: x % 384 = i), lambda x: CASE WHEN x >= 2147483648 THEN -1.0::DOUBLE ELSE 1.0::DOUBLE END)), 0.0::DOUBLE)) AS embedding FROM h
