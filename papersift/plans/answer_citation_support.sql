-- Per answer and citation, the cited paper's sentence closest to the answer.
WITH cur AS (
    SELECT * EXCLUDE (rn) FROM (
        SELECT *, TRY_CAST(CASE WHEN regexp_full_match(landed_at, '\d{4}-\d{2}-\d{2}T\d{2}:\d{2}:\d{2}(\.\d{1,6})?')
                                THEN landed_at END AS TIMESTAMP) AS ts,
               row_number() OVER (PARTITION BY id ORDER BY ts DESC NULLS LAST, abstract DESC NULLS LAST,
                                  title DESC NULLS LAST, update_date DESC NULLS LAST,
                                  categories DESC NULLS LAST) AS rn
        FROM paper_records)
    WHERE rn = 1),
a AS (SELECT DISTINCT answer_id, cited, answer FROM answer_log WHERE answer IS NOT NULL),
v AS (SELECT answer_id, list_transform(range(384), lambda i: coalesce(list_sum(list_transform(list_filter(list_transform(regexp_extract_all(lower(answer), '[\pL\pN]+'), lambda w: ('0x' || substr(md5(w), 1, 8))::BIGINT), lambda x: x % 384 = i), lambda x: CASE WHEN x >= 2147483648 THEN -1.0::DOUBLE ELSE 1.0::DOUBLE END)), 0.0::DOUBLE)) AS avec FROM a),
c AS (SELECT answer_id, generate_subscripts(cited, 1) AS rank, unnest(cited) AS doc_id FROM a),
p AS (SELECT id, CASE WHEN abstract IS NOT NULL THEN list_transform(list_transform(string_split(regexp_replace(abstract, '([.!?]) +', '\1' || chr(31), 'g'), chr(31)),
                      lambda x: regexp_replace(x, '^[\s\x{0B}\x{1C}-\x{1F}\x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]+|[\s\x{0B}\x{1C}-\x{1F}\x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]+$', '', 'g')), lambda s: regexp_replace(s, '[\r\n]', ' ', 'g')) END AS sentences FROM cur WHERE id IN (SELECT doc_id FROM c)),
s AS (SELECT id, unnest(range(len(sentences))) AS pos, unnest(sentences) AS sentence FROM p),
e AS (SELECT *, list_transform(range(384), lambda i: coalesce(list_sum(list_transform(list_filter(list_transform(regexp_extract_all(lower(sentence), '[\pL\pN]+'), lambda w: ('0x' || substr(md5(w), 1, 8))::BIGINT), lambda x: x % 384 = i), lambda x: CASE WHEN x >= 2147483648 THEN -1.0::DOUBLE ELSE 1.0::DOUBLE END)), 0.0::DOUBLE)) AS svec FROM s),
scored AS (SELECT answer_id, rank, pos, sentence, round(list_dot_product(avec, svec)
                  / (sqrt(list_dot_product(avec, avec)) * sqrt(list_dot_product(svec, svec))), 6) AS similarity
           FROM c JOIN v USING (answer_id) JOIN e ON e.id = c.doc_id
           WHERE list_dot_product(avec, avec) > 0 AND list_dot_product(svec, svec) > 0),
best AS (SELECT *, row_number() OVER (PARTITION BY answer_id, rank ORDER BY similarity DESC, pos) AS rn FROM scored)
SELECT c.answer_id, CAST(c.rank AS INTEGER) AS rank, c.doc_id, CAST(pos AS INTEGER) AS pos, sentence, similarity
FROM c LEFT JOIN best ON best.answer_id = c.answer_id AND best.rank = c.rank AND best.rn = 1
