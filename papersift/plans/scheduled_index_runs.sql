-- Every paper's current abstract, its vectors, and the month in which that abstract last became current.
WITH landed AS (
    SELECT id, abstract, TRY_CAST(CASE WHEN regexp_full_match(landed_at, '\d{4}-\d{2}-\d{2}T\d{2}:\d{2}:\d{2}(\.\d{1,6})?')
                                       THEN landed_at END AS TIMESTAMP) AS ts
    FROM paper_records),
monthly AS (
    SELECT id, abstract, ts, coalesce(date_trunc('month', ts), (SELECT date_trunc('month', min(ts)) FROM landed)) AS month
    FROM landed),
-- What each month's run leaves as the paper's current record.
currents AS (
    SELECT id, month, abstract FROM monthly
    QUALIFY row_number() OVER (PARTITION BY id, month ORDER BY ts DESC NULLS LAST, abstract DESC NULLS LAST) = 1),
changes AS (
    SELECT id, month, abstract FROM currents
    QUALIFY row_number() OVER (PARTITION BY id ORDER BY month) = 1
         OR abstract IS DISTINCT FROM lag(abstract) OVER (PARTITION BY id ORDER BY month)),
stored AS (
    SELECT id, month, abstract FROM changes QUALIFY row_number() OVER (PARTITION BY id ORDER BY month DESC) = 1),
s AS (SELECT *, CASE WHEN abstract IS NOT NULL THEN list_transform(list_transform(string_split(regexp_replace(abstract, '([.!?]) +', '\1' || chr(31), 'g'), chr(31)),
                      lambda x: regexp_replace(x, '^[\s\x{0B}\x{1C}-\x{1F}\x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]+|[\s\x{0B}\x{1C}-\x{1F}\x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]+$', '', 'g')), lambda s: regexp_replace(s, '[\r\n]', ' ', 'g')) END AS sentences FROM stored)
SELECT id AS doc_id, abstract AS text,
       list_transform(sentences, lambda s: list_transform(range(384), lambda i: coalesce(list_sum(list_transform(list_filter(list_transform(regexp_extract_all(lower(s), '[\pL\pN]+'), lambda w: ('0x' || substr(md5(w), 1, 8))::BIGINT), lambda x: x % 384 = i), lambda x: CASE WHEN x >= 2147483648 THEN -1.0::DOUBLE ELSE 1.0::DOUBLE END)), 0.0::DOUBLE))) AS embeddings,
       CASE WHEN abstract IS NOT NULL THEN strftime(month, '%Y-%m') END AS embedded_in
FROM s
