-- The latest stored file of each paper, holding the landing that was current when it was stored.
WITH landed AS (
    SELECT id, abstract, TRY_CAST(CASE WHEN regexp_full_match(landed_at, '\d{4}-\d{2}-\d{2}T\d{2}:\d{2}:\d{2}(\.\d{1,6})?')
                                       THEN landed_at END AS TIMESTAMP) AS ts
    FROM paper_records),
files AS (
    SELECT f.id, left(f.path, length(f.path) - length(f.id) - 6) AS source, f.stored_at, l.abstract, l.ts
    FROM lake_files f JOIN landed l ON l.id = f.id AND l.ts <= f.stored_at
    QUALIFY row_number() OVER (PARTITION BY f.path ORDER BY l.ts DESC, l.abstract DESC NULLS LAST) = 1),
latest AS (SELECT * FROM files QUALIFY row_number() OVER (PARTITION BY id ORDER BY stored_at DESC, source DESC) = 1)
SELECT id AS doc_id, abstract AS text,
       CASE WHEN abstract IS NOT NULL THEN list_transform(list_transform(string_split(regexp_replace(abstract, '([.!?]) +', '\1' || chr(31), 'g'), chr(31)),
                      lambda x: regexp_replace(x, '^[\s\x{0B}\x{1C}-\x{1F}\x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]+|[\s\x{0B}\x{1C}-\x{1F}\x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]+$', '', 'g')), lambda s: regexp_replace(s, '[\r\n]', ' ', 'g')) END AS sentences,
       source, ts AS ingested_at
FROM latest
