-- Each delivered paper (its last line) as new, same or revised against its current lake record.
WITH cur AS (
    SELECT * EXCLUDE (rn) FROM (
        SELECT *, TRY_CAST(CASE WHEN regexp_full_match(landed_at, '\d{4}-\d{2}-\d{2}T\d{2}:\d{2}:\d{2}(\.\d{1,6})?')
                                THEN landed_at END AS TIMESTAMP) AS ts,
               row_number() OVER (PARTITION BY id ORDER BY ts DESC NULLS LAST, abstract DESC NULLS LAST,
                                  title DESC NULLS LAST, update_date DESC NULLS LAST,
                                  categories DESC NULLS LAST) AS rn
        FROM paper_records)
    WHERE rn = 1),
l AS (SELECT line_no, line, CASE WHEN json_valid(line) THEN line END AS j FROM delivery_lines),
v AS (SELECT line_no, line, j,
             CASE WHEN regexp_full_match(coalesce(line, ''), '[\s\x{0B}\x{1C}-\x{1F}\x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]*') THEN 'blank'
                  WHEN j IS NULL OR json_type(j) <> 'OBJECT' THEN 'malformed'
                  WHEN json_type(j, '$.id') IS NULL OR json_type(j, '$.id') = 'NULL' THEN 'missing_id'
                  WHEN json_type(j, '$.id') <> 'VARCHAR'
                       OR regexp_full_match(json_extract_string(j, '$.id'), '[\s\x{0B}\x{1C}-\x{1F}\x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]*') THEN 'bad_id' END AS reason,
             regexp_replace(json_extract_string(j, '$.id'), '^[\s\x{0B}\x{1C}-\x{1F}\x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]+|[\s\x{0B}\x{1C}-\x{1F}\x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]+$', '', 'g') AS id
      FROM l),
latest AS (SELECT * FROM (SELECT id, line_no, json_extract_string(j, '$.abstract') AS abstract,
                                 row_number() OVER (PARTITION BY id ORDER BY line_no DESC) AS r
                          FROM v WHERE reason IS NULL) WHERE r = 1)
SELECT latest.id, latest.line_no,
       CASE WHEN cur.id IS NULL THEN 'new'
            WHEN latest.abstract IS NOT DISTINCT FROM cur.abstract THEN 'same'
            ELSE 'revised' END AS change
FROM latest LEFT JOIN cur ON cur.id = latest.id
