-- One current record per paper: latest landing, then greatest abstract.
WITH landings AS (SELECT id, count(*) AS landings FROM paper_records GROUP BY id),
cur AS (
    SELECT * EXCLUDE (rn) FROM (
        SELECT *, TRY_CAST(CASE WHEN regexp_full_match(landed_at, '\d{4}-\d{2}-\d{2}T\d{2}:\d{2}:\d{2}(\.\d{1,6})?')
                                THEN landed_at END AS TIMESTAMP) AS ts,
               row_number() OVER (PARTITION BY id ORDER BY ts DESC NULLS LAST, abstract DESC NULLS LAST,
                                  title DESC NULLS LAST, update_date DESC NULLS LAST,
                                  categories DESC NULLS LAST) AS rn
        FROM paper_records)
    WHERE rn = 1)
SELECT cur.id, title, abstract, update_date,
       split_part(categories, ' ', 1) AS primary_category,
       CAST(len(versions) AS INTEGER) AS version_count,
       ts AS landed_at, landings.landings
FROM cur JOIN landings USING (id)
