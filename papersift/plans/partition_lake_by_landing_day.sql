-- Every landed row with its parsed landing time and day.
WITH p AS (SELECT id, TRY_CAST(CASE WHEN regexp_full_match(landed_at, '\d{4}-\d{2}-\d{2}T\d{2}:\d{2}:\d{2}(\.\d{1,6})?')
                                    THEN landed_at END AS TIMESTAMP) AS landed_at FROM paper_records)
SELECT id, landed_at, CAST(landed_at AS DATE) AS landing_day FROM p
