-- The merged store with enc-small-8 vectors added beside the enc-mini-16 ones.
WITH cur AS (
    SELECT * EXCLUDE (rn) FROM (
        SELECT *, TRY_CAST(CASE WHEN regexp_full_match(landed_at, '\d{4}-\d{2}-\d{2}T\d{2}:\d{2}:\d{2}(\.\d{1,6})?')
                                THEN landed_at END AS TIMESTAMP) AS ts,
               row_number() OVER (PARTITION BY id ORDER BY ts DESC NULLS LAST, abstract DESC NULLS LAST,
                                  title DESC NULLS LAST, update_date DESC NULLS LAST,
                                  categories DESC NULLS LAST) AS rn
        FROM paper_records)
    WHERE rn = 1),
runs AS (SELECT doc_id, max(embedded_at) AS embedded_at, arg_max(embeddings, embedded_at) AS embeddings
         FROM doc_vectors WHERE model_id = 'enc-mini-16' GROUP BY doc_id),
alt AS (SELECT doc_id, max(embedded_at) AS embedded_at, arg_max(embeddings, embedded_at) AS embeddings
        FROM doc_vectors WHERE model_id = 'enc-small-8' GROUP BY doc_id),
store AS (SELECT coalesce(c.id, runs.doc_id) AS doc_id, c.abstract AS text, runs.embeddings
          FROM cur c FULL OUTER JOIN runs ON runs.doc_id = c.id)
SELECT coalesce(store.doc_id, alt.doc_id) AS doc_id, store.text, store.embeddings,
       CASE WHEN alt.doc_id IS NOT NULL THEN 'enc-small-8' END AS alt_model_id,
       alt.embedded_at AS alt_embedded_at, alt.embeddings AS alt_embeddings
FROM store FULL OUTER JOIN alt ON alt.doc_id = store.doc_id
