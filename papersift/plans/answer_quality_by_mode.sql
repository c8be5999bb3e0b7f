-- Per mode and model: answers, confident answers, answers citing unknown papers, latency.
WITH a AS (SELECT DISTINCT answer_id, mode, model_id, cited, confidence, latency_ms FROM answer_log),
c AS (SELECT answer_id, unnest(cited) AS doc_id FROM a),
d AS (SELECT DISTINCT answer_id FROM c WHERE doc_id NOT IN (SELECT id FROM paper_records))
SELECT mode, model_id, count(*) AS answers,
       count(*) FILTER (WHERE coalesce(confidence >= 0.5, false)) AS confident,
       count(d.answer_id) AS dangling_citations,
       avg(latency_ms) AS mean_latency_ms,
       median(latency_ms) AS median_latency_ms
FROM a LEFT JOIN d USING (answer_id)
GROUP BY mode, model_id
