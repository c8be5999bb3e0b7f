-- Per shard of 10,000 ids: its size and id range.
WITH ids AS (SELECT DISTINCT id FROM paper_records),
n AS (SELECT id, row_number() OVER (ORDER BY id) - 1 AS ordinal FROM ids),
s AS (SELECT id, CAST((ordinal // 10000 + 1) * 10 AS VARCHAR) || 'k' AS shard FROM n)
SELECT shard, count(*) AS documents, min(id) AS first_id, max(id) AS last_id FROM s GROUP BY shard
