-- Distinct ids in code-point order, numbered from zero, in shards of 10,000.
WITH ids AS (SELECT DISTINCT id FROM paper_records),
n AS (SELECT id, row_number() OVER (ORDER BY id) - 1 AS ordinal FROM ids)
SELECT id, ordinal, CAST((ordinal // 10000 + 1) * 10 AS VARCHAR) || 'k' AS shard FROM n
