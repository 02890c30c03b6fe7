-- First 50 test clips in catalogue order called stalled.
WITH o AS (
    SELECT filename, count(*) AS n, first(probs) AS p FROM net_outputs WHERE split = 'test' GROUP BY filename
), t AS (
    SELECT t.filename, CAST(coalesce(o.n, 0) AS BIGINT) AS n_outputs, CASE WHEN o.n = 1 THEN o.p END AS probs
    FROM test_meta t LEFT JOIN o USING (filename)
), s AS (
    SELECT filename, probs, row_number() OVER (ORDER BY CAST(regexp_extract(filename, '^(\d+)', 1) AS BIGINT), filename) AS r
    FROM t WHERE CAST(CASE WHEN probs IS NULL OR len(probs) < 1 OR probs[1] IS NULL OR isnan(probs[1]) THEN NULL WHEN probs[1] >= 0.5 THEN 0 ELSE 1 END AS INTEGER) = 1
)
SELECT CAST(r AS INTEGER) AS rank, filename, probs[2] AS p_stalled FROM s WHERE r <= 50
