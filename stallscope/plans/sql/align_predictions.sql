-- One output per test clip, NULL unless exactly one.
WITH o AS (
    SELECT filename, count(*) AS n, first(probs) AS p FROM net_outputs WHERE split = 'test' GROUP BY filename
), t AS (
    SELECT t.filename, CAST(coalesce(o.n, 0) AS BIGINT) AS n_outputs, CASE WHEN o.n = 1 THEN o.p END AS probs
    FROM test_meta t LEFT JOIN o USING (filename)
)
SELECT filename, n_outputs, probs FROM t
