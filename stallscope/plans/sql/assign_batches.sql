-- Test clips in consecutive batches of eight.
WITH p AS (
    SELECT filename, row_number() OVER (ORDER BY CAST(regexp_extract(filename, '^(\d+)', 1) AS BIGINT), filename) - 1 AS pos
    FROM test_meta
)
SELECT CAST(pos // 8 AS BIGINT) AS batch, CAST(count(*) AS INTEGER) AS n, list(filename ORDER BY pos) AS filenames
FROM p GROUP BY pos // 8
