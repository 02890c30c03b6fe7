-- Ten equal-width bins of claimed frame counts.
WITH vals AS (
    SELECT CAST(num_frames AS DOUBLE) AS x FROM video_meta WHERE num_frames IS NOT NULL
), edges AS (
    SELECT CASE WHEN a = b THEN a - 0.5 ELSE a END AS a2, CASE WHEN a = b THEN b + 0.5 ELSE b END AS b2
    FROM (SELECT min(x) AS a, max(x) AS b FROM vals)
), grid AS (
    SELECT CAST(k AS INTEGER) AS bin, a2 + k * (b2 - a2) / 10 AS lo, a2 + (k + 1) * (b2 - a2) / 10 AS hi
    FROM edges, range(10) t(k) WHERE a2 IS NOT NULL
)
SELECT g.bin, g.lo, g.hi,
       CAST((SELECT count(*) FROM vals v WHERE v.x >= g.lo AND (v.x < g.hi OR g.bin = 9)) AS BIGINT) AS n
FROM grid g
