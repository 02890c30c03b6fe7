-- Crowd-score bins per expert label.
WITH lab AS (
    SELECT lower(regexp_replace(filename, '^\s+|\s+$', '', 'g')) AS k,
           min(stalled) AS lo, max(stalled) AS hi
    FROM stall_labels GROUP BY 1
), man AS (
    SELECT m.*, CAST(CASE WHEN l.lo = l.hi THEN l.lo END AS INTEGER) AS stalled,
           coalesce(l.lo <> l.hi, false) AS has_conflict
    FROM video_meta m
    LEFT JOIN lab l ON lower(regexp_replace(m.filename, '^\s+|\s+$', '', 'g')) = l.k
), vals AS (
    SELECT crowd_score AS x, stalled FROM man
    WHERE stalled IS NOT NULL AND crowd_score IS NOT NULL AND NOT isnan(crowd_score)
), edges AS (
    SELECT CASE WHEN a = b THEN a - 0.5 ELSE a END AS a2, CASE WHEN a = b THEN b + 0.5 ELSE b END AS b2
    FROM (SELECT min(x) AS a, max(x) AS b FROM vals)
), grid AS (
    SELECT CAST(k AS INTEGER) AS bin, a2 + k * (b2 - a2) / 10 AS lo, a2 + (k + 1) * (b2 - a2) / 10 AS hi
    FROM edges, range(10) t(k) WHERE a2 IS NOT NULL
)
SELECT CAST(s.stalled AS INTEGER) AS stalled, g.bin, g.lo, g.hi,
       CAST((SELECT count(*) FROM vals v WHERE v.stalled = s.stalled AND v.x >= g.lo AND (v.x < g.hi OR g.bin = 9)) AS BIGINT) AS n
FROM grid g, (VALUES (0), (1)) s(stalled)
