-- Crowd majority against expert label per project.
WITH lab AS (
    SELECT lower(regexp_replace(filename, '^\s+|\s+$', '', 'g')) AS k,
           min(stalled) AS lo, max(stalled) AS hi
    FROM stall_labels GROUP BY 1
), man AS (
    SELECT m.*, CAST(CASE WHEN l.lo = l.hi THEN l.lo END AS INTEGER) AS stalled,
           coalesce(l.lo <> l.hi, false) AS has_conflict
    FROM video_meta m
    LEFT JOIN lab l ON lower(regexp_replace(m.filename, '^\s+|\s+$', '', 'g')) = l.k
), kept AS (
    SELECT project_id, CAST(crowd_score >= 0.5 AS INTEGER) AS crowd_says, stalled FROM man
    WHERE stalled IS NOT NULL AND crowd_score IS NOT NULL AND NOT isnan(crowd_score) AND project_id IS NOT NULL
), c AS (
    SELECT project_id, crowd_says, stalled, count(*) AS n FROM kept GROUP BY ALL
)
SELECT project_id, crowd_says, stalled, CAST(n AS BIGINT) AS n, n / sum(n) OVER (PARTITION BY project_id) AS share FROM c
