-- Rows left after each stalled-cohort filter.
WITH lab AS (
    SELECT lower(regexp_replace(filename, '^\s+|\s+$', '', 'g')) AS k,
           min(stalled) AS lo, max(stalled) AS hi
    FROM stall_labels GROUP BY 1
), man AS (
    SELECT m.*, CAST(CASE WHEN l.lo = l.hi THEN l.lo END AS INTEGER) AS stalled,
           coalesce(l.lo <> l.hi, false) AS has_conflict
    FROM video_meta m
    LEFT JOIN lab l ON lower(regexp_replace(m.filename, '^\s+|\s+$', '', 'g')) = l.k
), s AS (
    SELECT count(*) AS s0,
           count(*) FILTER (WHERE tier1) AS s1,
           count(*) FILTER (WHERE tier1 AND project_id IN ('A', 'C', 'D', 'E', 'F', 'G', 'H', 'I', 'J', 'K', 'L', 'M')) AS s2,
           count(*) FILTER (WHERE tier1 AND project_id IN ('A', 'C', 'D', 'E', 'F', 'G', 'H', 'I', 'J', 'K', 'L', 'M') AND stalled = 1) AS s3,
           count(*) FILTER (WHERE tier1 AND project_id IN ('A', 'C', 'D', 'E', 'F', 'G', 'H', 'I', 'J', 'K', 'L', 'M') AND stalled = 1
                              AND (crowd_score IS NULL OR isnan(crowd_score) OR crowd_score BETWEEN 0.6 AND 1.0)) AS s5
    FROM man
)
SELECT 0 AS step_no, 'start' AS step, CAST(s0 AS BIGINT) AS rows_left FROM s
UNION ALL SELECT 1, 'tier1', s1 FROM s
UNION ALL SELECT 2, 'project_id', s2 FROM s
UNION ALL SELECT 3, 'stalled', s3 FROM s
UNION ALL SELECT 4, 'num_frames', s3 FROM s
UNION ALL SELECT 5, 'crowd_score', s5 FROM s
