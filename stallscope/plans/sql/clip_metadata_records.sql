-- Metadata records of training cohort clips and test clips.
WITH lab AS (
    SELECT lower(regexp_replace(filename, '^\s+|\s+$', '', 'g')) AS k,
           min(stalled) AS lo, max(stalled) AS hi
    FROM stall_labels GROUP BY 1
), man AS (
    SELECT m.*, CAST(CASE WHEN l.lo = l.hi THEN l.lo END AS INTEGER) AS stalled,
           coalesce(l.lo <> l.hi, false) AS has_conflict
    FROM video_meta m
    LEFT JOIN lab l ON lower(regexp_replace(m.filename, '^\s+|\s+$', '', 'g')) = l.k
), coh AS (
    SELECT *,
           CASE WHEN stalled = 0 AND (crowd_score IS NULL OR isnan(crowd_score) OR crowd_score BETWEEN 0.0 AND 0.0) THEN 'flowing'
                WHEN stalled = 1 AND (crowd_score IS NULL OR isnan(crowd_score) OR crowd_score BETWEEN 0.6 AND 1.0) THEN 'stall'
           END AS cohort
    FROM man
    WHERE tier1 AND project_id IN ('A', 'C', 'D', 'E', 'F', 'G', 'H', 'I', 'J', 'K', 'L', 'M')
)
SELECT filename, cohort, vid_id, project_id, num_frames, crowd_score, tier1, stalled FROM coh WHERE cohort IS NOT NULL
UNION ALL
SELECT filename, 'test', CAST(NULL AS BIGINT), project_id, num_frames, CAST(NULL AS DOUBLE), CAST(NULL AS BOOLEAN), CAST(NULL AS INTEGER)
FROM test_meta
