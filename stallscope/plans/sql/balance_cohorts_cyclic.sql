-- Uncapped flowing against stalled, cycling the stalled rows.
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
), fl AS (
    SELECT *, row_number() OVER (ORDER BY vid_id) - 1 AS i FROM coh WHERE cohort = 'flowing'
), st AS (
    SELECT *, row_number() OVER (ORDER BY vid_id) - 1 AS j FROM coh WHERE cohort = 'stall'
), m AS (SELECT count(*) AS m FROM st)
SELECT CAST(2 * i AS BIGINT) AS pos, filename, vid_id, cohort FROM fl
UNION ALL
SELECT CAST(2 * fl.i + 1 AS BIGINT), st.filename, st.vid_id, st.cohort FROM fl JOIN m ON true JOIN st ON st.j = fl.i % m.m
