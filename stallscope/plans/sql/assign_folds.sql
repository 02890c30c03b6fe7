-- Per contiguous fold of the folded training table: first and last position and row count.
WITH lab AS (
    SELECT lower(regexp_replace(filename, '^\s+|\s+$', '', 'g')) AS k,
           min(stalled) AS lo, max(stalled) AS hi
    FROM stall_labels GROUP BY 1
), man AS (
    SELECT m.*, CASE WHEN l.lo = l.hi THEN l.lo END AS stalled
    FROM video_meta m
    LEFT JOIN lab l ON lower(regexp_replace(m.filename, '^\s+|\s+$', '', 'g')) = l.k
), coh AS (
    SELECT *,
           CASE WHEN stalled = 0 AND (crowd_score IS NULL OR isnan(crowd_score) OR crowd_score BETWEEN 0.0 AND 0.0) THEN 'flowing'
                WHEN stalled = 1 AND (crowd_score IS NULL OR isnan(crowd_score) OR crowd_score BETWEEN 0.6 AND 1.0) THEN 'stall'
           END AS cohort
    FROM man
    WHERE tier1 AND project_id IN ('A', 'C', 'D', 'E', 'F', 'G', 'H', 'I', 'J', 'K', 'L', 'M')
), capped AS (
    SELECT *,
           row_number() OVER (PARTITION BY cohort, project_id ORDER BY vid_id) - 1 AS rk,
           list_position(['A', 'C', 'D', 'E', 'F', 'G', 'H', 'I', 'J', 'K', 'M', 'L'], project_id) AS pr
    FROM coh WHERE cohort IS NOT NULL
), fl AS (
    SELECT *, row_number() OVER (ORDER BY pr, vid_id) - 1 AS i FROM capped WHERE rk < 3500 AND cohort = 'flowing'
), st AS (
    SELECT *, row_number() OVER (ORDER BY pr, vid_id) - 1 AS j FROM capped WHERE rk < 3500 AND cohort = 'stall'
), m AS (
    SELECT count(*) AS m FROM st
), bal AS (
    SELECT 2 * i AS pos_in, filename, vid_id, project_id, cohort, stalled FROM fl WHERE i < 2000
    UNION ALL
    SELECT 2 * fl.i + 1, st.filename, st.vid_id, st.project_id, st.cohort, st.stalled
    FROM fl JOIN m ON true JOIN st ON st.j = fl.i % m.m
    WHERE fl.i < 2000
), kept AS (
    SELECT * FROM bal WHERE filename NOT IN (SELECT filename FROM bad_clips)
), num AS (
    SELECT *, row_number() OVER (ORDER BY pos_in) - 1 AS pos FROM kept
)
, folds AS (
    SELECT CAST(pos AS BIGINT) AS pos, CAST(ntile(10) OVER (ORDER BY pos) - 1 AS INTEGER) AS fold,
           filename, vid_id, project_id, cohort, CAST(stalled AS INTEGER) AS stalled
    FROM num
)
SELECT fold, min(pos) AS first_pos, max(pos) AS last_pos, CAST(count(*) AS BIGINT) AS n_rows
FROM folds GROUP BY fold
