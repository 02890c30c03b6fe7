-- Selected, finished and remaining clips per cohort.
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
), store AS (
    SELECT path, length, modification_time,
           CASE WHEN starts_with(path, 'store/') THEN split_part(path, '/', 2) END AS folder,
           regexp_extract(path, '[^/]*$') AS name
    FROM finished_clips
), assets AS (
    SELECT *, split_part(name, '.', 1) || '.mp4' AS filename,
           CASE WHEN strpos(name, '.') > 0 THEN substr(name, strpos(name, '.') + 1) END AS ext
    FROM store
), done AS (
    SELECT DISTINCT filename, folder AS cohort FROM assets WHERE ext = 'lzma' AND folder IN ('flowing', 'stall')
), j AS (
    SELECT c.cohort, d.filename IS NOT NULL AS fin FROM coh c LEFT JOIN done d ON c.filename = d.filename AND c.cohort = d.cohort
    WHERE c.cohort IS NOT NULL
)
SELECT cohort, CAST(count(*) AS BIGINT) AS selected, CAST(count(*) FILTER (WHERE fin) AS BIGINT) AS finished,
       CAST(count(*) - count(*) FILTER (WHERE fin) AS BIGINT) AS remaining,
       100.0 * count(*) FILTER (WHERE fin) / count(*) AS pct_done
FROM j GROUP BY cohort
