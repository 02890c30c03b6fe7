-- The first problem of each store file, and whether its clip has no sound file left.
WITH lab AS (
    SELECT lower(regexp_replace(filename, '^\s+|\s+$', '', 'g')) AS k, CASE WHEN min(stalled) = max(stalled) THEN min(stalled) END AS stalled
    FROM stall_labels GROUP BY 1
), train AS (
    SELECT m.filename, l.stalled FROM video_meta m LEFT JOIN lab l ON lower(regexp_replace(m.filename, '^\s+|\s+$', '', 'g')) = l.k
), files AS (
    SELECT path, length, split_part(path, '/', 2) AS folder, split_part(path, '/', -1) AS name,
           split_part(split_part(path, '/', -1), '.', 1) || '.mp4' AS filename
    FROM finished_clips
), flagged AS (
    SELECT f.*, t.stalled, t.filename IS NOT NULL AS in_train, filename IN (SELECT filename FROM test_meta) AS in_test,
           filename IN (SELECT filename FROM bad_clips) AS bad
    FROM files f LEFT JOIN train t USING (filename)
), judged AS (
    SELECT *,
           CASE WHEN substr(name, length(split_part(name, '.', 1)) + 2) <> 'lzma' THEN 'unfinished'
                WHEN length = 0 THEN 'empty'
                WHEN NOT CASE WHEN folder IN ('flowing', 'stall') THEN in_train WHEN folder = 'test' THEN in_test ELSE false END THEN 'unknown'
                WHEN bad THEN 'excluded'
                WHEN (folder, stalled) IN (('flowing', 1), ('stall', 0)) THEN 'wrong_cohort'
           END AS problem
    FROM flagged
)
SELECT path, folder, filename, problem,
       (in_train OR in_test) AND NOT bad AND filename NOT IN (SELECT filename FROM judged WHERE problem IS NULL) AS ingest_again
FROM judged WHERE problem IS NOT NULL
