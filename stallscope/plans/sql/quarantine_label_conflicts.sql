-- Status of every normalised label name.
WITH lines AS (
    SELECT lower(regexp_replace(filename, '^\s+|\s+$', '', 'g')) AS k, stalled FROM stall_labels
), agg AS (
    SELECT k, min(stalled) AS lo, max(stalled) AS hi, count(*) AS n_lines, count(stalled) AS n_valued
    FROM lines GROUP BY k
), cat AS (
    SELECT lower(regexp_replace(filename, '^\s+|\s+$', '', 'g')) AS k, min(filename) AS filename
    FROM video_meta GROUP BY 1
), st AS (
    SELECT agg.*, cat.filename AS cat_name,
           CASE WHEN lo <> hi OR n_valued BETWEEN 1 AND n_lines - 1 THEN 'conflict'
                WHEN n_valued = 0 THEN 'null_label'
                WHEN cat.filename IS NULL THEN 'unknown'
                ELSE 'clean' END AS status
    FROM agg LEFT JOIN cat USING (k)
)
SELECT coalesce(cat_name, k) AS filename, status,
       CAST(CASE WHEN status = 'clean' THEN lo END AS INTEGER) AS stalled,
       CAST(n_lines AS BIGINT) AS n_lines
FROM st
