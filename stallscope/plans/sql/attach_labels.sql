-- Catalogue rows with resolved label and conflict flag.
WITH lab AS (
    SELECT lower(regexp_replace(filename, '^\s+|\s+$', '', 'g')) AS k,
           min(stalled) AS lo, max(stalled) AS hi
    FROM stall_labels GROUP BY 1
), man AS (
    SELECT m.*, CAST(CASE WHEN l.lo = l.hi THEN l.lo END AS INTEGER) AS stalled,
           coalesce(l.lo <> l.hi, false) AS has_conflict
    FROM video_meta m
    LEFT JOIN lab l ON lower(regexp_replace(m.filename, '^\s+|\s+$', '', 'g')) = l.k
)
SELECT vid_id, filename, stalled, has_conflict FROM man
