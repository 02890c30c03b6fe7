-- Outcome of every kept flowing clip: cohort minus finished ones in store/flowing/, capped at 3500 per project, then its latest landing file.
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
    SELECT CASE WHEN starts_with(path, 'store/') THEN split_part(path, '/', 2) END AS folder,
           regexp_extract(path, '[^/]*$') AS name
    FROM finished_clips
), finished AS (
    SELECT folder, split_part(name, '.', 1) || '.mp4' AS filename FROM store
    WHERE strpos(name, '.') > 0 AND substr(name, strpos(name, '.') + 1) = 'lzma'
), rem AS (
    SELECT * FROM coh WHERE cohort = 'flowing'
      AND filename NOT IN (SELECT filename FROM finished WHERE folder = 'flowing')
), kept AS (
    SELECT * FROM rem QUALIFY row_number() OVER (PARTITION BY project_id ORDER BY vid_id) <= 3500
), up AS (
    SELECT path, content FROM raw_videos
    QUALIFY row_number() OVER (PARTITION BY path ORDER BY modification_time DESC) = 1
), hdr AS (
    SELECT path, content, octet_length(content) AS size,
           octet_length(content) >= 12 AND content[1:4] = 'RVF1'::BLOB AS header_ok
    FROM up
), dims AS (
    SELECT path, content, size,
           CASE WHEN header_ok THEN ('0x' || hex(content[6:6]) || hex(content[5:5]))::INTEGER END AS width,
           CASE WHEN header_ok THEN ('0x' || hex(content[8:8]) || hex(content[7:7]))::INTEGER END AS height,
           CASE WHEN header_ok THEN ('0x' || hex(content[10:10]) || hex(content[9:9]))::INTEGER END AS frames
    FROM hdr
), dec AS (
    SELECT *, coalesce(size = 12 + frames::BIGINT * height * width * 3, false) AS complete, height * width * 3 AS fb
    FROM dims
), fr AS (
    SELECT path, i, width, height, hex(content[13 + i * fb : 12 + (i + 1) * fb]) AS hx
    FROM dec, range(least(frames, 200)) AS t(i) WHERE complete AND frames > 0
), px AS (
    SELECT path, i, ('0x' || substr(hx, p * 6 + 5, 2))::INTEGER AS rr, ('0x' || substr(hx, p * 6 + 3, 2))::INTEGER AS gg,
           ('0x' || substr(hx, p * 6 + 1, 2))::INTEGER AS bb
    FROM fr, range(width * height) AS t(p)
), hsv AS (
    SELECT *, greatest(rr, gg, bb) AS v, greatest(rr, gg, bb) - least(rr, gg, bb) AS d FROM px
), hue AS (
    SELECT path, i, v,
           CASE WHEN d = 0 THEN 0.0 WHEN v = rr THEN 60.0 * (gg - bb) / d
                WHEN v = gg THEN 120.0 + 60.0 * (bb - rr) / d ELSE 240.0 + 60.0 * (rr - gg) / d END AS h,
           CASE WHEN v > 0 THEN 255.0 * d / v ELSE 0.0 END AS s
    FROM hsv
), lit AS (
    SELECT DISTINCT path, i FROM hue
    WHERE round_even(CASE WHEN h < 0 THEN h + 360.0 ELSE h END / 2.0, 0) % 180 BETWEEN 100 AND 110
      AND round_even(s, 0) BETWEEN 120 AND 255 AND v BETWEEN 150 AND 255
), dark AS (
    SELECT DISTINCT fr.path FROM fr LEFT JOIN lit USING (path, i) WHERE lit.path IS NULL
), outcome AS (
    SELECT path, frames, width, height,
           CASE WHEN NOT complete THEN 'corrupt' WHEN frames = 0 THEN 'no_frames'
                WHEN path IN (SELECT path FROM dark) THEN 'no_outline' END AS reason
    FROM dec
)
SELECT k.filename, k.vid_id, k.project_id,
       CASE WHEN o.path IS NOT NULL AND o.reason IS NULL THEN 'stored' ELSE 'rejected' END AS status,
       CASE WHEN o.path IS NULL THEN 'missing' ELSE o.reason END AS reason,
       CASE WHEN o.path IS NOT NULL AND o.reason IS NULL THEN o.frames END AS n_frames
FROM kept k LEFT JOIN outcome o ON o.path = 'landing/train/' || k.filename
