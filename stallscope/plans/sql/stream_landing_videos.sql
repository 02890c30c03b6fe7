-- One row per landing path: first upload time, catalogue membership and the decode outcome.
WITH x AS (SELECT 1
), up AS (
    SELECT path, content FROM raw_videos
    QUALIFY row_number() OVER (PARTITION BY path ORDER BY modification_time ASC) = 1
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
), seen AS (
    SELECT path, min(modification_time) AS first_seen FROM raw_videos GROUP BY path
), names AS (
    SELECT filename, 'train' AS split FROM video_meta UNION SELECT filename, 'test' FROM test_meta
)
SELECT s.path, split_part(s.path, '/', -1) AS filename,
       CASE WHEN starts_with(s.path, 'landing/') THEN split_part(s.path, '/', 2) END AS split, s.first_seen,
       EXISTS (SELECT 1 FROM names n WHERE n.filename = split_part(s.path, '/', -1)
                                       AND n.split = split_part(s.path, '/', 2)) AS in_catalogue,
       CASE WHEN o.reason IS NULL THEN 'decoded' ELSE 'rejected' END AS status, o.reason,
       CASE WHEN o.reason IS NULL THEN o.frames END AS n_frames,
       CASE WHEN o.reason IS NULL THEN o.width END AS width,
       CASE WHEN o.reason IS NULL THEN o.height END AS height
FROM seen s JOIN outcome o USING (path)
