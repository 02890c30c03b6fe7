-- Orange pixels of every decoded frame (colour read with red and blue swapped), the
-- two-pixel widened mask inside the frame, and its bounding box.
WITH latest AS (
    SELECT path, content FROM raw_videos
    QUALIFY row_number() OVER (PARTITION BY path ORDER BY modification_time DESC) = 1
), f AS (
    SELECT path, content, octet_length(content) AS size,
           ('0x' || hex(content[6:6]) || hex(content[5:5]))::INTEGER AS width,
           ('0x' || hex(content[8:8]) || hex(content[7:7]))::INTEGER AS height,
           ('0x' || hex(content[10:10]) || hex(content[9:9]))::INTEGER AS frames
    FROM latest
    WHERE octet_length(content) >= 12 AND content[1:4] = 'RVF1'::BLOB
), ok AS (
    SELECT split_part(path, '/', -1) AS filename, content, width, height, frames, height * width * 3 AS fb
    FROM f WHERE size = 12 + frames::BIGINT * height * width * 3 AND frames > 0
), fr AS (
    SELECT filename, CAST(i AS INTEGER) AS frame_idx, width, height,
           hex(content[13 + i * fb : 12 + (i + 1) * fb]) AS hx
    FROM ok, range(least(frames, 200)) AS t(i)
), px AS (
    SELECT filename, frame_idx, width, height, CAST(p % width AS INTEGER) AS x, CAST(p // width AS INTEGER) AS y,
           ('0x' || substr(hx, p * 6 + 5, 2))::INTEGER AS rr,   -- stored blue, read as red
           ('0x' || substr(hx, p * 6 + 3, 2))::INTEGER AS gg,
           ('0x' || substr(hx, p * 6 + 1, 2))::INTEGER AS bb    -- stored red, read as blue
    FROM fr, range(width * height) AS t(p)
), hsv AS (
    SELECT *, greatest(rr, gg, bb) AS v, greatest(rr, gg, bb) - least(rr, gg, bb) AS d FROM px
), hue AS (
    SELECT *,
           CASE WHEN d = 0 THEN 0.0
                WHEN v = rr THEN 60.0 * (gg - bb) / d
                WHEN v = gg THEN 120.0 + 60.0 * (bb - rr) / d
                ELSE 240.0 + 60.0 * (rr - gg) / d END AS h,
           CASE WHEN v > 0 THEN 255.0 * d / v ELSE 0.0 END AS s
    FROM hsv
), orange AS (
    SELECT filename, frame_idx, width, height, x, y FROM hue
    WHERE round_even(CASE WHEN h < 0 THEN h + 360.0 ELSE h END / 2.0, 0) % 180 BETWEEN 100 AND 110
      AND round_even(s, 0) BETWEEN 120 AND 255 AND v BETWEEN 150 AND 255
), wide AS (
    SELECT DISTINCT filename, frame_idx, x + dx AS x, y + dy AS y
    FROM orange, range(-2, 3) AS a(dx), range(-2, 3) AS b(dy)
    WHERE x + dx BETWEEN 0 AND width - 1 AND y + dy BETWEEN 0 AND height - 1
), o AS (SELECT filename, frame_idx, count(*) AS n FROM orange GROUP BY ALL
), w AS (
    SELECT filename, frame_idx, count(*) AS n, min(x) AS xmin, min(y) AS ymin, max(x) AS xmax, max(y) AS ymax
    FROM wide GROUP BY ALL
)
SELECT fr.filename, fr.frame_idx, o.n IS NOT NULL AS has_outline,
       CAST(coalesce(o.n, 0) AS INTEGER) AS n_orange, CAST(coalesce(w.n, 0) AS INTEGER) AS n_widened,
       CAST(w.xmin AS INTEGER) AS xmin, CAST(w.ymin AS INTEGER) AS ymin,
       CAST(w.xmax AS INTEGER) AS xmax, CAST(w.ymax AS INTEGER) AS ymax
FROM fr LEFT JOIN o USING (filename, frame_idx) LEFT JOIN w USING (filename, frame_idx)
