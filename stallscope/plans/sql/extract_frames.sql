-- One row per decoded frame (at most 200 per video) with its sample time and bytes.
WITH latest AS (
    SELECT path, content FROM raw_videos
    QUALIFY row_number() OVER (PARTITION BY path ORDER BY modification_time DESC) = 1
), f AS (
    SELECT path, content, octet_length(content) AS size,
           ('0x' || hex(content[6:6]) || hex(content[5:5]))::INTEGER AS width,
           ('0x' || hex(content[8:8]) || hex(content[7:7]))::INTEGER AS height,
           ('0x' || hex(content[10:10]) || hex(content[9:9]))::INTEGER AS frames,
           ('0x' || hex(content[12:12]) || hex(content[11:11]))::INTEGER AS fps100
    FROM latest
    WHERE octet_length(content) >= 12 AND content[1:4] = 'RVF1'::BLOB
), ok AS (
    SELECT *, split_part(path, '/', 2) AS split, split_part(path, '/', -1) AS filename,
           height * width * 3 AS fb, least(frames, 200) AS n
    FROM f WHERE size = 12 + frames::BIGINT * height * width * 3
)
SELECT filename, split, CAST(i AS INTEGER) AS frame_idx,
       CASE WHEN fps100 = 0 THEN NULL WHEN frames = 1 THEN 0.0
            ELSE i * (frames / (fps100 / 100.0)) / (frames - 1) END AS t_sec,
       height, width, 3 AS channels,
       content[13 + i * fb : 12 + (i + 1) * fb] AS pixels
FROM ok, range(n) AS t(i)
WHERE frames > 0
