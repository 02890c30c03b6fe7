-- Shape, largest byte, mean byte and byte count of every decodable clip.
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
, bytes AS (
    SELECT split, filename, [n, height, width, 3]::INTEGER[] AS shape,
           list_transform(regexp_extract_all(hex(content[13 : 12 + n * fb]), '..'), lambda x: ('0x' || x)::INTEGER) AS b
    FROM ok WHERE frames > 0
)
SELECT split, filename, shape, list_max(b) AS max_pixel, list_avg(b) AS mean_pixel, CAST(len(b) AS BIGINT) AS n_bytes
FROM bytes
