-- Every decodable clip reordered from [T, H, W, C] to [C, T, H, W], byte by byte.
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
), b AS (
    SELECT split, filename, n AS t, height AS h, width AS w,
           regexp_extract_all(hex(content[13 : 12 + n * fb]), '..') AS px
    FROM ok WHERE frames > 0
)
SELECT split, filename, [3, t, h, w]::INTEGER[] AS shape,
       unhex(array_to_string(list_transform(range(3 * t * h * w), lambda o:
           px[((((o % (t * h * w)) // (h * w)) * h + (o % (h * w)) // w) * w + o % w) * 3 + o // (t * h * w) + 1]), ''))
           AS data
FROM b
