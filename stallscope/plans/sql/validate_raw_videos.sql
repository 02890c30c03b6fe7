-- Header and length check of every landing file (re-uploads each get a row).
WITH v AS (
    SELECT path, modification_time, content, octet_length(content) AS size,
           octet_length(content) >= 4 AND content[1:4] = 'RVF1'::BLOB AS magic_ok
    FROM raw_videos
), h AS (
    SELECT *, magic_ok AND size >= 12 AS header_ok FROM v
), f AS (
    SELECT path, modification_time, content, size, magic_ok, header_ok,
           CASE WHEN header_ok THEN ('0x' || hex(content[6:6]) || hex(content[5:5]))::INTEGER END AS width,
           CASE WHEN header_ok THEN ('0x' || hex(content[8:8]) || hex(content[7:7]))::INTEGER END AS height,
           CASE WHEN header_ok THEN ('0x' || hex(content[10:10]) || hex(content[9:9]))::INTEGER END AS frames,
           CASE WHEN header_ok THEN ('0x' || hex(content[12:12]) || hex(content[11:11]))::INTEGER END AS fps100
    FROM h
)
SELECT path, modification_time,
       CASE WHEN NOT magic_ok THEN 'bad_magic' WHEN size < 12 THEN 'short_header'
            WHEN size <> 12 + frames::BIGINT * height * width * 3 THEN 'bad_length' END AS reason,
       width, height, frames, fps100 / 100.0 AS fps, coalesce(fps100 = 0, false) AS zero_rate
FROM f
