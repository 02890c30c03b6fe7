-- Header fields of the latest upload of every landing path; unreadable files give NULLs.
WITH latest AS (
    SELECT path, content FROM raw_videos
    QUALIFY row_number() OVER (PARTITION BY path ORDER BY modification_time DESC) = 1
), h AS (
    SELECT path, content, octet_length(content) AS size,
           octet_length(content) >= 12 AND content[1:4] = 'RVF1'::BLOB AS header_ok
    FROM latest
), f AS (
    SELECT path, size, header_ok,
           CASE WHEN header_ok THEN ('0x' || hex(content[6:6]) || hex(content[5:5]))::INTEGER END AS width,
           CASE WHEN header_ok THEN ('0x' || hex(content[8:8]) || hex(content[7:7]))::INTEGER END AS height,
           CASE WHEN header_ok THEN ('0x' || hex(content[10:10]) || hex(content[9:9]))::INTEGER END AS frames,
           CASE WHEN header_ok THEN ('0x' || hex(content[12:12]) || hex(content[11:11]))::INTEGER END AS fps100
    FROM h
), r AS (
    SELECT *, coalesce(header_ok AND size = 12 + frames::BIGINT * height * width * 3, false) AS readable FROM f
)
SELECT path, readable,
       CASE WHEN readable THEN width END AS width,
       CASE WHEN readable THEN height END AS height,
       CASE WHEN readable THEN frames END AS frames,
       CASE WHEN readable THEN fps100 / 100.0 END AS fps,
       CASE WHEN readable AND fps100 > 0 THEN frames / (fps100 / 100.0) END AS duration_sec
FROM r
