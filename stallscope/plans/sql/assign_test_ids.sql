-- Dense 0-based position of each test clip in catalogue order.
SELECT CAST(row_number() OVER (ORDER BY CAST(regexp_extract(filename, '^(\d+)', 1) AS BIGINT), filename) - 1 AS BIGINT) AS vid_id,
       filename
FROM test_meta
