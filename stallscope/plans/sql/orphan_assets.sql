-- Landing and store files naming no catalogue clip.
WITH store AS (
    SELECT path, length, modification_time,
           CASE WHEN starts_with(path, 'store/') THEN split_part(path, '/', 2) END AS folder,
           regexp_extract(path, '[^/]*$') AS name
    FROM finished_clips
), assets AS (
    SELECT *, split_part(name, '.', 1) || '.mp4' AS filename,
           CASE WHEN strpos(name, '.') > 0 THEN substr(name, strpos(name, '.') + 1) END AS ext
    FROM store
), names AS (
    SELECT filename AS name, 'train' AS cat FROM video_meta UNION ALL SELECT filename, 'test' FROM test_meta
), files AS (
    SELECT DISTINCT 'landing' AS source, path, regexp_extract(path, '[^/]*$') AS name,
           CASE WHEN starts_with(path, 'landing/') THEN split_part(path, '/', 2) END AS cat
    FROM raw_videos
    UNION ALL
    SELECT 'store', path, filename,
           CASE WHEN folder IN ('flowing', 'stall') THEN 'train' WHEN folder = 'test' THEN 'test' END
    FROM assets
)
SELECT source, path, name FROM files f
WHERE NOT EXISTS (SELECT 1 FROM names n WHERE n.name = f.name AND n.cat = f.cat)
