-- Catalogue clips per store folder holding a file for them.
WITH store AS (
    SELECT path, length, modification_time,
           CASE WHEN starts_with(path, 'store/') THEN split_part(path, '/', 2) END AS folder,
           regexp_extract(path, '[^/]*$') AS name
    FROM finished_clips
), assets AS (
    SELECT *, split_part(name, '.', 1) || '.mp4' AS filename,
           CASE WHEN strpos(name, '.') > 0 THEN substr(name, strpos(name, '.') + 1) END AS ext
    FROM store
)
SELECT DISTINCT m.vid_id, m.filename, a.folder FROM video_meta m JOIN assets a ON a.filename = m.filename
WHERE a.folder IN ('flowing', 'stall', 'test')
