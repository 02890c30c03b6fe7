-- Finished tensor files of the clip store.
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
SELECT path, folder, filename, length, modification_time FROM assets WHERE ext = 'lzma'
