-- Latest landing file of every tier1 clip of project A; found is false without a file.
WITH latest AS (
    SELECT path, length, content FROM raw_videos
    QUALIFY row_number() OVER (PARTITION BY path ORDER BY modification_time DESC) = 1
)
SELECT m.filename, m.vid_id, l.path IS NOT NULL AS found, l.length, l.content
FROM video_meta m LEFT JOIN latest l ON l.path = 'landing/train/' || m.filename
WHERE m.tier1 AND m.project_id = 'A'
