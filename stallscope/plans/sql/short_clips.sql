-- Clips with fewer than 60 claimed frames, or none claimed.
SELECT vid_id, filename, num_frames, num_frames IS NULL AS is_missing
FROM video_meta WHERE num_frames IS NULL OR num_frames < 60
