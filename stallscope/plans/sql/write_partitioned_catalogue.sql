-- The catalogue as written and read back.
SELECT vid_id, filename, url, project_id, num_frames, crowd_score, tier1 FROM video_meta
