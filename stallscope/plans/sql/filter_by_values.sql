-- Clips with tier1 true and a listed project.
SELECT vid_id, filename, url, project_id, num_frames, crowd_score, tier1
FROM video_meta
WHERE tier1 AND project_id IN ('A', 'C', 'D', 'E', 'F', 'G', 'H', 'I', 'J', 'K', 'L', 'M')
