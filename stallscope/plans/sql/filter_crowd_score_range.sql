-- Clips whose crowd score is not outside [0.6, 1.0].
SELECT vid_id, filename, crowd_score
FROM video_meta
WHERE crowd_score IS NULL OR isnan(crowd_score) OR crowd_score BETWEEN 0.6 AND 1.0
