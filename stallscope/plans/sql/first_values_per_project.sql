-- First usable value of each column per project.
SELECT project_id,
       min(vid_id) AS vid_id,
       arg_min(filename, vid_id) FILTER (WHERE filename IS NOT NULL) AS filename,
       arg_min(url, vid_id) FILTER (WHERE url IS NOT NULL) AS url,
       arg_min(num_frames, vid_id) FILTER (WHERE num_frames IS NOT NULL) AS num_frames,
       arg_min(crowd_score, vid_id) FILTER (WHERE crowd_score IS NOT NULL AND NOT isnan(crowd_score)) AS crowd_score,
       arg_min(tier1, vid_id) FILTER (WHERE tier1 IS NOT NULL) AS tier1
FROM video_meta WHERE project_id IS NOT NULL GROUP BY project_id
