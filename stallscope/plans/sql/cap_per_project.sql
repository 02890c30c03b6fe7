-- First 3500 rows per listed project in cap order.
WITH r AS (
    SELECT vid_id, filename, project_id,
           row_number() OVER (PARTITION BY project_id ORDER BY vid_id) - 1 AS rk,
           list_position(['A', 'C', 'D', 'E', 'F', 'G', 'H', 'I', 'J', 'K', 'M', 'L'], project_id) AS pr
    FROM video_meta WHERE project_id IN ('A', 'C', 'D', 'E', 'F', 'G', 'H', 'I', 'J', 'K', 'L', 'M')
)
SELECT CAST(row_number() OVER (ORDER BY pr, vid_id) - 1 AS BIGINT) AS out_pos, vid_id, filename, project_id,
       CAST(rk AS INTEGER) AS rank_in_project
FROM r WHERE rk < 3500
