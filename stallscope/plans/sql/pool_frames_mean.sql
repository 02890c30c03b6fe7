-- Element-wise mean of each clip's usable frame vectors.
WITH frames AS (
    SELECT filename, frame_idx, first(vec) AS vec FROM frame_features GROUP BY filename, frame_idx
), usable AS (
    SELECT * FROM frames
    WHERE vec IS NOT NULL AND len(vec) = 16 AND NOT list_bool_or(list_transform(vec, lambda x: x IS NULL OR isnan(x)))
), slots AS (
    SELECT filename, frame_idx, i, vec[i + 1]::DOUBLE AS x FROM usable, range(16) AS t(i)
)
, m AS (SELECT filename, i, avg(x) AS v, count(*) AS n FROM slots GROUP BY filename, i)
SELECT filename, CAST(max(n) AS INTEGER) AS n_frames, list(v ORDER BY i) AS vec FROM m GROUP BY filename
