-- Attention pooling with w = 0.1 everywhere, b = 0 and eps = 1e-7.
WITH frames AS (
    SELECT filename, frame_idx, first(vec) AS vec FROM frame_features GROUP BY filename, frame_idx
), usable AS (
    SELECT * FROM frames
    WHERE vec IS NOT NULL AND len(vec) = 16 AND NOT list_bool_or(list_transform(vec, lambda x: x IS NULL OR isnan(x)))
), slots AS (
    SELECT filename, frame_idx, i, vec[i + 1]::DOUBLE AS x FROM usable, range(16) AS t(i)
)
, e AS (SELECT filename, frame_idx, exp(tanh(sum(x * 0.1))) AS e FROM slots GROUP BY filename, frame_idx)
, z AS (SELECT filename, sum(e) AS z FROM e GROUP BY filename)
, s AS (
    SELECT slots.filename, i, sum(e.e * x) AS s FROM slots JOIN e USING (filename, frame_idx) GROUP BY slots.filename, i
)
SELECT s.filename, list(s.s / (z.z + 1e-7) ORDER BY i) AS vec FROM s JOIN z USING (filename) GROUP BY s.filename, z.z
