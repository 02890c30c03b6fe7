-- Fixed logistic model over pooled means: unit weights on slots 0 to 3, bias -2.
WITH frames AS (
    SELECT filename, frame_idx, first(vec) AS vec FROM frame_features GROUP BY filename, frame_idx
), usable AS (
    SELECT * FROM frames
    WHERE vec IS NOT NULL AND len(vec) = 16 AND NOT list_bool_or(list_transform(vec, lambda x: x IS NULL OR isnan(x)))
), slots AS (
    SELECT filename, frame_idx, i, vec[i + 1]::DOUBLE AS x FROM usable, range(16) AS t(i)
)
, m AS (SELECT filename, i, avg(x) AS v FROM slots GROUP BY filename, i)
, z AS (SELECT filename, sum(CASE WHEN i < 4 THEN v ELSE 0 END) - 2.0 AS z FROM m GROUP BY filename)
, p AS (SELECT filename, 1.0 / (1.0 + exp(-z)) AS p FROM z)
SELECT filename, [1.0 - p, p] AS probs, CASE WHEN 1.0 - p >= 0.5 THEN 0 ELSE 1 END AS stalled FROM p
