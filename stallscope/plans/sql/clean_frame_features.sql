-- One row per clip frame: its vector, whether it is usable (16 values, no NULL or NaN) and copies.
SELECT filename, frame_idx, first(vec) AS vec,
       coalesce(first(vec) IS NOT NULL AND len(first(vec)) = 16
                AND NOT list_bool_or(list_transform(first(vec), lambda x: x IS NULL OR isnan(x))), false) AS usable,
       CAST(count(*) AS BIGINT) AS n_copies
FROM frame_features GROUP BY filename, frame_idx
