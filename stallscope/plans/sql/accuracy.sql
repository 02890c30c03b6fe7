-- Per run binary and arg-max accuracy of validation outputs.
WITH lab AS (
    SELECT lower(regexp_replace(filename, '^\s+|\s+$', '', 'g')) AS k,
           min(stalled) AS lo, max(stalled) AS hi
    FROM stall_labels GROUP BY 1
), man AS (
    SELECT m.*, CAST(CASE WHEN l.lo = l.hi THEN l.lo END AS INTEGER) AS stalled,
           coalesce(l.lo <> l.hi, false) AS has_conflict
    FROM video_meta m
    LEFT JOIN lab l ON lower(regexp_replace(m.filename, '^\s+|\s+$', '', 'g')) = l.k
), v AS (
    SELECT o.run, o.filename, o.probs, m.stalled,
           CASE WHEN m.stalled = 0 THEN [1.0, 0.0]::DOUBLE[] ELSE [0.0, 1.0]::DOUBLE[] END AS y
    FROM net_outputs o JOIN man m ON o.filename = m.filename
    WHERE o.split = 'val' AND o.probs IS NOT NULL AND len(o.probs) = 2
      AND o.probs[1] IS NOT NULL AND o.probs[2] IS NOT NULL
      AND NOT isnan(o.probs[1]) AND NOT isnan(o.probs[2]) AND m.stalled IS NOT NULL
), acc AS (SELECT run, CAST(count(*) AS BIGINT) AS n,
       avg((CAST((probs[1] > 0.5) = (y[1] = 1) AS DOUBLE) + CAST((probs[2] > 0.5) = (y[2] = 1) AS DOUBLE)) / 2) AS binary_acc,
       avg(CAST((CASE WHEN probs[2] > probs[1] THEN 1 ELSE 0 END) = stalled AS DOUBLE)) AS categorical_acc
FROM v GROUP BY run)
SELECT * FROM acc
