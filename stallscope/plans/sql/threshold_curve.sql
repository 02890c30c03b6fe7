-- Per run and distinct validation output: errors and Matthews correlation with that output as threshold.
WITH lab AS (
    SELECT lower(regexp_replace(filename, '^\s+|\s+$', '', 'g')) AS k,
           min(stalled) AS lo, max(stalled) AS hi
    FROM stall_labels GROUP BY 1
), v AS (
    SELECT o.run, o.probs[2] AS threshold, l.lo AS stalled
    FROM net_outputs o JOIN video_meta m ON o.filename = m.filename
    JOIN lab l ON lower(regexp_replace(m.filename, '^\s+|\s+$', '', 'g')) = l.k
    WHERE o.split = 'val' AND len(o.probs) = 2 AND l.lo = l.hi
      AND o.probs[1] IS NOT NULL AND o.probs[2] IS NOT NULL
      AND NOT isnan(o.probs[1]) AND NOT isnan(o.probs[2])
), t AS (
    SELECT DISTINCT run, threshold FROM v
), c AS (
    SELECT t.run, t.threshold,
           count(*) FILTER (v.threshold >= t.threshold AND v.stalled = 1) AS tp,
           count(*) FILTER (v.threshold >= t.threshold AND v.stalled = 0) AS fp,
           count(*) FILTER (v.threshold < t.threshold AND v.stalled = 1) AS fn,
           count(*) FILTER (v.threshold < t.threshold AND v.stalled = 0) AS tn
    FROM t JOIN v ON t.run = v.run GROUP BY 1, 2
), s AS (
    SELECT *, sqrt((tp + fp)::DOUBLE * (tp + fn)::DOUBLE * (tn + fp)::DOUBLE * (tn + fn)::DOUBLE) AS root FROM c
), m AS (
    SELECT run, threshold, tp, fp, fn, tn,
           CASE WHEN root = 0 THEN 0.0 ELSE (tp::DOUBLE * tn::DOUBLE - fp::DOUBLE * fn::DOUBLE) / root END AS mcc
    FROM s
)
SELECT *, row_number() OVER (PARTITION BY run ORDER BY mcc DESC, threshold DESC) = 1 AS is_best FROM m
