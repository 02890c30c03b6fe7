-- Every network output with its 0/1 decision.
SELECT filename, split, run, probs,
       CAST(CASE WHEN probs IS NULL OR len(probs) < 1 OR probs[1] IS NULL OR isnan(probs[1]) THEN NULL
                 WHEN probs[1] >= 0.5 THEN 0 ELSE 1 END AS INTEGER) AS stalled
FROM net_outputs
