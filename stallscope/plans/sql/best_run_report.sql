-- Per run settings, best epoch and loss, its rate, accuracy.
WITH res AS (
    SELECT run, phase, epoch, batch,
           arg_max(n, (logged_at, CASE WHEN isnan(loss) THEN 'Infinity'::DOUBLE ELSE loss END, isnan(loss), n, seconds)) AS n,
           arg_max(loss, (logged_at, CASE WHEN isnan(loss) THEN 'Infinity'::DOUBLE ELSE loss END, isnan(loss), n, seconds)) AS loss,
           arg_max(seconds, (logged_at, CASE WHEN isnan(loss) THEN 'Infinity'::DOUBLE ELSE loss END, isnan(loss), n, seconds)) AS seconds,
           max(logged_at) AS logged_at
    FROM train_steps GROUP BY run, phase, epoch, batch
), summ AS (
    SELECT run, epoch,
           avg(loss) FILTER (WHERE phase = 'train') AS train_loss,
           sum(n * loss) FILTER (WHERE phase = 'train') / sum(n) FILTER (WHERE phase = 'train') AS train_weighted_loss,
           sum(seconds) FILTER (WHERE phase = 'train') AS train_seconds,
           CAST(count(*) FILTER (WHERE phase = 'train') AS BIGINT) AS train_batches,
           avg(loss) FILTER (WHERE phase = 'val') AS val_loss,
           sum(n * loss) FILTER (WHERE phase = 'val') / sum(n) FILTER (WHERE phase = 'val') AS val_weighted_loss,
           sum(seconds) FILTER (WHERE phase = 'val') AS val_seconds,
           CAST(count(*) FILTER (WHERE phase = 'val') AS BIGINT) AS val_batches
    FROM res GROUP BY run, epoch
), marked AS (
    SELECT run, epoch, val_loss,
           val_loss IS NOT NULL AND NOT isnan(val_loss) AS usable,
           min(CASE WHEN NOT isnan(val_loss) THEN val_loss END) OVER (PARTITION BY run ORDER BY epoch ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) AS prev
    FROM summ
), imp AS (
    SELECT run, epoch, val_loss FROM marked WHERE usable AND (prev IS NULL OR val_loss < prev)
), impb AS (
    SELECT run, epoch, val_loss, epoch = max(epoch) OVER (PARTITION BY run) AS is_best FROM imp
), lab AS (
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
SELECT c.run, c.lr_init, c.fold, c.loss_name, CAST(b.epoch AS INTEGER) AS best_epoch, b.val_loss AS best_val_loss,
       CASE WHEN b.epoch IS NOT NULL THEN c.lr_init * pow(c.lr_decay, floor(b.epoch / c.decay_every)) END AS lr_at_best,
       CAST(coalesce(a.n, 0) AS BIGINT) AS n_val, a.binary_acc
FROM run_configs c
LEFT JOIN (SELECT * FROM impb WHERE is_best) b ON b.run = c.run
LEFT JOIN acc a ON a.run = c.run
