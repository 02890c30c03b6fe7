-- Per run and epoch: phase losses, time and batches of the cleaned log.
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
)
SELECT * FROM summ
