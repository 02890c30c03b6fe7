-- One line per run, phase, epoch and batch: latest logging wins.
WITH res AS (
    SELECT run, phase, epoch, batch,
           arg_max(n, (logged_at, CASE WHEN isnan(loss) THEN 'Infinity'::DOUBLE ELSE loss END, isnan(loss), n, seconds)) AS n,
           arg_max(loss, (logged_at, CASE WHEN isnan(loss) THEN 'Infinity'::DOUBLE ELSE loss END, isnan(loss), n, seconds)) AS loss,
           arg_max(seconds, (logged_at, CASE WHEN isnan(loss) THEN 'Infinity'::DOUBLE ELSE loss END, isnan(loss), n, seconds)) AS seconds,
           max(logged_at) AS logged_at
    FROM train_steps GROUP BY run, phase, epoch, batch
)
SELECT run, phase, epoch, batch, n, loss, seconds, logged_at FROM res
