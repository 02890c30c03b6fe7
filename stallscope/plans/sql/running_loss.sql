-- Global step and running loss per training batch.
WITH res AS (
    SELECT run, phase, epoch, batch,
           arg_max(n, (logged_at, CASE WHEN isnan(loss) THEN 'Infinity'::DOUBLE ELSE loss END, isnan(loss), n, seconds)) AS n,
           arg_max(loss, (logged_at, CASE WHEN isnan(loss) THEN 'Infinity'::DOUBLE ELSE loss END, isnan(loss), n, seconds)) AS loss,
           arg_max(seconds, (logged_at, CASE WHEN isnan(loss) THEN 'Infinity'::DOUBLE ELSE loss END, isnan(loss), n, seconds)) AS seconds,
           max(logged_at) AS logged_at
    FROM train_steps GROUP BY run, phase, epoch, batch
)
SELECT run, epoch, batch,
       CAST(epoch * count(*) OVER (PARTITION BY run, epoch) + batch AS BIGINT) AS global_step,
       sum(loss) OVER (PARTITION BY run, epoch ORDER BY batch ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW)
         / count(*) OVER (PARTITION BY run, epoch) AS running_loss
FROM res WHERE phase = 'train'
