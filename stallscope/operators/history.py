"""Training history: clean the shipped batch log, then summarise it per epoch.

The shipped log repeats lines, ships some late and, after a resume, logs epochs again.
Resolution keeps one line per (run, phase, epoch, batch): the latest ``logged_at``,
then the larger loss with NaN counted largest (Spark's ordering of doubles).  It is
one partial aggregate (``max`` of a struct), so repeats collapse map-side.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from ..functions.schedule import stepped_rate

LOG_KEY = ["run", "phase", "epoch", "batch"]
LOG_COLUMNS = ["run", "phase", "epoch", "batch", "n", "loss", "seconds", "logged_at"]


def resolve_log(steps: DataFrame) -> DataFrame:
    """One line per (run, phase, epoch, batch): latest logging, larger loss on a tie."""
    best = F.max(F.struct("logged_at", "loss", "n", "seconds")).alias("__best")
    return steps.groupBy(*LOG_KEY).agg(best).select(
        *LOG_KEY, "__best.n", "__best.loss", "__best.seconds", "__best.logged_at"
    )


def epoch_summary(lines: DataFrame, phases: tuple[str, ...] = ("train", "val")) -> DataFrame:
    """Per (run, epoch) and phase: mean batch loss, size-weighted loss, seconds, batches.

    The plain mean weighs a short batch like a full one, as the training loop logged
    it; the weighted mean is ``sum(n * loss) / sum(n)``.  NaN losses propagate.
    """
    aggs = []
    for p in phases:
        in_p = F.col("phase") == p
        loss = F.when(in_p, F.col("loss"))
        aggs += [
            F.avg(loss).alias(f"{p}_loss"),
            (F.sum(F.when(in_p, F.col("n") * F.col("loss"))) / F.sum(F.when(in_p, F.col("n")))).alias(
                f"{p}_weighted_loss"
            ),
            F.sum(F.when(in_p, F.col("seconds"))).alias(f"{p}_seconds"),
            F.count_if(in_p).alias(f"{p}_batches"),
        ]
    return lines.groupBy("run", "epoch").agg(*aggs)


def running_loss(lines: DataFrame) -> DataFrame:
    """Per training batch: global step ``epoch * B + i`` and running ``sum(loss) / B``.

    ``B`` is the number of batches in that run's epoch.  Windows are partitioned by
    (run, epoch), so each task holds one epoch of one run.
    """
    train = lines.where(F.col("phase") == "train")
    epoch_w = Window.partitionBy("run", "epoch")
    upto = epoch_w.orderBy("batch").rowsBetween(Window.unboundedPreceding, 0)
    b = F.count(F.lit(1)).over(epoch_w)
    return train.select(
        "run",
        "epoch",
        "batch",
        (F.col("epoch").cast("long") * b + F.col("batch")).alias("global_step"),
        (F.sum("loss").over(upto) / b).alias("running_loss"),
    )


def improving_epochs(summary: DataFrame, metric: str = "val_loss", lower_is_better: bool = True) -> DataFrame:
    """Epochs whose ``metric`` strictly beats every earlier epoch of the run.

    NULL and NaN values never improve and are ignored as earlier values; a tie does
    not improve.  ``is_best`` marks the run's last improving epoch: the kept model.
    """
    m = F.col(metric)
    usable = m.isNotNull() & ~F.isnan(m)
    value = F.when(usable, m)
    before = Window.partitionBy("run").orderBy("epoch").rowsBetween(Window.unboundedPreceding, -1)
    prev = F.min(value).over(before) if lower_is_better else F.max(value).over(before)
    beats = (value < prev) if lower_is_better else (value > prev)
    marked = summary.select("run", "epoch", m.alias(metric), usable.alias("__usable"), prev.alias("__prev"), beats.alias("__beats"))
    improving = marked.where(F.col("__usable") & (F.col("__prev").isNull() | F.col("__beats")))
    last = F.max("epoch").over(Window.partitionBy("run"))
    return improving.select("run", "epoch", metric, (F.col("epoch") == last).alias("is_best"))


def learning_rates(configs: DataFrame) -> DataFrame:
    """One row per configured run and epoch in ``[start_epoch, end_epoch)`` with its rate."""
    epochs = F.when(
        F.col("end_epoch") > F.col("start_epoch"),
        F.sequence(F.col("start_epoch"), F.col("end_epoch") - 1),
    ).otherwise(F.array().cast("array<int>"))
    rows = configs.select("*", F.explode(epochs).alias("epoch"))
    return rows.select("run", "epoch", stepped_rate("lr_init", "lr_decay", "decay_every", "epoch").alias("lr"))
