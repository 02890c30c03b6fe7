"""Training-log jobs: the cleaned log, epoch summaries, running loss, best epochs, rates."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from ..functions.schedule import stepped_rate
from ..operators import history
from ..sources.tables import read_table


def resolve_training_log(spark: SparkSession, root: str) -> DataFrame:
    """One line per (run, phase, epoch, batch): repeats once, latest logging wins."""
    return history.resolve_log(read_table(spark, root, "train_steps")).select(*history.LOG_COLUMNS)


def epoch_summary(spark: SparkSession, root: str) -> DataFrame:
    """Per run and epoch: training and validation loss, weighted loss, time and batches."""
    lines = history.resolve_log(read_table(spark, root, "train_steps"))
    return history.epoch_summary(lines)


def running_loss(spark: SparkSession, root: str) -> DataFrame:
    """Per training batch: its global step and the epoch's running loss so far."""
    lines = history.resolve_log(read_table(spark, root, "train_steps"))
    return history.running_loss(lines)


def improving_epochs(spark: SparkSession, root: str) -> DataFrame:
    """Epochs whose validation loss beats every earlier epoch; the last one is kept."""
    return history.improving_epochs(epoch_summary(spark, root))


def best_epochs(spark: SparkSession, root: str) -> DataFrame:
    """Per run, the kept epoch: the last improving one, with its validation loss."""
    return improving_epochs(spark, root).where(F.col("is_best")).select("run", "epoch", "val_loss")


def learning_rate_schedule(spark: SparkSession, root: str) -> DataFrame:
    """Rate in force at each epoch of each configured run under stepped decay."""
    return history.learning_rates(read_table(spark, root, "run_configs"))


def rate_at(epoch: str | Column) -> Column:
    """Rate of the current run-config row at ``epoch``."""
    return stepped_rate("lr_init", "lr_decay", "decay_every", epoch)
