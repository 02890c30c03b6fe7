"""Evaluation of network outputs: losses and accuracy per run, decisions, label files."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ..functions import losses
from ..functions.keys import catalogue_number
from ..functions.targets import decide, one_hot
from ..operators.ordinal import running_totals
from ..sources.sinks import write_label_csv
from ..sources.tables import read_table
from ..session import job_dir, materialise
from .common import labelled_catalogue
from .logs import best_epochs, rate_at


def validation_rows(spark: SparkSession, root: str) -> DataFrame:
    """Validation outputs with two usable values, paired with the clip's expert label.

    Columns: run, filename, probs, stalled and the one-hot target ``y``; repeats count.
    """
    outputs = read_table(spark, root, "net_outputs").where(F.col("split") == "val")
    p = F.col("probs")
    usable = p.isNotNull() & (F.size(p) == 2) & ~F.isnan(F.get(p, 0)) & ~F.isnan(F.get(p, 1))
    usable = usable & F.get(p, 0).isNotNull() & F.get(p, 1).isNotNull()
    labels = labelled_catalogue(spark, root).select("filename", "stalled").where(F.col("stalled").isNotNull())
    rows = outputs.where(usable).join(labels, "filename")
    return rows.select("run", "filename", "probs", "stalled", one_hot("stalled").alias("y"))


def _per_run(rows: DataFrame, value, name: str) -> DataFrame:
    return rows.groupBy("run").agg(F.count(F.lit(1)).alias("n"), F.avg(value).alias(name))


def mean_squared_error(spark: SparkSession, root: str) -> DataFrame:
    """Per run: mean squared error of validation outputs against one-hot labels."""
    return _per_run(validation_rows(spark, root), losses.squared_error("y", "probs"), "mse")


def binary_cross_entropy(spark: SparkSession, root: str) -> DataFrame:
    """Per run: binary cross-entropy averaged over both output slots."""
    return _per_run(validation_rows(spark, root), losses.binary_cross_entropy("y", "probs"), "bce")


def categorical_cross_entropy(spark: SparkSession, root: str) -> DataFrame:
    """Per run: categorical cross-entropy, one term per clip."""
    return _per_run(validation_rows(spark, root), losses.categorical_cross_entropy("y", "probs"), "cce")


def focal_loss(spark: SparkSession, root: str) -> DataFrame:
    """Per run: focal loss (gamma 2, alpha 0.25) averaged over both output slots."""
    return _per_run(validation_rows(spark, root), losses.focal("y", "probs"), "focal")


def run_accuracy(rows: DataFrame) -> DataFrame:
    """Per run: row count, element-wise binary accuracy and arg-max accuracy."""
    return rows.groupBy("run").agg(
        F.count(F.lit(1)).alias("n"),
        F.avg(losses.binary_hits("y", "probs")).alias("binary_acc"),
        F.avg(losses.argmax_hit("stalled", "probs")).alias("categorical_acc"),
    )


def accuracy(spark: SparkSession, root: str) -> DataFrame:
    """Per run: validation accuracy under the binary and the categorical rule."""
    return run_accuracy(validation_rows(spark, root))


def threshold_curve(spark: SparkSession, root: str) -> DataFrame:
    """Per run and possible stall threshold: error counts and Matthews correlation, the best one marked.

    Among equal correlations the highest threshold is the best.
    """
    rows = validation_rows(spark, root).select("run", F.get("probs", 1).alias("threshold"), "stalled")
    per = rows.groupBy("run", "threshold").agg(
        F.count_if(F.col("stalled") == 1).alias("tp"), F.count_if(F.col("stalled") != 1).alias("fp")
    )
    per = materialise(per)
    part = -F.floor(F.least(F.greatest(F.col("threshold"), F.lit(0.0)), F.lit(1.0)) * 1024)
    called = running_totals(per, [F.col("threshold").desc()], ["tp", "fp"], part, by=["run"])
    totals = per.groupBy("run").agg(F.sum("tp").alias("__stalled"), F.sum("fp").alias("__flowing"))
    counts = called.join(totals, "run").select(
        "run", "threshold", "tp", "fp", (F.col("__stalled") - F.col("tp")).alias("fn"), (F.col("__flowing") - F.col("fp")).alias("tn")
    )
    curve = counts.withColumn("mcc", losses.matthews("tp", "fp", "fn", "tn"))
    best = curve.groupBy("run").agg(F.max(F.struct("mcc", "threshold"))["threshold"].alias("__best"))
    return curve.join(best, "run").withColumn("is_best", F.col("threshold") == F.col("__best")).drop("__best")


def best_run_report(spark: SparkSession, root: str) -> DataFrame:
    """Per configured run: settings, best validation epoch and loss, its rate, accuracy."""
    configs = read_table(spark, root, "run_configs")
    best = best_epochs(spark, root).select("run", F.col("epoch").alias("best_epoch"), F.col("val_loss").alias("best_val_loss"))
    acc = run_accuracy(validation_rows(spark, root)).select("run", F.col("n").alias("n_val"), "binary_acc")
    out = configs.join(best, "run", "left").join(acc, "run", "left")
    return out.select(
        "run",
        "lr_init",
        "fold",
        "loss_name",
        "best_epoch",
        "best_val_loss",
        F.when(F.col("best_epoch").isNotNull(), rate_at("best_epoch")).alias("lr_at_best"),
        F.coalesce(F.col("n_val"), F.lit(0)).cast("long").alias("n_val"),
        "binary_acc",
    )


def decide_labels(spark: SparkSession, root: str) -> DataFrame:
    """Every network output row with its 0/1 stalled decision."""
    outputs = read_table(spark, root, "net_outputs")
    return outputs.select("filename", "split", "run", "probs", decide("probs").alias("stalled"))


def test_outputs(spark: SparkSession, root: str) -> DataFrame:
    """Per test catalogue clip: how many test outputs name it and the output when single."""
    test = read_table(spark, root, "test_meta").select("filename")
    outputs = read_table(spark, root, "net_outputs").where(F.col("split") == "test")
    per_clip = outputs.groupBy("filename").agg(F.count(F.lit(1)).alias("__n"), F.first("probs").alias("__p"))
    joined = test.join(per_clip, "filename", "left")
    n = F.coalesce(F.col("__n"), F.lit(0)).cast("long")
    return joined.select("filename", n.alias("n_outputs"), F.when(n == 1, F.col("__p")).alias("probs"))


def _report_misaligned(aligned: DataFrame, path: str) -> None:
    aligned.where(F.col("n_outputs") != 1).select("filename", "n_outputs").write.mode("overwrite").parquet(path)


def align_predictions(spark: SparkSession, root: str) -> DataFrame:
    """One output per test clip; clips with zero or several outputs are reported, never picked."""
    out = job_dir(spark, "align_predictions")
    test_outputs(spark, root).write.mode("overwrite").parquet(f"{out}/aligned")
    aligned = spark.read.parquet(f"{out}/aligned")
    _report_misaligned(aligned, f"{out}/misaligned")
    return aligned


def write_submission_csv(spark: SparkSession, root: str) -> DataFrame:
    """The label file from network outputs, in test catalogue order, written as one CSV."""
    out = job_dir(spark, "submission")
    test_outputs(spark, root).write.mode("overwrite").parquet(f"{out}/aligned")
    aligned = spark.read.parquet(f"{out}/aligned")
    _report_misaligned(aligned, f"{out}/misaligned")
    labels = aligned.select("filename", decide("probs").alias("stalled"))
    write_label_csv(labels, f"{out}/labels_csv", order=catalogue_number("filename"))
    return labels.orderBy(catalogue_number("filename"))


def first_predicted_stalls(spark: SparkSession, root: str, n: int = 50) -> DataFrame:
    """The first ``n`` test clips in catalogue order whose single output calls them stalled."""
    from pyspark.sql import Window

    rows = test_outputs(spark, root).where(decide("probs") == 1)
    rows = rows.withColumn("__num", catalogue_number("filename"))
    top = rows.orderBy("__num", "filename").limit(n)
    ranked = top.withColumn("rank", F.row_number().over(Window.orderBy("__num", "filename")).cast("int"))
    return ranked.select("rank", "filename", F.get("probs", 1).alias("p_stalled"))
