"""Stall classifiers on pooled clip features, fitted and scored with MLlib.

Fitting is distributed (MLlib aggregates gradients across executors).  The epoch
loop warm-starts each epoch from the previous weights, records training and
validation loss, saves every epoch's model and keeps the one that validates best; a
rerun resumes from the last saved epoch.  Cross-validation records each (setting,
fold) result as it finishes, so a stopped run redoes only the missing fits.
"""

from __future__ import annotations

import hashlib
import json
from collections.abc import Sequence
from concurrent.futures import ThreadPoolExecutor
from dataclasses import dataclass

from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.classification import LogisticRegression, MultilayerPerceptronClassifier
from pyspark.ml.feature import StandardScaler
from pyspark.ml.functions import array_to_vector, vector_to_array
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ..functions.losses import EPS
from ..session import path_exists, touch, write_text
from ..sources.snapshot import content_digest

FEATURES = "features"
# Rows of pooled clip features per partition when fitting.  Each solver iteration is one
# distributed aggregation, so partitions are sized to the data, not to the cluster.
ROWS_PER_PARTITION = 250_000


def right_sized(df: DataFrame) -> DataFrame:
    """``df`` cached in as many partitions as its counted rows need.

    The rows move once they are made: were partitions only merged, one task would do the joins and
    aggregations behind many of them.
    """
    n = df.count()
    parts = max(1, -(-n // ROWS_PER_PARTITION))
    if parts < df.rdd.getNumPartitions():
        df = df.repartition(parts)
    df = df.cache()
    df.count()
    return df


def with_features(df: DataFrame, vec: str = "vec") -> DataFrame:
    """``df`` with the MLlib vector column ``features`` made from the array ``vec``."""
    return df.withColumn(FEATURES, array_to_vector(F.col(vec)))


def p_stalled() -> F.Column:
    """Probability of the stalled class from an MLlib ``probability`` column."""
    return F.get(vector_to_array(F.col("probability")), 1)


@dataclass
class EpochFit:
    """The kept model and the per-epoch history of a fit."""

    model: PipelineModel
    best_epoch: int
    history: DataFrame


def rows_digest(df: DataFrame) -> str:
    """Hex digest of the rows of ``df``, whatever their order; its ``features`` vectors count by value."""
    values = df.withColumn(FEATURES, vector_to_array(FEATURES))
    return hashlib.sha256(content_digest(values).encode()).hexdigest()[:24]


def _scaler(train: DataFrame) -> PipelineModel:
    scaler = StandardScaler(inputCol=FEATURES, outputCol="scaled", withMean=True, withStd=True)
    return Pipeline(stages=[scaler]).fit(train)


def fit_epochs(
    spark: SparkSession,
    train: DataFrame,
    val: DataFrame,
    model_dir: str,
    epochs: int = 5,
    iters_per_epoch: int = 8,
    label: str = "stalled",
    seed: int = 42,
    start: PipelineModel | None = None,
) -> EpochFit:
    """Softmax regression fitted epoch by epoch, keeping the epoch with the lowest validation loss.

    ``train`` and ``val`` carry ``features`` and the 0/1 ``label``.  Each epoch runs
    ``iters_per_epoch`` solver iterations from the previous epoch's weights.  Epoch
    models go to ``model_dir/epoch=<n>``, losses to ``model_dir/history``; epochs
    already saved there are loaded instead of refitted.  With ``start``, a model fitted here before, the
    first epoch goes on from its weights and scaling, and ``start`` itself is kept if no epoch does better.
    """
    train = right_sized(train.select(FEATURES, F.col(label).cast("double").alias("label")))
    val = right_sized(val.select(FEATURES, F.col(label).cast("double").alias("label")))
    # Saved epochs are reused only for the same features and labels.
    model_dir = f"{model_dir}/{rows_digest(train)}-{rows_digest(val)}"
    if start is not None:
        model_dir += "-" + hashlib.sha256(start.stages[-1].weights.toArray().tobytes()).hexdigest()[:16]
    scaler_path = f"{model_dir}/scaler"
    if start is not None:
        scaler = PipelineModel(stages=start.stages[:-1])
    elif path_exists(spark, scaler_path):
        scaler = PipelineModel.load(scaler_path)
    else:
        scaler = _scaler(train)
        scaler.write().overwrite().save(scaler_path)
    strain, sval = scaler.transform(train), scaler.transform(val)
    history = []
    weights = None
    best = (float("inf"), -1, None)
    if start is not None:
        model = PipelineModel(stages=start.stages[-1:])
        weights, losses = model.stages[0].weights, _losses(model, strain, sval)
        history.append((-1, *losses))
        best = (losses[1] if losses[1] == losses[1] else losses[0], -1, model)
        epochs = 0 if train.isEmpty() else epochs
    for epoch in range(epochs):
        path = f"{model_dir}/epoch={epoch}"
        if path_exists(spark, f"{path}/_DONE"):
            model = PipelineModel.load(f"{path}/model")
        else:
            mlp = MultilayerPerceptronClassifier(
                featuresCol="scaled", labelCol="label", layers=[_width(strain), 2], maxIter=iters_per_epoch,
                seed=seed, solver="l-bfgs",
            )
            if weights is not None:
                mlp.setInitialWeights(weights)
            model = PipelineModel(stages=[mlp.fit(strain)])
            model.write().overwrite().save(f"{path}/model")
            touch(spark, f"{path}/_DONE")
        weights = model.stages[0].weights
        tl, vl = _losses(model, strain, sval)
        history.append((epoch, tl, vl))
        # An empty validation set (tiny tables) has no loss; then training loss decides.
        key = vl if vl == vl else tl
        if best[2] is None or key < best[0]:
            best = (key, epoch, model)
    hist = spark.createDataFrame(history, "epoch int, train_loss double, val_loss double")
    hist.write.mode("overwrite").parquet(f"{model_dir}/history")
    kept = PipelineModel(stages=list(scaler.stages) + list(best[2].stages))
    kept.write().overwrite().save(f"{model_dir}/best")
    train.unpersist()
    val.unpersist()
    return EpochFit(kept, best[1], spark.read.parquet(f"{model_dir}/history"))


def _losses(model: PipelineModel, train: DataFrame, val: DataFrame) -> tuple[float, float]:
    """Training and validation log loss of ``model`` in one pass over both sets."""
    both = train.withColumn("__val", F.lit(False)).unionByName(val.withColumn("__val", F.lit(True)))
    scored = model.transform(both).withColumn("p_stalled", p_stalled())
    q = F.least(F.greatest(F.col("p_stalled"), F.lit(EPS)), F.lit(1.0 - EPS))
    term = -(F.col("label") * F.log(q) + (1 - F.col("label")) * F.log(1 - q))
    row = scored.agg(F.avg(F.when(~F.col("__val"), term)), F.avg(F.when(F.col("__val"), term))).first()
    nan = float("nan")
    return (float(row[0]) if row[0] is not None else nan), (float(row[1]) if row[1] is not None else nan)


def _width(df: DataFrame) -> int:
    return len(df.select("scaled").first()[0])


def score(model: PipelineModel, df: DataFrame) -> DataFrame:
    """``df`` with ``p_stalled`` from ``model`` (all other columns kept)."""
    cols = df.columns
    return model.transform(df).select(*cols, p_stalled().alias("p_stalled"))


def cross_validate(
    spark: SparkSession,
    clips: DataFrame,
    results_dir: str,
    settings: Sequence[float] = (0.0, 0.01, 0.1),
    k: int = 10,
    label: str = "stalled",
    parallelism: int = 8,
) -> DataFrame:
    """Per fold: accuracy, binary cross-entropy and size for the setting with the best mean loss.

    ``clips`` carries ``features``, ``label`` and ``fold`` (0 to k-1).  The setting is
    the L2 strength of a standardised logistic regression.  Every (setting, fold)
    result is written to its own folder under ``results_dir`` when it finishes;
    finished pairs are not refitted.  The chosen setting is refitted on all clips and saved to
    ``results_dir/best``.
    """
    data = right_sized(clips.select(FEATURES, F.col(label).cast("double").alias("label"), "fold"))
    # Recorded fits are reused only for the same features, labels and folds.
    results_dir = f"{results_dir}/{rows_digest(data)}"
    res_path = f"{results_dir}/results"

    def pair_path(reg: float, fold: int) -> str:
        return f"{res_path}/setting={reg}/fold={fold}.json"

    def pipeline(reg: float) -> Pipeline:
        # Logistic regression standardises features internally; coefficients come back unscaled.
        lr = LogisticRegression(featuresCol=FEATURES, labelCol="label", regParam=reg, maxIter=100, standardization=True)
        return Pipeline(stages=[lr])

    def run(pair):
        reg, fold = pair
        model = pipeline(reg).fit(data.where(F.col("fold") != fold))
        scored = model.transform(data.where(F.col("fold") == fold)).withColumn("p_stalled", p_stalled())
        q = F.least(F.greatest(F.col("p_stalled"), F.lit(EPS)), F.lit(1.0 - EPS))
        bce = -(F.col("label") * F.log(q) + (1 - F.col("label")) * F.log(1 - q))
        hit = (F.when(F.col("p_stalled") > 0.5, 1.0).otherwise(0.0) == F.col("label")).cast("double")
        m = scored.agg(F.count(F.lit(1)).alias("n"), F.avg(hit).alias("accuracy"), F.avg(bce).alias("bce")).first()
        record = {"setting": reg, "fold": fold, "n": m["n"], "accuracy": m["accuracy"], "bce": m["bce"]}
        write_text(spark, pair_path(reg, fold), json.dumps(record))

    pairs = [(float(s), f) for s in settings for f in range(k)]
    todo = [p for p in pairs if not path_exists(spark, pair_path(*p))]
    with ThreadPoolExecutor(max_workers=parallelism) as pool:
        list(pool.map(run, todo))
    schema = "setting double, fold int, n long, accuracy double, bce double"
    results = spark.read.schema(schema).json([pair_path(*p) for p in pairs])
    means = results.groupBy("setting").agg(F.avg("bce").alias("mean_bce"))
    chosen = means.orderBy("mean_bce", "setting").first()["setting"]
    pipeline(chosen).fit(data).write().overwrite().save(f"{results_dir}/best")
    data.unpersist()
    out = results.where(F.col("setting") == chosen)
    return out.select(F.col("fold").cast("int").alias("fold"), F.col("n").cast("long").alias("n"), "accuracy", "bce")
