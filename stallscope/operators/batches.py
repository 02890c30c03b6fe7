"""Shuffled batches of model samples, made from stored clips and written for a network that trains elsewhere."""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from ..sources.store import with_clips
from .ordinal import with_ordinal

#: Places of one clip that a task fills from one reading of the clip, and samples it hands on at a time.
PLACES, HANDED_ON = 64, 8


def shuffle_into_batches(rows: DataFrame, size: int, seed: int, epoch: int, split: str = "split", key: str = "pos") -> DataFrame:
    """Add ``batch`` and ``slot``, both from 0: each ``split`` shuffled and cut into batches of ``size`` rows.

    The last batch of a split may be shorter.  The order depends on seed, epoch and ``key`` (unique) alone.
    """
    keyed = rows.withColumn("__h", F.xxhash64(F.lit(seed), F.lit(epoch), F.col(key)))
    placed = with_ordinal(keyed, ["__h", key], "__at", partition_by=[split], range_column="__h")
    batch, slot = F.floor(F.col("__at") / size).cast("long"), F.pmod("__at", F.lit(size)).cast("int")
    return placed.withColumns({"batch": batch, "slot": slot}).drop("__h", "__at")


def make_samples(places: DataFrame, clips: DataFrame, prepare: Callable[[np.ndarray], np.ndarray], frames: int) -> DataFrame:
    """A sample for each row of ``places`` (``filename``, ``cohort``, ``pos`` and more) from the stored ``clips``.

    ``prepare`` turns the first ``frames`` frames of a clip, ``[T, H, W, C]``, into as many frames of
    floats; zero frames fill the sample up.  Adds ``n_real`` (frames before filling), ``mean``, ``shape`` and
    ``values``.  Stored clips stay in their buckets.  A clip with many places is prepared once for every
    ``PLACES`` of them, and these shares are separate rows, so none grows with the repetitions.
    """
    from ..session import prepare_python_stages

    prepare_python_stages(places.sparkSession)
    fields = [f for f in places.schema.fields if f.name != "cohort"]
    made = [T.StructField("n_real", T.IntegerType()), T.StructField("mean", T.DoubleType()),
            T.StructField("shape", T.ArrayType(T.IntegerType())), T.StructField("values", T.ArrayType(T.FloatType()))]
    schema = T.StructType([*fields, *made])

    def run(batches: Iterator) -> Iterator:
        import pyarrow as pa

        for batch in batches:
            for shape, data, rows in zip(*batch.columns):
                real = prepare(np.frombuffer(data.as_buffer(), np.uint8).reshape(shape.as_py())[:frames])
                sample = np.zeros((frames, *real.shape[1:]), np.float32)
                sample[: len(real)] = real
                for start in range(0, len(rows.values), HANDED_ON):
                    part = rows.values.slice(start, HANDED_ON)
                    n = len(part)
                    lists = [
                        pa.ListArray.from_arrays(pa.array(np.arange(n + 1) * len(x), pa.int32()), pa.array(np.tile(x, n)))
                        for x in (np.array(sample.shape, np.int32), sample.reshape(-1))
                    ]
                    numbers = [pa.array([len(real)] * n, pa.int32()), pa.array([float(sample.mean(dtype=np.float64))] * n)]
                    yield pa.RecordBatch.from_arrays([*part.flatten(), *numbers, *lists], schema.names)

    # A hash deals the places of a clip over its shares.
    often = places.groupBy("filename").agg(F.ceil(F.count(F.lit(1)) / PLACES).alias("__shares"))
    shared = places.join(often, "filename").withColumn("__share", F.pmod(F.xxhash64("pos"), F.col("__shares")))
    index = shared.groupBy("filename", "cohort", "__share").agg(F.collect_list(F.struct(*[f.name for f in fields])).alias("places"))
    joined = with_clips(index, clips.select("filename", "cohort", "shape", "data"))
    return joined.select("shape", "data", "places").mapInArrow(run, schema)


def write_batches(samples: DataFrame, path: str) -> None:
    """Write samples as Parquet, a folder for each ``split``; a batch lies in one file, in order of ``slot``."""
    together = samples.repartition("split", "batch").sortWithinPartitions("split", "batch", "slot")
    together.write.option("compression", "zstd").partitionBy("split").parquet(path)
