"""Mix sources to target weights by capped water-filling, with repetitions counted in words.

Every source asks for a share of the mix by its weight, but none may be repeated more than
``most`` times.  Sources over that limit are clamped to it and what they leave is shared out among
the others by weight, until no source is over.  A source that should be read 1.4 times gives all
its documents once and, in a seeded order, further documents until two fifths of its words are
reached; the last of these is cut, so each source meets its target to the word.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from .corpus import read_documents, saved

_GAP, _WORD = r"[\x20\x09-\x0D]", r"[^\x20\x09-\x0D]"


def water_fill(sizes: Sequence[int], weights: Sequence[float], total: float, most: float) -> list[float]:
    """Split ``total`` by ``weights`` so that no part exceeds ``most`` times its size."""
    parts, open_ = [0.0] * len(sizes), {i for i, size in enumerate(sizes) if size}
    while open_:
        level = (total - sum(parts)) / sum(weights[i] for i in open_)
        over = {i for i in open_ if weights[i] * level > most * sizes[i]}
        for i in over or open_:
            parts[i] = most * sizes[i] if over else weights[i] * level
        open_ = open_ - over if over else set()
    return parts


def measure(docs: DataFrame, id_column: str, text_column: str, seed: int) -> DataFrame:
    """Add ``size`` (words of the text) and ``__draw``, a seeded number that orders equal rows alike."""
    words = F.coalesce(F.regexp_count(text_column, F.lit(f"{_WORD}+")), F.lit(0)).cast("long")
    return docs.withColumn("size", words).withColumn("__draw", F.xxhash64(F.lit(seed), id_column, F.md5(F.coalesce(text_column, F.lit("")))))


def plan_sources(rows: DataFrame, weights: Sequence[float], amount: float, most: float, pieces: int = 1024) -> DataFrame:
    """One row for each source of ``rows`` (``__source``, ``size``, ``__draw``): how much of it the mix takes.

    ``whole`` repetitions of everything, one more of rows whose draw is below ``border``, and
    ``part`` words of those at it.  The draws of a source are cut into ``pieces`` ranges that are
    summed first, so a source with most rows is never in one task.
    """
    spark = rows.sparkSession
    totals = [(row[0], row[1]) for row in rows.groupBy("__source").agg(F.sum("size")).collect()]
    totals.sort(key=lambda t: (t[0] is None, t[0]))
    targets = water_fill([n for _, n in totals], [weights[i % len(weights)] for i in range(len(totals))], amount * sum(n for _, n in totals), most)
    plan = []
    for (source, n), target in zip(totals, targets):
        words = round(target)
        plan.append((source, n, target, words // n if n else 0, words % n if n else 0))
    kind = rows.schema["__source"].dataType.simpleString()
    sources = F.broadcast(spark.createDataFrame(plan, f"__source {kind}, source_size long, target double, whole long, rest long"))
    # Rows with the same draw are copies of one row and count as one unit.
    piece = F.shiftrightunsigned("__draw", 54) % pieces
    units = rows.groupBy("__source", "__draw").agg(F.sum("size").alias("n"), F.count("*").alias("copies")).withColumn("piece", piece)
    sums = units.groupBy("__source", "piece").agg(F.sum("n").alias("n"))
    earlier = Window.partitionBy("__source").orderBy("piece").rowsBetween(Window.unboundedPreceding, -1)
    starts = sums.withColumn("start", F.coalesce(F.sum("n").over(earlier), F.lit(0)))
    starts = starts.alias("p").join(sources.alias("s"), F.col("p.__source").eqNullSafe(F.col("s.__source")))
    cut = starts.where((F.col("start") <= F.col("rest")) & (F.col("rest") < F.col("start") + F.col("p.n")))
    cut = F.broadcast(cut.select(F.col("p.__source").alias("source"), F.col("p.piece").alias("at"), "start", "rest"))
    inside = units.join(cut, F.col("__source").eqNullSafe(F.col("source")) & (F.col("piece") == F.col("at")))
    running = F.col("start") + F.coalesce(F.sum("n").over(Window.partitionBy("source").orderBy("__draw").rowsBetween(Window.unboundedPreceding, -1)), F.lit(0))
    border = inside.withColumn("run", running).where((F.col("run") <= F.col("rest")) & (F.col("rest") < F.col("run") + F.col("n")))
    border = border.select(F.col("source"), F.col("piece").alias("border_piece"), F.col("__draw").alias("border"), F.floor((F.col("rest") - F.col("run")) / F.col("copies")).alias("part"))
    return sources.join(F.broadcast(border), F.col("__source").eqNullSafe(F.col("source")), "left").drop("source", "rest")


def allot(rows: DataFrame, plan: DataFrame, pieces: int = 1024) -> DataFrame:
    """Add ``source_size``, ``target`` and ``taken`` (words the mix takes, repeats counted) to measured rows."""
    plan = F.broadcast(plan.withColumnRenamed("__source", "__of"))
    here = F.struct(F.shiftrightunsigned("__draw", 54) % pieces, F.col("__draw"))
    there = F.struct("border_piece", "border")
    more = F.when(F.col("border").isNull(), 0).when(here < there, F.col("size")).when(F.col("__draw") == F.col("border"), F.col("part")).otherwise(0)
    joined = rows.join(plan, F.col("__source").eqNullSafe(F.col("__of")))
    return joined.withColumn("taken", (F.col("size") * F.col("whole") + more).cast("long")).drop("__of", "whole", "border_piece", "border", "part")


def mix(
    docs: DataFrame, weights: Sequence[float] = (5, 2, 1), amount: float = 1.5, most: float = 2.0, seed: int = 1,
    id_column: str = "doc_id", source_column: str = "source", text_column: str = "text",
) -> DataFrame:
    """The mixed corpus: rows of ``docs``, repeated or left out as the plan says, same columns.

    Sources are ordered by name, null last, and take ``weights`` in turn; the mix has ``amount``
    times all words.  A document taken in part keeps its first words.  Texts without words are
    worth nothing to the mix and leave it.  An empty table stays empty.  Further columns may have any name.
    """
    inputs = docs.select(F.struct("*").alias("__row"), F.col(id_column).alias("__id"), F.col(text_column).alias("__text"), F.col(source_column).alias("__source"))
    rows = measure(inputs, "__id", "__text", seed)
    plan = plan_sources(saved(rows.select("__source", "size", "__draw"), "mix-sizes"), weights, amount, most)
    taken = allot(rows, plan).where("taken > 0")
    each = taken.withColumn("__words", F.explode(F.expr(
        "concat(array_repeat(size, int(taken div greatest(size, 1))), filter(array(taken % greatest(size, 1)), x -> x > 0))")))
    words = F.regexp_extract_all("__text", F.lit(f"{_GAP}*{_WORD}+"), F.lit(0))
    head = F.array_join(F.slice(words, F.lit(1), F.col("__words").cast("int")), "")
    text = F.when(F.col("__words") == F.col("size"), F.col("__text")).otherwise(head)
    return each.select(*((text if name == text_column else F.col("__row").getField(name)).alias(name) for name in docs.columns))


def mix_documents(spark: SparkSession, folder: str) -> DataFrame:
    """How many words of each document the mix of all documents takes."""
    docs = read_documents(spark, folder).select("doc_id", F.col("source").alias("__source"), "text")
    rows = saved(measure(docs, "doc_id", "text", 1).drop("text"), "mix-sizes")
    return allot(rows, plan_sources(rows, (5, 2, 1), 1.5, 2.0)).select("doc_id", "size", "source_size", "target", "taken")
