"""Caps, slices, balancing, folds, splits, epoch orders and batches.

Everything positional takes an explicit unique order and is computed from dense
ordinals (see ``ordinal``) and arithmetic, so results do not depend on partitioning.
"""

from __future__ import annotations

import math
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from .ordinal import running_totals, with_ordinal

# Largest side, in rows, that a join may broadcast after its size has been counted.
BROADCAST_ROWS = 2_000_000


def project_rank(column: str, order: Sequence[str]) -> Column:
    """0-based index of ``column`` in ``order``; NULL when unlisted."""
    expr = F.lit(None).cast("int")
    for i, value in reversed(list(enumerate(order))):
        expr = F.when(F.col(column) == F.lit(value), F.lit(i)).otherwise(expr)
    return expr


def cap_per_group(
    df: DataFrame,
    by: str,
    n: int,
    order_by: str,
    groups: Sequence[str] | None = None,
    rank_name: str = "rank_in_group",
    salt_buckets: int = 16,
) -> DataFrame:
    """The first ``n`` rows of each group by ``order_by`` (unique), with their rank.

    Rows of groups not in ``groups`` are dropped.  A hot group is split into
    ``salt_buckets`` hash slices; each slice keeps its own first ``n`` rows, and only
    those candidates (at most ``n`` per slice) meet in the final per-group ranking, so
    no task sorts a whole hot group.
    """
    if groups is not None:
        df = df.where(F.col(by).isin(list(groups)))
    salt = F.pmod(F.xxhash64(F.col(order_by)), F.lit(salt_buckets))
    sliced = df.withColumn("__salt", salt)
    w1 = Window.partitionBy(by, "__salt").orderBy(order_by)
    candidates = sliced.withColumn("__r", F.row_number().over(w1)).where(F.col("__r") <= n)
    w2 = Window.partitionBy(by).orderBy(order_by)
    ranked = candidates.withColumn(rank_name, F.row_number().over(w2) - 1).where(F.col(rank_name) < n)
    return ranked.drop("__salt", "__r").withColumn(rank_name, F.col(rank_name).cast("int"))


def slice_rows(df: DataFrame, lo: int, hi: int, order_by: str, name: str = "pos") -> DataFrame:
    """Rows at positions ``[lo, hi)`` of ``order_by`` order, with their position.

    A short slice uses a top-k (each task keeps at most ``hi`` rows); a long one
    numbers the whole order with range ordinals.
    """
    if hi <= lo:
        return with_ordinal(df.limit(0), order_by, name)
    if hi <= 100_000:
        top = df.orderBy(order_by).limit(hi)
        numbered = top.withColumn(name, (F.row_number().over(Window.orderBy(order_by)) - 1).cast("long"))
        return numbered.where(F.col(name) >= lo)
    numbered = with_ordinal(df, order_by, name)
    return numbered.where((F.col(name) >= lo) & (F.col(name) < hi))


def checked_broadcast(df: DataFrame, rows: int, limit: int = BROADCAST_ROWS) -> DataFrame:
    """``df`` marked for broadcast when its counted ``rows`` are within ``limit``."""
    return F.broadcast(df) if rows <= limit else df


def balance_cyclic(
    major: DataFrame,
    minor: DataFrame,
    order_by: Sequence[str | Column] | str,
    range_column: str | None = None,
    max_major: int | None = None,
    name: str = "pos",
    bounds: Sequence[float] | None = None,
) -> DataFrame:
    """Exactly one-to-one table: majority row i at ``2i``, minority row ``i mod m`` at ``2i+1``.

    Both inputs need the same columns.  Minority rows beyond the majority count are
    unused; an empty minority is an error.  One equi-join on ``i mod m``: the minority
    side is broadcast when its counted size allows.
    """
    cols = major.columns
    minor_numbered = with_ordinal(minor.select(*cols), order_by, "__j", range_column=range_column, bounds=bounds)
    m = minor_numbered.count()
    if m == 0:
        raise ValueError("cannot balance against an empty minority")
    major_numbered = with_ordinal(major.select(*cols), order_by, "__i", range_column=range_column, bounds=bounds)
    if max_major is not None:
        major_numbered = major_numbered.where(F.col("__i") < max_major)
    major_numbered = major_numbered.withColumn("__j", F.pmod(F.col("__i"), F.lit(m)))
    minor_side = minor_numbered.select("__j", F.struct(*cols).alias("__minor"))
    paired = major_numbered.select("__i", "__j", F.struct(*cols).alias("__major")).join(
        checked_broadcast(minor_side, m), "__j"
    )
    both = paired.select(
        F.explode(
            F.array(
                F.struct((F.col("__i") * 2).alias("__pos"), F.col("__major").alias("__row")),
                F.struct((F.col("__i") * 2 + 1).alias("__pos"), F.col("__minor").alias("__row")),
            )
        ).alias("__e")
    )
    return both.select(F.col("__e.__pos").cast("long").alias(name), "__e.__row.*")


def renumber(
    df: DataFrame, pos: str = "pos", name: str = "pos", bounds: Sequence[float] | None = None
) -> DataFrame:
    """Dense positions ``0..N-1`` keeping the order of ``pos``."""
    tmp = "__renumbered"
    out = with_ordinal(df, pos, tmp, bounds=bounds)
    if pos == name:
        out = out.drop(pos)
    return out.withColumnRenamed(tmp, name)


def fold_of(pos: Column, n_rows: int, k: int) -> Column:
    """Fold of a 0-based position among ``n_rows`` cut into ``k`` contiguous folds.

    The first ``n_rows mod k`` folds hold one extra row.
    """
    if k <= 0:
        raise ValueError("k must be positive")
    q, r = divmod(n_rows, k)
    big = r * (q + 1)
    if q == 0:
        return pos.cast("int")
    return F.when(pos < big, F.floor(pos / (q + 1))).otherwise(F.floor((pos - big) / q) + r).cast("int")


def assign_folds(df: DataFrame, k: int, pos: str = "pos", n_rows: int | None = None, name: str = "fold") -> DataFrame:
    """Add an unshuffled contiguous fold number ``0..k-1`` from dense positions."""
    if n_rows is None:
        n_rows = df.count()
    return df.withColumn(name, fold_of(F.col(pos), n_rows, k))


def fold_split(df: DataFrame, fold: int, k: int, column: str = "fold") -> tuple[DataFrame, DataFrame]:
    """(training rows, validation rows) for validation fold ``fold``."""
    if not 0 <= fold < k:
        raise ValueError("fold must be in [0, k)")
    return df.where(F.col(column) != fold), df.where(F.col(column) == fold)


def share_out(sizes: dict[int, int], k: int) -> dict[int, list[int]]:
    """How many groups of each size every one of ``k`` bins gets, so that bins hold about equally many rows.

    ``sizes`` counts the groups of each size.  Larger groups go first, each to the bin that is emptiest then.
    """
    load, shares = [0] * k, {}
    for size in sorted(sizes, reverse=True):
        n, low, high = sizes[size], min(load), max(load) + size * sizes[size]
        # Many groups of one size fill the bins up to a common level; the last few are dealt singly.
        while low < high:
            level = (low + high + 1) // 2
            low, high = (level, high) if sum(max(0, level - x) // size for x in load) <= n else (low, level - 1)
        share = [max(0, low - x) // size for x in load]
        load = [x + size * got for x, got in zip(load, share)]
        for _ in range(n - sum(share)):
            least = load.index(min(load))
            load[least] += size
            share[least] += 1
        shares[size] = share
    return shares


def grouped_folds(
    df: DataFrame,
    k: int,
    group: str = "filename",
    pos: str = "pos",
    name: str = "fold",
) -> DataFrame:
    """Folds in which all rows of one ``group`` value share a fold, as even as the groups allow.

    Only the number of groups of each size comes to the driver.  Groups of one size are numbered by
    first position, and each fold takes a range of them.
    """
    groups = df.groupBy(group).agg(F.count(F.lit(1)).alias("__size"), F.min(pos).alias("__first"))
    shares = share_out({r[0]: r[1] for r in groups.groupBy("__size").count().collect()}, k)
    ends = [(size, [sum(share[: i + 1]) for i in range(k)]) for size, share in shares.items()]
    table = F.broadcast(df.sparkSession.createDataFrame(ends, "__size long, __ends array<long>"))
    ranked = with_ordinal(groups, "__first", "__rank", partition_by=["__size"]).join(table, "__size")
    fold = F.size(F.filter("__ends", lambda end: end <= F.col("__rank")))
    return df.join(ranked.select(group, fold.cast("int").alias(name)), group, "left")


def hash_order(seed: int, *cols: str, tag: str | None = None) -> Column:
    """A repeatable pseudo-random 64-bit order key from a seed and key columns."""
    parts = [F.lit(seed)] + ([F.lit(tag)] if tag is not None else []) + [F.col(c) for c in cols]
    return F.xxhash64(*parts)


def holdout_split(
    df: DataFrame, frac: float, seed: int, key: str, name: str = "split", n_rows: int | None = None
) -> DataFrame:
    """Mark exactly ``ceil(frac * N)`` rows ``val`` and the rest ``train``.

    Held-out rows are those first in a seeded hash order of ``key`` (unique), so the
    split depends only on seed and rows, never on partitioning.  Not stratified.
    """
    if n_rows is None:
        n_rows = df.count()
    n_val = math.ceil(frac * n_rows - 1e-9)
    keyed = df.withColumn("__h", hash_order(seed, key))
    ranked = with_ordinal(keyed, ["__h", key], "__r", range_column="__h")
    return ranked.withColumn(name, F.when(F.col("__r") < n_val, "val").otherwise("train")).drop("__h", "__r")


def grouped_holdout(df: DataFrame, share: tuple[int, int], seed: int, group: str, n_rows: int, name: str = "split") -> DataFrame:
    """Mark about ``share`` (a fraction) of the ``n_rows`` rows ``val``, all rows of a ``group`` value alike.

    Groups are held out in a seeded hash order until the share is reached, so the count is over it
    by less than the rows of one group.
    """
    over, under = share
    sizes = df.groupBy(group).agg(F.count(F.lit(1)).alias("__n")).withColumn("__h", hash_order(seed, group))
    sizes = sizes.withColumn("__own", F.col("__n"))
    # The top ten bits of the hash cut its order into 1,024 parts.
    so_far = running_totals(sizes, [F.col("__h"), F.col(group)], ["__n"], F.shiftright("__h", 54))
    held = (F.col("__n") - F.col("__own")) * under < n_rows * over
    return df.join(so_far.select(group, F.when(held, "val").otherwise("train").alias(name)), group)


def epoch_orders(df: DataFrame, seed: int, epochs: Sequence[int], key: str = "pos", name: str = "order") -> DataFrame:
    """One permutation of ``key`` per epoch, a function of seed, epoch and key only."""
    rows = df.select(key, F.explode(F.array(*[F.lit(int(e)) for e in epochs])).alias("epoch"))
    keyed = rows.withColumn("__h", F.xxhash64(F.lit(seed), F.col("epoch"), F.col(key)))
    return with_ordinal(keyed, ["__h", key], name, partition_by=["epoch"], range_column="__h").drop("__h")


def assign_batches(df: DataFrame, size: int, pos: str = "pos", items: str = "filename") -> DataFrame:
    """Consecutive batches of ``size`` rows by dense position; the short last one is kept.

    One row per batch: ``batch``, ``n`` and ``items`` listed in slot order.  Each group
    holds at most ``size`` rows.
    """
    keyed = df.select(
        F.floor(F.col(pos) / size).cast("long").alias("batch"),
        F.pmod(F.col(pos), F.lit(size)).alias("__slot"),
        F.col(items),
    )
    grouped = keyed.groupBy("batch").agg(F.sort_array(F.collect_list(F.struct("__slot", items))).alias("__s"))
    return grouped.select(
        "batch",
        F.size("__s").cast("int").alias("n"),
        F.transform("__s", lambda s: s[items]).alias(f"{items}s"),
    )
