"""The tree of shared beginnings of conversations, built by halves as in van Emde Boas layouts.

A sequence of turns is cut at half its greatest length.  What stands before the cut belongs to one
upper tree, what follows to a lower tree below the cut.  Sequences that agree up to there share that
piece from then on, and all pieces, upper and lower, are halved again in one step.  After log2(length)
steps each piece is one node.  Totals of lower trees are then added to the nodes above their cuts: of
two nodes, one below the other, exactly one cut lies between them where they part.

No task gathers the members of a node: pieces that agree are counted before they are sent on.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator
from functools import reduce

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from .corpus import map_batches, saved

#: Conversation ids are joined in runs of 2**13 values before they are hashed.
RUN_BITS = 13


def _paths(conversations: DataFrame) -> DataFrame:
    """conv_id and ``path``: the root and each turn, named by a digest of all turns up to there, with the turn's code points."""
    role, text = (lambda t, c: F.coalesce(t[c], F.lit(""))), "text"
    key = F.transform("turns", lambda t: F.unhex(F.md5(F.concat(F.length(role(t, "role")), F.lit(":"), role(t, "role"), role(t, text)).cast("binary"))))
    width = F.transform("turns", lambda t: F.length(role(t, text)).cast("long"))

    def name(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            names, sizes, starts = [], [], [0]
            for keys, widths in zip(batch.column(1), batch.column(2)):
                so_far = hashlib.md5()
                names.append(so_far.digest())
                sizes.append(0)
                for key in keys.as_py() or ():
                    so_far.update(key)
                    names.append(so_far.digest())
                sizes += widths.as_py() or ()
                starts.append(len(names))
            turns = pa.StructArray.from_arrays([pa.array(names, pa.binary()), pa.array(sizes, pa.int64())], ["name", "width"])
            yield pa.RecordBatch.from_arrays([batch.column(0), pa.ListArray.from_arrays(pa.array(starts, pa.int32()), turns)], ["conv_id", "path"])

    rows = conversations.select(F.col("conv_id").cast("long").alias("conv_id"), key.alias("key"), width.alias("width"))
    return map_batches(rows, name, "conv_id long, path array<struct<name: binary, width: long>>")


def _merged(pieces: DataFrame) -> DataFrame:
    """Pieces that end at the same node are the same turns; count their conversations."""
    same = [F.any_value(c).alias(c) for c in ("path", "depth", "parent", "cuts")]
    end = F.element_at("path", -1)["name"]
    return pieces.groupBy(end.alias("end")).agg(*same, F.max("upper").alias("upper"), F.sum("n").alias("n"), F.min("least").alias("least"))


def _halved(pieces: DataFrame, half: int) -> DataFrame:
    """Cut each piece after ``half`` nodes; lower pieces remember the nodes that they were cut from."""
    longer, cut = F.size("path") > half, F.get("path", F.lit(half - 1))["name"]
    upper = F.struct(F.slice("path", 1, half).alias("path"), "depth", "parent", "cuts", longer.alias("upper"))
    lower = F.struct(
        F.slice("path", half + 1, half).alias("path"), (F.col("depth") + half).alias("depth"), cut.alias("parent"),
        F.array_append("cuts", cut).alias("cuts"), F.lit(False).alias("upper"),
    )
    parts = F.explode(F.when(longer, F.array(upper, lower)).otherwise(F.array(upper)))
    return _merged(pieces.select("n", "least", parts.alias("part")).select("n", "least", "part.*"))


def _member_digests(ends: DataFrame) -> DataFrame:
    """SHA-256 of the ids (end, conv_id) that end at each node, ascending and joined by commas.

    Ids are joined run by run; the runs of a node then pass one by one, so memory stays bounded.
    """
    runs = ends.groupBy("end", F.shiftright("conv_id", RUN_BITS).alias("run")).agg(F.array_join(F.sort_array(F.collect_list("conv_id")).cast("array<string>"), ",").alias("ids"))

    def digest(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        now, so_far = None, hashlib.sha256()
        for batch in batches:
            done = []
            for end, ids in zip(batch.column(0).to_pylist(), batch.column(1).to_pylist()):
                if end != now:
                    done.append((now, so_far.hexdigest()))
                    now, so_far = end, hashlib.sha256(ids.encode())
                else:
                    so_far.update(b"," + ids.encode())
            done = [d for d in done if d[0] is not None]
            yield pa.RecordBatch.from_arrays([pa.array([d[i] for d in done], t) for i, t in enumerate((pa.binary(), pa.string()))], ["end", "digest"])
        if now is not None:
            yield pa.RecordBatch.from_arrays([pa.array([now], pa.binary()), pa.array([so_far.hexdigest()])], ["end", "digest"])

    return map_batches(runs.repartition("end").sortWithinPartitions("end", "run").select("end", "ids"), digest, "end binary, digest string")


def _none(column: str) -> Column:
    return F.coalesce(column, F.lit(0)).cast("long").alias(column)


def prefix_trie(conversations: DataFrame) -> DataFrame:
    """One row for each distinct beginning of the conversations (conv_id, ``turns`` with role and text).

    Columns: conv_id (least member), depth (turns), parent_conv_id, n_convs (members), n_children,
    n_leaves (childless nodes below or at it), saved_tokens (code points that need not be encoded
    again where members share turns, over all nodes below and at it) and ends_sha256 (of the ids of
    conversations that end there).  A member is a conversation that begins so; the root has depth 0.

    Null roles and texts are empty.  Null or empty ``turns`` count at the root only.  conv_id must be
    unique; rows without one are ignored, as are other columns.  No row gives no node.  A conversation's turns
    travel together, as 24 bytes each.
    """
    paths = saved(_paths(conversations.where(F.col("conv_id").isNotNull())), "trie-paths")
    longest = paths.agg(F.max(F.size("path"))).first()[0] or 1
    start = paths.select("path", F.lit(0).alias("depth"), F.lit(None).cast("binary").alias("parent"), F.array().cast("array<binary>").alias("cuts"),
                         F.lit(False).alias("upper"), F.lit(1).cast("long").alias("n"), F.col("conv_id").alias("least"))
    pieces, half, above = saved(_merged(start), "trie-pieces"), 1 << (longest - 1).bit_length() >> 1, []
    while half:
        pieces = saved(_halved(pieces, half), "trie-pieces")
        above.append(pieces.where("upper").select("end", F.transform("path", lambda node: node["name"]).alias("path")))
        half //= 2

    children = pieces.where(F.col("parent").isNotNull()).groupBy(F.col("parent").alias("end")).agg(F.count(F.lit(1)).alias("n_children"))
    nodes = pieces.withColumn("width", F.col("path")[0]["width"]).join(children, "end", "left").select(
        "end", "parent", "depth", "cuts", "n", "least", _none("n_children"),
        F.col("n_children").isNull().cast("long").alias("n_leaves"), ((F.col("n") - 1) * F.col("width")).alias("saved_tokens"),
    )
    nodes = saved(nodes, "trie-nodes")
    own = nodes.select("end", "n_leaves", "saved_tokens")
    if above:
        sums = [F.sum(c).alias(c) for c in ("n_leaves", "saved_tokens")]
        below = nodes.select(F.explode("cuts").alias("end"), "n_leaves", "saved_tokens").groupBy("end").agg(*sums)
        grafted = reduce(DataFrame.unionByName, above).join(below, "end").select(F.explode("path").alias("end"), "n_leaves", "saved_tokens")
        own = own.unionByName(grafted).groupBy("end").agg(*sums)
    ends = _member_digests(paths.select(F.element_at("path", -1)["name"].alias("end"), "conv_id"))
    parents = nodes.select(F.col("end").alias("parent"), F.col("least").alias("parent_conv_id"))
    rows = nodes.drop("n_leaves", "saved_tokens").join(own, "end").join(ends, "end", "left").join(parents, "parent", "left")
    return rows.select(
        F.col("least").alias("conv_id"), F.col("depth").cast("long").alias("depth"), "parent_conv_id", F.col("n").alias("n_convs"), "n_children",
        "n_leaves", "saved_tokens", F.coalesce("digest", F.lit(hashlib.sha256().hexdigest())).alias("ends_sha256"),
    )
