"""Near-duplicate texts: ProbMinHash signatures, banding, and exact verification.

A text is a weighted set of five-word shingles.  Each shingle sends arrivals of a Poisson process whose
rate is its weight; every signature slot keeps the earliest arrival it gets, and a shingle stops as
soon as it is later than all slots, so a text costs little more than one look at each shingle.  Two
signatures agree in a slot with the probability Jaccard similarity of their texts.

Equal texts are one node from the start, however many copies there are.  Nodes that share a band of
their signatures are candidates.  Most links are found without looking at pairs: the leader of a bucket is the node that
shares most bands with others, which is the likeliest original of a group of edited copies, and each
node is compared with one leader.  Linked nodes become a class.

Nodes that still share a band with another class are then gathered by their rarest shingles.  Of two texts
with similarity t, each has one of the other's shingles among its rarest 1 - t and one more, so every link
that is left lies in such a group, while texts with no more than a common passage do not meet.  Each group is
compared in blocks.  A link needs an exact similarity of the shingle sets of at least the threshold.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from .blocks import SPACE, Block, mix, signed, spans, text_blocks
from .corpus import map_batches, read_documents, saved

WINDOW = 5
BANDS, ROWS = 24, 4
#: Texts of a bucket, on average, that one side of a block holds.
BLOCK = 256
#: Bits of the filter that tells which texts are candidates; a fuller one only lets more texts through.
FILTER_BITS = 1 << 27
_STEP = np.uint64(0x9E3779B97F4A7C15)


def node_of(text_column: str) -> Column:
    """The node of a text: a 64-bit hash, the same for equal texts and for null and empty ones."""
    return F.xxhash64(F.coalesce(F.col(text_column), F.lit("")))


def shingles(block: Block) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Text number, key and count of each text's distinct shingles, in this order.

    A text with fewer words than the window has one shingle of all its words; an empty text has none.
    """
    words = spans(block, SPACE)
    number = np.bincount(words.text, minlength=block.last - block.first)
    first = np.cumsum(number) - number
    place = np.arange(len(words.key)) - first[words.text]
    begins = np.flatnonzero((place == 0) | (place + WINDOW <= number[words.text]))
    keys, padded = np.zeros(len(begins), np.uint64), np.concatenate([words.key, np.zeros(WINDOW, np.uint64)])
    for i in range(WINDOW):
        inside = place[begins] + i < number[words.text[begins]]
        keys = mix(keys + np.where(inside, padded[begins + i], np.uint64(0)) + _STEP)
    order = np.lexsort((keys, words.text[begins]))
    text, keys = words.text[begins][order], keys[order]
    new = np.ones(len(keys), bool)
    new[1:] = (keys[1:] != keys[:-1]) | (text[1:] != text[:-1])
    at = np.flatnonzero(new)
    return text[at], keys[at], np.diff(at, append=len(keys))


def signatures(text: np.ndarray, keys: np.ndarray, weight: np.ndarray, texts: int, slots: int = BANDS * ROWS) -> np.ndarray:
    """ProbMinHash signatures: for each text and slot, the key of the shingle that arrived first."""
    earliest, owner = np.full(texts * slots, np.inf), np.zeros(texts * slots, np.uint64)
    state, time = keys.copy(), np.zeros(len(keys))
    while len(keys):
        state = mix(state + _STEP)
        time = time - np.log((state >> np.uint64(11)).astype(np.float64) * 2.0**-53 + 2.0**-54) / weight
        slot = text * slots + (mix(state) % np.uint64(slots)).astype(np.int64)
        np.minimum.at(earliest, slot, time)
        won = earliest[slot] == time
        owner[slot[won]] = keys[won]
        live = time < earliest.reshape(texts, slots).max(1)[text]
        text, keys, weight, state, time = text[live], keys[live], weight[live], state[live], time[live]
    return owner.reshape(texts, slots)


def _sketch(batches):
    for batch in batches:
        for block in text_blocks(batch.column(1)):
            text, keys, count = shingles(block)
            found = signatures(text, keys, 1 + np.log(count), block.last - block.first).reshape(-1, BANDS, ROWS)
            bands = np.broadcast_to(np.arange(1, BANDS + 1, dtype=np.uint64), found.shape[:2])
            for i in range(ROWS):
                bands = mix(bands * _STEP + found[:, :, i])
            full = np.isin(np.arange(len(found)), text)
            lists = pa.ListArray.from_arrays(pa.array(np.concatenate([[0], np.cumsum(full * BANDS)]), pa.int32()), pa.array(signed(bands[full].ravel())))
            yield pa.RecordBatch.from_arrays([batch.column(0).slice(block.first, len(found)), lists], ["node", "bands"])


def _candidate_filter(members: DataFrame) -> np.ndarray:
    """Bits of all member nodes, as 64-bit words; its size does not depend on the data."""
    bit = F.pmod("node", F.lit(FILTER_BITS))
    words = members.select(F.shiftright(bit, 6).alias("word"), F.expr(f"shiftleft(1L, int(pmod(node, {FILTER_BITS}) % 64))").alias("bit"))
    rows = words.groupBy("word").agg(F.bit_or("bit").alias("bits")).toPandas()
    bits = np.zeros(FILTER_BITS // 64, np.int64)
    bits[rows["word"].to_numpy(np.int64)] = rows["bits"].to_numpy(np.int64)
    return bits


def _shingle_sets(texts: DataFrame, members: DataFrame) -> DataFrame:
    """``node`` and the upper halves of its sorted shingle keys, packed, for every node of ``members``."""
    shared = texts.sparkSession.sparkContext.broadcast(_candidate_filter(members))

    def pack(batches):
        bits, sent = shared.value, set()
        for batch in batches:
            node = batch.column(0).to_numpy()
            place = node % FILTER_BITS
            wanted = (bits[place >> 6] >> (place & 63)) & 1 == 1
            wanted &= [n not in sent for n in node.tolist()]
            wanted[np.setdiff1d(np.arange(len(node)), np.unique(node, return_index=True)[1])] = False
            if len(sent) > 1 << 20:
                sent.clear()
            sent.update(node[wanted].tolist())
            left = batch.filter(pa.array(wanted))
            for block in text_blocks(left.column(1)):
                text, keys, _ = shingles(block)
                parts = np.split((keys >> np.uint64(32)).astype(np.uint32), np.searchsorted(text, np.arange(1, block.last - block.first)))
                yield pa.record_batch([left.column(0).slice(block.first, len(parts)), pa.array([x.tobytes() for x in parts], pa.binary())], ["node", "keys"])

    return map_batches(texts, pack, "node long, keys binary").groupBy("node").agg(F.first("keys").alias("keys"))


def _verified(pairs: DataFrame, sets: DataFrame, threshold: float) -> DataFrame:
    """Those ``pairs`` (``root``, ``to``, ``a``, ``b``) where nodes ``a`` and ``b`` have at least the similarity ``threshold``."""

    def compare(batches):
        for batch in batches:
            keep = []
            for one, two in zip(batch.column(2), batch.column(3)):
                one, two = np.frombuffer(one.as_py(), np.uint32), np.frombuffer(two.as_py(), np.uint32)
                both = len(np.intersect1d(one, two, assume_unique=True))
                keep.append(both >= threshold * (len(one) + len(two) - both))
            yield pa.RecordBatch.from_arrays(batch.columns[:2], ["root", "to"]).filter(pa.array(keep, pa.bool_()))

    one, two = sets.select(F.col("node").alias("a"), F.col("keys").alias("keys_a")), sets.select(F.col("node").alias("b"), F.col("keys").alias("keys_b"))
    both = pairs.join(one, "a").join(two, "b").select("root", "to", "keys_a", "keys_b")
    return map_batches(both, compare, f"root {_ROOT}, to {_ROOT}")


#: A class is named by its leading node; classes are ordered by how many candidates that node has.
_ROOT = "struct<shared:bigint,node:bigint>"


def _follow(parents: DataFrame) -> DataFrame:
    """``root`` and ``to``, the end of the path that begins there, for links that all lead upwards."""
    while True:
        further = parents.select(F.col("root").alias("via"), F.col("to").alias("end"))
        parents = saved(parents.join(further, F.col("to") == F.col("via"), "left").select("root", F.coalesce("end", "to").alias("to"), F.col("end").isNotNull().alias("moved")), "paths")
        if parents.where("moved").isEmpty():
            return parents.select("root", "to")
        parents = parents.select("root", "to")


def _one_link_each(links: DataFrame) -> DataFrame:
    """The same classes from one link per root: a root with several ends ties them to the greatest of these."""
    while True:
        best = links.groupBy("root").agg(F.max("to").alias("best"), F.count("*").alias("n"))
        if best.where("n > 1").isEmpty():
            return best.select("root", F.col("best").alias("to"))
        tied = F.array(F.struct("root", F.col("best").alias("to")), F.struct(F.col("to").alias("root"), F.col("best").alias("to")))
        links = saved(links.join(best, "root").select(F.inline(tied)).where("root < to").distinct(), "links")


def _rare_shingles(sets: DataFrame, threshold: float) -> DataFrame:
    """``bucket``, a shingle, and ``node`` for the shingles of each node (``node``, ``keys``) of which similar nodes share one.

    These are its rarest ones; shingles that no other node has are left out.
    """

    def unpack(batches):
        for batch in batches:
            keys = [np.frombuffer(k.as_py(), np.uint32) for k in batch.column(1)]
            node = np.repeat(batch.column(0).to_numpy(), [len(k) for k in keys])
            yield pa.RecordBatch.from_arrays([pa.array(node), pa.array(np.concatenate(keys or [[]]).astype(np.int64))], ["node", "key"])

    each = map_batches(sets.select("node", "keys"), unpack, "node long, key long")
    often = each.groupBy("key").agg(F.count("*").alias("n")).where("n > 1")
    ranked = F.sort_array(F.collect_list(F.struct(F.coalesce("n", F.lit(1)).alias("n"), "key"))).alias("keys")
    nodes = each.join(often, "key", "left").groupBy("node").agg(ranked)
    needed = F.size("keys") - F.ceil(threshold * F.size("keys") - 1e-9).cast("int") + 1
    first = F.filter(F.slice("keys", 1, needed), lambda k: k["n"] > 1)
    return nodes.select(F.explode(F.transform(first, lambda k: k["key"])).alias("bucket"), "node")


def _blocks(members: DataFrame, roots: DataFrame) -> DataFrame:
    """``cell``, ``node`` and ``root``, where every two candidates of different classes share a cell.

    The largest class of a bucket is never set against itself, so a few texts outside it cost one more
    look at each of its texts.
    """
    current = members.select("bucket", "node").join(roots, "node")
    sizes = current.groupBy("bucket", "root").agg(F.count("*").alias("n"), F.bit_xor(F.xxhash64("node")).alias("nodes"))
    mixed = sizes.groupBy("bucket").agg(F.max(F.struct("n", "root")).alias("main"), F.sum("n").alias("total"), F.bit_xor("nodes").alias("nodes"))
    mixed = mixed.where("total > main.n").groupBy("nodes", "total", "main").agg(F.min("bucket").alias("bucket")).drop("nodes")
    own, zero = F.col("root") == F.col("main.root"), F.lit(0).cast("long")
    mains, others = F.ceil(F.col("main.n") / BLOCK), F.ceil((F.col("total") - F.col("main.n")) / BLOCK)
    at = F.pmod(F.xxhash64("node"), F.when(own, mains).otherwise(others))
    across = F.transform(
        F.sequence(zero, F.when(own, others).otherwise(mains) - 1),
        lambda other: F.xxhash64("bucket", F.lit("across"), F.when(own, at).otherwise(other), F.when(own, other).otherwise(at)),
    )
    among = F.transform(F.sequence(zero, others - 1), lambda other: F.xxhash64("bucket", F.lit("among"), F.least(at, other), F.greatest(at, other)))
    cells = F.when(F.col("total") <= BLOCK, F.array("bucket")).when(own, across).otherwise(F.concat(across, among))
    return current.join(mixed, "bucket").select("node", "root", F.explode(cells).alias("cell"))


def block_links(label: np.ndarray, keys: list[np.ndarray], threshold: float) -> list[tuple[int, int]]:
    """Pairs of places that tie together all classes (``label``) with a pair of similar shingle sets."""
    size = np.array([len(x) for x in keys])
    owner = np.repeat(np.arange(len(keys)), size)
    _, column, times = np.unique(np.concatenate(keys), return_inverse=True, return_counts=True)
    shared = times[column] > 1
    owner, column = owner[shared], column[shared]
    first = np.searchsorted(owner, np.arange(len(keys) + 1))
    links, label = [], label.copy()
    for i in np.flatnonzero(label != np.bincount(label).argmax()):
        mark = np.zeros(len(times), bool)
        mark[column[first[i] : first[i + 1]]] = True
        both = np.bincount(owner[mark[column]], minlength=len(keys))
        for j in np.flatnonzero((both >= threshold * (size + size[i] - both)) & (label != label[i])):
            if label[j] != label[i]:
                links.append((i, j))
                label[label == label[j]] = label[i]
    return links


def _remaining_links(members: DataFrame, roots: DataFrame, sets: DataFrame, threshold: float) -> DataFrame:
    """Links (``root``, ``to``) between all classes that have a similar pair of candidates."""
    mixed = members.join(roots, "node").groupBy("bucket").agg(F.min("root").alias("least"), F.max("root").alias("most")).where("least <> most")
    open_nodes = members.join(mixed, "bucket", "left_semi").select("node").distinct()
    left = saved(sets.join(open_nodes, "node", "left_semi"), "open-sets")
    members = saved(_rare_shingles(left, threshold), "rare-shingles")

    def links_of(parts):
        root = pa.concat_arrays([part.column(1) for part in parts])
        label = np.unique(root.field("node").to_numpy(), return_inverse=True)[1]
        keys = [np.frombuffer(x, np.uint32) for part in parts for x in part.column(2).to_pylist()]
        links = np.array(block_links(label, keys, threshold), np.int64).reshape(-1, 2)
        if len(links):
            yield pa.RecordBatch.from_arrays([root.take(pa.array(links[:, i])) for i in (0, 1)], ["root", "to"])

    def compare(batches):
        held, last = [], None
        for batch in batches:
            cell = batch.column(0).to_numpy()
            starts = np.flatnonzero(np.diff(cell, prepend=cell[:1] - 1))
            for start, end in zip(starts, [*starts[1:], len(cell)]):
                if held and cell[start] != last:
                    yield from links_of(held)
                    held = []
                held.append(batch.slice(start, end - start))
                last = cell[start]
        if held:
            yield from links_of(held)

    filled = saved(_blocks(members, roots), "blocks").join(left, "node").select("cell", "root", "keys")
    found = map_batches(filled.repartition("cell").sortWithinPartitions("cell"), compare, f"root {_ROOT}, to {_ROOT}")
    return found.select(F.least("root", "to").alias("root"), F.greatest("root", "to").alias("to")).distinct()


def _merged(roots: DataFrame, links: DataFrame) -> DataFrame:
    """``roots`` after the classes at both ends of each link became one."""
    ends = _follow(_one_link_each(links)).withColumnRenamed("root", "old")
    return saved(roots.join(ends, F.col("root") == F.col("old"), "left").select("node", F.coalesce("to", "root").alias("root")), "roots")


def link_classes(members: DataFrame, sets: DataFrame, threshold: float) -> DataFrame:
    """``node`` and ``root`` of every node of ``members`` (``bucket``, ``node``, ``shared``: candidates of the node)."""
    ranked = members.select("bucket", "node", F.struct("shared", "node").cast(_ROOT).alias("root"))
    roots = ranked.select("node", "root").distinct()
    leaders = ranked.groupBy("bucket").agg(F.max("root").alias("to"))
    pairs = ranked.join(leaders, "bucket").groupBy("node", "root").agg(F.max("to").alias("to")).where("root <> to")
    links = saved(_verified(pairs.select("root", "to", F.col("node").alias("a"), F.col("to.node").alias("b")), sets, threshold), "links")
    if not links.isEmpty():
        roots = _merged(roots, links)
    links = saved(_remaining_links(members, roots, sets, threshold), "links")
    if not links.isEmpty():
        roots = _merged(roots, links)
    return roots.select("node", F.col("root.node").alias("root"))


def _class_roots(docs: DataFrame, text_column: str, threshold: float) -> DataFrame:
    """``node`` and ``root`` of every text of ``docs`` that has candidates."""
    texts = docs.select(node_of(text_column).alias("node"), F.col(text_column).alias("text"))
    sketches = saved(map_batches(texts, _sketch, "node long, bands array<long>").groupBy("node").agg(F.first("bands").alias("bands")), "signatures")
    spread = sketches.select("node", F.explode("bands").alias("bucket"))
    shared = spread.groupBy("bucket").agg(F.count("*").alias("members")).where("members > 1")
    members = saved(spread.join(shared, "bucket"), "buckets")
    candidates = members.groupBy("node").agg(F.sum("members").alias("shared"))
    members = saved(members.select("bucket", "node").join(candidates, "node"), "members")
    sets = saved(_shingle_sets(texts, members), "shingle-sets")
    return link_classes(members, sets, threshold)


def duplicate_classes(docs: DataFrame, id_column: str = "doc_id", text_column: str = "text", threshold: float = 0.8) -> DataFrame:
    """The class of every row of ``docs``: ``node``, the id, ``class_id`` (least id of the class) and ``class_size`` (rows).

    Texts of one class are linked by steps of at least ``threshold`` similarity; a text without near
    duplicates is alone in its class.  Null texts count as empty, and all empty texts are copies of
    each other.  A class of null ids has a null ``class_id``.
    """
    roots = _class_roots(docs, text_column, threshold)
    return _label(docs.select(F.col(id_column), node_of(text_column).alias("node")), roots, id_column)


def _nodes(rows: DataFrame, roots: DataFrame, id_column: str) -> DataFrame:
    """Every distinct text of ``rows``: ``node``, ``least`` id, number ``n`` of rows, and ``root`` of its class."""
    nodes = rows.groupBy("node").agg(F.min(id_column).alias("least"), F.count("*").alias("n"))
    return saved(nodes.join(roots, "node", "left").withColumn("root", F.coalesce("root", "node")), "nodes")


def _label(rows: DataFrame, roots: DataFrame, id_column: str) -> DataFrame:
    """Join every row to its class; texts with over a thousandth of all rows are looked up, not shuffled."""
    nodes = _nodes(rows, roots, id_column)
    sums = nodes.groupBy("root").agg(F.min("least").alias("class_id"), F.sum("n").alias("class_size"))
    labelled = saved(nodes.join(sums, "root").select("node", "n", "class_id", "class_size"), "node-classes")
    total = labelled.agg(F.coalesce(F.sum("n"), F.lit(0))).first()[0]
    often = F.col("n") * 1000 > total
    hot = F.broadcast(labelled.where(often).select(F.col("node").alias("hot"), F.struct("class_id", "class_size").alias("one")))
    rest = labelled.where(~often).select(F.col("node").alias("key"), F.struct("class_id", "class_size").alias("two"))
    found = rows.join(hot, F.col("node") == F.col("hot"), "left").withColumn("at", F.when(F.col("hot").isNull(), F.col("node")).otherwise(F.xxhash64("node", id_column)))
    joined = found.join(rest, F.col("at") == F.col("key"), "left")
    return joined.select("node", id_column, F.coalesce("one", "two").alias("c")).select("node", id_column, "c.*")


def drop_near_duplicates(docs: DataFrame, id_column: str = "doc_id", text_column: str = "text", threshold: float = 0.8) -> DataFrame:
    """``docs`` with one row of each class: the one with the least id, if any has one.

    Ids may be null or repeat; texts that are no near duplicates stay apart all the same.
    """
    node = node_of(text_column)
    nodes = _nodes(docs.select(F.col(id_column), node.alias("node")), _class_roots(docs, text_column, threshold), id_column)
    first = nodes.groupBy("root").agg(F.min(F.struct(F.col("least").isNull().alias("unnamed"), "least", "node")).alias("first"))
    kept = first.select(F.xxhash64("first.node", "first.least").alias("__kept"))
    rows = docs.withColumn("__row", F.xxhash64(node, F.col(id_column))).join(kept, F.col("__row") == F.col("__kept"), "left_semi")
    return rows.dropDuplicates(["__row"]).drop("__row")


def classify_duplicates(spark: SparkSession, folder: str) -> DataFrame:
    """Near-duplicate classes of all documents."""
    return duplicate_classes(read_documents(spark, folder)).drop("node")
