r"""Conversations written as training text, with what the model learns from marked, and read back.

A run of turns by one role becomes one block::

    <|role=user|>first text<|and|>second text<|end|>

Inside roles and texts a backslash stands before each backslash and inside each ``<|`` and ``|>``, so
no text can be taken for a mark, and removing the backslashes gives back every character.

Everything is a Spark expression.  The work on one conversation grows with its length, not its square.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

ROLE, CLOSE, AND, END = "<|role=", "|>", "<|and|>", "<|end|>\n"
LEARNT_ROLE = "assistant"


def _escaped(text: Column) -> Column:
    for plain, marked in (("\\", "\\\\"), ("<|", "<\\|"), ("|>", "|\\>")):
        text = F.replace(text, F.lit(plain), F.lit(marked))
    return text


def unescaped(text: Column) -> Column:
    """A role or text as it was before it was written."""
    return F.regexp_replace(text, r"(?s)\\(.)", "$1")


def collect_turns(conversations: DataFrame) -> DataFrame:
    """One row for each conversation (conv_id, turn, role, text): conv_id and its ``turns`` (turn, role, text) in order.

    Null roles and texts become empty.  Null turns come first; equal turns are ordered by role and
    text, and repeated rows stay repeated.  A row without conv_id is a conversation of its own, together
    with its copies.  Other columns are ignored.  All turns of one conversation come together in one row.
    """
    row = F.struct("turn", F.coalesce("role", F.lit("")).alias("role"), F.coalesce("text", F.lit("")).alias("text"))
    lone = F.when(F.col("conv_id").isNull(), F.xxhash64("turn", "role", "text"))
    groups = conversations.groupBy("conv_id", lone.alias("lone")).agg(F.sort_array(F.collect_list(row)).alias("turns"))
    return groups.drop("lone")


def _block(block: Column, learnt: str) -> Column:
    """The parts of one block: its marks, and its texts with whether the model learns them."""

    def part(text: Column, loss: Column) -> Column:
        return F.struct(text.alias("text"), loss.alias("loss"))

    role, no = block[0]["role"], F.lit(False)
    head = F.concat(F.lit(ROLE), _escaped(role), F.lit(CLOSE))

    def turn(row: Column, i: Column) -> Column:
        return F.array(part(F.when(i == 0, head).otherwise(F.lit(AND)), no), part(_escaped(row["text"]), role == learnt))

    return F.concat(F.flatten(F.transform(block, turn)), F.array(part(F.lit(END), no)))


def format_chats(conversations: DataFrame, learnt: str = LEARNT_ROLE) -> DataFrame:
    """Training text of every conversation of a table with conv_id, turn, role and text.

    Returns conv_id and ``parts``: the text in order, cut where ``loss`` changes.  The model learns the
    parts with ``loss``, which are the texts of the role ``learnt`` without any mark; a tokenizer can
    encode part by part and mask the rest.  ``written`` joins them.  See ``collect_turns`` for odd
    rows; an empty table gives an empty one, and a very long text is written whole.
    """
    turns = collect_turns(conversations)
    # Where a block begins: the first turn, and each turn whose role differs from the one before.
    places = F.sequence(F.lit(0), F.size("turns") - 1)
    begins = F.filter(places, lambda i: (i == 0) | (F.get("turns", i)["role"] != F.get("turns", i - 1)["role"]))
    cut = turns.withColumn("begins", begins)

    def merged(begin: Column, i: Column) -> Column:
        return F.slice("turns", begin + 1, F.coalesce(F.get("begins", i + 1), F.size("turns")) - begin)

    blocks = cut.select("conv_id", F.transform("begins", merged).alias("blocks"))
    return blocks.select("conv_id", F.flatten(F.transform("blocks", lambda b: _block(b, learnt))).alias("parts"))


def written(parts: Column) -> Column:
    """The whole training text."""
    return F.array_join(F.transform(parts, lambda p: p["text"]), "")


def learnt_text(parts: Column) -> Column:
    """All that the model learns, one text behind the other, as it was before it was written."""
    return F.array_join(F.transform(F.filter(parts, lambda p: p["loss"]), lambda p: unescaped(p["text"])), "")


def read_turns(text: Column) -> Column:
    """The turns (role, text) of a training text, one for each row that it was written from."""

    def turns(block: Column) -> Column:
        head = F.substring_index(block, CLOSE, 1)
        texts = F.split(F.substr(block, F.length(head) + len(CLOSE) + 1), r"<\|and\|>", -1)
        role = unescaped(F.substr(head, F.lit(len(ROLE) + 1)))
        return F.transform(texts, lambda t: F.struct(role.alias("role"), unescaped(t).alias("text")))

    blocks = F.split(text, r"<\|end\|>\n", -1)
    return F.flatten(F.transform(F.slice(blocks, 1, F.size(blocks) - 1), turns))
