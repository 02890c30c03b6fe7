"""Chat formatting and the tree of shared beginnings, on conversations made up for the tests."""

from __future__ import annotations

import hashlib
import random
from collections import defaultdict

import pytest
from pyspark.sql import functions as F

from stallscope.llm import chat_format, turn_trie

TRICKY = ["", "\\", "<|end|>\n", "<|and|>", "a\\<|b|>", "<", "|><|role=user|>", "\\\\|>", "two\nlines", "\U0001f600 ü"]
TURNS = "conv_id long, turn long, role string, text string, key string"


def sha(text: str) -> str:
    return hashlib.sha256(text.encode()).hexdigest()


def test_every_chat_is_read_back(spark):
    rnd = random.Random(1)
    rows = [(c, t, rnd.choice(["user", "assistant", "|>", None]), rnd.choice([*TRICKY, None]), "x") for c in range(40) for t in range(rnd.randint(1, 9))]
    rows += [(90, None, "user", "first", "x"), (90, 0, "user", "then", "x"), (90, 0, "user", "then", "x"), (91, 0, "assistant", "long " * 200_000, "x"), (None, 1, "user", "alone", "x")]
    chats = chat_format.format_chats(spark.createDataFrame(rows, TURNS).repartition(3))
    back = chats.select("conv_id", "parts", chat_format.written(F.col("parts")).alias("text"), chat_format.learnt_text(F.col("parts")).alias("learnt"))
    got = {r.conv_id: r for r in back.withColumn("turns", chat_format.read_turns(F.col("text"))).collect()}
    wanted = defaultdict(list)
    for conv, turn, role, text, _ in rows:
        wanted[conv].append((-1 if turn is None else turn, role or "", text or ""))
    assert got.keys() == wanted.keys()
    for conv, turns in wanted.items():
        turns = [t[1:] for t in sorted(turns)]
        assert [tuple(t) for t in got[conv].turns] == turns
        assert got[conv].learnt == "".join(text for role, text in turns if role == "assistant")
        blocks = sum(i == 0 or turns[i - 1][0] != role for i, (role, _) in enumerate(turns))
        assert got[conv].text.count(chat_format.END) == blocks == got[conv].text.count(chat_format.ROLE)
    assert chat_format.format_chats(spark.createDataFrame([], TURNS)).count() == 0


def brute_trie(convs: dict[int, list[tuple[str, str]]]) -> set[tuple]:
    members, ends = defaultdict(set), defaultdict(list)
    for conv, turns in convs.items():
        for d in range(len(turns) + 1):
            members[tuple(turns[:d])].add(conv)
        ends[tuple(turns)].append(conv)
    children = defaultdict(list)
    for node in members:
        if node:
            children[node[:-1]].append(node)

    def below(node):
        return [node] + [x for child in children[node] for x in below(child)]

    def spared(node):
        return (len(members[node]) - 1) * len(node[-1][1]) if node else 0

    return {
        (min(m), len(node), min(members[node[:-1]]) if node else None, len(m), len(children[node]), sum(not children[x] for x in below(node)),
         sum(spared(x) for x in below(node)), sha(",".join(map(str, sorted(ends[node])))))
        for node, m in members.items()
    }


@pytest.mark.parametrize("longest", [0, 1, 3, 4, 21])
def test_trie_equals_brute_force(spark, longest):
    rnd = random.Random(longest)
    convs = {c * 3000 - 9000: [(rnd.choice(["user", "bot"]), rnd.choice(["a", "bb"])) for _ in range(rnd.randint(0, longest))] for c in range(80)}
    convs |= {5: [("user", "bb")] * longest, 6: [("user", "bb")] * longest}
    rows = [(c, [(r, t or None) for r, t in turns] if turns else rnd.choice([None, []]), 1) for c, turns in convs.items()] + [(None, [("user", "a")], 1)]
    got = turn_trie.prefix_trie(spark.createDataFrame(rows, "conv_id long, turns array<struct<role: string, text: string>>, depth int").repartition(5)).collect()
    assert len(got) == len({tuple(r) for r in got}) and {tuple(r) for r in got} == brute_trie(convs)


def test_trie_of_nothing_is_empty(spark):
    assert turn_trie.prefix_trie(spark.createDataFrame([], "conv_id long, turns array<struct<role: string, text: string>>")).count() == 0
