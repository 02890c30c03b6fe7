"""Spelling variants against a brute-force version, on words made up for the tests."""

from __future__ import annotations

import random
from collections import Counter

import pytest

from stallscope.llm import spelling


def one_edit(a: str, b: str) -> bool:
    if len(a) == len(b):
        return sum(x != y for x, y in zip(a, b)) == 1
    a, b = sorted((a, b), key=len)
    return len(b) == len(a) + 1 and any(b[:i] + b[i + 1 :] == a for i in range(len(b)))


def brute(counts: dict[str, int]) -> set[tuple]:
    near = {a: [b for b in counts if one_edit(a, b)] for a in counts}
    form = {}
    for a, n in counts.items():
        best = min(near[a], key=lambda b: (-counts[b], b), default=None)
        form[a] = best if best and counts[best] >= 5 * n else None

    def root(a):
        return root(form[a]) if form[a] else a

    return {(a, form[a], root(a), n, len(near[a]), counts.get(form[a])) for a, n in counts.items()}


@pytest.mark.parametrize("cell_words", [50, 20_000])
def test_forms_equal_brute_force(spark, cell_words):
    rnd = random.Random(3)
    counts = Counter()
    for _ in range(120):
        word = "".join(rnd.choice("abéeÿ") for _ in range(rnd.randint(6, 9)))
        counts[word] += rnd.choice([5, 30, 800])
        for _ in range(4):
            at = rnd.randrange(len(word))
            counts[rnd.choice([word[:at] + word[at + 1 :], word[:at] + "x" + word[at:], word[:at] + "o" + word[at + 1 :]])] += rnd.choice([1, 5, 6])
    counts |= {"chain" + "a" * i: 5 * 6**i for i in range(1, 5)} | {"z" * 3000: 5, "z" * 3001: 40, "anagram": 9, "nagaram": 50}
    rows = spark.createDataFrame([(w, n) for w, n in counts.items()] + [(None, 9), ("", 9)], "word string, n int").selectExpr("word", "explode(sequence(1, n)) as n")
    got = {tuple(r) for r in spelling.spelling_forms(rows, cell_words=cell_words).collect()}
    assert got == brute({w: n for w, n in counts.items() if len(w) >= 6 and n >= 5})


def test_words_of_documents(spark):
    docs = spark.createDataFrame([(1, "Élan ÉLAN, naïve-x2y × ab"), (2, None), (3, "")], "doc_id long, text string")
    assert sorted(r.run for r in spelling.letter_runs(docs).collect()) == sorted(["Élan", "Élan", "naïve", "x", "y", "×", "ab"])
    assert spelling.document_spellings(docs).count() == 0
