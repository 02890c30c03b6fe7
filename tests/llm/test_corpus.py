"""Corpus operators on small made-up texts, against brute-force versions and exact round trips."""

from __future__ import annotations

import hashlib
import math
import random
import re
import time
import zlib
from collections import Counter

import numpy as np
import pytest

from stallscope.llm import (
    licences, lm_scoring, mixing, near_dedup, pieces, pseudonyms, quality_classifier, quality_rules, sharding, span_hashes,
)

LONG = " ".join(f"word{i % 977} and{i % 13}" for i in range(20_000))
PLAIN = " ".join(f"plain{i}" for i in range(120))
TEXTS = [
    PLAIN, PLAIN, PLAIN.replace("plain60", "other"), LONG, None, "", " \n\t ", "one", "Ünïcode ▁ \U0001f600 text\nline\nline", "a b c a b c a b c",
    "The MIT License.\nUnder the Apache  License", "mail eve@example.com now", "SHOUT!! " * 80,
]


@pytest.fixture(scope="module")
def docs(spark):
    """Odd rows: null, empty and long texts, copies, a null source, and an extra column named like an internal one."""
    rows = [(i, text, None if i == 3 else f"s{i % 3}", "x") for i, text in enumerate(TEXTS)]
    return spark.createDataFrame(rows, "doc_id long, text string, source string, key string").repartition(3).cache()


@pytest.fixture(scope="module")
def nothing(docs):
    return docs.where("doc_id < 0")


def by_id(df):
    return {r["doc_id"]: r for r in df.collect()}


def words(text):
    return re.findall(r"[^\x20\x09-\x0D]+", text or "")


def test_language_model_scores(spark, docs, nothing):
    rows = by_id(lm_scoring.score_texts(docs, docs.where("doc_id <> 7"), classes=16, frequent=20))
    tokens = {i: [re.sub("[A-Z]", lambda m: m[0].lower(), w) for w in words(t)] + [None] for i, t in enumerate(TEXTS)}
    counts = Counter(t for i, ts in tokens.items() if i != 7 for t in ts)
    total, kinds = sum(counts.values()), len(counts)
    for i, ts in tokens.items():
        base = sum(math.log10((counts[t] + 0.5) / (total + 0.5 * (kinds + 1))) for t in ts)
        assert rows[i].base_score == pytest.approx(base) and rows[i].n_tokens == len(ts) and rows[i].train_tokens == total
        assert rows[i].n_known == sum(counts[t] > 0 for t in ts) and rows[i].score < 0
    assert lm_scoring.score_texts(nothing, nothing).count() == 0


def test_model_probabilities_are_normalised():
    import numpy as np

    follows = np.array([[5, 1, 0], [0, 0, 9], [8, 0, 0]])
    table = 10 ** lm_scoring.train(follows, steps=100).log10_table()
    assert table.sum(1) == pytest.approx(np.ones(3), abs=1e-4) and table[1, 2] > 0.7


def test_shards_are_even_and_slots_gapless(spark, docs, nothing):
    many = spark.range(4000).selectExpr("id AS doc_id", "if(id % 3 = 0, 'copy of a text', repeat('x', int(id % 97))) AS text")
    rows = sharding.shard(many, 8).collect()
    sizes = Counter()
    for r in rows:
        sizes[r.shard] += r.size
    assert len(rows) == 4000 and max(sizes.values()) < 1.07 * min(sizes.values())
    for s in range(8):
        assert sorted(r.slot for r in rows if r.shard == s) == list(range(sum(r.shard == s for r in rows)))
        copies = [r.slot for r in rows if r.shard == s and r.text == "copy of a text"]
        assert not copies or max(copies) - min(copies) == len(copies) - 1
    assert sharding.shard(docs, 2).count() == len(TEXTS) and sharding.shard(nothing).count() == 0


def test_pseudonyms_keep_format_and_link_equal_values(docs, nothing):
    text = "Card 4562298812442145, call +1 (602) 555-5136, born 1980-02-29, at 24.27.228.86; not 1234567890123456 or 2.0."
    new, n = pseudonyms.pseudonymise_text(text, b"k")
    assert n == 4 and len(new) == len(text) and "4562298812442145" not in new and "1234567890123456 or 2.0." in new
    card = re.search(r"\d{16}", new)[0]
    assert pseudonyms.luhn_sum(card) == 0 and card in pseudonyms.pseudonymise_text("other 4562298812442145", b"k")[0]
    assert sorted(pseudonyms.permute(i, 500, b"k") for i in range(500)) == list(range(500))
    rows = by_id(pseudonyms.pseudonymise(docs, "k"))
    assert [i for i, t in enumerate(TEXTS) if rows[i].text != t] == [11] and rows[0].key == "x"
    assert pseudonyms.pseudonymise(nothing, "k").count() == 0


def test_licences(docs):
    rows = by_id(licences.scan(docs))
    assert (rows[10].n_base, rows[10].first_word, rows[10].last_word, rows[10].labels) == (2, 1, 5, "apache,mit")
    assert rows[4].n_words == 0 and rows[4].labels == "" and rows[4].first_word is None
    assert licences.evaluate("GPL-2.0-only OR (MIT AND Apache-2.0)").freedom == 0.9
    assert licences.evaluate("GPL-2.0-only WITH Classpath-exception-2.0").freedom == 0.65
    assert licences.evaluate("and ) (") is None and licences.postfix("a or b and c") == ["a", "b", "c", "and", "or"]


def test_licence_short_names_and_full_texts():
    found = lambda text: licences.scan_text(text.encode(), licences.automaton())[-2:]
    assert found("Licensed under CC BY-NC 4.0.") == ("cc-by-nc", 0.1)
    assert found("Text: CC BY-SA 3.0, data: CC0.") == ("cc-by-sa,cc0", 0.5)
    assert found("Permission is hereby granted, free of charge, to any person obtaining a copy") == ("mit", 1.0)
    assert found("# SPDX-License-Identifier: (MIT OR GPL-2.0-only)\ncode") == ("gpl,mit", 1.0)
    assert found("we met at MIT") == ("", 0.0)


def test_mixing_meets_targets(spark, docs, nothing):
    assert mixing.water_fill([10, 100, 0], [5, 2, 1], 120, 2) == [20, 100, 0]
    mixed = mixing.mix(docs)
    sizes, got = Counter(), Counter()
    for i, t in enumerate(TEXTS):
        sizes[None if i == 3 else f"s{i % 3}"] += len(words(t))
    for r in mixed.collect():
        got[r.source] += len(words(r.text))
    names = sorted(sizes, key=lambda s: (s is None, s))
    targets = mixing.water_fill([sizes[s] for s in names], [(5, 2, 1)[i % 3] for i in range(len(names))], 1.5 * sum(sizes.values()), 2)
    assert [got[s] for s in names] == [round(t) for t in targets] and mixed.columns == docs.columns
    assert mixing.mix(nothing).count() == 0


def test_pieces_round_trip(spark, docs, nothing):
    model = pieces.default_model()
    encoded = pieces.encode(docs, model, frequent=50)
    assert all(r.exact for r in encoded.collect())
    texts = by_id(pieces.decode(encoded, model))
    assert all(texts[i].text == (t or "") for i, t in enumerate(TEXTS))
    table = pieces.read_pieces(model)
    known = {text: (i, score) for text, i, score in table.rows}
    units = [" plain", "word", "Ünïcode", " \U0001f600", "!!", "▁", "internationalisation"]
    for row in pieces.encode_units(spark.createDataFrame([(u,) for u in units], "unit string"), table).collect():
        assert row.pieces == pieces.encode_unit(row.unit, known, table)
    assert pieces.encode(nothing, model).count() == 0


def test_fingerprints(docs, nothing):
    rows = by_id(span_hashes.fingerprint(docs))
    for i, text in enumerate(TEXTS):
        text, after = text or "", TEXTS[i - 1] or ""
        cut = len(text) // 3
        edited = text[: len(text) - cut] + after[:cut]
        assert rows[i].edited_sha256 == hashlib.sha256(edited.encode()).hexdigest()
        assert rows[i].edited_fingerprint == span_hashes.prefixes(edited).fingerprint() and rows[i].n_chars == len(text)
    assert rows[1].near_next == 1 and rows[0].fingerprint == rows[1].fingerprint != rows[2].fingerprint
    assert span_hashes.fingerprint(nothing).count() == 0


def test_fingerprints_of_null_ids(spark):
    """Rows without ids follow the others and each other, over many pieces."""
    texts = {i: f"text {i} " * (i % 7) for i in range(300)}
    rows = spark.createDataFrame([(i if i < 100 else None, text) for i, text in texts.items()], "doc_id long, text string")
    checksum = lambda i: zlib.crc32(texts[i].encode())
    order = [*range(99, -1, -1), *sorted(range(100, 300), key=checksum)]
    expected = []
    for i, after in zip(order, order[1:] + order[:1]):
        cut = len(texts[i]) // 3
        expected.append((i if i < 100 else -1, hashlib.sha256((texts[i][: len(texts[i]) - cut] + texts[after][:cut]).encode()).hexdigest()))
    got = [(-1 if r.doc_id is None else r.doc_id, r.edited_sha256) for r in span_hashes.fingerprint(rows).collect()]
    assert sorted(got) == sorted(expected)
    pieces = span_hashes.with_successors(rows, "doc_id", "text", 1 << 8).where("id IS NULL AND NOT guest").select("piece").distinct().count()
    assert pieces > 10


def test_likeness_counts_spans_between_edits():
    one = [f"word{i}" for i in range(100)]
    two = [*one]
    two[1], two[50], two[98] = "first", "middle", "last"
    a, b, c = (span_hashes.prefixes(" ".join(x)) for x in (one, two, [f"{i}other" for i in range(100)]))
    assert span_hashes.likeness(a, a) == 1 and 0.9 < span_hashes.likeness(a, b) < 1 and span_hashes.likeness(a, c) < 0.1
    assert span_hashes.likeness(span_hashes.prefixes("x" * 30 + "y"), span_hashes.prefixes("z" + "x" * 300)) < 0.2


def test_quality_rules(docs, nothing):
    rows = by_id(quality_rules.apply_rules(docs))
    for i, text in enumerate(TEXTS):
        w = words(text)
        windows = Counter(tuple(w[k : k + 3]) for k in range(len(w) - 2))
        repeated = {k + j for k in range(len(w) - 2) if windows[tuple(w[k : k + 3])] > 1 for j in range(3)}
        assert (rows[i].n_words, rows[i].word_chars, rows[i].n_repeat_words) == (len(w), sum(map(len, w)), len(repeated))
    assert rows[8].n_dup_lines == 1 and rows[0].kept and not rows[12].kept and not rows[5].kept
    assert quality_rules.apply_rules(nothing).count() == 0


def test_near_duplicates(docs, nothing):
    rows = by_id(near_dedup.duplicate_classes(docs))
    assert {rows[i].class_id for i in (0, 1, 2)} == {0} and rows[0].class_size == 3 and rows[4].class_id == rows[5].class_id
    left = near_dedup.drop_near_duplicates(docs)
    assert left.count() == len(TEXTS) - 3 and left.columns == docs.columns
    assert near_dedup.duplicate_classes(nothing).count() == 0


def test_texts_with_null_or_repeated_ids_are_kept(spark):
    texts = [" ".join(f"t{i}w{k}" for k in range(30)) for i in range(6)]
    rows = [(None, texts[0]), (None, texts[1]), (None, texts[1]), (5, texts[2]), (5, texts[3]), (5, texts[3]), (6, texts[4]), (None, texts[4]), (7, texts[5])]
    left = near_dedup.drop_near_duplicates(spark.createDataFrame(rows, "doc_id long, text string")).collect()
    assert sorted(r.text for r in left) == texts and {r.doc_id for r in left if r.text == texts[4]} == {6}


def test_near_duplicate_classes_equal_those_of_all_pairs(spark):
    """Families of edited copies that all carry one long common passage, and chains of small edits."""
    chance, common = random.Random(5), [f"common{i}" for i in range(60)]
    texts = []
    for family in range(25):
        own = [f"f{family}w{i}" for i in range(90)]
        for _ in range(8):
            texts.append(common + own)
            own = [*own]
            own[chance.randrange(90)] = f"new{len(texts)}"
    sets = [{tuple(t[i : i + 5]) for i in range(len(t) - 4)} for t in texts]
    least = list(range(len(texts)))
    for i in range(len(texts)):
        for j in range(i):
            both = len(sets[i] & sets[j])
            if both >= 0.8 * (len(sets[i]) + len(sets[j]) - both):
                low, high = sorted((least[i], least[j]))
                least = [low if x == high else x for x in least]
    rows = by_id(near_dedup.duplicate_classes(spark.createDataFrame([(i, " ".join(t)) for i, t in enumerate(texts)], "doc_id long, text string")))
    assert [rows[i].class_id for i in range(len(texts))] == least


def test_candidates_that_never_lead_are_compared(spark):
    """Texts 1 and 2 are alike but share one band only, in a bucket that an unlike text leads."""
    keys = {1: range(100), 2: range(5, 105), 3: range(500, 600)}
    members = spark.createDataFrame([(7, node, 3) for node in keys], "bucket long, node long, shared long")
    sets = spark.createDataFrame([(node, bytearray(b"".join(k.to_bytes(4, "little") for k in ks))) for node, ks in keys.items()], "node long, keys binary")
    roots = {r.node: r.root for r in near_dedup.link_classes(members, sets, 0.8).collect()}
    assert roots[1] == roots[2] != roots[3]


def test_quality_classifier_on_held_out_texts(spark, docs, nothing):
    clean = [" ".join(f"w{(i * 7 + k) % 301}" for k in range(60 + i)) for i in range(60)]
    noisy = [t.replace(" ", "### ") for t in clean]
    both = spark.createDataFrame(list(enumerate(clean + noisy)), "doc_id long, text string")
    labels = both.where("doc_id % 2 = 0").selectExpr("doc_id", "int(doc_id < 60) AS label")
    held_out = quality_classifier.classify(both, labels).where("doc_id % 2 = 1").collect()
    assert sum(r.predicted == (r.doc_id < 60) for r in held_out) >= 0.95 * len(held_out)
    assert all(0 <= r.score <= 1 for r in quality_classifier.classify(docs, labels).collect())
    assert quality_classifier.keep_accepted(nothing, labels).count() == 0


def test_texts_with_only_a_common_passage_do_not_meet(spark):
    """The number of texts to compare grows with the texts that share a passage, not with its square."""
    passage, met = list(range(10**6, 10**6 + 60)), []
    for n in (500, 2000):
        keys = {i: sorted([*passage, *range(i * 200, i * 200 + 140)]) for i in range(1, n + 1)}
        sets = spark.createDataFrame([(i, np.array(k, np.uint32).tobytes()) for i, k in keys.items()], "node long, keys binary")
        roots = sets.selectExpr("node", "named_struct('shared', 1L, 'node', node) AS root")
        met.append(near_dedup._blocks(near_dedup._rare_shingles(sets, 0.8), roots).count())
    assert met[1] <= 5 * met[0] + 20


def test_short_addresses_have_one_pseudonym_everywhere():
    alone, n = pseudonyms.pseudonymise_text("dns 8.8.8.8", b"k")
    within, m = pseudonyms.pseudonymise_text("dns 8.8.8.8 in 2020", b"k")
    assert n == m == 1 and alone != "dns 8.8.8.8" and within == alone + " in 2020"
    parts = [(a, b) for a in range(10) for b in range(100, 256)]
    new = {pseudonyms.pseudonymise_text(f"{a}.0.10.{b}", b"k")[0] for a, b in parts}
    assert len(new) == len(parts) and all([len(p) for p in x.split(".")] == [1, 1, 2, 3] and int(x.split(".")[3]) < 256 for x in new)


def test_percent_encoded_text_takes_linear_time():
    start = time.process_time()
    text = "%C3%A4" * 170_000 + " eve@example.com"
    assert pseudonyms.pseudonymise_text(text, b"k")[1] == 1
    assert time.process_time() - start < 5


def test_a_missing_key_is_made_up_once(spark):
    assert pseudonyms.pseudonym_key(spark) == pseudonyms.pseudonym_key(spark) and len(pseudonyms.pseudonym_key(spark)) == 64


def test_words_outside_the_classes_learn_their_neighbours(spark):
    """Made-up texts of fixed word pairs: a model of all words foresees held-out texts far better than plain counts."""
    chance = random.Random(3)
    texts = [" ".join(f"left{k} right{k}" for k in (chance.randrange(60) for _ in range(80))) for _ in range(60)]
    both = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    rows = lm_scoring.score_texts(both.where("doc_id >= 50"), both.where("doc_id < 50"), classes=40).collect()
    assert len(rows) == 10 and sum(r.score for r in rows) > 0.85 * sum(r.base_score for r in rows)


def test_probabilities_of_all_next_tokens_add_up_to_one(spark):
    """After a frequent word, a rarer one and an unknown one: all known tokens and one unknown share one probability."""
    chance = random.Random(4)
    texts = spark.createDataFrame([(" ".join(chance.choices([f"w{i}" for i in range(30)], range(1, 31), k=40)),) for _ in range(40)], "text string")
    counts = lm_scoring.token_counts(texts).orderBy("key").toPandas()
    keys, n, classes = counts["key"].to_numpy(), counts["n"].to_numpy(), 12
    rank = np.empty(len(n), int)
    rank[np.argsort(np.where(keys == lm_scoring.END, -(10**6), -n), kind="stable")] = range(len(n))
    known = lm_scoring.Frequent(keys, n, np.minimum(rank, classes - 1))
    follows = lm_scoring.follow_counts(texts, known, classes)
    model, rest = lm_scoring.train(follows), n[rank >= classes - 1]
    others = rest.sum() + 0.5 * (len(rest) + 1)
    words = lm_scoring.train_words(texts, known, model, follows, others, 5)
    for context in (keys[rank == 3][0], keys[rank == 20][0], 12345):
        tokens = np.array([x for key in (*keys, 54321) for x in (context, key)])
        logs = lm_scoring.token_logs(tokens, known, model, words, model.log10_table())[0][1::2]
        logs[-1] += math.log10(0.5 / others)
        assert (10**logs).sum() == pytest.approx(1, abs=0.005)


def test_words_stay_whole_between_batches():
    import pyarrow as pa

    rows = sorted((role, word, cls, 1 + cls) for role in (0, 1) for word in range(9) for cls in range(word % 4 + 1))
    batches = [pa.record_batch([pa.array(c) for c in zip(*rows[i : i + 5])], list("abcd")) for i in range(0, len(rows), 5)]
    parts = list(lm_scoring.whole_words(iter(batches), 2))
    assert [(role, *x) for role, *columns in parts for x in zip(*columns)] == rows
    assert len({(role, w) for role, word, *_ in parts for w in set(word)}) == sum(len(set(word)) for _, word, *_ in parts) == 18


def test_mixing_leaves_columns_of_any_name_alone(spark):
    """The names are those that the mix uses for its own columns."""
    rows = spark.createDataFrame([(i, f"some words {i}", "s", 7, 8, 9) for i in range(6)], "doc_id long, text string, source string, size int, whole int, target int")
    mixed = mixing.mix(rows)
    assert mixed.columns == rows.columns and {(r.size, r.whole, r.target) for r in mixed.collect()} == {(7, 8, 9)}
    assert sum(len(words(r.text)) for r in mixed.collect()) == 27


def test_many_notices_take_linear_time():
    line, phrases = "the mit license or general public license " * 30_000, licences.automaton()
    start = time.process_time()
    found = licences.scan_text(line.encode(), phrases)
    assert found[:4] == (210_000, 60_000, 1, 209_997) and time.process_time() - start < 5
