"""Licence scan: notice phrases and identifier tags, with licence expressions evaluated.

An Aho-Corasick automaton runs once over the words of a text and finds every notice phrase and every
identifier tag.  Of phrases that give a label only, the longest counts, so "CC BY-NC" is not also "CC BY".
The expression behind a tag, such as ``(MIT OR Apache-2.0) AND GPL-2.0-only WITH
Classpath-exception-2.0``, is turned into postfix order by the shunting-yard method and evaluated:
``or`` leaves the choice of the freer side, ``and`` binds to the stricter one, ``with`` softens.
"""

from __future__ import annotations

import re
from typing import NamedTuple

import ahocorasick
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession

from .corpus import map_batches, read_documents

#: Phrases that are counted as places, and the labels they give.
NOTICES = {"mit license": "mit", "apache license": "apache", "general public license": "gpl"}
#: Further phrases that give a label only.
MENTIONS = {
    "lesser general public license": "lgpl", "affero general public license": "agpl", "mozilla public license": "mpl", "bsd license": "bsd",
    "eclipse public license": "epl", "isc license": "isc", "all rights reserved": "reserved",
    "creative commons zero": "cc0", "cc0": "cc0", "unlicense": "unlicense", "gnu gpl": "gpl", "gpl": "gpl", "gplv2": "gpl", "gplv3": "gpl",
    "lgpl": "lgpl", "lgplv2": "lgpl", "lgplv3": "lgpl", "agpl": "agpl", "agplv3": "agpl",
    "bsd 2 clause": "bsd", "bsd 3 clause": "bsd", "apache 2 0": "apache", "mpl 2 0": "mpl", "epl 1 0": "epl", "epl 2 0": "epl",
    "permission is hereby granted free of charge to any person obtaining a copy": "mit",
    "redistribution and use in source and binary forms": "bsd",
    "permission to use copy modify and or distribute this software for any purpose": "isc",
    "this is free and unencumbered software released into the public domain": "unlicense",
}
#: Short names that are common words or names too count only where a licence is granted.
MENTIONS |= {f"{grant} {name}": name for grant in ("licensed under", "licensed under the", "released under", "released under the") for name in ("mit", "bsd", "isc", "apache", "mpl", "epl")}
#: Creative Commons licences by their short and full names.
MENTIONS |= {
    f"{name}{terms}": f"cc-by{label}"
    for name, variants in {
        "cc by": {"": "", " sa": "-sa", " nd": "-nd", " nc": "-nc", " nc sa": "-nc-sa", " nc nd": "-nc-nd"},
        "creative commons attribution": {
            "": "", " sharealike": "-sa", " share alike": "-sa", " noderivatives": "-nd", " noderivs": "-nd",
            " noncommercial": "-nc", " non commercial": "-nc", " noncommercial sharealike": "-nc-sa", " non commercial share alike": "-nc-sa",
            " noncommercial noderivatives": "-nc-nd", " noncommercial noderivs": "-nc-nd",
        },
    }.items()
    for terms, label in variants.items()
}
TAG = "spdx license identifier"
#: How freely a text may be reused under each label, from 0 to 1.
FREEDOM = {
    "mit": 1.0, "bsd": 1.0, "isc": 1.0, "unlicense": 1.0, "cc0": 1.0, "apache": 0.9, "cc-by": 0.8, "mpl": 0.6, "epl": 0.6,
    "lgpl": 0.5, "cc-by-sa": 0.5, "gpl": 0.3, "agpl": 0.2, "cc-by-nc": 0.1, "reserved": 0.0,
}
UNKNOWN = 0.1
STRENGTH = {"or": 1, "and": 2, "with": 3}

_WORD_BYTES = bytes(b if 48 <= b <= 57 or 97 <= b <= 122 or b >= 128 else b + 32 if 65 <= b <= 90 else 32 for b in range(256))
_TAGGED = re.compile(r"spdx-license-identifier:[ \t]*([^\r\n]*)", re.I)
_OPERAND = rb"[( \t]*[a-z0-9][a-z0-9.+:-]*[) \t]*"
_EXPRESSION = re.compile(rb"(spdx-license-identifier:)" + _OPERAND + rb"(?:(?<=[) \t])(?:or|and|with)\b" + _OPERAND + rb")*", re.I)
_TOKEN = re.compile(r"\s*([()]|[a-z0-9][a-z0-9.+:-]*)", re.I)


class Terms(NamedTuple):
    """What an expression or notice allows."""

    labels: frozenset[str]
    freedom: float


def family(identifier: str) -> str:
    """Label of a licence identifier: its name without version, clause count and "only" or "or later"."""
    name = re.sub(r"-(only|or-later)$|\+$", "", identifier.lower())
    return re.sub(r"-(\d+-clause.*|v?\d+(\.\d+)*)$", "", name)


def postfix(expression: str) -> list[str]:
    """Tokens of a licence expression in postfix order; what follows its end is left out."""
    out: list[str] = []
    held: list[str] = []
    at, value_next = 0, True
    while match := _TOKEN.match(expression, at):
        token, at = match[1], match.end()
        word = token.lower()
        if value_next and word == "(":
            held.append(word)
        elif value_next and word not in STRENGTH and word != ")":
            out.append(token)
            value_next = False
        elif not value_next and word in STRENGTH:
            while held and held[-1] != "(" and STRENGTH[held[-1]] >= STRENGTH[word]:
                out.append(held.pop())
            held.append(word)
            value_next = True
        elif not value_next and word == ")" and "(" in held:
            while (top := held.pop()) != "(":
                out.append(top)
        else:
            break
    if value_next and held and held[-1] in STRENGTH:
        held.pop()
    return out + [x for x in reversed(held) if x != "("]


def evaluate(expression: str) -> Terms | None:
    """Labels and freedom of a licence expression; None if it names no licence."""
    values: list[Terms] = []
    for token in postfix(expression):
        if token not in STRENGTH:
            name = family(token)
            values.append(Terms(frozenset([name]), FREEDOM.get(name, UNKNOWN)))
        elif len(values) > 1:
            right, left = values.pop(), values.pop()
            if token == "with":
                values.append(Terms(left.labels, (1 + left.freedom) / 2))
            else:
                values.append(Terms(left.labels | right.labels, (max if token == "or" else min)(left.freedom, right.freedom)))
    return values[-1] if values else None


def automaton() -> ahocorasick.Automaton:
    """Automaton over all phrases, each between spaces, so that only whole words match."""
    found = ahocorasick.Automaton()
    for phrase in (*NOTICES, *MENTIONS, TAG):
        found.add_word(f" {phrase} ".encode().decode("latin-1"), phrase)
    found.make_automaton()
    return found


def _line(raw: bytes) -> str:
    """The words of a text between single spaces."""
    return f" {b' '.join(raw.translate(_WORD_BYTES).split()).decode('latin-1')} "


def mentions(line: str, phrases: ahocorasick.Automaton) -> list[str]:
    """Phrases of ``MENTIONS`` in ``line`` that are no part of a longer one."""
    found: list[tuple[int, int, str]] = []
    for end, phrase in phrases.iter(line):
        start = end - len(phrase)
        if phrase in MENTIONS and not (found and found[-1][1] == end):
            while found and found[-1][0] >= start:
                found.pop()
            found.append((start, end, phrase))
    return [phrase for _, _, phrase in found]


def scan_text(raw: bytes, phrases: ahocorasick.Automaton) -> tuple:
    """Word count, places of notices, first and last of them, their labels, all labels, and the score of one text."""
    line = _line(raw)
    places, base, terms, at, spaces = [], set(), [], 0, 0
    for end, phrase in phrases.iter(line):
        if phrase in NOTICES:
            spaces, at = spaces + line.count(" ", at, end), end
            places.append(spaces - 1 - phrase.count(" "))
            base.add(NOTICES[phrase])
    tagged = f" {TAG} " in line
    named = mentions(_line(_EXPRESSION.sub(rb"\1 ", raw)) if tagged else line, phrases)
    terms += [Terms(frozenset([label]), FREEDOM.get(label, UNKNOWN)) for label in base | {MENTIONS[phrase] for phrase in named}]
    if tagged:
        terms += filter(None, map(evaluate, _TAGGED.findall(raw.decode())))
    labels = frozenset().union(*(t.labels for t in terms))
    join = lambda x: ",".join(sorted(x))
    return line.count(" ") - 1 if line.strip() else 0, len(places), min(places, default=None), max(places, default=None), join(base), join(labels), min((t.freedom for t in terms), default=0.0)


def scan(docs: DataFrame, id_column: str = "doc_id", text_column: str = "text") -> DataFrame:
    """Licence labels of every text; one row for each row of ``docs``.

    ``n_base`` counts the places of ``NOTICES``, ``first_word`` and ``last_word`` are where the first and last
    start (words from 0, null without any).  ``labels`` also has those of ``MENTIONS`` and of expressions behind
    identifier tags.  ``score`` is the freedom of the strictest of them, 0 where nothing grants any.
    Null and empty texts have no words and no labels.
    """
    kind = docs.schema[id_column].dataType.simpleString()
    names = ["id", "n_words", "n_base", "first_word", "last_word", "base_labels", "labels", "score"]
    types = [pa.int64()] * 4 + [pa.string()] * 2 + [pa.float64()]

    def search(batches):
        phrases = automaton()
        for batch in batches:
            found = [scan_text(raw.as_py() or b"", phrases) for raw in batch.column(1).cast(pa.binary())]
            if found:
                yield pa.record_batch([batch.column(0), *(pa.array(x, t) for x, t in zip(zip(*found), types))], names)

    schema = f"id {kind}, n_words long, n_base long, first_word long, last_word long, base_labels string, labels string, score double"
    return map_batches(docs.select(id_column, text_column), search, schema).withColumnRenamed("id", id_column)


def scan_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Scan all documents for licences."""
    return scan(read_documents(spark, folder))
