"""Finding licence notices and licence identifiers in texts, and what they allow.

An Aho-Corasick automaton finds all notice phrases and the names of licence
tags in one pass over the words of a text. What follows a tag is a licence
expression such as ``(MIT OR Apache-2.0) AND GPL-2.0-only WITH Classpath-exception-2.0``;
a shunting-yard parser evaluates it.
"""

from __future__ import annotations

import re
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

#: Label that each notice phrase speaks for, by its words.
PHRASES = {
    "mit license": "mit",
    "apache license": "apache",
    "general public license": "gpl",
    "lesser general public license": "lgpl",
    "affero general public license": "agpl",
    "mozilla public license": "mpl",
    "eclipse public license": "epl",
    "bsd license": "bsd",
    "redistribution and use in source and binary forms": "bsd",
    "permission is hereby granted free of charge to any person obtaining a copy": "mit",
    "cc by": "cc-by",
    "cc by sa": "cc-by-sa",
    "cc by nd": "cc-by-nd",
    "cc by nc": "cc-by-nc",
    "cc by nc sa": "cc-by-nc-sa",
    "cc by nc nd": "cc-by-nc-nd",
    "released into the public domain": "public-domain",
    "all rights reserved": "proprietary",
}
#: Phrases that count as places of their own, wherever they stand.
BASE_PHRASES = ("mit license", "apache license", "general public license")
#: Names of the tags that a licence expression follows.
TAGS = ("spdx license identifier", "license expression")
#: How much a licence limits reuse, from 0 (not at all) to 1 (no reuse); UNKNOWN stands for all others.
LIMITS = {
    "public-domain": 0.0, "cc0": 0.0, "unlicense": 0.0, "0bsd": 0.0,
    "mit": 0.1, "bsd": 0.1, "isc": 0.1, "apache": 0.1, "cc-by": 0.2,
    "mpl": 0.4, "epl": 0.4, "lgpl": 0.5, "cc-by-sa": 0.5, "gpl": 0.7, "agpl": 0.8,
    "cc-by-nd": 0.9, "cc-by-nc": 0.9, "cc-by-nc-sa": 0.9, "cc-by-nc-nd": 0.9, "proprietary": 1.0,
}
UNKNOWN = 0.6
#: An exception to a licence allows linking with other code, as the weak licences do.
WITH_EXCEPTION = 0.5
#: Binding strength of the operators of licence expressions.
BINDS = {"or": 1, "and": 2, "with": 3}
TOKEN = re.compile(r"[\x20\t]*([()]|[A-Za-z0-9][A-Za-z0-9.:+-]*)")
#: What may stand between the name of a tag and its expression.
AFTER_TAG = re.compile(r"[\"'\x20\t]*[:=>][\"'\x20\t]*")
#: Version numbers and the like at the end of an identifier.
VERSION = re.compile(r"(-v?[0-9].*|-only|-or-later|\+)$")
#: A-Z in lower case; ASCII other than letters and digits separates words.
WORD_BYTES = bytes(c + 32 if 65 <= c <= 90 else c if c >= 128 or 48 <= c <= 57 or 97 <= c <= 122 else 32 for c in range(256))
SPACE = 32


def _expression_tokens(text: str) -> list[str]:
    """The longest beginning of a text that is a whole expression; brackets still open are closed."""
    read: list[str] = []
    whole: list[str] = []
    depth, wanted, at = 0, True, 0  # wanted: a licence comes next, not an operator
    while found := TOKEN.match(text, at):
        token, at = found[1].lower(), found.end()
        if wanted == (token in BINDS or token == ")") or (token == ")" and not depth):
            break
        depth += (token == "(") - (token == ")")
        wanted = token == "(" or token in BINDS
        read.append(token)
        if not wanted:
            whole = read + [")"] * depth
    return whole


def evaluate_expression(text: str) -> tuple[set[str], float] | None:
    """Licences in the expression at the start of a text, without versions, and how much it limits reuse.

    With ``or`` the user may choose the milder side, with ``and`` the stricter one
    holds, and ``with`` adds an exception to a licence. None if there is no licence.
    """
    values: list[tuple[set[str], float]] = []
    waiting: list[str] = []

    def settle(least: int) -> None:
        while waiting and BINDS.get(waiting[-1], 0) >= least:
            operator, (right, b), (left, a) = waiting.pop(), values.pop(), values.pop()
            values.append({"or": (left | right, min(a, b)), "and": (left | right, max(a, b)), "with": (left, min(a, WITH_EXCEPTION))}[operator])

    for token in _expression_tokens(text):
        if token == "(":
            waiting.append(token)
        elif token == ")":
            settle(1)
            waiting.pop()
        elif token in BINDS:
            settle(BINDS[token])
            waiting.append(token)
        else:
            label = VERSION.sub("", token)
            values.append(({label}, LIMITS.get(label, UNKNOWN)))
    settle(1)
    return values[0] if values else None


def _automaton():
    import ahocorasick

    made = ahocorasick.Automaton()
    for phrase, label in (*PHRASES.items(), *((tag, None) for tag in TAGS)):
        made.add_word(f" {phrase} ", (phrase.count(" ") + 1, label, phrase in BASE_PHRASES))
    made.make_automaton()
    return made


def _after_words(data: bytes, n: int) -> str:
    """The rest of the line after the first ``n`` words."""
    inside = np.frombuffer(data.translate(WORD_BYTES), np.uint8) != SPACE
    ends = np.flatnonzero(inside & ~np.r_[inside[1:], False])
    return data[ends[n - 1] + 1 :].split(b"\n", 1)[0].decode(errors="replace")


def find_licenses(text: str, automaton) -> tuple[int, list[dict], float]:
    """Number of words, places (``start``, ``words``, ``label``, ``base``) by start, and how much the text's terms limit reuse."""
    data = text.encode(errors="replace")
    words = data.translate(WORD_BYTES).split()
    line = f" {b' '.join(words).decode()} "
    found, tagged, seen, at = [], [], 0, 0
    for end, (n, label, base) in automaton.iter(line):
        seen, at = seen + line.count(" ", at, end), end
        if label:
            found.append((seen - n, -n, label, base))
        elif value := AFTER_TAG.match(after := _after_words(data, seen)):
            tagged.append((seen - n, n, evaluate_expression(after[value.end() :])))
    places, limits, upto = [], [], 0
    for start, length, label, base in sorted(found):
        alone = start - length > upto  # not inside a longer phrase
        upto = max(upto, start - length)
        if alone:
            limits.append(LIMITS[label])
        if alone or base:
            places.append({"start": start, "words": -length, "label": label, "base": base})
    for start, n, terms in tagged:
        if terms:
            limits.append(terms[1])
            places += [{"start": start, "words": n, "label": label, "base": False} for label in sorted(terms[0])]
    return len(words), sorted(places, key=lambda p: p["start"]), max(limits, default=0.0)


def scan_licenses(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Licences named in every text, one row per row of ``docs``.

    Returns ``id_col``, ``n_words``, ``places`` (array of structs ``start`` and
    ``words``, counted in words, ``label``, ``base``) and ``limit``: how much the
    strictest of all terms limits reuse, from 0 (not at all, or no licence found) to
    1. ``base`` marks the places of the three base phrases, which are all listed;
    other phrases are left out inside longer ones. Null texts have no words.
    Repeated rows each get the same result; other columns are ignored.
    """
    struct = pa.struct([("start", pa.int64()), ("words", pa.int32()), ("label", pa.string()), ("base", pa.bool_())])

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        automaton = _automaton()
        for batch in batches:
            found = [find_licenses(t.as_py() or "", automaton) for t in batch.column("text")]
            columns = [pa.array([f[k] for f in found], kind) for k, kind in enumerate((pa.int64(), pa.list_(struct), pa.float64()))]
            yield pa.RecordBatch.from_arrays([batch.column("id"), *columns], ["id", "n_words", "places", "limit"])

    rows = docs.select(F.col(id_col).alias("id"), F.col(text_col).alias("text"))
    kind = rows.schema["id"].dataType.simpleString()
    schema = f"id {kind}, n_words bigint, places array<struct<start:bigint,words:int,label:string,base:boolean>>, limit double"
    return rows.mapInArrow(run, schema).withColumnRenamed("id", id_col)


def label_list(places: Column) -> Column:
    """Distinct labels of places, sorted and comma-joined."""
    return F.array_join(F.array_sort(F.array_distinct(F.transform(places, lambda p: p["label"]))), ",")
