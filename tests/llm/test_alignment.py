"""Aligned tokens against both tokenizers run on whole texts, on texts made for the tests."""

from __future__ import annotations

import os
import random
from collections import Counter

import pyarrow as pa
import pytest

from plazalytics.llm import alignment

FILES = [os.path.join(os.environ.get("TOKENIZER_DIR", ""), name) for name in ("byte_bpe_50k.json", "piece_bpe_32k.model")]
pytestmark = pytest.mark.skipif(not all(map(os.path.isfile, FILES)), reason="no tokenizer files under TOKENIZER_DIR")

ODD = [
    None, "", " ", "a", "  x  y \n\n z", "é漢🙂 ﬁ b", "▁q", "ab ▁", "<|endoftext|> <s> </s> <0x41>", "tab\tend\n", "don't stop 12,000 \r\n ok",
    "漢字かな交じり文 " * 30, "\x00\x01 a\x1cb", "a" * 3000, "x  y 　z",
]


def aligned_by_hand(texts: dict[int, str | None]) -> dict[int, tuple]:
    both = alignment.Aligner(*(open(path, "rb").read() for path in FILES))
    found, counts = {}, Counter()
    for key, text in texts.items():
        tokens, ends = [[], []], []
        if text:
            tokens = [both.a.encode(" " + text, add_special_tokens=False).ids, both.b.encode(text)]
        for k, table in enumerate((both.a_bytes, both.b_bytes)):
            if text and b"".join(table[t] for t in tokens[k]) != (" " + text).encode():
                tokens = [[], []]
        for ids, table in zip(tokens, (both.a_bytes, both.b_bytes), strict=True):
            ends.append([sum(len(table[t]) for t in ids[: k + 1]) for k in range(len(ids))] if len(ids) < 500 else _running(ids, table))
        groups, links, at = [], [], [0, 0]
        for cut in sorted(set(ends[0]) & set(ends[1])):
            upto = [e.index(cut, a) + 1 for e, a in zip(ends, at, strict=True)]
            parts = [ids[a:b] for ids, a, b in zip(tokens, at, upto, strict=True)]
            groups.append("|".join(",".join(map(str, p)) for p in parts))
            links.append((parts[0][-1], parts[1][-1]))
            at = upto
        counts.update(links)
        found[key] = (len(tokens[0]), len(tokens[1]), ";".join(groups), links)
    most = Counter()
    for (_, b), n in counts.items():
        most[b] = max(most[b], n)
    return {
        key: (n_a, n_b, len(links), len(links), sum(counts[p] == most[p[1]] for p in links), sum(counts[p] for p in links), groups)
        for key, (n_a, n_b, groups, links) in found.items()
    }


def _running(ids: list[int], table: list[bytes]) -> list[int]:
    ends = []
    for t in ids:
        ends.append(len(table[t]) + (ends[-1] if ends else 0))
    return ends


def test_tokens_equal_those_of_whole_texts(spark, monkeypatch):
    monkeypatch.setattr(alignment, "TEXT_CHUNK", 50)  # long texts are cut in several places
    monkeypatch.setattr(alignment, "ROW_CHUNK", 7)
    rng = random.Random(9)
    words = ["The", "plaza", "naïve", "toll,", "fee.\n", "東京", "🙂", "x1", "(a)", "it's", "  ", "Ünï", "\t"]
    texts = dict(enumerate([*ODD, *(" ".join(rng.choices(words, k=rng.randint(1, 80))) for _ in range(80))]))
    texts[len(texts)] = texts[20]
    rows = spark.createDataFrame([(k, t, 1) for k, t in texts.items()], "doc_id bigint, text string, n_a int")
    found = {r[0]: tuple(r[1:]) for r in alignment.compare_tokens(rows, *FILES).collect()}
    assert found == aligned_by_hand(texts)


def test_no_documents(spark):
    assert alignment.compare_tokens(spark.createDataFrame([], "doc_id bigint, text string"), *FILES).count() == 0


def test_stored_tokens_are_small_and_complete(spark):
    rng = random.Random(4)
    texts = [" ".join(rng.choices(["plaza", "toll,", "naïve", "東京", "fee."], k=rng.randint(0, 300))) for _ in range(600)]
    rows = spark.createDataFrame(list(enumerate(texts)), "doc_id bigint, text string")
    stored = alignment._aligned(rows, *FILES, "doc_id", "text", packed=True)
    assert {c: kind for c, kind in stored.dtypes if c != "doc_id"} == {"a": "binary", "b": "binary"}
    lists = alignment.align_tokens(rows, *FILES)
    assert sorted(alignment.count_links(stored).collect()) == sorted(alignment.count_links(lists).collect())


def test_packed_tokens_of_large_vocabularies():
    lists = {"a": [[70_000, 1], [], [8_000_000]], "b": [[5], [], [65_536, 65_535]]}
    last = {"a_last": [[False, True], [], [True]], "b_last": [[True], [], [False, True]]}
    kinds = {"a": pa.int32(), "b": pa.int32(), "a_last": pa.bool_(), "b_last": pa.bool_()}
    columns = {c: pa.array(rows, pa.list_(kinds[c])) for c, rows in (lists | last).items()}
    batch = pa.RecordBatch.from_pydict({"id": pa.array([1, 2, 3])} | columns)
    assert alignment._unpacked(alignment._packed(batch)).to_pydict() == batch.to_pydict()
    assert alignment._unpacked(alignment._packed(batch.slice(1))).to_pydict() == batch.slice(1).to_pydict()
