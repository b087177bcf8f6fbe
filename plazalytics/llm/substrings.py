"""Removing passages that repeat across documents, found as repeated windows of words.

Every window of words has a minimiser: the smallest hash among its short word
runs. Equal windows have equal minimisers, so each minimiser is a bucket in
which its windows can be counted. Windows next to each other mostly share their
minimiser; such a row of windows travels to the bucket as one packed string.
There the windows are sorted and counted by their text.

Two things keep the traffic small. Minimisers that occur only once in the
corpus cannot have a repeated window: a bitmap of fixed size tells most of them
apart before any text is packed. And of equal strings in one batch only one is sent.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass
from itertools import groupby

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from plazalytics.llm.hashing import run_hashes
from plazalytics.sources.tables import run_dir, write_and_read

#: Words in the runs that minimisers are taken from.
RUN_WORDS = 8
#: Windows looked at together, so that very long texts need little memory.
WINDOW_CHUNK = 1 << 15
#: Bits of the bitmap of repeated minimisers; once it fills up, more strings travel than need to.
BITMAP_BITS = 27
#: Packed strings that one bucket may hold; the windows of larger buckets are counted one by one.
BUCKET_STRINGS = 100_000
SPACE = 32


def _sliding(best: np.ufunc, values: np.ndarray, width: int) -> np.ndarray:
    """Smallest or largest value of every ``width`` neighbours."""
    span = 1
    while span * 2 <= width:
        values, span = best(values[:-span], values[span:]), span * 2
    return best(values[: len(values) - (width - span)], values[width - span :])


@dataclass(frozen=True)
class PackedWindows:
    """Rows of neighbouring windows with one minimiser, from one chunk of a text."""

    minimisers: np.ndarray
    first_words: np.ndarray
    #: Where each packed string begins and ends in ``text``.
    begins: np.ndarray
    ends: np.ndarray
    text: bytes
    #: One value per place where a minimiser stands; a row may have several.
    places: np.ndarray


def packed_windows(text: bytes | None, window: int, run: int) -> Iterator[PackedWindows]:
    """The windows of a text, chunk by chunk; none if it has fewer words than a window."""
    words = (text or b"").split()
    width = window - run + 1
    for at in range(0, len(words) - window + 1, WINDOW_CHUNK):
        part = b" ".join(words[at : at + WINDOW_CHUNK + window - 1])
        data = np.frombuffer(part, np.uint8)
        gaps = np.flatnonzero(data == SPACE)
        starts, ends = np.r_[0, gaps + 1], np.r_[gaps, len(data)]
        runs = run_hashes(data, starts[: len(starts) - run + 1], ends[run - 1 :])
        lowest = _sliding(np.minimum, runs, width)
        # A run is a minimiser if it equals the lowest of any window around it, which none of these exceeds.
        around = _sliding(np.maximum, np.pad(lowest, width - 1), width)
        first = np.flatnonzero(np.r_[True, lowest[1:] != lowest[:-1]])
        after = np.r_[first[1:], len(lowest)]
        yield PackedWindows(
            lowest[first].view(np.int64), at + first, starts[first], ends[after + window - 2], part, runs[runs == around].view(np.int64)
        )


def _repeated_minimisers(texts: DataFrame, window: int, run: int, bits: int) -> np.ndarray:
    """Bitmap over the last ``bits`` bits of all minimisers that stand in more than one place."""

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found = [chunk.places for text in batch.column("text") for chunk in packed_windows(text.as_py(), window, run)]
            if found:
                keys, n = np.unique(np.concatenate(found), return_counts=True)
                yield pa.RecordBatch.from_arrays([pa.array(keys), pa.array(n)], ["minimiser", "n"])

    repeated = texts.select("text").mapInArrow(count, "minimiser bigint, n bigint").groupBy("minimiser").agg(F.sum("n").alias("n")).where("n > 1")
    slot = F.col("minimiser").bitwiseAND(F.lit((1 << bits) - 1))
    words = repeated.select(F.shiftright(slot, 6).alias("word"), F.expr("shiftleft(1L, cast(minimiser & 63 as int))").alias("bit"))
    rows = words.groupBy("word").agg(F.bit_or("bit").alias("bits")).toArrow()  # at most 2**(bits - 6) rows
    bitmap = np.zeros(1 << (bits - 6), np.int64)
    bitmap[rows.column("word").to_numpy()] = rows.column("bits").to_numpy()
    return bitmap


def _packed(texts: DataFrame, bitmap: np.ndarray, bits: int, window: int, run: int) -> DataFrame:
    """``id``, ``first`` word, ``minimiser``, ``digest`` of each packed string that may repeat.

    The first of equal strings in a batch also has the string itself and how often the batch holds it.
    """
    shared = texts.sparkSession.sparkContext.broadcast(bitmap)

    def pack(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            which, first, keys, digests, strings = [], [], [], [], []
            seen: dict[int, int] = {}
            times: list[int | None] = []
            for row, text in enumerate(batch.column("text")):
                for chunk in packed_windows(text.as_py(), window, run):
                    slot = chunk.minimisers & ((1 << bits) - 1)
                    for k in np.flatnonzero((shared.value[slot >> 6] >> (slot & 63)) & 1).tolist():
                        string = chunk.text[chunk.begins[k] : chunk.ends[k]]
                        digest = xxhash.xxh3_64_intdigest(string)
                        at = seen.setdefault(digest, len(times))
                        new = at == len(times)
                        times.append(0 if new else None)
                        times[at] += 1
                        strings.append(string if new else None)
                        which.append(row)
                        first.append(int(chunk.first_words[k]))
                        keys.append(int(chunk.minimisers[k]))
                        digests.append(digest)
            ids = batch.column("id").take(pa.array(which, pa.int64()))
            columns = [ids, pa.array(first, pa.int64()), pa.array(keys, pa.int64()), pa.array(np.array(digests, np.uint64).view(np.int64)), pa.array(times, pa.int64()), pa.array(strings, pa.binary())]
            yield pa.RecordBatch.from_arrays(columns, ["id", "first", "minimiser", "digest", "times", "string"])

    kind = texts.schema["id"].dataType.simpleString()
    return texts.mapInArrow(pack, f"id {kind}, first bigint, minimiser bigint, digest bigint, times bigint, string binary")


def _windows(string: bytes, window: int) -> list[bytes]:
    gaps = np.flatnonzero(np.frombuffer(string, np.uint8) == SPACE).tolist()
    starts, ends = [0, *(g + 1 for g in gaps)], [*gaps, len(string)]
    return [string[a:b] for a, b in zip(starts, ends[window - 1 :], strict=False)]


def repeated_runs(strings: list[tuple[int, int, bytes]], window: int) -> Iterator[tuple[int, int, int]]:
    """Runs of repeated windows in one bucket's strings (digest, times, text): digest, first and last window."""
    listed = sorted((text, k, i) for k, (_, _, string) in enumerate(strings) for i, text in enumerate(_windows(string, window)))
    hits: list[list[int]] = [[] for _ in strings]
    for _, same in groupby(listed, key=lambda w: w[0]):
        group = list(same)
        if len(group) > 1 or strings[group[0][1]][1] > 1:
            for _, k, i in group:
                hits[k].append(i)
    for (digest, _, _), places in zip(strings, hits, strict=True):
        if places:
            places = np.sort(places)
            breaks = np.flatnonzero(np.diff(places) > 1)
            for a, b in zip(places[np.r_[0, breaks + 1]], places[np.r_[breaks, len(places) - 1]], strict=True):
                yield digest, int(a), int(b)


def _count_buckets(strings: DataFrame, window: int) -> DataFrame:
    """``minimiser``, ``digest``, ``low`` and ``high`` (first and last window of each repeated run)."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        def rows() -> Iterator[tuple[int, int, int, bytes]]:
            for batch in batches:
                yield from zip(*(c.to_pylist() for c in batch.columns), strict=True)

        found: list[tuple[int, int, int, int]] = []
        send = lambda: pa.RecordBatch.from_arrays([pa.array(c, pa.int64()) for c in zip(*found, strict=True)], ["minimiser", "digest", "low", "high"])
        for minimiser, bucket in groupby(rows(), key=lambda r: r[0]):
            merged = []
            for digest, same in groupby(bucket, key=lambda r: r[1]):  # equal strings of several batches
                _, _, times, string = next(same)
                merged.append((digest, times + sum(r[2] for r in same), string))
            found += [(minimiser, *hit) for hit in repeated_runs(merged, window)]
            if len(found) >= 10_000:
                yield send()
                found.clear()
        if found:
            yield send()

    sent = strings.repartition("minimiser").sortWithinPartitions("minimiser", "digest")
    return sent.mapInArrow(run, "minimiser bigint, digest bigint, low bigint, high bigint")


def _count_windows(strings: DataFrame, window: int) -> DataFrame:
    """The same as :func:`_count_buckets` for buckets of any size: each window is counted by a 128-bit hash of its text."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for minimiser, digest, times, string in zip(*(c.to_pylist() for c in batch.columns), strict=True):
                hashes = [xxhash.xxh3_128_digest(w) for w in _windows(string, window)]
                n = len(hashes)
                yield pa.RecordBatch.from_arrays(
                    [pa.array([minimiser] * n), pa.array([digest] * n), pa.array(range(n), pa.int64()), pa.array([times] * n), pa.array(hashes, pa.binary())],
                    ["minimiser", "digest", "low", "times", "hash"],
                )

    same = strings.groupBy("minimiser", "digest").agg(F.sum("times").alias("times"), F.first("string").alias("string"))
    each = same.mapInArrow(run, "minimiser bigint, digest bigint, low bigint, times bigint, hash binary")
    repeated = each.groupBy("hash").agg(F.sum("times").alias("n")).where("n > 1").select("hash")
    return each.join(repeated, "hash").select("minimiser", "digest", "low", F.col("low").alias("high"))


def remove_repeated_passages(
    docs: DataFrame,
    id_col: str = "doc_id",
    text_col: str = "text",
    window_words: int = 35,
    run_words: int = RUN_WORDS,
    bitmap_bits: int = BITMAP_BITS,
    bucket_strings: int = BUCKET_STRINGS,
) -> DataFrame:
    """Texts without the words that any repeated window covers, one row per row of ``docs``.

    A window of ``window_words`` consecutive words repeats if the same words
    start anywhere else, in the same document too. All windows are judged on the
    input. Returns ``id_col``, ``n_words``, ``n_removed`` and ``text`` (the words that
    stay, joined by single spaces). Null texts have no words. Copies of a text
    remove each other entirely, whether or not they share an id. Ids may be null.
    """
    spark = docs.sparkSession
    # Ids may be null or repeated, so the text is part of a row's key.
    key = F.struct(F.col(id_col).alias("id"), F.xxhash64(text_col).alias("copy")).alias("id")
    texts = docs.select(key, F.col(text_col).cast("binary").alias("text"))
    bitmap = _repeated_minimisers(texts, window_words, run_words, bitmap_bits)
    packed = write_and_read(_packed(texts, bitmap, bitmap_bits, window_words, run_words), run_dir(spark, "packed-windows"))

    strings = packed.where("string is not null").select("minimiser", "digest", "times", "string")
    large = strings.groupBy("minimiser").count().where(F.col("count") > bucket_strings).select("minimiser")
    large = write_and_read(large, run_dir(spark, "large-buckets"))
    if large.isEmpty():
        runs = _count_buckets(strings, window_words)
    else:
        runs = _count_buckets(strings.join(large, "minimiser", "left_anti"), window_words).unionByName(
            _count_windows(strings.join(large, "minimiser", "left_semi"), window_words)
        )
    covered = packed.select("id", "first", "minimiser", "digest").join(runs, ["minimiser", "digest"])
    span = F.struct((F.col("first") + F.col("low")).alias("begin"), (F.col("first") + F.col("high") + window_words).alias("end"))
    covered = covered.groupBy("id").agg(F.collect_list(span).alias("spans"))

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            total, removed, left = [], [], []
            for text, spans in zip(batch.column("text"), batch.column("spans"), strict=True):
                words = (text.as_py() or b"").split()
                total.append(len(words))
                if spans.is_valid:
                    edges = np.zeros(len(words) + 1, np.int64)
                    np.add.at(edges, spans.values.field("begin").to_numpy(), 1)
                    np.add.at(edges, spans.values.field("end").to_numpy(), -1)
                    words = [words[k] for k in np.flatnonzero(np.cumsum(edges[:-1]) == 0)]
                removed.append(total[-1] - len(words))
                left.append(b" ".join(words))
            columns = [batch.column("id"), pa.array(total, pa.int64()), pa.array(removed, pa.int64()), pa.array(left, pa.binary())]
            yield pa.RecordBatch.from_arrays(columns, ["id", "n_words", "n_removed", "text"])

    kind = texts.schema["id"].dataType.simpleString()
    kept = texts.join(covered, "id", "left").mapInArrow(cut, f"id {kind}, n_words bigint, n_removed bigint, text binary")
    return kept.select(F.col("id.id").alias(id_col), "n_words", "n_removed", F.col("text").cast("string").alias("text"))
