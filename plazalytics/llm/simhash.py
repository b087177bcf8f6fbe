"""Near-duplicate groups of documents: SimHash fingerprints joined through a binary trie.

A document's fingerprint has a bit set when more than half of its word
shingles' hashes have it set. Documents whose fingerprints differ in at most
``max_bits`` bits are linked, and linked documents form one group.

The join walks a binary trie of the fingerprints against itself: pairs of
nodes descend together, the differing bits on their paths add up, and a pair
is dropped once it exceeds ``max_bits``. To spread the walk over a cluster,
the trie is built ``max_bits + 1`` times, each time with another block of the
fingerprint on top. Two fingerprints within the budget agree in at least one
whole block, so in one of these tries their paths part below that block: every
subtree under a top block can be walked alone. A subtree too large for one
task is cut again in the same way along its remaining bits.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import islice

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from plazalytics.llm.components import connected_components
from plazalytics.sources.tables import run_dir, write_and_read

HASH_SEED = 42
BITS = 64
#: Distinct fingerprints that one subtree walk may hold; larger subtrees are cut again.
SUBTREE_LIMIT = 4096
#: Shingles hashed at a time, so that very long texts need little memory.
SHINGLE_CHUNK = 1 << 16


def fingerprint(text: bytes | None, shingle_words: int) -> int:
    """SimHash of a UTF-8 text as a signed 64-bit integer; 0 for a text without words.

    Words are runs of non-space bytes with A-Z lower-cased. A text with fewer
    words than a shingle is one shingle.
    """
    words = (text or b"").lower().split()
    if not words:
        return 0
    width = min(shingle_words, len(words))
    shingles = map(b" ".join, zip(*(islice(words, i, None) for i in range(width)), strict=False))
    hashes = (xxhash.xxh64_intdigest(s, HASH_SEED) for s in shingles)
    total = len(words) - width + 1
    ones = np.zeros(BITS, np.int64)
    for start in range(0, total, SHINGLE_CHUNK):
        chunk = np.fromiter(hashes, "<u8", count=min(SHINGLE_CHUNK, total - start))
        ones += np.unpackbits(chunk.view(np.uint8).reshape(-1, 8), axis=1, bitorder="little").sum(axis=0, dtype=np.int64)
    return int(np.packbits(2 * ones > total, bitorder="little").view("<i8")[0])


def fingerprints(docs: DataFrame, id_col: str, text_col: str, shingle_words: int) -> DataFrame:
    """Columns ``id`` and ``fingerprint`` (bigint), one row per row of ``docs``."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            marks = [fingerprint(t.as_py(), shingle_words) for t in batch.column("text")]
            yield pa.RecordBatch.from_arrays([batch.column("id"), pa.array(marks, pa.int64())], ["id", "fingerprint"])

    rows = docs.select(F.col(id_col).alias("id"), F.col(text_col).cast("binary").alias("text"))
    return rows.mapInArrow(run, f"id {rows.schema['id'].dataType.simpleString()}, fingerprint bigint")


def close_pairs(codes: np.ndarray, lo: np.ndarray, hi: np.ndarray, depth: int, max_bits: int) -> tuple[np.ndarray, np.ndarray]:
    """Positions of all pairs of ``codes`` that differ in at most ``max_bits`` bits.

    ``codes`` holds distinct unsigned values; each range ``[lo, hi)`` is sorted
    and shares its first ``depth`` bits: it is a trie node. Only pairs from the
    same range are looked for.
    """
    node = (hi - lo) > 1
    a_lo, a_hi = lo[node], hi[node]
    b_lo, b_hi = a_lo, a_hi
    errors = np.zeros(len(a_lo), np.int64)
    left, right = [], []
    for bit in range(BITS - 1 - depth, -1, -1):
        if not len(a_lo):
            break
        zeros = np.concatenate([[0], np.cumsum((codes >> np.uint64(bit)) & np.uint64(1) == 0)])
        a_mid = a_lo + zeros[a_hi] - zeros[a_lo]
        b_mid = b_lo + zeros[b_hi] - zeros[b_lo]
        two = a_lo != b_lo  # a node met with itself has one mixed pair of children, not two
        a_lo, a_hi, b_lo, b_hi, errors = (
            np.concatenate(parts)
            for parts in (
                (a_lo, a_mid, a_lo, a_mid[two]),
                (a_mid, a_hi, a_mid, a_hi[two]),
                (b_lo, b_mid, b_mid, b_lo[two]),
                (b_mid, b_hi, b_hi, b_mid[two]),
                (errors, errors, errors + 1, errors[two] + 1),
            )
        )
        alone = (a_hi - a_lo == 1) & (b_hi - b_lo == 1)
        alive = (a_hi > a_lo) & (b_hi > b_lo) & (errors <= max_bits) & ~(alone & (a_lo == b_lo))
        leaf = alive & alone  # the rest of both paths is known: count its differing bits at once
        i, j = a_lo[leaf], b_lo[leaf]
        near = np.bitwise_count(codes[i] ^ codes[j]) <= max_bits
        left.append(i[near])
        right.append(j[near])
        a_lo, a_hi, b_lo, b_hi, errors = (x[alive & ~leaf] for x in (a_lo, a_hi, b_lo, b_hi, errors))
    empty = np.zeros(0, np.int64)
    return np.concatenate([empty, *left]), np.concatenate([empty, *right])


def _lowest_reachable(n: int, i: np.ndarray, j: np.ndarray) -> np.ndarray:
    """For each of ``n`` positions the lowest one reachable over the links i-j."""
    label = np.arange(n)
    while True:
        low = np.minimum(label[i], label[j])
        if (label[i] == low).all() and (label[j] == low).all():
            return label
        np.minimum.at(label, i, low)
        np.minimum.at(label, j, low)
        label = label[label]


def _walk(depth: int, max_bits: int):
    """Walks complete subtrees of sorted rows (tree, code, fingerprint); gives links to each group's first member."""

    def links(tree: np.ndarray, code: np.ndarray, mark: np.ndarray) -> pa.RecordBatch:
        code = code.view(np.uint64)
        top = code >> np.uint64(BITS - depth)
        starts = np.flatnonzero(np.r_[True, (top[1:] != top[:-1]) | (tree[1:] != tree[:-1])])
        i, j = close_pairs(code, starts, np.r_[starts[1:], len(code)], depth, max_bits)
        label = _lowest_reachable(len(code), i, j)
        linked = np.flatnonzero(label != np.arange(len(code)))
        return pa.RecordBatch.from_arrays([pa.array(mark[linked]), pa.array(mark[label[linked]])], ["a", "b"])

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held = [np.zeros(0, np.int64)] * 3
        for batch in batches:
            rows = [np.concatenate([h, batch.column(k).to_numpy()]) for k, h in enumerate(held)]
            if not len(rows[0]):
                continue
            top = rows[1].view(np.uint64) >> np.uint64(BITS - depth)
            last = (rows[0] == rows[0][-1]) & (top == top[-1])  # may go on in the next batch
            cut = int(np.argmax(last))
            held = [x[cut:] for x in rows]
            if cut:
                yield links(*(x[:cut] for x in rows))
        if len(held[0]):
            yield links(*held)

    return run


def _turned(rows: DataFrame, rest: int, block: int, max_bits: int) -> DataFrame:
    """Each row once per block of its last ``rest`` bits, with that block moved to their top."""
    mask = (1 << rest) - 1 if rest < BITS else -1
    low = F.col("code").bitwiseAND(F.lit(mask).cast("bigint"))
    turns = []
    for k in range(max_bits + 1):
        by = k * block
        turned = F.shiftleft(low, by).bitwiseAND(F.lit(mask).cast("bigint")).bitwiseOR(F.shiftrightunsigned(low, rest - by)) if by else low
        code = F.col("code").bitwiseAND(F.lit(~mask).cast("bigint")).bitwiseOR(turned)
        turns.append(F.struct((F.col("tree") * (max_bits + 1) + k).alias("tree"), code.alias("code"), F.col("fingerprint")))
    return rows.select(F.inline(F.array(*turns)))


def near_links(marks: DataFrame, max_bits: int, subtree_limit: int = SUBTREE_LIMIT) -> DataFrame:
    """Links ``a``, ``b`` that connect the same fingerprints as all pairs within ``max_bits`` bits do.

    ``marks`` holds distinct values in ``fingerprint``. Each subtree gives at
    most one link per fingerprint instead of all its pairs.
    """
    spark = marks.sparkSession
    level = marks.select(F.lit(0).cast("bigint").alias("tree"), F.col("fingerprint").alias("code"), "fingerprint")
    rest, found = BITS, None
    while True:
        block = max(1, rest // (max_bits + 1))
        level = _turned(level, rest, block, max_bits)
        rest -= block
        node = ["tree", F.shiftrightunsigned("code", rest).alias("node")]
        # A subtree of so few remaining bits cannot exceed the limit.
        large = None
        if 2**rest > subtree_limit:
            sizes = level.groupBy(*node).count().where(F.col("count") > subtree_limit).drop("count")
            large = write_and_read(sizes, run_dir(spark, "simhash-subtrees"))
            large = None if large.isEmpty() else large
        whole = level
        if large is not None:
            on = (F.col("l.tree") == F.col("s.tree")) & (F.shiftrightunsigned("l.code", rest) == F.col("s.node"))
            whole = level.alias("l").join(large.alias("s"), on, "left_anti")
            level = level.alias("l").join(large.alias("s"), on, "left_semi")
        walked = (
            whole.repartition("tree", F.shiftrightunsigned("code", rest))
            .sortWithinPartitions("tree", "code")
            .mapInArrow(_walk(BITS - rest, max_bits), "a bigint, b bigint")
        )
        found = walked if found is None else found.union(walked)
        if large is None:
            return found


def near_duplicate_groups(
    docs: DataFrame,
    id_col: str = "doc_id",
    text_col: str = "text",
    shingle_words: int = 3,
    max_bits: int = 2,
    subtree_limit: int = SUBTREE_LIMIT,
) -> DataFrame:
    """One row per row of ``docs``: ``id_col``, ``fingerprint`` and ``component_id``.

    ``component_id`` is the smallest id reachable over links of at most
    ``max_bits`` differing fingerprint bits, the row's own id included.
    Texts that are null, empty or blank have fingerprint 0 and are linked like
    any other. Repeated rows are kept; a null id gets the group's smallest id.
    Other columns of ``docs`` are ignored, an empty table gives no rows.
    """
    spark = docs.sparkSession
    # Stored once: the texts are read a single time.
    marked = write_and_read(fingerprints(docs, id_col, text_col, shingle_words), run_dir(spark, "simhash-fingerprints"))
    first = marked.groupBy("fingerprint").agg(F.min("id").alias("first"))
    groups = connected_components(near_links(first.select("fingerprint"), max_bits, subtree_limit))
    led = first.join(groups.withColumnRenamed("node", "fingerprint"), "fingerprint", "left").select(
        "fingerprint", "first", F.coalesce("root", "fingerprint").alias("root")
    )
    smallest = led.groupBy("root").agg(F.min("first").alias("component_id"))
    named = led.join(smallest, "root").select("fingerprint", "component_id")
    return marked.join(named, "fingerprint").select(F.col("id").alias(id_col), "fingerprint", "component_id")
