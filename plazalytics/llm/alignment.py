"""Aligning the tokens that two tokenizers cut the same texts into.

One tokenizer works on bytes (byte-level BPE), the other on characters with
single bytes for rare ones (sentence pieces). Both report where their tokens
stand. These spans are the coarse cuts: in plain ASCII text they are exact.
Where a token is only part of a character, spans cannot tell its end, so the
lengths of the decoded bytes are used instead.

Neither tokenizer lets a token reach over a single space between two visible
characters. So texts are cut there, each different piece of a batch is tokenized
and aligned once, and a text's alignment is put together from its pieces.
"""

from __future__ import annotations

import os
import re
import zlib
from collections.abc import Iterable, Iterator
from itertools import chain, pairwise
from operator import attrgetter
from pathlib import Path

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from plazalytics.sources.tables import run_dir, write_and_read

#: A space that no token crosses. U+2581 is how sentence pieces write a space.
CUT = re.compile(r"(?<=[^\s▁]) (?=[^\s▁])")
#: Characters of a text that are cut at a time, and pieces that are tokenized at a time.
TEXT_CHUNK, PIECE_CHUNK = 1 << 20, 2000
#: Different pieces that are remembered before the texts read so far are put together.
MOST_PIECES = 500_000
#: Words whose tokens are put together at a time, and rows whose tokens are looked at together afterwards.
WORD_CHUNK, ROW_CHUNK = 1 << 18, 256
ALIGNED = "a array<int>, b array<int>, a_last array<boolean>, b_last array<boolean>"
#: The same as bytes, see :func:`_packed`.
PACKED = "a binary, b binary"


def _byte_level(token: str, letters: dict[str, int]) -> bytes:
    return bytes(letters[c] for c in token)


def _byte_letters() -> dict[str, int]:
    """Byte-level vocabularies write printable bytes as themselves and the others, in order, from U+0100 on."""
    plain = [*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100)]
    rest = [b for b in range(256) if b not in plain]
    return {chr(b): b for b in plain} | {chr(0x100 + k): b for k, b in enumerate(rest)}


def _joined(lists: Iterable[Iterable[int]]) -> np.ndarray:
    return np.fromiter(chain.from_iterable(lists), np.int64)


def _cuts(sizes: np.ndarray) -> np.ndarray:
    return np.concatenate([np.zeros(1, np.int64), np.cumsum(sizes, dtype=np.int64)])


def _gathered(values: np.ndarray, cuts: np.ndarray, which: np.ndarray) -> np.ndarray:
    """The runs ``values[cuts[k]:cuts[k + 1]]`` of each ``k`` in ``which``, one after the other."""
    sizes = cuts[which + 1] - cuts[which]
    return values[np.repeat(cuts[which] - _cuts(sizes)[:-1], sizes) + np.arange(sizes.sum())]


class Aligner:
    """Both tokenizers, made from the contents of their files, and the bytes of all their tokens."""

    def __init__(self, byte_tokenizer: bytes, piece_tokenizer: bytes) -> None:
        os.environ["TOKENIZERS_PARALLELISM"] = "false"  # Spark runs a task per core already
        import sentencepiece
        from tokenizers import Tokenizer

        self.a = Tokenizer.from_str(byte_tokenizer.decode())
        self.a.encode_special_tokens = True  # their names inside texts are ordinary text
        self.b = sentencepiece.SentencePieceProcessor(model_proto=piece_tokenizer)
        letters = _byte_letters()
        added = {k: t.content.encode() for k, t in self.a.get_added_tokens_decoder().items()}
        vocabulary = {k: t for t, k in self.a.get_vocab().items()}
        self.a_bytes = [added[k] if k in added else _byte_level(vocabulary.get(k, ""), letters) for k in range(max(vocabulary) + 1)]
        names = [self.b.id_to_piece(k) for k in range(self.b.vocab_size())]
        self.single = np.array([self.b.is_byte(k) for k in range(len(names))])
        self.b_bytes = [bytes([int(t[3:5], 16)]) if one else t.replace("▁", " ").encode() for t, one in zip(names, self.single, strict=True)]
        self.a_lengths, self.b_lengths = (np.array([len(t) for t in table]) for table in (self.a_bytes, self.b_bytes))

    def align(self, pieces: list[str], apart: bool = False) -> tuple[np.ndarray, tuple[np.ndarray, ...]]:
        """Whether both tokenizers keep each piece's bytes, its tokens, and which of them are the last of a group.

        A group ends where a token of both ends. Returns, for ``a`` and ``b``, all
        tokens, how many each piece has, and whether each is the last of its group.
        Pieces are tokenized in lines, which is faster, unless ``apart`` is set or a line is not kept.
        """
        lines = pieces if apart else _lines(pieces)
        texts = [" " + t for t in lines]
        first = self.a.encode_batch(texts, add_special_tokens=False)
        second = self.b.encode(lines, return_type="proto", num_threads=1)
        joined = "".join(texts)
        chars, data = np.frombuffer(joined.encode("utf-32-le"), np.uint32), joined.encode()
        at = _cuts(1 + (chars > 0x7F) + (chars > 0x7FF) + (chars > 0xFFFF))  # the byte at which each character begins
        begin = _cuts(np.array([len(t) for t in texts]))[:-1]
        bounds = at[np.append(begin, len(chars))].tolist()

        # Spans are exact but for parts of characters. Those of a count characters, those of b bytes after the line's first space.
        n_a, n_b = np.array([len(t) for t in first]), np.array([len(t.pieces) for t in second])
        last = np.repeat(begin, n_a) + _joined((end for _, end in t.offsets) for t in first)
        spans = _joined(chain.from_iterable(map(attrgetter("id", "end"), t.pieces)) for t in second)
        b, b_end = spans[::2], np.repeat(at[begin], n_b) + spans[1::2] + 1
        sides = [
            (_joined(t.ids for t in first), n_a, at[last], chars[last - 1] > 0x7F, self.a_bytes, self.a_lengths),
            (b, n_b, b_end, self.single[b], self.b_bytes, self.b_lengths),
        ]
        kept, ends = np.ones(len(texts), bool), []
        for tokens, n, end, rough, table, lengths in sides:
            decoded = _cuts(lengths[tokens])
            starts = decoded[_cuts(n)]
            whole = b"".join(map(table.__getitem__, tokens.tolist()))
            cuts = starts.tolist()
            kept &= [whole[cuts[k] : cuts[k + 1]] == data[bounds[k] : bounds[k + 1]] for k in range(len(texts))]
            ends.append(np.where(rough, decoded[1:] + np.repeat(at[begin] - starts[:-1], n), end))
        if not apart and not kept.all():
            return self.align(pieces, apart=True)
        # Pieces that are not kept have no tokens. All others end with a group.
        stay = [np.repeat(kept, n) for _, n, *_ in sides]
        ends = [end[s] for end, s in zip(ends, stay, strict=True)]
        shared = np.intersect1d(*ends, assume_unique=True)
        place = at[_cuts(np.array([len(p) + 1 for p in pieces]))]
        if not apart and not np.isin(place[1:], shared).all():
            return self.align(pieces, apart=True)
        found = []
        for (tokens, *_), s, end in zip(sides, stay, ends, strict=True):
            found += [tokens[s].astype(np.int32), np.diff(np.searchsorted(end, place, side="right")), np.isin(end, shared)]
        return (kept if apart else np.ones(len(pieces), bool)), tuple(found)


def _lines(pieces: list[str]) -> list[str]:
    """The pieces with the spaces that no token crosses put back; those that begin or end with a space start a new line."""
    lines, start = [], 0
    for k in range(1, len(pieces) + 1):
        if k == len(pieces) or not CUT.match(f"{pieces[k - 1][-1]} {pieces[k][0]}", 1):
            lines.append(" ".join(pieces[start:k]))
            start = k
    return lines


def _pieces(text: str) -> Iterator[str]:
    at = 0
    while found := CUT.search(text, at + TEXT_CHUNK):
        yield from CUT.split(text[at : found.start()])
        at = found.end()
    yield from CUT.split(text[at:])


def _put_together(ids: pa.Array, words: list[np.ndarray], pieces: list[str], aligner: Aligner) -> Iterator[pa.RecordBatch]:
    """Rows of :data:`ALIGNED` for texts given as places in the list of pieces."""
    parts = [aligner.align(pieces[at : at + PIECE_CHUNK]) for at in range(0, len(pieces), PIECE_CHUNK)]
    kept = np.concatenate([np.ones(0, bool), *(k for k, _ in parts)])
    words = [w if kept[w].all() else w[:0] for w in words]
    a, n_a, a_last, b, n_b, b_last = (np.concatenate([np.zeros(0, kind), *(found[k] for _, found in parts)]) for k, kind in enumerate([np.int32, np.int64, bool] * 2))
    # A few rows at a time, as their tokens take more room than their words.
    lot = _cuts(np.array([len(w) for w in words]))[:-1] // WORD_CHUNK
    for rows in np.split(np.arange(len(words)), np.flatnonzero(np.diff(lot)) + 1):
        which = np.concatenate([words[k] for k in rows])
        last = _cuts(np.array([len(words[k]) for k in rows]))
        lists = [
            pa.ListArray.from_arrays(pa.array(_cuts(n[which])[last], pa.int32()), pa.array(_gathered(values, _cuts(n), which)))
            for values, n in ((a, n_a), (b, n_b), (a_last, n_a), (b_last, n_b))
        ]
        yield pa.RecordBatch.from_arrays([ids.take(pa.array(rows)), *lists], ["id", "a", "b", "a_last", "b_last"])


def align_tokens(docs: DataFrame, byte_tokenizer: str, piece_tokenizer: str, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Tokens of every text by both tokenizers, in groups that cover the same bytes, one row per row of ``docs``.

    ``byte_tokenizer`` is the path (on the machine of the driver) of a byte-level BPE in
    JSON, which gets a space before each text; ``piece_tokenizer`` that of a sentence-piece model with byte
    fallback, which adds this space itself. Returns ``id_col``, the token ids ``a``
    and ``b``, and ``a_last`` and ``b_last``: whether each token is the last of its group.
    Texts that are null, empty or not kept byte by byte have no tokens. Other
    columns are ignored; repeated rows each get the same result.
    """
    return _aligned(docs, byte_tokenizer, piece_tokenizer, id_col, text_col, packed=False)


def _aligned(docs: DataFrame, byte_tokenizer: str, piece_tokenizer: str, id_col: str, text_col: str, packed: bool) -> DataFrame:
    """Rows of :func:`align_tokens`, their arrays as bytes if ``packed``."""
    spark = docs.sparkSession
    files = spark.sparkContext.broadcast((Path(byte_tokenizer).read_bytes(), Path(piece_tokenizer).read_bytes()))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        aligner = Aligner(*files.value)
        for batch in batches:
            index: dict[str, int] = {}
            words: list[np.ndarray] = []
            done = 0
            for row, text in enumerate(batch.column("text"), 1):
                pieces = _pieces(text.as_py()) if text.as_py() else ()
                words.append(np.fromiter((index.setdefault(p, len(index)) for p in pieces), np.int32))
                if len(index) > MOST_PIECES or row == batch.num_rows:
                    found = _put_together(batch.column("id").slice(done, len(words)), words, list(index), aligner)
                    yield from map(_packed, found) if packed else found
                    index, words, done = {}, [], row

    rows = docs.select(F.col(id_col).alias("id"), F.col(text_col).alias("text"))
    kind = rows.schema["id"].dataType.simpleString()
    return rows.mapInArrow(run, f"id {kind}, {PACKED if packed else ALIGNED}").withColumnRenamed("id", id_col)


def _packed(batch: pa.RecordBatch) -> pa.RecordBatch:
    """Each row's tokens of a side as compressed bytes, as reading stored arrays takes Spark many times their size in memory.

    First comes the lowest byte of every token id, then the next one, and last a byte
    with the bits before them and, as its lowest bit, whether the token ends a group.
    """
    sides = []
    for side in ("a", "b"):
        ids, last = (batch.column(c).flatten().to_numpy(zero_copy_only=False) for c in (side, f"{side}_last"))
        layers = np.stack([ids & 0xFF, ids >> 8 & 0xFF, ids >> 16 << 1 | last]).astype(np.uint8)
        offsets = batch.column(side).offsets.to_numpy()
        sides.append(pa.array([zlib.compress(layers[:, at:to].tobytes(), 1) for at, to in pairwise((offsets - offsets[0]).tolist())], pa.binary()))
    return pa.RecordBatch.from_arrays([batch.column("id"), *sides], ["id", "a", "b"])


def _unpacked(batch: pa.RecordBatch) -> pa.RecordBatch:
    columns = {c: batch.column(c) for c in batch.schema.names}
    for side in ("a", "b"):
        rows = [np.frombuffer(zlib.decompress(x), np.uint8).reshape(3, -1) for x in batch.column(side).to_pylist()]
        low, high, rest = np.concatenate(rows, axis=1).astype(np.int32)
        cuts = pa.array(_cuts(np.array([x.shape[1] for x in rows])), pa.int32())
        columns[side] = pa.ListArray.from_arrays(cuts, pa.array(low | high << 8 | rest >> 1 << 16))
        columns[f"{side}_last"] = pa.ListArray.from_arrays(cuts, pa.array((rest & 1).astype(bool)))
    return pa.RecordBatch.from_pydict(columns)


def _few_rows(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Rows of :func:`align_tokens`, packed or not, a few at a time."""
    for batch in batches:
        for at in range(0, batch.num_rows, ROW_CHUNK):
            rows = batch.slice(at, ROW_CHUNK)
            yield rows if pa.types.is_list(rows.column("a").type) else _unpacked(rows)


def _tokens(batch: pa.RecordBatch, side: str) -> tuple[np.ndarray, np.ndarray]:
    """All token ids of one side of a batch, and the places of those that end a group."""
    last = batch.column(f"{side}_last").flatten().to_numpy(zero_copy_only=False)
    return batch.column(side).flatten().to_numpy().astype(np.int64), np.flatnonzero(last)


def _links(batch: pa.RecordBatch) -> tuple[np.ndarray, np.ndarray]:
    """For each group of a batch one key for the tokens of both sides that end it, and how many groups each row has."""
    (a, a_last), (b, b_last) = _tokens(batch, "a"), _tokens(batch, "b")
    offsets = batch.column("a").offsets.to_numpy()
    return a[a_last] << 32 | b[b_last], np.diff(np.searchsorted(a_last, offsets - offsets[0]))


def count_links(aligned: DataFrame) -> DataFrame:
    """``a``, ``b`` and how often (``n``) these two tokens end together in all rows of :func:`align_tokens`.

    The bytes of one such token are the end of the other's. So there are never
    more pairs than the tokens of both vocabularies have bytes, however large the corpus.
    """

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in _few_rows(batches):
            keys, n = np.unique(_links(batch)[0], return_counts=True)
            yield pa.RecordBatch.from_arrays([pa.array(keys >> 32), pa.array(keys & 0xFFFFFFFF), pa.array(n)], ["a", "b", "n"])

    each = aligned.select([c for c in aligned.columns if c in ("a", "b", "a_last", "b_last")]).mapInArrow(run, "a bigint, b bigint, n bigint")
    return each.groupBy("a", "b").agg(F.sum("n").alias("n"))


def _as_text(batch: pa.RecordBatch) -> list[str]:
    """Each row's groups as ``a1,a2|b1;a3|b2,b3``."""
    (a, a_last), (b, b_last) = _tokens(batch, "a"), _tokens(batch, "b")
    cuts = [np.concatenate([[0], last + 1]) for last in (a_last, b_last)]
    # A group's tokens of one side follow all earlier groups, and those of the other its own of the first.
    at_a = np.arange(len(a)) + np.repeat(cuts[1][:-1], np.diff(cuts[0]))
    at_b = np.arange(len(b)) + np.repeat(cuts[0][1:], np.diff(cuts[1]))
    ids, marks = np.empty(len(a) + len(b), np.int64), np.zeros(len(a) + len(b), np.int64)
    ids[at_a], ids[at_b] = a, b
    marks[at_a[a_last]], marks[at_b[b_last]] = 1, 2
    # Every token with the sign that follows it is made once.
    keys, which = np.unique(ids * 3 + marks, return_inverse=True)
    names = [f"{key // 3}{',|;'[key % 3]}" for key in keys.tolist()]
    parts = list(map(names.__getitem__, which.tolist()))
    ends = (batch.column("a").offsets.to_numpy().astype(np.int64) + batch.column("b").offsets.to_numpy()).tolist()
    return ["".join(parts[at - ends[0] : to - ends[0]])[:-1] for at, to in zip(ends[:-1], ends[1:], strict=True)]


def compare_tokens(docs: DataFrame, byte_tokenizer: str, piece_tokenizer: str, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """How well the tokens of two tokenizers correspond, one row per row of ``docs``.

    Returns ``id_col``, ``n_a`` and ``n_b`` (tokens), ``n_groups``, ``n_links`` (pairs of
    tokens that end together), ``n_best`` (links that are the most frequent one of
    their token ``b`` in the corpus, ties included), ``count_sum`` (how often the corpus
    has each link, summed) and ``groups``, the aligned token ids as text:
    ``a1,a2|b1;a3|b2,b3``. For texts without tokens all are 0 or empty.
    """
    spark = docs.sparkSession
    aligned = _aligned(docs, byte_tokenizer, piece_tokenizer, id_col, text_col, packed=True)
    aligned = write_and_read(aligned, run_dir(spark, "aligned-tokens"))
    # Bounded by the vocabularies.
    counts = count_links(aligned).orderBy("a", "b").toArrow()
    a, b, n = (counts.column(c).to_numpy().astype(np.int64) for c in ("a", "b", "n"))
    most = np.zeros(b.max(initial=0) + 1, np.int64)
    np.maximum.at(most, b, n)
    shared = spark.sparkContext.broadcast((a << 32 | b, n, n == most[b]))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        keys, times, best = shared.value
        for batch in _few_rows(batches):
            links, groups = _links(batch)
            at, cuts = np.searchsorted(keys, links), _cuts(groups)
            summed = [_cuts(x[at])[cuts[1:]] - _cuts(x[at])[cuts[:-1]] for x in (best, times)] if len(keys) else [groups * 0] * 2
            numbers = [np.diff(batch.column("a").offsets.to_numpy()), np.diff(batch.column("b").offsets.to_numpy()), groups, groups, *summed]
            columns = [pa.array(x.astype(np.int64)) for x in numbers]
            yield pa.RecordBatch.from_arrays(
                [batch.column("id"), *columns, pa.array(_as_text(batch), pa.string())],
                ["id", "n_a", "n_b", "n_groups", "n_links", "n_best", "count_sum", "groups"],
            )

    kind = aligned.schema[id_col].dataType.simpleString()
    schema = f"id {kind}, n_a bigint, n_b bigint, n_groups bigint, n_links bigint, n_best bigint, count_sum bigint, groups string"
    return aligned.select(F.col(id_col).alias("id"), "a", "b").mapInArrow(run, schema).withColumnRenamed("id", id_col)
