"""Toxicity scores from class-conditional Kneser-Ney word models.

One model is learned from toxic texts and one from ordinary ones. Each tells how
likely a word is after the one before it: by how many texts hold the pair; where
they say little, by how many different words the word follows in its class; and
where that says little too, by a count of the words of both classes, which the
models share. So a rare word is about as likely in both and tells little.

A text is scored by the difference of both log-likelihoods, normalised by the
text's length. As a long text would dilute an insult, its most telling word pair
and its most telling word count too. Texts set aside from the counts tell what
each of the three is worth.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from plazalytics.llm.hashing import run_hashes
from plazalytics.sources.tables import run_dir, write_and_read

#: Taken off every count; what was seen once is no evidence at all.
DISCOUNT = 0.75
#: Labels of each class that are learned from; larger classes are sampled by a hash of their ids.
SAMPLE_LABELS = 100_000
#: Texts that set how much the evidence is worth, and their largest share.
CALIBRATION_TEXTS, CALIBRATION_SHARE = 20_000, 0.2
#: Bytes of a text that are hashed at once.
TEXT_CHUNK = 1 << 20
#: Stands before the first word.
START = 0
CLASSES = ("ordinary", "toxic")
#: How much likelier a text is as a toxic one, in logarithms: per word, and by its most telling pair and word.
EVIDENCE = ("per_word", "best_pair", "best_word")
#: Bytes of words: letters, digits and everything beyond ASCII.
IN_WORD = np.array([c >= 128 or chr(c).isalnum() for c in range(256)])


def word_hashes(text: str | None) -> np.ndarray:
    """64-bit hashes of the lower-cased words of a text."""
    data = np.frombuffer((text or "").lower().encode(errors="replace"), np.uint8)
    edges = np.diff(np.concatenate([[False], IN_WORD[data], [False]]).astype(np.int8))
    starts, ends = np.flatnonzero(edges == 1), np.flatnonzero(edges == -1)
    found = [np.empty(0, np.int64)]
    # Long texts are hashed in parts of whole words.
    for words in np.split(np.arange(len(starts)), np.flatnonzero(np.diff(starts // TEXT_CHUNK)) + 1):
        if len(words):
            at = starts[words[0]]
            found.append(run_hashes(data[at : ends[words[-1]]], starts[words] - at, ends[words] - at).view(np.int64))
    return np.concatenate(found)


def _pairs(words: np.ndarray) -> np.ndarray:
    """Rows of each word and the one before it."""
    return np.stack([np.concatenate([[START], words[:-1]])[: len(words)], words], axis=1)


@dataclass(frozen=True)
class ToxicityModel:
    """What the executors look up (see :func:`_tables`), and the weights of the :data:`EVIDENCE` and a constant."""

    tables: Broadcast
    weights: tuple[float, ...]


def _pair_counts(texts: DataFrame) -> DataFrame:
    """``before``, ``word`` and how many ``ordinary`` and ``toxic`` texts hold this pair."""

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found = [np.unique(_pairs(word_hashes(t.as_py())), axis=0) for t in batch.column("text")]
            pairs = np.concatenate([np.empty((0, 2), np.int64), *found])
            toxic = np.repeat(batch.column("toxic").to_numpy(), [len(p) for p in found])
            order = np.lexsort((pairs[:, 1], pairs[:, 0]))
            pairs, toxic = pairs[order], toxic[order]
            if len(pairs):
                first = np.flatnonzero(np.concatenate([[True], (pairs[1:] != pairs[:-1]).any(axis=1)]))
                n = [np.add.reduceat(toxic == k, first, dtype=np.int32) for k in range(2)]
                yield pa.RecordBatch.from_arrays([pa.array(x) for x in (pairs[first, 0], pairs[first, 1], *n)], ["before", "word", *CLASSES])

    counted = texts.select("text", "toxic").mapInArrow(count, "before bigint, word bigint, ordinary int, toxic int")
    return counted.groupBy("before", "word").agg(*[F.sum(c).cast("int").alias(c) for c in CLASSES])


def _tables(pairs: DataFrame) -> tuple[np.ndarray, ...]:
    """Sorted arrays of the model: words, their likelihoods and backoff weights, pairs, and their likelihoods.

    Only words and pairs seen more than once are listed, all others share the
    first place. Their number is bounded by the sample that was counted.
    """
    kept = lambda c: F.when(F.col(c) > 1, F.col(c) - DISCOUNT).otherwise(0.0)
    follows = [F.sum((F.col(c) > 0).cast("int")).alias(f"kinds_{c}") for c in CLASSES]
    as_word = pairs.groupBy("word").agg(*follows)
    # What a word's followers leave to words not seen after it.
    left = [F.coalesce(1 - F.try_divide(F.sum(kept(c)), F.sum(c)), F.lit(1.0)).cast("float").alias(f"left_{c}") for c in CLASSES]
    as_before = pairs.groupBy(F.col("before").alias("word")).agg(*left, *[F.sum(c).alias(f"n_{c}") for c in CLASSES])
    both = as_word.join(as_before, "word", "full").fillna(0, [f"kinds_{c}" for c in CLASSES]).fillna(1.0, [f"left_{c}" for c in CLASSES])
    seen = F.col("kinds_ordinary") + F.col("kinds_toxic")
    total = as_word.agg(F.count("*"), F.sum("kinds_ordinary"), F.sum("kinds_toxic")).first()
    rows = both.where((seen > 1) | (F.col("word") == START)).orderBy("word").toArrow()
    column = lambda name: rows.column(name).to_numpy().astype(np.float64)
    words = rows.column("word").to_numpy()

    # Likelihoods of a word by how many different words it follows.
    kinds = np.stack([column(f"kinds_{c}") for c in CLASSES])
    sizes = np.array([total[1] or 0, total[2] or 0], np.float64)[:, None] + 1
    shared = 1 / ((total[0] or 0) + 1)
    off = lambda n: np.where(n > 1, n - DISCOUNT, 0)
    own = np.concatenate([np.zeros((2, 1)), off(kinds) / sizes], axis=1)
    likely = own + (1 - own.sum(axis=1, keepdims=True)) * shared
    backoff = np.concatenate([np.ones((2, 1)), np.stack([column(f"left_{c}") for c in CLASSES])], axis=1)

    frequent = pairs.where("ordinary > 1 or toxic > 1").select("before", "word", *[kept(c).cast("float").alias(c) for c in CLASSES]).toArrow()
    place = lambda name: np.searchsorted(words, frequent.column(name).to_numpy()) + 1
    # A word that always follows the same one is not listed, nor are its pairs.
    before, word = place("before"), place("word")
    known = np.isin(frequent.column("before").to_numpy(), words) & np.isin(frequent.column("word").to_numpy(), words)
    key = (before * (len(words) + 1) + word)[known]
    order = np.argsort(key)
    times = np.stack([column(f"n_{c}") for c in CLASSES])
    after = np.stack([frequent.column(c).to_numpy()[known] / np.maximum(times[k][before[known] - 1], 1) for k, c in enumerate(CLASSES)])
    return words, likely.astype(np.float32), backoff.astype(np.float32), key[order], after[:, order].astype(np.float32)


def evidence(text: str | None, tables: tuple[np.ndarray, ...]) -> tuple[float, ...]:
    """The :data:`EVIDENCE` of a text; a text without words has none."""
    words, likely, backoff, pairs, after = tables
    said = word_hashes(text)
    if not len(said):
        return (0.0,) * len(EVIDENCE)
    at = _places(words, np.concatenate([[START], said]))
    before, word = at[:-1], at[1:]
    chance = backoff[:, before] * likely[:, word]
    pair = _places(pairs, before * (len(words) + 1) + word)
    chance[:, pair > 0] += after[:, pair[pair > 0] - 1]
    by_pair, by_word = (np.log(x[1]) - np.log(x[0]) for x in (chance, likely[:, word]))
    return float(by_pair.mean()), float(by_pair.max()), float(by_word.max())


def _places(listed: np.ndarray, values: np.ndarray) -> np.ndarray:
    """Places of values in a sorted list, from 1; 0 for those that are not listed."""
    at = np.searchsorted(listed, values)
    found = at < len(listed)
    found[found] = listed[at[found]] == values[found]
    return np.where(found, at + 1, 0)


def _compared(rows: DataFrame, tables: Broadcast, *more: str) -> DataFrame:
    """``id``, the :data:`EVIDENCE` of each text and the columns ``more``."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found = np.array([evidence(t.as_py(), tables.value) for t in batch.column("text")]).reshape(-1, len(EVIDENCE))
            yield pa.RecordBatch.from_arrays([batch.column("id"), *map(pa.array, found.T.copy()), *(batch.column(c) for c in more)], ["id", *EVIDENCE, *more])

    kinds = "".join(f", {c} double" for c in EVIDENCE) + "".join(f", {c} {rows.schema[c].dataType.simpleString()}" for c in more)
    return rows.select("id", "text", *more).mapInArrow(run, f"id {rows.schema['id'].dataType.simpleString()}{kinds}")


def _logistic(found: np.ndarray, toxic: np.ndarray, rounds: int = 50) -> tuple[float, ...]:
    """Weights of a logistic regression, lightly held towards 0 so that separable classes have some too."""
    x = np.column_stack([found, np.ones(len(found))])
    at, hold = np.zeros(x.shape[1]), np.eye(x.shape[1]) * 0.01
    for _ in range(rounds):
        p = 1 / (1 + np.exp(-np.clip(x @ at, -30, 30)))
        step = np.linalg.solve((x * (p * (1 - p))[:, None]).T @ x + hold, x.T @ (toxic - p) - hold @ at)
        at = at + step * min(1, 5 / max(np.abs(step).max(), 1e-12))
    return tuple(at.tolist())


def fit_toxicity_model(
    docs: DataFrame,
    labels: DataFrame,
    id_col: str = "doc_id",
    text_col: str = "text",
    label_col: str = "toxic",
    sample_labels: int = SAMPLE_LABELS,
    calibration_texts: int = CALIBRATION_TEXTS,
) -> ToxicityModel:
    """Learn from the documents whose id has the label 0 or 1; copies of a text with one label count once.

    Of each class about ``sample_labels`` labels are used, all if there are fewer.
    About ``calibration_texts`` texts, and no more than a fifth, are not counted; their
    labels set the weights of the evidence. Without texts of both classes among
    them, the weights are even. Ids, labels and texts that are null teach nothing.
    """
    spark = docs.sparkSession
    # A number from 0 to 1 that depends on a column only.
    lot = lambda column, seed: F.pmod(F.xxhash64(column, F.lit(seed)), F.lit(1 << 30)) / float(1 << 30)
    labels = labels.where(F.col(label_col).isin(0, 1)).select(F.col(id_col).alias("id"), F.col(label_col).cast("int").alias("toxic"))
    total = {r.toxic: r["count"] for r in labels.groupBy("toxic").count().collect()}
    share = F.when(F.col("toxic") == 1, min(1.0, sample_labels / total.get(1, 1))).otherwise(min(1.0, sample_labels / total.get(0, 1)))
    texts = docs.where(F.col(text_col).isNotNull()).select(F.col(id_col).alias("id"), F.col(text_col).alias("text"))
    # Both lists that are sent to the executors hold ids of the sample only, so no text has to be shuffled.
    known = texts.join(F.broadcast(labels.where(lot("id", 1) < share).distinct()), "id")
    chosen = known.groupBy(F.xxhash64("text").alias("key"), "toxic").agg(F.min("id").alias("id"))
    chosen = write_and_read(chosen, run_dir(spark, "labelled-texts"))
    aside = lot("key", 2) < min(CALIBRATION_SHARE, calibration_texts / max(1, chosen.count()))
    part = lambda rows: texts.join(F.broadcast(rows.select("id", "toxic")), "id")
    tables = spark.sparkContext.broadcast(_tables(write_and_read(_pair_counts(part(chosen.where(~aside))), run_dir(spark, "word-pairs"))))

    rows = _compared(part(chosen.where(aside)), tables, "toxic").toArrow()
    toxic = rows.column("toxic").to_numpy()
    if len(set(toxic.tolist())) < 2:
        return ToxicityModel(tables, (1.0,) * len(EVIDENCE) + (0.0,))
    return ToxicityModel(tables, _logistic(np.column_stack([rows.column(c).to_numpy() for c in EVIDENCE]), toxic))


def score_toxicity(docs: DataFrame, model: ToxicityModel, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """One row per row of ``docs``: ``id_col`` and ``score``, the probability that the text is toxic.

    Texts that are null or have no words get what the model gives a text that
    speaks for neither class. Repeated rows each get the same score.
    """
    rows = docs.select(F.col(id_col).alias("id"), F.col(text_col).alias("text"))
    line = sum((F.col(c) * weight for c, weight in zip(EVIDENCE, model.weights, strict=False)), F.lit(model.weights[-1]))
    line = F.greatest(F.least(line, F.lit(30.0)), F.lit(-30.0))
    return _compared(rows, model.tables).select(F.col("id").alias(id_col), (1 / (1 + F.exp(-line))).alias("score"))
