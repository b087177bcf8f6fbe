"""Language identification by the nearest of several centroids per language.

A text becomes a TF-IDF vector of its letter trigrams, hashed into a fixed
number of slots and normalised. Each language is described by a few centroids
of its training texts, so that prose, tables and short lines of one language
need not share one average. A text gets the language of the centroid with the
highest cosine; a text that is too far from every centroid is rejected.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

UNDETERMINED = "und"
SLOT_BITS = 12
SLOTS = 1 << SLOT_BITS
#: Characters taken at a time, so that very long texts need little memory.
TEXT_CHUNK = 1 << 20
#: Texts turned into vectors at a time.
VECTOR_CHUNK = 256
#: ASCII other than letters becomes a space; bytes of other characters stay.
LETTERS = bytes(c if c >= 128 or chr(c).isalpha() else 32 for c in range(256))


@dataclass(frozen=True)
class LanguageModel:
    """Inverse document frequencies, and centroids with the language of each."""

    idf: np.ndarray
    languages: list[str]
    centroids: np.ndarray


def trigram_counts(text: str | None) -> np.ndarray:
    """How often each hashed trigram of letters and word ends occurs in the whole text."""
    counts = np.zeros(SLOTS, np.int64)
    text = text or ""
    for at in range(0, len(text), TEXT_CHUNK):
        letters = f" {text[at : at + TEXT_CHUNK].lower()} ".encode(errors="replace").translate(LETTERS)
        b = np.frombuffer(letters, np.uint8).astype(np.uint32)
        gram = (b[:-2] << 16) | (b[1:-1] << 8) | b[2:]
        gram = gram[(b[1:-1] != 32)]  # a trigram has a letter in its middle
        counts += np.bincount((gram * np.uint32(2654435761)) >> np.uint32(32 - SLOT_BITS), minlength=SLOTS)
    return counts


def vectors(counts: np.ndarray, idf: np.ndarray) -> np.ndarray:
    """Normalised TF-IDF rows; frequencies are damped by their square root. A row without trigrams stays zero."""
    weighted = np.sqrt(counts) * idf
    length = np.linalg.norm(weighted, axis=1, keepdims=True)
    return (weighted / np.where(length > 0, length, 1)).astype(np.float32)


def _centroids(rows: np.ndarray, clusters: int, rounds: int = 10) -> np.ndarray:
    """Spherical k-means; starts from the mean and the texts farthest from what is already chosen."""
    unit = lambda x: x / max(float(np.linalg.norm(x)), 1e-12)
    chosen = [unit(rows.mean(axis=0))]
    while len(chosen) < min(clusters, len(rows)):
        chosen.append(rows[np.argmin((rows @ np.stack(chosen).T).max(axis=1))])
    centres = np.stack(chosen)
    for _ in range(rounds):
        nearest = (rows @ centres.T).argmax(axis=1)
        centres = np.stack([unit(rows[nearest == k].mean(axis=0)) if (nearest == k).any() else c for k, c in enumerate(centres)])
    return centres


def _inverse_document_frequencies(texts: DataFrame) -> np.ndarray:
    """From all rows of ``text``: each task adds up its own texts, Spark adds up the tasks."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        seen, n = np.zeros(SLOTS, np.int64), 0
        for batch in batches:
            for text in batch.column(0):
                seen += trigram_counts(text.as_py()) > 0
                n += 1
        if n:
            yield pa.RecordBatch.from_arrays([pa.array(np.arange(-1, SLOTS)), pa.array(np.r_[n, seen])], ["slot", "n"])

    table = texts.select("text").mapInArrow(run, "slot bigint, n bigint").groupBy("slot").agg(F.sum("n").alias("n"))
    totals = np.zeros(SLOTS + 1)
    for slot, n in table.collect():  # one row per slot
        totals[slot] = n
    return np.log((1 + totals[-1]) / (1 + totals[:-1])) + 0.1


def fit_language_model(
    labelled: DataFrame, text_col: str = "text", label_col: str = "lang", clusters: int = 4, per_language: int = 1000
) -> LanguageModel:
    """Learn from rows whose label is not null.

    Document frequencies come from all of them. The centroids of a language
    are clustered from at most ``per_language`` different texts, those with the
    smallest hashes, so every run picks the same ones. The model holds
    ``clusters`` vectors per language.
    """
    known = labelled.where(F.col(label_col).isNotNull() & F.col(text_col).isNotNull())
    known = known.select(F.col(text_col).alias("text"), F.col(label_col).cast("string").alias("label"))
    idf = _inverse_document_frequencies(known)

    keyed = known.withColumn("key", F.xxhash64("text"))
    # Hashes are spread evenly: the smallest ones lie in a range that holds four times as many, so few have to be ordered.
    share = F.lit(4.0 * per_language) / F.approx_count_distinct("key")
    ranges = keyed.groupBy("label").agg((share * 2.0**64 - 2.0**63).alias("upto"))
    low = keyed.select("label", "key").join(F.broadcast(ranges), "label").where(F.col("key") <= F.col("upto"))
    by_key = Window.partitionBy("label").orderBy("key")
    picked = low.select("label", "key").distinct().withColumn("nth", F.row_number().over(by_key))
    picked = picked.where(F.col("nth") <= per_language).drop("nth")
    # Bounded: per_language small keys for each language.
    sample = keyed.join(F.broadcast(picked), ["label", "key"]).dropDuplicates(["label", "key"])

    def cluster(rows: pd.DataFrame) -> pd.DataFrame:
        rows = rows.sort_values("key")
        points = vectors(np.stack([trigram_counts(t) for t in rows["text"]]), idf)
        points = points[points.any(axis=1)]
        if not len(points):
            return pd.DataFrame({"label": [], "nth": [], "centre": []})
        centres = _centroids(points, clusters)
        return pd.DataFrame({"label": rows["label"].iloc[0], "nth": range(len(centres)), "centre": [c.astype("<f4").tobytes() for c in centres]})

    found = sample.groupBy("label").applyInPandas(cluster, "label string, nth int, centre binary").orderBy("label", "nth").collect()
    centroids = np.stack([np.frombuffer(r["centre"], "<f4") for r in found]) if found else np.zeros((0, SLOTS), np.float32)
    return LanguageModel(idf, [r["label"] for r in found], centroids)


def identify_languages(
    docs: DataFrame, model: LanguageModel, id_col: str = "doc_id", text_col: str = "text", least_similarity: float = 0.1
) -> DataFrame:
    """One row per row of ``docs``: ``id_col``, ``lang_pred``, ``score`` and ``rejected``.

    ``score`` is the cosine to the nearest centroid, from 0 to 1. A text that is
    null, or has no letter, is ``und`` with score 0 and rejected, as is any text
    if the model knows no language. Other texts always get a language and are
    rejected if ``score`` is under ``least_similarity``. Equal scores go to the
    first language by name.
    """
    # Plain values, which executors can read without this package.
    shared = docs.sparkSession.sparkContext.broadcast((model.idf, model.languages, model.centroids))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        idf, languages, centroids = shared.value
        names = np.array([*languages, UNDETERMINED], object)
        for batch in batches:
            for at in range(0, batch.num_rows, VECTOR_CHUNK):
                part = batch.slice(at, VECTOR_CHUNK)
                best, score = np.full(part.num_rows, -1), np.zeros(part.num_rows)
                lettered = part.column("lettered").to_numpy(zero_copy_only=False).astype(bool)
                if len(centroids) and lettered.any():
                    texts = part.column("text").filter(part.column("lettered"))
                    near = vectors(np.stack([trigram_counts(t.as_py()) for t in texts]), idf) @ centroids.T
                    best[lettered], score[lettered] = near.argmax(axis=1), np.clip(near.max(axis=1), 0, 1)
                yield pa.RecordBatch.from_arrays([part.column("id"), pa.array(names[best], pa.string()), pa.array(score)], ["id", "lang_pred", "score"])

    text = F.col(text_col)
    rows = docs.select(F.col(id_col).alias("id"), text.alias("text"), F.coalesce(text.rlike(r"\p{L}"), F.lit(False)).alias("lettered"))
    found = rows.mapInArrow(run, f"id {rows.schema['id'].dataType.simpleString()}, lang_pred string, score double")
    rejected = (F.col("lang_pred") == UNDETERMINED) | (F.col("score") < least_similarity)
    return found.select(F.col("id").alias(id_col), "lang_pred", "score", rejected.alias("rejected"))
