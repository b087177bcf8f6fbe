"""Finding passages of benchmark items in training documents.

A document is compared with the benchmark by windows of consecutive words. To
look at few positions, the first pass takes short word sequences (anchors) from
the document at regular steps, so close together that every window holds a
whole anchor, and looks them up among all such sequences of the benchmark.
Only documents with a match go on to the second pass, which looks up every
window of words itself, text against text.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from plazalytics.sources.tables import run_dir, write_and_read

#: Characters that separate words, A-Z aside.
SEPARATORS = r"[\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+"
WORD = r"[^\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+"
UPPER, LOWER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"
#: Rows of benchmark sequences up to which they are sent to every executor; more are joined by a shuffle.
BROADCAST_ROWS = 2_000_000


def words(text: Column) -> Column:
    """Words of a text as an array, case as it stands; a null text has none."""
    return F.filter(F.split(F.coalesce(text, F.lit("")), SEPARATORS, -1), lambda w: w != "")


def _anchor_words(window: int) -> int:
    return (window + 1) // 2


def _sequences(tokens: Column, length: int, step: int = 1) -> Column:
    """``start``, ``length`` and ``words`` of every ``step``-th run of ``length`` tokens."""
    last = F.size(tokens) - length
    starts = F.when(last >= 0, F.sequence(F.lit(0), last, F.lit(step))).otherwise(F.array().cast("array<int>"))
    return F.transform(starts, lambda i: F.struct(i.alias("start"), F.lit(length).alias("length"), F.array_join(F.slice(tokens, i + 1, length), " ").alias("words")))


def _bounded(df: DataFrame, rows: int) -> DataFrame:
    return F.broadcast(df) if rows <= BROADCAST_ROWS else df


def benchmark_windows(benchmark: DataFrame, item_col: str, text_col: str, window_words: int) -> DataFrame:
    """``item``, ``length`` and ``words`` of every window; an item shorter than a window is one window."""
    tokens = words(F.translate(F.col(text_col), UPPER, LOWER))
    items = benchmark.select(F.col(item_col).alias("item"), tokens.alias("tokens")).where(F.size("tokens") > 0)
    items = items.withColumn("length", F.least(F.size("tokens"), F.lit(window_words)))
    sequences = F.transform(
        F.sequence(F.lit(0), F.size("tokens") - F.col("length")),
        lambda i: F.array_join(F.slice("tokens", i + 1, F.col("length")), " "),
    )
    return items.select("item", "length", F.explode(sequences).alias("words")).distinct()


def find_contamination(
    docs: DataFrame,
    benchmark: DataFrame,
    id_col: str = "doc_id",
    text_col: str = "text",
    item_col: str = "item_id",
    item_text_col: str = "text",
    window_words: int = 13,
) -> DataFrame:
    """Benchmark words in each document, one row per row of ``docs``.

    Returns ``id_col``, ``n_words``, ``n_hit`` (words inside any window that also
    occurs in the benchmark), ``items`` (sorted distinct ids, as strings, of the
    items with such windows) and ``spans`` (array of structs ``start``, ``length``
    of the matching windows, in words). Null texts have no words. Items without
    words match nothing; items without an id count towards ``n_hit`` only. Rows
    may share an id or have none: each is judged by its own text.
    """
    spark = docs.sparkSession
    windows = write_and_read(benchmark_windows(benchmark, item_col, item_text_col, window_words), run_dir(spark, "benchmark-windows"))
    # At most window_words rows.
    lengths = [r[0] for r in windows.select("length").distinct().orderBy("length").collect()]
    # Ids may be null or repeated, so the text is part of a row's key.
    key = F.struct(F.col(id_col).alias("id"), F.xxhash64(text_col).alias("copy")).alias("id")
    texts = docs.select(key, F.col(text_col).alias("text"))
    counted = texts.select("id", F.coalesce(F.regexp_count("text", F.lit(WORD)), F.lit(0)).cast("bigint").alias("n_words"))
    if not lengths:
        none = F.array().cast("array<struct<start:int,length:int>>")
        return counted.select(F.col("id.id").alias(id_col), "n_words", F.lit(0).cast("bigint").alias("n_hit"), F.array().cast("array<string>").alias("items"), none.alias("spans"))

    # First pass: anchors. lower() may join more letters than A-Z; the second pass decides.
    hashed = lambda sequences, size: F.transform(sequences, lambda s: F.xxhash64(F.lit(size), F.lower(s["words"])))
    anchored = []
    for n in lengths:
        size = _anchor_words(n)
        tokens = F.split("words", " ")
        grams = hashed(_sequences(tokens, size), size)
        anchored.append(windows.where(F.col("length") == n).select(F.explode(grams).alias("anchor")))
    anchors = anchored[0]
    for more in anchored[1:]:
        anchors = anchors.union(more)
    anchors = write_and_read(anchors.distinct(), run_dir(spark, "benchmark-anchors"))
    steps = F.flatten(F.array(*[hashed(_sequences(F.col("tokens"), _anchor_words(n), n - _anchor_words(n) + 1), _anchor_words(n)) for n in lengths]))
    looked_up = texts.select("id", words(F.col("text")).alias("tokens")).select("id", F.explode(steps).alias("anchor"))
    suspects = looked_up.join(_bounded(anchors, anchors.count()), "anchor", "left_semi").select("id").distinct()
    # Stored, so that its real size decides how the texts are joined.
    suspects = write_and_read(suspects, run_dir(spark, "benchmark-suspects"))

    # Second pass: every window of the suspects, by its text.
    lowered = words(F.translate("text", UPPER, LOWER))
    tokens = texts.join(suspects, "id", "left_semi").select("id", lowered.alias("tokens"))
    every = F.flatten(F.array(*[_sequences(F.col("tokens"), n) for n in lengths]))
    distinct_windows = windows.select("length", "words").distinct()
    hits = tokens.select("id", F.inline(every)).join(_bounded(distinct_windows, windows.count()), ["length", "words"], "left_semi")
    hits = write_and_read(hits, run_dir(spark, "benchmark-hits"))

    step = lambda done, s: F.struct(
        F.greatest(done["upto"], s["start"] + s["length"]).alias("upto"),
        (done["n"] + F.greatest(s["start"] + s["length"] - F.greatest(done["upto"], s["start"]), F.lit(0))).alias("n"),
    )
    covered = F.aggregate("spans", F.struct(F.lit(0).alias("upto"), F.lit(0).alias("n")), step, lambda done: done["n"])
    spans = hits.groupBy("id").agg(F.array_sort(F.collect_set(F.struct("start", "length"))).alias("spans"))
    items = (
        hits.select("id", "length", "words").distinct().join(_bounded(windows, windows.count()), ["length", "words"])
        .groupBy("id").agg(F.array_sort(F.collect_set(F.col("item").cast("string"))).alias("items"))
    )
    found = spans.join(items, "id").select("id", covered.cast("bigint").alias("n_hit"), "items", "spans")
    return counted.join(found, "id", "left").select(
        F.col("id.id").alias(id_col),
        "n_words",
        F.coalesce("n_hit", F.lit(0)).alias("n_hit"),
        F.coalesce("items", F.array().cast("array<string>")).alias("items"),
        F.coalesce("spans", F.array().cast("array<struct<start:int,length:int>>")).alias("spans"),
    )


def is_contaminated(n_hit: Column, n_words: Column, least_share: float = 0.05) -> Column:
    """Whether benchmark words make up ``least_share`` of a document or more."""
    return (n_hit > 0) & (n_hit * round(1 / least_share) >= n_words)
