"""Jobs over the tables under ``root`` (``<root>/<name>.parquet``), each with its production parameters."""

from __future__ import annotations

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from plazalytics.llm import alignment, decontaminate, language, licenses, mixing, secrets, simhash, substrings, topk, toxicity, warc
from plazalytics.sources.tables import read_table, run_dir


def fold(id_col: str, parts: int) -> Column:
    """The part, from 0, that a row falls in by the CRC-32 of its id as text."""
    return F.crc32(F.col(id_col).cast("string").cast("binary")) % parts


def secret_scan(spark: SparkSession, root: str) -> DataFrame:
    """Credentials in every document, with those that only one owner holds told from copied examples."""
    found = secrets.scan_secrets(read_table(spark, root, "documents"))
    counts = [secrets.count_kind(F.col("found"), kind).alias(f"n_{kind}") for kind in secrets.BASE_KINDS]
    return found.select("doc_id", *counts, secrets.base_digest(F.col("found")).alias("base_sha256"), "spans", "n_live", "n_example")


def near_duplicate_documents(spark: SparkSession, root: str) -> DataFrame:
    """Groups of documents whose fingerprints over three-word shingles differ in at most two bits."""
    groups = simhash.near_duplicate_groups(read_table(spark, root, "documents"), shingle_words=3, max_bits=2)
    return groups.select("doc_id", F.lower(F.lpad(F.hex("fingerprint"), 16, "0")).alias("fingerprint"), "component_id")


def document_languages(spark: SparkSession, root: str) -> DataFrame:
    """The language of every document; a fifth of the documents is kept out of the training."""
    docs = read_table(spark, root, "documents")
    held_out = fold("doc_id", 5) == 0
    model = language.fit_language_model(docs.where(~held_out))
    return language.identify_languages(docs, model).select("doc_id", held_out.alias("held_out"), "lang_pred", "score", "rejected")


def source_mix(spark: SparkSession, root: str) -> DataFrame:
    """How many words the training mix takes from every document."""
    mixed = mixing.mix_sources(read_table(spark, root, "documents"), weights=(1, 2, 3), most_copies=3)
    return mixed.select("doc_id", "size", "source_size", "target", "taken", "copies")


def benchmark_contamination(spark: SparkSession, root: str) -> DataFrame:
    """Benchmark passages of 13 words in every document, and whether they make up a twentieth of it."""
    found = decontaminate.find_contamination(read_table(spark, root, "documents"), read_table(spark, root, "benchmark"))
    return found.select(
        "doc_id",
        "n_words",
        "n_hit",
        F.size("items").cast("bigint").alias("n_items"),
        F.sha2(F.array_join("items", ","), 256).alias("items_sha256"),
        F.coalesce(decontaminate.is_contaminated(F.col("n_hit"), F.col("n_words")), F.lit(False)).alias("contaminated"),
    )


def archived_pages(spark: SparkSession, root: str) -> DataFrame:
    """Writes all pages to new web archives and lists the records found in them."""
    path = run_dir(spark, "archives")
    warc.write_archives(read_table(spark, root, "pages"), path)
    return warc.read_archives(spark, path).select("page_id", "payload_bytes", "payload_digest", "record_type", "refers_to", "intact")


def nearest_vectors(spark: SparkSession, root: str) -> DataFrame:
    """The 20 best matches of every twentieth vector among all others."""
    return topk.top_k(read_table(spark, root, "embeddings"), F.col("vec_id") % 20 == 0, k=20, scale=64)


def unrepeated_texts(spark: SparkSession, root: str) -> DataFrame:
    """What is left of every document without passages of 35 words or more that stand elsewhere too."""
    kept = substrings.remove_repeated_passages(read_table(spark, root, "documents"), window_words=35)
    return kept.select("doc_id", "n_words", "n_removed", F.sha2("text", 256).alias("kept_sha256"))


def document_toxicity(spark: SparkSession, root: str) -> DataFrame:
    """How likely every document is toxic; a quarter of the documents is kept out of the training."""
    docs, labels = read_table(spark, root, "documents"), read_table(spark, root, "labels")
    held_out = fold("doc_id", 4) == 2
    scored = toxicity.score_toxicity(docs, toxicity.fit_toxicity_model(docs, labels.where(~held_out)))
    return scored.select("doc_id", held_out.alias("held_out"), "score", (F.col("score") >= 0.3).cast("int").alias("predicted"))


def license_scan(spark: SparkSession, root: str) -> DataFrame:
    """Licences named in every document, and how much their terms limit reuse."""
    found = licenses.scan_licenses(read_table(spark, root, "documents"))
    base = F.filter("places", lambda p: p["base"])
    starts = F.transform(base, lambda p: p["start"])
    return found.select(
        "doc_id",
        "n_words",
        F.size(base).cast("bigint").alias("n_base"),
        F.array_min(starts).alias("first_word"),
        F.array_max(starts).alias("last_word"),
        licenses.label_list(base).alias("base_labels"),
        licenses.label_list(F.col("places")).alias("labels"),
        F.col("limit").alias("score"),
    )


def tokenizer_alignment(spark: SparkSession, root: str, tokenizers: str | None = None) -> DataFrame:
    """How the tokens of a byte-level and of a sentence-piece tokenizer correspond in every document.

    ``tokenizers`` is the folder of their files, by default that of the environment variable TOKENIZER_DIR.
    """
    folder = tokenizers or os.environ["TOKENIZER_DIR"]
    compared = alignment.compare_tokens(read_table(spark, root, "documents"), f"{folder}/byte_bpe_50k.json", f"{folder}/piece_bpe_32k.model")
    digest = F.when(F.col("groups") == "", F.lit("")).otherwise(F.sha2("groups", 256))
    return compared.select("doc_id", "n_a", "n_b", "n_groups", "n_links", "n_best", "count_sum", digest.alias("groups_sha256"))
