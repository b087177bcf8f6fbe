"""From raw documents to a training mix: five stages, each stored before the next one reads it.

Every stage takes ``(spark, docs, root)`` and works on all documents that the
one before it kept. All but the last return the columns of ``documents``.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from plazalytics.llm import decontaminate, language, mixing, secrets, simhash
from plazalytics.sources.tables import read_table, run_dir, write_and_read

#: Bits for each key in what is sent to the executors to tell rows apart, and the most in all (16 MB).
KEY_BITS, MOST_BITS = 32, 1 << 27
#: Bits that one binary value of Spark's bitmap functions holds.
LOT_BITS = 1 << 15


def _keyed(docs: DataFrame) -> DataFrame:
    """``docs`` with its columns together in ``doc`` and a ``key`` of each row: its id, null last, and a hash of all columns.

    So different rows may share an id or lack one, and no column can clash with a
    stage's own. Only rows that are equal in every column share a key.
    """
    columns = [F.col(f"`{c}`") for c in docs.columns]
    key = F.struct(F.col("doc_id").isNull().alias("unnamed"), F.col("doc_id").alias("id"), F.xxhash64(*columns).alias("row"))
    return docs.select(key.alias("key"), F.struct(*columns).alias("doc"))


def _stored(rows: DataFrame, name: str) -> DataFrame:
    """A small table, stored so that its real size decides how it is joined."""
    return write_and_read(rows, run_dir(rows.sparkSession, name))


def _once(rows: DataFrame) -> DataFrame:
    """One of each group of equal rows; only rows that are repeated are shuffled."""
    repeated = _stored(rows.groupBy("key").count().where("count > 1").select("key"), "repeated-documents")
    return rows.join(repeated, "key", "left_anti").unionByName(rows.join(repeated, "key", "left_semi").dropDuplicates(["key"]))


def _apart(rows: DataFrame, keys: DataFrame) -> tuple[DataFrame, DataFrame]:
    """``rows`` whose key is certainly not among ``keys``, and all others, of which a few may not be among them either.

    The first are found without a shuffle, so only the others have to travel when
    they are joined to ``keys``. Each key sets one bit of a bitmap that every executor
    gets; once this has its largest size, more keys only make more rows travel.
    """
    size = max(LOT_BITS, min(MOST_BITS, 1 << (KEY_BITS * keys.count()).bit_length()))
    place = F.xxhash64("key").bitwiseAND(F.lit(size - 1))
    lot, bit = F.floor(place / LOT_BITS), place % LOT_BITS
    bitmap = keys.select(lot.alias("lot"), bit.alias("bit")).groupBy("lot").agg(F.bitmap_construct_agg("bit").alias("bits"))
    byte = F.conv(F.hex(F.substring("bits", (F.floor(F.col("bit") / 8) + 1).cast("int"), F.lit(1))), 16, 10).cast("int")
    is_set = F.coalesce(F.getbit(byte, (F.col("bit") % 8).cast("int")) == 1, F.lit(False))
    marked = rows.select("*", lot.alias("lot"), bit.alias("bit")).join(F.broadcast(bitmap), "lot", "left")
    return marked.where(~is_set).select(*rows.columns), marked.where(is_set).select(*rows.columns)


def keep_known_languages(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """Drops documents that are null or without letters, and those unlike every language of the corpus."""
    rows = _keyed(docs)
    texts = rows.select("key", "doc.text", "doc.lang")
    found = language.identify_languages(texts, language.fit_language_model(texts), id_col="key")
    return rows.join(_stored(found.where("rejected").select("key"), "unknown-languages"), "key", "left_anti").select("doc.*")


def drop_near_duplicates(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """Of each group of near-duplicate documents, repeated rows included, keeps that with the smallest id.

    Documents without an id come last; texts without words are one group.
    """
    rows = _keyed(docs)
    groups = simhash.near_duplicate_groups(rows.select("key", "doc.text"), id_col="key", shingle_words=3, max_bits=2)
    found = groups.groupBy("key").agg(F.count("*").alias("copies"), F.bool_or(F.col("key") != F.col("component_id")).alias("dropped"))
    found = _stored(found.where("dropped or copies > 1").select("key", "dropped"), "near-duplicates")
    alone, others = _apart(rows, found.select("key"))
    return alone.unionByName(others.join(found.where("dropped"), "key", "left_anti").dropDuplicates(["key"])).select("doc.*")


def drop_contaminated(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """Drops documents of which a twentieth or more is benchmark text; null texts stay."""
    rows = _keyed(docs)
    found = decontaminate.find_contamination(rows.select("key", "doc.text"), read_table(spark, root, "benchmark"), id_col="key")
    found = found.where(decontaminate.is_contaminated(F.col("n_hit"), F.col("n_words")))
    return rows.join(_stored(found.select("key"), "contaminated-documents"), "key", "left_anti").select("doc.*")


def mask_live_secrets(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """Replaces credentials that look live by a mask and corrects ``n_chars``; every row stays."""
    rows = _keyed(docs)
    found = secrets.scan_secrets(rows.select("key", "doc.text", "doc.source"), id_col="key").where("n_live > 0")
    found = _stored(found.select("key", "found").dropDuplicates(["key"]), "live-secrets")
    masked = F.when(F.col("found").isNotNull(), secrets.mask_secrets(F.col("doc.text"), F.col("found")))
    changed = rows.join(found, "key", "left").withColumn("masked", masked)
    new = {"text": F.col("masked"), "n_chars": F.char_length("masked")}
    column = lambda c: F.coalesce(new[c].cast(docs.schema[c].dataType), F.col(f"doc.`{c}`")) if c in new else F.col(f"doc.`{c}`")
    return changed.select(*[column(c).alias(c) for c in docs.columns])


def mix_to_weights(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """The training mix: each row as often as the mix takes it and those equal to it, numbered from 1 in the last column.

    That column is ``copy``, with underscores added while ``docs`` has a column of that name.
    """
    rows, name = _keyed(docs), "copy"
    while name in docs.columns:
        name += "_"
    mixed = mixing.mix_sources(rows.select("key", "doc.text", "doc.source"), id_col="key", weights=(1, 2, 3), most_copies=3)
    taken = _stored(mixed.groupBy("key").agg(F.sum("copies").alias("copies")).where("copies > 0"), "mixed-documents")
    copies = F.explode(F.sequence(F.lit(1), F.col("copies").cast("int"))).alias(name)
    return _once(rows).join(taken, "key").select("doc", copies).select("doc.*", name)


STAGES = [
    ("language", keep_known_languages),
    ("near duplicates", drop_near_duplicates),
    ("benchmark", drop_contaminated),
    ("secrets", mask_live_secrets),
    ("mix", mix_to_weights),
]


def run(spark: SparkSession, root: str) -> DataFrame:
    """Applies all stages to ``<root>/documents.parquet``; each result is written to the shared folder and read back."""
    docs = read_table(spark, root, "documents")
    for name, stage in STAGES:
        docs = write_and_read(stage(spark, docs, root), run_dir(spark, f"corpus-{name.replace(' ', '-')}"))
    return docs
