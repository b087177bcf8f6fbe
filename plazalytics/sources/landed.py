"""Landed responses stored as raw files, one response per file, and catalog-table sinks."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F



def read_listing_files(spark: SparkSession, path: str) -> DataFrame:
    """Raw listing responses (one file each) in the ``listing_payloads`` layout.

    ``payload_id`` is a 64-bit hash of the file path, ``fetched_at`` the file's
    modification time and ``body`` its whole text. Each file is one row, so
    the read spreads over as many tasks as there are files.
    """
    files = spark.read.option("wholetext", "true").text(path).select(
        F.col("value").alias("body"), F.col("_metadata.file_path").alias("_path"), F.col("_metadata.file_modification_time").alias("fetched_at")
    )
    return files.select(F.xxhash64("_path").alias("payload_id"), "fetched_at", "body")


def read_page_files(spark: SparkSession, path: str, url_template: str) -> DataFrame:
    """Raw detail pages (one file each, named by plaza id) in the ``plaza_pages`` layout.

    The plaza id is the last digit run of the file name; ``url`` is
    ``url_template`` with ``{id}`` replaced by it, so the URL rules apply
    unchanged. A page read from disk has status 200.
    """
    files = spark.read.option("wholetext", "true").text(path).select(
        F.col("value").alias("html"),
        F.col("_metadata.file_name").alias("_name"),
        F.col("_metadata.file_path").alias("_path"),
        F.col("_metadata.file_modification_time").alias("fetched_at"),
    )
    prefix, _, suffix = url_template.partition("{id}")
    plaza = F.regexp_extract("_name", r"([0-9]+)[^0-9]*$", 1)
    return files.select(
        F.xxhash64("_path").alias("page_id"),
        F.concat(F.lit(prefix), plaza, F.lit(suffix)).alias("url"),
        "fetched_at",
        F.lit(200).alias("status_code"),
        "html",
    )


def save_as_table(
    df: DataFrame,
    name: str,
    mode: str = "overwrite",
    partition_by: list[str] | None = None,
    bucket_by: tuple[int, str] | None = None,
) -> None:
    """Write ``df`` as a catalog table (replacing it, schema included, or appending by name).

    An append adds columns that the table lacks; they are null in its older rows.

    ``bucket_by=(n, "plaza_id")`` stores the rows in ``n`` buckets of that
    column, sorted within each: tables bucketed alike (summary, attributes,
    fees) then join on it without a shuffle.
    """
    if mode not in ("overwrite", "append"):
        raise ValueError(f"unsupported write mode: {mode}")
    writer = df.write.mode(mode).format("parquet")
    if partition_by:
        writer = writer.partitionBy(*partition_by)
    if bucket_by:
        buckets, column = bucket_by
        writer = writer.bucketBy(buckets, column).sortBy(column)
    if mode == "append" and df.sparkSession.catalog.tableExists(name):
        existing = df.sparkSession.table(name).columns
        added = [f"`{f.name}` {f.dataType.simpleString()}" for f in df.schema if f.name not in existing]
        if added:
            df.sparkSession.sql(f"ALTER TABLE {name} ADD COLUMNS ({', '.join(added)})")
            existing = df.sparkSession.table(name).columns
        df.select(*[F.col(c) if c in df.columns else F.lit(None).alias(c) for c in existing]).write.insertInto(name)
        return
    writer.saveAsTable(name)


def table_audit(spark: SparkSession, names: list[str]) -> DataFrame:
    """Per catalog table: whether it exists and its row count (0 when absent)."""
    rows = []
    for name in names:
        exists = spark.catalog.tableExists(name)
        rows.append((name, exists, spark.table(name).count() if exists else 0))
    return spark.createDataFrame(rows, "table_name string, present boolean, row_count bigint")
