"""Streaming jobs run over the landed tables under ``root`` until all landed data is consumed.

Each job starts its stream with an ``availableNow`` trigger (consume what has
landed, in batches, then stop), waits for it, and returns the table the
stream maintains. Run with ``available_now=False`` and an interval through
:mod:`plazalytics.streaming.ingest` to keep them running as data lands.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from plazalytics.operators.listing import SUMMARY_COLUMNS
from plazalytics.operators.pages import ATTRIBUTE_COLUMNS
from plazalytics.sources.tables import latest_version, run_dir, table_path
from plazalytics.streaming import ingest, waiting

#: Size of the landed files that a resumable ingest commits together: enough to keep many cores busy, little to redo after a stop.
COMMIT_BYTES = 256 << 20


def _run(query) -> None:
    query.awaitTermination()
    if query.exception() is not None:
        raise query.exception()


def streaming_page_ingest(spark: SparkSession, root: str, out: str | None = None) -> DataFrame:
    """Stream landed pages into attribute, fee and reject tables; return the attributes."""
    out = out or run_dir(spark, "streaming_page_ingest")
    _run(ingest.start_page_ingest(spark, table_path(root, "plaza_pages"), out, f"{out}/_checkpoint"))
    return ingest.read_batches(spark, f"{out}/attributes", list(ATTRIBUTE_COLUMNS))


def resume_page_ingest(spark: SparkSession, root: str, out: str | None = None) -> DataFrame:
    """Page ingest that can stop anywhere and restart: committed batches are never redone.

    Progress (which landed files were consumed, which page ids were seen) is
    kept in ``<out>/_checkpoint``; calling again with the same ``out`` after
    an interruption processes only what was not committed, and a call after
    everything is committed changes nothing. A batch takes files of up to
    :data:`COMMIT_BYTES` together, so that small files are parsed side by side.
    """
    out = out or run_dir(spark, "resume_page_ingest")
    _run(ingest.start_page_ingest(spark, table_path(root, "plaza_pages"), out, f"{out}/_checkpoint", max_bytes_per_trigger=COMMIT_BYTES))
    return ingest.read_batches(spark, f"{out}/attributes", list(ATTRIBUTE_COLUMNS))


def streaming_listing_ingest(spark: SparkSession, root: str, out: str | None = None) -> DataFrame:
    """Stream landed listing responses into summary rows and listing rejects; return the summary."""
    out = out or run_dir(spark, "streaming_listing_ingest")
    _run(ingest.start_listing_ingest(spark, table_path(root, "listing_payloads"), out, f"{out}/_checkpoint"))
    return ingest.read_batches(spark, f"{out}/summary", list(SUMMARY_COLUMNS))


def streaming_daily_fetch_counts(spark: SparkSession, root: str, out: str | None = None) -> DataFrame:
    """Running count of distinct page fetches per UTC day and outcome."""
    out = out or run_dir(spark, "streaming_daily_fetch_counts")
    _run(ingest.start_daily_fetch_counts(spark, table_path(root, "plaza_pages"), f"{out}/counts", f"{out}/_checkpoint"))
    return _latest(spark, f"{out}/counts", "day date, outcome string, fetches bigint")


def streaming_latest_attributes(spark: SparkSession, root: str, out: str | None = None) -> DataFrame:
    """Per plaza, the attributes of its most recent accepted page, kept current as pages land."""
    out = out or run_dir(spark, "streaming_latest_attributes")
    _run(ingest.start_latest_attributes(spark, table_path(root, "plaza_pages"), f"{out}/latest", f"{out}/_checkpoint"))
    schema = ", ".join(
        f"{c} {'bigint' if c in ('page_id', 'plaza_id') else 'timestamp' if c == 'fetched_at' else 'string'}"
        for c in ATTRIBUTE_COLUMNS
    )
    return _latest(spark, f"{out}/latest", schema).select(*ATTRIBUTE_COLUMNS)


def streaming_page_latency(spark: SparkSession, root: str, max_wait_hours: float = 168, out: str | None = None) -> DataFrame:
    """How long each listed plaza waits for its first usable page, and which wait too long, kept current as both land."""
    out = out or run_dir(spark, "streaming_page_latency")
    _run(waiting.start_page_latency(spark, table_path(root, "listing_payloads"), table_path(root, "plaza_pages"), out, f"{out}/_checkpoint"))
    return waiting.page_latency(spark, out, max_wait_hours)


def _latest(spark: SparkSession, folder: str, schema: str) -> DataFrame:
    """The newest snapshot a streaming job wrote, or an empty table before its first batch."""
    path = latest_version(spark, folder)
    if path is None:
        return spark.createDataFrame([], schema)
    return spark.read.parquet(path).select(*[f.split()[0] for f in schema.split(", ")])
