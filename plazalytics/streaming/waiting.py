"""How long listed plazas wait for their first usable page, kept current while listings and pages land.

Both landed tables are read as one stream of small events: a plaza is listed at
a time, or a page of it was fetched at a time. The stored waiting table has
one row per listed plaza. Most batches change it from its own rows and theirs
alone. Only where a listing turns out to be new, or earlier than known, may a
page count that landed before; the events of those plazas are read again. No
row is too late: a watermark would drop exactly the listings and pages that
correct an earlier answer.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from plazalytics.operators import listing as L, pages as P
from plazalytics.sources.tables import latest_version, write_and_read, write_version
from plazalytics.streaming.ingest import PAGE_SCHEMA, PAYLOAD_SCHEMA, _trigger, read_landed

EVENT_SCHEMA = "kind string, plaza_id bigint, at timestamp, page_id bigint"
WAITING_SCHEMA = "plaza_id bigint, listed_at timestamp, page struct<at:timestamp,page_id:bigint>"
#: Kinds of events: a listing, a usable page, and any other page, which only tells how far the fetches have come.
LISTED, USABLE, FETCHED = "listed", "usable", "fetched"


def events(payloads: DataFrame, pages: DataFrame) -> DataFrame:
    """The listings and fetches that landed responses and pages tell of."""
    listed = L.parse_listing(payloads).where("reason is null").select(F.lit(LISTED).alias("kind"), "plaza_id", F.col("fetched_at").alias("at"), F.lit(None).cast("bigint").alias("page_id"))
    usable = F.when(F.col("status") == "accepted", USABLE).otherwise(FETCHED)
    return listed.unionByName(P.parse_pages(pages).select(usable.alias("kind"), "plaza_id", F.col("fetched_at").alias("at"), "page_id"))


def _updated(waiting: DataFrame, new: DataFrame, landed: DataFrame) -> DataFrame:
    """The waiting table with the ``new`` events; ``landed`` are the events of all batches."""
    first = new.where(F.col("kind") == LISTED).groupBy("plaza_id").agg(F.min("at").alias("first"))
    listed = waiting.join(first, "plaza_id", "full").select(
        "plaza_id",
        F.least("listed_at", "first").alias("listed_at"),
        "page",
        (F.col("listed_at").isNull() | F.coalesce(F.col("first") < F.col("listed_at"), F.lit(False))).alias("moved"),
    )
    usable = lambda rows: rows.where(F.col("kind") == USABLE).select("plaza_id", F.struct("at", "page_id").alias("next"))
    again = usable(landed).join(listed.where("moved").select("plaza_id"), "plaza_id", "left_semi")
    pages = usable(new).union(again).join(listed.select("plaza_id", "listed_at"), "plaza_id").where(F.col("next.at") >= F.col("listed_at"))
    # Not before the listing: the page in use stays right when the listing moves back, but an earlier one may take its place.
    best = pages.groupBy("plaza_id").agg(F.min("next").alias("next"))
    return listed.join(best, "plaza_id", "left").select("plaza_id", "listed_at", F.least("page", "next").alias("page"))


def start_page_latency(
    spark: SparkSession,
    payloads_path: str,
    pages_path: str,
    out: str,
    checkpoint: str,
    max_files_per_trigger: int | None = None,
    available_now: bool = True,
    interval: str | None = None,
) -> StreamingQuery:
    """Start keeping ``<out>/waiting`` current; each batch writes a new version of it.

    A batch that is replayed after a failure writes its own events and version again.
    """

    def write_batch(batch: DataFrame, batch_id: int) -> None:
        session = batch.sparkSession
        new = write_and_read(batch.distinct(), f"{out}/events/batch_id={batch_id}")
        previous = latest_version(session, f"{out}/waiting", below=batch_id)
        waiting = session.read.parquet(previous) if previous else session.createDataFrame([], WAITING_SCHEMA)
        landed = session.read.schema(f"{EVENT_SCHEMA}, batch_id bigint").parquet(f"{out}/events").where(F.col("batch_id") <= batch_id)
        write_version(_updated(waiting, new, landed.drop("batch_id")), f"{out}/waiting", batch_id)

    read = lambda path, schema: read_landed(spark, path, schema, max_files_per_trigger)
    stream = events(read(payloads_path, PAYLOAD_SCHEMA), read(pages_path, PAGE_SCHEMA))
    writer = stream.writeStream.foreachBatch(write_batch).option("checkpointLocation", checkpoint)
    return _trigger(writer, available_now, interval).start()


def page_latency(spark: SparkSession, out: str, max_wait_hours: float = 168) -> DataFrame:
    """The waiting time of every listed plaza, by what has landed so far.

    Without a page, a plaza has waited until the latest fetch of any page.
    """
    current = latest_version(spark, f"{out}/waiting")
    if current is None:
        return spark.createDataFrame([], "plaza_id bigint, listed_at timestamp, page_id bigint, page_at timestamp, wait_hours double, overdue boolean")
    until = spark.read.schema(EVENT_SCHEMA).parquet(f"{out}/events").where(F.col("kind") != LISTED).agg(F.max("at")).first()[0]
    end = F.coalesce("page.at", F.greatest(F.lit(until).cast("timestamp"), F.col("listed_at")))
    hours = (F.unix_micros(end) - F.unix_micros("listed_at")) / 3.6e9
    return spark.read.parquet(current).select(
        "plaza_id", "listed_at", F.col("page.page_id").alias("page_id"), F.col("page.at").alias("page_at"), hours.alias("wait_hours"), (hours > max_wait_hours).alias("overdue")
    )
