"""Loading jobs: full ingest, end-to-end report, appends, in-place de-duplication, upserts.

Every job writes Parquet tables into a store folder (by default a new run
folder under the shared folder). A table is replaced with ``overwrite`` or
extended with ``append``; in-place rewrites first materialise the new
content with a reliable checkpoint, so the overwrite never reads the files
it replaces.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from plazalytics.functions import text
from plazalytics.operators import fetches, history, listing as L, merge as M, pages as P, report as R
from plazalytics.operators.merge import ATTRIBUTE_TABLE_COLUMNS
from plazalytics.plans.pages import write_page_tables
from plazalytics.plans.reports import publish_state_report
from plazalytics.sources.tables import (
    latest_version,
    read_table,
    run_dir,
    shared_dir,
    table_path,
    write_and_read,
    write_table,
    write_version,
)


def _count_tables(spark: SparkSession, paths: dict[str, str]) -> DataFrame:
    parts = [spark.read.parquet(p).select(F.lit(name).alias("table_name")) for name, p in paths.items()]
    union = parts[0]
    for p in parts[1:]:
        union = union.unionByName(p)
    counts = union.groupBy("table_name").agg(F.count(F.lit(1)).alias("row_count"))
    names = spark.createDataFrame([(n,) for n in paths], "table_name string")
    return names.join(counts, "table_name", "left").select(
        "table_name", F.coalesce("row_count", F.lit(0)).cast("long").alias("row_count")
    )


def latest_landed_pages(pages: DataFrame, listed_ids: DataFrame) -> DataFrame:
    """The latest landed page row(s) of every listed plaza id (greatest fetched_at, then page_id).

    The choice is made on the page keys alone (URL and time), then the chosen
    page ids select their full rows with a semi-join; copies of a chosen row
    are all kept here and removed after parsing.
    """
    keys = P.page_keys(pages).join(listed_ids, "plaza_id", "left_semi")
    chosen = keys.groupBy("plaza_id").agg(F.max(F.struct("fetched_at", "page_id")).alias("_best"))
    ids = chosen.select(F.col("_best.page_id").alias("page_id"))
    return pages.join(ids, "page_id", "left_semi")


def ingest_all(spark: SparkSession, root: str, out: str | None = None, mode: str = "overwrite") -> DataFrame:
    """Build the summary, load the latest page of every listed plaza, write all load tables.

    Writes ``summary``, ``attributes``, ``fees`` and ``rejects`` (listing and
    page rejects in one layout) under ``out``; ``mode='overwrite'`` (default)
    replaces them, so a re-run with the same input gives the same rows, and
    ``mode='append'`` adds to them. Pages of plazas not in the listing are
    never parsed. Returns the load audit: table_name, row_count after the run.
    """
    out = out or run_dir(spark, "ingest_all")
    parsed_listing = write_and_read(L.parse_listing(read_table(spark, root, "listing_payloads")), f"{out}/_parsed_listing")
    summary = L.summary_rows(parsed_listing)
    write_table(summary, f"{out}/summary", mode)
    listed = summary.select("plaza_id").distinct()
    chosen = latest_landed_pages(P.with_row_locator(read_table(spark, root, "plaza_pages")), listed)
    parsed = P.parse_distinct_pages(chosen)
    stored = write_and_read(parsed, f"{out}/_parsed_pages")
    write_table(P.attributes(stored), f"{out}/attributes", mode)
    write_table(P.fee_rows(stored), f"{out}/fees", mode)
    rejects = L.as_rejects(L.listing_rejects(parsed_listing)).unionByName(P.page_rejects(stored))
    write_table(rejects, f"{out}/rejects", mode)
    paths = {name: f"{out}/{name}" for name in ("summary", "attributes", "fees", "rejects")}
    return _count_tables(spark, paths)


def end_to_end_state_report(spark: SparkSession, root: str, out: str | None = None) -> DataFrame:
    """From raw listing responses and pages to the per-state report of the current listing.

    Summary side: the current listing row per plaza. Attribute side: each
    plaza's latest accepted page. These are merged exactly as the stored
    tables are (loaded_at = the page's fetch time) and reported as
    :func:`plazalytics.operators.report.state_insights`. Writes summary,
    attributes, fees, rejects, merged and report tables under ``out``.
    """
    out = out or run_dir(spark, "end_to_end_state_report")
    parsed_listing = write_and_read(L.parse_listing(read_table(spark, root, "listing_payloads")), f"{out}/_parsed_listing")
    write_table(L.summary_rows(parsed_listing), f"{out}/summary")
    parsed_pages = P.parse_distinct_pages(P.with_row_locator(read_table(spark, root, "plaza_pages")))
    tables = write_page_tables(parsed_pages, out)
    write_table(
        L.as_rejects(L.listing_rejects(parsed_listing)).unionByName(tables["rejects"]), f"{out}/all_rejects"
    )
    current_listing = L.latest_listing_rows(parsed_listing)
    attrs = tables["attributes"]
    best = attrs.groupBy("plaza_id").agg(F.max(F.struct("fetched_at", "page_id")).alias("_best"))
    latest_attrs = attrs.join(
        best.select("plaza_id", F.col("_best.page_id").alias("page_id")), ["plaza_id", "page_id"], "left_semi"
    ).withColumnRenamed("fetched_at", "loaded_at")
    merged = M.merge_plazas(current_listing, latest_attrs, tables["fees"])
    merged = write_and_read(merged, f"{out}/merged")
    return publish_state_report(R.state_insights(merged), f"{out}/report")


def conformed(df: DataFrame, target: DataFrame) -> list[Column]:
    """Columns of ``target`` in its order, taken by name from ``df``; absent ones null."""
    cols = []
    for field in target.schema.fields:
        if field.name in df.columns:
            cols.append(F.col(field.name).cast(field.dataType).alias(field.name))
        else:
            cols.append(F.lit(None).cast(field.dataType).alias(field.name))
    return cols


def append_rows(new_rows: DataFrame, target_path: str) -> None:
    """Append rows to a stored table, matching columns by name; stored rows are untouched.

    Columns that the table lacks are added to it: they are null in older rows
    once the table is read with ``all_columns`` (see :func:`read_table`).
    """
    spark = new_rows.sparkSession
    target = spark.read.option("mergeSchema", True).parquet(target_path)
    added = [F.col(c) for c in new_rows.columns if c not in target.columns]
    write_table(new_rows.select(*conformed(new_rows, target), *added), target_path, "append")


def append_page_attributes(spark: SparkSession, root: str, store: str) -> DataFrame:
    """Append freshly parsed page attributes (and their fees) to the stored tables in ``store``.

    ``root`` holds the landed ``plaza_pages``; ``store`` holds
    ``plaza_attributes.parquet`` and ``plaza_fees.parquet``. New attribute
    rows take the page's fetch time as loaded_at; fee rows spread their
    cells into the stored fee columns. Stored rows are never rewritten.
    Returns the attribute table after the append.
    """
    parsed = write_and_read(
        P.parse_distinct_pages(P.with_row_locator(read_table(spark, root, "plaza_pages"))),
        f"{run_dir(spark, 'append_page_attributes')}/_parsed_pages",
    )
    attrs = P.attributes(parsed).withColumnRenamed("fetched_at", "loaded_at").drop("page_id")
    append_rows(attrs, table_path(store, "plaza_attributes"))
    append_rows(fee_table_rows(parsed), table_path(store, "plaza_fees"))
    return read_table(spark, store, "plaza_attributes")


# Tariff headers as printed on the pages and the stored fee column each fills.
FEE_HEADERS = {
    "Type of Vehicle": "vehicle_type",
    "Single Journey": "single_journey",
    "Return Journey": "return_journey",
    "Monthly Pass": "monthly_pass",
    "Commercial Vehicle Registered within the District": "local_commercial",
}


def fee_table_rows(parsed: DataFrame) -> DataFrame:
    """Accepted tariff rows in the stored fee layout (fees as doubles, loaded_at = fetch time)."""
    accepted = parsed.where(F.col("status") == "accepted").select(
        "plaza_id", "plaza_name", F.col("fetched_at").alias("loaded_at"), F.inline("fees")
    )
    cols = [F.col("plaza_id"), F.col("plaza_name"), F.col("row_index")]
    for header, name in FEE_HEADERS.items():
        value = F.try_element_at(F.col("cells"), F.lit(header))
        cols.append(value.alias(name) if name == "vehicle_type" else value.try_cast("double").alias(name))
    return accepted.select(*cols, "loaded_at")


def refresh_stored_loads(spark: SparkSession, root: str, store: str) -> DataFrame:
    """Load each plaza's latest accepted page where it is newer than what ``store`` holds; return the new attribute rows.

    ``root`` and ``store`` are as for :func:`append_page_attributes`. Fee rows
    are appended first, and only for loads that the fee table lacks, so a run
    that broke off in between can be repeated. With nothing newer, nothing is appended.
    """
    out = run_dir(spark, "refresh_stored_loads")
    stored = read_table(spark, store, "plaza_attributes")
    parsed = write_and_read(P.parse_distinct_pages(P.with_row_locator(read_table(spark, root, "plaza_pages"))), f"{out}/_parsed_pages")
    newest = stored.groupBy("plaza_id").agg(F.max("loaded_at").alias("stored_at"))
    due = fetches.latest_good_page(parsed).join(newest, "plaza_id", "left").where("stored_at is null or fetched_at > stored_at")
    pages = write_and_read(parsed.join(due.select("page_id"), "page_id", "left_semi"), f"{out}/pages")
    new = P.attributes(pages).withColumnRenamed("fetched_at", "loaded_at")
    new = new.select(*conformed(new, stored))
    if not pages.isEmpty():
        load = ["plaza_id", "loaded_at"]
        fees = fee_table_rows(pages).join(read_table(spark, store, "plaza_fees").select(*load), load, "left_anti")
        append_rows(fees, table_path(store, "plaza_fees"))
        append_rows(new, table_path(store, "plaza_attributes"))
    return new


def rewrite_in_place(df: DataFrame, path: str) -> DataFrame:
    """Replace the table at ``path`` with ``df`` (which may be computed from that table).

    The new content is first materialised by a reliable checkpoint, so the
    overwrite does not read the files it deletes.
    """
    shared_dir(df.sparkSession)
    materialised = df.checkpoint(eager=True)
    write_table(materialised, path, "overwrite")
    return df.sparkSession.read.parquet(path)


def dedupe_attribute_loads(spark: SparkSession, store: str) -> DataFrame:
    """Rewrite ``<store>/plaza_attributes.parquet`` in place without exact repeated rows."""
    rows = read_table(spark, store, "plaza_attributes", all_columns=True)
    return rewrite_in_place(history.dedupe_rows(rows), table_path(store, "plaza_attributes"))


def repair_summary_ids(spark: SparkSession, root: str, store: str) -> DataFrame:
    """Correct the plaza ids in ``<store>/toll_summary.parquet`` that were misread from other markup.

    The ids come from the links in the listing responses under ``root``. Returns
    the rows with their ids before and after. They are stored before the table is
    rewritten from them; a second run changes nothing.
    """
    rows = L.explode_rows(L.unwrap_payloads(read_table(spark, root, "listing_payloads")))
    repaired = L.with_link_ids(read_table(spark, store, "toll_summary"), rows)
    repaired = write_and_read(repaired, run_dir(spark, "repair_summary_ids"))
    write_table(repaired.drop("stored_plaza_id"), table_path(store, "toll_summary"))
    return repaired


def upsert_latest(batch: DataFrame, target: str) -> DataFrame:
    """Merge a batch of attribute rows into a table keyed by plaza_id, keeping the latest row.

    The table lives as versions under ``target`` (see
    :func:`plazalytics.sources.tables.write_version`); each merge writes the
    next version from the current one and the batch. Per plaza the row with
    the greatest loaded_at wins (ties by the remaining columns, last wins),
    so an older batch never replaces a newer row and merging the same batch
    again changes nothing. Returns the new version.
    """
    spark = batch.sparkSession
    rows = batch.select(*ATTRIBUTE_TABLE_COLUMNS)
    current = latest_version(spark, target)
    if current is not None:
        rows = spark.read.parquet(current).select(*ATTRIBUTE_TABLE_COLUMNS).unionByName(rows)
    return write_version(M.latest_attributes(rows), target)


def upsert_latest_attributes(spark: SparkSession, root: str, target: str | None = None) -> DataFrame:
    """Maintain the latest attribute row per plaza by merging the load runs one at a time.

    A load run is a UTC calendar date of loaded_at; runs are merged in date
    order into ``target`` (by default a new table in a run folder). Each run
    is selected with a ``loaded_at`` range filter, which reaches the Parquet
    scan, so a run reads only the row groups written around that day instead
    of the whole table.
    """
    target = target or f"{run_dir(spark, 'upsert_latest_attributes')}/latest_attributes"
    attrs = read_table(spark, root, "plaza_attributes")
    runs = [r[0] for r in attrs.select(text.utc_date(F.col("loaded_at")).alias("d")).distinct().orderBy("d").collect()]
    result = None
    for run in runs:
        start = dt.datetime(run.year, run.month, run.day, tzinfo=dt.timezone.utc)
        batch = attrs.where(
            (F.col("loaded_at") >= F.lit(start)) & (F.col("loaded_at") < F.lit(start + dt.timedelta(days=1)))
        )
        result = upsert_latest(batch, target)
    if result is None:
        return M.latest_attributes(attrs)
    return result
