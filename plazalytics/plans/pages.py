"""Jobs over landed detail pages (table ``plaza_pages`` under ``root``)."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from plazalytics.operators import fetches, measures, pages as P, profiles
from plazalytics.plans import listing as listing_plans
from plazalytics.sources.tables import complete_versions, read_table, run_dir, write_and_read, write_table, write_version


def landed_pages(spark: SparkSession, root: str) -> DataFrame:
    """The landed page rows as stored."""
    return read_table(spark, root, "plaza_pages")


def parsed_pages(spark: SparkSession, root: str) -> DataFrame:
    """Every distinct page parsed once (status, title fields, sheet, tariff rows)."""
    return P.parse_distinct_pages(P.with_row_locator(landed_pages(spark, root)))


def page_keys(spark: SparkSession, root: str) -> DataFrame:
    """Distinct pages keyed by URL plaza id, markup not parsed."""
    return P.distinct_page_keys(landed_pages(spark, root))


def write_page_tables(parsed: DataFrame, out: str, mode: str = "overwrite") -> dict[str, DataFrame]:
    """Store a page parse once, then cut the attribute, fee and reject tables from it.

    Returns the stored tables by name (``attributes``, ``fees``, ``rejects``).
    """
    stored = write_and_read(parsed, f"{out}/_parsed_pages")
    tables = {
        "attributes": P.attributes(stored),
        "fees": P.fee_rows(stored),
        "rejects": P.page_rejects(stored),
    }
    result = {}
    for name, df in tables.items():
        result[name] = write_and_read(df, f"{out}/{name}", mode)
    return result


def parsed_page_store(spark: SparkSession, root: str, store: str | None = None) -> DataFrame:
    """Bring the stored page parse at ``store`` up to date with the landed pages and return it.

    Only pages whose id is not stored yet are parsed; without new pages nothing
    is written. The new ids are written first, so that their real size
    decides how they meet the pages. Each run adds one part, which readers see
    once it is complete.
    """
    store = store or run_dir(spark, "parsed_page_store")
    landed = P.with_row_locator(landed_pages(spark, root))
    parts = complete_versions(spark, store)
    if parts:
        new = landed.select("page_id").distinct().join(spark.read.parquet(*parts).select("page_id"), "page_id", "left_anti")
        new = write_and_read(new, run_dir(spark, "new_page_ids"))
        if new.isEmpty():
            return spark.read.parquet(*parts)
        landed = landed.join(new, "page_id", "left_semi")
    write_version(P.page_records(P.parse_distinct_pages(landed)), store)
    return spark.read.parquet(*complete_versions(spark, store))


def build_details(spark: SparkSession, root: str, out: str | None = None, mode: str = "overwrite") -> DataFrame:
    """Parse every landed page into attributes, fees and rejects; return the attributes.

    Each page is read and parsed once: the parse is stored and the three
    tables are written from that stored copy.
    """
    out = out or run_dir(spark, "build_details")
    return write_page_tables(parsed_pages(spark, root), out, mode)["attributes"]


def build_fee_rows(spark: SparkSession, root: str, out: str | None = None, mode: str = "overwrite") -> DataFrame:
    """Tariff rows of every accepted page, original row positions kept; writes the fees table."""
    out = out or run_dir(spark, "build_fee_rows")
    return write_and_read(P.fee_rows(parsed_pages(spark, root)), f"{out}/fees", mode)


def page_status(spark: SparkSession, root: str, out: str | None = None) -> DataFrame:
    """Accepted/rejected status of every distinct page with the first failing reason.

    Writes the page rejects (stage, source_id, reason) to ``<out>/rejects``.
    """
    out = out or run_dir(spark, "page_status")
    status = write_and_read(P.page_status(parsed_pages(spark, root)), f"{out}/_page_status")
    write_table(P.page_rejects(status), f"{out}/rejects")
    return status


def parse_plaza_titles(spark: SparkSession, root: str) -> DataFrame:
    """Operation type, join name and report type of every titled page."""
    return P.titles_of(parsed_pages(spark, root))


def page_sheet_entries(spark: SparkSession, root: str) -> DataFrame:
    """Every label/value of every readable attribute sheet in long form."""
    return P.sheet_entries(parsed_pages(spark, root))


def attribute_label_inventory(spark: SparkSession, root: str) -> DataFrame:
    """Sheet labels, the pages carrying each, and whether the parser knows them."""
    return fetches.attribute_label_inventory(P.sheet_entries(parsed_pages(spark, root)))


def fee_header_inventory(spark: SparkSession, root: str) -> DataFrame:
    """Distinct tariff header layouts of accepted pages with page counts."""
    return fetches.fee_header_inventory(parsed_pages(spark, root))


def page_plaza_ids(spark: SparkSession, root: str) -> DataFrame:
    """Distinct pages keyed by the plaza id in their URL."""
    return page_keys(spark, root).select("page_id", "fetched_at", "status_code", "plaza_id", "has_html")


def latest_good_page(spark: SparkSession, root: str) -> DataFrame:
    """Per plaza, its most recent accepted page and the number of accepted pages."""
    return fetches.latest_good_page(parsed_pages(spark, root)).drop("plaza_name")


def refetch_counts(spark: SparkSession, root: str) -> DataFrame:
    """Per URL plaza id: fetches, usable fetches, first/last fetch and distinct bodies."""
    return fetches.refetch_counts(parsed_pages(spark, root))


def most_fetched_plazas(spark: SparkSession, root: str) -> DataFrame:
    """The 20 most fetched plazas (ties at the cut kept)."""
    return fetches.most_fetched_plazas(page_keys(spark, root))


def page_reject_trend(spark: SparkSession, root: str) -> DataFrame:
    """Rejected pages per day and reason with their share of the day's fetches."""
    return fetches.page_reject_trend(parsed_pages(spark, root))


def page_measures(spark: SparkSession, root: str) -> DataFrame:
    """The five measures of every accepted page with fractions and as-on dates, which the stored loads partly lose."""
    return measures.page_measures(parsed_pages(spark, root))


def concession_outlook(spark: SparkSession, root: str) -> DataFrame:
    """Whether each plaza's revenue will have repaid its capital cost by the end of its concession."""
    # Stored once: terms and readings both start from the parse.
    accepted = parsed_pages(spark, root).where("status = 'accepted'").drop("fees", "fee_headers", "body_hash")
    return measures.concession_outlook(write_and_read(accepted, run_dir(spark, "concession_outlook")))


def state_revenue_by_quarter(spark: SparkSession, root: str) -> DataFrame:
    """Toll revenue collected per state and quarter."""
    readings = measures.revenue_readings(parsed_pages(spark, root))
    return measures.state_revenue_by_quarter(readings, listing_plans.latest_listing_rows(spark, root))


def revenue_change_points(spark: SparkSession, root: str, min_change: float = 0.2) -> DataFrame:
    """When the pace at which each plaza collects revenue changed most."""
    readings = write_and_read(measures.revenue_readings(parsed_pages(spark, root)), run_dir(spark, "revenue_readings"))
    return measures.revenue_change_points(readings, min_change)


def monthly_traffic_sketches(spark: SparkSession, root: str, months: int = 12, out: str | None = None) -> DataFrame:
    """Traffic quantiles per state for the ``months`` up to each month, from summaries stored in ``<out>/summaries``."""
    out = out or run_dir(spark, "monthly_traffic_sketches")
    made = measures.monthly_traffic_summaries(parsed_pages(spark, root), listing_plans.latest_listing_rows(spark, root))
    return measures.traffic_quantiles(write_and_read(made, f"{out}/summaries"), months)


def _accepted_pages(spark: SparkSession, root: str, out: str) -> DataFrame:
    """Accepted pages, parsed and stored once, as the newest of each plaza is found before its details are read."""
    return write_and_read(parsed_pages(spark, root).where("status = 'accepted'").drop("fee_headers", "body_hash"), f"{out}/_accepted_pages")


def plaza_profiles(spark: SparkSession, root: str, out: str | None = None) -> DataFrame:
    """One complete record per listed plaza, stored in ``<out>/profiles``, whose contents it replaces."""
    out = out or run_dir(spark, "plaza_profiles")
    made = profiles.plaza_profiles(listing_plans.latest_listing_rows(spark, root), _accepted_pages(spark, root, out))
    return write_and_read(made, f"{out}/profiles")


def state_report_losses(spark: SparkSession, root: str) -> DataFrame:
    """How much of what the pages state the per-state report loses, to unmatched names and to misread numbers."""
    accepted = _accepted_pages(spark, root, run_dir(spark, "state_report_losses"))
    return profiles.state_report_losses(listing_plans.latest_listing_rows(spark, root), accepted)
