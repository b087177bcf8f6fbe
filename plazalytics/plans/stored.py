"""Jobs over the stored load tables (toll_summary, plaza_attributes, plaza_fees under ``root``)."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from plazalytics.operators import fetches, history, merge as M, quality, report as R, similarity, tariffs
from plazalytics.plans import listing as listing_plans, pages as page_plans
from plazalytics.sources.tables import read_table, run_dir, write_and_read


def _summary(spark: SparkSession, root: str) -> DataFrame:
    return read_table(spark, root, "toll_summary")


def _attributes(spark: SparkSession, root: str) -> DataFrame:
    return read_table(spark, root, "plaza_attributes")


def _fees(spark: SparkSession, root: str) -> DataFrame:
    return read_table(spark, root, "plaza_fees")


def inputs_nonempty(spark: SparkSession, root: str) -> DataFrame:
    """Whether each merge input is empty."""
    return M.inputs_nonempty(_summary(spark, root), _attributes(spark, root), _fees(spark, root))


def merged_rows(spark: SparkSession, root: str) -> DataFrame:
    """Merged rows of the stored tables, not written."""
    return M.merge_plazas(_summary(spark, root), _attributes(spark, root), _fees(spark, root))


def merge_plazas(spark: SparkSession, root: str, out: str | None = None) -> DataFrame:
    """Join summary and attributes on (plaza_id, plaza_name), clean and cast; write the merged table.

    Reports the emptiness of each input to ``<out>/inputs``; when all three are
    empty nothing is merged and no merged table is written. Otherwise the
    merged table replaces ``<out>/merged``.
    """
    out = out or run_dir(spark, "merge_plazas")
    summary, attributes, fees = _summary(spark, root), _attributes(spark, root), _fees(spark, root)
    flags = write_and_read(M.inputs_nonempty(summary, attributes, fees), f"{out}/inputs")
    if all(r["is_empty"] for r in flags.collect()):
        return M.join_and_clean(summary, attributes).limit(0)
    return write_and_read(M.join_and_clean(summary, attributes), f"{out}/merged")


def current_plazas(spark: SparkSession, root: str) -> DataFrame:
    """Merged rows using each plaza's latest stored attributes and distinct summary rows."""
    return M.current_plazas(_summary(spark, root), _attributes(spark, root))


def load_audit(spark: SparkSession, root: str) -> DataFrame:
    """Presence, rows and distinct plaza ids of each stored load table."""
    return quality.load_audit(spark, root)


def unmatched_plazas(spark: SparkSession, root: str) -> DataFrame:
    """Summary and attribute rows that miss the merge join, and why."""
    return quality.unmatched_plazas(_summary(spark, root), _attributes(spark, root))


def duplicate_listing_ids(spark: SparkSession, root: str) -> DataFrame:
    """Plaza ids listed more than once in the stored summary."""
    return quality.duplicate_listing_ids(_summary(spark, root))


def attribute_fee_consistency(spark: SparkSession, root: str) -> DataFrame:
    """Loads stored in only one of the attribute and fee tables."""
    return history.attribute_fee_consistency(_attributes(spark, root), _fees(spark, root))


def latest_fee_schedule(spark: SparkSession, root: str) -> DataFrame:
    """Fee rows of every plaza's most recent stored load."""
    return history.latest_fee_schedule(_fees(spark, root))


def plaza_fee_card(spark: SparkSession, root: str) -> DataFrame:
    """Per plaza, its current single-journey fee per vehicle class."""
    return history.plaza_fee_card(_fees(spark, root))


def fee_outliers_by_class(spark: SparkSession, root: str) -> DataFrame:
    """Current fees more than three times their vehicle class's median."""
    return history.fee_outliers(_fees(spark, root))


def plaza_presence_changes(spark: SparkSession, root: str) -> DataFrame:
    """Plazas added to or dropped from the loads between consecutive runs."""
    return history.plaza_presence_changes(_attributes(spark, root))


def attribute_change_log(spark: SparkSession, root: str) -> DataFrame:
    """Changes of descriptive attributes between a plaza's consecutive stored rows."""
    return history.attribute_change_log(_attributes(spark, root))


def fee_revisions(spark: SparkSession, root: str) -> DataFrame:
    """Single-journey fee changes between consecutive loads per plaza and class."""
    return history.fee_revisions(_fees(spark, root))


def fee_schedule_by_notification(spark: SparkSession, root: str) -> DataFrame:
    """Fee revisions per official notification date, to see what each notification changed."""
    return history.fee_schedule_by_notification(_fees(spark, root), _attributes(spark, root))


def state_plazas_by_load_run(spark: SparkSession, root: str) -> DataFrame:
    """Distinct plazas loaded per run date and state."""
    return history.state_plazas_by_load_run(_attributes(spark, root), _summary(spark, root))


def latest_attributes(spark: SparkSession, root: str) -> DataFrame:
    """The latest stored attribute row of every plaza."""
    return M.latest_attributes(_attributes(spark, root))


def contact_phone_shared(spark: SparkSession, root: str) -> DataFrame:
    """Contact phones shared by several plazas (latest attributes)."""
    return R.contact_phone_shared(M.latest_attributes(_attributes(spark, root)))


def approx_distinct_plazas_by_state(spark: SparkSession, root: str) -> DataFrame:
    """Estimated distinct plaza ids per state of the stored summary."""
    return R.approx_distinct_plazas_by_state(_summary(spark, root))


def plaza_identity_groups(spark: SparkSession, root: str) -> DataFrame:
    """Plaza ids grouped by shared names across summary and attributes."""
    return quality.plaza_identity_groups(_summary(spark, root), _attributes(spark, root))


def reject_summary(spark: SparkSession, root: str) -> DataFrame:
    """Reject counts per stage and reason: listing, page and merge."""
    listing_rejects = listing_plans.listing_rejects(spark, root)
    page_rejects = page_plans.parsed_pages(spark, root).where("reason is not null")
    misses = quality.merge_misses(_summary(spark, root), _attributes(spark, root))
    return quality.reject_summary(listing_rejects, page_rejects, misses)


def page_frontier(spark: SparkSession, root: str) -> DataFrame:
    """Listed plaza ids still lacking a usable landed page, with the URL to fetch."""
    listed = listing_plans.summary_rows(spark, root)
    return fetches.page_frontier(listed, page_plans.page_keys(spark, root))


def stale_plazas(spark: SparkSession, root: str, max_age_days: int = 180) -> DataFrame:
    """Listed plazas whose latest accepted page is missing or older than ``max_age_days``."""
    pages = page_plans.landed_pages(spark, root)
    latest = fetches.latest_good_page(page_plans.parsed_pages(spark, root))
    return fetches.stale_plazas(_summary(spark, root), latest, pages.select("fetched_at"), max_age_days)


def listing_page_coverage(spark: SparkSession, root: str) -> DataFrame:
    """Per state, the share of listed plazas that have an accepted page."""
    latest = fetches.latest_good_page(page_plans.parsed_pages(spark, root))
    return fetches.listing_page_coverage(_summary(spark, root), latest)


def listing_page_name_check(spark: SparkSession, root: str) -> DataFrame:
    """Current listing name versus the join name of each plaza's latest accepted page."""
    latest = fetches.latest_good_page(page_plans.parsed_pages(spark, root))
    return fetches.listing_page_name_check(listing_plans.latest_listing_rows(spark, root), latest)


def page_fetch_latency(spark: SparkSession, root: str) -> DataFrame:
    """Per state, how long a newly listed plaza waits for its first usable page, to plan the crawler's schedule."""
    listed = listing_plans.parsed_listing(spark, root).where("reason is null")
    return fetches.page_fetch_latency(listed, page_plans.parsed_pages(spark, root))


def fuzzy_name_reconciliation(spark: SparkSession, root: str) -> DataFrame:
    """Summary and attribute names of one plaza id that differ only in form or by a qualifier."""
    return similarity.fuzzy_name_reconciliation(_summary(spark, root), _attributes(spark, root))


def near_duplicate_pages(spark: SparkSession, root: str) -> DataFrame:
    """Accepted pages of different plazas with nearly identical tariff and sheet content."""
    return similarity.near_duplicate_pages(page_plans.parsed_pages(spark, root))


def tariff_consistency(spark: SparkSession, root: str) -> DataFrame:
    """Current fare ladder per plaza and vehicle class, with out-of-order fares flagged."""
    return history.tariff_consistency(_fees(spark, root))


def highway_trip_fees(spark: SparkSession, root: str) -> DataFrame:
    """What a journey along each highway costs per vehicle class, plaza by plaza in road order."""
    return history.highway_trip_fees(_summary(spark, root), _fees(spark, root))


def fee_in_force_at_fetch(spark: SparkSession, root: str) -> DataFrame:
    """Whether each page shows the tariff that was stored as current when it was fetched."""
    return tariffs.fee_in_force_at_fetch(_fees(spark, root), page_plans.parsed_pages(spark, root))


def fee_validity_periods(spark: SparkSession, root: str) -> DataFrame:
    """From when to when each fee of every plaza held, by the stored loads and all landed pages."""
    return tariffs.fee_validity_periods(_fees(spark, root), page_plans.parsed_pages(spark, root))


def overlapping_fee_periods(spark: SparkSession, root: str) -> DataFrame:
    """Fee rises that other plazas of the same highway may have made at the same time."""
    return tariffs.overlapping_rises(tariffs.fee_rises(_fees(spark, root), page_plans.parsed_pages(spark, root)), _summary(spark, root))


def misspelled_plaza_names(spark: SparkSession, root: str) -> DataFrame:
    """Names of different plaza ids that differ only by a typing error."""
    return similarity.misspelled_names(_summary(spark, root), _attributes(spark, root))
