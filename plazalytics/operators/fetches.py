"""Fetch bookkeeping over landed pages: latest usable page, refetch skew, staleness, frontier.

These questions need only each page's key fields and status, never its
markup body, except where the status itself is asked for. Per-plaza
aggregates are grouped ``max``/``count`` aggregates, pre-aggregated before the
shuffle, so the plaza that holds a large share of all fetches costs one
partial row per task.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from plazalytics.functions import text
from plazalytics.operators.pages import KNOWN_LABELS

DEFAULT_PAGE_URL = "https://plazainfo.example/TollInformation.aspx?TollPlazaID={id}"


def latest_good_page(parsed: DataFrame) -> DataFrame:
    """Per plaza: the accepted page with the greatest (fetched_at, page_id), its plaza name and the accepted count.

    ``parsed`` holds one row per distinct page_id (see ``parse_distinct_pages``).
    """
    ok = parsed.where(F.col("status") == "accepted")
    agg = ok.groupBy("plaza_id").agg(
        F.max(F.struct("fetched_at", "page_id", "plaza_name")).alias("_best"),
        F.count(F.lit(1)).alias("accepted_pages"),
    )
    return agg.select(
        "plaza_id",
        F.col("_best.page_id").alias("page_id"),
        F.col("_best.fetched_at").alias("fetched_at"),
        F.col("_best.plaza_name").alias("plaza_name"),
        "accepted_pages",
    )


def refetch_counts(parsed: DataFrame) -> DataFrame:
    """Per plaza id in the URL (null is a group): fetches, accepted, first/last fetch, distinct bodies.

    ``parsed`` holds one row per distinct page_id; distinct bodies are counted
    on the 128-bit ``body_hash`` digest, so the bodies themselves never move.
    """
    return parsed.groupBy("plaza_id").agg(
        F.count(F.lit(1)).alias("fetches"),
        F.count_if(F.col("status") == "accepted").alias("accepted"),
        F.min("fetched_at").alias("first_fetch"),
        F.max("fetched_at").alias("last_fetch"),
        F.countDistinct("body_hash").alias("distinct_bodies"),
    )


def most_fetched_plazas(keys: DataFrame, top: int = 20) -> DataFrame:
    """Plazas by fetch count (distinct pages with an id), rank <= ``top``, ties kept."""
    counts = keys.where(F.col("plaza_id").isNotNull()).groupBy("plaza_id").agg(F.count(F.lit(1)).alias("fetches"))
    levels = counts.groupBy("fetches").agg(F.count(F.lit(1)).alias("_n"))
    w = Window.orderBy(F.col("fetches").desc()).rowsBetween(Window.unboundedPreceding, -1)
    ranked = levels.select("fetches", (F.coalesce(F.sum("_n").over(w), F.lit(0)) + 1).cast("int").alias("rank"))
    return counts.join(ranked.where(F.col("rank") <= top), "fetches").select("plaza_id", "fetches", "rank")


def usable_page_ids(keys: DataFrame) -> DataFrame:
    """Plaza ids with at least one usable page (status 200 and html present), with the last attempt."""
    return keys.where(F.col("plaza_id").isNotNull()).groupBy("plaza_id").agg(
        F.max("fetched_at").alias("last_attempt"),
        F.max(F.coalesce(F.col("status_code") == 200, F.lit(False)) & F.col("html_present")).alias("usable"),
    )


def page_frontier(listed_ids: DataFrame, keys: DataFrame, url_template: str = DEFAULT_PAGE_URL) -> DataFrame:
    """Listed plaza ids without a usable landed page, with the URL to fetch and the last attempt."""
    attempts = usable_page_ids(keys)
    joined = listed_ids.select("plaza_id").distinct().join(attempts, "plaza_id", "left")
    prefix, _, suffix = url_template.partition("{id}")
    return joined.where(F.col("usable").isNull() | ~F.col("usable")).select(
        "plaza_id",
        F.concat(F.lit(prefix), F.col("plaza_id").cast("string"), F.lit(suffix)).alias("url"),
        "last_attempt",
    )


def stale_plazas(listed_ids: DataFrame, latest_good: DataFrame, reference_time_source: DataFrame, max_age_days: int = 180) -> DataFrame:
    """Listed plazas whose latest accepted page is missing or older than ``max_age_days``.

    The reference time is the greatest fetched_at of ``reference_time_source``,
    taken as a scalar subquery.
    """
    ref = reference_time_source.agg(F.max("fetched_at")).scalar()
    ids = listed_ids.select("plaza_id").distinct()
    joined = ids.join(latest_good.select("plaza_id", F.col("fetched_at").alias("last_good")), "plaza_id", "left")
    age_us = F.unix_micros(ref) - F.unix_micros(F.col("last_good"))
    return joined.where(
        F.col("last_good").isNull() | (F.col("last_good") < ref - F.make_dt_interval(F.lit(max_age_days)))
    ).select("plaza_id", "last_good", F.floor(age_us / F.lit(86_400_000_000)).cast("int").alias("age_days"))


def listing_page_coverage(summary: DataFrame, latest_good: DataFrame) -> DataFrame:
    """Per state: listed plaza ids, those with an accepted page, and the share."""
    listed = summary.select("state", "plaza_id").distinct()
    covered = latest_good.select("plaza_id", F.lit(True).alias("_ok"))
    joined = listed.join(covered, "plaza_id", "left")
    agg = joined.groupBy("state").agg(
        F.count(F.lit(1)).alias("listed"), F.count_if(F.col("_ok").isNotNull()).alias("with_page")
    )
    return agg.select("state", "listed", "with_page", (F.col("with_page") / F.col("listed")).alias("coverage"))


def listing_page_name_check(latest_listing: DataFrame, latest_good: DataFrame) -> DataFrame:
    """Per plaza with a current listing row and an accepted page: both names and whether they agree."""
    page_names = latest_good.select("plaza_id", F.col("plaza_name").alias("page_name"))
    joined = latest_listing.select("plaza_id", F.col("plaza_name").alias("listing_name")).join(page_names, "plaza_id")
    return joined.select(
        "plaza_id",
        "listing_name",
        "page_name",
        F.coalesce(F.col("listing_name") == F.col("page_name"), F.lit(False)).alias("same"),
    )


def page_reject_trend(parsed: DataFrame) -> DataFrame:
    """Rejected pages per UTC day and reason, with their share of that day's fetches."""
    days = parsed.select(text.utc_date(F.col("fetched_at")).alias("day"), "reason")
    per_day = days.groupBy("day").agg(F.count(F.lit(1)).alias("_day_pages"))
    rejects = days.where(F.col("reason").isNotNull()).groupBy("day", "reason").agg(F.count(F.lit(1)).alias("pages"))
    return rejects.join(per_day, "day").select(
        "day", "reason", "pages", (F.col("pages") / F.col("_day_pages")).alias("share")
    )


def attribute_label_inventory(entries: DataFrame) -> DataFrame:
    """Per sheet label: pages carrying it and whether the parser knows it."""
    agg = entries.groupBy("label").agg(F.countDistinct("page_id").alias("pages"))
    return agg.select("label", "pages", F.col("label").isin(*KNOWN_LABELS).alias("known"))


def fee_header_inventory(parsed: DataFrame) -> DataFrame:
    """Distinct tariff header lists of accepted pages and how many pages use each."""
    ok = parsed.where(F.col("status") == "accepted")
    return ok.groupBy(F.col("fee_headers").alias("headers")).agg(F.count(F.lit(1)).alias("pages"))


def page_fetch_latency(listed: DataFrame, parsed: DataFrame) -> DataFrame:
    """Per state, the hours from a plaza's first listing to its first usable page fetched since.

    ``listed`` holds the usable listing rows, ``parsed`` the parsed pages.
    Quantiles are exact: plazas are counted per (state, latency) first, and
    the latency in which the wanted position falls is taken.

    Columns: state, listed, with_page, median_hours, p90_hours, max_hours.
    """
    first = listed.groupBy("plaza_id").agg(F.min(F.struct("fetched_at", "payload_id", "row_pos", "state")).alias("_first"))
    first = first.select("plaza_id", F.col("_first.fetched_at").alias("_listed_at"), F.col("_first.state").alias("state"))
    fetched = parsed.where(F.col("status") == "accepted").select("plaza_id", "fetched_at").distinct()
    usable = (
        fetched.join(first.select("plaza_id", "_listed_at"), "plaza_id")
        .where(F.col("fetched_at") >= F.col("_listed_at"))
        .groupBy("plaza_id")
        .agg(F.min("fetched_at").alias("_page_at"))
    )
    micros = F.unix_micros("_page_at") - F.unix_micros("_listed_at")
    levels = first.join(usable, "plaza_id", "left").groupBy("state", micros.alias("_micros")).agg(F.count(F.lit(1)).alias("_n"))
    by_latency = Window.partitionBy("state").orderBy(F.col("_micros").asc_nulls_last())
    fetched_only = F.when(F.col("_micros").isNotNull(), F.col("_n")).otherwise(0)
    placed = levels.withColumns(
        {
            "_upto": F.sum("_n").over(by_latency.rowsBetween(Window.unboundedPreceding, Window.currentRow)),
            "_all": F.sum(fetched_only).over(Window.partitionBy("state")),
        }
    )

    def hours_at(tenths: int) -> Column:
        position = F.ceil(F.col("_all") * tenths / 10)
        return F.min(F.when(F.col("_upto") >= position, F.col("_micros"))) / 3_600_000_000

    return placed.groupBy("state").agg(
        F.sum("_n").alias("listed"),
        F.sum(fetched_only).alias("with_page"),
        hours_at(5).alias("median_hours"),
        hours_at(9).alias("p90_hours"),
        (F.max("_micros") / 3_600_000_000).alias("max_hours"),
    )
