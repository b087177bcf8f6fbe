"""Figures written on the detail pages, read in full, and what their course over time tells.

The stored loads keep only the first digits of most cells. Here a cell gives
its whole number and the date it was stated for, so that the cumulative toll
revenue of successive pages becomes a series of readings per plaza.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from plazalytics.functions import text
from plazalytics.operators.fetches import latest_good_page
from plazalytics.operators.merge import MEASURES
from plazalytics.operators.pages import SHEET_LABELS, attributes
from plazalytics.operators.sequence import with_previous

MEASURE_LABELS = {label: name for label, name in SHEET_LABELS.items() if name in MEASURES}
AS_ON = rf"(?i)as on(?U:\s)+{text.WRITTEN_DATE}"
#: Digits with thousands commas between them, and an optional fraction.
NUMBER = r"[0-9]+(?:,+[0-9]+)*(?:\.[0-9]+)?"
YEARS = r"(?i)([0-9]+)(?U:\s)*year"


def number_of(cell: Column) -> Column:
    """First number of a cell outside its as-on dates: ``As on 31-03-2024: 1,097`` gives 1097; null without one."""
    number = text.first_match(F.regexp_replace(cell, AS_ON, " "), NUMBER)
    return F.replace(number, F.lit(","), F.lit("")).try_cast("double")


def as_on_date(cell: Column) -> Column:
    """Date of a cell's first as-on phrase; null without one, or if there is no such day."""
    return text.written_date(text.first_match(cell, AS_ON))


def _measure_of(label: Column) -> Column:
    return F.element_at(F.create_map(*[F.lit(x) for pair in MEASURE_LABELS.items() for x in pair]), label)


def page_measures(parsed: DataFrame) -> DataFrame:
    """One row per accepted page and measure that its sheet lists: the raw cell, its number and its as-on date."""
    listed = F.filter("sheet", lambda e: e["label"].isin(*MEASURE_LABELS))
    rows = parsed.where(F.col("status") == "accepted").select("page_id", "plaza_id", "fetched_at", F.explode(listed).alias("entry"))
    raw = F.col("entry.value")
    return rows.select(
        "page_id",
        "plaza_id",
        "fetched_at",
        _measure_of(F.col("entry.label")).alias("measure"),
        raw.alias("raw"),
        number_of(raw).alias("value"),
        as_on_date(raw).alias("as_of"),
    )


def stated_measures() -> Column:
    """The numbers on a parsed page's sheet by measure; a cell without a number has no entry."""
    listed = F.filter("sheet", lambda e: e["label"].isin(*MEASURE_LABELS))
    numbers = F.transform(listed, lambda e: F.struct(_measure_of(e["label"]).alias("measure"), number_of(e["value"]).alias("value")))
    return F.map_from_entries(F.filter(numbers, lambda m: m["value"].isNotNull()))


def revenue_readings(parsed: DataFrame) -> DataFrame:
    """Cumulative revenue per plaza and ``day``: the as-on date, else the UTC date of the fetch; the greatest of a day counts."""
    stated = page_measures(parsed).where((F.col("measure") == "revenue") & F.col("value").isNotNull())
    day = F.coalesce("as_of", text.utc_date(F.col("fetched_at")))
    return stated.groupBy("plaza_id", day.alias("day")).agg(F.max("value").alias("value"))


def concession_end(opened: Column, period: Column) -> Column:
    """First date in ``opened`` plus the years in ``period``; null if either is missing or the end is past the year 9999."""
    start, years = text.written_date(opened), text.first_group(period, YEARS).try_cast("int")
    return F.when(years <= 9999 - F.year(start), F.add_months(start, F.least(years, F.lit(9999)) * 12))


def concession_outlook(parsed: DataFrame) -> DataFrame:
    """Per plaza, whether its revenue will have repaid its capital cost when the concession ends.

    Cost and concession come from the latest accepted page, the pace from the
    first and last revenue readings of all pages. What lacks a value it needs is null.
    """
    latest = parsed.join(latest_good_page(parsed).select("page_id"), "page_id", "left_semi")
    terms = attributes(latest).select(
        "plaza_id",
        number_of(F.col("capital_cost")).alias("capital_cost"),
        concession_end(F.col("commercial_operation_date"), F.col("concession_period")).alias("concession_end"),
    )
    reading = F.struct("day", "value")
    pace = revenue_readings(parsed).groupBy("plaza_id").agg(F.min(reading).alias("first"), F.max(reading).alias("last"))
    days = F.date_diff("last.day", "first.day")
    pace = pace.select(
        "plaza_id",
        F.col("last.value").alias("revenue"),
        F.col("last.day").alias("as_of"),
        F.when(days > 0, (F.col("last.value") - F.col("first.value")) / days).alias("revenue_per_day"),
    )
    ahead = F.date_diff("concession_end", "as_of")
    at_end = F.when(ahead <= 0, F.col("revenue")).when(ahead > 0, F.col("revenue") + F.col("revenue_per_day") * ahead)
    return (
        terms.join(pace, "plaza_id", "left")
        .withColumn("revenue_at_end", at_end)
        .select(
            "plaza_id", "capital_cost", "concession_end", "revenue", "as_of", "revenue_per_day", "revenue_at_end",
            (F.col("revenue_at_end") >= F.col("capital_cost")).alias("repaid"),
        )
    )


def state_revenue_by_quarter(readings: DataFrame, listing: DataFrame) -> DataFrame:
    """Revenue collected per state and calendar quarter, from cumulative ``readings``.

    What a plaza collects between two readings is spread evenly over the days
    after the first up to the second. ``listing`` has one row per plaza with its
    state; unlisted plazas form the state null. Rows are summed per plaza and
    quarter before they meet the listing.
    """
    spans = with_previous(readings, ["plaza_id"], ["day"], ["day", "value"]).where("has_prev")
    spans = spans.withColumn("first_day", F.date_add("prev_day", 1))
    quarters = F.sequence(F.trunc("first_day", "quarter"), F.trunc("day", "quarter"), F.make_ym_interval(F.lit(0), F.lit(3)))
    parts = spans.withColumn("quarter_start", F.explode(quarters))
    quarter_end = F.date_sub(F.add_months("quarter_start", 3), 1)
    days = F.date_diff(F.least("day", quarter_end), F.greatest("first_day", "quarter_start")) + 1
    collected = (F.col("value") - F.col("prev_value")) * days / F.date_diff("day", "prev_day")
    per_plaza = parts.groupBy("plaza_id", "quarter_start").agg(F.sum(collected).alias("revenue"))
    return (
        per_plaza.join(listing.select("plaza_id", "state"), "plaza_id", "left")
        .groupBy("state", "quarter_start")
        .agg(F.count("*").alias("plazas"), F.sum("revenue").alias("revenue"))
    )


def revenue_change_points(readings: DataFrame, min_change: float = 0.2) -> DataFrame:
    """Per plaza with three readings or more, the day on which its pace of collecting revenue changed most.

    It is the reading farthest from the straight line between the first and the
    last one, the earliest of equals. ``pace_before`` and ``pace_after`` are the
    revenue per day up to that reading and after it; ``changed`` tells whether they
    differ by more than ``min_change`` of the pace before.
    """
    reading = F.struct("day", "value")
    ends = readings.groupBy("plaza_id").agg(F.min(reading).alias("first"), F.max(reading).alias("last"))
    pace = lambda a, b: (b["value"] - a["value"]) / F.date_diff(b["day"], a["day"])
    first, last = F.col("first"), F.col("last")
    between = readings.join(ends, "plaza_id").where((F.col("day") > first["day"]) & (F.col("day") < last["day"]))
    line = first["value"] + (last["value"] - first["value"]) * F.date_diff("day", first["day"]) / F.date_diff(last["day"], first["day"])
    farthest = F.struct(F.round(F.abs(F.col("value") - line), 6).alias("gap"), (-F.unix_date("day")).alias("earliest"), "day", "value")
    turned = between.groupBy("plaza_id", "first", "last").agg(F.max(farthest).alias("at"))
    found = turned.select("plaza_id", F.col("at.day").alias("changed_on"), pace(first, F.col("at")).alias("pace_before"), pace(F.col("at"), last).alias("pace_after"))
    changed = F.abs(F.col("pace_after") - F.col("pace_before")) > F.lit(min_change) * F.abs("pace_before")
    return found.withColumn("changed", changed)


#: Accuracy of the stored traffic summaries; ranks are off by about 2.3 / k, a quarter of a percent.
SKETCH_SIZE = 1000


def monthly_traffic_summaries(parsed: DataFrame, listing: DataFrame) -> DataFrame:
    """One quantile sketch of the plazas' traffic per ``state`` and ``month``, to be stored and merged later.

    A plaza counts once a month, with the greatest traffic stated for it. ``listing``
    has one row per plaza with its state; unlisted plazas form the state null.
    """
    stated = page_measures(parsed).where((F.col("measure") == "traffic") & F.col("value").isNotNull())
    month = F.trunc(F.coalesce("as_of", text.utc_date(F.col("fetched_at"))), "month")
    per_plaza = stated.groupBy("plaza_id", month.alias("month")).agg(F.max("value").alias("value"))
    placed = per_plaza.join(listing.select("plaza_id", "state"), "plaza_id", "left")
    return placed.groupBy("state", "month").agg(F.kll_sketch_agg_double("value", F.lit(SKETCH_SIZE)).alias("sketch"))


def traffic_quantiles(summaries: DataFrame, months: int = 12) -> DataFrame:
    """Number, median and 90th percentile of the traffic figures of the ``months`` months up to each stored one."""
    ahead = F.explode(F.sequence(F.lit(0), F.lit(months - 1)))
    spread = summaries.select("state", "month", "sketch", ahead.alias("later")).select("state", F.add_months("month", F.col("later")).alias("month"), "sketch")
    merged = spread.groupBy("state", "month").agg(F.kll_merge_agg_double("sketch", F.lit(SKETCH_SIZE)).alias("sketch"))
    held = summaries.select(F.col("state").alias("_state"), F.col("month").alias("_month"))
    merged = merged.join(held, F.col("state").eqNullSafe(F.col("_state")) & (F.col("month") == F.col("_month")), "left_semi")
    quantile = lambda q: F.kll_sketch_get_quantile_double("sketch", F.lit(q))
    return merged.select("state", "month", F.kll_sketch_get_n_double("sketch").alias("n"), quantile(0.5).alias("p50"), quantile(0.9).alias("p90"))
