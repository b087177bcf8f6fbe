"""Per-state reports over merged plaza rows.

The state report is one aggregation, not one join per operation type: rows
are first counted per (state, type) with partial aggregation, then folded
into one row per state whose ``type_counts`` map is zero-filled against the
list of all types, gathered over the (small) per-state rows. The driver
never collects data and the plan holds no join.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from plazalytics.functions import text
from plazalytics.operators.merge import join_and_clean, latest_attributes, with_report_type

TOTALS = (
    ("capital_cost", "total_capital_cost"),
    ("revenue", "total_revenue"),
    ("design_capacity", "total_design_capacity"),
    ("traffic", "total_traffic"),
    ("target_traffic", "total_target_traffic"),
)


def _type_counts(per_type: DataFrame) -> DataFrame:
    """Fold (state, type) counts into one row per state with a zero-filled type map.

    The list of all types is gathered over the per-state rows with an
    unpartitioned window: that table has one row per state, the size of the
    report itself, so the merge is computed once and never re-read for the
    type list.
    """
    per_state = per_type.groupBy("state").agg(
        *[F.sum(out).alias(out) for _, out in TOTALS],
        F.sum("_n").alias("plaza_count"),
        F.map_from_entries(
            F.collect_list(F.when(F.col("normalized_type").isNotNull(), F.struct("normalized_type", "_n")))
        ).alias("_present"),
    )
    all_types = F.array_sort(F.array_distinct(F.flatten(F.collect_list(F.map_keys("_present")).over(Window.partitionBy()))))
    with_types = per_state.select("*", all_types.alias("_types"))
    filled = F.map_from_entries(
        F.transform(
            "_types",
            lambda t: F.struct(t, F.coalesce(F.try_element_at(F.col("_present"), t), F.lit(0).cast("long"))),
        )
    )
    return with_types.select(
        "state",
        *[F.col(out).cast("long").alias(out) for _, out in TOTALS],
        F.col("plaza_count").cast("long").alias("plaza_count"),
        filled.alias("type_counts"),
    )


def counts_by_state_and_type(merged: DataFrame) -> DataFrame:
    """Rows and measure totals per (state, normalized_type), pre-aggregated."""
    typed = with_report_type(merged)
    return typed.groupBy("state", "normalized_type").agg(
        F.count(F.lit(1)).alias("_n"), *[F.sum(src).alias(out) for src, out in TOTALS]
    )


def state_insights(merged: DataFrame) -> DataFrame:
    """One row per state: five 64-bit totals, plaza_count (rows) and zero-filled type_counts.

    Ordered by plaza_count, then state.
    """
    return _type_counts(counts_by_state_and_type(merged)).orderBy("plaza_count", "state")


def distinct_operation_types(merged: DataFrame) -> DataFrame:
    """normalized_type and the number of merged rows carrying it."""
    return with_report_type(merged).groupBy("normalized_type").agg(F.count(F.lit(1)).alias("row_count"))


def plazas_of_type_by_state(merged: DataFrame, normalized_type: str) -> DataFrame:
    """Rows per state whose normalised type equals ``normalized_type`` exactly."""
    typed = with_report_type(merged)
    return (
        typed.where(F.col("normalized_type") == F.lit(normalized_type))
        .groupBy("state")
        .agg(F.count(F.lit(1)).alias("plaza_count"))
    )


def state_type_matrix(merged: DataFrame) -> DataFrame:
    """Long-form (state, normalized_type, plaza_count), zero-filled over all types."""
    report = _type_counts(counts_by_state_and_type(merged))
    return report.select("state", F.explode("type_counts").alias("normalized_type", "plaza_count"))


def state_insights_rollup(merged: DataFrame) -> DataFrame:
    """Counts and revenue/traffic totals at (state, type), state and overall level."""
    typed = with_report_type(merged)
    agg = typed.rollup("state", "normalized_type").agg(
        F.count(F.lit(1)).alias("plaza_count"),
        F.sum("revenue").cast("long").alias("total_revenue"),
        F.sum("traffic").cast("long").alias("total_traffic"),
        F.grouping_id().alias("_gid"),
    )
    level = F.when(F.col("_gid") == 0, "state_type").when(F.col("_gid") == 1, "state").otherwise("all")
    return agg.select(level.alias("level"), "state", "normalized_type", "plaza_count", "total_revenue", "total_traffic")


def wide_state_report(report: DataFrame) -> DataFrame:
    """The state report with one ``n_<type>`` column per operation type.

    Column names are slugs of the types (``BOT(Annuity`` -> ``n_bot_annuity``),
    suffixed when two types share a slug. The type list is read once from the
    report (one row per state, so it is small) to fix the columns.
    """
    types = [r[0] for r in report.select(F.explode(F.map_keys("type_counts"))).distinct().orderBy(F.col("col")).collect()]
    used = {"state", "plaza_count", *[out for _, out in TOTALS]}
    cols: list[Column] = []
    for t in types:
        base = "n_" + (_slug(t) or "type")
        name, n = base, 1
        while name in used:
            n += 1
            name = f"{base}_{n}"
        used.add(name)
        cols.append(F.coalesce(F.try_element_at("type_counts", F.lit(t)), F.lit(0).cast("long")).alias(name))
    return report.select(
        "state", *[out for _, out in TOTALS], "plaza_count", *cols
    )


def _slug(value: str) -> str:
    out = []
    for ch in value.lower():
        out.append(ch if ch.isascii() and ch.isalnum() else "_")
    return "_".join(part for part in "".join(out).split("_") if part)


def rank_within(df: DataFrame, group_col: str, value_col: str) -> DataFrame:
    """Add ``rank`` = 1 + rows of the same group with a strictly greater value.

    Rows are first reduced to counts per (group, value), so a group holding a
    large share of the rows contributes one row per distinct value to the
    ranking window; the rank is then joined back on (group, value).
    """
    levels = df.groupBy(group_col, value_col).agg(F.count(F.lit(1)).alias("_n"))
    w = Window.partitionBy(group_col).orderBy(F.col(value_col).desc_nulls_last()).rowsBetween(
        Window.unboundedPreceding, -1
    )
    ranked = levels.select(
        group_col, value_col, (F.coalesce(F.sum("_n").over(w), F.lit(0)) + 1).cast("int").alias("rank")
    )
    return df.join(ranked, [df[group_col].eqNullSafe(ranked[group_col]), df[value_col].eqNullSafe(ranked[value_col])]).select(
        df["*"], ranked["rank"]
    )


def top_revenue_plazas_by_state(current: DataFrame, top: int = 5) -> DataFrame:
    """The ``top`` highest-revenue rows of each state, ties at the cut kept."""
    best_first = Window.partitionBy("state").orderBy(F.col("revenue").desc_nulls_last())
    # A rank with an upper bound is cut in every task before rows of a state meet.
    ranked = current.select("state", "plaza_id", "plaza_name", "revenue", F.rank().over(best_first).alias("rank"))
    return ranked.where(F.col("rank") <= top)


def revenue_share_within_state(current: DataFrame) -> DataFrame:
    """Each row's share of its state's revenue, with its rank in the state."""
    base = current.select("state", "plaza_id", "plaza_name", "revenue")
    totals = base.groupBy("state").agg(F.sum("revenue").cast("long").alias("state_revenue"))
    ranked = rank_within(base, "state", "revenue")
    joined = ranked.join(totals, ranked["state"].eqNullSafe(totals["state"])).select(ranked["*"], totals["state_revenue"])
    return joined.select(
        "state",
        "plaza_id",
        "plaza_name",
        "revenue",
        "state_revenue",
        F.when(F.col("state_revenue") != 0, F.col("revenue") / F.col("state_revenue")).alias("share"),
        "rank",
    )


def cost_recovery_by_plaza(current: DataFrame) -> DataFrame:
    """revenue / capital_cost per row; null when the cost is 0 (unknown)."""
    return current.select(
        "plaza_id",
        "plaza_name",
        "state",
        "capital_cost",
        "revenue",
        F.when(F.col("capital_cost") != 0, F.col("revenue") / F.col("capital_cost")).alias("recovery_ratio"),
    )


def capacity_utilization(current: DataFrame) -> DataFrame:
    """traffic / design_capacity per row and whether the plaza runs over capacity."""
    cap = F.col("design_capacity")
    return current.select(
        "plaza_id",
        "plaza_name",
        "state",
        "traffic",
        "design_capacity",
        F.when(cap != 0, F.col("traffic") / cap).alias("utilization"),
        ((cap > 0) & (F.col("traffic") > cap)).alias("over_capacity"),
    )


def traffic_target_gap_by_state(current: DataFrame) -> DataFrame:
    """Per state: traffic and target totals, their gap and rows below target."""
    agg = current.groupBy("state").agg(
        F.sum("traffic").cast("long").alias("total_traffic"),
        F.sum("target_traffic").cast("long").alias("total_target_traffic"),
        F.count_if(F.col("traffic") < F.col("target_traffic")).alias("below_target"),
        F.count(F.lit(1)).alias("plaza_rows"),
    )
    return agg.select(
        "state",
        "total_traffic",
        "total_target_traffic",
        (F.col("total_target_traffic") - F.col("total_traffic")).alias("gap"),
        "below_target",
        "plaza_rows",
    )


def operator_portfolio(current: DataFrame) -> DataFrame:
    """Per operator text: distinct plazas and states, revenue and capital cost totals."""
    return current.groupBy("operator").agg(
        F.countDistinct("plaza_id").alias("plazas"),
        F.countDistinct("state").alias("states"),
        F.sum("revenue").cast("long").alias("total_revenue"),
        F.sum("capital_cost").cast("long").alias("total_capital_cost"),
    )


def highway_summary(current: DataFrame) -> DataFrame:
    """Per highway: distinct plazas, the sorted distinct states, total traffic."""
    return current.groupBy("highway").agg(
        F.countDistinct("plaza_id").alias("plazas"),
        F.array_sort(F.collect_set("state")).alias("states"),
        F.sum("traffic").cast("long").alias("total_traffic"),
    )


def commissioning_year_by_state(current: DataFrame) -> DataFrame:
    """Distinct plazas per state and commissioning year (last 4-digit run of the date)."""
    years = current.select("state", text.commissioning_year(F.col("commercial_operation_date")).alias("year"), "plaza_id")
    return years.groupBy("state", "year").agg(F.countDistinct("plaza_id").alias("plazas"))


def traffic_quantiles_by_state(current: DataFrame, accuracy: int = 10_000) -> DataFrame:
    """Approximate p50/p90 of traffic per state from mergeable quantile sketches.

    ``accuracy`` 10 000 bounds the rank error by 1/10 000 of the rows.
    """
    return current.groupBy("state").agg(
        F.count(F.lit(1)).alias("rows"),
        F.percentile_approx("traffic", 0.5, accuracy).cast("double").alias("p50"),
        F.percentile_approx("traffic", 0.9, accuracy).cast("double").alias("p90"),
    )


def approx_distinct_plazas_by_state(summary: DataFrame, lg_config_k: int = 14) -> DataFrame:
    """Estimated distinct plaza ids per state from mergeable HLL sketches.

    The sketch keeps an exact list of hashes while a state has few ids, so
    small counts come out exact; large ones are within about 1%.
    """
    return summary.groupBy("state").agg(
        F.hll_sketch_estimate(F.hll_sketch_agg("plaza_id", lg_config_k)).cast("double").alias("plazas_estimate")
    )


def contact_phone_shared(latest: DataFrame) -> DataFrame:
    """Phones listed by two or more distinct plazas, with the sorted plaza ids."""
    pairs = latest.where(F.col("contact_phone").isNotNull()).select("contact_phone", "plaza_id").distinct()
    agg = pairs.groupBy("contact_phone").agg(
        F.count(F.lit(1)).alias("plazas"), F.array_sort(F.collect_list("plaza_id")).alias("plaza_ids")
    )
    return agg.where(F.col("plazas") >= 2)


def fee_levels_by_state_and_class(latest_fees: DataFrame, summary: DataFrame) -> DataFrame:
    """Min/avg/max current single-journey fee and distinct plazas per state and vehicle class.

    A fee row counts once for every distinct state its plaza is listed in;
    plazas missing from the summary are left out.
    """
    fees = latest_fees.where(F.col("vehicle_type").isNotNull() & F.col("single_journey").isNotNull())
    states = summary.select("plaza_id", "state").distinct()
    return fees.join(states, "plaza_id").groupBy("state", "vehicle_type").agg(
        F.countDistinct("plaza_id").alias("plazas"),
        F.min("single_journey").alias("min_fee"),
        F.avg("single_journey").alias("avg_fee"),
        F.max("single_journey").alias("max_fee"),
    )


def state_report_by_month(summary: DataFrame, attributes: DataFrame) -> DataFrame:
    """Per-state plaza count and totals as they stood at the end of every month of the stored loads.

    A plaza keeps its last values until it is loaded again. So each month's
    last row of a plaza is added to its state in that month and taken off in
    the month of the plaza's next load; running totals of these changes give the
    report, without a copy of every plaza for every month.
    """
    loaded = attributes.withColumn("month", F.trunc(text.utc_date(F.col("loaded_at")), "month"))
    # One row per plaza and month.
    replaced = F.lead("month").over(Window.partitionBy("plaza_id").orderBy("month"))
    last = latest_attributes(loaded, "month").withColumn("replaced", replaced)
    rows = join_and_clean(summary.distinct(), last, carry=("month", "replaced"))
    turns = F.array(
        F.struct(F.col("month"), F.lit(1).cast("bigint").alias("sign")), F.struct(F.col("replaced").alias("month"), F.lit(-1).cast("bigint").alias("sign"))
    )
    changes = rows.select("state", *[src for src, _ in TOTALS], F.inline(turns)).where(F.col("month").isNotNull())
    changes = changes.groupBy("state", "month").agg(
        F.sum("sign").alias("plaza_count"), *[F.sum(F.col(src) * F.col("sign")).alias(out) for src, out in TOTALS]
    )
    onward = Window.partitionBy("state").orderBy("month")
    names = ["plaza_count", *[out for _, out in TOTALS]]
    standing = changes.select("state", "month", F.lead("month").over(onward).alias("next"), *[F.sum(c).over(onward).alias(c) for c in names])
    last_month = loaded.agg(F.max("month")).scalar()
    upto = F.coalesce(F.add_months("next", -1), last_month)
    months = F.sequence("month", upto, F.make_ym_interval(F.lit(0), F.lit(1)))
    return standing.where("plaza_count > 0").select(F.explode(months).alias("month"), "state", *names)
