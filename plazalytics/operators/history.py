"""Questions over the stored, append-only load tables: latest state, changes, consistency.

The attribute and fee tables grow by one batch per load run and hold many
exact copies (one plaza is loaded many times per run). Every "latest row per
key" here is a grouped ``max`` over an ordering struct, which is partially
aggregated before the shuffle; every "compare with the previous load" is a
join on a consecutive sequence number (see :mod:`plazalytics.operators.sequence`)
rather than a per-plaza window.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from plazalytics.functions import text
from plazalytics.operators.merge import ATTRIBUTE_TABLE_COLUMNS
from plazalytics.operators.sequence import with_previous

FEE_COLUMNS = (
    "plaza_id",
    "loaded_at",
    "row_index",
    "vehicle_type",
    "single_journey",
    "return_journey",
    "monthly_pass",
    "local_commercial",
)

# Descriptive columns whose changes the change log records, in report order.
TRACKED_COLUMNS = (
    "operation_type",
    "operator",
    "capital_cost",
    "design_capacity",
    "concession_period",
    "contact_name",
    "contact_phone",
)


def dedupe_rows(df: DataFrame) -> DataFrame:
    """Distinct rows over all columns (nulls equal nulls)."""
    return df.distinct()


def latest_fee_schedule(fees: DataFrame) -> DataFrame:
    """Fee rows of each plaza's latest load (greatest loaded_at), exact repeats once.

    The latest load per plaza is a partial-aggregated ``max``; the rows are
    then picked with a join on (plaza_id, loaded_at), a key spread over many
    loads even for the most loaded plaza.
    """
    latest = fees.groupBy("plaza_id").agg(F.max("loaded_at").alias("loaded_at"))
    rows = fees.select(*FEE_COLUMNS).join(latest, ["plaza_id", "loaded_at"], "left_semi")
    return rows.distinct()


def plaza_fee_card(fees: DataFrame) -> DataFrame:
    """Per plaza, its latest load time and a map vehicle_type -> greatest single-journey fee."""
    latest = latest_fee_schedule(fees).where(F.col("vehicle_type").isNotNull())
    per_class = latest.groupBy("plaza_id", "loaded_at", "vehicle_type").agg(F.max("single_journey").alias("fee"))
    return per_class.groupBy("plaza_id", "loaded_at").agg(
        F.map_from_entries(F.array_sort(F.collect_list(F.struct("vehicle_type", "fee")))).alias("fees")
    )


def fee_outliers(fees: DataFrame, factor: float = 3.0) -> DataFrame:
    """Current fees above ``factor`` times the lower median fee of their vehicle class.

    The class median is exact: values are counted per (class, fee), which
    bounds the ranked table by the number of distinct fee levels per class.
    """
    card = plaza_fee_card(fees)
    entries = card.select("plaza_id", F.explode("fees").alias("vehicle_type", "fee")).where(F.col("fee").isNotNull())
    levels = entries.groupBy("vehicle_type", "fee").agg(F.count(F.lit(1)).alias("_n"))
    w = Window.partitionBy("vehicle_type").orderBy("fee").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    ranked = levels.select(
        "vehicle_type",
        "fee",
        F.sum("_n").over(w).alias("_cum"),
        F.sum("_n").over(Window.partitionBy("vehicle_type")).alias("_total"),
    )
    medians = (
        ranked.where(F.col("_cum") >= F.ceil(F.col("_total") / 2))
        .groupBy("vehicle_type")
        .agg(F.min("fee").alias("class_median"))
    )
    joined = entries.join(medians, "vehicle_type")
    return joined.where(F.col("fee") > F.lit(factor) * F.col("class_median")).select(
        "plaza_id",
        "vehicle_type",
        "fee",
        "class_median",
        (F.col("fee") / F.col("class_median")).alias("ratio"),
    )


def attribute_fee_consistency(attributes: DataFrame, fees: DataFrame) -> DataFrame:
    """Loads (plaza_id, loaded_at) stored in only one of the two tables, with the table that lacks it."""
    a = attributes.select("plaza_id", "loaded_at").distinct().withColumn("_in_a", F.lit(True))
    f = fees.select("plaza_id", "loaded_at").distinct().withColumn("_in_f", F.lit(True))
    both = a.join(f, ["plaza_id", "loaded_at"], "full_outer")
    return both.where(F.col("_in_a").isNull() | F.col("_in_f").isNull()).select(
        "plaza_id",
        "loaded_at",
        F.when(F.col("_in_f").isNull(), "plaza_fees").otherwise("plaza_attributes").alias("missing_in"),
    )


def load_runs(attributes: DataFrame) -> DataFrame:
    """Distinct (run_date, plaza_id) pairs: a load run is a UTC calendar date of loaded_at."""
    return attributes.select(text.utc_date(F.col("loaded_at")).alias("run_date"), "plaza_id").distinct()


def plaza_presence_changes(attributes: DataFrame) -> DataFrame:
    """Plazas added to or removed from the loads between consecutive runs.

    The run calendar (one row per distinct run date) is small and ordered with
    a single window; the presence comparison is a pair of anti-joins on
    (run date, plaza_id).
    """
    present = load_runs(attributes)
    dates = present.select("run_date").distinct()
    order = Window.orderBy("run_date")
    calendar = dates.select(
        "run_date",
        F.lag("run_date").over(order).alias("previous_run_date"),
        F.lead("run_date").over(order).alias("next_run_date"),
    )
    added = (
        present.join(calendar, "run_date")
        .where(F.col("previous_run_date").isNotNull())
        .join(
            present.select(F.col("run_date").alias("previous_run_date"), "plaza_id"),
            ["previous_run_date", "plaza_id"],
            "left_anti",
        )
        .select("run_date", "previous_run_date", "plaza_id", F.lit("added").alias("change"))
    )
    removed = (
        present.join(calendar, "run_date")
        .where(F.col("next_run_date").isNotNull())
        .join(
            present.select(F.col("run_date").alias("next_run_date"), "plaza_id"),
            ["next_run_date", "plaza_id"],
            "left_anti",
        )
        .select(
            F.col("next_run_date").alias("run_date"),
            F.col("run_date").alias("previous_run_date"),
            "plaza_id",
            F.lit("removed").alias("change"),
        )
    )
    return added.unionByName(removed)


def attribute_change_log(attributes: DataFrame) -> DataFrame:
    """One row per tracked column whose value changed from a plaza's previous load.

    Of different rows that a plaza has for one ``loaded_at``, the last in column order counts.
    """
    values = [c for c in ATTRIBUTE_TABLE_COLUMNS if c not in ("plaza_id", "loaded_at")]
    last = attributes.groupBy("plaza_id", "loaded_at").agg(F.max(F.struct(*values)).alias("_last"))
    rows = last.select("plaza_id", "loaded_at", "_last.*")
    paired = with_previous(rows, ["plaza_id"], ["loaded_at"], list(TRACKED_COLUMNS)).where("has_prev")
    changes = F.array(
        *[
            F.struct(
                F.lit(c).alias("column_name"),
                F.col(f"prev_{c}").alias("old_value"),
                F.col(c).alias("new_value"),
                (~F.col(c).eqNullSafe(F.col(f"prev_{c}"))).alias("changed"),
            )
            for c in TRACKED_COLUMNS
        ]
    )
    return (
        paired.select("plaza_id", "loaded_at", F.inline(changes))
        .where("changed")
        .select("plaza_id", "loaded_at", "column_name", "old_value", "new_value")
    )


def fee_revisions(fees: DataFrame) -> DataFrame:
    """Single-journey fee changes per plaza and vehicle class between consecutive loads."""
    per_load = (
        fees.where(F.col("vehicle_type").isNotNull() & F.col("single_journey").isNotNull())
        .groupBy("plaza_id", "vehicle_type", "loaded_at")
        .agg(F.max("single_journey").alias("fee"))
    )
    paired = with_previous(per_load, ["plaza_id", "vehicle_type"], ["loaded_at"], ["fee"]).where("has_prev")
    changed = paired.where(F.col("fee") != F.col("prev_fee"))
    return changed.select(
        "plaza_id",
        "vehicle_type",
        "loaded_at",
        F.col("prev_fee").alias("old_fee"),
        F.col("fee").alias("new_fee"),
        F.when(
            F.col("prev_fee") != 0, F.lit(100.0) * (F.col("fee") - F.col("prev_fee")) / F.col("prev_fee")
        ).alias("change_pct"),
    )


def state_plazas_by_load_run(attributes: DataFrame, summary: DataFrame) -> DataFrame:
    """Distinct plazas loaded per run date and state (state null for unlisted plazas)."""
    runs = load_runs(attributes)
    states = summary.select("plaza_id", "state").distinct()
    paired = runs.join(states, "plaza_id", "left")
    return paired.groupBy("run_date", "state").agg(F.countDistinct("plaza_id").alias("plazas"))


def tariff_consistency(fees: DataFrame) -> DataFrame:
    """Current fare ladder per plaza and vehicle class, flagging classes whose fares are out of order.

    From each plaza's latest load: the greatest single, return and monthly
    fare of each named vehicle class, the return and monthly fares as
    multiples of the single fare, and ``inconsistent`` when a return fare is
    below the single fare or a monthly pass below the return fare (only
    where both fares are present).
    """
    latest = latest_fee_schedule(fees).where(F.col("vehicle_type").isNotNull())
    per_class = latest.groupBy("plaza_id", "loaded_at", "vehicle_type").agg(
        F.max("single_journey").alias("single_journey"),
        F.max("return_journey").alias("return_journey"),
        F.max("monthly_pass").alias("monthly_pass"),
    )
    single, ret, monthly = F.col("single_journey"), F.col("return_journey"), F.col("monthly_pass")
    return per_class.select(
        "plaza_id",
        "loaded_at",
        "vehicle_type",
        "single_journey",
        "return_journey",
        "monthly_pass",
        F.when(single != 0, ret / single).alias("return_ratio"),
        F.when(single != 0, monthly / single).alias("monthly_ratio"),
        F.coalesce((ret < single) | (monthly < ret), F.lit(False)).alias("inconsistent"),
    )


def notification_date(value: Column) -> Column:
    """``05-Mar-2012`` or ``05-March-2012``, in any case, as a date; null for anything else."""
    part = lambda i: F.regexp_extract(value, r"^([0-9]{2})-([A-Za-z]+)-([0-9]{4})$", i)
    month = F.lower(part(2))
    number = F.coalesce(*[F.when(month.isin(name, name[:3]), F.lit(f"{i:02}")) for i, name in enumerate(text.MONTHS, 1)])
    return F.concat(part(3), F.lit("-"), number, F.lit("-"), part(1)).try_cast("date")


def fee_schedule_by_notification(fees: DataFrame, attributes: DataFrame) -> DataFrame:
    """Fee revisions grouped by the notification date stored with the same load.

    Where the attribute rows of a load name several dates, the latest counts;
    revisions of loads without a readable date form the group null.

    Columns: notified_on, revisions, plazas, increases, avg_change_pct,
    first_load, last_load.
    """
    notified = attributes.groupBy("plaza_id", "loaded_at").agg(F.max(notification_date(F.col("fee_notification_date"))).alias("notified_on"))
    return fee_revisions(fees).join(notified, ["plaza_id", "loaded_at"], "left").groupBy("notified_on").agg(
        F.count(F.lit(1)).alias("revisions"),
        F.countDistinct("plaza_id").alias("plazas"),
        F.count_if(F.col("new_fee") > F.col("old_fee")).alias("increases"),
        F.avg("change_pct").alias("avg_change_pct"),
        F.min("loaded_at").alias("first_load"),
        F.max("loaded_at").alias("last_load"),
    )


def chainage_metres(location: Column) -> Column:
    """Whole metres of a place along a road: ``Km 302.450`` gives 302450, ``Km 12/345`` 12345; null without a number."""
    part = lambda i: text.first_group(location, r"([0-9]+)(?:\.([0-9]+))?(?:/([0-9]+))?", i)
    fraction = F.rpad(F.substring(part(2), 1, 3), 3, "0").cast("bigint")
    kilometres = part(1).try_cast("decimal(15,0)").cast("bigint")
    metres = F.when(part(3) == "", F.lit(0)).otherwise(part(3).try_cast("decimal(15,0)").cast("bigint"))
    return kilometres * 1000 + fraction + metres


def highway_trip_fees(summary: DataFrame, fees: DataFrame) -> DataFrame:
    """Current fee of every stop along a highway, and the fees of a journey from the highway's start up to it.

    A journey between two places costs the difference of their ``trip_fee``.
    Fees are added up per place first, so the running total sees one row per
    place and vehicle type however often a plaza is listed.
    """
    placed = summary.select("highway", "plaza_id", chainage_metres(F.col("location")).alias("position_m"))
    stops = placed.where("position_m is not null").groupBy("highway", "plaza_id").agg(F.min("position_m").alias("position_m"))
    card = plaza_fee_card(fees).select("plaza_id", F.explode("fees").alias("vehicle_type", "fee")).where("fee is not null")
    paid = stops.join(card, "plaza_id")
    place = ["highway", "vehicle_type", "position_m"]
    along = Window.partitionBy("highway", "vehicle_type").orderBy("position_m").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    upto = paid.groupBy(*place).agg(F.sum("fee").alias("_here")).select(*place, F.sum("_here").over(along).alias("trip_fee"))
    return paid.join(upto, place).select("highway", "vehicle_type", "plaza_id", "position_m", "fee", "trip_fee")
