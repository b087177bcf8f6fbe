"""What each plaza charged over time, from the stored loads and the landed pages together.

Loads and pages each show a fee at a moment. In time order these observations
form periods during which a fee held. One plaza may hold a large share of
them, so nothing here gathers the rows of a plaza in one task (see
:mod:`plazalytics.operators.sequence`).
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from plazalytics.operators.sequence import with_previous, with_running
from plazalytics.sources.tables import run_dir, write_and_read

VEHICLE = "Type of Vehicle"
#: Column of the stored fees -> heading of the same fee on a page.
HEADINGS = {
    "single_journey": "Single Journey",
    "return_journey": "Return Journey",
    "monthly_pass": "Monthly Pass",
    "local_commercial": "Commercial Vehicle Registered within the District",
}
PLAIN_NUMBER = r"^[0-9]+(\.[0-9]+)?$"
SERIES = ["plaza_id", "vehicle_type", "fee_kind"]


def page_fee(cell: Column) -> Column:
    """A page's fee as a number; null unless it is digits with an optional fraction."""
    return F.when(cell.rlike(PLAIN_NUMBER), cell.try_cast("double"))


def fee_observations(fees: DataFrame, parsed: DataFrame) -> DataFrame:
    """``plaza_id``, ``vehicle_type``, ``fee_kind``, ``seen_at`` and ``fee``: the greatest fee seen at that moment."""
    kinds = lambda value: F.inline(F.array(*[F.struct(F.lit(k).alias("fee_kind"), value(k, h).alias("fee")) for k, h in HEADINGS.items()]))
    stored = fees.select("plaza_id", "vehicle_type", F.col("loaded_at").alias("seen_at"), kinds(lambda kind, _: F.col(kind)))
    rows = parsed.where("status = 'accepted'").select("plaza_id", F.col("fetched_at").alias("seen_at"), F.explode("fees.cells").alias("cells"))
    cell = lambda heading: F.try_element_at("cells", F.lit(heading))
    shown = rows.select("plaza_id", cell(VEHICLE).alias("vehicle_type"), "seen_at", kinds(lambda _, heading: page_fee(cell(heading))))
    known = stored.unionByName(shown).where("vehicle_type is not null and fee is not null")
    return known.groupBy(*SERIES, "seen_at").agg(F.max("fee").alias("fee"))


def fee_changes(observed: DataFrame) -> DataFrame:
    """The observations at which a series begins or its fee differs from the last one.

    Adds ``prev_fee`` and ``prev_seen_at``, null at the beginning.
    """
    compared = with_previous(observed, SERIES, ["seen_at"], ["fee", "seen_at"])
    return compared.where(~F.col("has_prev") | (F.col("fee") != F.col("prev_fee"))).drop("has_prev")


def fee_validity_periods(fees: DataFrame, parsed: DataFrame) -> DataFrame:
    """From when to when each fee held: one row per longest run of observations with the same fee.

    ``valid_from`` and ``last_seen`` are the run's first and last observation, and
    ``valid_to`` is where the next run begins, null for the last one.
    """
    observed = write_and_read(fee_observations(fees, parsed), run_dir(fees.sparkSession, "fee-observations"))
    starts = fee_changes(observed).select(
        *SERIES, "fee", F.col("seen_at").alias("valid_from"), F.col("prev_seen_at").alias("before"), (-F.unix_micros("seen_at")).alias("back")
    )
    # Backwards in time, the row before a run's start is the start of the next run.
    followed = with_previous(starts, SERIES, ["back"], ["valid_from", "before"])
    last = observed.groupBy(*SERIES).agg(F.max("seen_at").alias("end"))
    return followed.join(last, SERIES).select(
        *SERIES,
        "valid_from",
        F.coalesce("prev_before", "end").alias("last_seen"),
        F.col("prev_valid_from").alias("valid_to"),
        "fee",
    )


def fee_in_force_at_fetch(fees: DataFrame, parsed: DataFrame) -> DataFrame:
    """Single-journey fees of every accepted page beside those of the load that was current when it was fetched.

    One row per page and vehicle type that either has. Pages and loads are put in one
    order by plaza and time, in which every page takes over the last load before it
    (a load at the very time of the fetch counts).
    """
    loads = fees.groupBy("plaza_id", "loaded_at", "vehicle_type").agg(F.max("single_journey").alias("fee"))
    stored = F.when(F.col("vehicle_type").isNotNull(), F.struct("vehicle_type", F.col("fee").alias("stored_fee")))
    loads = loads.groupBy("plaza_id", "loaded_at").agg(F.collect_list(stored).alias("stored"))  # one entry per vehicle type
    shown = F.transform(
        "fees.cells",
        lambda c: F.struct(F.try_element_at(c, F.lit(VEHICLE)).alias("vehicle_type"), page_fee(F.try_element_at(c, F.lit(HEADINGS["single_journey"]))).alias("page_fee")),
    )
    pages = parsed.where("status = 'accepted'").select("plaza_id", F.col("fetched_at").alias("at"), F.lit(1).alias("turn"), "page_id", shown.alias("shown"))
    events = loads.select(
        "plaza_id", F.col("loaded_at").alias("at"), F.lit(0).alias("turn"), F.struct("loaded_at", "stored").alias("load")
    ).unionByName(pages, allowMissingColumns=True)
    current = with_running(events, ["plaza_id"], ["at", "turn", "page_id"], "load", "last").where("turn = 1")

    nothing = F.lit(None).cast("double")
    both = F.concat(
        F.transform("shown", lambda s: F.struct(s["vehicle_type"], s["page_fee"].alias("page_fee"), nothing.alias("stored_fee"))),
        F.transform(
            F.coalesce("running_load.stored", F.array().cast("array<struct<vehicle_type:string,stored_fee:double>>")),
            lambda s: F.struct(s["vehicle_type"], nothing.alias("page_fee"), s["stored_fee"].alias("stored_fee")),
        ),
    )
    rows = current.select("page_id", "plaza_id", F.col("at").alias("fetched_at"), F.col("running_load.loaded_at").alias("loaded_at"), F.inline(both))
    keys = ["page_id", "plaza_id", "fetched_at", "vehicle_type", "loaded_at"]
    compared = rows.where("vehicle_type is not null").groupBy(*keys).agg(F.max("page_fee").alias("page_fee"), F.max("stored_fee").alias("stored_fee"))
    return compared.select(
        "page_id", "plaza_id", "fetched_at", "vehicle_type", "page_fee", "loaded_at", "stored_fee", (F.col("page_fee") == F.col("stored_fee")).alias("same")
    )


def fee_rises(fees: DataFrame, parsed: DataFrame) -> DataFrame:
    """Rises of single-journey fees: after ``old_seen``, when the lower fee was last seen, and by ``new_seen``."""
    observed = fee_observations(fees, parsed).where("fee_kind = 'single_journey'")
    return fee_changes(observed).where("prev_fee < fee").select(
        "plaza_id", "vehicle_type", F.col("prev_seen_at").alias("old_seen"), F.col("seen_at").alias("new_seen"), F.col("prev_fee").alias("old_fee"), F.col("fee").alias("new_fee")
    )


def overlapping_rises(rises: DataFrame, summary: DataFrame) -> DataFrame:
    """Rises that may have happened at the same time as those of ``others`` plazas of the same highway.

    Rises are not compared with each other. A rise overlaps all those that begin
    before it ends, but for those that end before it begins; both numbers are
    running counts in order of time. A plaza that rose its fees several times
    meanwhile is counted once: the gaps between its rises that lie inside the
    longer span are taken off again.
    """
    spark = rises.sparkSession
    rises = write_and_read(with_previous(rises, ["plaza_id", "vehicle_type"], ["new_seen"], ["new_seen"]), run_dir(spark, "fee-rises"))
    placed = rises.join(summary.select("plaza_id", "highway").distinct(), "plaza_id")
    key = ["highway", "vehicle_type", "plaza_id", "new_seen"]
    # Counted are begins before an end, and ends up to a begin; ``turn`` settles equal times.
    mark = lambda which, at, turn, n: F.struct(F.lit(which).alias("which"), F.col(at).alias("at"), F.lit(turn).alias("turn"), F.lit(n).alias("n"))
    marks = F.array(mark("begin", "old_seen", 1, 1), mark("begin", "new_seen", 0, 0), mark("end", "new_seen", 0, 1), mark("end", "old_seen", 1, 0))
    counted = with_running(placed.select(*key, F.inline(marks)), ["highway", "vehicle_type", "which"], ["at", "turn", "plaza_id", "new_seen"], "n", "sum")
    sign = F.when(F.col("which") == "begin", F.col("running_n")).otherwise(-F.col("running_n"))
    met = counted.where("n = 0").groupBy(*key).agg((F.sum(sign) - 1).alias("met")).where("met > 0")
    met = write_and_read(met.join(placed, key).select(*key, "old_seen", "old_fee", "new_fee", "met"), run_dir(spark, "overlapping-rises"))

    month = lambda at: F.trunc(at, "month")
    gaps = placed.where("has_prev").select("highway", "vehicle_type", month("prev_new_seen").alias("month"), F.col("prev_new_seen").alias("from"), F.col("old_seen").alias("to"))
    spans = met.where("met > 1").select(*key, "old_seen", F.explode(F.sequence(month("old_seen"), month("new_seen"), F.expr("interval 1 month"))).alias("month"))
    inside = spans.join(gaps, ["highway", "vehicle_type", "month"]).where((F.col("old_seen") < F.col("from")) & (F.col("to") < F.col("new_seen")))
    again = inside.groupBy(*key).agg(F.count("*").alias("again"))
    others = F.col("met") - F.coalesce("again", F.lit(0))
    return met.join(again, key, "left").select("highway", "vehicle_type", "plaza_id", "old_seen", "new_seen", "old_fee", "new_fee", others.alias("others"))
