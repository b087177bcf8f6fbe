"""Merging stored summary and attribute rows into one cleaned row per match.

The join is an exact equi-join on (plaza_id, plaza_name): null names never
match and repeated rows on either side multiply, as a bag join does. Both
sides grow with the data, so no side is broadcast by hint; adaptive query
execution switches to a broadcast join on its own when a side proves small
at run time (the summary normally is), and then the attribute rows, a hot
plaza's included, are not shuffled at all.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from plazalytics.functions import text

MEASURES = ("capital_cost", "revenue", "design_capacity", "traffic", "target_traffic")

MERGED_COLUMNS = (
    "plaza_id",
    "plaza_name",
    "state",
    "highway",
    "location",
    "operation_type",
    "fee_notification_date",
    "commercial_operation_date",
    "fee_rule",
    "capital_cost",
    "revenue",
    "design_capacity",
    "traffic",
    "target_traffic",
    "operator",
    "contact_phone",
    "contact_name",
    "loaded_at",
)

ATTRIBUTE_TABLE_COLUMNS = (
    "plaza_id",
    "plaza_name",
    "operation_type",
    "fee_notification_date",
    "commercial_operation_date",
    "fee_rule",
    "capital_cost",
    "revenue",
    "concession_period",
    "design_capacity",
    "traffic",
    "target_traffic",
    "operator",
    "contact_phone",
    "contact_name",
    "loaded_at",
)


def inputs_nonempty(summary: DataFrame, attributes: DataFrame, fees: DataFrame) -> DataFrame:
    """One row per merge input: table_name, is_empty.

    Each test reads at most one row of its input (a ``limit 1`` scan).
    """
    spark = summary.sparkSession
    flags = [
        ("toll_summary", summary.isEmpty()),
        ("plaza_attributes", attributes.isEmpty()),
        ("plaza_fees", fees.isEmpty()),
    ]
    return spark.createDataFrame(flags, "table_name string, is_empty boolean")


def join_and_clean(summary: DataFrame, attributes: DataFrame, carry: tuple[str, ...] = ()) -> DataFrame:
    """Merged rows: exact (plaza_id, plaza_name) bag join, type cleaned, measures as ints.

    ``operation_type`` loses every ``(Toll``; the five measures become lenient
    32-bit integers (``'450.75'`` -> 450, anything not a plain number -> 0).
    ``carry`` names more columns of ``attributes`` to keep.
    """
    s = summary.select("plaza_id", "plaza_name", "state", "highway", "location")
    a = attributes.select(
        "plaza_id",
        "plaza_name",
        "operation_type",
        "fee_notification_date",
        "commercial_operation_date",
        "fee_rule",
        *MEASURES,
        "operator",
        "contact_phone",
        "contact_name",
        "loaded_at",
        *carry,
    )
    joined = s.join(a, ["plaza_id", "plaza_name"], "inner")
    return joined.select(
        "plaza_id",
        "plaza_name",
        "state",
        "highway",
        "location",
        text.strip_toll_marker(F.col("operation_type")).alias("operation_type"),
        "fee_notification_date",
        "commercial_operation_date",
        "fee_rule",
        *[text.lenient_int(F.col(m)).alias(m) for m in MEASURES],
        "operator",
        "contact_phone",
        "contact_name",
        "loaded_at",
        *carry,
    )


def merge_plazas(summary: DataFrame, attributes: DataFrame, fees: DataFrame) -> DataFrame:
    """Merged rows, or an empty result when all three inputs are empty.

    ``fees`` is only tested for emptiness, as a gate on the whole merge.
    """
    merged = join_and_clean(summary, attributes)
    if summary.isEmpty() and attributes.isEmpty() and fees.isEmpty():
        return merged.limit(0)
    return merged


def latest_attributes(attributes: DataFrame, *within: str) -> DataFrame:
    """Per plaza_id (and value of the columns ``within``), its stored attribute row with the greatest loaded_at.

    Rows tied on loaded_at are ordered by the remaining columns in table
    order (nulls first, ascending) and the last wins; that is exactly the
    maximum of a struct of (loaded_at, columns...). A grouped ``max`` is
    partially aggregated before the shuffle, so a plaza loaded thousands of
    times contributes one row per task to the exchange.
    """
    rest = [c for c in ATTRIBUTE_TABLE_COLUMNS if c not in ("plaza_id", "loaded_at")]
    key = F.struct(F.col("loaded_at"), *[F.col(c) for c in rest])
    best = attributes.groupBy("plaza_id", *within).agg(F.max(key).alias("_best"))
    return best.select("plaza_id", *within, "_best.*").select(*ATTRIBUTE_TABLE_COLUMNS, *within)


def current_plazas(summary: DataFrame, attributes: DataFrame) -> DataFrame:
    """Merged rows over distinct summary rows and each plaza's latest attributes."""
    return join_and_clean(summary.distinct(), latest_attributes(attributes))


def with_report_type(merged: DataFrame) -> DataFrame:
    """Merged rows plus ``normalized_type`` (digit runs -> ``Unknown``, no white space)."""
    return merged.withColumn("normalized_type", text.normalize_type(F.col("operation_type")))
