"""The current listing put together with what each plaza's newest page states.

Plazas meet their pages by id alone, so a plaza whose name is written
differently in the listing and on its page is not lost. Pages are reduced to one
per plaza on their keys before any sheet or tariff is moved.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from plazalytics.functions import text
from plazalytics.operators.fetches import latest_good_page
from plazalytics.operators.measures import stated_measures
from plazalytics.operators.merge import MEASURES
from plazalytics.operators.pages import attributes

DETAILS = ("operator", "contact_name", "contact_phone", "commercial_operation_date", "concession_period")


def newest_details(parsed: DataFrame, carry: tuple[str, ...] = ()) -> DataFrame:
    """Attributes of each plaza's most recent accepted page, and ``measures``: the numbers on its sheet in full."""
    newest = parsed.join(latest_good_page(parsed).select("page_id"), "page_id", "left_semi")
    return attributes(newest.withColumn("measures", stated_measures()), ("measures", *carry))


def plaza_profiles(listing: DataFrame, parsed: DataFrame) -> DataFrame:
    """One record per row of ``listing`` (one per plaza): its entry, its newest page's details, measures and tariff.

    A plaza without an accepted page has no measures and no tariff, and null in the
    other page columns. Pages of plazas that are not listed are left out.
    """
    tariff = F.transform("fees", lambda r: F.struct(r["row_index"].alias("row_index"), r["cells"].alias("cells")))
    page = newest_details(parsed, ("normalized_type", "fees")).select(
        "plaza_id",
        "page_id",
        F.col("fetched_at").alias("page_at"),
        F.col("normalized_type").alias("operation_type"),
        *DETAILS,
        "measures",
        F.array_sort(tariff, lambda a, b: a["row_index"] - b["row_index"]).alias("tariff"),
    )
    entry = listing.select(
        "plaza_id", "state", "highway", "location", "section", F.col("plaza_name").alias("listing_name"), F.col("fetched_at").alias("listed_at")
    )
    none = {"measures": F.create_map().cast(page.schema["measures"].dataType), "tariff": F.array().cast(page.schema["tariff"].dataType)}
    return entry.join(page, "plaza_id", "left").withColumns({name: F.coalesce(name, empty) for name, empty in none.items()})


def state_report_losses(listing: DataFrame, parsed: DataFrame) -> DataFrame:
    """Per state and measure, what the newest pages state, what the state report has of it, and why the rest is lost.

    The report leaves out plazas whose name differs between listing and page
    (``unmatched``) and reads measures as plain 32-bit integers, which loses fractions and
    cells with other text. ``stated_total = reported_total + lost_unmatched + lost_misread``.
    """
    pages = newest_details(parsed).withColumnRenamed("plaza_name", "page_name")
    matched = F.coalesce(F.col("plaza_name") == F.col("page_name"), F.lit(False))
    each = F.array(
        *[
            F.struct(
                F.lit(m).alias("measure"),
                F.try_element_at("measures", F.lit(m)).alias("value"),
                F.when(F.col("matched"), text.lenient_int(F.col(m))).otherwise(0).cast("long").alias("reported"),
            )
            for m in MEASURES
        ]
    )
    plazas = listing.select("plaza_id", "state", "plaza_name").join(pages, "plaza_id").withColumn("matched", matched)
    stated = F.coalesce("value", F.lit(0.0))
    return (
        plazas.select("state", "matched", F.inline(each))
        .groupBy("state", "measure")
        .agg(
            F.count("*").alias("plazas"),
            F.count_if(~F.col("matched")).alias("unmatched"),
            F.count_if(F.col("value").isNull()).alias("unknown"),
            F.sum(stated).alias("stated_total"),
            F.sum("reported").alias("reported_total"),
            F.sum(F.when(F.col("matched"), 0.0).otherwise(stated)).alias("lost_unmatched"),
            F.sum(F.when(F.col("matched"), stated - F.col("reported")).otherwise(0.0)).alias("lost_misread"),
        )
    )
