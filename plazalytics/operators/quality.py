"""Data-quality checks on the stored tables: join misses, repeated ids, load audit, id groups."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from plazalytics.sources.tables import read_table, shared_dir, table_exists

STORED_TABLES = ("toll_summary", "plaza_attributes", "plaza_fees")


def unmatched_plazas(summary: DataFrame, attributes: DataFrame) -> DataFrame:
    """Rows of either side without an exact (plaza_id, plaza_name) partner on the other.

    Grouped per (side, plaza_id, plaza_name) with the row count; the reason is
    ``no_id`` when the other side lacks the id altogether, else ``name_differs``.
    Rows are reduced to distinct keys with counts before any join, so a plaza
    loaded thousands of times joins as one row.
    """

    def side(name: str, mine: DataFrame, other: DataFrame) -> DataFrame:
        keys = mine.groupBy("plaza_id", "plaza_name").agg(F.count(F.lit(1)).alias("row_count"))
        other_pairs = other.where(F.col("plaza_name").isNotNull()).select("plaza_id", "plaza_name").distinct()
        other_ids = other.select("plaza_id").distinct().withColumn("_id_seen", F.lit(True))
        missed = keys.join(other_pairs, ["plaza_id", "plaza_name"], "left_anti")
        tagged = missed.join(other_ids, "plaza_id", "left")
        return tagged.select(
            F.lit(name).alias("side"),
            "plaza_id",
            "plaza_name",
            "row_count",
            F.when(F.col("_id_seen").isNull(), "no_id").otherwise("name_differs").alias("reason"),
        )

    return side("summary", summary, attributes).unionByName(side("attributes", attributes, summary))


def duplicate_listing_ids(summary: DataFrame) -> DataFrame:
    """Plaza ids with more than one summary row, with distinct name and state counts."""
    agg = summary.groupBy("plaza_id").agg(
        F.count(F.lit(1)).alias("row_count"),
        F.countDistinct("plaza_name").alias("name_count"),
        F.countDistinct("state").alias("state_count"),
    )
    return agg.where(F.col("row_count") > 1)


def load_audit(spark: SparkSession, root: str, names: tuple[str, ...] = STORED_TABLES) -> DataFrame:
    """Per stored table: present, row_count and distinct non-null plaza ids (0 when absent).

    The counts of all present tables are computed in one job over their union.
    """
    present = [n for n in names if table_exists(spark, root, n)]
    parts = [read_table(spark, root, n).select(F.lit(n).alias("table_name"), "plaza_id") for n in present]
    listed = spark.createDataFrame([(n, n in present) for n in names], "table_name string, present boolean")
    if not parts:
        return listed.select("table_name", "present", F.lit(0).cast("long").alias("row_count"), F.lit(0).cast("long").alias("plaza_ids"))
    union = parts[0]
    for p in parts[1:]:
        union = union.unionByName(p)
    counts = union.groupBy("table_name").agg(
        F.count(F.lit(1)).alias("row_count"), F.countDistinct("plaza_id").alias("plaza_ids")
    )
    out = listed.join(counts, "table_name", "left").select(
        "table_name",
        "present",
        F.coalesce("row_count", F.lit(0)).cast("long").alias("row_count"),
        F.coalesce("plaza_ids", F.lit(0)).cast("long").alias("plaza_ids"),
    )
    return out


def merge_misses(summary: DataFrame, attributes: DataFrame) -> DataFrame:
    """Summary rows (repeats included) with no attribute row of equal id and name."""
    pairs = attributes.where(F.col("plaza_name").isNotNull()).select("plaza_id", "plaza_name").distinct()
    return summary.join(pairs, ["plaza_id", "plaza_name"], "left_anti")


def reject_summary(listing_rejects: DataFrame, page_rejects: DataFrame, misses: DataFrame) -> DataFrame:
    """Reject counts per stage and reason across listing, page and merge."""
    listing = listing_rejects.select(F.lit("listing").alias("stage"), "reason")
    page = page_rejects.select(F.lit("page").alias("stage"), "reason")
    merge = misses.select(F.lit("merge").alias("stage"), F.lit("unmatched").alias("reason"))
    return listing.unionByName(page).unionByName(merge).groupBy("stage", "reason").agg(
        F.count(F.lit(1)).alias("reject_count")
    )


def connected_components(edges: DataFrame, node: str, key: str) -> DataFrame:
    """Smallest ``node`` of each node's component, where nodes sharing a ``key`` are linked.

    Labels propagate over the bipartite node-key graph: each key takes the
    smallest label of its nodes, each node the smallest label of its keys,
    until nothing changes. Every round is two grouped ``min`` aggregations,
    partially aggregated, so a key shared by very many nodes is reduced
    map-side and no pairs are ever formed. Each round ends by taking the
    label's own label, which shortens long chains. Labels are checkpointed each
    round to keep the plan short. Returns (``node``, ``label``) for every
    node that appears in ``edges`` (a null key links nothing).
    """
    shared_dir(edges.sparkSession)
    links = edges.select(node, key).where(F.col(key).isNotNull()).distinct().checkpoint()
    labels = edges.select(node).distinct().select(node, F.col(node).alias("label")).checkpoint()
    while True:
        key_label = links.join(labels, node).groupBy(key).agg(F.min("label").alias("_kl"))
        via_keys = links.join(key_label, key).groupBy(node).agg(F.min("_kl").alias("_cand"))
        near = labels.join(via_keys, node, "left").select(
            node, F.col("label").alias("_old"), F.least("label", F.coalesce("_cand", "label")).alias("_near")
        )
        far = near.select(F.col(node).alias("_near"), F.col("_near").alias("label"))
        moved = near.join(far, "_near").select(node, "label", (F.col("label") < F.col("_old")).alias("_moved")).checkpoint()
        labels = moved.select(node, "label")
        if moved.where("_moved").isEmpty():
            return labels


def plaza_identity_groups(summary: DataFrame, attributes: DataFrame) -> DataFrame:
    """Connected groups of plaza ids linked by sharing an exact name in either table.

    One row per distinct plaza_id of either table: group_id (smallest id of
    its group) and group_size. Ids whose names are all null form their own group.
    """
    pairs = (
        summary.select("plaza_id", "plaza_name")
        .unionByName(attributes.select("plaza_id", "plaza_name"))
        .where(F.col("plaza_id").isNotNull())
    )
    labels = connected_components(pairs, "plaza_id", "plaza_name")
    sizes = labels.groupBy("label").agg(F.count(F.lit(1)).alias("group_size"))
    return labels.join(sizes, "label").select("plaza_id", F.col("label").alias("group_id"), "group_size")
