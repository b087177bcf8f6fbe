"""Comparing each row with the previous row of its group, without per-group windows.

``Window.partitionBy(key).orderBy(...)`` sends every row of a key to one
task; with one plaza holding a large share of all loads that task becomes
the whole job. Here the rows are instead sorted globally (the range
partitioner splits a hot key across many partitions), numbered
consecutively across partitions, and each row is joined to the row numbered
one less: an equi-join on a unique number, evenly spread.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from plazalytics.sources.tables import shared_dir


def number_in_order(df: DataFrame, order_cols: list[str]) -> DataFrame:
    """Add ``_seq``: 0, 1, 2, ... in the global order of ``order_cols``.

    The sort key must be unique, so the numbering is deterministic. Only one
    count per partition reaches the window that turns counts into offsets,
    and that table (one row per partition) is the only side broadcast.
    """
    shared_dir(df.sparkSession)
    # Materialised with a reliable checkpoint: the partition ids and positions
    # must be the same for the counts and for the rows they number.
    sorted_df = (
        df.orderBy(*order_cols)
        .select("*", F.spark_partition_id().alias("_pid"), F.monotonically_increasing_id().alias("_mid"))
        .checkpoint(eager=True)
    )
    counts = sorted_df.groupBy("_pid").agg(F.count(F.lit(1)).alias("_n"), F.min("_mid").alias("_first"))
    offsets = counts.select(
        "_pid",
        "_first",
        (F.sum("_n").over(Window.orderBy("_pid").rowsBetween(Window.unboundedPreceding, -1))).alias("_offset"),
    ).fillna(0, subset=["_offset"])
    numbered = sorted_df.join(F.broadcast(offsets), "_pid")
    return numbered.select(
        *df.columns, (F.col("_offset") + F.col("_mid") - F.col("_first")).alias("_seq")
    )


def with_previous(df: DataFrame, group_cols: list[str], order_cols: list[str], value_cols: list[str]) -> DataFrame:
    """Add ``prev_<c>`` for each value column: its value in the previous row of the group.

    Rows are ordered by ``group_cols + order_cols`` (which must be unique);
    the first row of a group gets nulls and ``has_prev`` false.
    """
    numbered = number_in_order(df, group_cols + order_cols)
    prev = numbered.select(
        (F.col("_seq") + 1).alias("_seq"),
        F.lit(True).alias("_exists"),
        *[F.col(g).alias(f"_pg_{g}") for g in group_cols],
        *[F.col(c).alias(f"prev_{c}") for c in value_cols],
    )
    joined = numbered.join(prev, "_seq", "left")
    same_group = F.col("_exists").isNotNull()
    for g in group_cols:
        same_group = same_group & F.col(g).eqNullSafe(F.col(f"_pg_{g}"))
    return joined.select(
        *df.columns,
        same_group.alias("has_prev"),
        *[F.when(same_group, F.col(f"prev_{c}")).alias(f"prev_{c}") for c in value_cols],
    )


#: Rows of the global order that one task looks at together.
BLOCK_ROWS = 100_000


def with_running(
    df: DataFrame, group_cols: list[str], order_cols: list[str], value: str, how: str, block_rows: int = BLOCK_ROWS
) -> DataFrame:
    """Add ``running_<value>``: the sum, or the last value that is not null, of the group's rows up to this one.

    ``how`` is ``"sum"`` or ``"last"``. Rows are ordered by ``group_cols +
    order_cols``, which must be unique. A group of any size is cut into blocks of
    the global order; each block is worked on by itself, and what the earlier blocks
    of its group come to is added from a table with one row per group and block.
    """
    aggregate = {"sum": F.sum, "last": lambda c: F.last(c, ignorenulls=True)}[how]
    numbered = number_in_order(df, group_cols + order_cols).withColumn("_block", F.floor(F.col("_seq") / block_rows))
    inside = Window.partitionBy(*group_cols, "_block").orderBy("_seq").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    numbered = numbered.withColumn("_inside", aggregate(value).over(inside))
    totals = numbered.groupBy(*group_cols, "_block").agg(F.max_by("_inside", "_seq").alias("_total"))
    earlier = Window.partitionBy(*group_cols).orderBy("_block").rowsBetween(Window.unboundedPreceding, -1)
    carried = totals.select(
        F.struct(*group_cols).alias("_group"), F.col("_block").alias("_of"), aggregate("_total").over(earlier).alias("_carried")
    ).where(F.col("_carried").isNotNull())
    joined = numbered.join(carried, (F.col("_block") == F.col("_of")) & F.struct(*group_cols).eqNullSafe(F.col("_group")), "left")
    if how == "sum":
        running = F.coalesce("_inside", F.lit(0)) + F.coalesce("_carried", F.lit(0))
    else:
        running = F.coalesce("_inside", "_carried")
    return joined.select(*df.columns, running.alias(f"running_{value}"))
