"""Mixing sources to target token weights by entropy balancing.

Every document gets a rate: how often the mix takes it. Among all rates that
bring each source to its target number of words, entropy balancing picks those
closest to taking every document once. They are exponentially tilted by size,
``exp(strength * size)``, up to the largest allowed rate, and Newton's method
finds each source's tilt by solving the convex dual problem. Rates are then
rounded to whole copies such that each source's total stays at its target.

Documents of one source and size share a rate, so all steps after the word
count work on (source, size) cells, however many documents there are.
"""

from __future__ import annotations

import pandas as pd
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from plazalytics.operators.sequence import number_in_order
from plazalytics.sources.tables import run_dir, shared_dir, write_and_read

#: A source's words may miss its target by this share before the rates are rounded.
TOLERANCE = 1e-6


def source_targets(sizes: DataFrame, weights: tuple[float, ...], most_copies: int) -> DataFrame:
    """Target words per source from ``source`` and ``source_size``.

    Sources in order of their names, null last, take the ``weights`` in turn and
    share the sum of all sizes in proportion. No target exceeds ``most_copies``
    times the source's size; what is cut off goes to the others by weight.
    Adds ``source_no`` and ``target``.
    """
    # These windows hold one row per source.
    by_name = Window.orderBy(F.col("source").asc_nulls_last())
    turn = F.element_at(F.array(*[F.lit(float(w)) for w in weights]), ((F.col("source_no") - 1) % len(weights) + 1).cast("int"))
    weighed = sizes.withColumn("source_no", F.row_number().over(by_name)).withColumn("weight", turn)
    weighed = weighed.withColumn("cap", F.col("source_size") * float(most_copies))
    # Sources reach their caps in this order; what is left is shared by those after.
    order = Window.orderBy(F.col("cap") / F.col("weight"), "source_no")
    onward = order.rowsBetween(Window.currentRow, Window.unboundedFollowing)
    earlier = order.rowsBetween(Window.unboundedPreceding, -1)
    everyone = Window.partitionBy()
    left = F.sum("source_size").over(everyone) - F.coalesce(F.sum("cap").over(earlier), F.lit(0.0))
    shared = weighed.withColumn("share", left / F.sum("weight").over(onward))
    capped = F.col("cap") <= F.col("share") * F.col("weight")
    # The first source below its cap sets the share of all that follow.
    share = F.min_by(F.when(~capped, F.col("share")), F.when(~capped, F.struct(F.col("cap") / F.col("weight"), "source_no"))).over(everyone)
    target = F.when(capped, F.col("cap")).otherwise(share * F.col("weight"))
    return shared.select("source", "source_no", "source_size", target.alias("target"))


def tilts(cells: DataFrame, most_copies: int, tolerance: float = TOLERANCE) -> DataFrame:
    """``source_no`` and ``tilt`` such that rates ``exp(tilt * size)``, at most ``most_copies``, meet the targets.

    ``cells`` has ``source_no``, ``source_size``, ``target``, ``size`` and ``n``
    (documents of that size). Each round is one aggregation over the cells and
    one Newton step per source, on the logarithm of the total; a step that
    leaves the interval known to hold the answer is replaced by its middle.
    """
    # Sizes are measured in means of the source, weighted by words, so that tilts are near 1.
    scale = F.sum(F.col("n") * F.col("size") * F.col("size")) / F.sum(F.col("n") * F.col("size"))
    # Where the target is as much as all documents can give, every rate is the largest.
    open_ = cells.where((F.col("size") > 0) & (F.col("target") < F.col("source_size") * most_copies * (1 - tolerance)))
    unknown = F.lit(None).cast("double")
    state = open_.groupBy("source_no", "target").agg(scale.alias("scale"))
    state = state.select("*", F.lit(0.0).alias("tilt"), unknown.alias("low"), unknown.alias("high"), F.lit(False).alias("done")).checkpoint()
    while not state.where(~F.col("done")).isEmpty():
        x = F.col("size") / F.col("scale")
        rate = F.least(F.exp(F.least(F.col("tilt") * x, F.lit(50.0))), F.lit(float(most_copies)))
        words = F.col("n") * F.col("size") * rate
        summed = (
            open_.select("source_no", "size", "n")
            .join(state, "source_no")
            .groupBy(*state.columns)
            .agg(F.sum(words).alias("words"), F.sum(F.when(rate < most_copies, words * x).otherwise(0.0)).alias("slope"))
        )
        gap = F.log(F.col("words") / F.col("target"))
        low = F.when(gap < 0, F.col("tilt")).otherwise(F.col("low"))
        high = F.when(gap >= 0, F.col("tilt")).otherwise(F.col("high"))
        newton = F.col("tilt") - gap * F.col("words") / F.col("slope")
        middle = F.coalesce((low + high) / 2, F.when(gap < 0, F.abs("tilt") * 2 + 1).otherwise(-F.abs("tilt") * 2 - 1))
        inside = (F.col("slope") > 0) & (newton > F.coalesce(low, newton - 1)) & (newton < F.coalesce(high, newton + 1))
        done = (F.abs(gap) < tolerance) | (high - low <= 1e-12 * F.greatest(F.abs("tilt"), F.lit(1.0)))
        state = summed.select(
            "source_no", "target", "scale",
            F.when(F.coalesce(done, F.lit(False)), F.col("tilt")).when(inside, newton).otherwise(middle).alias("tilt"),
            low.alias("low"), high.alias("high"), F.coalesce(done, F.lit(False)).alias("done"),
        ).checkpoint()
    return state.select("source_no", (F.col("tilt") / F.col("scale")).alias("tilt"))


def _whole_copies(cells: pd.DataFrame, most_copies: int) -> pd.DataFrame:
    """Copies per cell of one source: from the largest size down, each cell also settles what the last left over."""
    cells = cells.sort_values("size", ascending=False)
    owed, copies = 0.0, []
    for size, n, rate in zip(cells["size"], cells["n"], cells["rate"], strict=True):
        owed += n * rate * size
        taken = min(max(round(owed / size), 0), most_copies * n) if size else 0
        owed -= taken * size
        copies.append(taken)
    return cells.assign(copies=copies)[["source_no", "size", "n", "copies"]]


def mix_sources(
    docs: DataFrame,
    id_col: str = "doc_id",
    text_col: str = "text",
    source_col: str = "source",
    weights: tuple[float, ...] = (1, 2, 3),
    most_copies: int = 3,
) -> DataFrame:
    """How often the mix takes each document, one row per row of ``docs``.

    Returns ``id_col``, ``size`` (words of the text), ``source_size``,
    ``target`` (words, of the document's source), ``copies`` (0 to
    ``most_copies``) and ``taken`` (copies times size). Null texts have size 0
    and are never taken; rows without a source form a source of their own.
    Which documents of one size are taken depends on their ids only, so reruns
    agree; repeated rows count as separate documents.
    """
    spark = docs.sparkSession
    shared_dir(spark)
    words = F.coalesce(F.regexp_count(F.col(text_col), F.lit(r"[^\x20\x09-\x0D]+")), F.lit(0)).cast("bigint")
    sized = docs.select(F.col(id_col).alias("id"), F.col(source_col).alias("source"), words.alias("size"))
    sized = write_and_read(sized, run_dir(spark, "mixing-sizes"))

    counted = sized.groupBy("source", "size").agg(F.count("*").alias("n"))
    sources = source_targets(counted.groupBy("source").agg(F.sum(F.col("n") * F.col("size")).alias("source_size")), weights, most_copies)
    sources = write_and_read(sources, run_dir(spark, "mixing-sources"))
    cells = counted.join(sources, counted["source"].eqNullSafe(sources["source"])).drop("source").checkpoint()

    tilted = cells.join(tilts(cells, most_copies), "source_no", "left")
    rate = F.least(F.exp(F.least(F.col("tilt") * F.col("size"), F.lit(50.0))), F.lit(float(most_copies)))
    rated = tilted.select("source_no", "size", "n", F.coalesce(rate, F.lit(float(most_copies))).alias("rate"))
    # A source's group has one row per distinct size.
    copies = rated.groupBy("source_no").applyInPandas(
        lambda cells: _whole_copies(cells, most_copies), "source_no int, size bigint, n bigint, copies bigint"
    )

    # Documents are numbered over all partitions: one cell may hold a large part of them.
    placed = sized.join(sources, sized["source"].eqNullSafe(sources["source"])).select("id", "source_no", "size", "source_size", "target")
    numbered = number_in_order(placed.withColumn("lot", F.xxhash64("id")), ["source_no", "size", "lot", "id"])
    first = numbered.groupBy("source_no", "size").agg(F.min("_seq").alias("first"))
    plan = copies.join(first, ["source_no", "size"])
    extra = (F.col("_seq") - F.col("first") < F.col("copies") % F.col("n")).cast("bigint")
    each = F.floor(F.col("copies") / F.col("n")) + extra
    return numbered.join(plan, ["source_no", "size"]).select(
        F.col("id").alias(id_col), "size", "source_size", "target", each.alias("copies"), (each * F.col("size")).alias("taken")
    )
