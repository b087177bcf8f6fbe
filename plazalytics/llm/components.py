"""Connected components of a link table, by alternating star contractions."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from plazalytics.sources.tables import shared_dir


def _state(links: DataFrame) -> tuple:
    return tuple(links.agg(F.count("*"), F.bit_xor(F.xxhash64("a", "b"))).first())


def connected_components(links: DataFrame) -> DataFrame:
    """Columns ``node`` and ``root`` for every linked node but the roots themselves.

    ``links`` has the columns ``a`` and ``b``; the root of a component is its
    smallest node. Each round points every node's larger neighbours, then its
    smaller ones, at the smallest node it knows, which also joins the ends of
    long chains in few rounds. Rounds go on until nothing changes; each ends in
    a checkpoint.
    """
    shared_dir(links.sparkSession)  # checkpoints go to the shared folder
    # A link is kept as (larger, smaller).
    pairs = links.where("a <> b").select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")).distinct()
    pairs = pairs.checkpoint()
    state = _state(pairs)
    while state[0]:
        both = pairs.union(pairs.select("b", "a"))
        lowest = both.groupBy("a").agg(F.min(F.least("a", "b")).alias("low"))
        pairs = both.where("b > a").join(lowest, "a").select(F.col("b").alias("a"), F.col("low").alias("b")).distinct()
        lowest = pairs.groupBy("a").agg(F.min("b").alias("low"))
        onto = F.array(F.struct("a", F.col("low").alias("b")), F.struct(F.col("b").alias("a"), F.col("low").alias("b")))
        pairs = pairs.join(lowest, "a").select(F.inline(onto)).where("a <> b").distinct().checkpoint()
        before, state = state, _state(pairs)
        if before == state:
            break
    return pairs.select(F.col("a").alias("node"), F.col("b").alias("root"))
