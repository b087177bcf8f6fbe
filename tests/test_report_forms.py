"""The one-aggregation state report equals the report built with one left join per operation type."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from conftest import data_dir
from plazalytics.operators import merge as M, report as R
from plazalytics.sources.tables import read_table


def join_built_report(merged):
    """Totals per state, then one count per type joined on state and zero-filled (slow form)."""
    typed = M.with_report_type(merged)
    totals = typed.groupBy("state").agg(
        *[F.sum(src).cast("long").alias(out) for src, out in R.TOTALS], F.count(F.lit(1)).alias("plaza_count")
    )
    types = sorted(r[0] for r in typed.select("normalized_type").distinct().collect() if r[0] is not None)
    for i, t in enumerate(types):
        counts = (
            typed.where(F.col("normalized_type") == t)
            .groupBy(F.col("state").alias("_s"))
            .agg(F.count(F.lit(1)).alias(f"_t{i}"))
        )
        totals = totals.join(counts, F.col("state").eqNullSafe(F.col("_s")), "left").drop("_s")
        totals = totals.fillna(0, subset=[f"_t{i}"])
    return totals, types


@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
def test_fused_equals_join_built(spark, scale):
    root = data_dir(scale)
    merged = M.join_and_clean(read_table(spark, root, "toll_summary"), read_table(spark, root, "plaza_attributes"))
    slow, types = join_built_report(merged)
    expected = {
        r["state"]: (
            *[r[out] for _, out in R.TOTALS],
            r["plaza_count"],
            {t: r[f"_t{i}"] for i, t in enumerate(types)},
        )
        for r in slow.collect()
    }
    rows = R.state_insights(merged).collect()
    got = {r["state"]: (*[r[out] for _, out in R.TOTALS], r["plaza_count"], r["type_counts"]) for r in rows}
    assert got == expected
    assert [r["plaza_count"] for r in rows] == sorted(r["plaza_count"] for r in rows)
    assert all(sum(r["type_counts"].values()) == r["plaza_count"] for r in rows)
