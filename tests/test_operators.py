"""Operator properties: previous-row pairing, estimates within bounds, upserts, appends, rewrites."""

from __future__ import annotations

import datetime as dt
import os
import random

import duckdb
import pytest
from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st
from pyspark.sql import Window
from pyspark.sql import functions as F

from comparing import spark_rows
from conftest import data_dir
from plazalytics.operators import report as R
from plazalytics.operators.merge import ATTRIBUTE_TABLE_COLUMNS, latest_attributes
from plazalytics.operators.sequence import with_previous
from plazalytics.plans import loads, pages as pages_plans
from plazalytics.sources.tables import read_table


@settings(max_examples=8, deadline=None, suppress_health_check=[HealthCheck.function_scoped_fixture])
@given(
    st.lists(
        st.tuples(st.sampled_from([1, 1, 1, 1, 2, 3, None]), st.integers(0, 50), st.one_of(st.none(), st.integers(0, 5))),
        min_size=0,
        max_size=60,
        unique_by=lambda t: (t[0], t[1]),
    )
)
def test_with_previous_equals_lag(spark, rows):
    """Rows of a hot key (1) and a null key included; compared with a plain window lag."""
    df = spark.createDataFrame(rows, "k int, t int, v int")
    got = with_previous(df, ["k"], ["t"], ["v"]).select("k", "t", "v", "has_prev", "prev_v")
    w = Window.partitionBy("k").orderBy("t")
    expected = df.select(
        "k", "t", "v", (F.row_number().over(w) > 1).alias("has_prev"), F.lag("v").over(w).alias("prev_v")
    )
    assert spark_rows(got) == spark_rows(expected)


def test_sequence_splits_a_hot_key(spark):
    """A key holding most rows still pairs every row with its predecessor across partitions."""
    n = 20_000
    df = spark.range(n).select(
        F.when(F.col("id") % 10 < 8, F.lit(7)).otherwise(F.col("id") % 97).alias("k"), F.col("id").alias("t")
    ).repartition(16)
    paired = with_previous(df, ["k"], ["t"], ["t"])
    check = paired.agg(
        F.count_if(F.col("has_prev") & (F.col("prev_t") >= F.col("t"))).alias("bad"),
        F.count_if(~F.col("has_prev")).alias("firsts"),
        F.countDistinct("k").alias("keys"),
    ).first()
    assert check["bad"] == 0 and check["firsts"] == check["keys"]


def test_approx_distinct_within_bounds(spark):
    root = data_dir("sf0.1")
    est = {r.state: r.plazas_estimate for r in R.approx_distinct_plazas_by_state(read_table(spark, root, "toll_summary")).collect()}
    con = duckdb.connect()
    exact = dict(
        con.execute(f"SELECT state, count(DISTINCT plaza_id) FROM '{root}/toll_summary.parquet' GROUP BY state").fetchall()
    )
    assert set(est) == set(exact)
    for state, n in exact.items():
        if n <= 100:
            assert est[state] == n
        else:
            assert abs(est[state] - n) <= 0.05 * n


def test_approx_distinct_large_group(spark):
    """One state with many ids and one with few: large counts within 5%, small ones exact."""
    df = spark.range(200_000).select(F.lit("big").alias("state"), (F.col("id") % 150_000).alias("plaza_id"))
    df = df.unionByName(spark.range(60).select(F.lit("small").alias("state"), F.col("id").alias("plaza_id")))
    est = {r.state: r.plazas_estimate for r in R.approx_distinct_plazas_by_state(df).collect()}
    assert est["small"] == 60
    assert abs(est["big"] - 150_000) <= 0.05 * 150_000


def test_quantiles_within_bounds(spark):
    rng = random.Random(3)
    values = [("a", rng.randint(0, 100_000)) for _ in range(5000)] + [("b", v) for v in (0, 0, 5, 9, 12)]
    df = spark.createDataFrame(values, "state string, traffic int")
    got = {r.state: r for r in R.traffic_quantiles_by_state(df).collect()}
    for state in ("a", "b"):
        vals = sorted(v for s, v in values if s == state)
        n = len(vals)
        for q, col in ((0.5, "p50"), (0.9, "p90")):
            exact = next(v for v in vals if sum(1 for x in vals if x <= v) >= q * n)
            est = got[state][col]
            rank_err = abs(sum(1 for x in vals if x <= est) - sum(1 for x in vals if x <= exact))
            assert rank_err <= 0.01 * n or abs(est - exact) <= 0.05 * abs(exact)
        assert got[state]["rows"] == n


def _attr_rows(spark, rows):
    cols = ", ".join(f"{c} {'bigint' if c == 'plaza_id' else 'timestamp' if c == 'loaded_at' else 'string'}" for c in ATTRIBUTE_TABLE_COLUMNS)
    return spark.createDataFrame(rows, cols)


def test_upsert_order_does_not_matter(spark, scratch_dir):
    # Made-up load runs for the test: plaza 1 changes operator, plaza 2 has a tie on loaded_at.
    t0 = dt.datetime(2024, 1, 1)
    def row(pid, op, t):
        return (pid, "N", "OMT", None, None, None, "1", "2", None, "3", "4", "5", op, None, None, t)
    runs = [
        [row(1, "A", t0), row(2, "X", t0)],
        [row(1, "B", t0 + dt.timedelta(days=1)), row(2, "Y", t0), row(2, "W", t0)],
        [row(3, "C", t0 + dt.timedelta(days=2)), row(1, "B", t0 + dt.timedelta(days=1))],
    ]
    expected = spark_rows(latest_attributes(_attr_rows(spark, [r for run in runs for r in run])))
    for order in ([0, 1, 2], [2, 1, 0], [1, 2, 0, 1]):
        target = os.path.join(scratch_dir, "upsert-" + "".join(map(str, order)))
        for i in order:
            result = loads.upsert_latest(_attr_rows(spark, runs[i]), target)
        assert spark_rows(result) == expected
    assert {r.plaza_id: r.operator for r in result.collect()} == {1: "B", 2: "Y", 3: "C"}


def test_append_matches_columns_by_name(spark, scratch_dir):
    target = os.path.join(scratch_dir, "append_target")
    spark.createDataFrame([(1, "a", 1.5)], "plaza_id bigint, name string, fee double").write.parquet(target)
    loads.append_rows(spark.createDataFrame([("b", 2)], "name string, plaza_id bigint"), target)
    assert sorted(spark_rows(spark.read.parquet(target)).elements()) == sorted([(1, "a", 1.5), (2, "b", None)])


def test_append_adds_new_columns(spark, scratch_dir):
    target = os.path.join(scratch_dir, "wider.parquet")
    spark.createDataFrame([(1, "a")], "plaza_id bigint, name string").write.parquet(target)
    loads.append_rows(spark.createDataFrame([(7, 2, "b")], "lanes int, plaza_id bigint, name string"), target)
    loads.append_rows(spark.createDataFrame([(3, 8)], "plaza_id bigint, lanes int"), target)
    table = read_table(spark, scratch_dir, "wider", all_columns=True)
    assert table.columns == ["plaza_id", "name", "lanes"]
    assert sorted(table.collect()) == [(1, "a", None), (2, "b", 7), (3, None, 8)]


def test_rewrite_in_place_dedupes(spark, scratch_dir):
    target = os.path.join(scratch_dir, "dedupe_target")
    spark.createDataFrame([(1, "a"), (1, "a"), (2, None), (2, None), (2, "b")], "k bigint, v string").write.parquet(target)
    out = loads.rewrite_in_place(spark.read.parquet(target).distinct(), target)
    assert sorted(spark_rows(out).elements(), key=str) == sorted([(1, "a"), (2, None), (2, "b")], key=str)


@pytest.mark.parametrize("scale", ["odd"])
def test_dedupe_job_rewrites_its_store(spark, scratch_dir, scale):
    root = data_dir(scale)
    store = os.path.join(scratch_dir, f"dedupe-store-{scale}")
    read_table(spark, root, "plaza_attributes").write.parquet(os.path.join(store, "plaza_attributes.parquet"))
    out = loads.dedupe_attribute_loads(spark, store)
    expected = read_table(spark, root, "plaza_attributes").distinct()
    assert spark_rows(out) == spark_rows(expected)
    assert spark_rows(read_table(spark, store, "plaza_attributes")) == spark_rows(expected)


def test_append_job_appends_to_its_store(spark, scratch_dir):
    root = data_dir("sf0.01")
    store = os.path.join(scratch_dir, "append-store")
    for name in ("plaza_attributes", "plaza_fees"):
        read_table(spark, root, name).write.parquet(os.path.join(store, f"{name}.parquet"))
    before = read_table(spark, root, "plaza_attributes").count()
    out = loads.append_page_attributes(spark, root, store)
    added = pages_plans.build_details(spark, root).count()
    assert out.count() == before + added
    assert out.columns == read_table(spark, root, "plaza_attributes").columns
