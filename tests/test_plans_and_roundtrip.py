"""Physical-plan checks of the core jobs, and a render-then-parse round trip of listing rows."""

from __future__ import annotations

import json

from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st

from conftest import data_dir
from plazalytics.operators import listing as L, merge as M, pages as P, report as R
from plazalytics.plans import pages as page_plans
from plazalytics.sources.tables import read_table

PYTHON_NODES = ("BatchEvalPython", "ArrowEvalPython", "PythonUDF", "MapInPandas", "FlatMapGroupsInPandas")


def executed(df) -> str:
    df.write.format("noop").mode("overwrite").save()
    return df._jdf.queryExecution().executedPlan().toString()


def test_core_jobs_stay_in_the_jvm(spark):
    root = data_dir("sf0.01")
    merged = M.join_and_clean(read_table(spark, root, "toll_summary"), read_table(spark, root, "plaza_attributes"))
    plans = [
        executed(L.summary_rows(L.parse_listing(read_table(spark, root, "listing_payloads")))),
        executed(P.attributes(page_plans.parsed_pages(spark, root))),
        executed(R.state_insights(merged)),
    ]
    for plan in plans:
        assert not any(node in plan for node in PYTHON_NODES), plan


def test_report_has_no_join(spark, scratch_dir):
    root = data_dir("sf0.01")
    merged = M.join_and_clean(read_table(spark, root, "toll_summary"), read_table(spark, root, "plaza_attributes"))
    merged.write.parquet(f"{scratch_dir}/merged_for_plan")
    plan = executed(R.state_insights(spark.read.parquet(f"{scratch_dir}/merged_for_plan")))
    assert "Join" not in plan


text_cell = st.text(alphabet=st.characters(blacklist_characters="<>", blacklist_categories=("Cs",)), max_size=12)
name_text = st.text(alphabet=st.characters(blacklist_characters="<>", blacklist_categories=("Cs",)), min_size=0, max_size=12)


@settings(max_examples=10, deadline=None, suppress_health_check=[HealthCheck.function_scoped_fixture])
@given(
    st.lists(
        st.tuples(text_cell, text_cell, text_cell, st.integers(0, 2**62), name_text, text_cell, text_cell),
        min_size=1,
        max_size=8,
    )
)
def test_listing_render_then_parse(spark, rows):
    """Rows rendered as a listing response parse back to the same values (made-up rows)."""
    grid = "<table><tr><th>Sr No.</th></tr>" + "".join(
        f"<tr><td>{s}</td><td>{st_}</td><td>{h}</td><td><a onclick='open({pid})'> {name}</a></td><td>{loc}</td><td>{sec}</td></tr>"
        for s, st_, h, pid, name, loc, sec in rows
    ) + "</table>"
    payloads = spark.createDataFrame([(1, json.dumps({"d": grid}))], "payload_id bigint, body string").selectExpr(
        "payload_id", "current_timestamp() as fetched_at", "body"
    )
    got = [
        tuple(r)
        for r in L.summary_rows(L.parse_listing(payloads)).orderBy("row_pos").select(
            "serial_no", "state", "highway", "plaza_id", "plaza_name", "location", "section"
        ).collect()
    ]
    assert got == [tuple(r) for r in rows]
