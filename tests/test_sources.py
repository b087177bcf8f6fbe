"""Raw response files and catalog sinks."""

from __future__ import annotations

import json
import os

import pytest

from plazalytics.operators import listing as L, pages as P
from plazalytics.sources.landed import read_listing_files, read_page_files, save_as_table, table_audit


def test_raw_files_parse_like_tables(spark, scratch_dir):
    base = os.path.join(scratch_dir, "raw")
    os.makedirs(os.path.join(base, "listing"))
    os.makedirs(os.path.join(base, "pages"))
    # Made-up responses for the test.
    grid = "<table><tr><td>1</td><td>S</td><td>NH-1</td><td><a onclick='o(42)'> Kel</a></td><td>Km 1</td><td>A - B</td></tr></table>"
    with open(os.path.join(base, "listing", "r1.json"), "w") as f:
        f.write(json.dumps({"d": grid}))
    with open(os.path.join(base, "listing", "r2.json"), "w") as f:
        f.write("{not json")
    page = (
        '<div class="PA15"><p><lable>Kel (OMT)</lable></p></div>'
        '<table class="tollinfotbl"><tr><th>Type of Vehicle</th><th>Single Journey</th></tr><tr><td>Car</td><td>10</td></tr></table>'
        '<table class="tollinfotbl">'
        + "".join(
            f"<tr><td>{label}</td><td>1</td></tr>"
            for label in ("Date of fee notification", "Fee Rule", "Cumulative Toll Revenue (in Rs. Cr.)", "Traffic (PCU/day)", "Target Traffic (PCU/day)")
        )
        + "<tr><td>Name / Contact Details of Incharge</td><td>A / 1</td></tr></table>"
    )
    with open(os.path.join(base, "pages", "plaza-42.html"), "w") as f:
        f.write(page)
    summary = L.summary_rows(L.parse_listing(read_listing_files(spark, os.path.join(base, "listing")))).collect()
    assert [(r.plaza_id, r.plaza_name) for r in summary] == [(42, "Kel")]
    assert {r.reason for r in L.listing_rejects(L.parse_listing(read_listing_files(spark, os.path.join(base, "listing")))).collect()} == {"bad_json"}
    pages = read_page_files(spark, os.path.join(base, "pages"), "https://plazainfo.example/x.aspx?TollPlazaID={id}")
    attrs = P.attributes(P.parse_distinct_pages(pages)).collect()
    assert [(a.plaza_id, a.plaza_name, a.operation_type, a.contact_name) for a in attrs] == [(42, "Kel", "OMT", "A")]


def test_catalog_sink(spark):
    spark.sql("DROP TABLE IF EXISTS sink_check")
    save_as_table(spark.createDataFrame([(1, "a")], "k bigint, v string"), "sink_check")
    save_as_table(spark.createDataFrame([("b", 2)], "v string, k bigint"), "sink_check", mode="append")
    assert sorted(tuple(r) for r in spark.table("sink_check").collect()) == [(1, "a"), (2, "b")]
    save_as_table(spark.createDataFrame([(3, 4.5)], "k bigint, fee double"), "sink_check", mode="append")
    assert sorted(spark.table("sink_check").select("k", "v", "fee").collect()) == [(1, "a", None), (2, "b", None), (3, None, 4.5)]
    audit = {r.table_name: (r.present, r.row_count) for r in table_audit(spark, ["sink_check", "missing_table"]).collect()}
    assert audit == {"sink_check": (True, 3), "missing_table": (False, 0)}
    spark.sql("DROP TABLE sink_check")


def test_bucketed_tables_join_without_shuffle(spark):
    from conftest import data_dir
    from plazalytics.operators.merge import join_and_clean
    from plazalytics.sources.tables import read_table

    root = data_dir("sf0.01")
    spark.sql("DROP TABLE IF EXISTS bucket_summary")
    spark.sql("DROP TABLE IF EXISTS bucket_attributes")
    save_as_table(read_table(spark, root, "toll_summary"), "bucket_summary", bucket_by=(8, "plaza_id"))
    save_as_table(read_table(spark, root, "plaza_attributes"), "bucket_attributes", bucket_by=(8, "plaza_id"))
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    spark.conf.set("spark.sql.requireAllClusterKeysForCoPartition", "false")
    try:
        merged = join_and_clean(spark.table("bucket_summary"), spark.table("bucket_attributes"))
        merged.write.format("noop").mode("overwrite").save()
        plan = merged._jdf.queryExecution().executedPlan().toString()
    finally:
        spark.conf.unset("spark.sql.autoBroadcastJoinThreshold")
        spark.conf.unset("spark.sql.requireAllClusterKeysForCoPartition")
        spark.sql("DROP TABLE bucket_summary")
        spark.sql("DROP TABLE bucket_attributes")
    assert "SortMergeJoin" in plan and "Exchange hashpartitioning" not in plan


def test_load_audit_reports_absent_tables(spark, scratch_dir):
    import os

    from conftest import data_dir
    from plazalytics.operators.quality import load_audit
    from plazalytics.sources.tables import read_table

    root = os.path.join(scratch_dir, "partial_store")
    summary = read_table(spark, data_dir("sf0.01"), "toll_summary")
    summary.write.parquet(os.path.join(root, "toll_summary.parquet"))
    audit = {r.table_name: (r.present, r.row_count, r.plaza_ids) for r in load_audit(spark, root).collect()}
    assert audit == {
        "toll_summary": (True, summary.count(), summary.select("plaza_id").distinct().count()),
        "plaza_attributes": (False, 0, 0),
        "plaza_fees": (False, 0, 0),
    }


def test_merge_gate_with_empty_inputs(spark, scratch_dir):
    import os

    from conftest import data_dir
    from plazalytics.plans import stored
    from plazalytics.sources.tables import read_table

    root = os.path.join(scratch_dir, "empty_store")
    for name in ("toll_summary", "plaza_attributes", "plaza_fees"):
        read_table(spark, data_dir("sf0.01"), name).limit(0).write.parquet(os.path.join(root, f"{name}.parquet"))
    out = os.path.join(scratch_dir, "empty_merge")
    merged = stored.merge_plazas(spark, root, out=out)
    assert merged.count() == 0
    assert not os.path.exists(os.path.join(out, "merged"))
    assert {r.table_name: r.is_empty for r in spark.read.parquet(os.path.join(out, "inputs")).collect()} == {
        "toll_summary": True,
        "plaza_attributes": True,
        "plaza_fees": True,
    }


def test_report_write_failure_raises(spark, scratch_dir):
    from plazalytics.plans.reports import publish_state_report

    blocker = os.path.join(scratch_dir, "not_a_folder")
    with open(blocker, "w") as f:
        f.write("a file where the report folder's parent should be")
    report = spark.createDataFrame([("S", 1, 1, 1, 1, 1, 1)], "state string, a bigint, b bigint, c bigint, d bigint, e bigint, plaza_count bigint")
    with pytest.raises(Exception):
        publish_state_report(report, os.path.join(blocker, "report"))
