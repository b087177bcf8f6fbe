"""Hand-worked cases: ties in the change log, long listing grids, long chains, column names, nested titles, replays."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import functions as F

from plazalytics.functions import markup
from plazalytics.operators import history, listing, quality, report


def test_change_log_takes_the_last_of_tied_rows(spark):
    columns = history.ATTRIBUTE_TABLE_COLUMNS
    row = lambda day, operator: [
        {"plaza_id": 1, "plaza_name": "P", "loaded_at": dt.datetime(2024, 1, day), "operator": operator}.get(c) for c in columns
    ]
    kinds = {"plaza_id": "bigint", "loaded_at": "timestamp"}
    table = spark.createDataFrame([row(1, "X"), row(2, "Y"), row(2, "Z"), row(2, "Z")], ", ".join(f"{c} {kinds.get(c, 'string')}" for c in columns))
    rows = [tuple(r)[2:] for r in history.attribute_change_log(table).collect()]
    assert rows == [("operator", "X", "Z")]


def test_grid_of_any_length_and_only_strings(spark):
    bodies = spark.createDataFrame(
        [(1, '{"d": 5}'), (2, '{"d": {"a": 1}}'), (3, '{"d": "x'), (4, '[{"d": "x"}]'), (5, '{"d": "x"}'), (6, '{"e": "x"}')], "payload_id bigint, body string"
    ).withColumn("fetched_at", F.current_timestamp())
    long = spark.range(7, 8).select(F.col("id").alias("payload_id"), F.concat(F.lit('{"d": "'), F.repeat(F.lit("y"), 21_000_000), F.lit('"}')).alias("body"), F.current_timestamp().alias("fetched_at"))
    found = listing.unwrap_payloads(bodies.unionByName(long)).select("payload_id", F.length("grid")).collect()
    assert {r[0]: r[1] for r in found} == {1: None, 2: None, 3: None, 4: None, 5: 1, 6: None, 7: 21_000_000}


def test_long_chain_is_one_group(spark):
    links = spark.range(1200).select("id", F.explode(F.array("id", F.col("id") + 1)).alias("key"))
    assert {r.label for r in quality.connected_components(links, "id", "key").collect()} == {0}


def test_wide_report_has_unique_columns(spark):
    counts = F.create_map(*[F.lit(x) for pair in (("A", 1), ("a", 2), ("a-2", 3)) for x in pair]).cast("map<string,bigint>")
    table = spark.range(1).select(F.lit("S").alias("state"), *[F.lit(0).alias(out) for _, out in report.TOTALS], F.lit(6).alias("plaza_count"), counts.alias("type_counts"))
    wide = report.wide_state_report(table)
    assert len(set(wide.columns)) == len(wide.columns) and sorted(wide.first()[-3:]) == [1, 2, 3]


def test_title_after_a_nested_element(spark):
    page = '<DIV class="PA15"><div>x<div>y</div></div><p><lable>Name (BOT)</lable></p></DIV><p><lable>other</lable></p>'
    shut = '<div class="PA15"><div>x</div></div><p><lable>other</lable></p>'
    table = spark.createDataFrame([(1, page), (2, shut)], "id int, html string")
    assert [r[0] for r in table.orderBy("id").select(markup.title_markup(F.col("html"))).collect()] == ["Name (BOT)", None]
