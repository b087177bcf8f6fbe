"""Seven made-up plazas from raw responses to the report, against hand-worked expectations."""

from __future__ import annotations

import datetime as dt
import json
import os

import pytest

from plazalytics.operators.merge import MERGED_COLUMNS
from plazalytics.plans import loads

# Made-up plazas for the test: id, state, listed name, page title, cost, revenue, capacity, traffic, target.
PLAZAS = [
    (101, "Northland", "Alder", "Alder (BOT (Toll))", "450.75", "1200.50 (as on 31-Mar-2023)", "40000", "25000 As on 31-03-2023", "30000 As on 01-04-2020"),
    (102, "Northland", "Birch (East)", "Birch (East) (Public Funded)", "NA", "1,234.56 (as on 31-Mar-2023)", "60,000", "18000", "Nil"),
    (103, "Southland", "Cedar", "Cedar (BOT (Annuity))", "99.99", "310", "30000", "12000", "15000"),
    (104, "Southland", "Dogwood", "Dogwood (2)", "12 Cr", "75.2", "20000", "8000", "9000"),
    (105, "Southland", "Elm (Old Road)", "Elm (Old Road) (OMT)", "500", "500", "500", "500", "500"),
    (106, "Westland", "Fir", "Fir", "600", "600", "600", "600", "600"),
    (107, "Northland", "Gum", "Gum (BOT (Toll))", "100", "50", "10000", "5000", "6000"),
]

PAGE = """<html><body><div class="PA15"><p><lable>{title}</lable></p></div>
<table class="tollinfotbl">
  <tr><th>Vehicle</th><th>Single</th><th>Monthly</th></tr>
  <tr><td>Car</td><td>65.00</td><td>2,150.00</td></tr>
  <tr><td></td><td></td><td></td></tr>
  <tr><td>Bus</td><td>220.00</td><td>NA</td></tr>
</table>
<table class="tollinfotbl">
  <tr><td>Date of fee notification</td><td>05-Mar-2014 (revised)</td></tr>
  <tr><td>Commercial Operation Data</td><td>01-Apr-2014</td></tr>
  <tr><td>Fee Rule</td><td>2008 rules</td></tr>
  <tr><td>Capital Cost of Project (in Rs. Cr.)</td><td>{cost}</td></tr>
  <tr><td>Cumulative Toll Revenue (in Rs. Cr.)</td><td>{revenue}</td></tr>
  <tr><td>Concessions Period</td><td>20 years</td></tr>
  <tr><td>Design Capacity (PCU)</td><td>{capacity}</td></tr>
  <tr><td>Traffic (PCU/day)</td><td>{traffic}</td></tr>
  <tr><td>Target Traffic (PCU/day)</td><td>{target}</td></tr>
  <tr><td>Name of Concessionaire / OMT Contractor</td><td>Oak &amp; Co</td></tr>
  <tr><td>Name / Contact Details of Incharge</td><td>A. Sample / 0005550101</td></tr>
</table></body></html>"""


@pytest.fixture(scope="module")
def golden_root(spark, scratch_dir):
    root = os.path.join(scratch_dir, "golden")
    t = dt.datetime(2024, 5, 1, 12, 0, 0)
    rows = "".join(
        f"<tr><td>{i}</td><td>{state}</td><td>NH-4</td><td><a onclick='show({pid})'> {name}</a></td><td>Km {i}</td><td>A - B</td></tr>"
        for i, (pid, state, name, *_rest) in enumerate(PLAZAS, start=1)
    )
    grid = "<table><tr><th>Sr No.</th></tr>" + rows + "<tr><td>short row</td></tr></table>"
    payloads = spark.createDataFrame(
        [(1, t, json.dumps({"d": grid})), (2, t, ""), (3, t, '{"d": 7}')],
        "payload_id bigint, fetched_at timestamp, body string",
    )
    payloads.write.parquet(os.path.join(root, "listing_payloads.parquet"))
    pages = [
        (
            1000 + pid,
            f"https://tolls.example/info?TollPlazaID={pid}",
            t + dt.timedelta(minutes=pid),
            200,
            PAGE.format(title=title, cost=cost, revenue=rev, capacity=cap, traffic=traffic, target=target),
        )
        for pid, _s, _n, title, cost, rev, cap, traffic, target in PLAZAS
    ]
    spark.createDataFrame(
        pages, "page_id bigint, url string, fetched_at timestamp, status_code int, html string"
    ).write.parquet(os.path.join(root, "plaza_pages.parquet"))
    return root


def test_report(spark, golden_root):
    report = loads.end_to_end_state_report(spark, golden_root, out=golden_root + "_out")
    rows = [tuple(r) for r in report.collect()]
    assert rows == [
        ("Southland", 99, 385, 50000, 20000, 24000, 2, {"BOT": 0, "BOT(Annuity": 1, "PublicFunded": 0, "Unknown": 1}),
        ("Northland", 550, 1251, 110000, 48000, 36000, 3, {"BOT": 2, "BOT(Annuity": 0, "PublicFunded": 1, "Unknown": 0}),
    ]


def test_tables(spark, golden_root):
    out = golden_root + "_out"
    summary = spark.read.parquet(f"{out}/summary")
    assert summary.count() == 7
    attrs = {r.plaza_id: r for r in spark.read.parquet(f"{out}/attributes").collect()}
    assert sorted(attrs) == [101, 102, 103, 104, 105, 107]
    a = attrs[101]
    assert (a.plaza_name, a.operation_type, a.fee_notification_date, a.fee_rule, a.revenue, a.operator, a.contact_name, a.contact_phone) == (
        "Alder", "BOT (Toll", "05-Mar-2014", "2008", "1200", "Oak & Co", "A. Sample", "0005550101"
    )
    assert attrs[102].plaza_name == "Birch (East)" and attrs[102].design_capacity == "60000"
    assert attrs[105].plaza_name == "Elm"
    fees = spark.read.parquet(f"{out}/fees").where("plaza_id = 101").orderBy("row_index").collect()
    assert [(f.row_index, f.cells["Monthly"]) for f in fees] == [(0, "2150.00"), (2, None)]
    assert spark.read.parquet(f"{out}/fees").count() == 12
    rejects = {(r.stage, r.source_id, r.reason) for r in spark.read.parquet(f"{out}/all_rejects").collect()}
    assert rejects == {("listing", 1, "bad_width"), ("listing", 3, "bad_json"), ("page", 1106, "bad_title")}
    merged = spark.read.parquet(f"{out}/merged")
    assert merged.count() == 5 and tuple(merged.columns) == MERGED_COLUMNS


def test_ingest_is_idempotent_and_appends_on_request(spark, golden_root):
    out = golden_root + "_ingest"
    first = {r.table_name: r.row_count for r in loads.ingest_all(spark, golden_root, out=out).collect()}
    again = {r.table_name: r.row_count for r in loads.ingest_all(spark, golden_root, out=out).collect()}
    assert first == again == {"summary": 7, "attributes": 6, "fees": 12, "rejects": 3}
    doubled = {r.table_name: r.row_count for r in loads.ingest_all(spark, golden_root, out=out, mode="append").collect()}
    assert doubled == {k: 2 * v for k, v in first.items()}
