"""The Spark page parser agrees with a plain-Python DOM model on every landed page."""

from __future__ import annotations

from collections import Counter

import pyarrow.parquet as pq
import pytest

from comparing import spark_rows
from conftest import data_dir
from page_model import model
from plazalytics.operators.pages import REASONS
from plazalytics.plans import pages

ATTRS = (
    "fee_notification_date",
    "commercial_operation_date",
    "fee_rule",
    "capital_cost",
    "revenue",
    "concession_period",
    "design_capacity",
    "traffic",
    "target_traffic",
    "operator",
    "contact_phone",
    "contact_name",
)


def modelled(root: str) -> dict:
    table = pq.read_table(f"{root}/plaza_pages.parquet", columns=["page_id", "url", "status_code", "html"])
    out = {}
    for r in table.to_pylist():
        out.setdefault(r["page_id"], model(r["page_id"], r["url"], r["status_code"], r["html"]))
    return out


@pytest.fixture(scope="module", params=["sf0.01", "odd"])
def case(request, spark):
    root = data_dir(request.param)
    return spark, root, modelled(root)


def test_status(case):
    spark, root, m = case
    expected = Counter(
        (p["page_id"], p["plaza_id"], "accepted" if p["reason"] is None else "rejected", p["reason"]) for p in m.values()
    )
    assert spark_rows(pages.page_status(spark, root)) == expected
    assert {r for _, _, _, r in expected} - {None} <= set(REASONS)


def test_titles(case):
    spark, root, m = case
    expected = Counter(
        (p["page_id"], p["title"], p["operation_type"], p["plaza_name"], p["normalized_type"])
        for p in m.values()
        if p["reason"] not in ("no_response", "no_id", "no_title")
    )
    assert spark_rows(pages.parse_plaza_titles(spark, root)) == expected


def test_attributes(case):
    spark, root, m = case
    expected = Counter(
        (p["page_id"], p["plaza_id"], p["plaza_name"], p["operation_type"], *[p["attributes"][a] for a in ATTRS])
        for p in m.values()
        if p["reason"] is None
    )
    df = pages.build_details(spark, root).select("page_id", "plaza_id", "plaza_name", "operation_type", *ATTRS)
    assert spark_rows(df) == expected


def test_fee_rows(case):
    spark, root, m = case
    expected = Counter(
        (p["page_id"], p["plaza_id"], p["plaza_name"], i, tuple(sorted(cells.items())))
        for p in m.values()
        if p["reason"] is None
        for i, cells in p["fees"]
    )
    assert spark_rows(pages.build_fee_rows(spark, root)) == expected


def test_sheet_entries(case):
    spark, root, m = case
    early = (None, "no_response", "no_id", "no_title", "missing_table", "unsupported_table")
    expected = Counter(
        (p["page_id"], p["plaza_id"], i, label, val)
        for p in m.values()
        if p["reason"] not in early[1:]
        for i, (label, val) in enumerate(p.get("sheet", []))
    )
    assert spark_rows(pages.page_sheet_entries(spark, root)) == expected
