"""Plaza profiles, what the state report loses, and repaired plaza ids, against plain Python over other jobs' rows."""

from __future__ import annotations

from collections import defaultdict

import pytest
from conftest import data_dir
from plazalytics.operators import listing as L
from plazalytics.plans import loads, pages
from plazalytics.sources.tables import read_table, run_dir, table_path, write_table

FOLDERS = ("sf0.001", "odd")


def newest_pages(spark, root) -> tuple[dict, dict]:
    """The newest accepted page of each plaza, and the numbers on its sheet."""
    newest = {r.plaza_id: r.page_id for r in pages.latest_good_page(spark, root).collect()}
    stated = defaultdict(dict)
    for r in pages.page_measures(spark, root).where("value is not null").collect():
        stated[r.page_id][r.measure] = r.value
    return newest, stated


def test_ids_come_from_the_link(spark):
    cell = lambda markup: f"<a {markup}> Alder</a>"
    grid = [
        ("A", cell("id='r3' onclick='openPlaza(1238)'")),
        ("A", cell("id='r9' onclick='openPlaza(1238)'")),
        ("B", cell("id='r1' onclick='openPlaza(7)'")),
        ("B", cell('ONCLICK = "openPlaza(8)"')),
        ("C", cell("id='r4'")),
        ("D", cell("onclick='openPlaza(99999999999999999999)'")),
        ("D", cell("onclick='openPlaza(5)'")),
    ]
    rows = spark.createDataFrame([(["1", "S", "NH", c, "Km 1", section],) for section, c in grid] + [(["1", "S", "NH"],)], "cells array<string>")
    stored = [("A", 3), ("A", 3), ("B", 1), ("C", 4), ("D", None), (None, 6), ("E", 2)]
    summary = spark.createDataFrame([("NH", "Km 1", section, k, "x") for section, k in stored], "highway string, location string, section string, plaza_id bigint, note string")
    got = L.with_link_ids(summary, rows)
    assert got.columns == [*summary.columns, "stored_plaza_id"]
    key = lambda r: tuple(str(x) for x in r)
    found = sorted([(r.section, r.stored_plaza_id, r.plaza_id) for r in got.collect()], key=key)
    assert found == sorted([("A", 3, 1238), ("A", 3, 1238), ("B", 1, 1), ("C", 4, 4), ("D", None, 5), (None, 6, 6), ("E", 2, 2)], key=key)


def test_a_second_repair_changes_nothing(spark):
    root, store = data_dir("sf0.001"), run_dir(spark, "repair-test")
    before = read_table(spark, root, "toll_summary")
    write_table(before, table_path(store, "toll_summary"))
    first = loads.repair_summary_ids(spark, root, store)
    assert first.count() == before.count()
    assert read_table(spark, store, "toll_summary").exceptAll(first.drop("stored_plaza_id")).isEmpty()
    assert loads.repair_summary_ids(spark, root, store).where("plaza_id is distinct from stored_plaza_id").isEmpty()
