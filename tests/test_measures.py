"""Page measures and what is derived from them, on hand-worked rows."""

from __future__ import annotations

import datetime as dt

import pytest
from pyspark.sql import functions as F

from conftest import data_dir
from plazalytics.operators import history, measures
from plazalytics.plans import loads, pages
from plazalytics.sources.tables import read_table, run_dir, table_path, write_table

CELLS = {
    "1,234.56 (as on 31-Mar-2024)": (1234.56, dt.date(2024, 3, 31)),
    "As on 31-03-2024: 97": (97.0, dt.date(2024, 3, 31)),
    "AS ON 05-september-2023 1,20,000 PCU": (120000.0, dt.date(2023, 9, 5)),
    "12 Cr": (12.0, None),
    "Nil": (None, None),
    "7 as on 31-02-2024": (7.0, None),
    "as on 01-01-2024 as on 02-01-2024": (None, dt.date(2024, 1, 1)),
    None: (None, None),
}


def test_numbers_and_dates_of_cells(spark):
    df = spark.createDataFrame([(c,) for c in CELLS], "cell string")
    got = {r[0]: (r[1], r[2]) for r in df.select("cell", measures.number_of(F.col("cell")), measures.as_on_date(F.col("cell"))).collect()}
    assert got == CELLS


def test_concession_end(spark):
    rows = {
        ("29-Feb-2012", "15 Years"): dt.date(2027, 2, 28),
        ("since 01-04-2010", "from 2010, 20years 6 months"): dt.date(2030, 4, 1),
        ("01-04-2010", "unlimited"): None,
        ("soon", "15 years"): None,
        ("01-04-2010", "99999 years"): None,
    }
    df = spark.createDataFrame(list(rows), "opened string, period string")
    got = df.select("opened", "period", measures.concession_end(F.col("opened"), F.col("period"))).collect()
    assert {(r[0], r[1]): r[2] for r in got} == rows


def test_revenue_is_spread_over_days(spark):
    day = dt.date
    readings = [(1, day(2023, 3, 22), 10.0), (1, day(2023, 4, 1), 20.0), (1, day(2023, 4, 11), 15.0), (2, day(2023, 1, 1), 5.0), (3, day(2023, 1, 1), 0.0), (3, day(2023, 7, 2), 182.0)]
    readings = spark.createDataFrame(readings, "plaza_id bigint, day date, value double")
    listing = spark.createDataFrame([(1, "A"), (2, "A")], "plaza_id bigint, state string")
    got = {(r.state, r.quarter_start): (r.plazas, round(r.revenue, 9)) for r in measures.state_revenue_by_quarter(readings, listing).collect()}
    assert got == {
        ("A", day(2023, 1, 1)): (1, 9.0),
        ("A", day(2023, 4, 1)): (1, -4.0),
        (None, day(2023, 1, 1)): (1, 89.0),
        (None, day(2023, 4, 1)): (1, 91.0),
        (None, day(2023, 7, 1)): (1, 2.0),
    }


def test_chainage(spark):
    places = {"Km 302.450": 302450, "Km 12/345": 12345, "Km 7.12345": 7123, "Km 7.5/20": 7520, "near 9": 9000, "toll gate": None, "Km 3 / 4": 3000}
    df = spark.createDataFrame([(p,) for p in places], "location string")
    assert {r[0]: r[1] for r in df.select("location", history.chainage_metres(F.col("location"))).collect()} == places


@pytest.mark.parametrize("scale", ["sf0.001", "odd"])
def test_outlook_and_measures_agree(spark, scale):
    root = data_dir(scale)
    found = {(r.page_id, r.measure): r for r in pages.page_measures(spark, root).collect()}
    latest = {r.plaza_id: r.page_id for r in pages.latest_good_page(spark, root).collect()}
    outlook = pages.concession_outlook(spark, root).collect()
    assert sorted(r.plaza_id for r in outlook) == sorted(latest)
    for r in outlook:
        cost = found.get((latest[r.plaza_id], "capital_cost"))
        assert r.capital_cost == (cost.value if cost else None)
        if None in (r.revenue_at_end, r.capital_cost):
            assert r.repaid is None
    assert any(r.repaid is not None for r in outlook)


@pytest.mark.parametrize("scale", ["sf0.001", "odd"])
def test_quarters_add_up(spark, scale):
    root = data_dir(scale)
    gained = {}
    for r in measures.revenue_readings(pages.parsed_pages(spark, root)).orderBy("day").collect():
        first, _ = gained.get(r.plaza_id, (r.value, None))
        gained[r.plaza_id] = (first, r.value)
    total = sum(r.revenue for r in pages.state_revenue_by_quarter(spark, root).collect())
    assert total == pytest.approx(sum(last - first for first, last in gained.values()))


@pytest.mark.parametrize("scale", ["sf0.001", "odd"])
def test_refresh_appends_only_what_is_newer(spark, scale):
    root, store = data_dir(scale), run_dir(spark, "test-store")
    for name in ("plaza_attributes", "plaza_fees"):
        write_table(read_table(spark, root, name), table_path(store, name))
    before = {r[0]: r[1] for r in read_table(spark, root, "plaza_attributes").groupBy("plaza_id").agg(F.max("loaded_at")).collect()}
    due = {r.plaza_id: r.fetched_at for r in pages.latest_good_page(spark, root).collect() if r.plaza_id not in before or r.fetched_at > before[r.plaza_id]}
    new = loads.refresh_stored_loads(spark, root, store)
    assert new.columns == read_table(spark, root, "plaza_attributes").columns
    assert {r.plaza_id: r.loaded_at for r in new.collect()} == due
    counts = lambda: [read_table(spark, store, name).count() for name in ("plaza_attributes", "plaza_fees")]
    after = counts()
    assert after[0] == read_table(spark, root, "plaza_attributes").count() + len(due)
    loads_of_fees = {(r.plaza_id, r.loaded_at) for r in read_table(spark, store, "plaza_fees").select("plaza_id", "loaded_at").distinct().collect()}
    assert set(due.items()) <= loads_of_fees
    assert loads.refresh_stored_loads(spark, root, store).isEmpty()
    assert counts() == after
