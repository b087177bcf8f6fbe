"""Fees over time against plain searches over all observations, on random rows with ties, nulls and repeats."""

from __future__ import annotations

import datetime as dt
import random
from collections import defaultdict

import pytest
from pyspark.sql import functions as F

from conftest import data_dir
from plazalytics.operators import tariffs
from plazalytics.operators.sequence import with_running
from plazalytics.plans import pages, stored

CLASSES = ["Car", "Bus", None]
FEES = "plaza_id bigint, vehicle_type string, single_journey double, return_journey double, monthly_pass double, local_commercial double, loaded_at timestamp"
PAGES = "page_id bigint, plaza_id bigint, status string, fetched_at timestamp, fees array<struct<row_index:int,cells:map<string,string>>>"


def at(hour: int) -> dt.datetime:
    return dt.datetime(2024, 1, 1) + dt.timedelta(hours=hour)


@pytest.fixture(scope="module")
def seen(spark):
    """Loads and pages of five plazas, most of them of one."""
    rng = random.Random(8)
    plaza = lambda: rng.choice([1, 1, 1, 2, 3, 4, 5])
    loads, landed = [], []
    for _ in range(150):
        fee = lambda: rng.choice([None, 10.0, 10.0, 12.5, 20.0])
        loads.append((plaza(), rng.choice(CLASSES), fee(), fee(), None, fee(), at(rng.randint(0, 60) * 12)))
    loads += loads[:20]
    for page in range(80):
        cell = lambda: rng.choice(["10", "12.5", "20.0", "NA", None, "1,000", "-5"])
        rows = [(k, {"Type of Vehicle": rng.choice(CLASSES), "Single Journey": cell(), "Monthly Pass": cell()}) for k in range(rng.randint(0, 4))]
        landed.append((page, plaza(), rng.choice(["accepted"] * 4 + ["rejected"]), at(rng.randint(0, 60) * 12), rows))
    return loads, landed, spark.createDataFrame(loads, FEES).cache(), spark.createDataFrame(landed, PAGES).cache()


def number(cell: str | None) -> float | None:
    return float(cell) if cell in ("10", "12.5", "20.0") else None


def observations(loads, landed) -> dict[tuple, dict[dt.datetime, float]]:
    found = defaultdict(dict)
    rows = [(r[0], r[1], kind, r[6], r[k]) for r in loads for k, kind in enumerate(tariffs.HEADINGS, 2)]
    rows += [
        (plaza, cells["Type of Vehicle"], kind, when, number(cells.get(heading)))
        for _, plaza, status, when, fees in landed if status == "accepted"
        for _, cells in fees
        for kind, heading in tariffs.HEADINGS.items()
    ]
    for plaza, vehicle, kind, when, fee in rows:
        if vehicle is not None and fee is not None:
            series = found[plaza, vehicle, kind]
            series[when] = max(fee, series.get(when, fee))
    return found


def runs(series: dict[dt.datetime, float]) -> list[list]:
    """First time, last time and fee of each run."""
    made: list[list] = []
    for when, fee in sorted(series.items()):
        if made and made[-1][2] == fee:
            made[-1][1] = when
        else:
            made.append([when, when, fee])
    return made


def test_periods_leave_no_gap(seen):
    loads, landed, fees, parsed = seen
    want = set()
    for key, series in observations(loads, landed).items():
        made = runs(series)
        for run, later in zip(made, [*made[1:], None], strict=True):
            want.add((*key, run[0], run[1], later and later[0], run[2]))
    found = tariffs.fee_validity_periods(fees, parsed).collect()
    assert len(found) == len(want) and {tuple(r) for r in found} == want


def test_load_in_force(seen):
    loads, landed, fees, parsed = seen
    largest = lambda values: max((v for v in values if v is not None), default=None)
    want = set()
    for page, plaza, status, when, rows in landed:
        if status != "accepted":
            continue
        current = max((r[6] for r in loads if r[0] == plaza and r[6] <= when), default=None)
        held, shown = defaultdict(list), defaultdict(list)
        for r in loads:
            if r[0] == plaza and r[6] == current:
                held[r[1]].append(r[2])
        for _, cells in rows:
            shown[cells["Type of Vehicle"]].append(number(cells["Single Journey"]))
        for vehicle in (held.keys() | shown.keys()) - {None}:
            a, b = largest(shown[vehicle]), largest(held[vehicle])
            want.add((page, plaza, when, vehicle, a, current, b, None if a is None or b is None else a == b))
    found = tariffs.fee_in_force_at_fetch(fees, parsed).collect()
    assert len(found) == len(want) and {tuple(r) for r in found} == want


def test_overlapping_rises_equal_a_search_through_all_pairs(spark, seen):
    loads, landed, fees, parsed = seen
    highways = [(1, "A"), (2, "A"), (2, "A"), (3, "A"), (4, "A"), (3, "B"), (5, "B"), (6, "B")]
    rises = []
    for (plaza, vehicle, kind), series in observations(loads, landed).items():
        made = runs(series)
        rises += [(plaza, vehicle, a[1], b[0], a[2], b[2]) for a, b in zip(made, made[1:], strict=False) if kind == "single_journey" and a[2] < b[2]]
    want = set()
    for highway in "AB":
        here = [r for r in rises if (r[0], highway) in highways]
        for r in here:
            others = {s[0] for s in here if s[0] != r[0] and s[1] == r[1] and s[2] < r[3] and r[2] < s[3]}
            if others:
                want.add((highway, r[1], r[0], *r[2:], len(others)))
    summary = spark.createDataFrame(highways, "plaza_id bigint, highway string")
    found = tariffs.overlapping_rises(tariffs.fee_rises(fees, parsed), summary).collect()
    assert len(found) == len(want) and {tuple(r) for r in found} == want and max(r[-1] for r in want) > 1


@pytest.mark.parametrize("how", ["sum", "last"])
def test_running_values_across_blocks(spark, how):
    rng = random.Random(3)
    rows = [(rng.choice(["a", "a", "a", "b", None]), k, rng.choice([None, 1, 2, 3])) for k in range(100)]
    table = spark.createDataFrame(rows, "g string, k int, v int").repartition(7)
    found = {r.k: r.running_v for r in with_running(table, ["g"], ["k"], "v", how, block_rows=4).collect()}
    for g, k, _ in rows:
        past = [v for h, j, v in rows if h == g and j <= k and v is not None]
        assert found[k] == (sum(past) if how == "sum" else past[-1] if past else None)


@pytest.mark.parametrize("scale", ["sf0.001", "odd"])
def test_jobs_over_the_tables(spark, scale):
    root = data_dir(scale)
    held = stored.fee_validity_periods(spark, root)
    assert held.where("valid_to <= last_seen or last_seen < valid_from").isEmpty() and held.count() > 0
    status = pages.page_status(spark, root).where("status = 'accepted'")
    shown = stored.fee_in_force_at_fetch(spark, root)
    assert shown.groupBy("page_id", "vehicle_type").count().where("count > 1").isEmpty()
    assert shown.join(status, "page_id", "left_anti").isEmpty() and shown.where(F.col("loaded_at") > F.col("fetched_at")).isEmpty()
    assert stored.overlapping_fee_periods(spark, root).where("others < 1 or new_fee <= old_fee").isEmpty()
