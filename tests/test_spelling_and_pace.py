"""Misspelled names, changes of pace and stored traffic summaries against plain searches."""

from __future__ import annotations

import datetime as dt
import itertools
import math
import random
from collections import defaultdict

from pyspark.sql import functions as F

from plazalytics.operators import measures, similarity


def one_error(a: str, b: str) -> bool:
    letters = set(a + b)
    changed = {a[:k] + a[k + 1 :] for k in range(len(a))}
    changed |= {a[:k] + c + a[k + j :] for k in range(len(a) + 1) for c in letters for j in (0, 1)}
    changed |= {a[:k] + a[k + 1 : k + 2] + a[k : k + 1] + a[k + 2 :] for k in range(len(a))}
    return a != b and b in changed


def test_names_with_one_typing_error(spark):
    rng = random.Random(4)
    names = ["".join(rng.choices("abé𝒳 ", k=rng.randint(0, 5))) for _ in range(90)]
    names += ["Oak &amp; Elm", "oak  & elm ", "OAK & ELMS", "Karpur", "karpru", None, "", " ", "x", "y"]
    rows = [(rng.randint(1, 60), n) for n in names] + [(70, "solo"), (70, "sola"), (71, "duo"), (71, "dua"), (72, "dua")]
    rows += rows[:10]
    highways = [(k, f"NH-{k % 4}") for k in range(1, 75)] + [(3, "NH-2")]
    summary = [(k, n, h) for k, n in rows[::2] for j, h in highways if j == k] + [(k, None, h) for k, h in highways]
    attributes = rows[1::2]
    plain = lambda n: " ".join(n.replace("&amp;", "&").lower().split())
    ids, at = defaultdict(set), defaultdict(set)
    for k, n, *_ in summary + attributes:
        if n is not None and plain(n):
            ids[plain(n)].add(k)
    for k, h in highways:
        at[k].add(h)
    want = set()
    for a, b in itertools.combinations(sorted(ids), 2):
        if one_error(a, b) and len(ids[a] | ids[b]) > 1:
            shared = any(p != q and at[p] & at[q] for p in ids[a] for q in ids[b])
            want.add((a, b, len(ids[a]), len(ids[b]), shared))
    found = similarity.misspelled_names(
        spark.createDataFrame(summary, "plaza_id bigint, plaza_name string, highway string"), spark.createDataFrame(attributes, "plaza_id bigint, plaza_name string")
    ).collect()
    assert len(found) == len(want) > 20 and {tuple(r) for r in found} == want


def test_pace_changes_where_the_readings_leave_the_line(spark):
    rng = random.Random(5)
    readings = {(plaza, dt.date(2024, 1, 1) + dt.timedelta(days=rng.randint(0, 40))): float(rng.randint(0, 30)) for plaza in range(30) for _ in range(plaza % 7)}
    readings |= {(99, dt.date(2024, 1, d)): 5.0 * d for d in (1, 3, 4, 9)}
    want = {}
    for plaza in {p for p, _ in readings}:
        days = sorted(d for p, d in readings if p == plaza)
        if len(days) < 3:
            continue
        value = lambda d: readings[plaza, d]
        first, last = days[0], days[-1]
        pace = lambda a, b: (value(b) - value(a)) / (b - a).days
        gap = lambda d: round(abs(value(d) - value(first) - (value(last) - value(first)) * (d - first).days / (last - first).days), 6)
        turn = max(days[1:-1], key=lambda d: (gap(d), -d.toordinal()))
        before, after = pace(first, turn), pace(turn, last)
        want[plaza] = (turn, before, after, abs(after - before) > 0.2 * abs(before))
    table = spark.createDataFrame([(p, d, v) for (p, d), v in readings.items()], "plaza_id bigint, day date, value double")
    assert {r[0]: tuple(r[1:]) for r in measures.revenue_change_points(table).collect()} == want
    assert want[99][-1] is False


def test_stored_summaries_answer_any_range_of_months(spark):
    rng = random.Random(6)
    day = lambda month: dt.date(2023 + month // 12, month % 12 + 1, 1)
    rows = [(rng.choice(["A", "B", None]), day(rng.choice([0, 1, 2, 5, 13, 14])), float(rng.randint(1, 9_000))) for _ in range(6000)]
    table = spark.createDataFrame(rows, "state string, month date, value double")
    summaries = table.groupBy("state", "month").agg(F.kll_sketch_agg_double("value", F.lit(measures.SKETCH_SIZE)).alias("sketch"))
    number = lambda d: d.year * 12 + d.month
    for months in (1, 3, 12, 24):
        found = measures.traffic_quantiles(summaries, months).collect()
        assert {(r.state, r.month) for r in found} == {r[:2] for r in rows}
        for r in found:
            held = sorted(v for s, m, v in rows if s == r.state and 0 <= number(r.month) - number(m) < months)
            exact = lambda q: held[max(1, math.ceil(round(q * len(held), 6))) - 1]
            assert r.n == len(held)
            assert exact(0.49) <= r.p50 <= exact(0.51) and exact(0.89) <= r.p90 <= exact(0.91)
