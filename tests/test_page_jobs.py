"""Page bookkeeping jobs and identity groups against brute force in plain Python."""

from __future__ import annotations

import datetime as dt
import os
import hashlib
import math
from collections import Counter, defaultdict

import pyarrow.parquet as pq
import pytest

from comparing import spark_rows
from conftest import data_dir
from page_model import model, url_id
from plazalytics.plans import pages, stored

UTC = dt.timezone.utc


def _ts(v):
    return v.astimezone(UTC).replace(tzinfo=None) if v.tzinfo else v


@pytest.fixture(scope="module", params=["sf0.01", "odd"])
def world(request):
    root = data_dir(request.param)
    raw = pq.read_table(f"{root}/plaza_pages.parquet").to_pylist()
    by_id = {}
    for r in raw:
        by_id.setdefault(r["page_id"], r)
    models = {pid: model(pid, r["url"], r["status_code"], r["html"]) for pid, r in by_id.items()}
    summary = pq.read_table(f"{root}/toll_summary.parquet").to_pylist()
    return root, raw, by_id, models, summary


def test_latest_good_and_refetch(spark, world):
    root, raw, by_id, models, _ = world
    acc = defaultdict(list)
    groups = defaultdict(list)
    for pid, r in by_id.items():
        groups[url_id(r["url"])].append(pid)
        if models[pid]["reason"] is None:
            acc[models[pid]["plaza_id"]].append((_ts(r["fetched_at"]), pid))
    expected = Counter((z, max(v)[1], max(v)[0], len(v)) for z, v in acc.items())
    assert spark_rows(pages.latest_good_page(spark, root)) == expected
    refetch = Counter()
    for z, pids in groups.items():
        times = [_ts(by_id[p]["fetched_at"]) for p in pids]
        bodies = {hashlib.sha1(by_id[p]["html"].encode()).hexdigest() for p in pids if by_id[p]["html"] is not None}
        ok = sum(1 for p in pids if models[p]["reason"] is None)
        refetch[(z, len(pids), ok, min(times), max(times), len(bodies))] += 1
    assert spark_rows(pages.refetch_counts(spark, root)) == refetch


def test_reject_trend_and_inventories(spark, world):
    root, raw, by_id, models, _ = world
    day_total, rejects = Counter(), Counter()
    for pid, r in by_id.items():
        day = _ts(r["fetched_at"]).date()
        day_total[day] += 1
        if models[pid]["reason"] is not None:
            rejects[(day, models[pid]["reason"])] += 1
    expected = Counter((d, reason, n, round(n / day_total[d], 6)) for (d, reason), n in rejects.items())
    assert spark_rows(pages.page_reject_trend(spark, root)) == expected

    headers = Counter()
    labels = defaultdict(set)
    for pid, m in models.items():
        if m["reason"] is None:
            headers[tuple(m["headers"])] += 1
        if m["reason"] not in ("no_response", "no_id", "no_title", "missing_table", "unsupported_table"):
            for label, _v in m.get("sheet", []):
                labels[label].add(pid)
    from plazalytics.operators.pages import KNOWN_LABELS

    assert spark_rows(pages.fee_header_inventory(spark, root)) == Counter({(h, n): 1 for h, n in headers.items()})
    assert spark_rows(pages.attribute_label_inventory(spark, root)) == Counter(
        (label, len(p), label in KNOWN_LABELS) for label, p in labels.items()
    )


def test_identity_groups_union_find(spark, world):
    root = world[0]
    pairs = set()
    for t in ("toll_summary", "plaza_attributes"):
        for r in pq.read_table(f"{root}/{t}.parquet", columns=["plaza_id", "plaza_name"]).to_pylist():
            pairs.add((r["plaza_id"], r["plaza_name"]))
    parent = {}

    def find(x):
        while parent.setdefault(x, x) != x:
            parent[x] = parent[parent[x]]
            x = parent[x]
        return x

    by_name = defaultdict(set)
    for pid, name in pairs:
        find(pid)
        if name is not None:
            by_name[name].add(pid)
    for ids in by_name.values():
        ids = sorted(ids)
        for other in ids[1:]:
            a, b = find(ids[0]), find(other)
            if a != b:
                parent[max(a, b)] = min(a, b)
    members = defaultdict(list)
    for pid in parent:
        members[find(pid)].append(pid)
    expected = Counter((pid, min(g), len(g)) for g in members.values() for pid in g)
    assert spark_rows(stored.plaza_identity_groups(spark, root)) == expected


def _lenient(v):
    import re

    m = re.fullmatch(r"\s*([+-]?[0-9]+)(?:\.[0-9]*)?\s*", v or "")
    if not m:
        return 0
    n = int(m.group(1))
    return n if -(2**31) <= n < 2**31 else 0
