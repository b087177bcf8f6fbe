"""Streaming ingest equals the batch jobs after an interrupted run is restarted from its checkpoint."""

from __future__ import annotations

import os
import time

import pytest
from pyspark.sql import functions as F
from conftest import data_dir
from plazalytics.operators import listing as L, pages as P
from plazalytics.streaming import waiting

N_FILES = 5


def land(spark, source, out, order_col):
    """Split a table into N_FILES files in landing order, then a last file repeating some earlier rows."""
    os.makedirs(out)
    df = spark.read.parquet(source)
    lo, hi = df.agg(F.min(order_col), F.max(order_col)).first()
    step = (hi - lo) // N_FILES + 1
    stamp = time.time() - 1000
    for i in range(N_FILES):
        part = df.where((F.col(order_col) >= lo + i * step) & (F.col(order_col) < lo + (i + 1) * step))
        _write_one(part, out, f"part-{i:03d}", stamp + i)
    repeats = df.where(F.col(order_col) < lo + step).limit(7)
    _write_one(repeats, out, "part-999", stamp + N_FILES)
    return df


def _write_one(df, out, name, mtime):
    tmp = os.path.join(out, "_" + name)
    df.coalesce(1).write.parquet(tmp)
    for f in os.listdir(tmp):
        if f.endswith(".parquet"):
            dst = os.path.join(out, name + ".parquet")
            os.rename(os.path.join(tmp, f), dst)
            os.utime(dst, (mtime, mtime))


def run_interrupted(start, spark, source, out, checkpoint):
    """Start a one-file-per-batch stream, stop it after its first batch, then run it to the end."""
    q = start(spark, source, out, checkpoint, max_files_per_trigger=1, available_now=False, interval="0 seconds")
    deadline = time.time() + 120
    while (q.lastProgress is None or q.lastProgress["batchId"] < 0) and time.time() < deadline:
        time.sleep(0.2)
    q.stop()
    q = start(spark, source, out, checkpoint, max_files_per_trigger=1)
    q.awaitTermination()
    assert q.exception() is None


@pytest.fixture(scope="module")
def landed(spark, scratch_dir):
    root = data_dir("sf0.01")
    base = os.path.join(scratch_dir, "landed")
    land(spark, f"{root}/plaza_pages.parquet", os.path.join(base, "pages"), "page_id")
    land(spark, f"{root}/listing_payloads.parquet", os.path.join(base, "payloads"), "payload_id")
    return root, base


def test_waiting_times_when_rows_land_in_any_order(spark, scratch_dir):
    """One file per batch, stopped and restarted; later files bring earlier listings and earlier pages."""
    root = data_dir("sf0.001")
    payloads, pages = f"{scratch_dir}/waiting-payloads", f"{scratch_dir}/waiting-pages"
    for name, out in (("listing_payloads", payloads), ("plaza_pages", pages)):
        os.makedirs(out)
        table = spark.read.parquet(f"{root}/{name}.parquet")
        lots = F.pmod(F.xxhash64(table.columns[0]), F.lit(4))  # files hold rows of all times
        for k in range(4):
            _write_one(table.where(lots == k).union(table.where(lots == 0).limit(3)), out, f"part-{k}", time.time() - 1000 + k)
    out, checkpoint = f"{scratch_dir}/waiting", f"{scratch_dir}/waiting-checkpoint"
    start = lambda s, source, o, c, **more: waiting.start_page_latency(s, payloads, pages, o, c, **more)
    run_interrupted(start, spark, None, out, checkpoint)

    listed = L.parse_listing(spark.read.parquet(f"{root}/listing_payloads.parquet")).where("reason is null").select("plaza_id", "fetched_at").collect()
    landed = P.parse_pages(spark.read.parquet(f"{root}/plaza_pages.parquet")).select("plaza_id", "fetched_at", "page_id", "status").collect()
    until, want = max(p.fetched_at for p in landed), set()
    for plaza in {r.plaza_id for r in listed}:
        first = min(r.fetched_at for r in listed if r.plaza_id == plaza)
        page = min(((p.fetched_at, p.page_id) for p in landed if p.plaza_id == plaza and p.status == "accepted" and p.fetched_at >= first), default=(None, None))
        hours = ((page[0] or max(until, first)) - first).total_seconds() / 3600
        want.add((plaza, first, page[1], page[0], round(hours, 6), hours > 4000))
    found = {(*r[:4], round(r.wait_hours, 6), r.overdue) for r in waiting.page_latency(spark, out, max_wait_hours=4000).collect()}
    assert found == want and len({w[-1] for w in want}) == 2
