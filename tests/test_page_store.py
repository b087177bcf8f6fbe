"""The stored page parse and the wait for first pages, against plain-Python results."""

from __future__ import annotations

import datetime as dt
import math
import os

from comparing import spark_rows
from conftest import data_dir
from plazalytics.operators.fetches import page_fetch_latency
from plazalytics.plans import pages as jobs
from plazalytics.sources.tables import complete_versions, read_table


def test_store_filled_in_parts_equals_one_run(spark, scratch_dir):
    landed = read_table(spark, data_dir("odd"), "plaza_pages")
    root, store = os.path.join(scratch_dir, "landing"), os.path.join(scratch_dir, "page-store")
    table = f"{root}/plaza_pages.parquet"
    # The later pages land first, so that the second run brings late ones and copies.
    landed.where("page_id % 3 <> 0").write.parquet(table)
    jobs.parsed_page_store(spark, root, store)
    landed.write.mode("append").parquet(table)
    second = jobs.parsed_page_store(spark, root, store)
    whole = jobs.parsed_page_store(spark, root)
    assert spark_rows(second) == spark_rows(whole)
    assert second.count() == landed.select("page_id").distinct().count()
    parts = complete_versions(spark, store)
    jobs.parsed_page_store(spark, root, store)
    assert complete_versions(spark, store) == parts and len(parts) == 2


def test_page_fetch_latency(spark):
    # Made-up listing rows and fetches for the test; hours after a fixed start.
    at = lambda h: dt.datetime(2024, 1, 1) + dt.timedelta(hours=h)
    waits = {1: 3.5, 2: 10, 3: 1, 4: None, 5: 7}
    listed = [(p, at(p), p, 0, "S") for p in waits] + [(1, at(50), 9, 0, "T"), (6, at(0), 1, 1, ""), (1, at(1), 5, 0, "T")]
    fetched = [(p, at(p + w), "accepted") for p, w in waits.items() if w is not None]
    fetched += [(1, at(0), "accepted"), (2, at(3), "rejected"), (3, at(90), "accepted"), (5, at(12), "accepted"), (99, at(5), "accepted")]
    rows = page_fetch_latency(
        spark.createDataFrame(listed, "plaza_id bigint, fetched_at timestamp, payload_id bigint, row_pos int, state string"),
        spark.createDataFrame(fetched, "plaza_id bigint, fetched_at timestamp, status string"),
    )
    known = sorted(w for w in waits.values() if w is not None)
    middle, high = known[math.ceil(len(known) / 2) - 1], known[math.ceil(0.9 * len(known)) - 1]
    assert {tuple(r) for r in rows.collect()} == {("S", 5, 4, middle, high, max(known)), ("", 1, 0, None, None, None)}
