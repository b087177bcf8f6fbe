"""Wide report columns and JDBC range predicates."""

from __future__ import annotations

from plazalytics.operators.report import wide_state_report
from plazalytics.sources.jdbc import jdbc_partition_predicates


def test_wide_columns_slug_and_disambiguate(spark):
    report = spark.createDataFrame(
        [("N", 1, 2, 3, 4, 5, 3, {"BOT": 2, "BOT(Annuity": 1, "bot annuity": 0}), ("S", 0, 0, 0, 0, 0, 1, {"BOT": 1, "BOT(Annuity": 0, "bot annuity": 0})],
        "state string, total_capital_cost bigint, total_revenue bigint, total_design_capacity bigint, total_traffic bigint, "
        "total_target_traffic bigint, plaza_count bigint, type_counts map<string,bigint>",
    )
    wide = wide_state_report(report)
    assert wide.columns[-3:] == ["n_bot", "n_bot_annuity", "n_bot_annuity_2"]
    rows = {r.state: (r.n_bot, r.n_bot_annuity, r.n_bot_annuity_2) for r in wide.collect()}
    assert rows == {"N": (2, 1, 0), "S": (1, 0, 0)}


def test_jdbc_predicates_cover_every_row():
    preds = jdbc_partition_predicates("plaza_id", [100, 200, 300])
    assert preds[0] == "plaza_id < 100 OR plaza_id IS NULL"
    assert preds[-1] == "plaza_id >= 300"
    assert len(preds) == 4
    for value in (-5, 99, 100, 150, 299, 300, 10**12):
        hits = [p for p in preds if _holds(p, value)]
        assert len(hits) == 1, (value, hits)


def _holds(pred: str, value: int) -> bool:
    """Evaluate the three predicate shapes the function emits, for a non-null value."""
    if pred.endswith(" OR plaza_id IS NULL"):
        return value < int(pred.split("<")[1].split()[0])
    if " AND " in pred:
        lo, hi = pred.split(" AND ")
        return int(lo.split(">=")[1]) <= value < int(hi.split("<")[1])
    return value >= int(pred.split(">=")[1])
