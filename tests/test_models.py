"""Held-out accuracy of the model jobs, and exact recovery of costs written with a unit."""

from __future__ import annotations

import datetime as dt

from pyspark.ml.evaluation import MulticlassClassificationEvaluator, RegressionEvaluator
from pyspark.sql import functions as F

from conftest import data_dir
from plazalytics.models import cost, types
from plazalytics.operators import pages as P
from plazalytics.sources.tables import read_table


def test_type_model_beats_majority_class(spark):
    root = data_dir("sf0.1")
    parsed = P.parse_distinct_pages(read_table(spark, root, "plaza_pages"))
    rows = types.labelled(types.page_features(parsed)).cache()
    train, test = rows.randomSplit([0.8, 0.2], seed=7)
    indexer, model = types.fit_type_model(train)
    scored = model.transform(indexer.transform(test))
    accuracy = MulticlassClassificationEvaluator(metricName="accuracy").evaluate(scored)
    majority = test.groupBy("normalized_type").count().agg(F.max("count")).first()[0] / test.count()
    assert accuracy > majority + 0.05, (accuracy, majority)


def test_hidden_types_are_predicted(spark):
    """Pages whose stated type is replaced by a number take the same way as pages that never had one."""
    pages = read_table(spark, data_dir("sf0.1"), "plaza_pages").dropDuplicates(["page_id"])
    known = types.labelled(types.page_features(P.parse_pages(pages))).where("page_id % 5 = 0")
    known = known.select("page_id", F.col("normalized_type").alias("stated")).cache()
    # Made-up titles for the test: the last words in parentheses become a number.
    untyped = F.regexp_replace("html", r"(?i)\((?:[^()<]|\([^()<]*\))*\)\s*</lable>", "(7)</lable>")
    hidden = pages.join(known, "page_id", "left").withColumn("html", F.when(F.col("stated").isNull(), F.col("html")).otherwise(untyped))
    parsed = P.parse_pages(hidden.select(pages.columns)).cache()
    found = types.predict_operation_types(parsed).join(known, "page_id").cache()
    assert found.count() > 0.95 * known.count()
    right = found.where("predicted_type = stated").count() / found.count()
    majority = found.groupBy("stated").count().agg(F.max("count")).first()[0] / found.count()
    assert right > majority + 0.05, (right, majority)
    fees = types.page_features(parsed).join(known, "page_id").where("log_fee > 0").count()
    assert fees > 0.8 * known.count()


def test_cost_model_no_worse_than_mean(spark):
    root = data_dir("sf0.1")
    rows = cost.cost_rows(read_table(spark, root, "toll_summary"), read_table(spark, root, "plaza_attributes"))
    labelled = cost.training_rows(rows).cache()
    train, test = labelled.randomSplit([0.8, 0.2], seed=11)
    model = cost.cost_pipeline().fit(train)
    rmse = RegressionEvaluator(metricName="rmse").evaluate(model.transform(test))
    mean = train.agg(F.avg("label")).first()[0]
    baseline = test.select(F.sqrt(F.avg((F.col("label") - F.lit(mean)) ** 2))).first()[0]
    assert rmse <= baseline * 1.02, (rmse, baseline)


def test_costs_with_unit_are_recovered_exactly(spark):
    # Made-up plazas for the test: one stated cost, one with a unit, one unknown, one empty-state row.
    t = dt.datetime(2024, 1, 1)
    cols = "plaza_id bigint, plaza_name string, operation_type string, fee_notification_date string, commercial_operation_date string, fee_rule string, capital_cost string, revenue string, concession_period string, design_capacity string, traffic string, target_traffic string, operator string, contact_phone string, contact_name string, loaded_at timestamp"
    attrs = spark.createDataFrame(
        [
            (1, "A", "BOT (Toll", None, None, None, "450.75", "10", None, "40000", "100", "200", "X", None, None, t),
            (2, "B", "OMT", None, None, None, "159 Cr", "10", None, "40000", "100", "200", "X", None, None, t),
            (3, "C", "OMT", None, None, None, "Not Available", "10", None, "60000", "100", "200", "X", None, None, t),
            (4, "D", "HAM", None, None, None, "120", "10", None, "20000", "100", "200", "X", None, None, t),
            (3, "C", "OMT", None, None, None, "999", "10", None, "60000", "100", "200", "X", None, None, t - dt.timedelta(days=1)),
        ],
        cols,
    )
    summary = spark.createDataFrame([(1, "N"), (2, "N"), (3, ""), (4, "S")], "plaza_id bigint, state string")
    out = {r["plaza_id"]: r for r in cost.impute_capital_cost(summary, attrs).collect()}
    assert set(out) == {2, 3}
    assert out[2]["method"] == "stated_with_unit" and out[2]["capital_cost_estimate"] == 159.0
    assert out[3]["method"] == "model" and out[3]["capital_cost_estimate"] > 0
