"""Capital cost imputation for plazas whose stored cost is unknown.

Two steps, exact first:

1. A cost written with its unit (``159 Cr``) is a known cost in another form;
   it is read as the number (crore rupees).
2. The remaining unknown costs (``Not Available``, empty, ``NA``) are
   predicted by a regularised linear regression on log cost from the plaza's
   design capacity and traffic (log scale), normalised operation type and
   state, trained on the plazas whose cost is stated.

Training and prediction are Spark ML stages; the model is fitted with
distributed aggregation, so it scales with the number of plazas.
"""

from __future__ import annotations

from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.feature import OneHotEncoder, StringIndexer, VectorAssembler
from pyspark.ml.regression import LinearRegression
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from plazalytics.functions import text
from plazalytics.operators.merge import latest_attributes

PLAIN_NUMBER = r"^\s*([0-9]+(?:\.[0-9]+)?)\s*$"
WITH_UNIT = r"^\s*([0-9]+(?:\.[0-9]+)?)\s*(?i:cr)\.?\s*$"


def cost_rows(summary: DataFrame, attributes: DataFrame) -> DataFrame:
    """One row per plaza and listed state from each plaza's latest attributes, with features.

    Columns: plaza_id, plaza_name, state, normalized_type, design_capacity,
    traffic, capital_cost_raw, stated_cost (plain number), unit_cost (number
    written with ``Cr``) and the model features.
    """
    latest = latest_attributes(attributes)
    states = summary.select("plaza_id", "state").distinct()
    rows = latest.join(states, "plaza_id")
    capacity = text.lenient_int(F.col("design_capacity"))
    traffic = text.lenient_int(F.col("traffic"))
    raw = F.col("capital_cost")
    norm_type = text.normalize_type(text.strip_toll_marker(F.col("operation_type")))
    return rows.select(
        "plaza_id",
        "plaza_name",
        "state",
        norm_type.alias("normalized_type"),
        _category_key(F.col("state")).alias("state_key"),
        _category_key(norm_type).alias("type_key"),
        capacity.alias("design_capacity"),
        traffic.alias("traffic"),
        raw.alias("capital_cost_raw"),
        F.when(raw.rlike(PLAIN_NUMBER), F.regexp_extract(raw, PLAIN_NUMBER, 1).cast("double")).alias("stated_cost"),
        F.when(raw.rlike(WITH_UNIT), F.regexp_extract(raw, WITH_UNIT, 1).cast("double")).alias("unit_cost"),
        F.log1p(capacity.cast("double")).alias("log_capacity"),
        F.log1p(traffic.cast("double")).alias("log_traffic"),
    )


def _category_key(c):
    """Category value as a feature key: null and empty get their own non-empty keys."""
    return F.when(c.isNull(), "<null>").when(c == "", "<empty>").otherwise(c)


def cost_pipeline(reg_param: float = 0.05) -> Pipeline:
    """Feature and regression stages: one-hot type and state, log capacity and traffic."""
    index = StringIndexer(
        inputCols=["type_key", "state_key"], outputCols=["type_idx", "state_idx"], handleInvalid="keep"
    )
    onehot = OneHotEncoder(inputCols=["type_idx", "state_idx"], outputCols=["type_vec", "state_vec"], handleInvalid="keep")
    assemble = VectorAssembler(inputCols=["type_vec", "state_vec", "log_capacity", "log_traffic"], outputCol="features")
    regress = LinearRegression(labelCol="label", featuresCol="features", regParam=reg_param, elasticNetParam=0.0)
    return Pipeline(stages=[index, onehot, assemble, regress])


def training_rows(rows: DataFrame) -> DataFrame:
    """Plazas with a positive stated cost (either form), labelled with log cost."""
    known = F.coalesce("stated_cost", "unit_cost")
    return rows.where(known > 0).withColumn("label", F.log(known))


def fit_cost_model(rows: DataFrame, reg_param: float = 0.05) -> PipelineModel:
    return cost_pipeline(reg_param).fit(training_rows(rows))


def impute_capital_cost(summary: DataFrame, attributes: DataFrame) -> DataFrame:
    """Plazas whose stored cost is not a plain number, with an estimated cost and how it was found.

    ``method`` is ``stated_with_unit`` when the cell held a number with its
    unit and ``model`` when the cost was predicted.
    """
    rows = cost_rows(summary, attributes)
    model = fit_cost_model(rows)
    unknown = rows.where(F.col("stated_cost").isNull())
    predicted = model.transform(unknown)
    estimate = F.coalesce(F.col("unit_cost"), F.exp(F.col("prediction")))
    return predicted.select(
        "plaza_id",
        "plaza_name",
        "state",
        "normalized_type",
        "design_capacity",
        "traffic",
        "capital_cost_raw",
        estimate.alias("capital_cost_estimate"),
        F.when(F.col("unit_cost").isNotNull(), "stated_with_unit").otherwise("model").alias("method"),
    )
