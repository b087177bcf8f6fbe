"""Model jobs over the tables under ``root``."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from plazalytics.models.cost import impute_capital_cost
from plazalytics.models.types import predict_operation_types
from plazalytics.plans.pages import parsed_pages
from plazalytics.sources.tables import read_table


def capital_cost_imputation(spark: SparkSession, root: str) -> DataFrame:
    """Estimated capital cost of every plaza whose stored cost is not a plain number."""
    return impute_capital_cost(read_table(spark, root, "toll_summary"), read_table(spark, root, "plaza_attributes"))


def operation_type_prediction(spark: SparkSession, root: str) -> DataFrame:
    """Predicted operation type of readable pages whose title does not state one."""
    return predict_operation_types(parsed_pages(spark, root))
