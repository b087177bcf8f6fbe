"""Report jobs over merged rows (stored tables under ``root``)."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from plazalytics.operators import history, report as R
from plazalytics.plans.stored import current_plazas, merged_rows
from plazalytics.sources.tables import read_table, run_dir, write_and_read, write_table


def publish_state_report(report: DataFrame, out: str) -> DataFrame:
    """Replace the report table at ``out`` and return it in report order.

    A failed write raises; the stored copy is read back so the caller sees
    exactly what was published.
    """
    write_table(report, out, "overwrite")
    return report.sparkSession.read.parquet(out).orderBy("plaza_count", "state")


def state_insights(spark: SparkSession, root: str, out: str | None = None) -> DataFrame:
    """Per-state plaza count, five measure totals and per-type counts; writes the report."""
    out = out or run_dir(spark, "state_insights")
    return publish_state_report(R.state_insights(merged_rows(spark, root)), f"{out}/report")


def distinct_operation_types(spark: SparkSession, root: str) -> DataFrame:
    """Normalised operation types of the merged rows with their row counts."""
    return R.distinct_operation_types(merged_rows(spark, root))


def plazas_of_type_by_state(spark: SparkSession, root: str, normalized_type: str = "BOT") -> DataFrame:
    """Merged rows per state of one normalised operation type (default ``BOT``)."""
    return R.plazas_of_type_by_state(merged_rows(spark, root), normalized_type)


def state_type_matrix(spark: SparkSession, root: str) -> DataFrame:
    """State by type count matrix in long form, zero-filled."""
    return R.state_type_matrix(merged_rows(spark, root))


def state_insights_rollup(spark: SparkSession, root: str) -> DataFrame:
    """Counts and totals at state-and-type, state and overall level."""
    return R.state_insights_rollup(merged_rows(spark, root))


def top_revenue_plazas_by_state(spark: SparkSession, root: str) -> DataFrame:
    """The five highest-revenue current plazas of each state, ties kept."""
    return R.top_revenue_plazas_by_state(current_plazas(spark, root))


def cost_recovery_by_plaza(spark: SparkSession, root: str) -> DataFrame:
    """Revenue over capital cost for each current plaza."""
    return R.cost_recovery_by_plaza(current_plazas(spark, root))


def capacity_utilization(spark: SparkSession, root: str) -> DataFrame:
    """Traffic over design capacity for each current plaza."""
    return R.capacity_utilization(current_plazas(spark, root))


def traffic_target_gap_by_state(spark: SparkSession, root: str) -> DataFrame:
    """Actual against target traffic per state."""
    return R.traffic_target_gap_by_state(current_plazas(spark, root))


def operator_portfolio(spark: SparkSession, root: str) -> DataFrame:
    """Plazas, states, revenue and capital cost per operator."""
    return R.operator_portfolio(current_plazas(spark, root))


def highway_summary(spark: SparkSession, root: str) -> DataFrame:
    """Plazas, states and total traffic per highway."""
    return R.highway_summary(current_plazas(spark, root))


def commissioning_year_by_state(spark: SparkSession, root: str) -> DataFrame:
    """Plazas per state and year of commercial operation."""
    return R.commissioning_year_by_state(current_plazas(spark, root))


def revenue_share_within_state(spark: SparkSession, root: str) -> DataFrame:
    """Each current plaza's share of its state's revenue and its rank."""
    # Stored once: totals, ranks and the rows themselves all start from it.
    current = current_plazas(spark, root).select("state", "plaza_id", "plaza_name", "revenue")
    return R.revenue_share_within_state(write_and_read(current, run_dir(spark, "current_revenue")))


def traffic_quantiles_by_state(spark: SparkSession, root: str) -> DataFrame:
    """Approximate median and 90th percentile of traffic per state."""
    return R.traffic_quantiles_by_state(current_plazas(spark, root))


def fee_levels_by_state_and_class(spark: SparkSession, root: str) -> DataFrame:
    """Current single-journey fee levels per state and vehicle class."""
    fees = read_table(spark, root, "plaza_fees")
    return R.fee_levels_by_state_and_class(history.latest_fee_schedule(fees), read_table(spark, root, "toll_summary"))


def state_report_by_month(spark: SparkSession, root: str) -> DataFrame:
    """How the state totals developed, month by month."""
    return R.state_report_by_month(read_table(spark, root, "toll_summary"), read_table(spark, root, "plaza_attributes"))


def category_pivot(spark: SparkSession, root: str) -> DataFrame:
    """The per-state report in wide form: one ``n_<type>`` count column per operation type, zero-filled."""
    # Stored once: the columns are named after the types in it.
    return R.wide_state_report(write_and_read(R.state_insights(merged_rows(spark, root)), run_dir(spark, "state_report")))
