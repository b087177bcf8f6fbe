"""Reading stored tables from, and publishing reports to, a relational database over JDBC."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from plazalytics.operators.report import wide_state_report


def read_table_jdbc(
    spark: SparkSession,
    url: str,
    table: str,
    partition_column: str = "plaza_id",
    num_partitions: int = 8,
    lower_bound: int | None = None,
    upper_bound: int | None = None,
    properties: dict[str, str] | None = None,
) -> DataFrame:
    """Read a whole table in ``num_partitions`` parallel ranges of ``partition_column``.

    The bounds only decide the range boundaries: Spark's first range also takes
    values below the lower bound and nulls, and its last range values above the
    upper bound, so every row is read exactly once. Without bounds they are
    taken from the table's min and max, read with one pushed-down aggregate.
    """
    props = dict(properties or {})
    if lower_bound is None or upper_bound is None:
        bounds_query = f"(SELECT MIN({partition_column}) AS lo, MAX({partition_column}) AS hi FROM {table}) bounds"
        row = spark.read.jdbc(url, bounds_query, properties=props).first()
        if row is None or row["lo"] is None:
            return spark.read.jdbc(url, table, properties=props)
        lower_bound = int(row["lo"]) if lower_bound is None else lower_bound
        upper_bound = int(row["hi"]) + 1 if upper_bound is None else upper_bound
    return spark.read.jdbc(
        url,
        table,
        column=partition_column,
        lowerBound=lower_bound,
        upperBound=max(upper_bound, lower_bound + 1),
        numPartitions=num_partitions,
        properties=props,
    )


def publish_report_jdbc(
    report: DataFrame, url: str, table: str, properties: dict[str, str] | None = None, batch_size: int = 1000, text_type: str | None = None
) -> None:
    """Replace ``table`` with the per-state report, one ``n_<type>`` column per operation type.

    ``text_type`` is the database's type for string columns, for databases that
    cannot compare the default one; it must hold the longest name. Write failures raise.
    """
    wide = wide_state_report(report)
    strings = [f.name for f in wide.schema.fields if f.dataType.simpleString() == "string"]
    writer = wide.write.mode("overwrite").option("batchsize", batch_size)
    if strings and text_type:
        writer = writer.option("createTableColumnTypes", ", ".join(f"{c} {text_type}" for c in strings))
    writer.jdbc(url, table, properties=dict(properties or {}))


def jdbc_partition_predicates(column: str, bounds: list[int]) -> list[str]:
    """Range predicates covering every row, nulls and out-of-range values included.

    An alternative to the numeric ``column``/bounds form when ranges should be
    uneven (for instance from known quantiles of a skewed id).
    """
    if not bounds:
        return ["1 = 1"]
    preds = [f"{column} < {bounds[0]} OR {column} IS NULL"]
    for lo, hi in zip(bounds, bounds[1:]):
        preds.append(f"{column} >= {lo} AND {column} < {hi}")
    preds.append(f"{column} >= {bounds[-1]}")
    return preds
