"""Global running totals and row numbers, without sorting the data in a single partition."""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from mailsift.session import materialize


def running_totals(
    df: DataFrame,
    order_by: Column | str,
    sum_exprs: Mapping[str, str],
    group_cols: Sequence[str] = (),
) -> DataFrame:
    """Add running sums ordered by ``order_by``, which must be unique within each group.

    ``sum_exprs`` maps each output column name to the SQL expression to sum. That column sums up to and including the
    current row, and ``<name>_overall`` holds the group total. ``group_cols`` should have low cardinality.

    The rows are range-partitioned and summed in parallel; each partition is then offset by the preceding ones' totals.
    """
    partitioned = materialize(
        df.repartitionByRange(*group_cols, order_by).withColumn(
            "_range", F.spark_partition_id()
        )
    )
    subtotals = partitioned.groupBy(*group_cols, "_range").agg(
        *(F.expr(f"sum({sql}) AS {name}") for name, sql in sum_exprs.items())
    )

    group_window = Window.partitionBy(*group_cols).orderBy("_range")
    preceding_window = group_window.rowsBetween(Window.unboundedPreceding, -1)
    full_window = group_window.rowsBetween(
        Window.unboundedPreceding, Window.unboundedFollowing
    )
    offsets = subtotals.select(
        *group_cols,
        "_range",
        *(
            F.zeroifnull(F.sum(name).over(preceding_window)).alias(name)
            for name in sum_exprs
        ),
        *(F.sum(name).over(full_window).alias(f"{name}_overall") for name in sum_exprs),
    )

    running_window = (
        Window.partitionBy(*group_cols, "_range")
        .orderBy(order_by)
        .rowsBetween(Window.unboundedPreceding, 0)
    )
    # Safe to broadcast: there is one offset per shuffle partition and group, regardless of row count.
    return (
        partitioned.join(F.broadcast(offsets), [*group_cols, "_range"])
        .withColumns(
            {
                name: F.col(name) + F.sum(F.expr(sql)).over(running_window)
                for name, sql in sum_exprs.items()
            }
        )
        .drop("_range")
    )


def with_position(df: DataFrame, order_by: Column | str, output_col: str) -> DataFrame:
    """Add a zero-based row number ordered by ``order_by``, which must be unique.

    Spark assigns consecutive IDs within each sorted partition, so unlike a running sum this needs only one shuffle.
    """
    sorted_df = df.repartitionByRange(order_by).sortWithinPartitions(order_by)
    with_ids = materialize(
        sorted_df.selectExpr(
            "*", "spark_partition_id() _range", "monotonically_increasing_id() _id"
        )
    )
    partition_stats = with_ids.groupBy("_range").agg(
        F.count("*").alias("_size"), F.max("_id").alias("_last")
    )
    offsets = partition_stats.selectExpr(
        "_range", "sum(_size) OVER (ORDER BY _range) - 1 - _last AS _shift"
    )
    # Safe to broadcast: there is one offset per shuffle partition, regardless of row count.
    with_offsets = with_ids.join(F.broadcast(offsets), "_range")
    return with_offsets.selectExpr(
        *(f"`{column}`" for column in df.columns), f"_id + _shift AS `{output_col}`"
    )
