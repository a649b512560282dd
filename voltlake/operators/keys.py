"""Consecutive surrogate keys and ordered look-backs that stay distributed."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from voltlake.session import checkpoint_root


def _cols(cols) -> list[Column]:
    return [F.col(c) if isinstance(c, str) else c for c in cols]


def assign_surrogate_keys(
    df: DataFrame,
    order_by: list,
    start_after: Column | int = 0,
    id_col: str = "new_id",
) -> DataFrame:
    """Give rows the ids ``start_after + 1, start_after + 2, ...`` in ``order_by`` order.

    The rows are range-partitioned on the sort key (Spark samples balanced
    bounds), sorted within each range and numbered there; each range then
    adds the row count of the ranges before it. Only one row per range goes
    to the offset step, so no partition ever holds more than its range. The
    numbered rows are checkpointed so the two passes over them see the same
    partitioning even after a lost executor. ``order_by`` must be unique per
    row for a repeatable numbering; ids are consecutive in any case.
    """
    order = _cols(order_by)
    checkpoint_root(df.sparkSession)
    ranked = (
        df.repartitionByRange(*order)
        .sortWithinPartitions(*order)
        .withColumn("_range", F.spark_partition_id())
        .withColumn(
            "_pos",
            F.monotonically_increasing_id() - F.shiftleft(F.col("_range").cast("long"), 33),
        )
        .checkpoint()
    )
    offsets = (
        ranked.groupBy("_range").agg(F.count(F.lit(1)).alias("_n"))
        .withColumn(
            "_offset",
            F.coalesce(
                F.sum("_n").over(
                    Window.orderBy("_range").rowsBetween(Window.unboundedPreceding, -1)
                ),
                F.lit(0),
            ),
        )
        .select("_range", "_offset")
    )
    base = start_after if isinstance(start_after, Column) else F.lit(start_after)
    # One row per range: bounded by the partition count, so it is broadcast.
    return (
        ranked.join(F.broadcast(offsets), "_range")
        .withColumn(id_col, (base.cast("long") + F.col("_offset") + F.col("_pos") + 1).cast("long"))
        .drop("_range", "_pos", "_offset")
    )


def highest_id(df: DataFrame, col: str) -> Column:
    """The highest value of ``col`` as a one-row scalar subquery, 0 when empty."""
    return F.coalesce(df.select(F.max(col)).scalar(), F.lit(0)).cast("long")


def previous_value(
    df: DataFrame,
    keys: list[str],
    order_col: str,
    value_col: str,
    out_col: str = "previous",
    bucket_width: int = 1 << 20,
) -> DataFrame:
    """``lag(value_col)`` per ``keys`` in ``order_col`` order, robust to hot keys.

    A plain window sends every row of a key to one task. Here the order axis
    is cut into fixed-width buckets: the look-back runs per (key, bucket), and
    a bucket's first row takes the last value of the key's previous bucket
    from a per-bucket summary, which has at most one row per bucket.
    """
    base = df.withColumn("_bucket", F.expr(f"CAST({order_col} AS BIGINT) div {int(bucket_width)}"))
    in_bucket = Window.partitionBy(*keys, "_bucket").orderBy(order_col)
    rows = base.withColumn("_lag_in_bucket", F.lag(value_col).over(in_bucket)).withColumn(
        "_first", F.row_number().over(in_bucket) == 1
    )
    summary = base.groupBy(*keys, "_bucket").agg(
        F.max_by(value_col, order_col).alias("_last")
    )
    summary = summary.withColumn(
        "_carry", F.lag("_last").over(Window.partitionBy(*keys).orderBy("_bucket"))
    ).select(*keys, "_bucket", "_carry")
    out = rows.join(summary, [*keys, "_bucket"], "left")
    return out.withColumn(
        out_col, F.when(F.col("_first"), F.col("_carry")).otherwise(F.col("_lag_in_bucket"))
    ).drop("_bucket", "_lag_in_bucket", "_first", "_carry")
