"""Positions in a total order within groups, without one task per group.

``Window.partitionBy(group).orderBy(...)`` puts a whole group in one task; an
edition can hold a large share of all rows, and a two-valued label splits the
table in two. Here the rows are range-partitioned on (group, order) so any
group spreads over many tasks, each task numbers its rows locally, and a small
table of per-partition counts supplies the offsets.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from pacelab.session import stage


def dense_position(df: DataFrame, group_cols: list[str], order_cols: list, name: str = "position") -> DataFrame:
    """Add a 1-based row position within each group in the given order.

    ``order_cols`` should make the order total (end with a unique key); rows
    that tie completely are interchangeable.
    """
    keys = [*group_cols, *order_cols]
    sorted_df = (
        df.repartitionByRange(*keys)
        .sortWithinPartitions(*keys)
        .withColumn("_pid", F.spark_partition_id())
        .withColumn("_mono", F.monotonically_increasing_id())
    )
    sorted_df = stage(sorted_df, "ordered")
    counts = sorted_df.groupBy("_pid", *group_cols).agg(
        F.count(F.lit(1)).alias("_n"), F.min("_mono").alias("_first")
    )
    w = Window.partitionBy(*group_cols).orderBy("_pid").rowsBetween(Window.unboundedPreceding, -1)
    offsets = counts.withColumn("_before", F.coalesce(F.sum("_n").over(w), F.lit(0)))
    # At most one row per partition and group boundary.
    joined = sorted_df.join(F.broadcast(offsets.drop("_n")), ["_pid", *group_cols], "inner")
    pos = (F.col("_before") + F.col("_mono") - F.col("_first") + 1).cast("long")
    return joined.withColumn(name, pos).drop("_pid", "_mono", "_first", "_before")
