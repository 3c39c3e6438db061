"""What differs between two states of the runner table."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from pacelab.course import RUNNER


def _contents(rows: DataFrame, name: str) -> DataFrame:
    """Per runner the distinct rows, as sorted digests; nulls count as equal."""
    digest = F.md5(F.to_json(F.struct(*[c for c in rows.columns if c not in RUNNER])))
    return rows.groupBy(*RUNNER).agg(F.sort_array(F.collect_set(digest)).alias(name))


def changed_editions(before: DataFrame, after: DataFrame) -> DataFrame:
    """Runners added, removed, changed and unchanged per edition, and whether it must be rebuilt."""
    both = _contents(before, "old").join(_contents(after, "new"), RUNNER, "full")
    counts = both.groupBy("race", "year").agg(
        F.count("old").alias("runners_before"),
        F.count("new").alias("runners_after"),
        F.count_if(F.col("old").isNull()).alias("added"),
        F.count_if(F.col("new").isNull()).alias("removed"),
        F.count_if(F.expr("old != new")).alias("changed"),
        F.count_if(F.expr("old = new")).alias("unchanged"),
    )
    return counts.withColumn("rebuild", F.expr("added + removed + changed > 0"))
