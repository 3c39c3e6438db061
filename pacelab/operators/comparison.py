"""How well imputers recover paces that are known but hidden from them."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from pacelab.course import CHECKPOINTS, RUNNER, pace_cols
from pacelab.operators.impute import filled_paces
from pacelab.operators.ranking import dense_position
from pacelab.session import materialize

PACES = pace_cols()
EVERY = 10


def hide_paces(rows: DataFrame) -> DataFrame:
    """Null one pace of every tenth complete runner, each time at the next checkpoint.

    Adds ``hidden_at`` (position of the checkpoint, null for untouched runners)
    and ``hidden_pace``.
    """
    complete = rows.select(*RUNNER).where(" AND ".join(f"{c} IS NOT NULL" for c in PACES))
    chosen = dense_position(complete, ["race", "year"], ["idp"]).where(f"position % {EVERY} = 0")
    chosen = chosen.selectExpr(*RUNNER, f"int((position / {EVERY} - 1) % {len(PACES)}) AS hidden_at")
    marked = rows.join(chosen, RUNNER, "left").withColumn("hidden_pace", F.expr(f"array({', '.join(PACES)})[hidden_at]"))
    return marked.withColumns({c: F.expr(f"if(hidden_at <=> {i}, NULL, {c})") for i, c in enumerate(PACES)})


def imputer_errors(rows: DataFrame, fills: dict[str, Callable[[DataFrame], DataFrame]]) -> DataFrame:
    """Mean absolute and root mean squared error per race, checkpoint and imputer, in seconds per km."""
    hidden = materialize(hide_paces(rows).select(*RUNNER, "gender", "age_cat", "hidden_at", "hidden_pace", *PACES), "hidden-paces")
    labels = ", ".join(f"'{k}'" for k in CHECKPOINTS)
    errors = None
    for method, fill in fills.items():
        filled = filled_paces(hidden, fill).where("hidden_at IS NOT NULL").selectExpr(
            "race",
            f"array({labels})[hidden_at] AS checkpoint",
            f"'{method}' AS method",
            f"array({', '.join(PACES)})[hidden_at] - hidden_pace AS error",
        )
        errors = filled if errors is None else errors.unionByName(filled)
    return errors.groupBy("race", "checkpoint", "method").agg(
        F.count("*").alias("hidden"),
        F.count_if(F.col("error").isNull()).alias("unfilled"),
        F.avg(F.abs("error")).alias("mae"),
        F.sqrt(F.avg(F.col("error") * F.col("error"))).alias("rmse"),
    )
