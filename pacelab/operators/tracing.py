"""Where runners are lost between the raw records and the published table."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from pacelab.course import EDITION, RUNNER
from pacelab.functions.splits import lit
from pacelab.operators.clean import CLEAN_COLUMNS, RULES
from pacelab.operators.reports import split_violations
from pacelab.session import materialize


def imputation_audit(rounded: DataFrame) -> DataFrame:
    """What imputation did to the runners of each edition and race state, from its rows before any is dropped.

    ``rounded`` has ``missing_paces``, the number of paces that were null before
    filling. ``strict_ok`` tells whether ``require_complete`` would accept the edition.
    """
    broken = " OR ".join(p for _, _, p in split_violations(rounded))
    nulls = " OR ".join(f"{c} IS NULL" for c in CLEAN_COLUMNS)
    still = " + ".join(f"int({c} IS NULL)" for c in CLEAN_COLUMNS if c.endswith("_pace"))
    counts = rounded.selectExpr(
        *EDITION, "race_state", "missing_paces", f"{still} AS unfilled", f"({broken}) AS invalid", f"({nulls}) AS gap"
    ).groupBy(*EDITION, "race_state").agg(
        F.count("*").alias("entered"),
        F.count_if(F.col("missing_paces") > 0).alias("incomplete"),
        F.sum(F.col("missing_paces") - F.col("unfilled")).alias("filled"),
        F.sum("unfilled").alias("unfilled"),
        F.count_if("invalid").alias("invalid"),
        F.count_if("gap").alias("with_nulls"),
    )
    edition = Window.partitionBy(*EDITION)
    return counts.withColumn("kept", F.col("entered") - F.col("invalid")).withColumn(
        "strict_ok", F.sum(F.col("invalid") + F.col("with_nulls")).over(edition) == 0
    )


def require_complete(audit: DataFrame) -> None:
    """The strict final check: stop if any runner's splits contradict each other or hold a null."""
    bad = audit.where("NOT strict_ok").groupBy(*EDITION).agg(F.sum("invalid").alias("invalid"), F.sum("with_nulls").alias("gaps"))
    found = [f"{r.race} {r.year}: {r.invalid} invalid, {r.gaps} with nulls" for r in bad.orderBy(*EDITION).limit(10).collect()]
    if found:
        raise ValueError("imputed runners are not complete: " + "; ".join(found))


def first_violation(rounded: DataFrame) -> DataFrame:
    """The later checkpoint and the rule of the first pair of splits that contradict each other, per runner.

    Every runner's finding is written to the work folder first: a filter on it would
    otherwise repeat all rules in each condition, and planning it could take all memory.
    """
    rules: dict[str, dict[str, str]] = {}
    for checkpoint, rule, predicate in split_violations(rounded):
        rules.setdefault(checkpoint, {})[rule] = predicate
    found = [
        f"WHEN {p['order']} THEN struct('{k}' AS checkpoint, 'order' AS rule) WHEN {p['pace']} THEN struct('{k}' AS checkpoint, 'pace' AS rule)"
        for k, p in rules.items()
    ]
    judged = materialize(rounded.selectExpr(*RUNNER, f"CASE {' '.join(found)} END AS broken"), "violations")
    return judged.where("broken IS NOT NULL").select(*RUNNER, "broken.*")


def trace_runners(entries: DataFrame, records: DataFrame, judged: DataFrame, violations: DataFrame, published: DataFrame) -> DataFrame:
    """The fate of every runner ever listed or fetched.

    ``judged`` has the cleaning rule that drops each assembled row, ``violations``
    the runners whose imputed splits contradict each other, and ``published`` the
    editions that are published. Of several rows of a runner, the one that gets
    furthest decides.
    """
    steps = {race: {rule: i for i, rule in enumerate(rules)} for race, rules in RULES.items()}
    step = " ".join(f"WHEN race = {lit(race)} AND drop_reason = '{rule}' THEN {i}" for race, own in steps.items() for rule, i in own.items())
    furthest = judged.selectExpr(*RUNNER, "drop_reason", f"CASE WHEN drop_reason IS NULL THEN 99 {step} END AS step")
    furthest = furthest.groupBy(*RUNNER).agg(F.max_by(F.struct("drop_reason"), "step").alias("last"))
    listed = entries.where("idp IS NOT NULL").select(*RUNNER, F.lit(1).alias("listed"), F.lit(0).alias("fetched"))
    known = listed.unionByName(records.select(*RUNNER, F.lit(0).alias("listed"), F.lit(1).alias("fetched")))
    known = known.groupBy(*RUNNER).agg(F.max("listed").alias("listed"), F.max("fetched").alias("fetched"))
    fate = """CASE WHEN fetched = 0 THEN 'no_details' WHEN listed = 0 THEN 'no_listing' WHEN last.drop_reason IS NOT NULL THEN last.drop_reason
        WHEN checkpoint IS NOT NULL THEN 'validate_splits' WHEN written THEN 'published' ELSE 'not_published' END AS fate"""
    traced = known.join(furthest, RUNNER, "left").join(violations, RUNNER, "left")
    return traced.join(F.broadcast(published), EDITION, "left").selectExpr(*RUNNER, fate, "checkpoint", "rule")
