"""Single cleaning steps as jobs, each over the rows that reach that step.

Useful for inspecting what one rule or recode does across all editions; the
full cleaning job composes the same expressions in one projection chain.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from pacelab.course import MILE_RACES, RUNNER, split_cols, time_cols
from pacelab.functions import recode
from pacelab.functions.recode import in_list
from pacelab.functions.splits import last_split_label, state_from_last_split
from pacelab.operators import clean
from pacelab.plans.runners import cleaning_stage, raw_runners

SPLITS = split_cols()


def null_sentinels(spark: SparkSession, base: str) -> DataFrame:
    """Split cells holding a hyphen, apostrophe or space become null."""
    return clean.null_sentinels(raw_runners(spark, base).select(*RUNNER, *SPLITS))


def parse_durations(spark: SparkSession, base: str) -> DataFrame:
    """Split text to numbers, units unchanged."""
    return clean.parse_durations(null_sentinels(spark, base))


def imperial_to_metric(spark: SparkSession, base: str) -> DataFrame:
    """Houston and Boston paces and speeds in metric units."""
    return clean.imperial_to_metric(parse_durations(spark, base).filter(f"race IN {in_list(MILE_RACES)}"))


def derive_last_split(spark: SparkSession, base: str) -> DataFrame:
    """Last split label and state from the largest checkpoint time."""
    label = last_split_label(time_cols())
    return parse_durations(spark, base).selectExpr(
        *RUNNER, f"{label} AS last_split", f"{state_from_last_split(label)} AS race_state"
    )


def normalize_race_state(spark: SparkSession, base: str) -> DataFrame:
    return raw_runners(spark, base).filter("race IN ('Boston', 'Houston')").selectExpr(
        *RUNNER, f"{recode.normalize_state('race', 'race_state')} AS race_state"
    )


def snap_mile_splits(spark: SparkSession, base: str) -> DataFrame:
    return raw_runners(spark, base).filter("race = 'Boston'").selectExpr(
        *RUNNER, f"{recode.snap_mile_split('last_split')} AS last_split"
    )


def merge_age_bands(spark: SparkSession, base: str) -> DataFrame:
    return raw_runners(spark, base).filter("race IN ('London', 'Boston', 'Chicago', 'Houston')").selectExpr(
        *RUNNER, f"{recode.merge_age_band('race', 'age_cat')} AS age_cat"
    )


def decode_age_class(spark: SparkSession, base: str) -> DataFrame:
    return raw_runners(spark, base).filter("race = 'Hamburg'").selectExpr(
        *RUNNER, f"{recode.decode_age_class('age_cat')} AS age_cat"
    )


def age_from_birth_year(spark: SparkSession, base: str) -> DataFrame:
    age = recode.age_from_yob("yob", "year")
    return (
        raw_runners(spark, base)
        .filter("race = 'Stockholm' AND yob RLIKE '^[0-9]{1,2}\\\\z'")
        .selectExpr(*RUNNER, f"CAST({age} AS INT) AS age")
        .selectExpr(*RUNNER, "age", f"{recode.age_band('age')} AS age_cat")
    )


def _kept_after(spark: SparkSession, base: str, rule: str) -> DataFrame:
    """Rows that reach ``rule`` in their race's order and are not dropped by it."""
    whens = []
    for race, rules in clean.RULES.items():
        if rule in rules:
            later = rules[rules.index(rule) + 1:]
            whens.append(f"WHEN race = '{race}' THEN drop_reason IS NULL OR drop_reason IN {in_list(later) if later else '(NULL)'}")
    cond = f"CASE {' '.join(whens)} ELSE false END"
    return cleaning_stage(spark, base).filter(cond).select(*RUNNER)


def drop_non_starters(spark: SparkSession, base: str) -> DataFrame:
    """Runners kept by the non-starter rule (first rule, so all others pass)."""
    return _kept_after(spark, base, "drop_non_starters")


def drop_incomplete_finishers(spark: SparkSession, base: str) -> DataFrame:
    return _kept_after(spark, base, "drop_incomplete_finishers")


def drop_time_only_splits(spark: SparkSession, base: str) -> DataFrame:
    return _kept_after(spark, base, "drop_time_only_splits")


def drop_implausible_speed(spark: SparkSession, base: str) -> DataFrame:
    return _kept_after(spark, base, "drop_implausible_speed")


def time_only_dnf_drops(spark: SparkSession, base: str) -> DataFrame:
    """Side count of the time-only rule: dropped rows that are not Finished, per edition."""
    return (
        cleaning_stage(spark, base)
        .filter("drop_reason = 'drop_time_only_splits' AND NOT (race_state <=> 'Finished')")
        .groupBy("race", "year")
        .count()
    )
