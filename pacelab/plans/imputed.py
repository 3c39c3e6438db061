"""Repair, imputation and enrichment jobs, and the reports over imputed runners."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from pacelab.course import EDITION, RUNNER, split_cols
from pacelab.operators import comparison, enrich, factors, impute, reports, tracing
from pacelab.operators.clean import CLEAN_COLUMNS
from pacelab.operators.regression_fill import regression_fill
from pacelab.plans.runners import RECORDS, clean_table, cleaning_stage
from pacelab.plans.stored import VARIANT, origin, runner_store, stored_table
from pacelab.session import stage, work_tables
from pacelab.sources.tables import read_table


IMPUTERS = {"knn": impute.knn_fill, "iter": regression_fill}


def repaired_table(spark: SparkSession, base: str) -> DataFrame:
    return impute.repair(clean_table(spark, base))


def backfill_20k(spark: SparkSession, base: str) -> DataFrame:
    """Houston's 20 km split rebuilt from the 15 km and half splits."""
    houston = clean_table(spark, base).filter("race = 'Houston'")
    return impute.backfill_20k(houston).select(*RUNNER, "k_20_time", "k_20_pace", "k_20_speed")


def recompute_pace(spark: SparkSession, base: str) -> DataFrame:
    """Boston's 35 km and finish paces and speeds from cumulative times."""
    boston = clean_table(spark, base).filter("race = 'Boston'")
    return impute.recompute_pace(boston).select(
        *RUNNER, "k_35_pace", "k_35_speed", "k_40_pace", "k_40_speed", "k_finish_pace", "k_finish_speed"
    )


def missing_splits(spark: SparkSession, base: str) -> DataFrame:
    return reports.missing_splits(repaired_table(spark, base))


def robust_scale_paces(spark: SparkSession, base: str) -> DataFrame:
    return impute.robust_scale_paces(repaired_table(spark, base))


def rebuilt_runners(spark: SparkSession, base: str, variant: str = "knn") -> DataFrame:
    """All runners after filling and rebuilding, before rounding and validation."""
    build = lambda: stage(impute.impute(clean_table(spark, base), IMPUTERS[variant]), "rebuilt")
    return stored_table(spark, base, f"rebuilt_{variant}", RECORDS, build)


def rebuild_from_pace(spark: SparkSession, base: str) -> DataFrame:
    return rebuilt_runners(spark, base).select(*RUNNER, *split_cols())


def _imputed(spark: SparkSession, base: str, variant: str) -> DataFrame:
    """Rounded and validated runners, stored by edition and variant."""

    def build() -> DataFrame:
        rounded = impute.round_splits(rebuilt_runners(spark, base, variant))
        return stage(impute.valid_rows(rounded).selectExpr(*CLEAN_COLUMNS, f"'{variant}' AS variant"), "valid")

    return stored_table(spark, base, f"imputed_{variant}", RECORDS, build, VARIANT)


def imputed_runners(spark: SparkSession, base: str) -> DataFrame:
    """Runners imputed by nearest neighbours."""
    return _imputed(spark, base, "knn")


def impute_knn_runners(spark: SparkSession, base: str) -> DataFrame:
    return imputed_runners(spark, base)


def impute_iterative_runners(spark: SparkSession, base: str) -> DataFrame:
    """Runners imputed by regression of each pace on the others."""
    return _imputed(spark, base, "iter")


def compare_imputers(spark: SparkSession, base: str) -> DataFrame:
    """How far each imputer is off on known paces that were hidden from it."""
    rows = stage(impute.imputation_input(clean_table(spark, base)), "imputation-input")
    return comparison.imputer_errors(rows, IMPUTERS)


def imputation_audit(spark: SparkSession, base: str) -> DataFrame:
    """Every runner's way through imputation, per edition and race state."""
    return tracing.imputation_audit(impute.round_splits(rebuilt_runners(spark, base)))


def trace_runners(spark: SparkSession, base: str) -> DataFrame:
    """Which step lost each runner, or that the runner is published."""
    return tracing.trace_runners(
        read_table(spark, base, "result_rows"),
        read_table(spark, base, "split_records"),
        cleaning_stage(spark, base),
        tracing.first_violation(impute.round_splits(rebuilt_runners(spark, base))),
        publish_extended_editions(spark, base).select(*EDITION, "written"),
    )


def dropout_factors(spark: SparkSession, base: str) -> DataFrame:
    """The effect of race, gender, age band and temperature on the odds of dropping out."""
    weather = enrich.edition_weather(read_table(spark, base, "race_weather"))
    return factors.dropout_factors(clean_table(spark, base), weather.select(*EDITION, "medium_temp"))


def runner_type(spark: SparkSession, base: str) -> DataFrame:
    return enrich.with_runner_type(imputed_runners(spark, base)).select(*RUNNER, "k_finish_time", "runner_type")


def join_weather(spark: SparkSession, base: str) -> DataFrame:
    joined = enrich.join_weather(imputed_runners(spark, base), read_table(spark, base, "race_weather"))
    return joined.select(*RUNNER, *enrich.WEATHER_COLUMNS)


def dnf_share(spark: SparkSession, base: str) -> DataFrame:
    return enrich.dnf_share(imputed_runners(spark, base))


def runner_counts(spark: SparkSession, base: str) -> DataFrame:
    return reports.runner_counts(enrich.with_runner_type(imputed_runners(spark, base)))


def dnf_counts(spark: SparkSession, base: str) -> DataFrame:
    return reports.runner_counts(enrich.with_runner_type(imputed_runners(spark, base)), only_dnf=True)


def split_trend_by_category(spark: SparkSession, base: str) -> DataFrame:
    return reports.split_trend_by_category(enrich.with_runner_type(imputed_runners(spark, base)))


def split_density_by_category(spark: SparkSession, base: str) -> DataFrame:
    """Density curves of every split per gender, age band and runner tier."""
    return reports.split_density_by_category(enrich.with_runner_type(imputed_runners(spark, base)))


def published_editions(spark: SparkSession, base: str) -> tuple[DataFrame, DataFrame]:
    """Extended rows of the editions without any null cell, and the null-cell report of all editions.

    Editions with a null keep what an earlier run stored of them, which isn't returned.
    """
    store, source = runner_store(spark, base), origin(spark, base, (*RECORDS, "race_weather"))
    if store.source("extended_report") != source:
        imputed = imputed_runners(spark, base)
        with work_tables(spark), store.update() as update:
            rows = stage(enrich.enrich_features(imputed, read_table(spark, base, "race_weather")), "extended")
            report = stage(enrich.null_cells(rows), "extended-report")
            whole = rows.join(F.broadcast(report.where("written")), EDITION, "left_semi")
            covers = [(r.race, r.year) for r in report.where("written").collect()]
            update.replace("extended_knn", whole, VARIANT, covers=covers)
            update.replace("extended_report", report, order=(), source=source)
    report = store.read("extended_report")
    return store.read("extended_knn").join(F.broadcast(report.where("written")), EDITION, "left_semi"), report


def published_rows(spark: SparkSession, base: str) -> DataFrame:
    return published_editions(spark, base)[0]


def publish_extended_editions(spark: SparkSession, base: str) -> DataFrame:
    """Store the extended rows of every edition without a null cell; report all editions."""
    return published_editions(spark, base)[1]


def extended_runners(spark: SparkSession, base: str) -> DataFrame:
    """Both imputed variants with weather, tier and DNF shares, for editions without a gap in either."""
    variants = [imputed_runners(spark, base), impute_iterative_runners(spark, base)]

    def build() -> DataFrame:
        weather = read_table(spark, base, "race_weather")
        knn, regressed = (enrich.enrich_features(rows, weather) for rows in variants)
        return enrich.complete_editions(stage(knn.unionByName(regressed), "extended-variants"), len(variants))

    return stored_table(spark, base, "extended_runners", (*RECORDS, "race_weather"), build, VARIANT)
