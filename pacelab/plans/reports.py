"""Report, quality and evaluation jobs over the stored tables."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from pacelab.operators import assemble, evaluate, quality, reports
from pacelab.plans.runners import clean_table
from pacelab.sources.tables import TABLES, read_raw, read_table


def validate_table(spark: SparkSession, base: str) -> DataFrame:
    return reports.validate_table(clean_table(spark, base))


def validate_splits(spark: SparkSession, base: str) -> DataFrame:
    return reports.validate_splits(clean_table(spark, base))


def split_skewness(spark: SparkSession, base: str) -> DataFrame:
    return reports.split_skewness(clean_table(spark, base))


def split_box_stats(spark: SparkSession, base: str) -> DataFrame:
    return reports.split_box_stats(clean_table(spark, base))


def split_histogram(spark: SparkSession, base: str) -> DataFrame:
    return reports.split_histogram(clean_table(spark, base))


def split_density(spark: SparkSession, base: str) -> DataFrame:
    return reports.split_density(clean_table(spark, base))


def split_trend(spark: SparkSession, base: str) -> DataFrame:
    return reports.split_trend(clean_table(spark, base))


def dropout_hazard(spark: SparkSession, base: str) -> DataFrame:
    return reports.dropout_hazard(clean_table(spark, base))


def checkpoint_ranks(spark: SparkSession, base: str) -> DataFrame:
    return reports.checkpoint_ranks(clean_table(spark, base))


def edition_summary(spark: SparkSession, base: str) -> DataFrame:
    return reports.edition_summary(clean_table(spark, base), read_table(spark, base, "race_weather"))


def weather_effect(spark: SparkSession, base: str) -> DataFrame:
    return reports.weather_effect(edition_summary(spark, base))


def pacing_profile(spark: SparkSession, base: str) -> DataFrame:
    return reports.pacing_profile(clean_table(spark, base))


def year_over_year(spark: SparkSession, base: str) -> DataFrame:
    return reports.year_over_year(clean_table(spark, base))


def top_finishers(spark: SparkSession, base: str) -> DataFrame:
    return reports.top_finishers(clean_table(spark, base))


def approx_split_quantiles(spark: SparkSession, base: str) -> DataFrame:
    return reports.approx_split_quantiles(clean_table(spark, base))


def null_profile(spark: SparkSession, base: str) -> DataFrame:
    return quality.null_profile({t: read_raw(spark, base, t) for t in TABLES})


def orphan_records(spark: SparkSession, base: str) -> DataFrame:
    return quality.orphan_records(read_table(spark, base, "result_rows"), read_table(spark, base, "split_records"))


def duplicate_fetch_report(spark: SparkSession, base: str) -> DataFrame:
    return quality.duplicate_fetch_report(read_table(spark, base, "split_records"))


def approx_distinct_runners(spark: SparkSession, base: str) -> DataFrame:
    return quality.approx_distinct_runners(read_table(spark, base, "split_records"))


def quarantine_raw_records(spark: SparkSession, base: str) -> DataFrame:
    return quality.quarantine_raw_records(
        read_table(spark, base, "result_rows"),
        read_table(spark, base, "split_records"),
        read_table(spark, base, "editions"),
    )


def upsert_split_records(spark: SparkSession, base: str) -> DataFrame:
    """The current-details table after merging every fetch: latest per runner."""
    return assemble.latest_details(read_table(spark, base, "split_records")).select(
        "race", "year", "idp", *assemble.DETAIL_FIELDS
    )


def confusion_matrix(spark: SparkSession, base: str) -> DataFrame:
    return evaluate.confusion_matrix(read_table(spark, base, "dropout_scores"))


def precision_recall_curve(spark: SparkSession, base: str) -> DataFrame:
    return evaluate.precision_recall_curve(read_table(spark, base, "dropout_scores"))


def dropout_model_report(spark: SparkSession, base: str) -> DataFrame:
    return evaluate.dropout_model_report(read_table(spark, base, "dropout_scores"))


def finish_forecast_report(spark: SparkSession, base: str) -> DataFrame:
    return evaluate.finish_forecast_report(read_table(spark, base, "finish_forecasts"))


def prediction_histogram(spark: SparkSession, base: str) -> DataFrame:
    return evaluate.prediction_histogram(read_table(spark, base, "finish_forecasts"))


def prediction_density(spark: SparkSession, base: str) -> DataFrame:
    return evaluate.prediction_density(read_table(spark, base, "finish_forecasts"))


def residuals(spark: SparkSession, base: str) -> DataFrame:
    return evaluate.residuals(read_table(spark, base, "finish_forecasts"))


def actual_vs_predicted(spark: SparkSession, base: str) -> DataFrame:
    return evaluate.actual_vs_predicted(read_table(spark, base, "finish_forecasts"))
