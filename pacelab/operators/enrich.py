"""Enrichment of imputed runners: weather, runner tier and DNF shares."""

from __future__ import annotations

from pyspark.sql import DataFrame

from pacelab.functions.recode import runner_type
from pacelab.operators.reports import weather_by_edition

WEATHER_COLUMNS = ["daily_min", "daily_max", "medium_temp", "avg_humidity", "avg_barometer", "avg_windspeed"]
WEATHER_SOURCE = ["daily_min_c", "daily_max_c", "medium_temp_c", "avg_humidity", "avg_barometer", "avg_windspeed"]

# DNF share labels: the lower-cased last-split labels before the finish.
DNF_LABELS = ["5k", "10k", "15k", "20k", "half", "25k", "30k", "35k", "40k"]
DNF_COLUMNS = [f"{label}_dnf_pct" for label in DNF_LABELS]


def _sql(df: DataFrame, query: str, **frames: DataFrame) -> DataFrame:
    return df.sparkSession.sql(query, df=df, **frames)


def edition_weather(weather: DataFrame) -> DataFrame:
    """One row per edition with the six weather columns under their feature names."""
    w = weather_by_edition(weather)
    return w.selectExpr("race", "year", *[f"{s} AS {t}" for s, t in zip(WEATHER_SOURCE, WEATHER_COLUMNS)])


def join_weather(runners: DataFrame, weather: DataFrame) -> DataFrame:
    """Attach edition weather to every runner.

    The weather side holds one row per edition (a fixed, small dimension), so
    the join is a broadcast hash join and the runner side is not shuffled.
    """
    return _sql(
        runners,
        f"SELECT /*+ BROADCAST(w) */ r.*, {', '.join('w.' + c for c in WEATHER_COLUMNS)} "
        "FROM {df} r LEFT JOIN {w} w ON r.race = w.race AND r.year = w.year",
        w=edition_weather(weather),
    )


def dnf_share(runners: DataFrame) -> DataFrame:
    """Per edition: DNFs and the share of them stopping after each checkpoint."""
    shares = ", ".join(
        f"CAST(bround(100BD * count_if(lower(last_split) = '{label}') / count(*), 2) AS DOUBLE) AS {label}_dnf_pct"
        for label in DNF_LABELS
    )
    per = _sql(
        runners,
        f"SELECT race, year, count(*) AS dnfs, {shares} FROM {{df}} WHERE race_state = 'Started' GROUP BY race, year",
    )
    eds = runners.select("race", "year").distinct()
    return _sql(
        eds,
        "SELECT e.race, e.year, coalesce(p.dnfs, 0L) AS dnfs, "
        + ", ".join(f"coalesce(p.{c}, 0D) AS {c}" for c in DNF_COLUMNS)
        + " FROM {df} e LEFT JOIN {p} p ON e.race = p.race AND e.year = p.year",
        p=per,
    )


def with_runner_type(runners: DataFrame) -> DataFrame:
    return runners.selectExpr("*", f"{runner_type('k_finish_time')} AS runner_type")


def add_dnf_share(runners: DataFrame) -> DataFrame:
    """Join the nine per-edition shares back onto every runner (one row per edition: broadcast)."""
    shares = dnf_share(runners).drop("dnfs")
    return _sql(
        runners,
        f"SELECT /*+ BROADCAST(s) */ r.*, {', '.join('s.' + c for c in DNF_COLUMNS)} "
        "FROM {df} r LEFT JOIN {s} s ON r.race = s.race AND r.year = s.year",
        s=shares,
    )


def enrich_features(runners: DataFrame, weather: DataFrame) -> DataFrame:
    """Weather, runner tier and DNF shares on every imputed runner."""
    return add_dnf_share(with_runner_type(join_weather(runners, weather)))


def null_cells(df: DataFrame) -> DataFrame:
    """Rows and null cells (all columns) per edition, and whether it has none."""
    nulls = " + ".join(f"CAST({c} IS NULL AS BIGINT)" for c in df.columns)
    return _sql(
        df,
        f"SELECT race, year, count(*) AS rows, sum({nulls}) AS null_cells, sum({nulls}) = 0 AS written "
        "FROM {df} GROUP BY race, year",
    )


def complete_editions(df: DataFrame, variants: int) -> DataFrame:
    """The rows of editions that have all variants and no null in any column."""
    nulls = " OR ".join(f"{c} IS NULL" for c in df.columns)
    return _sql(
        df,
        f"""
        WITH ok AS (
          SELECT race, year FROM {{df}} GROUP BY race, year
          HAVING count(DISTINCT variant) = {variants} AND NOT bool_or({nulls}))
        SELECT /*+ BROADCAST(ok) */ r.* FROM {{df}} r LEFT SEMI JOIN ok ON r.race = ok.race AND r.year = ok.year
        """,
    )
