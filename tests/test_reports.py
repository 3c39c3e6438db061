"""Reports on a few made-up runners, against values worked out by hand."""

import numpy as np
import pytest
from test_operators import CLEAN_SCHEMA, clean_row

from pacelab.operators import assemble, enrich, reports
from pacelab.session import stage


@pytest.fixture(scope="module")
def runners(spark):
    rows = [
        clean_row("a", k_5_time=100, k_10_time=300, k_half_time=4000, k_finish_time=8400),
        clean_row("b", k_5_time=200, k_10_time=500, k_half_time=4000, k_finish_time=7600),
        clean_row("c", k_5_time=300, k_half_time=5000, k_finish_time=15000, gender="W", age="70+"),
        clean_row("d", k_5_time=400, k_10_time=400, state="Started", last="10K", gender="W"),
        clean_row("e", k_5_time=10000, year=2018, k_half_time=5000, k_finish_time=11000),
        clean_row("f", k_5_time=1000, state="Started", last="5K", age=None),
    ]
    return stage(spark.createDataFrame(rows, CLEAN_SCHEMA), "few-runners")


def rows_of(df, *columns):
    return sorted(tuple(r) for r in df.select(*columns).collect())


def test_box_stats(runners):
    box = reports.split_box_stats(runners).where("year = 2019 AND metric = 'time' AND checkpoint = 'k_5'").first()
    assert (box.n, box.q1, box.median, box.q3, box.iqr) == (5, 200, 300, 400, 200)
    assert (box.lower_whisker, box.upper_whisker, box.outliers) == (100, 400, 1)


def test_trend_is_the_mean_time_of_a_segment(runners):
    trend = reports.split_trend(runners).where("year = 2019 AND metric = 'time' AND position <= 2")
    assert rows_of(trend, "checkpoint", "mean", "value") == [("k_10", 400, 0), ("k_5", 400, 400)]


def test_hazard_counts_who_reaches_and_stops(runners):
    hazard = reports.dropout_hazard(runners).where("year = 2019 AND position <= 3")
    assert rows_of(hazard, "position", "reached", "stopped", "hazard") == [(1, 5, 1, 0.2), (2, 4, 1, 0.25), (3, 3, 0, 0)]


def test_pacing_finds_the_median_of_odd_and_even_numbers(runners, spark):
    three = reports.pacing_profile(runners).where("year = 2019").first()
    assert (three.finishers, three.negative_splits, three.median_ratio) == (3, 1, 1.1)
    assert three.mean_ratio == pytest.approx(4 / 3)
    two = reports.pacing_profile(runners.where("idp IN ('a', 'b')")).first()
    assert two.median_ratio == pytest.approx(1.0)
    assert reports.pacing_profile(runners.limit(0)).count() == 0


def test_counts_and_top_places(runners):
    counts = reports.runner_counts(enrich.with_runner_type(runners.where("year = 2019"))).where("dimension = 'age_cat'")
    assert [(r.value, r.runners) for r in counts.orderBy("rank").collect()] == [("18-39", 3), ("70+", 1), (None, 1)]
    top = reports.top_finishers(runners, 1)
    assert rows_of(top, "year", "gender", "idp") == [(2018, "M", "e"), (2019, "M", "b"), (2019, "W", "c")]


def test_year_over_year(runners):
    change = reports.year_over_year(runners).where("year = 2019").first()
    assert (change.median_finish, change.previous_year, change.previous_median, change.change) == (8400, 2018, 11000, -2600)


def test_table_checks(runners):
    checked = {r.year: r for r in reports.validate_table(runners).collect()}
    assert checked[2019].missing_bands == ["40-44", "45-49", "50-54", "55-59", "60-64", "65-69"]
    assert (checked[2019].null_bands, checked[2019].age_cat_n, checked[2019].gender_n, checked[2019].valid) == (1, 4, 5, False)
    missing = reports.missing_splits(runners).where("year = 2019 AND checkpoint IN ('k_5', 'k_10', 'any')")
    assert rows_of(missing, "checkpoint", "missing") == [("any", 5), ("k_10", 2), ("k_5", 0)]


def test_weather_effect_lists_both_measures(spark):
    schema = "medium_temp_c double, dnf_rate double, median_finish double"
    summary = spark.createDataFrame([(1.0, 0.1, None), (2.0, 0.2, 9.0), (3.0, 0.3, 8.0), (None, 0.9, 1.0)], schema)
    found = {r.measure: r for r in reports.weather_effect(summary).collect()}
    assert found["dnf_rate"].editions == 3 and found["dnf_rate"].correlation == pytest.approx(1)
    assert found["median_finish"].editions == 2 and found["median_finish"].correlation is None
    assert {r.editions for r in reports.weather_effect(summary.limit(0)).collect()} == {0}


def test_category_density_matches_the_formula(runners):
    curves = reports.split_density_by_category(enrich.with_runner_type(runners)).where(
        "year = 2019 AND metric = 'time' AND checkpoint = 'k_5'"
    )
    got = curves.where("dimension = 'gender' AND value = 'W'").orderBy("point").collect()
    values, x = np.array([300.0, 400.0]), np.linspace(100, 1000, 200)
    h = values.std(ddof=1) * 2**-0.2
    expected = np.exp(-((x[:, None] - values) ** 2) / (2 * h * h)).sum(axis=1) / (2 * h * np.sqrt(2 * np.pi))
    expected[expected < 1e-12] = 0
    assert [r.x for r in got] == pytest.approx(x.tolist())
    assert [r.density for r in got] == pytest.approx(expected.tolist())
    assert got[60].scaled == pytest.approx(expected[60] * 2 * 900 / 50)
    # A single value makes no curve.
    assert curves.where("value = '70+'").count() == 0


def test_bib_order(spark):
    bibs = ["10", " 9 ", "F2", None, "010", "A1"]
    rows = [(f"r{i}", b) for i, b in enumerate(bibs)]
    df = spark.createDataFrame(rows, "idp string, run_no string").selectExpr("'London' AS race", "2019 AS year", "*")
    placed = assemble.sort_by_bib(df).orderBy("position").collect()
    assert [(r.position, r.idp) for r in placed] == [(1, "r1"), (2, "r0"), (3, "r4"), (4, "r5"), (5, "r2"), (6, "r3")]
