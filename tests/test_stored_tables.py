"""Exports, changes, imputers and forecasts on small tables built here."""

import numpy as np
import pytest
from test_operators import CLEAN_SCHEMA, clean_row

from pacelab.course import CHECKPOINTS
from pacelab.operators import changes, comparison, enrich, forecast, impute
from pacelab.operators.regression_fill import WIDTH, regression_fill, ridge, solve

PACES = [f"{k}_pace" for k in CHECKPOINTS]


def test_changed_editions(spark):
    before = [clean_row("same"), clean_row("gone"), clean_row("new state", state="Started"), clean_row("old", year=2018)]
    after = [clean_row("same"), clean_row("same"), clean_row("new state"), clean_row("added"), clean_row("old", year=2018)]
    report = changes.changed_editions(*(spark.createDataFrame(rows, CLEAN_SCHEMA) for rows in (before, after)))
    assert [tuple(r) for r in report.orderBy("year").collect()] == [
        ("London", 2018, 1, 1, 0, 0, 0, 1, False),
        ("London", 2019, 3, 3, 1, 1, 1, 1, True),
    ]


def runners(n, gaps=()):
    """Runners who slow down evenly; ``gaps`` are (runner, checkpoint position) pairs without a pace."""
    rng = np.random.default_rng(3)
    rows = []
    for i, (first, slope) in enumerate(zip(rng.integers(200, 400, n), rng.integers(0, 9, n))):
        paces = {p: int(first + slope * j) for j, p in enumerate(PACES) if (i, j) not in gaps}
        rows.append(clean_row(f"r{i:03}", **paces))
    return rows


def test_regression_fill_recovers_a_linear_pattern(spark):
    gaps = {(3, 4), (7, 9), (7, 8), (11, 0)}
    full = {r[2]: r for r in runners(80)}
    rows = impute.imputation_input(spark.createDataFrame(runners(80, gaps), CLEAN_SCHEMA))
    filled = {r["idp"]: r for r in impute.filled_paces(rows, regression_fill).collect()}
    names = [c.split()[0] for c in CLEAN_SCHEMA.split(", ")]
    for i in range(80):
        for j, pace in enumerate(PACES):
            off = abs(filled[f"r{i:03}"][pace] - full[f"r{i:03}"][names.index(pace)])
            assert off < (5 if (i, j) in gaps else 1e-6)


def test_penalty_makes_the_data_most_likely():
    """Weights equal those of the best noise and prior on a fine grid, by the likelihood of the whole sample."""
    draw = np.random.default_rng(5)
    x = draw.normal(size=(60, WIDTH - 2))
    for y in (x[:, 0] - x[:, 3] / 2 + draw.normal(size=60), x @ np.full(WIDTH - 2, 0.3) + 3 * draw.normal(size=60)):
        rows = np.column_stack([y, x, np.ones(60)])
        a, b = x - x.mean(0), y - y.mean()
        best = (-np.inf, None)
        for noise in np.geomspace(0.02, 5, 80):
            for prior in np.geomspace(0.1, 1000, 80):
                cov = np.eye(60) / noise + a @ a.T / prior
                likelihood = -np.linalg.slogdet(cov)[1] - b @ np.linalg.solve(cov, b)
                if likelihood > best[0]:
                    best = (likelihood, np.linalg.solve(noise * a.T @ a + prior * np.eye(WIDTH - 2), noise * a.T @ b))
        found = ridge(rows.T @ rows, 0)
        assert np.allclose(found[1:-1], best[1], atol=0.02)
        assert found[0] == 0 and rows.mean(0) @ found == pytest.approx(y.mean())


def test_columns_with_the_fewest_gaps_are_filled_first():
    draw = np.random.default_rng(6)
    rows = np.column_stack([draw.normal(size=(30, WIDTH - 1)), np.ones(30)])
    seen = [30, 12, 25, 0, 30, 1, 28, 30, 2, 29]
    order = [c for c, _ in solve(np.array([rows[:n].T @ rows[:n] for n in seen]))]
    assert order == [0, 4, 7, 9, 6, 2, 1, 8, 5]


def test_regression_fill_of_unseen_pace_and_empty_table(spark):
    rows = impute.imputation_input(spark.createDataFrame(runners(5, {(i, 6) for i in range(5)}), CLEAN_SCHEMA))
    assert impute.filled_paces(rows, regression_fill).where(f"{PACES[6]} IS NOT NULL").count() == 0
    assert impute.filled_paces(rows.limit(0), regression_fill).count() == 0


def test_each_tenth_complete_runner_hides_the_next_pace(spark):
    rows = spark.createDataFrame(runners(41, {(0, 0)}), CLEAN_SCHEMA)
    hidden = comparison.hide_paces(rows).where("hidden_at IS NOT NULL").orderBy("idp").collect()
    assert [(r["idp"], r["hidden_at"]) for r in hidden] == [("r010", 0), ("r020", 1), ("r030", 2), ("r040", 3)]
    assert all(r[PACES[r["hidden_at"]]] is None and r["hidden_pace"] for r in hidden)


def test_only_complete_editions_in_all_variants(spark):
    rows = [("A", 1, "knn", 1), ("A", 1, "iter", 1), ("B", 1, "knn", 1), ("C", 1, "knn", None), ("C", 1, "iter", 1)]
    df = spark.createDataFrame(rows, "race string, year int, variant string, x int")
    assert {r["race"] for r in enrich.complete_editions(df, 2).collect()} == {"A"}


def test_stored_forecast_model_knows_unseen_categories(spark, tmp_path):
    weather = {c: 1.0 for c in enrich.WEATHER_COLUMNS}
    columns = ["race", "year", "idp", "gender", "age_cat", "k_finish_time", *forecast.KNOWN_AT_HALF, *weather]
    rows = [
        ("X" if i == 59 else "London", 2019, str(i), "M", "18-39", 42 * pace, *[float(pace)] * len(forecast.KNOWN_AT_HALF), *weather.values())
        for i, pace in enumerate(range(240, 300))
    ]
    df = spark.createDataFrame(rows, columns)
    model = forecast.fit_forecast(df.where("race = 'London'"))
    model.save(str(tmp_path / "model"))
    from pyspark.ml import PipelineModel

    for r in forecast.forecast(PipelineModel.load(str(tmp_path / "model")), df).collect():
        assert r["predicted"] == pytest.approx(r["actual"], rel=0.01)
