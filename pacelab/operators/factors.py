"""What drives dropping out, with every factor's effect at equal values of the others."""

from __future__ import annotations

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

FACTORS = ["race", "gender", "age_cat"]
SCHEMA = "factor string, value string, runners long, dnfs long, odds_ratio double"


def fit_logistic(x: np.ndarray, dnfs: np.ndarray, runners: np.ndarray) -> np.ndarray:
    """Coefficients of grouped outcomes, with half their squares as a penalty; the first column, the intercept, is free.

    Newton's method; a step is halved until it improves the fit.
    """
    penalty = np.r_[0.0, np.ones(x.shape[1] - 1)]

    def loss(b: np.ndarray) -> float:
        z = x @ b
        return (runners * np.logaddexp(0, z) - dnfs * z).sum() + (penalty * b * b).sum() / 2

    b = np.zeros(x.shape[1])
    for _ in range(100):
        p = 1 / (1 + np.exp(-(x @ b)))
        slope = x.T @ (runners * p - dnfs) + penalty * b
        step = np.linalg.solve((x.T * (runners * p * (1 - p))) @ x + np.diag(penalty), slope)
        while loss(b - step) > loss(b) and np.abs(step).max() > 1e-12:
            step /= 2
        b = b - step
        if np.abs(step).max() < 1e-12:
            break
    return b


def dropout_factors(clean: DataFrame, weather: DataFrame) -> DataFrame:
    """Odds ratios of dropping out per race, gender and age band, and per 10 degrees.

    Only runners who finished or dropped out count, in editions with a known
    temperature. The fit needs no more than counts per edition, gender and age
    band. Without both outcomes there are no rows.
    """
    rows = clean.where("race_state IN ('Finished', 'Started')").join(F.broadcast(weather.where("medium_temp IS NOT NULL")), ["race", "year"])
    started = F.count_if(F.col("race_state") == "Started").alias("dnfs")
    groups = rows.groupBy(*FACTORS, "medium_temp").agg(F.count("*").alias("runners"), started).toPandas()
    runners, dnfs = groups["runners"].to_numpy(float), groups["dnfs"].to_numpy(float)
    if not 0 < dnfs.sum() < runners.sum():
        return clean.sparkSession.createDataFrame([], SCHEMA)
    terms = [(f, v, (groups[f] == v).to_numpy(float)) for f in FACTORS for v in sorted(groups[f].dropna().unique())]
    warmth = groups["medium_temp"].to_numpy(float) / 10
    b = fit_logistic(np.column_stack([np.ones(len(groups)), *[x for *_, x in terms], warmth]), dnfs, runners)
    terms.append(("temperature", "all", np.ones(len(groups))))
    out = [(f, v, int(x @ runners), int(x @ dnfs), float(np.exp(c))) for (f, v, x), c in zip(terms, b[1:])]
    return clean.sparkSession.createDataFrame(out, SCHEMA)
