"""Model dataset preparation: power transform, scaling, one-hots and splits.

Fitting returns small parameter tables; applying them is one projection.
Powers and percentiles come from sums over all tasks, so no task ever gathers
the values of a column.
"""

from __future__ import annotations

import json

from pyspark.sql import DataFrame, SparkSession

from pacelab.course import CHECKPOINTS, split_cols
from pacelab.operators.distribution import exact_percentiles, fit_powers, value_counts
from pacelab.operators.enrich import DNF_COLUMNS, WEATHER_COLUMNS
from pacelab.operators.ranking import dense_position

SKEW_LOW, SKEW_HIGH = -0.1, 0.1
NUMERIC_COLUMNS = split_cols() + WEATHER_COLUMNS + DNF_COLUMNS
CATEGORIES = ["age_cat", "gender", "runner_type"]


def _sql(df: DataFrame, query: str, **frames: DataFrame) -> DataFrame:
    return df.sparkSession.sql(query, df=df, **frames)


# --- Yeo-Johnson -----------------------------------------------------------------


def yj_sql(x: str, lam: str) -> str:
    """The Yeo-Johnson transform of column ``x`` with power ``lam`` (no standardising)."""
    return (
        f"CASE WHEN {x} IS NULL THEN NULL "
        f"WHEN {x} >= 0 THEN CASE WHEN abs({lam}) < 1e-12 THEN log1p({x}) "
        f"ELSE expm1({lam} * log1p({x})) / {lam} END "
        f"ELSE CASE WHEN abs({lam} - 2) < 1e-12 THEN -log1p(-{x}) "
        f"ELSE -expm1((2 - {lam}) * log1p(-{x})) / (2 - {lam}) END END"
    )


def yj_inverse_sql(y: str, lam: str) -> str:
    return (
        f"CASE WHEN {y} IS NULL THEN NULL "
        f"WHEN {y} >= 0 THEN CASE WHEN abs({lam}) < 1e-12 THEN expm1({y}) "
        f"ELSE expm1(log1p({lam} * {y}) / {lam}) END "
        f"ELSE CASE WHEN abs({lam} - 2) < 1e-12 THEN -expm1(-{y}) "
        f"ELSE -expm1(log1p(-(2 - {lam}) * {y}) / (2 - {lam})) END END"
    )


def skewness_table(counts: DataFrame) -> DataFrame:
    """n and sample skewness of each column over all rows, from its value counts."""
    return _sql(
        counts,
        """
        WITH means AS (
          SELECT c, sum(n) AS rows, sum(n * value) / sum(n) AS mean, min(value) = max(value) AS constant FROM {df} GROUP BY c),
        moments AS (
          SELECT /*+ BROADCAST(means) */ c, rows, constant,
                 sum(n * pow(value - mean, 2)) / rows AS m2, sum(n * pow(value - mean, 3)) / rows AS m3
          FROM {df} JOIN means USING (c) GROUP BY c, rows, constant)
        SELECT c AS column, rows AS n,
               CASE WHEN rows >= 3 AND NOT constant AND m2 > 0
                    THEN sqrt(rows * (rows - 1D)) / (rows - 2D) * m3 / pow(m2, 1.5D) END AS skewness,
               constant
        FROM moments
        """,
    )


def fit_yeo_johnson(df: DataFrame, columns: list[str], gate: bool = True) -> DataFrame:
    """Per column: n, skewness, transformed and lambda (null when not transformed).

    With ``gate`` only columns whose skewness lies outside [-0.1, 0.1] are
    transformed; constant columns never are.
    """
    counts = value_counts(df, columns)
    rows = skewness_table(counts).collect()
    skewed = [
        r.column for r in rows
        if not r.constant and r.skewness is not None and not (gate and SKEW_LOW <= r.skewness <= SKEW_HIGH)
    ]
    powers = fit_powers(counts, skewed)
    fitted = [(r.column, r.n, r.skewness, r.column in powers, powers.get(r.column)) for r in rows]
    return df.sparkSession.createDataFrame(fitted, "column string, n long, skewness double, transformed boolean, lambda double")


def apply_yeo_johnson(df: DataFrame, params: DataFrame) -> DataFrame:
    """Transform the columns that have a lambda (parameters are a few rows: collected)."""
    lams = {r["column"]: r["lambda"] for r in params.filter("transformed").collect()}
    exprs = [f"{yj_sql(f'`{c}`', repr(float(lams[c])))} AS `{c}`" if c in lams else f"`{c}`" for c in df.columns]
    return df.selectExpr(*exprs)


# --- scaling and one-hots -----------------------------------------------------------


def fit_transform_columns(df: DataFrame, task: str, splits: list[str] | None = None) -> dict:
    """Fit robust (splits), standard (weather, and DNF shares for class) and one-hot parameters.

    ``df`` is read several times; the result is a small dictionary of parameters.
    """
    if task not in ("class", "reg"):
        raise ValueError("task must be 'class' or 'reg'")
    splits = splits or split_cols()
    standard = WEATHER_COLUMNS + (DNF_COLUMNS if task == "class" else [])
    aggs = [f"avg(`{c}`) AS `mean__{c}`" for c in standard] + [f"stddev_pop(`{c}`) AS `sd__{c}`" for c in standard]
    aggs += [f"array_sort(collect_set(`{c}`)) AS `vals__{c}`" for c in CATEGORIES]
    row = df.selectExpr(*aggs).collect()[0]
    robust = {}
    for c, q in exact_percentiles(df, splits, (0.25, 0.5, 0.75)).items():
        iqr = (q[2] - q[0]) if q else 1.0
        robust[c] = (q[1] if q else 0.0, iqr if iqr else 1.0)
    std = {c: (row[f"mean__{c}"] or 0.0, row[f"sd__{c}"] or 1.0) for c in standard}
    std = {c: (m, s if s else 1.0) for c, (m, s) in std.items()}
    cats = {c: list(row[f"vals__{c}"]) for c in CATEGORIES}
    return {"task": task, "robust": robust, "standard": std, "categories": cats}


def store_parameters(spark: SparkSession, parameters: dict, path: str) -> None:
    """Write fitted parameters as one line of JSON, which keeps every number exactly."""
    spark.createDataFrame([(json.dumps(parameters),)], "value string").coalesce(1).write.text(path)


def load_parameters(spark: SparkSession, path: str) -> dict:
    return json.loads(spark.read.text(path).first()[0])


def onehot_name(column: str, value: str) -> str:
    from pacelab.course import band_column_name

    return band_column_name(column, value)


def transform_columns(df: DataFrame, params: dict, keep: list[str]) -> DataFrame:
    """Apply the fitted scaling and one-hots; keep ``keep`` columns untouched."""
    exprs = [f"`{c}`" for c in keep]
    for c, (med, iqr) in params["robust"].items():
        exprs.append(f"(CAST(`{c}` AS DOUBLE) - {med!r}D) / {iqr!r}D AS `{c}`")
    for c, (mean, sd) in params["standard"].items():
        exprs.append(f"(CAST(`{c}` AS DOUBLE) - {mean!r}D) / {sd!r}D AS `{c}`")
    for c, values in params["categories"].items():
        for v in values:
            lit = "'" + v.replace("'", "\\'") + "'"
            exprs.append(f"CAST({c} <=> {lit} AS DOUBLE) AS `{onehot_name(c, v)}`")
    return df.selectExpr(*exprs)


def checkpoint_features(c: int) -> list[str]:
    """Time and pace of the first ``c`` checkpoints."""
    return [f"{k}_{m}" for k in CHECKPOINTS[:c] for m in ("time", "pace")]


# --- subsets -------------------------------------------------------------------------


def assign_subsets(df: DataFrame, strata: list[str], seed: int = 17, test: float = 0.2, val: float = 0.25) -> DataFrame:
    """Reproducible train/val/test per stratum, independent of partitioning.

    Rows are ordered by the MD5 of ``seed:race:year:idp`` within the stratum;
    the first ceil(test n) are test, the next ceil(val (n - test)) val.
    """
    keyed = df.selectExpr("*", f"md5(concat('{seed}:', race, ':', CAST(year AS STRING), ':', idp)) AS _h")
    groups = strata or []
    if not groups:
        keyed = keyed.selectExpr("*", "0 AS _stratum")
        groups = ["_stratum"]
    ranked = dense_position(keyed, groups, ["_h", "race", "year", "idp"], "_pos")
    sizes = keyed.groupBy(*groups).count().withColumnRenamed("count", "_n")
    g = " AND ".join(f"r.{c} <=> s.{c}" for c in groups)
    out = _sql(
        ranked,
        f"""
        SELECT /*+ BROADCAST(t) */ r.*, CASE WHEN r._pos <= t.nt THEN 'test' WHEN r._pos <= t.nt + t.nv THEN 'val' ELSE 'train' END AS subset
        FROM {{df}} r JOIN (
          SELECT *, CAST(ceil({val}BD * (_n - nt)) AS BIGINT) AS nv FROM (
            SELECT *, CAST(ceil({test}BD * _n) AS BIGINT) AS nt FROM {{s}})) t
          ON {g.replace('s.', 't.')}
        """,
        s=sizes,
    )
    return out.drop("_h", "_pos", "_n", "nt", "nv", "_stratum")
