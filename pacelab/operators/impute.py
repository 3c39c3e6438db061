"""Repair and imputation of missing splits.

Imputation fills missing paces per edition, then rebuilds times and speeds
left to right and keeps runners whose splits stay consistent.

Nearest-neighbour search is exact and blocked: within an edition, runners
with a gap (receivers) and all runners (donors) are hashed into blocks of
bounded size; every (receiver block, donor block) pair is one
``cogroup().applyInPandas`` task that returns at most k candidates per
receiver and missing column. A final small window keeps the k nearest of
those candidates. No task ever holds more than two blocks, whatever the size
of the edition, and no pair of runners is ever materialized as a row. Within a
donor block, an index of alike runners leaves few donors to compare.
"""

from __future__ import annotations

from collections.abc import Callable

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from pacelab.course import AGE_BANDS, CHECKPOINTS, SEGMENT_DM, pace_cols
from pacelab.functions.splits import speed_from_pace
from pacelab.operators.neighbours import nearest_donors
from pacelab.session import materialize

PACES = pace_cols()


def _sql(df: DataFrame, query: str, **frames: DataFrame) -> DataFrame:
    return df.sparkSession.sql(query, df=df, **frames)


def _replace(df: DataFrame, replace: dict[str, str]) -> DataFrame:
    return df.selectExpr(*[f"{replace[c]} AS {c}" if c in replace else f"`{c}`" for c in df.columns])


# --- repairs -------------------------------------------------------------------


def backfill_20k(df: DataFrame, guard: str = "race = 'Houston'") -> DataFrame:
    """Rebuild the 20 km split from the 15 km and half splits (Houston).

    t20 = r(t_half - pace_half x 1.0975), computed exactly in decimal;
    pace20 = r((t20 - t15) / 5); speed from pace. ``r`` rounds half to even.
    """
    ok = f"({guard}) AND k_15_time IS NOT NULL AND k_half_time IS NOT NULL AND k_half_pace IS NOT NULL"
    t20 = "CAST(bround(CAST(k_half_time AS DECIMAL(20,4)) - CAST(k_half_pace AS DECIMAL(20,4)) * 1.0975BD, 0) AS INT)"
    p20 = f"CAST(rint(({t20} - k_15_time) / 5D) AS INT)"
    return _replace(
        df,
        {
            "k_20_time": f"CASE WHEN {ok} THEN {t20} ELSE k_20_time END",
            "k_20_pace": f"CASE WHEN {ok} THEN {p20} ELSE k_20_pace END",
            "k_20_speed": f"CASE WHEN {ok} THEN {speed_from_pace(p20)} ELSE k_20_speed END",
        },
    )


def recompute_pace(df: DataFrame, include_40k: bool = False, guard: str = "race = 'Boston'") -> DataFrame:
    """Recompute late paces and speeds from cumulative times (Boston)."""
    targets = [("k_35", "k_30"), ("k_finish", "k_40")] + ([("k_40", "k_35")] if include_40k else [])
    out = {}
    for cur, prev in targets:
        km = SEGMENT_DM[CHECKPOINTS.index(cur)] / 10000.0
        pace = f"CAST(rint(({cur}_time - rint({prev}_time)) / {km}D) AS INT)"
        out[f"{cur}_pace"] = f"CASE WHEN {guard} THEN {pace} ELSE {cur}_pace END"
        out[f"{cur}_speed"] = f"CASE WHEN {guard} THEN {speed_from_pace(pace)} ELSE {cur}_speed END"
    return _replace(df, out)


def repair(clean: DataFrame) -> DataFrame:
    """The clean table as imputation sees it: Houston 20 km and Boston late paces rebuilt."""
    return recompute_pace(backfill_20k(clean))


def missing_flags(df: DataFrame) -> DataFrame:
    """Add ``_miss_<checkpoint>``: time, pace and speed all null."""
    flags = [f"({k}_time IS NULL AND {k}_pace IS NULL AND {k}_speed IS NULL) AS _miss_{k}" for k in CHECKPOINTS]
    return df.selectExpr("*", *flags)


# --- robust scaling ------------------------------------------------------------


def robust_params(df: DataFrame) -> DataFrame:
    """Median and IQR (linear interpolation) per edition and pace column; IQR 0 taken as 1.

    Exact percentiles keep a counter per distinct whole-second pace, so memory
    follows the value range, not the row count.
    """
    aggs = ", ".join(f"percentile({c}, array(0.25D, 0.5D, 0.75D)) AS {c}" for c in PACES)
    structs = ", ".join(
        f"struct('{c}' AS column, {c}[1] AS median, "
        f"CASE WHEN {c}[2] - {c}[0] = 0 THEN 1D ELSE {c}[2] - {c}[0] END AS iqr)"
        for c in PACES
    )
    return _sql(df, f"SELECT race, year, inline(array({structs})) FROM (SELECT race, year, {aggs} FROM {{df}} GROUP BY race, year)")


def _wide_params(params: DataFrame) -> DataFrame:
    aggs = ", ".join(
        f"max(CASE WHEN column = '{c}' THEN median END) AS {c}__median, "
        f"max(CASE WHEN column = '{c}' THEN iqr END) AS {c}__iqr"
        for c in PACES
    )
    return _sql(params, f"SELECT race, year, {aggs} FROM {{df}} GROUP BY race, year")


def robust_scale(df: DataFrame, params: DataFrame) -> DataFrame:
    """Scale the ten paces with per-edition parameters; other columns kept."""
    wide = _wide_params(params)
    joined = df.join(F.broadcast(wide), ["race", "year"], "left")
    scaled = {c: f"(CAST({c} AS DOUBLE) - {c}__median) / {c}__iqr" for c in PACES}
    drop = [f"{c}__median" for c in PACES] + [f"{c}__iqr" for c in PACES]
    return _replace(joined, scaled).drop(*drop)


def robust_unscale(df: DataFrame, params: DataFrame) -> DataFrame:
    wide = _wide_params(params)
    joined = df.join(F.broadcast(wide), ["race", "year"], "left")
    orig = {c: f"{c} * {c}__iqr + {c}__median" for c in PACES}
    drop = [f"{c}__median" for c in PACES] + [f"{c}__iqr" for c in PACES]
    return _replace(joined, orig).drop(*drop)


def robust_scale_paces(repaired: DataFrame) -> DataFrame:
    """Keys, gender and standard age-band one-hots and the ten scaled paces."""
    from pacelab.course import band_column_name

    params = robust_params(repaired)
    onehots = ["CAST(gender <=> 'M' AS DOUBLE) AS gender_m", "CAST(gender <=> 'W' AS DOUBLE) AS gender_w"]
    onehots += [f"CAST(age_cat <=> '{b}' AS DOUBLE) AS {band_column_name('age_cat', b)}" for b in AGE_BANDS]
    scaled = robust_scale(repaired, params)
    return scaled.selectExpr("race", "year", "idp", *onehots, *PACES)


# --- nearest neighbours --------------------------------------------------------

CANDIDATE_SCHEMA = "race string, year int, idp string, col int, dist double, donor string, value double"


def _knn_block(k: int):
    def run(key, recv: pd.DataFrame, donors: pd.DataFrame) -> pd.DataFrame:
        columns = ["race", "year", "idp", "col", "dist", "donor", "value"]
        if not len(recv) or not len(donors):
            return pd.DataFrame([], columns=columns)
        # Donors in order of idp: of equal distances the first then has the smaller idp.
        donors = donors.sort_values("idp")
        xr, xd = (side[PACES].to_numpy(dtype="float64") for side in (recv, donors))
        codes = np.column_stack([pd.factorize(pd.concat([recv[c], donors[c]]))[0] for c in ("gender", "age_cat")])
        i, col, dist, j = nearest_donors(xr, codes[: len(recv)], xd, codes[len(recv) :], int(recv["n_feat"].iloc[0]), k)
        ids, donor_ids = recv["idp"].to_numpy(dtype=object), donors["idp"].to_numpy(dtype=object)
        return pd.DataFrame(dict(zip(columns, (key[0], key[1], ids[i], col, dist, donor_ids[j], xd[j, col]))))

    return run


def knn_fill(scaled: DataFrame, k: int = 5, block_size: int = 262_144) -> DataFrame:
    """Fill null scaled paces by the mean of the k nearest donors of the same edition.

    ``scaled`` has race, year, idp, gender, age_cat and the ten scaled paces.
    Distance: nan-Euclidean over the paces and the gender and age one-hots
    (values present in the edition), weighted by features / shared features.
    Ties go to the smaller idp. Returns ``scaled`` with filled paces.
    """
    any_null = " OR ".join(f"{c} IS NULL" for c in PACES)
    sizes = _sql(
        scaled,
        f"""
        SELECT race, year, count(*) AS n_rows, count_if({any_null}) AS n_recv,
               {len(PACES)} + count(DISTINCT gender) + count(DISTINCT age_cat) AS n_feat
        FROM {{df}} GROUP BY race, year
        """,
    )
    sizes = sizes.selectExpr(
        "race", "year", "n_feat",
        f"CAST(greatest(1, ceil(n_rows / {block_size}D)) AS INT) AS nb_d",
        f"CAST(greatest(1, ceil(n_recv / {block_size}D)) AS INT) AS nb_r",
    )
    base = scaled.join(F.broadcast(sizes), ["race", "year"], "inner")
    cols = ["race", "year", "idp", "gender", "age_cat", "n_feat", *PACES]
    recv = base.filter(any_null).selectExpr(
        *cols, "int(pmod(xxhash64(idp), nb_r)) AS rb", "explode(sequence(0, nb_d - 1)) AS db"
    )
    # Fresh aliases: both sides derive from one plan, and cogroup needs
    # distinct attribute ids on each side. The keys must have the same types on
    # both sides, or equal keys are sent to different tasks.
    donors = base.selectExpr(
        *[f"{c} AS {c}" for c in cols], "int(pmod(xxhash64(idp, 1), nb_d)) AS db", "explode(sequence(0, nb_r - 1)) AS rb"
    )
    keys = ["race", "year", "rb", "db"]
    cands = (
        recv.groupBy(*keys)
        .cogroup(donors.groupBy(*keys))
        .applyInPandas(_knn_block(k), CANDIDATE_SCHEMA)
    )
    filled = _sql(
        cands,
        f"""
        SELECT race, year, idp, col, avg(value) AS value FROM (
          SELECT *, row_number() OVER (PARTITION BY race, year, idp, col ORDER BY dist, donor) AS rn FROM {{df}})
        WHERE rn <= {k} GROUP BY race, year, idp, col
        """,
    )
    wide = _sql(
        filled,
        "SELECT race, year, idp, "
        + ", ".join(f"max(CASE WHEN col = {i} THEN value END) AS _f{i}" for i in range(len(PACES)))
        + " FROM {df} GROUP BY race, year, idp",
    )
    out = scaled.join(wide, ["race", "year", "idp"], "left")
    out = _replace(out, {c: f"coalesce({c}, _f{i})" for i, c in enumerate(PACES)})
    return out.drop(*[f"_f{i}" for i in range(len(PACES))])


# --- rebuild and validate ------------------------------------------------------


def rebuild_from_pace(df: DataFrame) -> DataFrame:
    """Times and speeds for flagged splits; ``df`` has ``_miss_<k>`` flags and filled paces.

    Each checkpoint's time is one projection over the previous one, so the
    chain stays linear in size.
    """
    cur = df.selectExpr("*", *[f"CAST({k}_pace AS DOUBLE) AS _p{i}" for i, k in enumerate(CHECKPOINTS)])
    exprs = []
    prev = "0D"
    for i, k in enumerate(CHECKPOINTS):
        dm = SEGMENT_DM[i]
        exprs.append(
            f"CASE WHEN _miss_{k} AND _p{i} IS NOT NULL THEN ({prev}) + _p{i} * {dm}D / 10000D"
            f" ELSE CAST({k}_time AS DOUBLE) END AS _t{i}"
        )
        cur = cur.selectExpr("*", exprs[-1])
        prev = f"_t{i}"
    out = {}
    for i, k in enumerate(CHECKPOINTS):
        out[f"{k}_time"] = f"_t{i}"
        out[f"{k}_pace"] = f"_p{i}"
        out[f"{k}_speed"] = (
            f"CASE WHEN _miss_{k} AND _p{i} IS NOT NULL THEN try_divide(3600D, _p{i}) ELSE CAST({k}_speed AS DOUBLE) END"
        )
    res = _replace(cur, out)
    return res.drop(*[f"_t{i}" for i in range(10)], *[f"_p{i}" for i in range(10)])


def round_splits(df: DataFrame) -> DataFrame:
    """Time and pace rounded half to even to int; speed kept."""
    out = {}
    for k in CHECKPOINTS:
        out[f"{k}_time"] = f"CAST(rint({k}_time) AS INT)"
        out[f"{k}_pace"] = f"CAST(rint({k}_pace) AS INT)"
    return _replace(df, out)


def dedupe_runners(df: DataFrame) -> DataFrame:
    """One row per runner key (a runner listed twice with differing list values
    keeps its greatest row), so imputation and the tables after it are keyed."""
    cols = [c for c in df.columns if c not in ("race", "year", "idp")]
    return _sql(
        df,
        f"SELECT race, year, idp, r.* FROM (SELECT race, year, idp, max(struct({', '.join(cols)})) AS r "
        "FROM {df} GROUP BY race, year, idp)",
    )


def imputation_input(clean: DataFrame) -> DataFrame:
    """One repaired row per runner; splits that the clean table lacks are flagged, and null paces counted."""
    missing = " + ".join(f"int({c} IS NULL)" for c in PACES)
    return repair(missing_flags(dedupe_runners(clean))).selectExpr("*", f"{missing} AS missing_paces")


def filled_paces(rows: DataFrame, fill: Callable[[DataFrame], DataFrame]) -> DataFrame:
    """The rows with null paces filled by ``fill``, which works on scaled paces."""
    params = robust_params(rows)
    return robust_unscale(fill(robust_scale(rows, params)), params)


def impute(clean: DataFrame, fill: Callable[[DataFrame], DataFrame] = knn_fill) -> DataFrame:
    """Runners with all splits filled and rebuilt, before rounding and validation.

    Scaling, search and rebuilding each read the repaired rows, so these are written once.
    """
    return rebuild_from_pace(filled_paces(materialize(imputation_input(clean), "imputation-input"), fill))


def valid_rows(df: DataFrame) -> DataFrame:
    from pacelab.operators.reports import split_violations

    # One array of checks: a chain of eighteen makes a method that is too large for the JVM to compile.
    checks = ", ".join(p for _, _, p in split_violations(df))
    return df.filter(f"NOT exists(array({checks}), broken -> broken)")


def invalid_by_state(df: DataFrame) -> DataFrame:
    """Rows failing the split checks, counted per edition and race_state."""
    from pacelab.operators.reports import split_violations

    broken = " OR ".join(p for _, _, p in split_violations(df))
    return df.filter(broken).groupBy("race", "year", "race_state").count()
