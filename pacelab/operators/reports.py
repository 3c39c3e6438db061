"""Report tables over the clean runner table.

Most reports aggregate the wide table first and unpivot the small result, or
pre-aggregate to counts per distinct value before any per-value work, so the
runner-level data is scanned once with map-side combining. Windows only run
over small aggregated tables (editions, checkpoints, distinct values), never
over runner rows of a whole edition.
"""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame

from pacelab.course import AGE_BANDS, CHECKPOINTS, LABELS, METRICS, SEGMENT_DM
from pacelab.operators.ranking import dense_position

GROUP = ["race", "year", "metric", "checkpoint"]


def _sql(df: DataFrame, query: str, **frames: DataFrame) -> DataFrame:
    return df.sparkSession.sql(query, df=df, **frames)


def long_splits(df: DataFrame, extra: list[str] | None = None) -> DataFrame:
    """One row per runner, checkpoint and metric with a non-null value.

    Columns: race, year, idp, [extra], checkpoint, position, metric, value (double).
    """
    extra = extra or []
    items = []
    for i, k in enumerate(CHECKPOINTS):
        for m in METRICS:
            items.append(f"'{k}', {i + 1}, '{m}', CAST({k}_{m} AS DOUBLE)")
    cols = ", ".join(["race", "year", "idp", *extra])
    return _sql(
        df,
        f"""
        SELECT * FROM (
          SELECT {cols}, stack({len(items)}, {', '.join(items)}) AS (checkpoint, position, metric, value)
          FROM {{df}})
        WHERE value IS NOT NULL
        """,
    )


def _wide_to_long_agg(df: DataFrame, agg_exprs: dict[str, str], keys: list[str] = ["race", "year"]) -> DataFrame:
    """Aggregate each of the 30 split columns by ``keys``, then unpivot.

    ``agg_exprs`` maps an output name to an aggregate template over ``{c}``.
    Returns keys, metric, checkpoint, position and one column per output.
    """
    aggs, structs = [], []
    for i, k in enumerate(CHECKPOINTS):
        for m in METRICS:
            c = f"{k}_{m}"
            fields = [f"'{m}' AS metric", f"'{k}' AS checkpoint", f"{i + 1} AS position"]
            for name, tmpl in agg_exprs.items():
                aggs.append(f"{tmpl.format(c=f'CAST({c} AS DOUBLE)')} AS {c}__{name}")
                fields.append(f"{c}__{name} AS {name}")
            structs.append(f"struct({', '.join(fields)})")
    key_list = ", ".join(keys)
    return _sql(
        df,
        f"""
        SELECT {key_list}, inline(array({', '.join(structs)}))
        FROM (SELECT {key_list}, {', '.join(aggs)} FROM {{df}} GROUP BY {key_list})
        """,
    )


def split_skewness(clean: DataFrame) -> DataFrame:
    """Sample skewness of each metric per edition and checkpoint."""
    stats = _wide_to_long_agg(clean, {"n": "count({c})", "m2": "var_pop({c})", "g1": "skewness({c})"})
    return _sql(
        stats,
        """
        SELECT race, year, metric, checkpoint, n,
               CASE WHEN n >= 3 AND m2 > 0 THEN sqrt(n * (n - 1D)) / (n - 2D) * g1 END AS skewness
        FROM {df} WHERE n > 0
        """,
    )


def split_box_stats(clean: DataFrame) -> DataFrame:
    """Quartiles, whiskers and outlier counts per edition, metric and checkpoint.

    Exact percentiles keep one counter per distinct value (whole seconds or
    hundredths), so memory follows the value range, not the row count.
    """
    long = long_splits(clean)
    return _sql(
        long,
        """
        WITH q AS (
          SELECT race, year, metric, checkpoint, count(*) AS n,
                 percentile(value, array(0.25D, 0.5D, 0.75D)) AS qs
          FROM {df} GROUP BY race, year, metric, checkpoint),
        f AS (
          SELECT *, qs[0] AS q1, qs[1] AS median, qs[2] AS q3, qs[2] - qs[0] AS iqr,
                 qs[0] - 1.5D * (qs[2] - qs[0]) AS lo_fence, qs[2] + 1.5D * (qs[2] - qs[0]) AS hi_fence
          FROM q)
        SELECT /*+ BROADCAST(f) */ f.race, f.year, f.metric, f.checkpoint, f.n, f.q1, f.median, f.q3, f.iqr,
               min(CASE WHEN l.value >= f.lo_fence THEN l.value END) AS lower_whisker,
               max(CASE WHEN l.value <= f.hi_fence THEN l.value END) AS upper_whisker,
               count_if(l.value < f.lo_fence OR l.value > f.hi_fence) AS outliers
        FROM {df} l JOIN f
          ON l.race = f.race AND l.year = f.year AND l.metric = f.metric AND l.checkpoint = f.checkpoint
        GROUP BY f.race, f.year, f.metric, f.checkpoint, f.n, f.q1, f.median, f.q3, f.iqr
        """,
    )


def histogram(values: DataFrame, keys: list[str], bins: int) -> DataFrame:
    """Equal-width histogram of ``value`` per group between its min and max.

    All bins are listed, empty ones with 0; the last bin also holds the
    maximum; when min = max every value is in bin 1 and all edges equal min.
    """
    k = ", ".join(keys)
    on = " AND ".join(f"v.{c} <=> s.{c}" for c in keys)
    on2 = " AND ".join(f"g.{c} <=> c.{c}" for c in keys)
    return _sql(
        values,
        f"""
        WITH s AS (SELECT {k}, min(value) AS lo, max(value) AS hi FROM {{df}} GROUP BY {k}),
        b AS (
          SELECT /*+ BROADCAST(s) */ {', '.join('v.' + c for c in keys)},
                 CASE WHEN s.hi = s.lo THEN 1
                      ELSE least(CAST(floor({bins}D * (v.value - s.lo) / (s.hi - s.lo)) AS INT) + 1, {bins}) END AS bin
          FROM {{df}} v JOIN s ON {on}),
        c AS (SELECT {k}, bin, count(*) AS count FROM b GROUP BY {k}, bin),
        g AS (
          SELECT {k}, lo, hi, explode(sequence(1, {bins})) AS bin FROM s)
        SELECT {', '.join('g.' + c for c in keys)}, g.bin,
               g.lo + (g.bin - 1) * ((g.hi - g.lo) / {bins}D) AS bin_lo,
               g.lo + g.bin * ((g.hi - g.lo) / {bins}D) AS bin_hi,
               coalesce(c.count, 0L) AS count
        FROM g LEFT JOIN c ON {on2} AND g.bin = c.bin
        """,
    )


def density(values: DataFrame, keys: list[str], points: int = 200, bins: int = 50) -> DataFrame:
    """Gaussian kernel density on an even grid, scaled to a ``bins``-bin histogram.

    Values are first counted per distinct value, so the kernel sums run over
    distinct values times grid points, never over pairs of runners.
    """
    k = ", ".join(keys)
    on = " AND ".join(f"d.{c} <=> g.{c}" for c in keys)
    return _sql(
        values,
        f"""
        WITH s AS (
          SELECT {k}, count(*) AS n, stddev_samp(value) AS sd, min(value) AS lo, max(value) AS hi
          FROM {{df}} GROUP BY {k}),
        g AS (
          SELECT {k}, n, lo, hi, sd * power(n, -0.2D) AS h, p AS point,
                 lo + (p - 1) * (hi - lo) / {points - 1}D AS x
          FROM s LATERAL VIEW explode(sequence(1, {points})) t AS p
          WHERE n >= 2 AND sd > 0),
        d AS (SELECT {k}, value, count(*) AS w FROM {{df}} GROUP BY {k}, value)
        SELECT {', '.join('g.' + c for c in keys)}, g.point, g.x,
               sum(d.w * exp(-power(g.x - d.value, 2) / (2 * g.h * g.h))) / (g.n * g.h * sqrt(2 * pi())) AS density,
               sum(d.w * exp(-power(g.x - d.value, 2) / (2 * g.h * g.h))) / (g.n * g.h * sqrt(2 * pi()))
                 * g.n * (g.hi - g.lo) / {bins}D AS scaled
        FROM g JOIN d ON {on}
        GROUP BY {', '.join('g.' + c for c in keys)}, g.point, g.x, g.n, g.h, g.hi, g.lo
        """,
    )


def _category_curve(points: int, bins: int):
    def fit(counts: pd.DataFrame) -> pd.DataFrame:
        v, w = counts["v"].to_numpy(), counts["n"].to_numpy(dtype="float64")
        runners, lo, hi = w.sum(), counts["lo"].iat[0], counts["hi"].iat[0]
        if len(v) < 2:
            return pd.DataFrame(columns=CURVE_COLUMNS)
        spread = np.sqrt((w * (v - np.average(v, weights=w)) ** 2).sum() / (runners - 1))
        width = spread * runners**-0.2
        x = np.linspace(lo, hi, points)
        total = np.array([(w * np.exp(-(((at - v) / width) ** 2) / 2)).sum() for at in x])
        density = total / (runners * width * np.sqrt(2 * np.pi))
        density[density < 1e-12] = 0
        group = {c: counts[c].iat[0] for c in CURVE_COLUMNS[:6]}
        curve = {"x": x, "density": density, "scaled": density * runners * (hi - lo) / bins}
        return pd.DataFrame({**group, "point": np.arange(1, points + 1), "runners": int(runners), **curve})

    return fit


CURVE_SCHEMA = (
    "race string, year int, metric string, checkpoint string, dimension string, value string, point int, "
    "runners long, x double, density double, scaled double"
)
CURVE_COLUMNS = [c.split()[0] for c in CURVE_SCHEMA.split(", ")]


def split_density_by_category(runners: DataFrame, points: int = 200, bins: int = 50) -> DataFrame:
    """Density curves per gender, age band and runner tier over a shared range of values.

    Runners are first counted per distinct value. A task then works on the counts
    of one group, whose number follows the range of values and not the runners.
    """
    dimensions = ["gender", "age_cat", "runner_type"]
    counts = _sql(
        long_splits(runners, dimensions),
        f"""
        SELECT race, year, metric, checkpoint, {', '.join(dimensions)}, value AS v, count(*) AS n
        FROM {{df}} GROUP BY ALL
        """,
    )
    groups = _sql(
        counts,
        f"""
        WITH l AS (SELECT race, year, metric, checkpoint, min(v) AS lo, max(v) AS hi FROM {{df}} GROUP BY ALL),
        g AS (
          SELECT race, year, metric, checkpoint, v, n,
                 stack(3, {', '.join(f"'{d}', {d}" for d in dimensions)}) AS (dimension, value)
          FROM {{df}})
        SELECT /*+ BROADCAST(l) */ g.race, g.year, g.metric, g.checkpoint, dimension, value, v, lo, hi, sum(n) AS n
        FROM g JOIN l ON g.race = l.race AND g.year = l.year AND g.metric = l.metric AND g.checkpoint = l.checkpoint
        WHERE value IS NOT NULL GROUP BY ALL
        """,
    )
    return groups.groupBy(*CURVE_COLUMNS[:6]).applyInPandas(_category_curve(points, bins), CURVE_SCHEMA)


def split_histogram(clean: DataFrame, bins: int = 50) -> DataFrame:
    return histogram(long_splits(clean), GROUP, bins)


def split_density(clean: DataFrame) -> DataFrame:
    return density(long_splits(clean), GROUP)


def split_trend(clean: DataFrame) -> DataFrame:
    """Mean per checkpoint; for time, the mean spent on each segment."""
    means = _wide_to_long_agg(clean, {"mean": "avg({c})"})
    return _sql(
        means,
        """
        SELECT race, year, metric, checkpoint, position, mean,
               CASE WHEN metric <> 'time' THEN mean
                    WHEN position = 1 THEN mean
                    ELSE mean - lag(mean) OVER (PARTITION BY race, year, metric ORDER BY position) END AS value
        FROM {df}
        """,
    )


def split_trend_by_category(runners: DataFrame) -> DataFrame:
    """``split_trend`` per gender, age band and runner tier, in one pass.

    Grouping sets compute the three breakdowns in one aggregation.
    """
    aggs, structs = [], []
    for i, k in enumerate(CHECKPOINTS):
        for m in METRICS:
            c = f"{k}_{m}"
            aggs.append(f"avg(CAST({c} AS DOUBLE)) AS {c}__mean")
            structs.append(f"struct('{m}' AS metric, '{k}' AS checkpoint, {i + 1} AS position, {c}__mean AS mean)")
    return _sql(
        runners,
        f"""
        WITH g AS (
          SELECT race, year,
                 CASE WHEN grouping(gender) = 0 THEN 'gender'
                      WHEN grouping(age_cat) = 0 THEN 'age_cat' ELSE 'runner_type' END AS dimension,
                 coalesce(gender, age_cat, runner_type) AS value, {', '.join(aggs)}
          FROM {{df}}
          GROUP BY race, year, GROUPING SETS ((gender), (age_cat), (runner_type))),
        l AS (SELECT race, year, dimension, value, inline(array({', '.join(structs)})) FROM g WHERE value IS NOT NULL)
        SELECT race, year, dimension, value, metric, checkpoint, mean,
               CASE WHEN metric <> 'time' OR position = 1 THEN mean
                    ELSE mean - lag(mean) OVER (PARTITION BY race, year, dimension, value, metric ORDER BY position)
               END AS trend
        FROM l
        """,
    )


def validate_table(clean: DataFrame) -> DataFrame:
    """Per edition: exactly the eight standard bands and equal category counts."""
    bands = "array(" + ", ".join(f"'{b}'" for b in AGE_BANDS) + ")"
    return _sql(
        clean,
        f"""
        SELECT race, year, rows, missing_bands, extra_bands, null_bands, age_cat_n, gender_n, race_state_n,
               last_split_n,
               size(missing_bands) = 0 AND size(extra_bands) = 0 AND age_cat_n = gender_n
                 AND gender_n = race_state_n AND race_state_n = last_split_n AS valid
        FROM (
          SELECT race, year, count(*) AS rows,
                 array_sort(array_except({bands}, collect_set(age_cat))) AS missing_bands,
                 array_sort(array_except(collect_set(age_cat), {bands})) AS extra_bands,
                 count_if(age_cat IS NULL) AS null_bands, count(age_cat) AS age_cat_n, count(gender) AS gender_n,
                 count(race_state) AS race_state_n, count(last_split) AS last_split_n
          FROM {{df}} GROUP BY race, year)
        """,
    )


def split_violations(df: DataFrame) -> list[tuple[str, str, str]]:
    """(checkpoint, rule, SQL predicate) for every adjacent pair and rule."""
    out = []
    for i in range(1, len(CHECKPOINTS)):
        prev, cur = CHECKPOINTS[i - 1], CHECKPOINTS[i]
        dm = SEGMENT_DM[i]
        pace = (
            f"abs(bround(CAST({cur}_pace AS DECIMAL(20,6)) * {dm / 10000:.4f}BD, 0)"
            f" - rint(CAST({cur}_time AS DOUBLE) - CAST({prev}_time AS DOUBLE))) > 5"
        )
        order = f"rint(CAST({prev}_time AS DOUBLE)) >= rint(CAST({cur}_time AS DOUBLE))"
        out.append((cur, "pace", f"coalesce({pace}, false)"))
        out.append((cur, "order", f"coalesce({order}, false)"))
    return out


def validate_splits(df: DataFrame) -> DataFrame:
    """Runners breaking the pace or order rule per edition, checkpoint pair and rule."""
    checks = split_violations(df)
    aggs = ", ".join(f"count_if({p}) AS c{i}" for i, (_, _, p) in enumerate(checks))
    structs = ", ".join(f"struct('{k}' AS checkpoint, '{r}' AS rule, c{i} AS invalid)" for i, (k, r, _) in enumerate(checks))
    return _sql(
        df,
        f"SELECT race, year, inline(array({structs})) FROM (SELECT race, year, {aggs} FROM {{df}} GROUP BY race, year)",
    )


def invalid_runners(df: DataFrame) -> DataFrame:
    """Runners with at least one broken rule, and the list of (checkpoint, rule) broken."""
    checks = split_violations(df)
    items = ", ".join(f"CASE WHEN {p} THEN '{k}:{r}' END" for k, r, p in checks)
    return _sql(
        df,
        f"""
        SELECT race, year, idp, race_state, broken FROM (
          SELECT race, year, idp, race_state, filter(array({items}), x -> x IS NOT NULL) AS broken FROM {{df}})
        WHERE size(broken) > 0
        """,
    )


def missing_splits(df: DataFrame) -> DataFrame:
    """Runners with each split entirely missing, and with any split missing."""
    miss = {k: f"({k}_time IS NULL AND {k}_pace IS NULL AND {k}_speed IS NULL)" for k in CHECKPOINTS}
    aggs = [f"count_if({p}) AS {k}" for k, p in miss.items()]
    aggs.append(f"count_if({' OR '.join(miss.values())}) AS any_missing")
    structs = [f"struct('{k}' AS checkpoint, {k} AS missing)" for k in CHECKPOINTS]
    structs.append("struct('any' AS checkpoint, any_missing AS missing)")
    return _sql(
        df,
        f"SELECT race, year, inline(array({', '.join(structs)})) "
        f"FROM (SELECT race, year, {', '.join(aggs)} FROM {{df}} GROUP BY race, year)",
    )


def reach_position(last_split: str = "last_split") -> str:
    return f"array_position(array({', '.join(repr(x) for x in LABELS)}), {last_split})"


def dropout_hazard(clean: DataFrame) -> DataFrame:
    """Runners reaching each checkpoint, non-finishers stopping there, and the rate."""
    return _sql(
        clean,
        f"""
        WITH r AS (
          SELECT race, year, CAST({reach_position()} AS INT) AS reach, count(*) AS n,
                 count_if(race_state = 'Started') AS started
          FROM {{df}} GROUP BY race, year, 3),
        e AS (SELECT DISTINCT race, year FROM {{df}}),
        p AS (
          SELECT e.race, e.year, pos, element_at(array({', '.join(repr(c) for c in CHECKPOINTS)}), pos) AS checkpoint
          FROM e LATERAL VIEW explode(sequence(1, 10)) t AS pos)
        SELECT p.race, p.year, p.checkpoint, p.pos AS position,
               coalesce(sum(CASE WHEN r.reach >= p.pos THEN r.n END), 0L) AS reached,
               coalesce(sum(CASE WHEN r.reach = p.pos THEN r.started END), 0L) AS stopped,
               try_divide(coalesce(sum(CASE WHEN r.reach = p.pos THEN r.started END), 0),
                          sum(CASE WHEN r.reach >= p.pos THEN r.n END)) AS hazard
        FROM p LEFT JOIN r ON p.race = r.race AND p.year = r.year AND r.reach > 0
        GROUP BY p.race, p.year, p.checkpoint, p.pos
        """,
    )


def checkpoint_ranks(clean: DataFrame) -> DataFrame:
    """Place at every checkpoint within edition and gender, and places gained.

    Places come from counts per distinct time (a running sum over distinct
    times, not a sort of all runners), joined back to the runners.
    """
    before = ["CAST(NULL AS INT)", *(f"{k}_time" for k in CHECKPOINTS)]
    times = ", ".join(f"'{k}', {i + 1}, {k}_time, {before[i]}" for i, k in enumerate(CHECKPOINTS))
    return _sql(
        clean,
        f"""
        WITH l AS (
          SELECT * FROM (
            SELECT race, year, idp, gender, stack(10, {times}) AS (checkpoint, position, t, t_before) FROM {{df}})
          WHERE t IS NOT NULL),
        c AS (SELECT race, year, gender, position, t, count(*) AS n FROM l GROUP BY race, year, gender, position, t),
        p AS (
          SELECT race, year, gender, position, t,
                 1 + coalesce(sum(n) OVER (PARTITION BY race, year, gender, position ORDER BY t
                                          ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING), 0) AS place
          FROM c)
        SELECT l.race, l.year, l.idp, l.gender, l.checkpoint, CAST(l.t AS INT) AS `time`,
               CAST(p.place AS BIGINT) AS place, CAST(b.place - p.place AS BIGINT) AS gained
        FROM l JOIN p ON l.race = p.race AND l.year = p.year AND l.gender <=> p.gender
                     AND l.position = p.position AND l.t = p.t
        LEFT JOIN p b ON l.race = b.race AND l.year = b.year AND l.gender <=> b.gender
                     AND l.position = b.position + 1 AND l.t_before = b.t
        """,
    )


def weather_by_edition(weather: DataFrame) -> DataFrame:
    """One weather row per edition; editions whose rows differ get nulls."""
    cols = ["daily_min_c", "daily_max_c", "medium_temp_c", "avg_humidity", "avg_barometer", "avg_windspeed"]
    pick = ", ".join(f"CASE WHEN count(DISTINCT struct({', '.join(cols)})) = 1 THEN first({c}) END AS {c}" for c in cols)
    return weather.sparkSession.sql(
        f"SELECT marathon AS race, year, {pick} FROM {{w}} GROUP BY marathon, year", w=weather
    )


def edition_summary(clean: DataFrame, weather: DataFrame) -> DataFrame:
    return _sql(
        clean,
        """
        WITH s AS (
          SELECT race, year, count(*) AS runners, count_if(race_state = 'Finished') AS finishers,
                 count_if(race_state = 'Started') AS dnfs,
                 percentile(CASE WHEN race_state = 'Finished' THEN k_finish_time END, 0.5D) AS median_finish,
                 avg(CASE WHEN race_state = 'Finished' THEN k_finish_time END) AS mean_finish
          FROM {df} GROUP BY race, year)
        SELECT s.race, s.year, s.runners, s.finishers, s.dnfs, s.dnfs / s.runners AS dnf_rate,
               s.median_finish, s.mean_finish, w.medium_temp_c
        FROM s LEFT JOIN {w} w ON s.race = w.race AND s.year = w.year
        """,
        w=weather_by_edition(weather),
    )


def weather_effect(summary: DataFrame) -> DataFrame:
    return _sql(
        summary,
        """
        WITH known AS (
          SELECT medium_temp_c AS t, stack(2, 'dnf_rate', dnf_rate, 'median_finish', median_finish) AS (measure, v)
          FROM {df} WHERE medium_temp_c IS NOT NULL)
        SELECT m.measure, count(v) AS editions,
               CASE WHEN count(v) >= 3 AND stddev_pop(t) > 0 AND stddev_pop(v) > 0 THEN corr(t, v) END AS correlation
        FROM VALUES ('dnf_rate'), ('median_finish') AS m(measure)
        LEFT JOIN known ON known.measure = m.measure AND v IS NOT NULL
        GROUP BY m.measure
        """,
    )


def pacing_profile(clean: DataFrame) -> DataFrame:
    """Negative splits and the typical slowdown of each edition's finishers.

    Hardly two runners share a ratio, so the median is looked up by position in
    a sort that spreads an edition over many tasks.
    """
    ratios = clean.where("race_state = 'Finished' AND k_finish_time IS NOT NULL AND k_half_time > 0").selectExpr(
        "race", "year", "(k_finish_time - k_half_time) / CAST(k_half_time AS DOUBLE) AS ratio"
    )
    return _sql(
        dense_position(ratios, ["race", "year"], ["ratio"], "place"),
        """
        WITH s AS (
          SELECT race, year, count(*) AS finishers, count_if(ratio < 1) AS negative_splits, avg(ratio) AS mean_ratio
          FROM {df} GROUP BY race, year)
        SELECT /*+ BROADCAST(s) */ s.race, s.year, s.finishers, s.negative_splits,
               s.negative_splits / s.finishers AS negative_share, s.mean_ratio, avg(r.ratio) AS median_ratio
        FROM {df} r JOIN s ON r.race = s.race AND r.year = s.year
                          AND r.place BETWEEN (s.finishers + 1) DIV 2 AND s.finishers DIV 2 + 1
        GROUP BY s.race, s.year, s.finishers, s.negative_splits, s.mean_ratio
        """,
    )


def year_over_year(clean: DataFrame) -> DataFrame:
    return _sql(
        clean,
        """
        SELECT race, year, median_finish,
               lag(year) OVER w AS previous_year, lag(median_finish) OVER w AS previous_median,
               median_finish - lag(median_finish) OVER w AS change
        FROM (SELECT race, year, percentile(k_finish_time, 0.5D) AS median_finish FROM {df}
              WHERE race_state = 'Finished' AND k_finish_time IS NOT NULL GROUP BY race, year)
        WINDOW w AS (PARTITION BY race ORDER BY year)
        """,
    )


def top_finishers(clean: DataFrame, n: int = 10) -> DataFrame:
    """The ``n`` fastest finishers per edition and gender, ties by idp.

    ``row_number() <= n`` lets Spark keep only the top rows per group in each
    task before the shuffle (window group limit).
    """
    return _sql(
        clean,
        f"""
        SELECT race, year, gender, position, idp, k_finish_time FROM (
          SELECT race, year, gender, idp, k_finish_time,
                 row_number() OVER (PARTITION BY race, year, gender ORDER BY k_finish_time, idp) AS position
          FROM {{df}} WHERE race_state = 'Finished' AND k_finish_time IS NOT NULL AND gender IS NOT NULL)
        WHERE position <= {n}
        """,
    )


def approx_split_quantiles(clean: DataFrame, accuracy: int = 1000) -> DataFrame:
    """Approximate quantiles (rank error about 1/accuracy of n) per group."""
    qs = [0.1, 0.25, 0.5, 0.75, 0.9]
    arr = ", ".join(f"{q}D" for q in qs)
    return _sql(
        long_splits(clean),
        f"""
        SELECT race, year, metric, checkpoint, array({arr})[i] AS q, n, v AS value FROM (
          SELECT race, year, metric, checkpoint, count(*) AS n,
                 percentile_approx(value, array({arr}), {accuracy}) AS vals
          FROM {{df}} GROUP BY race, year, metric, checkpoint)
        LATERAL VIEW posexplode(vals) t AS i, v
        """,
    )


def runner_counts(runners: DataFrame, only_dnf: bool = False) -> DataFrame:
    """Runners per edition by tier, age band and gender in one grouping-sets pass."""
    name = "dnfs" if only_dnf else "runners"
    where = "WHERE race_state = 'Started'" if only_dnf else ""
    return _sql(
        runners,
        f"""
        WITH g AS (
          SELECT race, year,
                 CASE WHEN grouping(runner_type) = 0 THEN 'runner_type'
                      WHEN grouping(age_cat) = 0 THEN 'age_cat' ELSE 'gender' END AS dimension,
                 CASE WHEN grouping(runner_type) = 0 THEN runner_type
                      WHEN grouping(age_cat) = 0 THEN age_cat ELSE gender END AS value,
                 count(*) AS {name}
          FROM {{df}} {where}
          GROUP BY race, year, GROUPING SETS ((runner_type), (age_cat), (gender)))
        SELECT race, year, dimension, value, {name},
               CAST(row_number() OVER (PARTITION BY race, year, dimension
                                       ORDER BY {name} DESC, value ASC NULLS LAST) AS INT) AS rank
        FROM g
        """,
    )
