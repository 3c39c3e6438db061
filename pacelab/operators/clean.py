"""Per-race cleaning of the raw runner table into one typed table.

All six race profiles run in a single narrow projection chain: every step is
guarded by the races it applies to, and a dropping rule does not filter but
records itself in ``drop_reason`` unless an earlier rule already did. The
clean table keeps the rows without a reason; the audit counts the reasons.
No step shuffles, so cleaning is one fused stage after the join.

Per-race order of the steps (the relative order is what matters):

- London: parse, merge age bands, incomplete finishers, time-only splits, speed.
- Hamburg: parse, derive last split and state, incomplete finishers,
  time-only splits, decode age class, speed.
- Stockholm: parse, derive last split and state, incomplete finishers,
  time-only splits, age from birth year, minors, age band, speed.
- Boston: normalize state, snap mile splits, parse, mile units, merge age
  bands, incomplete finishers, time-only splits, speed.
- Chicago: parse, derive last split and state, incomplete finishers,
  time-only splits, excluded ages, merge age bands, speed.
- Houston: parse, mile units, excluded ages, merge age bands, excluded
  states, normalize state, incomplete finishers and time-only splits without
  k_20, derive last split (state kept), speed.

Every race starts with: null sentinels, non-starters, null keys.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from pacelab.course import CHECKPOINTS, METRICS, MILE_RACES, split_cols, speed_cols, time_cols
from pacelab.functions import recode
from pacelab.functions.recode import in_list
from pacelab.functions.splits import (
    last_split_label,
    mile_pace_to_km,
    mph_to_kmh,
    null_sentinel,
    parse_pace,
    parse_speed,
    parse_time,
    state_from_last_split,
)

SPLITS = split_cols()

CLEAN_COLUMNS = ["race", "year", "idp", "gender", "age_cat", "race_state", "last_split"] + SPLITS

# Dropping rules of each race, in the order they apply.
RULES = {
    "London": ["drop_non_starters", "drop_null_keys", "drop_incomplete_finishers", "drop_time_only_splits",
               "drop_implausible_speed"],
    "Hamburg": ["drop_non_starters", "drop_null_keys", "drop_incomplete_finishers", "drop_time_only_splits",
                "drop_implausible_speed"],
    "Stockholm": ["drop_non_starters", "drop_null_keys", "drop_incomplete_finishers", "drop_time_only_splits",
                  "drop_minors", "drop_implausible_speed"],
    "Boston": ["drop_non_starters", "drop_null_keys", "drop_incomplete_finishers", "drop_time_only_splits",
               "drop_implausible_speed"],
    "Chicago": ["drop_non_starters", "drop_null_keys", "drop_incomplete_finishers", "drop_time_only_splits",
                "drop_excluded_ages", "drop_implausible_speed"],
    "Houston": ["drop_non_starters", "drop_null_keys", "drop_excluded_ages", "drop_excluded_states",
                "drop_incomplete_finishers", "drop_time_only_splits", "drop_implausible_speed"],
}

# The speed limit in km/h above which a split is implausible.
SPEED_LIMIT_KMH = 24.0

# Scraped states that mean the runner never started, per race.
NOT_STARTED = {"London": "Not Started", "Boston": "not started"}


def _any(preds: list[str]) -> str:
    return "(" + " OR ".join(preds) + ")" if preds else "false"


def _race(*names: str) -> str:
    return f"race IN {in_list(list(names))}"


# --- rule predicates (SQL over the columns at that step) ---------------------


def non_starter(cells: str) -> str:
    """No value in the array ``cells``, or a scraped state that says so."""
    said = [f"(race = '{r}' AND race_state = '{s}')" for r, s in NOT_STARTED.items()]
    return f"(forall({cells}, x -> x IS NULL) OR {_any(said)})"


def null_keys() -> str:
    return "CASE WHEN race = 'Stockholm' THEN yob IS NULL OR gender IS NULL ELSE age_cat IS NULL OR gender IS NULL END"


def incomplete_finisher() -> str:
    """Finished rows with a null in any checked column (per-race columns)."""
    checks = ["gender IS NULL", "race_state IS NULL", "(age_cat IS NULL AND race <> 'Stockholm')",
              "(yob IS NULL AND race = 'Stockholm')", "(last_split IS NULL AND race <> 'Houston')"]
    k_20 = [c for c in SPLITS if c.startswith("k_20_")]
    checks.append(f"(race <> 'Houston' AND {_any([f'{c} IS NULL' for c in k_20])})")
    checks.append(f"exists(array({', '.join(c for c in SPLITS if c not in k_20)}), x -> x IS NULL)")
    return f"(race_state = 'Finished' AND {_any(checks)})"


def time_only_split() -> str:
    """Some checkpoint has a time but neither pace nor speed (Houston skips k_20)."""
    hits = []
    for k in CHECKPOINTS:
        hit = f"({k}_time IS NOT NULL AND {k}_pace IS NULL AND {k}_speed IS NULL"
        hit += " AND race <> 'Houston')" if k == "k_20" else ")"
        hits.append(hit)
    return _any(hits)


def implausible_speed(limit: float = SPEED_LIMIT_KMH) -> str:
    return f"greatest({', '.join(speed_cols())}) > {limit}D"


def excluded_age(races=None) -> str:
    parts = [f"(race = '{r}' AND age_cat IN {in_list(a)})" for r, a in recode.EXCLUDED_AGES.items()
             if races is None or r in races]
    return _any(parts)


def excluded_state() -> str:
    return f"(race = 'Houston' AND race_state IN {in_list(recode.EXCLUDED_STATES)})"


# --- single steps on their own -----------------------------------------------


def null_sentinels(df: DataFrame, cols: list[str] = SPLITS) -> DataFrame:
    return _select(df, {c: null_sentinel(c) for c in cols})


def parse_durations(df: DataFrame) -> DataFrame:
    typed = {}
    for k in CHECKPOINTS:
        typed[f"{k}_time"] = parse_time(f"{k}_time")
        typed[f"{k}_pace"] = parse_pace(f"{k}_pace")
        typed[f"{k}_speed"] = parse_speed(f"{k}_speed")
    return _select(df, typed)


def imperial_to_metric(df: DataFrame) -> DataFrame:
    """Convert paces and speeds to metric units (every row of ``df``)."""
    out = {}
    for k in CHECKPOINTS:
        out[f"{k}_pace"] = mile_pace_to_km(f"{k}_pace")
        out[f"{k}_speed"] = mph_to_kmh(f"{k}_speed")
    return _select(df, out)


def _select(df: DataFrame, replace: dict[str, str]) -> DataFrame:
    """One projection replacing (or adding) the given columns by SQL expressions."""
    exprs = [f"{replace[c]} AS {c}" if c in replace else f"`{c}`" for c in df.columns]
    exprs += [f"{e} AS {c}" for c, e in replace.items() if c not in df.columns]
    return df.selectExpr(*exprs)


# --- the whole chain ---------------------------------------------------------


class _Cols:
    """SQL expressions by column name, composed between projections.

    Steps rewrite expressions here; ``flush`` turns them into one
    ``selectExpr`` so later steps reference plain columns again.
    """

    def __init__(self, df: DataFrame):
        self.df = df
        self.e = {c: c for c in df.columns}

    def __getitem__(self, name: str) -> str:
        return self.e[name]

    def set(self, name: str, expr: str) -> None:
        self.e[name] = expr

    def drop_if(self, rule: str, pred: str) -> None:
        """Charge rows matching ``pred`` to ``rule`` unless already dropped."""
        self.e["drop_reason"] = f"coalesce({self.e['drop_reason']}, CASE WHEN {pred} THEN '{rule}' END)"

    def flush(self) -> DataFrame:
        self.df = self.df.selectExpr(*[f"{e} AS {n}" for n, e in self.e.items()])
        self.e = {c: c for c in self.df.columns}
        return self.df


def with_drop_reasons(raw: DataFrame) -> DataFrame:
    """Apply every race profile to the raw table, recording the first dropping rule.

    Returns all input rows with the clean columns, ``yob``, ``age`` and
    ``drop_reason`` (null for rows that survive). A few projections, no shuffle.
    """
    c = _Cols(
        raw.selectExpr(
            "race", "year", "idp", "gender", "age_cat", "race_state", "last_split", "yob", *SPLITS,
            "CAST(NULL AS STRING) AS drop_reason",
        )
    )

    # 1. Sentinels, then non-starters and null keys, for every race. Each
    # metric's ten cells form one array with one lambda: thirty expressions side
    # by side make a method that is too large for the JVM to compile.
    for m in METRICS:
        c.set(f"_{m}s", f"transform(array({', '.join(f'{k}_{m}' for k in CHECKPOINTS)}), x -> {null_sentinel('x')})")
    for s in SPLITS:
        del c.e[s]
    c.flush()
    c.drop_if("drop_non_starters", non_starter("concat(_times, _paces, _speeds)"))
    c.drop_if("drop_null_keys", null_keys())

    # 2. Boston state vocabulary and mile labels; parse; mile units.
    c.set("race_state", f"CASE WHEN race = 'Boston' THEN {recode.normalize_boston_state('race_state')} ELSE race_state END")
    c.set("last_split", f"CASE WHEN race = 'Boston' THEN {recode.snap_mile_split('last_split')} ELSE last_split END")
    mile = _race(*MILE_RACES)
    pace, speed = parse_pace("x"), parse_speed("x")
    lambdas = {
        "time": parse_time("x"),
        "pace": f"CASE WHEN {mile} THEN {mile_pace_to_km(pace)} ELSE {pace} END",
        "speed": f"CASE WHEN {mile} THEN {mph_to_kmh(speed)} ELSE {speed} END",
    }
    for m, body in lambdas.items():
        c.set(f"_{m}s", f"transform(_{m}s, x -> {body})")
    c.flush()
    for m in METRICS:
        for i, k in enumerate(CHECKPOINTS):
            c.set(f"{k}_{m}", f"_{m}s[{i}]")
        del c.e[f"_{m}s"]
    c.flush()

    # 3. Houston exclusions and recodes; London and Boston bands; derived splits.
    c.drop_if("drop_excluded_ages", excluded_age(["Houston"]))
    c.drop_if("drop_excluded_states", excluded_state())
    derived = last_split_label(time_cols())
    c.set("_derived_split", derived)
    c.set("age_cat", f"CASE WHEN {_race('Houston', 'London', 'Boston')} THEN {recode.merge_age_band('race', 'age_cat')}"
          " ELSE age_cat END")
    derive = _race("Hamburg", "Stockholm", "Chicago")
    c.set(
        "race_state",
        f"CASE WHEN race = 'Houston' THEN {recode.normalize_houston_state('race_state')}"
        f" WHEN {derive} THEN {state_from_last_split(derived)} ELSE race_state END",
    )
    c.set("last_split", f"CASE WHEN {derive} THEN {derived} ELSE last_split END")
    c.flush()

    # 4. Gaps, time-only splits; late recodes; minors, Chicago ages; speed.
    c.drop_if("drop_incomplete_finishers", incomplete_finisher())
    c.drop_if("drop_time_only_splits", time_only_split())
    years = recode.age_from_yob("yob", "year")
    c.set("age", f"CASE WHEN race = 'Stockholm' THEN {years} END")
    c.drop_if("drop_minors", f"(race = 'Stockholm' AND {years} < 18)")
    c.drop_if("drop_excluded_ages", excluded_age(["Chicago"]))
    c.drop_if("drop_implausible_speed", implausible_speed())
    c.set(
        "age_cat",
        f"CASE WHEN race = 'Hamburg' THEN {recode.decode_age_class('age_cat')}"
        f" WHEN race = 'Stockholm' THEN {recode.age_band(years)}"
        f" WHEN race = 'Chicago' THEN {recode.merge_age_band('race', 'age_cat')} ELSE age_cat END",
    )
    c.set("last_split", "CASE WHEN race = 'Houston' THEN _derived_split ELSE last_split END")
    del c.e["_derived_split"]
    return c.flush()


def kept_rows(judged: DataFrame) -> DataFrame:
    """The clean typed runner table: rows no rule dropped."""
    return judged.filter("drop_reason IS NULL").select(*CLEAN_COLUMNS)


def audit_rules_table(spark) -> DataFrame:
    """(race, step, rule) for every dropping rule in race order."""
    rows = [(race, i + 1, rule) for race, rules in RULES.items() for i, rule in enumerate(rules)]
    return spark.createDataFrame(rows, "race string, step int, rule string")


def cleaning_audit(reasons: DataFrame) -> DataFrame:
    """Rows entering, dropped per rule in order, and leaving, per edition.

    One aggregate over the reason column (tiny after map-side combine), then
    arithmetic on a table of at most editions x rules rows.
    """
    spark = reasons.sparkSession
    counts = reasons.groupBy("race", "year", "drop_reason").agg(F.count(F.lit(1)).alias("n"))
    rules = audit_rules_table(spark)
    return spark.sql(
        """
        WITH editions AS (SELECT race, year, sum(n) AS input FROM {counts} GROUP BY race, year),
        last_step AS (SELECT race, max(step) + 1 AS step FROM {rules} GROUP BY race),
        steps AS (
          SELECT e.race, e.year, r.step, r.rule, coalesce(c.n, 0) AS dropped, e.input
          FROM editions e JOIN {rules} r ON e.race = r.race
          LEFT JOIN {counts} c ON c.race = e.race AND c.year = e.year AND c.drop_reason = r.rule)
        SELECT race, year, 0 AS step, 'input' AS rule, 0L AS dropped, CAST(input AS BIGINT) AS remaining
        FROM editions
        UNION ALL
        SELECT race, year, step, rule, CAST(dropped AS BIGINT),
               CAST(input - sum(dropped) OVER (PARTITION BY race, year ORDER BY step
                                                ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS BIGINT)
        FROM steps
        UNION ALL
        SELECT e.race, e.year, l.step, 'output', 0L, CAST(coalesce(c.n, 0) AS BIGINT)
        FROM editions e JOIN last_step l ON e.race = l.race
        LEFT JOIN {counts} c ON c.race = e.race AND c.year = e.year AND c.drop_reason IS NULL
        """,
        counts=counts,
        rules=rules,
    )
