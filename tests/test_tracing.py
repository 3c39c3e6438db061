"""Fates of runners, imputation counts, extraction checks, dropout factors and refreshed stores, on worked rows."""

import numpy as np
import pytest
from test_operators import CLEAN_SCHEMA, clean_row

from pacelab.course import CHECKPOINTS, split_cols
from pacelab.operators import factors, tracing, verification
from pacelab.plans import refresh
from pacelab.sources.tables import read_table
from pacelab.store import TableStore

KEYS = "race string, year int, idp string"


def test_every_runner_has_one_fate(spark):
    ids = ["listed", "fetched", "slow", "twice", "broken", "gap", "ok", None]
    year = {"gap": 2018}
    entries = spark.createDataFrame([("London", year.get(i, 2019), i) for i in ids if i != "fetched"], KEYS)
    records = spark.createDataFrame([("London", year.get(i, 2019), i) for i in ids if i not in ("listed", None)], KEYS)
    reasons = [("slow", "drop_implausible_speed"), ("twice", "drop_null_keys"), ("twice", None), ("broken", None), ("gap", None), ("ok", None)]
    judged = spark.createDataFrame([("London", year.get(i, 2019), i, r) for i, r in reasons], f"{KEYS}, drop_reason string")
    broken = spark.createDataFrame([("London", 2019, "broken", "k_10", "pace")], f"{KEYS}, checkpoint string, rule string")
    published = spark.createDataFrame([("London", 2019, True), ("London", 2018, False)], "race string, year int, written boolean")
    found = {r.idp: (r.fate, r.checkpoint) for r in tracing.trace_runners(entries, records, judged, broken, published).collect()}
    assert found == {
        "listed": ("no_details", None), "fetched": ("no_listing", None), "slow": ("drop_implausible_speed", None),
        "twice": ("published", None), "broken": ("validate_splits", "k_10"), "gap": ("not_published", None), "ok": ("published", None),
    }


def test_audit_of_imputed_rows_and_its_strict_mode(spark):
    rows = [
        (*clean_row("ok", year=2018), 0),
        (*clean_row("bad", k_5_time=1000, k_10_time=2506, k_10_pace=300), 3),
        (*clean_row("gap", state="Started", k_10_pace=None), 2),
    ]
    df = spark.createDataFrame(rows, f"{CLEAN_SCHEMA}, missing_paces int")
    audit = tracing.imputation_audit(df)
    found = {(r.year, r.race_state): r for r in audit.collect()}
    finished, started = found[2019, "Finished"], found[2019, "Started"]
    assert (finished.entered, finished.incomplete, finished.invalid, finished.kept) == (1, 1, 1, 0)
    assert started.filled + started.unfilled == 2 and started.unfilled > 0 and not started.strict_ok
    assert [(r.checkpoint, r.rule) for r in tracing.first_violation(df).collect()] == [("k_10", "pace")]
    with pytest.raises(ValueError, match="London 2019: 1 invalid"):
        tracing.require_complete(audit)


def test_fields_are_compared_after_sentinels(spark):
    shown = {"race": "A", "year": 2019, "idp": "1", "race_state": " Finished", "yob": "", "k_5_time": "0:25:00", "k_5_pace": "05:00"}
    names = ["race", "year", "idp", *verification.TEXTS, *split_cols()]
    page = spark.createDataFrame([tuple(shown.get(c) for c in names)], ", ".join(f"{c} {'int' if c == 'year' else 'string'}" for c in names))
    names = ["race", "year", "idp", *verification.TEXTS, *CHECKPOINTS]
    given = {"race": "A", "year": 2019, "idp": "1", "race_state": "Finished", "yob": "79", "k_5": "0:25:00,-,12.0"}
    record = spark.createDataFrame([tuple(given.get(c) for c in names)], ", ".join(f"{c} {'int' if c == 'year' else 'string'}" for c in names))
    found = {r.field: (r.equal, r.only_page, r.only_record, r.differ) for r in verification.compare_records(page, record).collect()}
    assert len(found) == 34
    assert found["race_state"] == found["k_5_time"] == found["k_10_time"] == (1, 0, 0, 0)
    assert found["k_5_pace"] == (0, 1, 0, 0) and found["k_5_speed"] == found["yob"] == (0, 0, 1, 0)


def test_dropout_factors_minimise_the_loss(spark):
    draw = np.random.default_rng(0)
    rows = [
        clean_row(str(i), race=race, state=str(draw.choice(["Finished", "Started"], p=[0.8, 0.2] if race == "London" else [0.6, 0.4])))
        for i, race in enumerate(["London", "Boston"] * 300)
    ]
    weather = spark.createDataFrame([("London", 2019, 10.0), ("Boston", 2019, 20.0)], "race string, year int, medium_temp double")
    found = {(r.factor, r.value): r for r in factors.dropout_factors(spark.createDataFrame(rows, CLEAN_SCHEMA), weather).collect()}
    assert found["race", "Boston"].odds_ratio * found["race", "London"].odds_ratio == pytest.approx(1)
    assert found["race", "Boston"].odds_ratio > 1 and found["temperature", "all"].runners == 600
    same = spark.createDataFrame([clean_row("1")], CLEAN_SCHEMA)
    assert factors.dropout_factors(same, weather).collect() == []


def test_refresh_writes_changed_editions_only(spark, small, tmp_path):
    store = TableStore(spark, str(tmp_path))
    entries, records, weather = (read_table(spark, small, t).where("true") for t in ("result_rows", "split_records", "race_weather"))
    entries, records = (df.where("race = 'Stockholm' OR (race = 'London' AND year = 2014)") for df in (entries, records))
    assert refresh.refresh(store, entries, records.where("race = 'London'"), weather) == [("London", 2014)]
    assert {v[0] for v in refresh.refresh(store, entries, records, weather)} == {"Stockholm"}
    assert refresh.refresh(store, entries, records, weather) == [] and store.version() == 2
    assert {p.values[0]: p.version for p in store.parts("clean_runners")} == {"London": 1, "Stockholm": 2}
    assert store.read("imputed_runners", race="London").count() > 0
    # Stockholm 2022 has no weather, so its extended rows hold nulls.
    assert ("Stockholm", 2022) not in {p.values[:2] for p in store.parts("extended_runners")}


def test_filters_on_violations_do_not_repeat_the_rules(spark):
    """Planning a filter that repeats all rules in each condition took all memory once a join followed."""
    rows = spark.createDataFrame([clean_row("r1")], CLEAN_SCHEMA)
    plan = tracing.first_violation(rows)._jdf.queryExecution().analyzed().toString()
    assert "Filter isnotnull(broken" in plan and "bround" not in plan
