"""Every race's cleaning on worked rows: one per rule that drops it, and some that stay."""

import pytest

from pacelab.course import CHECKPOINTS, split_cols
from pacelab.operators.assemble import RAW_COLUMNS
from pacelab.operators.clean import cleaning_audit, with_drop_reasons
from pacelab.session import stage

# A runner at 5:00 min/km and 12 km/h, which is 8:03 min/mile and 7.46 mph.
TIMES = ["0:25:00", "0:50:00", "1:15:00", "1:40:00", "1:45:29", "2:05:00", "2:30:00", "2:55:00", "3:20:00", "3:30:58"]
SECONDS = [1500, 3000, 4500, 6000, 6329, 7500, 9000, 10500, 12000, 12658]
USUAL = {
    "London": {"age_cat": "40-44", "race_state": "Finished", "last_split": "Finish"},
    "Hamburg": {"age_cat": "M45 1974-1978"},
    "Stockholm": {"yob": "79"},
    "Boston": {"age_cat": "40-44", "race_state": "finished", "last_split": "Finish"},
    "Chicago": {"age_cat": "40-44"},
    "Houston": {"age_cat": "40-44", "race_state": "Finished"},
}
NO_SPLITS = dict.fromkeys(split_cols(), "-")


def until(checkpoint):
    """Nothing recorded after a checkpoint."""
    return {f"{k}_{m}": "-" for k in CHECKPOINTS[CHECKPOINTS.index(checkpoint) + 1 :] for m in ("time", "pace", "speed")}


def raw(race, **changes):
    pace, speed = ("08:03", "7.46") if race in ("Boston", "Houston") else ("05:00", "12.0")
    row = {"race": race, "year": 2019, "gender": "M", **USUAL[race]}
    for k, t in zip(CHECKPOINTS, TIMES):
        row |= {f"{k}_time": t, f"{k}_pace": pace, f"{k}_speed": speed}
    return row | changes


DNF = {"race_state": "Started", "last_split": "30K", **until("k_30")}
ONLY_TIME = {"k_25_pace": "-", "k_25_speed": "-"}

# Race, changes to its usual row, and the rule that drops it.
DROPPED = [
    ("London", {"race_state": "Not Started"}, "drop_non_starters"),
    ("Boston", {"race_state": "not started"}, "drop_non_starters"),
    *[(race, NO_SPLITS, "drop_non_starters") for race in USUAL],
    *[(race, {"gender": None}, "drop_null_keys") for race in USUAL],
    ("London", {"age_cat": None}, "drop_null_keys"),
    ("Stockholm", {"yob": None}, "drop_null_keys"),
    *[(race, {"k_25_speed": "-"}, "drop_incomplete_finishers") for race in USUAL],
    ("London", {"last_split": None}, "drop_incomplete_finishers"),
    ("London", {"k_20_pace": "5 00"}, "drop_incomplete_finishers"),
    *[(race, DNF | ONLY_TIME, "drop_time_only_splits") for race in USUAL if race != "Houston"],
    ("Houston", DNF | ONLY_TIME | {"race_state": "DNF"}, "drop_time_only_splits"),
    ("Stockholm", {"yob": "02"}, "drop_minors"),
    *[("Chicago", {"age_cat": a}, "drop_excluded_ages") for a in ("W-15", "M-15", "19 and under")],
    *[("Houston", {"age_cat": a}, "drop_excluded_ages") for a in ("12-15", "16-19", "Elites")],
    *[
        ("Houston", {"race_state": s}, "drop_excluded_states")
        for s in ("Other", "DQ - No Reason Was Given", "DQ - SWITCH from HALF to MARA", "DQ - missing split")
    ],
    ("London", {"k_5_speed": "24.01"}, "drop_implausible_speed"),
    ("Boston", {"k_5_speed": "14.92"}, "drop_implausible_speed"),
]

# Race, changes to its usual row, and what the clean row then holds.
KEPT = [
    ("London", {}, {"age_cat": "40-44", "race_state": "Finished", "last_split": "Finish"}),
    ("London", {"k_5_speed": "24.0"}, {"k_5_speed": 24.0}),
    *[("London", {"age_cat": a}, {"age_cat": "70+"}) for a in ("70-74", "75-79", "80+", "80-84", "85+")],
    ("London", DNF, {"race_state": "Started", "last_split": "30K", "k_30_time": 9000, "k_35_time": None}),
    ("Hamburg", {}, {"age_cat": "45-49", "race_state": "Finished", "last_split": "Finish"}),
    ("Hamburg", until("k_half"), {"race_state": "Started", "last_split": "HALF"}),
    ("Stockholm", {}, {"age_cat": "40-44", "race_state": "Finished"}),
    ("Stockholm", {"yob": "01"}, {"age_cat": "18-39"}),
    ("Stockholm", {"yob": "49"}, {"age_cat": "70+"}),
    ("Boston", {}, {"race_state": "Finished", "k_5_pace": 300, "k_5_speed": 12.01}),
    ("Boston", DNF | {"race_state": "Did Not Finish", "last_split": "21 Miles"}, {"race_state": "Started", "last_split": "30K"}),
    ("Chicago", {"age_cat": "25-29"}, {"age_cat": "18-39", "last_split": "Finish"}),
    ("Chicago", {"age_cat": "80+"}, {"age_cat": "70+"}),
    ("Houston", {"k_20_time": "-", "k_20_pace": "-", "k_20_speed": "-"}, {"k_20_time": None, "last_split": "Finish"}),
    ("Houston", {"race_state": "DQ - Over 6h", "age_cat": "35-39"}, {"race_state": "Finished", "age_cat": "18-39"}),
    ("Houston", DNF | {"race_state": "DNF"}, {"race_state": "Started", "last_split": "30K", "k_5_pace": 300}),
]


@pytest.fixture(scope="module")
def judged(spark):
    rows = [raw(race, **changes) for race, changes, _ in DROPPED + KEPT]
    values = [tuple(str(i) if c == "idp" else row.get(c) for c in RAW_COLUMNS) for i, row in enumerate(rows)]
    schema = ", ".join(f"{c} {'int' if c == 'year' else 'string'}" for c in RAW_COLUMNS)
    return stage(with_drop_reasons(spark.createDataFrame(values, schema)), "judged")


def test_each_rule_drops_its_rows(judged):
    found = {int(r.idp): r.drop_reason for r in judged.collect()}
    expected = [rule for *_, rule in DROPPED] + [None] * len(KEPT)
    assert {i: (expected[i], found[i]) for i in found if found[i] != expected[i]} == {}


def test_kept_rows_hold_typed_values(judged):
    found = {int(r.idp): r for r in judged.collect()}
    for i, (race, changes, expected) in enumerate(KEPT, len(DROPPED)):
        assert {c: found[i][c] for c in expected} == expected, (race, changes)
    assert [found[len(DROPPED)][f"{k}_time"] for k in CHECKPOINTS] == SECONDS


def test_audit_lists_rules_in_order(judged):
    audit = cleaning_audit(judged.where("race = 'Houston'")).orderBy("step").collect()
    assert [(r.rule, r.dropped, r.remaining) for r in audit] == [
        ("input", 0, 14),
        ("drop_non_starters", 1, 13),
        ("drop_null_keys", 1, 12),
        ("drop_excluded_ages", 3, 9),
        ("drop_excluded_states", 4, 5),
        ("drop_incomplete_finishers", 1, 4),
        ("drop_time_only_splits", 1, 3),
        ("drop_implausible_speed", 0, 3),
        ("output", 0, 3),
    ]
