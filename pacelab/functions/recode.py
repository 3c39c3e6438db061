"""Category recodes as SQL expressions: states, split labels, age classes, tiers."""

from __future__ import annotations

from pacelab.functions.splits import lit

# Boston's scraped non-finish states.
BOSTON_DNF_STATES = ["Did Not Finish", "Did not finish"]

# Houston's scraped states that map onto the shared vocabulary.
HOUSTON_STATE_MAP = {"DNF": "Started", "DQ - Over 6h": "Finished"}

# Boston's mile-based last-split labels and the course checkpoint each snaps to.
MILE_SPLIT_MAP = {"20 Miles": "30K", "21 Miles": "30K", "23 Miles": "35K", "24 Miles": "35K", "25.2 Miles": "40K"}

# Fine age classes folded into 70+, per race.
SENIOR_BANDS = {
    "London": ["70-74", "75-79", "80+", "80-84", "85+"],
    "Boston": ["70-74", "75-79", "80+"],
    "Chicago": ["70-74", "75-79", "80+"],
    "Houston": ["70-74", "75-79", "80+"],
}

# Fine age classes folded into 18-39, per race.
OPEN_BANDS = {
    "Chicago": ["20-24", "25-29", "30-34", "35-39"],
    "Houston": ["20-24", "25-29", "30-34", "35-39"],
}

# Age classes removed from the clean table, per race.
EXCLUDED_AGES = {
    "Chicago": ["W-15", "M-15", "19 and under"],
    "Houston": ["12-15", "16-19", "Elites"],
}

# Houston states removed from the clean table.
EXCLUDED_STATES = ["Other", "DQ - No Reason Was Given", "DQ - SWITCH from HALF to MARA", "DQ - missing split"]

# Token of a Hamburg coded age class: two digits after a space or word
# character and before a space or colon, or a whitespace between H and 1.
HAMBURG_TOKEN_RE = r"(?<=[ \w])\d{2}(?=[ :])|(?<=H)\s(?=1)"

# Hamburg token to band: open classes, then five-year bands, then 70+.
HAMBURG_OPEN_TOKENS = [" ", "20", "U20", "30", "35", "JA"]
HAMBURG_BAND_TOKENS = {"40": "40-44", "45": "45-49", "50": "50-54", "55": "55-59", "60": "60-64", "65": "65-69"}
HAMBURG_SENIOR_TOKENS = ["70", "75", "80", "85"]

# Runner tiers by finish seconds: upper bound (inclusive) and name.
RUNNER_TIERS = [(8940, "elite"), (10740, "sub-elite"), (15240, "recreational-fast"), (19740, "recreational-slow")]
SLOWEST_TIER = "occasional"


def in_list(values: list[str]) -> str:
    return "(" + ", ".join(lit(v) for v in values) + ")"


def capitalize(c: str) -> str:
    """First character upper-cased, the rest lower-cased (not title case)."""
    return f"concat(upper(substring({c}, 1, 1)), lower(substring({c}, 2)))"


def normalize_boston_state(state: str) -> str:
    dnf = in_list(BOSTON_DNF_STATES)
    return capitalize(f"CASE WHEN {state} IN {dnf} THEN 'Started' ELSE {state} END")


def normalize_houston_state(state: str) -> str:
    whens = " ".join(f"WHEN {state} = {lit(k)} THEN {lit(v)}" for k, v in HOUSTON_STATE_MAP.items())
    return f"CASE {whens} ELSE {state} END"


def normalize_state(race: str, state: str) -> str:
    return (
        f"CASE WHEN {race} = 'Boston' THEN {normalize_boston_state(state)}"
        f" WHEN {race} = 'Houston' THEN {normalize_houston_state(state)} ELSE {state} END"
    )


def snap_mile_split(last_split: str) -> str:
    whens = " ".join(f"WHEN {last_split} = {lit(k)} THEN {lit(v)}" for k, v in MILE_SPLIT_MAP.items())
    return f"CASE {whens} ELSE {last_split} END"


def merge_age_band(race: str, age: str) -> str:
    whens = []
    for r, bands in SENIOR_BANDS.items():
        whens.append(f"WHEN {race} = {lit(r)} AND {age} IN {in_list(bands)} THEN '70+'")
    for r, bands in OPEN_BANDS.items():
        whens.append(f"WHEN {race} = {lit(r)} AND {age} IN {in_list(bands)} THEN '18-39'")
    return f"CASE {' '.join(whens)} ELSE {age} END"


def hamburg_token(label: str) -> str:
    return f"coalesce(regexp_substr({label}, {lit(HAMBURG_TOKEN_RE)}), {label})"


def decode_age_class(label: str) -> str:
    """Band of a Hamburg coded age class; the repeated token is computed once
    by subexpression elimination."""
    t = hamburg_token(label)
    whens = [f"WHEN {t} IN {in_list(HAMBURG_OPEN_TOKENS)} THEN '18-39'"]
    whens += [f"WHEN {t} = {lit(k)} THEN {lit(v)}" for k, v in HAMBURG_BAND_TOKENS.items()]
    whens.append(f"WHEN {t} IN {in_list(HAMBURG_SENIOR_TOKENS)} THEN '70+'")
    return f"CASE {' '.join(whens)} ELSE {t} END"


def age_from_yob(yob: str, year: str) -> str:
    """Age at the race from a one- or two-digit birth year."""
    y = f"try_cast({yob} AS INT)"
    birth = f"CASE WHEN {y} <= {year} % 100 THEN {y} + 2000 ELSE {y} + 1900 END"
    return f"CASE WHEN {yob} RLIKE '^[0-9]{{1,2}}\\\\z' THEN {year} - ({birth}) END"


def age_band(age: str) -> str:
    """18-39, five-year bands to 69, 70+; under 18 the age itself as text."""
    whens = [f"WHEN {age} < 18 THEN CAST({age} AS STRING)", f"WHEN {age} <= 39 THEN '18-39'"]
    whens += [f"WHEN {age} <= {lo + 4} THEN '{lo}-{lo + 4}'" for lo in range(40, 70, 5)]
    whens.append(f"WHEN {age} IS NOT NULL THEN '70+'")
    return f"CASE {' '.join(whens)} END"


def runner_type(finish_seconds: str) -> str:
    """Performance tier from finish seconds; contiguous bounds, null gives null."""
    whens = [f"WHEN {finish_seconds} <= {b} THEN '{n}'" for b, n in RUNNER_TIERS]
    whens.append(f"WHEN {finish_seconds} IS NOT NULL THEN '{SLOWEST_TIER}'")
    return f"CASE {' '.join(whens)} END"
