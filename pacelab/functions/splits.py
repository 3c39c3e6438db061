"""SQL expressions for split cells: expand, null out, parse, convert.

The builders return Spark SQL text over column names, so a projection of
thirty generated columns is one ``selectExpr`` call and stays a plain,
codegen-friendly expression (no Python UDF).
"""

from __future__ import annotations

from pacelab.course import LABELS

# Patterns end with \z, as $ would let a closing line break pass.
TIME_RE = r"^[0-9]{1,2}:[0-5][0-9]:[0-5][0-9]\\z"
PACE_RE = r"^[0-9]{2}:[0-5][0-9]\\z"
SPEED_RE = r"^([0-9]+([.][0-9]*)?|[.][0-9]+)\\z"

# Unit conversions from mile-based pages: pace divides by 1.609, speed
# multiplies by 1.60934. The two constants differ on purpose.
MILE_PACE_DIVISOR = "1.609D"
MILE_SPEED_FACTOR = "1.60934"


def lit(s: str) -> str:
    """A Spark SQL string literal."""
    return "'" + s.replace("\\", "\\\\").replace("'", "\\'") + "'"


def cell_parts(cell: str) -> str:
    """The untrimmed text parts of a ``time,pace,speed`` cell as an array.

    Deletes ``[ ] N n e`` and turns ``o`` into ``-`` (so ``None`` becomes
    ``-``), then splits at commas. A null cell gives null.
    """
    return f"split(translate({cell}, 'o[]Nne', '-'), ',')"


def expand_cell(cell: str) -> list[str]:
    """Time, pace and speed of a cell; null where it has no such part."""
    return [f"get({cell_parts(cell)}, {i})" for i in range(3)]


def null_sentinel(c: str) -> str:
    """Null a cell as a whole when it holds a hyphen, apostrophe or space."""
    return f"CASE WHEN NOT (contains({c}, '-') OR contains({c}, chr(39)) OR contains({c}, ' ')) THEN {c} END"


def parse_time(c: str) -> str:
    """``h:mm:ss`` or ``hh:mm:ss`` to whole seconds; hours are not wrapped.

    One anchored pattern validates the text; the fields are then substrings.
    """
    return (
        f"CASE WHEN {c} RLIKE '{TIME_RE}' THEN CAST(substring_index({c}, ':', 1) AS INT) * 3600"
        f" + CAST(substring({c}, -5, 2) AS INT) * 60 + CAST(substring({c}, -2, 2) AS INT) END"
    )


def parse_pace(c: str) -> str:
    """Five-character ``mm:ss`` to seconds, else the time rule, else null."""
    return (
        f"CASE WHEN {c} RLIKE '{PACE_RE}' THEN CAST(substring({c}, 1, 2) AS INT) * 60"
        f" + CAST(substring({c}, 4, 2) AS INT) ELSE {parse_time(c)} END"
    )


def parse_speed(c: str) -> str:
    """A decimal number to double; anything else (NaN included) to null."""
    return f"CASE WHEN {c} RLIKE '{SPEED_RE}' THEN try_cast({c} AS DOUBLE) END"


def mile_pace_to_km(p: str) -> str:
    """Seconds per mile to seconds per km, rounded half to even."""
    return f"CAST(rint({p} / {MILE_PACE_DIVISOR}) AS INT)"


def mph_to_kmh(s: str) -> str:
    """mph to km/h, rounded to 2 decimals half to even on the exact product; beyond ten digits on the double one."""
    exact = f"CAST(bround(try_cast({s} AS DECIMAL(20,10)) * {MILE_SPEED_FACTOR}BD, 2) AS DOUBLE)"
    return f"coalesce({exact}, rint({s} * {MILE_SPEED_FACTOR}D * 100D) / 100D)"


def speed_from_pace(pace: str) -> str:
    """km/h from s/km, rounded to 2 decimals half to even; null for pace 0."""
    return f"rint(try_divide(360000D, CAST({pace} AS DOUBLE))) / 100D"


def last_split_label(times: list[str]) -> str:
    """Label of the checkpoint with the largest time, first in course order on ties."""
    cells, labels = f"array({', '.join(times)})", ", ".join(map(lit, LABELS[: len(times)]))
    return f"get(array({labels}), CAST(array_position({cells}, array_max({cells})) AS INT) - 1)"


def state_from_last_split(last_split: str) -> str:
    return f"CASE WHEN {last_split} = 'Finish' THEN 'Finished' WHEN {last_split} IS NOT NULL THEN 'Started' END"
