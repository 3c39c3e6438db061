"""Delivered detail records held against what the stored pages show."""

from __future__ import annotations

from pyspark.sql import DataFrame

from pacelab.course import CHECKPOINTS, METRICS, RUNNER, split_cols
from pacelab.functions.splits import expand_cell, null_sentinel

TEXTS = ["race_state", "last_split", "age_cat", "yob"]
FIELDS = TEXTS + split_cols()


def _comparable(rows: DataFrame, prefix: str) -> DataFrame:
    """Split values without sentinels, other text trimmed; empty text is null."""
    texts = [f"nullif(trim({c}), '') AS {prefix}{c}" for c in TEXTS]
    return rows.selectExpr(*RUNNER, *texts, *[f"{null_sentinel(c)} AS {prefix}{c}" for c in split_cols()])


def compare_records(shown: DataFrame, delivered: DataFrame) -> DataFrame:
    """Per edition and field, how many runners have equal, missing and different values on both sides.

    ``shown`` has one row per runner with the texts of the 30 splits, ``delivered``
    one with a cell per checkpoint. Runners on one side only don't count.
    """
    cells = [f"{expand_cell(k)[i]} AS {k}_{m}" for k in CHECKPOINTS for i, m in enumerate(METRICS)]
    both = _comparable(shown, "p_").join(_comparable(delivered.selectExpr(*RUNNER, *TEXTS, *cells), "r_"), RUNNER)
    counts = []
    for f in FIELDS:
        tests = {
            "equal": f"p_{f} <=> r_{f}",
            "only_page": f"p_{f} IS NOT NULL AND r_{f} IS NULL",
            "only_record": f"p_{f} IS NULL AND r_{f} IS NOT NULL",
            "differ": f"p_{f} != r_{f}",
        }
        counts.append(f"struct('{f}' AS field, count(*) AS runners, " + ", ".join(f"count_if({t}) AS {n}" for n, t in tests.items()) + ")")
    return both.sparkSession.sql(
        f"SELECT race, year, inline(fields) FROM (SELECT race, year, array({', '.join(counts)}) AS fields FROM {{both}} GROUP BY race, year)",
        both=both,
    )
