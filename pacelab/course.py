"""The marathon course: checkpoints, segment lengths and labels.

Everything that iterates over checkpoints takes its names from here, so the
wide schema (``k_<checkpoint>_<metric>``) is generated, never typed by hand.
"""

from __future__ import annotations

# Checkpoint keys in course order.
CHECKPOINTS = ["k_5", "k_10", "k_15", "k_20", "k_half", "k_25", "k_30", "k_35", "k_40", "k_finish"]

# Length in km of the segment that ends at each checkpoint, in course order.
SEGMENT_KM = [5.0, 5.0, 5.0, 5.0, 1.0975, 3.9025, 5.0, 5.0, 5.0, 2.195]

# The same lengths in whole decimetres, for exact arithmetic.
SEGMENT_DM = [round(km * 10_000) for km in SEGMENT_KM]

# Labels the result pages show for each checkpoint, in course order.
LABELS = ["5K", "10K", "15K", "20K", "HALF", "25K", "30K", "35K", "40K", "Finish"]

METRICS = ["time", "pace", "speed"]

# The eight standard age bands of the clean table.
AGE_BANDS = ["18-39", "40-44", "45-49", "50-54", "55-59", "60-64", "65-69", "70+"]

RACES = ["London", "Hamburg", "Houston", "Stockholm", "Boston", "Chicago"]

MILE_RACES = ["Houston", "Boston"]

EDITION = ["race", "year"]
RUNNER = ["race", "year", "idp"]


def split_col(checkpoint: str, metric: str) -> str:
    return f"{checkpoint}_{metric}"


def split_cols(metrics=METRICS, checkpoints=CHECKPOINTS) -> list[str]:
    """Wide split column names, checkpoint-major: k_5_time, k_5_pace, ..."""
    return [split_col(c, m) for c in checkpoints for m in metrics]


def time_cols(checkpoints=CHECKPOINTS) -> list[str]:
    return [split_col(c, "time") for c in checkpoints]


def pace_cols(checkpoints=CHECKPOINTS) -> list[str]:
    return [split_col(c, "pace") for c in checkpoints]


def speed_cols(checkpoints=CHECKPOINTS) -> list[str]:
    return [split_col(c, "speed") for c in checkpoints]


def position(checkpoint: str) -> int:
    """1-based course position of a checkpoint."""
    return CHECKPOINTS.index(checkpoint) + 1


def band_column_name(prefix: str, value: str) -> str:
    """One-hot column name for a category value: '-' becomes '_', '+' '_plus'."""
    v = value.lower().replace("+", "_plus").replace("-", "_").replace(" ", "_")
    return f"{prefix}_{v}"
