"""Exact order statistics and power fits of many columns at once.

Both start from a table of the different values of each column with their
numbers, and proceed in rounds over it. In a round every task sums up its own
values into a few numbers per column, and the driver narrows down where to look
next. No task gathers the values of a column, however many of them differ.
"""

from __future__ import annotations

from collections.abc import Callable, Iterable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from pacelab.session import materialize

BINS = 1024
#: Powers tried for each column in a round.
POWERS = 33


def value_counts(df: DataFrame, columns: Iterable[str]) -> DataFrame:
    """How often each column ``c`` has each ``value`` (as a double), written once; nulls are left out.

    Times and paces are whole seconds, so a large table has few different ones.
    """
    columns = list(columns)
    items = ", ".join(f"'{c}', CAST(`{c}` AS DOUBLE)" for c in columns)
    long = df.selectExpr(f"stack({len(columns)}, {items}) AS (c, value)").where("value IS NOT NULL")
    return materialize(long.groupBy("c", "value").agg(F.count("*").alias("n")), "value-counts")


def _by_column(batch: pa.RecordBatch) -> Iterator[tuple[str, np.ndarray, np.ndarray]]:
    """Values and their numbers for each column in a batch of value counts."""
    codes = batch.column(0).dictionary_encode()
    values, n, at = batch.column(1).to_numpy(), batch.column(2).to_numpy(), codes.indices.to_numpy()
    for i, c in enumerate(codes.dictionary.to_pylist()):
        yield c, values[at == i], n[at == i]


def column_sums(counts: DataFrame, measures: dict[str, Callable[[np.ndarray, np.ndarray], np.ndarray]]) -> dict[str, np.ndarray]:
    """The sum of a measure (an array of numbers for values and how often each occurs) over each column."""

    def add(batches):
        sums: dict[str, np.ndarray] = {}
        for batch in batches:
            for c, values, n in _by_column(batch):
                sums[c] = sums.get(c, 0) + measures[c](values, n)
        yield pa.RecordBatch.from_arrays([pa.array(list(sums), pa.string()), pa.array(list(sums.values()), pa.list_(pa.float64()))], names=["c", "x"])

    parts = counts.where(F.col("c").isin(list(measures))).mapInArrow(add, "c string, x array<double>")
    rows = parts.select("c", F.posexplode("x")).groupBy("c", "pos").agg(F.sum("col").alias("x")).orderBy("pos").collect()
    return {c: np.array([r.x for r in rows if r.c == c]) for c in {r.c for r in rows}}


# --- order statistics ------------------------------------------------------------


def _ordered(values: np.ndarray) -> np.ndarray:
    """Integers in the order of the floats; the mapping is its own inverse on their bits."""
    bits = (values + 0.0).view(np.int64)
    return bits ^ ((bits >> 63) & np.int64(0x7FFFFFFFFFFFFFFF))


def _float(key: int) -> float:
    bits = np.array([key], dtype=np.int64)
    return float((bits ^ ((bits >> 63) & np.int64(0x7FFFFFFFFFFFFFFF))).view(np.float64)[0])


def _bins(counts: DataFrame, ranges: list[tuple[str, int, int]]) -> dict[int, list]:
    """Count, smallest and largest key of each bin that has values, for every range (column, low, high), in order."""

    def count(batches):
        found = []
        for batch in batches:
            for column, values, times in _by_column(batch):
                keys = _ordered(values)
                order = np.argsort(keys)
                keys, times = keys[order], times[order]
                for i, (c, low, high) in enumerate(ranges):
                    start, end = np.searchsorted(keys, low), np.searchsorted(keys, high, side="right")
                    if c != column or start == end:
                        continue
                    own, width = keys[start:end], np.uint64((high - low) // BINS + 1)
                    bins, first, n = np.unique((own.view(np.uint64) - np.uint64(low % 2**64)) // width, return_index=True, return_counts=True)
                    sums = np.add.reduceat(times[start:end], first)
                    found.append((np.full(len(bins), i), bins.astype(np.int64), sums, own[first], own[first + n - 1]))
        arrays = map(np.concatenate, zip(*found)) if found else [np.zeros(0, np.int64)] * 5
        yield pa.RecordBatch.from_arrays([pa.array(x, pa.int64()) for x in arrays], names=["i", "bin", "n", "low", "high"])

    parts = counts.where(F.col("c").isin([c for c, _, _ in ranges])).mapInArrow(count, "i long, bin long, n long, low long, high long")
    sums = parts.groupBy("i", "bin").agg(F.sum("n").alias("n"), F.min("low").alias("low"), F.max("high").alias("high"))
    out: dict[int, list] = {}
    for r in sums.orderBy("i", "bin").collect():
        out.setdefault(r.i, []).append((r.n, r.low, r.high))
    return out


def exact_percentiles(df: DataFrame, columns: Iterable[str], shares: Iterable[float]) -> dict[str, list[float] | None]:
    """Percentiles of each column with linear interpolation between neighbours; None for a column without values.

    Every round cuts the range around a wanted value into 1,024 bins, so a
    thousand million different values take about four rounds.
    """
    columns, shares = list(columns), list(shares)
    found = value_counts(df, columns)
    counts = dict.fromkeys(columns, 0) | {r.c: r.n for r in found.groupBy("c").agg(F.sum("n").alias("n")).collect()}
    # Each wanted rank: the range its value lies in, and how many values lie below that range.
    wanted = {}
    for c in columns:
        for rank in {int(s * (counts[c] - 1)) + up for s in shares for up in (0, 1) if counts[c]}:
            wanted[c, min(rank, counts[c] - 1)] = (-(2**63), 2**63 - 1, 0)
    while ranges := sorted({(c, low, high) for (c, _), (low, high, _) in wanted.items() if low < high}):
        bins = _bins(found, ranges)
        for (c, rank), (low, high, below) in wanted.items():
            if low < high:
                for n, first, last in bins[ranges.index((c, low, high))]:
                    if rank < below + n:
                        wanted[c, rank] = (first, last, below)
                        break
                    below += n
    out: dict[str, list[float] | None] = {}
    for c in columns:
        at = [s * (counts[c] - 1) for s in shares]
        value = lambda rank: _float(wanted[c, min(rank, counts[c] - 1)][0])
        between = lambda x: (1 - x % 1) * value(int(x)) + (x % 1) * value(int(x) + 1) if x % 1 else value(int(x))
        out[c] = [between(x) for x in at] if counts[c] else None
    return out


# --- powers ------------------------------------------------------------------------


def yeo_johnson(x: np.ndarray, power: float) -> np.ndarray:
    """The Yeo-Johnson transform, without standardising."""
    power = np.where(x < 0, 2 - power, power)
    logs = np.log1p(np.abs(x))
    safe = np.where(np.abs(power) < 1e-12, 1, power)
    return np.sign(x) * np.where(np.abs(power) < 1e-12, logs, np.expm1(safe * logs) / safe)


def _shape(x: np.ndarray, n: np.ndarray) -> np.ndarray:
    logs = n * np.log1p(np.abs(x))
    return np.array([n.sum(), n[x < 0].sum(), logs.sum(), (np.sign(x) * logs).sum()])


def _spread(shape: np.ndarray, powers: np.ndarray) -> Callable[[np.ndarray, np.ndarray], np.ndarray]:
    """Sums and sums of squares of the values transformed by each power.

    For values of one sign the common scale is taken out first: far from zero a
    transform with a negative power is constant to double precision, and its
    plain variance would be rounding noise.
    """
    n, negative, logs, _ = shape

    def measure(x: np.ndarray, times: np.ndarray) -> np.ndarray:
        with np.errstate(over="ignore", invalid="ignore"):
            if 0 < negative < n:
                psi = np.array([yeo_johnson(x, p) for p in powers])
            else:
                own = (2 - powers if negative else powers)[:, None]
                safe = np.where(np.abs(own) < 1e-12, 1, own)
                centred = np.log1p(np.abs(x)) - logs / n
                psi = np.where(np.abs(own) < 1e-12, centred, np.expm1(safe * centred) / safe)
            return np.concatenate([(psi * times).sum(axis=1), (psi**2 * times).sum(axis=1)])

    return measure


def _likelihoods(shape: np.ndarray, powers: np.ndarray, sums: np.ndarray) -> np.ndarray:
    n, negative, logs, signed = shape
    mean, square = np.split(sums / n, 2)
    with np.errstate(over="ignore", invalid="ignore", divide="ignore"):
        variance = square - mean**2
        shift = 0 if 0 < negative < n else 2 * (2 - powers if negative else powers) * logs / n
        found = (powers - 1) * signed - n / 2 * (shift + np.log(variance))
    return np.where(np.isfinite(found) & (variance > 0), found, -np.inf)


def fit_powers(counts: DataFrame, columns: Iterable[str]) -> dict[str, float]:
    """The most likely Yeo-Johnson power of some columns of ``value_counts``, which must hold different values.

    The range of powers grows until the best one lies inside it, then it narrows
    down; a parabola through the last three points gives the result.
    """
    columns = list(columns)
    shapes = column_sums(counts, dict.fromkeys(columns, _shape)) if columns else {}
    ranges, found = dict.fromkeys(columns, (-2.0, 2.0)), {}
    while ranges:
        grids = {c: np.linspace(*r, POWERS) for c, r in ranges.items()}
        sums = column_sums(counts, {c: _spread(shapes[c], grid) for c, grid in grids.items()})
        for c, grid in grids.items():
            likely = _likelihoods(shapes[c], grid, sums[c])
            i, (low, high) = int(np.argmax(likely)), ranges[c]
            step = grid[1] - grid[0]
            if i in (0, POWERS - 1) and high - low < 1e6:
                ranges[c] = (high - 8 * (high - low), high) if i == 0 else (low, low + 8 * (high - low))
            elif step < 1e-4 or i in (0, POWERS - 1):
                before, best, after = likely[max(i - 1, 0)], likely[i], likely[min(i + 1, POWERS - 1)]
                bend = before - 2 * best + after
                found[c] = float(grid[i] + (step * (before - after) / (2 * bend) if np.isfinite(bend) and bend < 0 else 0))
                del ranges[c]
            else:
                ranges[c] = (grid[i - 1], grid[i + 1])
    return found
