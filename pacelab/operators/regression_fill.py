"""Missing paces by round-robin regression.

Each pace is regressed on the other nine within its edition. A round needs only
sums of products per edition, which every task adds up over its own rows, so no
task ever holds an edition. The models are small (editions x paces x paces);
later rounds replay them on the stored rows instead of writing filled copies.

The penalty on the weights follows the data: noise and spread of the weights are
estimated from the same sums. An edition is done when its filled paces settle.
"""

from __future__ import annotations

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from pacelab.course import pace_cols
from pacelab.session import materialize

PACES = pace_cols()
WIDTH = len(PACES) + 1
MOST_ROUNDS = 10
#: Root mean square change of the filled scaled paces in one round below which an edition is done.
SETTLED = 1e-3
#: Keeps estimated precisions finite where a fit is perfect or all weights are zero.
TINY = 1e-6

Edition = tuple[str, int]
#: The weights of a round with the column that they fill, in the order of filling.
Round = list[tuple[int, np.ndarray]]
Models = dict[Edition, list[Round]]


def _editions(batch: pa.RecordBatch) -> dict[Edition, np.ndarray]:
    keys = pd.DataFrame({c: batch.column(c).to_pandas() for c in ("race", "year")})
    return keys.groupby(["race", "year"]).indices


def _paces(batch: pa.RecordBatch) -> np.ndarray:
    return np.column_stack([batch.column(c).to_numpy(zero_copy_only=False).astype(float) for c in PACES])


def replay(paces: np.ndarray, rounds: list[Round]) -> tuple[np.ndarray, float]:
    """Fill gaps with the median (0), then by each round's weights; adds a column of ones.

    Also returns the sum of squared changes that the last round made.
    """
    gaps = np.isnan(paces)
    rows = np.column_stack([np.where(gaps, 0.0, paces), np.ones(len(paces))])
    before = rows
    for weights in rounds:
        before = rows.copy()
        for c, w in weights:
            rows[gaps[:, c], c] = rows[gaps[:, c]] @ w
    return rows, float(((rows - before) ** 2).sum())


def ridge(sums: np.ndarray, c: int) -> np.ndarray:
    """Weights of column ``c`` on the others and the constant, from the sums of products of its rows.

    Weights are taken as normal around zero. Their precision and that of the noise
    are those that make the data most likely, found by turns with the weights.
    """
    weights, others, n = np.zeros(WIDTH), np.delete(np.arange(WIDTH - 1), c), sums[-1, -1]
    means = sums[-1] / n
    centred = sums - n * np.outer(means, means)
    target, spread = centred[others, c], centred[c, c]
    sizes, axes = np.linalg.eigh(centred[np.ix_(others, others)])
    sizes, along = np.maximum(sizes, 0.0), axes.T @ target
    noise, prior = n / (spread + TINY), 1.0
    found = np.zeros(len(others))
    for _ in range(300):
        last, found = found, noise * along / (noise * sizes + prior)
        free = (noise * sizes / (noise * sizes + prior)).sum()
        error = max(spread - 2 * found @ along + (sizes * found**2).sum(), 0.0)
        noise, prior = (max(n - free, 0.0) + TINY) / (error + TINY), (free + TINY) / (found @ found + TINY)
        if np.abs(found - last).max() < 1e-6:
            break
    weights[others] = axes @ found
    weights[-1] = means[c] - weights[others] @ means[others]
    return weights


def solve(products: np.ndarray) -> Round:
    """A round's weights for the columns that have values, those with the fewest gaps first."""
    seen = products[:, -1, -1]
    return [(int(c), ridge(products[c], c)) for c in np.argsort(-seen, kind="stable") if seen[c]]


def _products(models: Models, done: set[Edition]):
    def add_up(batches):
        sums: dict[Edition, np.ndarray] = {}
        for batch in batches:
            paces = _paces(batch)
            for edition, at in _editions(batch).items():
                if edition in done:
                    continue
                known = ~np.isnan(paces[at])
                rows, moved = replay(paces[at], models.get(edition, []))
                own = [(rows[known[:, c]].T @ rows[known[:, c]]).ravel() for c in range(len(PACES))]
                sums[edition] = sums.get(edition, 0) + np.concatenate([*own, [moved, (~known).sum()]])
        yield pa.RecordBatch.from_arrays(
            [
                pa.array([race for race, _ in sums], pa.string()),
                pa.array([int(year) for _, year in sums], pa.int32()),
                pa.array(list(sums.values()), pa.list_(pa.float64())),
            ],
            names=["race", "year", "products"],
        )

    return add_up


def _fill(models: Models, unseen: dict[Edition, np.ndarray]):
    def fill(batches):
        for batch in batches:
            paces = _paces(batch)
            for edition, at in _editions(batch).items():
                filled = replay(paces[at], models[edition])[0][:, :-1]
                paces[at] = np.where(np.isnan(paces[at]) & unseen[edition], np.nan, filled)
            columns = dict(zip(batch.schema.names, batch.columns))
            columns |= {c: pa.array(paces[:, i], from_pandas=True) for i, c in enumerate(PACES)}
            yield pa.RecordBatch.from_arrays(list(columns.values()), names=list(columns))

    return fill


def regression_fill(scaled: DataFrame) -> DataFrame:
    """Fill null scaled paces by regression on the runner's other paces.

    ``scaled`` has race, year and the ten scaled paces; all other columns are
    kept. Paces that are present never change. A pace that no runner of the
    edition has stays null. An empty table gives an empty result.
    """
    # In edition order a task meets few editions, so there are few sums to add.
    rows = materialize(scaled.repartitionByRange("race", "year", *PACES[:1]), "regression-input")
    narrow = rows.select("race", "year", *PACES)
    models: Models = {}
    unseen: dict[Edition, np.ndarray] = {}
    done: set[Edition] = set()
    for _ in range(MOST_ROUNDS):
        parts = narrow.mapInArrow(_products(models, done), "race string, year int, products array<double>")
        sums = parts.select("race", "year", F.posexplode("products").alias("i", "x")).groupBy("race", "year", "i").agg(F.sum("x").alias("x"))
        found = sums.toPandas().sort_values(["race", "year", "i"])
        for edition, own in found.groupby(["race", "year"]):
            *products, moved, gaps = own["x"].to_numpy()
            if edition in models and moved <= gaps * SETTLED**2:
                done.add(edition)
                continue
            products = np.reshape(products, (len(PACES), WIDTH, WIDTH))
            models[edition] = [*models.get(edition, []), solve(products)]
            unseen[edition] = products[:, -1, -1] == 0
        if len(done) == len(models):
            break
    return rows.mapInArrow(_fill(models, unseen), rows.schema)
