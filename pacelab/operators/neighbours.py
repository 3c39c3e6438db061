"""Exact nearest neighbours among runners with gaps, for one block of donors at a time.

Donors that know the same paces are split into cells of alike runners. A cell is
read only for receivers whose nearest donors so far are farther away than its
bounds, so a receiver is compared with few cells of a large block.
"""

from __future__ import annotations

import numpy as np

CELL = 256
RECEIVERS_AT_ONCE = 2048


def category_distance(receivers: np.ndarray, donors: np.ndarray) -> np.ndarray:
    """Squared distance of one-hot codes; a null (-1) has zeros only."""
    a, b = receivers[:, None], donors[None, :]
    return np.where(a == b, 0.0, (a >= 0).astype(float) + (b >= 0))


def cells(paces: np.ndarray, codes: np.ndarray, rows: np.ndarray) -> list[np.ndarray]:
    """Split ``rows`` by category, then at the median of the widest pace, until every cell is small."""
    found, left = [], [rows]
    while left:
        own = left.pop()
        if len(own) <= CELL:
            found.append(own)
            continue
        category = next((c for c in codes.T if (c[own] != c[own[0]]).any()), None)
        if category is not None:
            same = category[own] == category[own[0]]
            left += [own[same], own[~same]]
            continue
        spread = paces[own].std(axis=0) if paces.shape[1] else np.zeros(1)
        half = len(own) // 2
        order = np.argpartition(paces[own, spread.argmax()], half) if spread.any() else np.arange(len(own))
        left += [own[order[:half]], own[order[half:]]]
    return found


def _nearest_first(at: np.ndarray, dist: np.ndarray, donor: np.ndarray, k: int) -> np.ndarray:
    """Positions of the ``k`` nearest entries of every group ``at``; equal distances go by donor."""
    order = np.lexsort((donor, dist, at))
    at = at[order]
    starts = np.flatnonzero(np.r_[True, at[1:] != at[:-1]]) if len(at) else np.zeros(0, int)
    rank = np.arange(len(at)) - np.repeat(starts, np.diff(np.r_[starts, len(at)]))
    return order[rank < k]


class Donors:
    """Donors that know the same paces, in cells; ``rows`` are their positions in the block."""

    def __init__(self, paces: np.ndarray, codes: np.ndarray, rows: np.ndarray):
        self.paces, self.codes, self.known = paces, codes, ~np.isnan(paces[rows[0]])
        self.cells = cells(paces[:, self.known], codes, rows)
        self.low = np.array([paces[c].min(axis=0) for c in self.cells])
        self.high = np.array([paces[c].max(axis=0) for c in self.cells])
        self.alike = np.array([(codes[c] == codes[c[0]]).all(axis=0) for c in self.cells])
        self.first = np.array([codes[c[0]] for c in self.cells])

    def _bounds(self, paces: np.ndarray, codes: np.ndarray, both: np.ndarray) -> np.ndarray:
        """The least squared distance that a donor of each cell can have."""
        least = np.zeros((len(paces), len(self.cells)))
        for c in np.flatnonzero(both):
            x = paces[:, c, None]
            least += np.maximum(np.maximum(self.low[:, c] - x, x - self.high[:, c]), 0.0) ** 2
        for c in range(codes.shape[1]):
            least += np.where(self.alike[:, c], category_distance(codes[:, c], self.first[:, c]), 0.0)
        return least

    def nearest(self, paces: np.ndarray, codes: np.ndarray, n_feat: int, k: int, within: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Distances and positions of the ``k`` nearest donors of receivers that know the same paces.

        Donors farther than ``within`` may be left out; free places have an infinite distance.
        """
        both = self.known & ~np.isnan(paces[0])
        weight = n_feat / (both.sum() + n_feat - paces.shape[1])
        dist, donor = np.full((len(paces), k), np.inf), np.full((len(paces), k), -1)
        reach, least = within.copy(), weight * self._bounds(paces, codes, both)
        sizes = (paces[:, both] ** 2).sum(axis=1)
        home = least.argmin(axis=1)

        def read(cell: int, at: np.ndarray) -> None:
            rows = self.cells[cell]
            x, y = paces[np.ix_(at, both)], self.paces[np.ix_(rows, both)]
            own = (y**2).sum(axis=1)
            # Products of matrices are fast but inexact: they only choose whose distance is worth computing.
            near = sizes[at, None] + own - 2 * (x @ y.T)
            for c in range(codes.shape[1]):
                near += category_distance(codes[at, c], self.codes[rows[:1] if self.alike[cell, c] else rows, c])
            near *= weight
            limit = reach[at]
            if len(rows) > k and np.isinf(limit).any():
                limit = np.minimum(limit, np.partition(near, k - 1, axis=1)[:, k - 1])
            slack = 1e-12 * weight * (1 + sizes[at] + own.max())
            i, j = np.nonzero(near <= (limit + 2 * slack)[:, None])
            if not len(i):
                return
            i, j = at[i], rows[j]
            exact = np.where(both, (paces[i] - self.paces[j]) ** 2, 0.0).sum(axis=1)
            for c in range(codes.shape[1]):
                a, b = codes[i, c], self.codes[j, c]
                exact = exact + np.where(a == b, 0.0, (a >= 0).astype(float) + (b >= 0))
            exact = weight * exact
            changed = np.unique(i)
            i, exact, j = np.r_[i, np.repeat(changed, k)], np.r_[exact, dist[changed].ravel()], np.r_[j, donor[changed].ravel()]
            best = _nearest_first(i, exact, j, k).reshape(-1, k)
            dist[changed], donor[changed] = exact[best], j[best]
            reach[changed] = np.minimum(reach[changed], dist[changed, -1])

        by_home = np.argsort(home, kind="stable")
        for at in np.split(by_home, np.flatnonzero(np.diff(home[by_home])) + 1):
            read(home[at[0]], at)
        for cell in np.argsort(least.mean(axis=0)):
            at = np.flatnonzero((least[:, cell] <= reach * (1 + 1e-9)) & (home != cell))
            if len(at):
                read(cell, at)
        return dist, donor


def by_known_paces(paces: np.ndarray) -> list[np.ndarray]:
    """Positions of the rows that know the same paces, the largest group first."""
    pattern = ~np.isnan(paces) @ (1 << np.arange(paces.shape[1]))
    order = np.argsort(pattern, kind="stable")
    return sorted(np.split(order, np.flatnonzero(np.diff(pattern[order])) + 1), key=len, reverse=True)


def nearest_donors(
    receivers: np.ndarray, receiver_codes: np.ndarray, donors: np.ndarray, donor_codes: np.ndarray, n_feat: int, k: int
) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """For every null pace of the receivers, the ``k`` nearest donors that have it.

    Returns positions of receivers, columns, distances and positions of donors.
    Equal distances go to the donor that comes first.
    """
    groups = [Donors(donors, donor_codes, rows) for rows in by_known_paces(donors)]
    found = []
    for alike in by_known_paces(receivers):
        missing = np.isnan(receivers[alike[0]])
        for start in range(0, len(alike), RECEIVERS_AT_ONCE):
            rows = alike[start : start + RECEIVERS_AT_ONCE]
            reach = np.full((len(rows), len(missing)), np.inf)
            own = []
            for group in groups:
                served = np.flatnonzero(missing & group.known)
                if not len(served):
                    continue
                dist, donor = group.nearest(receivers[rows], receiver_codes[rows], n_feat, k, reach[:, served].max(axis=1))
                reach[:, served] = np.minimum(reach[:, served], dist[:, -1:])
                i, place = np.nonzero(donor >= 0)
                for c in served:
                    own.append((i, np.full(len(i), c), dist[i, place], donor[i, place]))
            if own:
                i, c, dist, donor = map(np.concatenate, zip(*own))
                best = _nearest_first(i * len(missing) + c, dist, donor, k)
                found.append((rows[i[best]], c[best], dist[best], donor[best]))
    none = np.zeros(0, int)
    return tuple(map(np.concatenate, zip(*found))) if found else (none, none, none.astype(float), none)
