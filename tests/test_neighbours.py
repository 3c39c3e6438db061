"""The neighbour search against plain comparison of all runners, on scaled paces drawn here."""

import numpy as np
import pytest

from pacelab.operators import neighbours


def runners(seed, n, digits):
    draw = np.random.default_rng(seed)
    paces = np.round(draw.normal(size=(n, 1)) + draw.normal(size=(n, 10)) * 0.3, digits)
    for i in range(0, n, 4):
        paces[i, draw.integers(0, 10) :] = np.nan
    for i in range(1, n, 40):
        paces[i, draw.integers(0, 10, 2)] = np.nan
    return paces, np.column_stack([draw.integers(-1, 2, n), draw.integers(-1, 5, n)])


def compare_all(receivers, donors, n_feat, k):
    (paces, codes), (others, other_codes), found = receivers, donors, set()
    for i, own in enumerate(paces):
        both = ~np.isnan(own) & ~np.isnan(others)
        squares = np.where(both, (own - others) ** 2, 0.0).sum(axis=1)
        for c in range(2):
            squares = squares + neighbours.category_distance(codes[i : i + 1, c], other_codes[:, c])[0]
        dist = n_feat / (both.sum(axis=1) + n_feat - 10) * squares
        order = np.argsort(dist, kind="stable")
        for c in np.flatnonzero(np.isnan(own)):
            found |= {(i, int(c), float(dist[j]), int(j)) for j in order[~np.isnan(others[order, c])][:k]}
    return found


@pytest.mark.parametrize("case", ["distinct", "ties", "copies", "a pace that nobody has"])
def test_same_donors_as_comparing_all(case):
    paces, codes = runners(1, 1500, 1 if case == "ties" else 6)
    if case == "copies":
        paces[600:], codes[600:] = paces[603], codes[603]
    if case == "a pace that nobody has":
        paces[:, 4] = np.nan
    some = np.flatnonzero(np.isnan(paces).any(axis=1))[:60]
    found = neighbours.nearest_donors(paces[some], codes[some], paces, codes, 17, 5)
    expected = compare_all((paces[some], codes[some]), (paces, codes), 17, 5)
    assert expected and set(zip(*(x.tolist() for x in found))) == expected


def test_few_donors_are_compared_in_a_large_edition():
    class Counted(list):
        read = 0

        def __getitem__(self, cell):
            Counted.read += 1
            return super().__getitem__(cell)

    draw = np.random.default_rng(2)
    paces, codes = draw.normal(size=(60_000, 1)) + draw.normal(size=(60_000, 10)) * 0.1, np.zeros((60_000, 2), int)
    group = neighbours.Donors(paces, codes, np.arange(len(paces)))
    group.cells = Counted(group.cells)
    receiver = paces[:1].copy()
    receiver[0, 6:] = np.nan
    dist, donor = group.nearest(receiver, codes[:1], 12, 5, np.array([np.inf]))
    assert donor[0, 0] == 0 and dist[0, 0] == 0
    assert Counted.read < len(group.cells) / 4
