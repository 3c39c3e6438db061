"""Packing, lexical search and centroid clustering against brute-force versions, on small rows that include odd ones."""

import hashlib
import itertools
import math
import os
import random
import re
import zlib
from collections import Counter

import numpy as np
import pytest

from pacelab.llm.centroids import CentroidIndex, cluster_vectors
from pacelab.llm.lexical_search import QueryTile, ranked_documents
from pacelab.llm.packing import Layout, packed_pieces

WORD_VOCABULARY = os.path.join(os.environ.get("TOKENIZER_DIR", ""), "word_bpe_49k.json")
SCHEMA = "doc_id long, text string, rank int, cluster string"


def invented(draw: random.Random, n: int) -> str:
    """Made-up words in made-up order."""
    parts = ["ta", "Ri", "mo", "né", "sul", "ka", "1", "'s", ".", "-"]
    return " ".join("".join(draw.choice(parts) for _ in range(draw.randint(1, 4))) for _ in range(n))


# Texts made up for the tests: accents, joined marks, special strings, other scripts and unusual blanks.
ODD = [
    None, "", "   ", "word", "Don't ('s) ''s", "x" * 3000, "a<|endoftext|>b <|ENDOFTEXT|>", "été Å İx",
    "…—.“a” 漢字 ไทย　z y 12,5", "a\x00b\x1cc", "ﬁ ½ ª × ÷", "İstanbul 'S 'LL",
]


@pytest.fixture(scope="module")
def texts():
    draw = random.Random(3)
    made = [invented(draw, draw.choice([2, 9, 40, 150])) for _ in range(60)]
    return [*ODD, *made, *made[:8], made[0], invented(draw, 1500)]


@pytest.fixture(scope="module")
def documents(spark, texts):
    rows = [(i, t, 1, "x") for i, t in enumerate(texts)]
    return spark.createDataFrame([*rows, rows[20], rows[-1]], SCHEMA)


@pytest.fixture(scope="module")
def nothing(spark):
    return spark.createDataFrame([], SCHEMA)


@pytest.mark.parametrize("window", [64, 4096])
def test_packed_sequences_hold_every_token_once(documents, texts, window):
    from tokenizers import Tokenizer

    encode = Tokenizer.from_file(WORD_VOCABULARY).encode
    ids = {i: np.array([*encode(t or "", add_special_tokens=False).ids, 2], dtype="<u4") for i, t in enumerate(texts)}
    pieces = packed_pieces(documents, WORD_VOCABULARY, window=window).collect()
    covered = Counter()
    for p in pieces:
        own = ids[p.doc_id]
        assert p.doc_tokens == len(own)
        assert p.ids_crc32 == zlib.crc32(own[p.start : p.start + p.length])
        covered.update((p.doc_id, at) for at in range(p.start, p.start + p.length))
    copies = Counter({i: 1 for i in ids}) + Counter([20, len(texts) - 1])
    assert covered == {(i, at): copies[i] for i, own in ids.items() for at in range(len(own))}
    lengths = []
    for _, group in itertools.groupby(sorted(pieces, key=lambda p: (p.sequence_id, p.offset)), lambda p: p.sequence_id):
        at = 0
        for p in group:
            assert p.offset == at
            at += p.length
        lengths.append(at)
    short = [n for n in lengths if n != window]
    assert max(lengths) <= window and len(short) == len(set(short)) and all(n & (n - 1) == 0 for n in short)


def test_most_documents_stay_whole():
    draw = np.random.default_rng(5)
    histogram = np.bincount(np.minimum(draw.lognormal(5.5, 1, 40_000), 4095).astype(int), minlength=4096)
    histogram[1000] += 15_000  # one length that a quarter of all documents have
    layout = Layout(histogram, 4096)
    lengths = np.repeat(np.arange(1, 4096), histogram[1:])
    ranks = np.concatenate([np.arange(n) for n in histogram[1:]])
    address = layout.addresses(lengths, ranks)
    order = np.argsort(address)
    ends = address[order] + lengths[order]
    assert address[order[0]] == 0 and (address[order][1:] == ends[:-1]).all()
    _, _, room = layout.sequences(address)
    assert (room < lengths).mean() < 0.12


def test_packing_nothing(nothing):
    assert packed_pieces(nothing, WORD_VOCABULARY).collect() == []


def terms(text):
    return re.findall("[^\x00-\x2f\x3a-\x40\x5b-\x60\x7b-\x7f]+", (text or "").translate({c: c + 32 for c in range(65, 91)}))


def brute_force_ranks(docs, items, top=10):
    counts = {i: Counter(terms(t)) for i, t in docs if terms(t)}
    n_docs, n_terms = len(counts), sum(sum(c.values()) for c in counts.values())
    holding = Counter(t for c in counts.values() for t in c)
    out = []
    for item_id, text in items:
        scored = []
        for doc_id, c in counts.items():
            m = 25 + 75 * sum(c.values()) * n_docs // n_terms
            weight = lambda t: math.floor(1000 * math.log((2 * n_docs + 2) / (2 * holding[t] + 1)))
            score = sum(weight(t) * (10**9 * c[t] // (1000 * c[t] + 8 * m)) for t in terms(text) if t in c)
            if score > 0:
                scored.append((-score, doc_id))
        out += [(item_id, r, d, -s) for r, (s, d) in enumerate(sorted(scored)[:top], 1)]
    return sorted(out)


def test_ranked_documents_match_all_scores(spark, texts, nothing):
    docs = list(enumerate(texts))
    items = [(i, t) for i, t in enumerate([*texts[:25], texts[40] + " " + texts[41], "ta " * 5000, "unseen", texts[30]])]
    items += [(3, "word"), (None, "word")]
    documents = spark.createDataFrame([(i, t, 1, "x") for i, t in docs], SCHEMA).repartition(3)
    wanted = spark.createDataFrame([(*i, 1) for i in items], "item_id long, text string, score int")
    found = [tuple(r) for r in ranked_documents(documents, wanted).collect()]
    key = lambda r: (r[0] is None, r[0] or 0, *r[1:])
    known = brute_force_ranks(docs, [(-1 if i is None else i, t) for i, t in items])
    assert sorted(found, key=key) == sorted(((None if i == -1 else i, *r) for i, *r in known), key=key)
    assert ranked_documents(nothing, wanted).collect() == []
    assert ranked_documents(documents, wanted.limit(0)).collect() == []


def test_large_weights_are_added_exactly():
    """Query weights beyond what one float product can hold exactly."""
    queries = [Counter({0: 10**9, 1: 7}), Counter({1: 3})]
    tile = QueryTile(queries, np.array([20_000, 30_001]))
    impacts, terms_, owner = np.array([999_999, 123_457, 7]), np.array([0, 1, 1]), np.array([0, 0, 1])
    scores = tile.scores(impacts[[1, 1, 2]], np.full(2, -1), owner, terms_, 2)
    assert scores.tolist() == [[123_457 * (10**9 * 20_000 + 7 * 30_001), 123_457 * 3 * 30_001], [7 * 7 * 30_001, 7 * 3 * 30_001]]


def brute_force_clusters(vectors, k=16, rounds=3):
    kept = []
    for vec_id, v in vectors:
        if v is not None and len(v) == 64 and all(x is not None and math.isfinite(x) for x in v):
            kept.append((vec_id, [math.floor(64 * x) for x in v]))
    first = sorted(kept, key=lambda r: hashlib.sha256(f"1:{r[0]}".encode()).hexdigest())[:k]
    centroids = [v for _, v in first]
    nearest = lambda v: min((sum((a - b) ** 2 for a, b in zip(v, c)), i) for i, c in enumerate(centroids))
    for _ in range(rounds):
        groups = {}
        for _, v in kept:
            groups.setdefault(nearest(v)[1], []).append(v)
        centroids = [[sum(x) // len(groups[i]) for x in zip(*groups[i])] if i in groups else c for i, c in enumerate(centroids)]
    rows = [(vec_id, *reversed(nearest(v))) for vec_id, v in kept]
    inertia = Counter()
    for _, c, d in rows:
        inertia[c] += d
    digest = [hashlib.sha256(",".join(map(str, c)).encode()).hexdigest() for c in centroids]
    return sorted((i, c, d, inertia[c], sum(inertia.values()), digest[c]) for i, c, d in rows)


@pytest.mark.parametrize("n", [0, 5, 300])
def test_clusters_match_all_distances(spark, n):
    draw = random.Random(n)
    centre = [[draw.gauss(0, 0.2) for _ in range(64)] for _ in range(9)]
    vectors = [(i, [x + draw.gauss(0, 0.05) for x in centre[i % 9]]) for i in range(n)]
    odd = [None, [], [0.5] * 63, [0.5] * 65, [None, *[0.5] * 63], [math.nan] * 64, [math.inf, *[0.0] * 63]]
    if n > 5:
        odd += [[0.0] * 64, [0.0] * 64, [-0.01] * 64, [1000.0] * 64, vectors[3][1], vectors[3][1]]
    vectors += [(1000 + i, v) for i, v in enumerate(odd)]
    table = spark.createDataFrame([(i, v, 1) for i, v in vectors], "vec_id long, embedding array<double>, cluster int").repartition(3)
    assert sorted(tuple(r) for r in cluster_vectors(table).collect()) == brute_force_clusters(vectors)


def test_nearest_centroids_skip_far_ones_and_prefer_the_first():
    draw = np.random.default_rng(1)
    centroids = draw.integers(-40, 40, (16, 64)) + draw.integers(-60, 60, (16, 1))
    centroids[9] = centroids[4]
    rows = centroids[draw.integers(0, 16, 5000)] + draw.integers(-3, 4, (5000, 64))
    index = CentroidIndex(centroids)
    number, distance = index.nearest(rows)
    all_distances = ((rows[:, None, :] - centroids[None]) ** 2).sum(axis=2)
    assert (number == all_distances.argmin(axis=1)).all() and (distance == all_distances.min(axis=1)).all()
    assert index.compared < 0.4 * 16 * len(rows)
