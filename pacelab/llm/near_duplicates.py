"""Near-duplicate documents by min-max hashing.

Every hash function of a document's shingle set gives two signature values, its
minimum and its maximum, so half the usual hash evaluations suffice. Bands of
the signature find candidates; links are then confirmed on full shingle sets.

Copies with equal shingle sets are one class from the start, so a group of any
size costs one comparison. Candidate clusters are compared in blocks of bounded
size, and a block returns a spanning forest of its links, never all pairs.
"""

from __future__ import annotations

import hashlib

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from pacelab.llm.words import hashed_words, mixed, portions, shingle_hashes, text_bytes
from pacelab.session import materialize

SHINGLE_WORDS = 5
BANDS, ROWS = 40, 8
#: Bounds of a block. Comparing two blocks takes memory for all their shingles and for every pair of their texts.
BLOCK_SHINGLES, BLOCK_TEXTS = 1 << 17, 1 << 10


def signatures(shingles: np.ndarray, multipliers: np.ndarray) -> np.ndarray:
    """Minimum and maximum of the shingle hashes under each multiplier, minima first."""
    low = np.full(len(multipliers), np.iinfo(np.uint64).max, dtype=np.uint64)
    high = np.zeros(len(multipliers), dtype=np.uint64)
    for at in range(0, len(shingles), 4096):
        values = shingles[None, at : at + 4096] * multipliers[:, None]
        np.minimum(low, values.min(axis=1), out=low)
        np.maximum(high, values.max(axis=1), out=high)
    return np.concatenate([low, high])


def _multipliers(n: int) -> np.ndarray:
    return mixed(np.arange(1, n + 1, dtype=np.uint64)) | np.uint64(1)


def _sets(part: pa.RecordBatch) -> list[np.ndarray]:
    hashes, _, bounds = hashed_words(*text_bytes(part.column("text")))
    return [shingle_hashes(hashes[a:b], SHINGLE_WORDS) for a, b in zip(bounds[:-1], bounds[1:])]


def _sketch(batches):
    """doc_id, text -> size and digest of the shingle set, and one hash per band."""
    multipliers = _multipliers(BANDS * ROWS // 2)
    weights = _multipliers(ROWS)[:, None]
    for part in portions(batches, "text"):
        sets = _sets(part)
        signed = np.array([signatures(s, multipliers) for s in sets]).reshape(len(sets), ROWS, BANDS)
        bands = mixed((signed * weights).sum(axis=1, dtype=np.uint64) + np.arange(BANDS, dtype=np.uint64))
        yield pa.RecordBatch.from_arrays(
            [
                part.column("doc_id").cast(pa.int64()),
                pa.array([len(s) for s in sets], pa.int64()),
                pa.array([hashlib.blake2b(s, digest_size=16).digest() if len(s) else None for s in sets], pa.binary()),
                pa.array([b.view(np.int64) if len(s) else None for s, b in zip(sets, bands)], pa.list_(pa.int64())),
            ],
            names=["doc_id", "n_shingles", "digest", "bands"],
        )


def _with_sets(batches):
    for part in portions(batches, "text"):
        sets = pa.array([s.view(np.int64) for s in _sets(part)], pa.list_(pa.int64()))
        names = ["cluster", "block", "blocks", "doc_id"]
        yield pa.RecordBatch.from_arrays([*map(part.column, names), sets], names=[*names, "shingles"])


def forest(sets: list[np.ndarray], percent: int) -> np.ndarray:
    """For each set the first one reachable over pairs whose overlap is at least ``percent`` of their union."""
    sizes = np.array([len(s) for s in sets])
    owner = np.repeat(np.arange(len(sets)), sizes)
    _, element, count = np.unique(np.concatenate(sets), return_inverse=True, return_counts=True)
    shared = count > 1
    column = np.cumsum(shared) - 1
    keep = shared[element]
    owner, element = owner[keep], column[element[keep]]
    order = np.argsort(element, kind="stable")
    owner, element = owner[order], element[order]
    both = np.zeros((len(sets), len(sets)), dtype=np.int64)
    width = max(256, (1 << 22) // len(sets))
    for at in range(0, int(shared.sum()), width):
        a, b = np.searchsorted(element, [at, at + width])
        has = np.zeros((len(sets), width), dtype=np.float32)
        has[owner[a:b], element[a:b] - at] = 1
        both += (has @ has.T).astype(np.int64)
    linked = 100 * both >= percent * (sizes[:, None] + sizes[None, :] - both)
    np.fill_diagonal(linked, True)
    first = np.arange(len(sets))
    while True:
        lower = np.where(linked, first[None, :], len(sets)).min(axis=1)
        lower = lower[lower]
        if (lower == first).all():
            return first
        first = lower


def _compare(percent: int):
    def links(table: pa.Table) -> pa.Table:
        table = table.sort_by("doc_id")
        ids = table["doc_id"].to_numpy()
        flat = table["shingles"].combine_chunks()
        values, offsets = flat.values.to_numpy().view(np.uint64), flat.offsets.to_numpy()
        first = forest([values[a:b] for a, b in zip(offsets[:-1], offsets[1:])], percent)
        found = first != np.arange(len(ids))
        return pa.table({"a": ids[found], "b": ids[first[found]]})

    return links


def components(links: DataFrame, name: str = "components") -> DataFrame:
    """(node, component) for every node of the links (a, b); a component is named by its smallest node.

    Alternates two steps until nothing changes: every node points its larger
    neighbours to its smallest one, then its smaller ones. No neighbour list is
    ever gathered.
    """
    edges = links.where("a != b").select(F.greatest("a", "b").alias("u"), F.least("a", "b").alias("v")).distinct()
    edges, seen = materialize(edges, name), None
    while True:
        both = edges.unionByName(edges.select(F.col("v").alias("u"), F.col("u").alias("v")))
        low = both.groupBy("u").agg(F.min("v").alias("m")).withColumn("m", F.least("u", "m"))
        large = both.join(low, "u").where("v > u").select(F.col("v").alias("u"), F.col("m").alias("v")).distinct()
        low = large.groupBy("u").agg(F.min("v").alias("m"))
        small = large.join(low, "u").selectExpr("if(v = m, u, v) AS u", "m AS v").distinct()
        edges = materialize(small, name)
        now = edges.agg(F.count("*"), F.sum(F.xxhash64("u", "v").cast("decimal(38,0)"))).first()
        if now == seen:
            break
        seen = now
    roots = edges.select(F.col("v").alias("node")).distinct().select("node", F.col("node").alias("component"))
    return edges.select(F.col("u").alias("node"), F.col("v").alias("component")).unionByName(roots)


def in_blocks(members: DataFrame) -> DataFrame:
    """Deal the texts of every cluster (component, doc_id, n_shingles) into blocks of bounded size."""
    shingles, texts = F.sum("n_shingles") / BLOCK_SHINGLES, F.count("*") / BLOCK_TEXTS
    sizes = members.groupBy("component").agg(F.ceil(F.greatest(shingles, texts)).alias("blocks"))
    return members.join(sizes, "component").selectExpr(
        "component AS cluster", "doc_id", "blocks", "pmod(xxhash64(doc_id), blocks) AS block"
    )


def near_duplicates(documents: DataFrame, percent: int = 85) -> DataFrame:
    """Group documents whose sets of five-word shingles overlap by ``percent`` of their union or more.

    Takes ``doc_id`` (unique) and ``text``; other columns are ignored. Words are
    compared with A-Z lower-cased. Returns one row per document: ``doc_id``,
    ``n_shingles``, ``component_id`` (smallest doc_id reachable over links,
    itself included) and ``kept`` (it is that smallest one). A text with fewer
    than five words is one shingle; a null text or one without words has none
    and is linked with nothing. Equal texts are linked whatever their number.
    An empty table gives an empty result.
    """
    documents = documents.select(F.col("doc_id").cast("long"), "text")
    sketch = "doc_id long, n_shingles long, digest binary, bands array<long>"
    sketches = materialize(documents.mapInArrow(_sketch, sketch), "sketches")

    classes = sketches.where("n_shingles > 0").groupBy("digest").agg(F.min("doc_id").alias("first_id"))
    classes = materialize(classes, "classes")
    first = sketches.join(classes.select(F.col("first_id").alias("doc_id")), "doc_id", "left_semi")

    banded = first.select("doc_id", F.explode("bands").alias("band"))
    lowest = banded.groupBy("band").agg(F.min("doc_id").alias("lowest"), F.count("*").alias("n")).where("n > 1")
    meeting = banded.join(lowest, "band").select(F.col("doc_id").alias("a"), F.col("lowest").alias("b"))
    clusters = components(meeting, "clusters")

    members = clusters.join(first.select("doc_id", "n_shingles"), clusters.node == first.doc_id).drop("node")
    sets = documents.join(in_blocks(members), "doc_id").select("cluster", "block", "blocks", "doc_id", "text")
    sets = sets.mapInArrow(_with_sets, "cluster long, block long, blocks long, doc_id long, shingles array<long>")
    pairs = sets.select("*", F.explode(F.expr("sequence(0L, blocks - 1)")).alias("other")).selectExpr(
        "cluster", "least(block, other) AS x", "greatest(block, other) AS y", "doc_id", "shingles"
    )
    links = pairs.groupBy("cluster", "x", "y").applyInArrow(_compare(percent), "a long, b long")
    linked = components(links, "links")

    by_class = classes.join(linked, classes.first_id == linked.node, "left")
    by_class = by_class.select("digest", F.coalesce("component", "first_id").alias("component"))
    out = sketches.join(by_class, "digest", "left").select(
        "doc_id", "n_shingles", F.coalesce("component", "doc_id").alias("component_id")
    )
    return out.withColumn("kept", F.expr("doc_id = component_id"))
