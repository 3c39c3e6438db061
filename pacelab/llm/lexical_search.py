"""The best documents for every text of a query set, by exact integer term weights.

Queries come in tiles with a compact vocabulary of their own terms. Documents are
read once into counts of those terms; tiles of queries are then multiplied with
tiles of documents by BLAS in float64. Partial sums stay below 2**53, so every
score is exact and equal scores are ranked by document id.
"""

from __future__ import annotations

import math
from collections import Counter

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from pacelab.llm.hash_index import HashIndex
from pacelab.llm.words import hashed_words, portions, text_bytes
from pacelab.session import materialize

#: Queries are taken in blocks of about this many bytes of text.
BLOCK_BYTES = 16 << 20
TILE_ITEMS, TILE_TERMS, TILE_DOCUMENTS = 64, 2048, 1024
#: No term adds more than this to a score, apart from its weight.
MOST_IMPACT = 1_000_000
EXACT = 1 << 53

#: Every byte that belongs to no term, as a blank: all of ASCII but digits and letters.
TERM_BYTES = np.array([b if b > 127 or chr(b).isalnum() else 32 for b in range(256)], dtype=np.uint8)


def hashed_terms(column: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Hashes of all terms, with A-Z lower-cased, and the bounds of each text's terms."""
    data, offsets = text_bytes(column)
    hashes, _, bounds = hashed_words(TERM_BYTES[data], offsets)
    return hashes, bounds


def term_weight(documents: int, holding: int) -> int:
    return math.floor(1000 * math.log((2 * documents + 2) / (2 * holding + 1)))


class QueryTile:
    """A few queries over their own terms, as dense columns whose partial sums stay exact."""

    def __init__(self, terms: list[Counter], weights: np.ndarray):
        """``terms`` has the positions and counts of each query's terms, ``weights`` the weight of every position."""
        columns: dict[int, dict[int, int]] = {}
        for item, counts in enumerate(terms):
            for term, n in counts.items():
                if weights[term]:
                    columns.setdefault(term, {})[item] = n * int(weights[term])
        most = (EXACT - 1) // MOST_IMPACT
        self.parts: list[tuple[np.ndarray, np.ndarray]] = []
        at, rows, sums = [], [], np.zeros(len(terms), dtype=np.int64)

        def close() -> None:
            if at:
                self.parts.append((np.array(at), np.array(rows, dtype=np.float64)))
            at.clear(), rows.clear(), sums.fill(0)

        for term in sorted(columns):
            left = np.zeros(len(terms), dtype=np.int64)
            left[list(columns[term])] = list(columns[term].values())
            while left.any():  # a weight beyond the bound is added in several parts
                row = np.minimum(left, most)
                if len(at) == TILE_TERMS or (sums + row > most).any():
                    close()
                at.append(term), rows.append(row), np.add(sums, row, out=sums)
                left = left - row
        close()

    def scores(self, impacts: np.ndarray, place: np.ndarray, owner: np.ndarray, terms: np.ndarray, n: int) -> np.ndarray:
        """Scores (documents, queries) of n documents from the impacts of their terms; ``place`` is scratch of one slot per term."""
        total = 0
        for at, rows in self.parts:
            place[at] = np.arange(len(at))
            column = place[terms]
            has = column >= 0
            tile = np.zeros((n, len(at)))
            tile[owner[has], column[has]] = impacts[has]
            place[at] = -1
            total = total + (tile @ rows).astype(np.int64)
        return total if self.parts else np.zeros((n, 0), dtype=np.int64)


class Best:
    """The highest scores of each query so far; of equal scores those with the smaller ids."""

    def __init__(self, queries: int, top: int):
        self.top = top
        self.least = np.zeros(queries, dtype=np.int64)
        self.item, self.doc, self.score = (np.zeros(0, dtype=np.int64) for _ in range(3))

    def add(self, first: int, docs: np.ndarray, scores: np.ndarray) -> None:
        """Scores (documents, queries) for the queries from ``first`` on."""
        least = self.least[first : first + scores.shape[1]]
        doc, item = np.nonzero((scores >= least) & (scores > 0))
        if not len(doc):
            return
        new = item + first, docs[doc], scores[doc, item]
        item, doc, score = (np.concatenate(x) for x in zip((self.item, self.doc, self.score), new))
        order = np.lexsort((doc, -score, item))
        item, doc, score = item[order], doc[order], score[order]
        starts = np.flatnonzero(np.diff(item, prepend=-1))
        rank = np.arange(len(item)) - np.repeat(starts, np.diff(starts, append=len(item)))
        last = rank == self.top - 1
        self.least[item[last]] = score[last]
        keep = rank < self.top
        self.item, self.doc, self.score = item[keep], doc[keep], score[keep]


def _blocks(items: DataFrame):
    """Lists of (item_id, text), each with a bounded number of bytes or a single text."""
    block, size = [], 0
    for row in items.toLocalIterator():
        if block and size + len(row.text) > BLOCK_BYTES:
            yield block
            block, size = [], 0
        block.append((row.item_id, row.text))
        size += len(row.text) + 100
    if block:
        yield block


def _rank_block(documents: DataFrame, block: list, top: int) -> DataFrame:
    spark = documents.sparkSession
    hashes, bounds = hashed_terms(pa.array([text for _, text in block], pa.large_string()))
    vocabulary, which = np.unique(hashes, return_inverse=True)
    queries = [Counter(which[a:b].tolist()) for a, b in zip(bounds[:-1], bounds[1:])]
    shared = spark.sparkContext.broadcast(HashIndex(vocabulary))

    def count(batches):
        for part in portions(batches, "text"):
            found, ends = hashed_terms(part.column("text"))
            n = np.diff(ends)
            at = shared.value.find(found).astype(np.int64)
            known = at >= 0
            owner = np.repeat(np.arange(len(n)), n)[known]
            pairs, times = np.unique(owner * len(vocabulary) + at[known], return_counts=True)
            starts = np.searchsorted(pairs, np.arange(len(n) + 1) * len(vocabulary)).astype(np.int32)
            terms = pa.array((pairs % max(1, len(vocabulary))).astype(np.int32))
            yield pa.RecordBatch.from_arrays(
                [
                    part.column("doc_id"),
                    pa.array(n.astype(np.int64)),
                    pa.ListArray.from_arrays(pa.array(starts), terms),
                    pa.ListArray.from_arrays(pa.array(starts), pa.array(times.astype(np.int64))),
                ],
                names=["doc_id", "n", "terms", "times"],
            )

    counted = documents.mapInArrow(count, "doc_id long, n long, terms array<int>, times array<long>")
    counted = materialize(counted.where("n > 0"), "search-terms")
    holding = np.zeros(len(vocabulary), dtype=np.int64)
    for row in counted.select(F.explode("terms").alias("term")).groupBy("term").count().toLocalIterator():
        holding[row.term] = row["count"]
    all_docs, all_terms = counted.agg(F.count("*"), F.coalesce(F.sum("n"), F.lit(0))).first()
    weights = np.array([term_weight(all_docs, n) if n else 0 for n in holding.tolist()], dtype=np.int64)
    tiles = [QueryTile(queries[i : i + TILE_ITEMS], weights) for i in range(0, len(queries), TILE_ITEMS)]
    tiled = spark.sparkContext.broadcast(tiles)

    def rank(batches):
        best = Best(len(block), top)
        place = np.full(len(vocabulary), -1, dtype=np.int64)
        for batch in batches:
            for at in range(0, batch.num_rows, TILE_DOCUMENTS):
                part = batch.slice(at, TILE_DOCUMENTS)
                docs, damping = part.column("doc_id").to_numpy(), part.column("m").to_numpy()
                owner = np.repeat(np.arange(part.num_rows), part.column("terms").value_lengths().to_numpy())
                terms, times = part.column("terms").flatten().to_numpy(), part.column("times").flatten().to_numpy()
                impacts = (1_000_000_000 * times) // (1000 * times + 8 * damping[owner])
                for i, tile in enumerate(tiled.value):
                    if tile.parts:
                        best.add(i * TILE_ITEMS, docs, tile.scores(impacts, place, owner, terms, part.num_rows))
        yield pa.RecordBatch.from_arrays([*map(pa.array, (best.item, best.doc, best.score))], names=["item", "doc_id", "score"])

    length = f"75 * CAST(n AS DECIMAL(19,0)) * {all_docs} div {max(1, all_terms)}"
    scored = counted.selectExpr("doc_id", f"25 + ({length}) AS m", "terms", "times").mapInArrow(rank, "item long, doc_id long, score long")
    names = spark.createDataFrame([(i, item_id) for i, (item_id, _) in enumerate(block)], "item long, item_id long")
    # Two steps, so that no task gets the candidates of all tasks for one query.
    order = [F.desc("score"), F.asc("doc_id")]
    some = Window.partitionBy("item", F.expr("pmod(hash(doc_id), 64)")).orderBy(*order)
    scored = scored.withColumn("rank", F.row_number().over(some)).where(F.col("rank") <= top)
    scored = scored.withColumn("rank", F.row_number().over(Window.partitionBy("item").orderBy(*order))).where(F.col("rank") <= top)
    return scored.join(names, "item").select("item_id", "rank", "doc_id", "score")


def ranked_documents(documents: DataFrame, items: DataFrame, top: int = 10) -> DataFrame:
    """The ``top`` highest-scoring documents for every item.

    Takes ``doc_id`` (unique) and ``text`` of documents, ``item_id`` and ``text``
    of items; other columns are ignored. Terms are runs of letters, digits and
    non-ASCII characters with A-Z lower-cased. A term counts by its frequency in
    the document, damped by the document's length, times a weight for its rarity
    among documents; a term that an item repeats counts as often. Returns
    ``item_id``, ``rank`` (from 1), ``doc_id`` and ``score``; documents that score
    0 are left out, and equal scores come in the order of ``doc_id``. Null texts
    and texts without terms match nothing. Repeated items are ranked each for
    itself. Empty tables give an empty result. Terms are compared by 64-bit
    hashes. Items are read in blocks of 16 MB, and each block reads the documents
    anew.
    """
    documents = documents.select(F.col("doc_id").cast("long"), "text")
    items = items.select(F.col("item_id").cast("long"), "text").where("text IS NOT NULL")
    out = documents.sparkSession.createDataFrame([], "item_id long, rank int, doc_id long, score long")
    for block in _blocks(items):
        out = out.unionByName(_rank_block(documents, block, top))
    return out
