"""Exact token counts of a byte-pair vocabulary with byte fallback.

Texts are cut where no piece of the vocabulary can cross. The distinct cuttings
of a batch lie in one ragged numpy array; in each round every cutting merges its
best-ranked pair, all at the same time, until none has a pair left.
"""

from __future__ import annotations

import heapq
import re

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from pacelab.llm.words import portions

MARK = "▁"
LONG = 256
REMEMBERED = 1_000_000


def read_pieces(path: str) -> list[tuple[str, float]]:
    """The ordinary pieces of a sentencepiece model file with their scores."""
    from sentencepiece import SentencePieceProcessor

    model = SentencePieceProcessor(model_file=path)
    special = (model.is_control, model.is_unknown, model.is_byte)
    return [
        (model.id_to_piece(i), model.get_score(i))
        for i in range(model.get_piece_size())
        if not any(f(i) for f in special)
    ]


class PairMerger:
    """Counts the tokens of texts; built once from a vocabulary and sent to the workers."""

    def __init__(self, pieces: list[tuple[str, float]]):
        ids = {piece: i for i, (piece, _) in enumerate(pieces)}
        letters = sorted({c for piece in ids for c in piece})
        for c in letters:
            ids.setdefault(c, len(ids))
        self.size = len(ids)
        self.letters = {c: ids[c] for c in letters}
        self.cost = np.ones(self.size, dtype=np.int64)
        for c in letters:
            if ids[c] >= len(pieces):
                self.cost[ids[c]] = len(c.encode())
        scores = sorted({-score for _, score in pieces})
        rank = {score: i for i, score in enumerate(scores)}
        pairs = {}
        for piece, score in pieces:
            for i in range(1, len(piece)):
                if piece[:i] in ids and piece[i:] in ids:
                    pairs[ids[piece[:i]] * self.size + ids[piece[i:]]] = (rank[-score], ids[piece])
        self.keys = np.array(sorted(pairs), dtype=np.int64)
        self.ranks = np.array([pairs[k][0] for k in self.keys.tolist()], dtype=np.int64)
        self.merged = np.array([pairs[k][1] for k in self.keys.tolist()], dtype=np.int64)
        plain = "".join(re.escape(c) for c in letters if c != MARK)
        self.cuts = re.compile(f"{MARK}*[{plain}]+|{MARK}+|[^{plain}{MARK}]")
        self.known: dict[str, int] = {}

    def counts(self, texts: list[str | None]) -> list[int]:
        """The number of tokens of each text; null counts as empty."""
        cut = [self.cuts.findall((MARK + t).replace(" ", MARK)) if t else () for t in texts]
        if len(self.known) > REMEMBERED:
            self.known.clear()
        new = list(set().union(*cut) - self.known.keys())
        self.known.update(zip(new, self._merge(new)))
        known = self.known.__getitem__
        return [sum(map(known, parts)) for parts in cut]

    def _merge(self, parts: list[str]) -> list[int]:
        counts = np.zeros(len(parts), dtype=np.int64)
        short, get = [], self.letters.get
        for i, part in enumerate(parts):
            if part[0] not in self.letters:
                counts[i] = len(part.encode("utf-8", "replace"))
            elif len(part) > LONG:
                counts[i] = self._merge_long([get(c) for c in part])
            else:
                short.append(i)
        if short:
            counts[short] = self._merge_together([parts[i] for i in short])
        return counts.tolist()

    def _find(self, pairs: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        at = np.minimum(np.searchsorted(self.keys, pairs), len(self.keys) - 1)
        return at, self.keys[at] == pairs

    def _merge_together(self, parts: list[str]) -> np.ndarray:
        """One merge per part and round: its lowest-ranked pair, the leftmost of equals."""
        none = np.iinfo(np.int64).max
        counts = np.zeros(len(parts), dtype=np.int64)
        lengths = np.array([len(p) for p in parts])
        symbols = np.array([self.letters[c] for p in parts for c in p], dtype=np.int64)
        owner = np.arange(len(parts))
        best = np.full(len(symbols), -1, dtype=np.int64)
        while len(owner):
            starts = np.cumsum(lengths) - lengths
            # Only pairs next to the last merge are new; -1 marks them.
            new = np.flatnonzero(best == -1)
            best[new] = none
            new = new[new < len(symbols) - 1]
            at, found = self._find(symbols[new] * self.size + symbols[new + 1])
            best[new[found]] = self.ranks[at[found]] * (LONG + 1)
            best[starts + lengths - 1] = none
            place = np.arange(len(symbols)) - np.repeat(starts, lengths)
            ranked = np.where(best == none, none, best + place)
            lowest = np.minimum.reduceat(ranked, starts)
            done = lowest == none
            first = starts[~done] + lowest[~done] % (LONG + 1)
            at, _ = self._find(symbols[first] * self.size + symbols[first + 1])
            symbols[first] = self.merged[at]
            best[first] = -1
            before = first - 1
            best[before[first > starts[~done]]] = -1
            if done.any():
                sums = np.add.reduceat(self.cost[symbols], starts)
                counts[owner[done]] = sums[done]
            keep = np.repeat(~done, lengths)
            keep[first + 1] = False
            symbols, best = symbols[keep], best[keep]
            lengths, owner = lengths[~done] - 1, owner[~done]
        return counts

    def _merge_long(self, symbols: list[int]) -> int:
        """The same merges for one very long part, by a queue of pairs."""
        table = self.__dict__.setdefault("table", None) or dict(
            zip(self.keys.tolist(), zip(self.ranks.tolist(), self.merged.tolist()))
        )
        self.table = table
        n, size = len(symbols), self.size
        after, before = list(range(1, n + 1)), list(range(-1, n - 1))

        def pair(i: int):
            j = after[i]
            found = table.get(symbols[i] * size + symbols[j]) if j < n else None
            return found and (found[0], i, found[1], symbols[i], symbols[j])

        queue = [p for p in map(pair, range(n)) if p]
        heapq.heapify(queue)
        while queue:
            _, i, merged, left, right = heapq.heappop(queue)
            j = after[i]
            if symbols[i] != left or j >= n or symbols[j] != right:
                continue
            symbols[i], symbols[j], after[i] = merged, -1, after[j]
            if after[i] < n:
                before[after[i]] = i
            for k in (before[i], i):
                if k >= 0 and (p := pair(k)):
                    heapq.heappush(queue, p)
        return int(sum(self.cost[s] for s in symbols if s >= 0))


def token_counts(documents: DataFrame, model_path: str, limit: int = 4096) -> DataFrame:
    """Count the tokens of every text as the sentencepiece library gives them.

    Takes ``doc_id`` and ``text``; other columns are ignored. ``model_path``
    names a byte-pair model file with byte fallback; only the driver reads it.
    Returns ``doc_id``, ``n_bytes`` (UTF-8), ``n_tokens`` (no begin, end or other
    added tokens; special strings in a text are ordinary text) and
    ``over_limit`` (more than ``limit`` tokens). A null or empty text has 0 of
    both; rows are never merged or dropped.
    """
    merger = documents.sparkSession.sparkContext.broadcast(PairMerger(read_pieces(model_path)))

    def count(batches):
        for part in portions(batches, "text"):
            texts = part.column("text").to_pylist()
            yield pa.RecordBatch.from_arrays(
                [
                    part.column("doc_id"),
                    part.column("n_bytes"),
                    pa.array(merger.value.counts(texts), pa.int64()),
                ],
                names=["doc_id", "n_bytes", "n_tokens"],
            )

    sized = documents.select(
        F.col("doc_id").cast("long"), "text", F.coalesce(F.octet_length("text"), F.lit(0)).cast("long").alias("n_bytes")
    )
    return sized.mapInArrow(count, "doc_id long, n_bytes long, n_tokens long").withColumn(
        "over_limit", F.col("n_tokens") > limit
    )
