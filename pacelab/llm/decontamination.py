"""Benchmark passages in training documents, found by spaced seeds.

A seed hashes the words of a window at fixed positions and ignores the others,
so a changed word spoils only the seeds that look at it. The seeds of the
benchmark and of the documents are joined by hash; each hit is then extended
along its alignment, word by word, with a penalty for substitutions.

The masks leave no gap: wherever a fifth of an item's words or fewer are
changed, one seed at least is unspoilt.
"""

from __future__ import annotations

from itertools import combinations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from pacelab.llm.hash_index import HashIndex
from pacelab.llm.words import UNPUNCTUATED, hashed_words, mixed, portions, text_bytes

#: Positions that each seed compares. With a fifth of 12 words or more changed, four equal words in a row remain, or
#: three on both sides of a changed one.
MASKS = ("1111", "1110111")
#: Shorter items have masks of their own length, with a fifth of the positions left out in every way.
SPAN = 12
#: A shorter item is found only as a whole line or text, as it is too common within others.
LEAST_WORDS = 5
#: An overlap needs this many words, or the whole item if that is shorter.
OVERLAP_WORDS = 13
SUBSTITUTION_COST = 4
#: Benchmark words sent to the tasks at once; a larger benchmark takes several passes.
BLOCK_WORDS = 1 << 20
#: Aligned words that are compared at once, and places of items that are held at once.
COMPARED_WORDS, HELD_PLACES = 1 << 21, 1 << 20


def short_masks(size: int) -> list[str]:
    """All masks over a short item that leave out a fifth of its words."""
    return ["".join("0" if i in out else "1" for i in range(size)) for out in combinations(range(size), size // 5)]


def seeds(words: np.ndarray, mask: str, salt: int) -> np.ndarray:
    """The hash of the masked words of every window."""
    n = len(words) - len(mask) + 1
    out = np.full(max(n, 0), salt + 1, dtype=np.uint64)
    for i, used in enumerate(mask):
        if used == "1" and n > 0:
            out = out * np.uint64(0x9E3779B97F4A7C15) + words[i : i + n]
    return mixed(out) | np.uint64(1)


def best_overlap(same: np.ndarray) -> tuple[int, int]:
    """Start and end of the stretch that scores best: one for an equal word, a cost for another."""
    total = np.concatenate([[0], np.cumsum(np.where(same, 1, -SUBSTITUTION_COST))])
    low = np.minimum.accumulate(total)
    end = int(np.argmax(total - low))
    return int(np.argmin(total[: end + 1])), end


class BenchmarkIndex:
    """The words and seeds of one block of benchmark items."""

    def __init__(self, items: pa.Table):
        self.ids = items["item_id"].to_pylist()
        self.words, _, self.bounds = hashed_words(*text_bytes(items["text"]), UNPUNCTUATED)
        sizes = np.diff(self.bounds)
        self.masks = [(mask, 0) for mask in MASKS]
        self.masks += [(mask, n) for n in range(LEAST_WORDS, SPAN) if n in sizes for mask in short_masks(n)]
        keys, places = [], []
        for salt, (mask, size) in enumerate(self.masks):
            found = seeds(self.words, mask, salt)
            at = np.arange(len(found))
            item = np.searchsorted(self.bounds, at, side="right") - 1
            fits = at + len(mask) <= self.bounds[item + 1]
            fits &= (sizes[item] == size) if size else (sizes[item] >= SPAN)
            keys.append(found[fits])
            places.append(at[fits])
        keys, places = np.concatenate(keys), np.concatenate(places)
        order = np.argsort(keys, kind="stable")
        self.places = places[order]
        distinct, self.first, self.count = np.unique(keys[order], return_index=True, return_counts=True)
        self.index = HashIndex(distinct)
        self.short: dict[int, list[int]] = {}
        for item in np.flatnonzero((sizes > 0) & (sizes < LEAST_WORDS)).tolist():
            self.short.setdefault(self._line(self.words, self.bounds[item], sizes[item]), []).append(item)
        self.short_index = HashIndex(np.array(list(self.short), dtype=np.uint64))

    @staticmethod
    def _line(words: np.ndarray, start: int, size: int) -> int:
        return int(seeds(words[start : start + size], "1" * size, size)[0])

    def whole_lines(self, words: np.ndarray, bounds: np.ndarray, lines: np.ndarray) -> list[tuple[int, int, int, int, int]]:
        """Items under five words that are a whole line, given the first words of all lines; the first one in each text."""
        ends, found, items = np.append(lines[1:], len(words)), {}, list(self.short.values())
        for size in range(1, LEAST_WORDS if items else 1):
            at = lines[ends - lines == size]
            key = self.short_index.find(seeds(words, "1" * size, size)[at])
            for start, k in zip(at[key >= 0].tolist(), key[key >= 0].tolist()):
                text = int(np.searchsorted(bounds, start, side="right")) - 1
                first = start - int(bounds[text])
                for item in items[k]:
                    found.setdefault((text, item), (text, item, size, first, first + size))
        return list(found.values())

    def matches(self, words: np.ndarray, bounds: np.ndarray) -> list[tuple[int, int, int, int, int]]:
        """(text, item, equal words, first word, end) of the best overlap of each text and item."""
        lined_up = [np.zeros((0, 3), np.int64)]
        for salt, (mask, _) in enumerate(self.masks):
            key = self.index.find(seeds(words, mask, salt))
            hits = np.flatnonzero(key >= 0)
            text = np.searchsorted(bounds, hits, side="right") - 1
            inside = hits + len(mask) <= bounds[text + 1]
            hits, text, key = hits[inside], text[inside], key[hits[inside]]
            portion = np.cumsum(self.count[key]) // HELD_PLACES
            for part in np.split(np.arange(len(key)), np.flatnonzero(np.diff(portion)) + 1):
                times = self.count[key[part]]
                nth = np.arange(times.sum()) - np.repeat(np.cumsum(times) - times, times)
                place = self.places[np.repeat(self.first[key[part]], times) + nth]
                item = np.searchsorted(self.bounds, place, side="right") - 1
                start = np.repeat(hits[part], times) - (place - self.bounds[item])
                found = np.stack([np.repeat(text[part], times), item, start], axis=1)
                lined_up.append(self._similar(found, words, bounds))
        best: dict[tuple[int, int], tuple[int, int, int]] = {}
        for text, item, start in set(map(tuple, np.concatenate(lined_up).tolist())):
            a, b = max(start, int(bounds[text])), min(start + self.size(item), int(bounds[text + 1]))
            own = self.bounds[item] - start
            same = words[a:b] == self.words[a + own : b + own]
            i, j = best_overlap(same)
            is_long = j - i >= min(OVERLAP_WORDS, self.size(item))
            is_most = 5 * int(same.sum()) >= 4 * self.size(item)
            if is_most and not is_long:
                i, j = 0, len(same)
            if is_most or is_long:
                first = a + i - int(bounds[text])
                found = (int(same[i:j].sum()), -first, first + j - i)
                best[text, item] = max(best.get((text, item), found), found)
        return [(text, item, n, -first, end) for (text, item), (n, first, end) in sorted(best.items())]

    def _similar(self, lined_up: np.ndarray, words: np.ndarray, bounds: np.ndarray) -> np.ndarray:
        """The alignments (text, item, start) with as many equal words as the shortest overlap needs."""
        text, item, start = lined_up.T
        sizes = self.bounds[item + 1] - self.bounds[item]
        a, b = np.maximum(start, bounds[text]), np.minimum(start + sizes, bounds[text + 1])
        ends, similar, lo = np.cumsum(b - a), [], 0
        while lo < len(lined_up):
            done = ends[lo - 1] if lo else 0
            hi = max(lo + 1, int(np.searchsorted(ends, done + COMPARED_WORDS, side="right")))
            lengths = (b - a)[lo:hi]
            first = np.cumsum(lengths) - lengths
            at = np.arange(lengths.sum()) + np.repeat(a[lo:hi] - first, lengths)
            own = at + np.repeat((self.bounds[item] - start)[lo:hi], lengths)
            equal = np.add.reduceat((words[at] == self.words[own]).astype(np.int64), first)
            similar.append(5 * equal >= 4 * np.minimum(OVERLAP_WORDS, sizes[lo:hi]))
            lo = hi
        return lined_up[np.concatenate(similar)] if similar else lined_up

    def size(self, item: int) -> int:
        return int(self.bounds[item + 1] - self.bounds[item])


def _find(index):
    def find(batches):
        for part in portions(batches, "text"):
            data, offsets = text_bytes(part.column("text"))
            words, starts, bounds = hashed_words(data, offsets, UNPUNCTUATED)
            lines = np.union1d(np.searchsorted(starts, np.flatnonzero(data == 10)), bounds[:-1])
            found = index.value.matches(words, bounds) + index.value.whole_lines(words, bounds, lines[lines < len(words)])
            ids, items = part.column("doc_id").to_pylist(), index.value
            columns = [
                [ids[text] for text, *_ in found],
                [items.ids[item] for _, item, *_ in found],
                [items.size(item) for _, item, *_ in found],
                *([row[k] for row in found] for k in (2, 3, 4)),
            ]
            yield pa.RecordBatch.from_arrays(
                [pa.array(c, pa.int64()) for c in columns],
                names=["doc_id", "item_id", "item_words", "equal_words", "first_word", "end_word"],
            )

    return find


def benchmark_overlaps(documents: DataFrame, benchmark: DataFrame) -> DataFrame:
    """Find the benchmark items that documents contain, whole or in part, with single words changed.

    Takes ``doc_id`` and ``text``, and ``item_id`` and ``text``; other columns are
    ignored. Returns one row per document and item: ``doc_id``, ``item_id``,
    ``item_words``, ``equal_words``, and the overlap's ``first_word`` and
    ``end_word`` in the document. Words compare without case (A-Z) and without the
    punctuation after them. An overlap has 13 words or more, or the whole item, and
    about four equal words for each changed one. An item of which four fifths of the
    words are equal in their places is always found. Items under five words are found
    where they are a whole line or text. Null and empty texts match nothing; repeated items count once;
    without items or documents the result is empty.
    """
    documents = documents.select(F.col("doc_id").cast("long"), "text")
    items = benchmark.select(F.col("item_id").cast("long"), "text").where("text IS NOT NULL").distinct()
    words = items.agg(F.sum(F.size(F.split("text", r"\s+")))).first()[0] or 0
    blocks = words // BLOCK_WORDS + 1
    schema = "doc_id long, item_id long, item_words long, equal_words long, first_word long, end_word long"
    found = None
    for block in range(blocks):
        index = BenchmarkIndex(items.where(F.pmod(F.xxhash64("item_id", "text"), F.lit(blocks)) == block).toArrow())
        sent = documents.sparkSession.sparkContext.broadcast(index)
        part = documents.mapInArrow(_find(sent), schema)
        found = part if found is None else found.unionByName(part)
    return found


def without_benchmark_texts(documents: DataFrame, benchmark: DataFrame) -> DataFrame:
    """The documents that contain no benchmark item, all columns unchanged."""
    found = benchmark_overlaps(documents, benchmark).select("doc_id").distinct()
    return documents.join(found, "doc_id", "left_anti").select(*documents.columns)
