"""Packing documents into training sequences of a fixed number of tokens.

A document gives complete sequences of its own while it is long enough. What is
left over, always shorter than a sequence, is packed by the histogram of lengths:
shallow combinations of up to three lengths that exactly fill a window (the
sequence or a half, a quarter and so on of it) get repeat counts by non-negative
least squares, and the few lengths that remain are laid end to end and cut at
sequence ends. The plan is as small as the histogram, whatever the corpus.
"""

from __future__ import annotations

import itertools
import re
import zlib
from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from pacelab.llm.hash_index import HashIndex
from pacelab.llm.words import hashed_words, portions, text_bytes, word_bytes
from pacelab.session import materialize

PORTION_BYTES = 4 << 20
RUN_WORDS = 1 << 19
#: Words whose ids a worker keeps before it starts anew.
REMEMBERED = 2_000_000
#: Documents that are ranked together in one task.
SLOT_ROWS = 50_000
SOLVER_STEPS = 3000

LETTER, DIGIT, MARK, APOSTROPHE, OTHER = range(5)


def _byte_kinds() -> np.ndarray:
    kinds = np.full(256, OTHER, dtype=np.uint8)
    kinds[33:127] = MARK
    for first, last, kind in (("0", "9", DIGIT), ("A", "Z", LETTER), ("a", "z", LETTER), ("'", "'", APOSTROPHE)):
        kinds[ord(first) : ord(last) + 1] = kind
    return kinds


KINDS = _byte_kinds()
#: Whether the tokenizer always splits between a byte of the first kind and one of the second.
SPLITS = np.zeros((5, 5), dtype=bool)
SPLITS[LETTER, [DIGIT, MARK, APOSTROPHE]] = True
SPLITS[DIGIT, [LETTER, DIGIT, MARK, APOSTROPHE]] = True
SPLITS[MARK, [LETTER, DIGIT]] = True
SPLITS[APOSTROPHE, DIGIT] = True


class WordTokenizer:
    """Token ids of texts, word by word; every different word goes to the tokenizer once.

    Meant for vocabularies that lower-case, drop white space and split letters,
    digits and marks from each other.
    """

    def __init__(self, definition: str):
        from tokenizers import Tokenizer

        self.tokenizer = Tokenizer.from_str(definition)
        special = [t.content.encode() for t in self.tokenizer.get_added_tokens_decoder().values()]
        self.special = re.compile(b"|".join(map(re.escape, special))) if special else None
        parts, whole = self._encode(["ab", "(", "c", "'s", "7", "."]), self._encode(["Ab(C's7."])
        if [i for part in parts for i in part] != whole[0]:
            raise ValueError("the vocabulary does not split and lower-case words as expected")
        self._forget()

    def _forget(self) -> None:
        self.hashes, self.bounds, self.ids = np.zeros(0, np.uint64), np.zeros(1, np.int64), np.zeros(0, np.uint32)
        self.old, self.n_old, self.new = HashIndex(self.hashes), 0, HashIndex(self.hashes)

    def _encode(self, words: list[str]) -> list[list[int]]:
        return [e.ids for e in self.tokenizer.encode_batch_fast(words, add_special_tokens=False)]

    def _encode_words(self, words: list[str]) -> list[np.ndarray]:
        """Ids of each word. Words of letters are encoded many at a time, as one text."""
        out: list = [None] * len(words)
        plain = [i for i, w in enumerate(words) if w.isalpha()]
        groups = [plain[i : i + 500] for i in range(0, len(plain), 500)]
        texts = [" ".join(words[i] for i in group) for group in groups]
        for group, found in zip(groups, self.tokenizer.encode_batch(texts, add_special_tokens=False)):
            word_of = np.array(found.word_ids)
            first = np.flatnonzero(np.diff(word_of, prepend=-1))
            if len(first) == len(group):
                for i, ids in zip(group, np.split(np.array(found.ids, np.uint32), first[1:])):
                    out[i] = ids
        left = [i for i, ids in enumerate(out) if ids is None]
        for i, ids in zip(left, self._encode([words[i] for i in left])):
            out[i] = np.array(ids, np.uint32)
        return out

    def _spaced(self, data: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """The bytes with a blank wherever the tokenizer splits within a word, and the moved offsets."""
        kinds = KINDS[data]
        # Latin letters of two bytes, from À to ÿ without the two signs among them.
        accented = np.flatnonzero(data[:-1] == 0xC3)
        accented = accented[(data[accented + 1] != 0x97) & (data[accented + 1] != 0xB7)]
        kinds[accented] = kinds[accented + 1] = LETTER
        split = SPLITS[kinds[:-1], kinds[1:]]
        if self.special:
            for found in self.special.finditer(data):
                split[found.start() : found.end() - 1] = False
        at = np.flatnonzero(split) + 1
        return np.insert(data, at, 32), offsets + np.searchsorted(at, offsets)

    def _places(self, data: np.ndarray, offsets: np.ndarray, hashes: np.ndarray, starts: np.ndarray) -> np.ndarray:
        """Where the ids of each word are kept; unknown words are added."""
        places = self.old.find(hashes).astype(np.int64)
        missing = np.flatnonzero(places < 0)
        found = self.new.find(hashes[missing])
        places[missing] = np.where(found >= 0, found + self.n_old, -1)
        missing = missing[found < 0]
        if len(missing):
            new, first, which = np.unique(hashes[missing], return_index=True, return_inverse=True)
            ids = self._encode_words(word_bytes(data, offsets, starts[missing[first]]).cast(pa.string()).to_pylist())
            places[missing] = len(self.hashes) + which
            self.hashes = np.concatenate([self.hashes, new])
            self.bounds = np.concatenate([self.bounds, self.bounds[-1] + np.cumsum([len(i) for i in ids])])
            self.ids = np.concatenate([self.ids, *ids])
            if len(self.hashes) > 1.5 * self.n_old:
                self.old, self.n_old = HashIndex(self.hashes), len(self.hashes)
            self.new = HashIndex(self.hashes[self.n_old :])
        return places

    def runs(self, texts: pa.Array) -> Iterator[tuple[int, np.ndarray]]:
        """(row, ids) for all texts in order; a long text comes in several runs, one without tokens in none."""
        data, offsets = text_bytes(texts)
        if not len(data):
            return
        if len(self.hashes) > REMEMBERED:
            self._forget()
        data, offsets = self._spaced(data, offsets)
        hashes, starts, bounds = hashed_words(data, offsets)
        places = self._places(data, offsets, hashes, starts)
        for lo in range(0, len(places), RUN_WORDS):
            run = places[lo : lo + RUN_WORDS]
            lengths = self.bounds[run + 1] - self.bounds[run]
            ends = np.concatenate([[0], np.cumsum(lengths)])
            ids = self.ids[np.repeat(self.bounds[run] - ends[:-1], lengths) + np.arange(ends[-1])]
            first = int(np.searchsorted(bounds, lo, side="right")) - 1
            last = int(np.searchsorted(bounds, lo + len(run), side="left"))
            cuts = ends[np.clip(bounds[first : last + 1] - lo, 0, len(run))].tolist()
            for row, (a, b) in enumerate(zip(cuts[:-1], cuts[1:]), first):
                if b > a:
                    yield row, ids[a:b]


class Checksums:
    """CRC-32 of consecutive pieces of an id sequence, read as little-endian 32-bit numbers."""

    def __init__(self, lengths: Iterable[int]):
        self.lengths = iter(lengths)
        self.open = next(self.lengths)
        self.done: list[int] = []
        self.count = self.crc = 0

    def add(self, ids: np.ndarray) -> None:
        while len(ids):
            part, ids = ids[: self.open - self.count], ids[self.open - self.count :]
            self.crc = zlib.crc32(part, self.crc)
            self.count += len(part)
            if self.count == self.open:
                self.done.append(self.crc)
                self.open, self.count, self.crc = next(self.lengths, 0), 0, 0


def _checksums(tokenizer: WordTokenizer, texts: pa.Array, end_id: int, lengths: list[Iterable[int]]) -> list[Checksums]:
    sums = [Checksums(x) for x in lengths]
    for row, ids in tokenizer.runs(texts):
        sums[row].add(ids)
    for s in sums:
        s.add(np.array([end_id], dtype="<u4"))
    return sums


def combinations(window: int) -> np.ndarray:
    """Rows (window, a, b, c): lengths that fill the window or an even part of it; b and c may be 0, and of three lengths two are equal."""
    rows = []
    while window > 1:
        rows.append([(window, window, 0, 0)])
        rows.append([(window, a, window - a, 0) for a in range(1, window // 2 + 1)])
        rows.append([(window, a, a, window - 2 * a) for a in range(1, (window + 1) // 2)])
        window //= 2
    return np.array([(1, 1, 0, 0), *itertools.chain(*rows)], dtype=np.int64)


def solve_counts(parts: np.ndarray, histogram: np.ndarray) -> np.ndarray:
    """Non-negative repeat counts whose combinations come nearest to the histogram, by accelerated projected gradients."""
    step = 1 / (3 * max(1, np.bincount(parts[parts > 0], minlength=1).max()))
    x = ahead = np.zeros(len(parts))
    speed = 1.0
    for _ in range(SOLVER_STEPS):
        rest = histogram - np.bincount(parts.ravel(), np.repeat(ahead, 3), len(histogram))
        rest[0] = 0
        new = np.maximum(0, ahead + step * rest[parts].sum(axis=1))
        faster = (1 + np.sqrt(1 + 4 * speed**2)) / 2
        x, ahead, speed = new, new + (speed - 1) / faster * (new - x), faster
    return x


class Layout:
    """Where the leftover of every document goes, by its length and its rank among those of equal length.

    Addresses count tokens from the start of the first sequence.
    """

    def __init__(self, histogram: np.ndarray, window: int):
        """``histogram[n]`` is the number of leftovers of n tokens, n from 0 to window - 1."""
        left = histogram.astype(np.int64)
        left[0] = 0
        table = combinations(window)
        table = table[(table[:, 1:] < window).all(axis=1)]
        present = left > 0
        present[0] = True
        table = table[present[table[:, 1:]].all(axis=1)]
        wanted = solve_counts(table[:, 1:], left.astype(float)) if len(table) else np.zeros(0)
        chosen: dict[int, int] = {}
        rounded = np.rint(wanted).astype(np.int64)
        everything = np.full(len(table), left.sum())
        # First the solution, largest counts first; then whatever else fits, largest windows first.
        for limits, order in ((rounded, np.argsort(-wanted, kind="stable")), (everything, range(len(table)))):
            for i in order:
                if not limits[i]:
                    continue
                parts = [p for p in table[i, 1:].tolist() if p]
                n = min(int(limits[i]), *(int(left[p]) // parts.count(p) for p in parts))
                if n:
                    chosen[int(i)] = chosen.get(int(i), 0) + n
                    for p in parts:
                        left[p] -= n
        used = np.zeros(window, dtype=np.int64)
        rows, address = [], 0
        for i in sorted(chosen, key=lambda i: (-table[i, 0], i)):
            offset = 0
            for p in filter(None, table[i, 1:].tolist()):
                rows.append((p, used[p], address + offset, table[i, 0]))
                used[p] += chosen[i]
                offset += p
            address += chosen[i] * int(table[i, 0])
        for p in np.flatnonzero(left)[::-1].tolist():
            rows.append((p, used[p], address, p))
            address += int(left[p]) * p
        rows = np.array(rows, dtype=np.int64).reshape(-1, 4)
        rows = rows[np.lexsort((rows[:, 1], rows[:, 0]))]
        self.keys = (rows[:, 0] << 50) + rows[:, 1]
        self.address, self.stride = rows[:, 2], rows[:, 3]
        self.window, self.full = window, address // window
        # The last tokens make sequences of falling powers of two.
        sizes = [1 << b for b in range(window.bit_length(), -1, -1) if address % window >> b & 1]
        self.edges = self.full * window + np.cumsum([0, *sizes])

    def addresses(self, lengths: np.ndarray, ranks: np.ndarray) -> np.ndarray:
        keys = (lengths.astype(np.int64) << 50) + ranks
        at = np.searchsorted(self.keys, keys, side="right") - 1
        return self.address[at] + (keys - self.keys[at]) * self.stride[at]

    def sequences(self, address: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Sequence, offset in it and free tokens from there on, for each address."""
        sequence, offset = address // self.window, address % self.window
        room = self.window - offset
        tail = np.flatnonzero(address >= self.edges[0])
        block = np.searchsorted(self.edges, address[tail], side="right") - 1
        sequence[tail] = self.full + block
        offset[tail] = address[tail] - self.edges[block]
        room[tail] = self.edges[np.minimum(block + 1, len(self.edges) - 1)] - address[tail]
        return sequence, offset, room


PIECE = "start long, length long, ids_crc32 long, doc_tokens long, sequence_id long, offset long"


def _pieces(layout: Layout, first_sequence: int):
    """One row per piece; a leftover that crosses the end of a sequence has no checksum yet."""

    def place(batches):
        for batch in batches:
            column = {n: batch.column(n).to_numpy(zero_copy_only=False) for n in batch.schema.names if n != "full"}
            doc = np.arange(batch.num_rows)
            full = batch.column("full")
            n_full, sums = full.value_lengths().to_numpy(), full.flatten().to_numpy()
            own = np.repeat(doc, n_full)
            nth = np.arange(len(own)) - np.repeat(np.cumsum(n_full) - n_full, n_full)
            width = np.full(len(own), layout.window)
            rows = [(own, nth * layout.window, width, sums, column["full_rank"][own] + nth, 0 * nth, np.ones(len(own), bool))]
            doc = doc[column["rest"] > 0]
            start, length = n_full[doc].astype(np.int64) * layout.window, column["rest"][doc].astype(np.int64)
            address = layout.addresses(length, column["rank"][doc])
            crc, uncut = column["rest_crc"][doc], True
            while len(doc):
                sequence, offset, room = layout.sequences(address)
                taken = np.minimum(length, room)
                more = taken < length
                rows.append((doc, start, taken, crc, sequence + first_sequence, offset, ~more & uncut))
                doc, start, length, address = doc[more], (start + taken)[more], (length - taken)[more], (address + taken)[more]
                crc, uncut = crc[more], False
            doc, start, length, crc, sequence, offset, whole = map(np.concatenate, zip(*rows))
            yield pa.RecordBatch.from_arrays(
                [
                    pa.array(column["doc_id"][doc]),
                    pa.array(column["text_key"][doc]),
                    pa.array(column["rank"][doc]),
                    pa.array(start.astype(np.int64)),
                    pa.array(length.astype(np.int64)),
                    pa.array(crc.astype(np.int64), mask=~whole),
                    pa.array(column["doc_tokens"][doc]),
                    pa.array(sequence.astype(np.int64)),
                    pa.array(offset.astype(np.int64)),
                ],
                names=["doc_id", "text_key", "rank", *[c.split()[0] for c in PIECE.split(", ")]],
            )

    return place


def packed_pieces(documents: DataFrame, tokenizer_path: str, end_id: int = 2, window: int = 4096) -> DataFrame:
    """Pack all documents into sequences of ``window`` tokens (a power of two), almost without padding.

    Takes ``doc_id`` (unique) and ``text``; other columns are ignored.
    ``tokenizer_path`` names a definition for the tokenizers library; only the
    driver reads it. A document's tokens are the ids of its text, without added
    special tokens, and then ``end_id``; a null or empty text has that one alone.
    Returns one row per piece of a document: ``doc_id``, ``start`` (tokens of the
    document before it), ``length``, ``ids_crc32`` (of its ids as little-endian
    32-bit numbers), ``doc_tokens``, ``sequence_id`` and ``offset`` in the
    sequence. Every token lies in one piece, and pieces fill their sequence
    without gaps. All sequences are full, but for at most one each of 1, 2, 4 and
    so on tokens. Rows that repeat both id and text are packed as often as they
    come. An empty table gives an empty result.
    """
    spark = documents.sparkSession
    with open(tokenizer_path, encoding="utf-8") as f:
        tokenizer = spark.sparkContext.broadcast(WordTokenizer(f.read()))

    def measure(batches):
        for part in portions(batches, "text", PORTION_BYTES):
            sums = _checksums(tokenizer.value, part.column("text"), end_id, [itertools.repeat(window)] * part.num_rows)
            yield pa.RecordBatch.from_arrays(
                [
                    part.column("doc_id"),
                    part.column("text_key"),
                    pa.array([len(s.done) * window + s.count for s in sums], pa.int64()),
                    pa.array([s.done for s in sums], pa.list_(pa.int64())),
                    pa.array([s.count for s in sums], pa.int32()),
                    pa.array([s.crc for s in sums], pa.int64()),
                ],
                names=["doc_id", "text_key", "doc_tokens", "full", "rest", "rest_crc"],
            )

    def check(batches):
        for part in portions(batches, "text", PORTION_BYTES):
            cuts = part.column("cuts").to_pylist()
            lengths = [[*([window] * (c[0]["start"] // window)), *(p["length"] for p in c)] for c in cuts]
            sums = _checksums(tokenizer.value, part.column("text"), end_id, lengths)
            last = [s.done[-len(c) :] for s, c in zip(sums, cuts)]
            yield pa.RecordBatch.from_arrays(
                [part.column("doc_id"), part.column("cuts"), pa.array(last, pa.list_(pa.int64()))],
                names=["doc_id", "cuts", "sums"],
            )

    text_key = F.xxhash64("text").alias("text_key")
    texts = documents.select(F.col("doc_id").cast("long"), text_key, "text")
    measured = "doc_id long, text_key long, doc_tokens long, full array<long>, rest int, rest_crc long"
    sized = materialize(texts.mapInArrow(measure, measured), "packing-lengths")

    slots = sized.count() // SLOT_ROWS + 1
    sized = sized.withColumn("slot", F.expr(f"pmod(xxhash64(doc_id, text_key), {slots})"))
    counts = sized.groupBy("slot", "rest").agg(F.count("*").alias("n"), F.sum(F.size("full")).alias("n_full"))
    counts = materialize(counts, "packing-counts")
    histogram = np.zeros(window, dtype=np.int64)
    n_full = 0
    for row in counts.groupBy("rest").agg(F.sum("n").alias("n"), F.sum("n_full").alias("n_full")).collect():
        histogram[row.rest] = row.n
        n_full += row.n_full
    layout = Layout(histogram, window)

    before = Window.rowsBetween(Window.unboundedPreceding, -1)
    firsts = counts.select(
        "slot", "rest", F.coalesce(F.sum("n").over(before.partitionBy("rest").orderBy("slot")), F.lit(0)).alias("first")
    )
    by_slot = counts.groupBy("slot").agg(F.sum("n_full").alias("n_full"))
    by_slot = by_slot.select("slot", F.coalesce(F.sum("n_full").over(before.orderBy("slot")), F.lit(0)).alias("first_full"))
    in_slot = Window.partitionBy("slot").orderBy("rest", "doc_id", "text_key")
    alike = Window.partitionBy("slot", "rest").orderBy("doc_id", "text_key")
    ranked = (
        sized.withColumn("before_full", F.sum(F.size("full")).over(in_slot.rowsBetween(Window.unboundedPreceding, 0)))
        .withColumn("nth", F.row_number().over(alike) - 1)
        .join(firsts, ["slot", "rest"])
        .join(by_slot, "slot")
        .select(
            "doc_id", "text_key", "doc_tokens", "full", "rest", "rest_crc", (F.col("first") + F.col("nth")).alias("rank"),
            (F.col("first_full") + F.col("before_full") - F.size("full")).alias("full_rank"),
        )
    )
    pieces = materialize(ranked.mapInArrow(_pieces(layout, n_full), f"doc_id long, text_key long, rank long, {PIECE}"), "packing-pieces")

    whole = pieces.where("ids_crc32 IS NOT NULL").drop("text_key", "rank")
    cuts = F.sort_array(F.collect_list(F.struct("start", "length", "sequence_id", "offset", "doc_tokens")))
    cut = pieces.where("ids_crc32 IS NULL").groupBy("doc_id", "text_key", "rank").agg(cuts.alias("cuts"))
    cut_type = "array<struct<start:long,length:long,sequence_id:long,offset:long,doc_tokens:long>>"
    checked = texts.join(cut, ["doc_id", "text_key"]).select("doc_id", "text", "cuts")
    checked = checked.mapInArrow(check, f"doc_id long, cuts {cut_type}, sums array<long>")
    checked = checked.select("doc_id", F.explode(F.arrays_zip("cuts", "sums")).alias("x")).select(
        "doc_id", "x.cuts.start", "x.cuts.length", F.col("x.sums").alias("ids_crc32"), "x.cuts.doc_tokens",
        "x.cuts.sequence_id", "x.cuts.offset",
    )
    # Each of several equal rows finds the pieces of all of them.
    return whole.unionByName(checked.dropDuplicates(["sequence_id", "offset"]))
