"""Log-probabilities of texts under a subword lattice.

The pieces of an existing vocabulary are the symbols of a unigram model. A word's
probability is the sum over all its segmentations into pieces, found by a forward
recursion in log space. Piece weights start from the vocabulary's own scores and
are re-estimated on the distinct words of the training texts. A word seen in
training has one more path through its lattice, the whole word, with its
discounted frequency; the discount is what the paths over pieces share.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from pacelab.llm.hash_index import HashIndex
from pacelab.llm.token_counts import MARK, read_pieces
from pacelab.llm.words import FOLDED, hashed_words, portions, text_bytes, word_bytes
from pacelab.session import materialize

ROUNDS = 2
#: Words sent to every task; counts of all others are joined.
FREQUENT_WORDS = 1 << 18
#: A longer word is worked on in slices of this many bytes; segmentations run across them.
SLICE_BYTES = 1 << 14
_STEP = np.uint64(0x9E3779B97F4A7C15)


class Lattice:
    """All segmentations of words into pieces; any byte is a piece as well."""

    def __init__(self, pieces: list[tuple[str, float]]):
        """Weights begin as the inverse of the rank that each piece's score tells."""
        weight = {bytes([b]): 1e-9 for b in range(256)}
        for piece, score in pieces:
            text = piece.replace(MARK, " ")
            if "  " not in text and text == text.lower():
                weight[text.encode()] = 1 / (1 - score)
        self.width = max(map(len, weight))
        hashes = np.zeros(len(weight), dtype=np.uint64)
        for i, text in enumerate(weight):
            value = 0
            for b in text:
                value = (value * int(_STEP) + int(FOLDED[b] if b != 32 else _STEP)) % (1 << 64)
            hashes[i] = value
        self.index = HashIndex(hashes)
        self.letters = FOLDED.copy()
        self.letters[32] = _STEP
        self.leads = np.array([text[:1] == b" " for text in weight])
        weights = np.array(list(weight.values()))
        self.set_weights(weights, weights[self.leads].sum())

    def set_weights(self, weights: np.ndarray, words: float) -> None:
        """Weigh the pieces that begin a word among themselves, all others together with the word's end."""
        inner = weights[~self.leads].sum() + words
        sums = np.where(self.leads, weights[self.leads].sum(), inner)
        self.log_weights = np.append(np.log(weights / sums), -np.inf)
        self.log_end = np.log(words / inner)

    def _pieces(self, words: np.ndarray) -> np.ndarray:
        """For words of one length: the piece that ends at each byte, by its length; -1 for none."""
        n, length = words.shape
        values, width = self.letters[words], min(length, self.width)
        found = np.full((n, length, width), -1, dtype=np.int32)
        run = np.zeros_like(values)
        for k in range(width):
            run = run[:, : length - k] * _STEP + values[:, k:]
            found[:, k:, k] = self.index.find(run.ravel()).reshape(run.shape)
        return found

    def _ends(self, words: np.ndarray, lo: int, hi: int) -> np.ndarray:
        """The pieces that end at the bytes from ``lo`` to ``hi``, wherever they begin."""
        first = max(0, lo - self.width + 1)
        return self._pieces(words[:, first:hi])[:, lo - first :]

    def _forward(self, words: np.ndarray) -> np.ndarray:
        """Log probability of everything before each byte, over all segmentations."""
        n, length = words.shape
        total = np.full((n, length + 1), -np.inf)
        total[:, 0] = 0
        for lo in range(0, length, SLICE_BYTES):
            logs = self.log_weights[self._ends(words, lo, min(length, lo + SLICE_BYTES))]
            for i in range(logs.shape[1]):
                end = lo + i + 1
                k = min(end, logs.shape[2])
                total[:, end] = _log_sum(total[:, end - k : end][:, ::-1] + logs[:, i, :k])
        return total

    def _backward(self, words: np.ndarray) -> np.ndarray:
        """Log probability of everything from each byte on."""
        n, length = words.shape
        total = np.full((n, length + 1), -np.inf)
        total[:, length] = 0
        for lo in reversed(range(0, length, SLICE_BYTES)):
            hi = min(length, lo + SLICE_BYTES)
            logs = self.log_weights[self._ends(words, lo, min(length, hi + self.width - 1))]
            for start in range(hi - 1, lo - 1, -1):
                k = np.arange(min(length - start, logs.shape[2]))
                total[:, start] = _log_sum(total[:, start + 1 + k] + logs[:, start - lo + k, k])
        return total

    def log_probabilities(self, words: np.ndarray) -> np.ndarray:
        return self._forward(words)[:, -1]

    def expected_counts(self, words: np.ndarray) -> np.ndarray:
        """How often each piece occurs in the words, over all segmentations by their probability."""
        before, after = self._forward(words), self._backward(words)
        length, counts = words.shape[1], np.zeros(len(self.leads))
        for lo in range(0, length, SLICE_BYTES):
            pieces = self._ends(words, lo, min(length, lo + SLICE_BYTES))
            word, end, k = np.nonzero(pieces >= 0)
            piece, end = pieces[word, end, k], end + lo
            share = before[word, end - k] + self.log_weights[piece] + after[word, end + 1] - before[word, -1]
            counts += np.bincount(piece, weights=np.exp(share), minlength=len(counts))
        return counts


def _log_sum(values: np.ndarray) -> np.ndarray:
    top = values.max(axis=1)
    return top + np.log(np.exp(values - top[:, None]).sum(axis=1))


def equal_lengths(words: pa.Array, cells: int = 1 << 18):
    """(rows, matrix) for words of equal length, each led by a space."""
    data, offsets = np.frombuffer(words.buffers()[2], np.uint8), np.frombuffer(words.buffers()[1], np.int32)
    starts = offsets[words.offset : words.offset + len(words) + 1].astype(np.int64)
    lengths = np.diff(starts)
    order = np.argsort(lengths, kind="stable")
    edges = np.flatnonzero(np.diff(lengths[order])) + 1
    for rows in np.split(order, edges):
        size = int(lengths[rows[0]]) if len(rows) else 0
        step = max(1, cells // max(1, size * min(size, 48)))
        for i in range(0, len(rows) if size else 0, step):
            own = rows[i : i + step]
            matrix = data[starts[own][:, None] + np.arange(size)]
            yield own, np.hstack([np.full((len(own), 1), 32, np.uint8), matrix])


def _count_words(batches):
    """doc text and held_out -> the distinct words of a portion with their counts."""
    for part in portions(batches, "text", 12 << 20):
        data, offsets = text_bytes(part.column("text"))
        hashes, starts, bounds = hashed_words(data, offsets)
        if not len(hashes):
            continue
        trains = np.repeat(~np.array(part.column("held_out")), np.diff(bounds))
        keys, first, which = np.unique(hashes, return_index=True, return_inverse=True)
        yield pa.RecordBatch.from_arrays(
            [
                pa.array(keys.view(np.int64)),
                word_bytes(data, offsets, starts[first]),
                pa.array(np.bincount(which, minlength=len(keys))),
                pa.array(np.bincount(which, weights=trains, minlength=len(keys)).astype(np.int64)),
            ],
            names=["hash", "word", "total", "trained"],
        )


def _expect(lattice):
    def counts(batches):
        sums = np.zeros(len(lattice.value.leads))
        for batch in batches:
            for _, words in equal_lengths(batch.column("word")):
                sums += lattice.value.expected_counts(words)
        used = np.flatnonzero(sums)
        yield pa.RecordBatch.from_arrays([pa.array(used), pa.array(sums[used])], names=["piece", "times"])

    return counts


def _score_words(lattice):
    def scores(batches):
        for batch in batches:
            logs = np.full(batch.num_rows, lattice.value.log_end)
            for rows, words in equal_lengths(batch.column("word")):
                logs[rows] += lattice.value.log_probabilities(words)
            columns = [batch.column(c) for c in ("hash", "total", "trained")]
            yield pa.RecordBatch.from_arrays(
                [*columns, pa.array(logs / np.log(10))], names=["hash", "total", "trained", "score"]
            )

    return scores


def _sum_frequent(frequent):
    """Sums over a text's frequent words, and the list of its other words."""

    def sums(batches):
        index, logs, known, scores = frequent.value
        for part in portions(batches, "text"):
            hashes, _, bounds = hashed_words(*text_bytes(part.column("text")))
            at = index.find(hashes)
            totals = [np.concatenate([[0], np.cumsum(column[at])]) for column in (known, logs, scores)]
            rare = np.flatnonzero(at < 0)
            yield pa.RecordBatch.from_arrays(
                [
                    part.column("doc_id"),
                    part.column("held_out"),
                    pa.array(np.diff(bounds)),
                    *(pa.array(np.diff(t[bounds])) for t in totals),
                    pa.ListArray.from_arrays(
                        pa.array(np.searchsorted(rare, bounds).astype(np.int32)), pa.array(hashes[rare].view(np.int64))
                    ),
                ],
                names=["doc_id", "held_out", "words", "known", "base", "score", "rare"],
            )

    return sums


def language_model_scores(documents: DataFrame, vocabulary_path: str, held_out: Column) -> DataFrame:
    """Score every text by a subword lattice and by add-one word frequencies.

    Takes ``doc_id`` (unique) and ``text``. Both models learn from the rows where
    ``held_out`` is false. Tokens are the words, with A-Z lower-cased, and one end
    per text. Returns ``doc_id``, ``held_out``, ``n_tokens``, ``n_known`` (tokens
    seen in training), ``train_tokens``, ``base_score`` and ``score``, both log10
    probabilities of the whole text. A null or empty text is its end alone. If
    nothing is left to train on, all counts are zero and both scores stay finite.
    """
    spark = documents.sparkSession
    documents = documents.select(
        F.col("doc_id").cast("long"), "text", F.coalesce(held_out, F.lit(False)).alias("held_out")
    )
    trained_texts = documents.where("NOT held_out").count()
    counted = documents.select("text", "held_out").mapInArrow(
        _count_words, "hash long, word binary, total long, trained long"
    )
    words = materialize(
        counted.groupBy("hash", "word").agg(F.sum("total").alias("total"), F.sum("trained").alias("trained")), "words"
    )

    seen = words.where("trained > 0")
    tokens, distinct, once, twice = seen.select(
        F.coalesce(F.sum("trained"), F.lit(0)),
        F.count("*"),
        F.expr("count_if(trained = 1)"),
        F.expr("count_if(trained = 2)"),
    ).first()
    lattice = Lattice(read_pieces(vocabulary_path))
    for _ in range(ROUNDS if distinct else 0):
        sent = spark.sparkContext.broadcast(lattice)
        found = seen.select("word").mapInArrow(_expect(sent), "piece long, times double")
        found = found.groupBy("piece").agg(F.sum("times").alias("times")).toArrow()
        weights = np.full(len(lattice.leads), 0.01)
        weights[found["piece"].to_numpy()] += found["times"].to_numpy()
        lattice.set_weights(weights, distinct)

    end_share = (trained_texts + 1) / (tokens + trained_texts + 2)
    discount = once / (once + 2 * twice) if twice else 0.5
    whole = F.greatest(F.col("trained") - discount, F.lit(0.0)) / max(tokens, 1)
    by_pieces = discount * distinct / tokens if tokens else 1.0
    sent = spark.sparkContext.broadcast(lattice)
    scored = words.mapInArrow(_score_words(sent), "hash long, total long, trained long, score double")
    # Where a long word's probability is too small for a double, its logarithm alone counts.
    mixed = F.log10(whole + by_pieces * F.pow(F.lit(10.0), "score"))
    score = F.when((F.col("score") > -300) | (F.col("trained") > 0), mixed).otherwise(
        F.col("score") + float(np.log10(by_pieces))
    )
    scored = materialize(scored.withColumn("score", score + float(np.log10(1 - end_share))), "word-scores")
    train_tokens = tokens + trained_texts
    log_all = float(np.log10(train_tokens + distinct + (trained_texts > 0) + 1))

    sizes = scored.groupBy(F.floor(F.log2("total")).alias("power")).count().orderBy(F.desc("power")).collect()
    least, taken = 64, 0
    for row in sizes:
        taken += row["count"]
        if taken > FREQUENT_WORDS:
            break
        least = row["power"]
    top = scored.where(F.col("total") >= F.lit(2.0**least)).toArrow()
    columns = [np.log10(top["trained"].to_numpy() + 1.0), top["trained"].to_numpy() > 0, top["score"].to_numpy()]
    columns = [np.append(c, 0.0) for c in columns]
    frequent = spark.sparkContext.broadcast((HashIndex(top["hash"].to_numpy().view(np.uint64)), *columns))

    summed = materialize(
        documents.mapInArrow(
            _sum_frequent(frequent),
            "doc_id long, held_out boolean, words long, known double, base double, score double, rare array<long>",
        ),
        "text-sums",
    )
    rare = summed.select("doc_id", F.explode("rare").alias("hash")).join(scored, "hash")
    rare = rare.groupBy("doc_id").agg(
        F.expr("count_if(trained > 0)").alias("rare_known"),
        F.sum(F.log10(F.col("trained") + 1)).alias("rare_base"),
        F.sum("score").alias("rare_score"),
    )
    end_base, end_score = float(np.log10(trained_texts + 1)), float(np.log10(end_share))
    out = summed.drop("rare").join(rare, "doc_id", "left").fillna(0, ["rare_known", "rare_base", "rare_score"])
    return out.select(
        "doc_id",
        "held_out",
        (F.col("words") + 1).alias("n_tokens"),
        (F.col("known").cast("long") + F.col("rare_known") + int(trained_texts > 0)).alias("n_known"),
        F.lit(train_tokens).cast("long").alias("train_tokens"),
        (F.col("base") + F.col("rare_base") + end_base - (F.col("words") + 1) * log_all).alias("base_score"),
        (F.col("score") + F.col("rare_score") + end_score).alias("score"),
    )
