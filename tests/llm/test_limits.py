"""Results don't change where texts, words or items are very long, very short or repeated."""

import os
import random

import numpy as np
import pytest

from pacelab.llm import language_model
from pacelab.llm.decontamination import benchmark_overlaps
from pacelab.llm.language_id import fit_centroids
from pacelab.llm.token_counts import read_pieces

VOCABULARY = os.path.join(os.environ.get("TOKENIZER_DIR", ""), "piece_bpe_32k.model")


def test_long_words_score_alike_in_any_slices(monkeypatch):
    lattice = language_model.Lattice(read_pieces(VOCABULARY))
    draw = random.Random(2)
    word = " " + "".join(draw.choice(["in", "ter", "na", "tion", "al", "é"]) for _ in range(300))
    matrix = np.frombuffer(word.encode() * 2, np.uint8).reshape(2, -1)
    whole, counts = lattice.log_probabilities(matrix), lattice.expected_counts(matrix)
    total = np.full(matrix.shape[1] + 1, -np.inf)
    total[0] = 0
    pieces = lattice._pieces(matrix[:1])[0]
    for end in range(1, len(total)):
        logs = [total[end - 1 - k] + lattice.log_weights[p] for k, p in enumerate(pieces[end - 1]) if p >= 0]
        total[end] = np.logaddexp.reduce(logs)
    assert whole == pytest.approx([total[-1]] * 2)
    for size in (7, 64, 501):
        monkeypatch.setattr(language_model, "SLICE_BYTES", size)
        assert lattice.log_probabilities(matrix) == pytest.approx(whole)
        assert lattice.expected_counts(matrix) == pytest.approx(counts)


def test_short_benchmark_items_are_found_as_whole_lines(spark):
    docs = [(1, "some words\nTwo plus two?\nmore"), (2, "two plus two"), (3, "so two plus two is four"), (4, None), (5, "\n\n four\n"), (6, "")]
    items = [(7, "Two plus two?"), (8, "four"), (9, ""), (10, None), (11, "more")]
    found = benchmark_overlaps(
        spark.createDataFrame(docs, "doc_id long, text string"), spark.createDataFrame(items, "item_id long, text string")
    )
    rows = {(r.doc_id, r.item_id, r.first_word, r.end_word) for r in found.collect()}
    assert rows == {(1, 7, 2, 5), (1, 11, 5, 6), (2, 7, 0, 3), (5, 8, 0, 1)}


def test_many_items_with_a_common_opening(spark):
    """Made-up questions that share their first words."""
    items = [(i, f"Which of the following is true about number {i}") for i in range(600)]
    docs = [(i, f"{text} and so on") for i, text in items]
    found = benchmark_overlaps(
        spark.createDataFrame(docs, "doc_id long, text string"), spark.createDataFrame(items, "item_id long, text string")
    )
    assert found.where("doc_id = item_id AND equal_words = 9").count() == 600


def test_language_frequencies_count_all_texts(spark):
    rows = [("aaa bbb", "x")] * 3000 + [("ccc ddd", "x"), ("eee", "y")]
    labelled = spark.createDataFrame(rows, "text string, lang string")
    langs, centroids, _, idf = fit_centroids(labelled)
    assert langs == ["x"] * langs.count("x") + ["y"] and len(centroids) <= 3
    assert sorted(set(np.round(np.exp(idf - 0.1), 2))) == [pytest.approx(3003 / 3001, abs=0.01), pytest.approx(3003 / 2), 3003]
