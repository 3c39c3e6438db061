"""Corpus operators against brute-force versions, on small rows that include odd ones."""

import collections
import itertools
import os
import random
import re
import textwrap
import zlib
from pathlib import Path

import pyarrow as pa
import pytest
from pyspark.sql import functions as F

import corpus_pipeline
from pacelab.llm import mixing, quality
from pacelab.llm.decontamination import BenchmarkIndex, benchmark_overlaps, without_benchmark_texts
from pacelab.llm.language_id import identify_languages
from pacelab.llm.language_model import language_model_scores
from pacelab.llm.licenses import MIT, license_scan
from pacelab.llm.near_duplicates import in_blocks, near_duplicates
from pacelab.llm.page_text import page_texts
from pacelab.llm.token_counts import token_counts
from pacelab.llm.url_filter import url_verdicts
from pacelab.llm.words import UNPUNCTUATED, hashed_words, text_bytes

COMMON_LICENSES = Path("/usr/share/common-licenses")
VOCABULARY = os.path.join(os.environ.get("TOKENIZER_DIR", ""), "piece_bpe_32k.model")
SCHEMA = "doc_id long, text string, source string, lang string, words int, count string"


def invented(seed: int, n: int) -> str:
    """Made-up words in made-up order."""
    draw = random.Random(seed)
    return " ".join("".join(draw.choice(["ta", "ri", "mo", "ne", "sul", "ka"]) for _ in range(draw.randint(1, 4))) for _ in range(n))


ODD = [None, "", "   ", "\n\n", "word", "é", "!!! ???", "x" * 3000, "a b c d", "Same\tText", "Same Text"]


@pytest.fixture(scope="module")
def texts():
    base = [invented(i, 120) for i in range(12)]
    near = [t.replace(" ", " new ", 1) for t in base[:5]]
    changed = [" ".join(w if i % 9 else "other" for i, w in enumerate(t.split())) for t in base[:4]]
    return [*ODD, *base, *base[:3], *near, *changed, invented(99, 9000)]


@pytest.fixture(scope="module")
def documents(spark, texts):
    rows = [(i, t, [None, "a", "b"][i % 3], ["xx", None][i % 2], i, "c") for i, t in enumerate(texts)]
    return spark.createDataFrame(rows, SCHEMA)


@pytest.fixture(scope="module")
def nothing(spark):
    return spark.createDataFrame([], SCHEMA)


def split(text):
    return [w for w in re.split("[\x09-\x0d\x20]+", text or "") if w]


def lowered(text):
    return (text or "").encode().lower().split()


def test_near_duplicates_match_all_pairs(documents, texts, nothing):
    sets = []
    for text in texts:
        w = lowered(text)
        sets.append({tuple(w[i : i + 5]) for i in range(max(1, len(w) - 4))} if w else set())
    root = list(range(len(texts)))
    for _ in texts:
        for i, a in enumerate(sets):
            for j, b in enumerate(sets):
                if a and b and 100 * len(a & b) >= 85 * len(a | b):
                    root[i] = root[j] = min(root[i], root[j])
    found = {r.doc_id: r for r in near_duplicates(documents).collect()}
    assert [found[i].component_id for i in range(len(texts))] == root
    assert [found[i].n_shingles for i in range(len(texts))] == [len(s) for s in sets]
    assert all(r.kept == (r.doc_id == r.component_id) for r in found.values())
    assert near_duplicates(nothing).count() == 0


def test_training_mix_has_no_copies_that_overlap_by_four_fifths(spark):
    words = invented(700, 200).split()
    copy = [*words[:180], *invented(701, 20).split()]
    a, b = ({tuple(w[i : i + 5]) for i in range(196)} for w in (words, copy))
    assert 0.80 <= len(a & b) / len(a | b) < 0.85
    docs = spark.createDataFrame([(1, " ".join(words)), (2, " ".join(copy)), (3, invented(702, 200))], "doc_id long, text string")
    assert {r.doc_id for r in corpus_pipeline.one_of_each(spark, docs, "").collect()} == {1, 3}


def test_many_short_texts_are_compared_in_small_blocks(spark):
    members = spark.range(10_000).selectExpr("0L AS component", "id AS doc_id", "6L AS n_shingles")
    blocks = [r["count"] for r in in_blocks(members).groupBy("block").count().collect()]
    assert sum(blocks) == 10_000
    assert max(blocks) < 2_000


def test_quality_counts_match_plain_python(documents, texts, nothing):
    found = {r.doc_id: r for r in quality.quality_verdicts(documents).collect()}
    for i, text in enumerate(texts):
        w = split(text)
        runs = collections.Counter(tuple(w[k : k + 3]) for k in range(len(w) - 2))
        repeated = {k + d for k in range(len(w) - 2) if runs[tuple(w[k : k + 3])] > 1 for d in range(3)}
        lines = [x for x in (text or "").split("\n") if split(x)]
        r = found[i]
        assert (r.n_words, r.word_chars, r.n_dup_lines, r.n_repeat_words) == (
            len(w),
            sum(map(len, w)),
            len(lines) - len(set(lines)),
            len(repeated),
        )
        assert r.base_failed == (len(w) < 50 or 100 * len(repeated) > 50 * len(w))
        assert not (r.kept and r.base_failed)
    assert quality.quality_verdicts(nothing).count() == 0


def test_quality_votes_out_texts_that_several_rules_reject(spark):
    good = [(i, invented(i, 150)) for i in range(60)]
    junk = [(100 + i, invented(i, 150).replace(" ", " ### ")) for i in range(8)]
    found = {r.doc_id: r.kept for r in quality.quality_verdicts(spark.createDataFrame(good + junk, "doc_id long, text string")).collect()}
    assert all(found[i] for i, _ in good)
    assert not any(found[i] for i, _ in junk)


def test_mixture_reaches_targets(spark, nothing):
    sizes = {"a": 400, "b": 300, "c": 200, None: 30}
    rows = [(k * 1000 + i, s) for k, (s, n) in enumerate(sizes.items()) for i in range(n)]
    docs = spark.createDataFrame(rows, "doc_id long, source string")
    mixed = mixing.mixture(docs, F.lit(10), F.lit(0.5)).collect()
    targets = {r.source: r.target for r in mixed}
    # The null source stops at three times its size; the rest is shared 5 : 2 : 1.
    total, fixed = 10 * sum(sizes.values()), 900
    expected = {None: fixed, "a": (total - fixed) * 5 / 8, "b": (total - fixed) * 2 / 8, "c": (total - fixed) / 8}
    assert targets == pytest.approx(expected)
    for source, target in targets.items():
        taken = [r.taken for r in mixed if r.source == source]
        assert abs(sum(taken) - target) <= 5
        assert max(taken) <= 30
        assert max(taken) - min(taken) <= 10
    again = mixing.mixture(docs.repartition(7), F.lit(10), F.lit(0.5)).collect()
    assert sorted(again) == sorted(mixed)
    assert mixing.mixture(nothing, F.lit(1), F.lit(1.0)).count() == 0


def test_mixed_documents_repeat_and_keep_columns(documents):
    decided = mixing.mixture(documents, F.size(quality.words()), mixing.text_weight())
    mixed = mixing.mixed_documents(documents, decided)
    assert mixed.columns == documents.columns
    assert mixed.count() == decided.agg(F.sum("times")).first()[0]


def test_token_counts_match_the_library(documents, texts, nothing):
    from sentencepiece import SentencePieceProcessor

    library = SentencePieceProcessor(model_file=VOCABULARY)
    found = {r.doc_id: r for r in token_counts(documents, VOCABULARY).collect()}
    for i, text in enumerate(texts):
        assert found[i].n_tokens == len(library.encode(text or ""))
        assert found[i].n_bytes == len((text or "").encode())
    assert token_counts(nothing, VOCABULARY).count() == 0


def test_likelihoods(documents, texts, nothing):
    import math

    held = F.crc32(F.col("doc_id").cast("string")) % 7 == 2
    found = {r.doc_id: r for r in language_model_scores(documents, VOCABULARY, held).collect()}
    tokens = {i: [*lowered(t), None] for i, t in enumerate(texts)}
    counts = collections.Counter()
    for i, own in tokens.items():
        if zlib.crc32(str(i).encode()) % 7 != 2:
            counts.update(own)
    n, v = sum(counts.values()), len(counts)
    for i, own in tokens.items():
        assert found[i].base_score == pytest.approx(sum(math.log10((counts[t] + 1) / (n + v + 1)) for t in own))
        assert (found[i].n_tokens, found[i].train_tokens) == (len(own), n)
        assert found[i].n_known == sum(counts[t] > 0 for t in own)
        assert math.isfinite(found[i].score) and found[i].score < 0
    assert language_model_scores(nothing, VOCABULARY, held).count() == 0


def test_lattice_sums_over_all_segmentations():
    import numpy as np

    from pacelab.llm.language_model import Lattice

    lattice = Lattice([("▁a", -1.0), ("ab", -2.0), ("b", -3.0), ("▁ab", -4.0)])
    word = np.frombuffer(b" ab", np.uint8)[None, :]
    spell = {" ": 32, "a": 97, "b": 98, " a": 256, "ab": 257, " ab": 258}
    ways = [[" ", "a", "b"], [" a", "b"], [" ", "ab"], [" ab"]]
    total = sum(np.exp(sum(lattice.log_weights[spell[p]] for p in way)) for way in ways)
    assert lattice.log_probabilities(word)[0] == pytest.approx(np.log(total))


def test_languages_of_held_out_texts(spark, documents, nothing):
    parts = {"xx": ["the", "ing", "and", "ou"], "yy": ["ção", "não", "lh", "qu"]}
    draw = random.Random(3)
    rows = [(i, " ".join("".join(draw.choices(parts[lang], k=2)) for _ in range(60)), lang) for i in range(80) for lang in parts]
    rows = [(k, t, lang) for k, (_, t, lang) in enumerate(rows)]
    learned = spark.createDataFrame(rows[:100], "doc_id long, text string, lang string")
    asked = spark.createDataFrame([*rows[100:], (900, None, None), (901, "12 !", None)], learned.schema)
    found = {r.doc_id: r for r in identify_languages(asked, learned).collect()}
    assert all(found[i].lang_pred == lang and not found[i].rejected for i, _, lang in rows[100:])
    assert all(found[i].lang_pred == "und" and found[i].score == 0 and found[i].rejected for i in (900, 901))
    assert {r.lang_pred for r in identify_languages(documents, nothing).collect()} == {"und"}


def test_benchmark_items_with_changed_words_are_found(spark, documents, nothing):
    item = invented(500, 40)
    words = item.split()
    words[12], words[29] = "changed", "again"
    rows = [
        (1, f"{invented(501, 80)} {item}. {invented(502, 50)}"),
        (2, f"{invented(503, 80)} {' '.join(words).upper()}"),
        (3, invented(504, 200)),
        (4, " ".join(item.split()[:20])),
        (5, None),
    ]
    docs = spark.createDataFrame(rows, "doc_id long, text string")
    items = spark.createDataFrame([(7, item), (8, None), (9, ""), (7, item)], "item_id long, text string")
    found = {(r.doc_id, r.item_id): r for r in benchmark_overlaps(docs, items).collect()}
    assert set(found) == {(1, 7), (2, 7), (4, 7)}
    assert (found[1, 7].equal_words, found[1, 7].first_word, found[1, 7].end_word) == (40, 80, 120)
    assert found[2, 7].equal_words == 38
    assert {r.doc_id for r in without_benchmark_texts(docs, items).collect()} == {3, 5}
    assert benchmark_overlaps(documents, items.limit(0)).count() == 0
    assert benchmark_overlaps(nothing, items).count() == 0


@pytest.mark.parametrize("size", [5, 8, 10, 11, 12, 15, 16, 20])
def test_benchmark_items_are_found_wherever_a_fifth_is_changed(size):
    item = [f"w{i}" for i in range(size)]
    index = BenchmarkIndex(pa.table({"item_id": [1], "text": [" ".join(item)]}))
    ways = [out for k in range(size // 5 + 1) for out in itertools.combinations(range(size), k)]
    texts = [" ".join(["before", *("other" if i in out else w for i, w in enumerate(item)), "after"]) for out in ways]
    words, _, bounds = hashed_words(*text_bytes(pa.array(texts)), UNPUNCTUATED)
    assert [text for text, *_ in index.matches(words, bounds)] == list(range(len(ways)))


def test_long_benchmark_item_with_every_sixth_word_changed():
    item = [f"w{i}" for i in range(60)]
    index = BenchmarkIndex(pa.table({"item_id": [1], "text": [" ".join(item)]}))
    text = " ".join(w if i % 6 else "other" for i, w in enumerate(item))
    assert len(index.matches(*hashed_words(*text_bytes(pa.array([text])), UNPUNCTUATED)[::2])) == 1


def test_licenses_in_any_layout(spark, nothing):
    copy = "MIT License\n\nCopyright (c) 2019 Somebody\n\n" + MIT.replace(" ", "\n  ", 40).lower()
    rows = [(1, copy), (2, "Some text.\nReleased under the MIT Licence!\nMore."), (3, MIT + " More."), (4, None), (5, "...")]
    found = {r.doc_id: r for r in license_scan(spark.createDataFrame(rows, "doc_id long, text string")).collect()}
    assert [found[i].license for i in range(1, 6)] == ["MIT", None, None, None, None]
    assert found[2].notices == ["MIT"]
    assert found[4].digest is None and found[5].digest is None
    assert license_scan(nothing).count() == 0


@pytest.mark.skipif(not COMMON_LICENSES.is_dir(), reason="needs the system's licence texts")
def test_long_licenses_in_any_width(spark):
    files = {"Apache-2.0": "Apache-2.0", "GPL-2": "GPL-2.0", "GPL-3": "GPL-3.0", "LGPL-3": "LGPL-3.0", "MPL-2.0": "MPL-2.0", "CC0-1.0": "CC0-1.0"}
    rows = []
    for name, license in files.items():
        whole = (COMMON_LICENSES / name).read_text()
        terms = whole.split("END OF TERMS AND CONDITIONS")[0]
        head, *parts = terms.split("\n\n")
        heads = [p for p in parts if "Copyright (C)" in p]
        narrow = "\n\n".join([head, *(p if p in heads else textwrap.fill(p, 50) for p in parts)])
        rows += [(len(rows) + k, text, license) for k, text in enumerate([whole, terms, narrow])]
    docs = spark.createDataFrame(rows, "doc_id long, text string, expected string")
    assert {r.doc_id: r.license for r in license_scan(docs).collect()} == {i: license for i, _, license in rows}


def test_license_headers_of_source_files(spark):
    lines = [
        "// SPDX-License-Identifier: MIT",
        "# SPDX-License-Identifier: GPL-2.0-or-later",
        '   Licensed under the Apache License, Version 2.0 (the "License");',
    ]
    docs = spark.createDataFrame([(i, f"{line}\nint x;") for i, line in enumerate(lines)], "doc_id long, text string")
    assert {r.doc_id: r.notices for r in license_scan(docs).collect()} == {0: ["MIT"], 1: ["GPL-2.0"], 2: ["Apache-2.0"]}


def test_page_text_without_templates(spark):
    def page(i):
        return (
            f"<html><head><title>t</title></head><body><nav>menu</nav><div class='x1'>Call us <b>now</b></div>"
            f"<div><p>Text&nbsp;{i} &amp; <i>mo</i>re<p>second\n line {i}</div><div id='comments'>nice</div></body>"
        )

    rows = [(i, f"http://site.example/{i}", page(i)) for i in range(8)]
    rows += [(50, None, None), (51, "http://other.example/", "<article><h1>T</h1><p>a<b>b<br><p>c</article><footer>f")]
    found = {r.page_id: r for r in page_texts(spark.createDataFrame(rows, "page_id long, url string, html string")).collect()}
    assert found[3].text == "Text 3 & more second line 3"
    assert (found[50].text, found[50].n_chars) == ("", 0)
    assert (found[51].text, found[51].n_chars) == ("T ab c", 6)
    assert page_texts(spark.createDataFrame([], "page_id long, url string, html string")).count() == 0


def test_box_on_few_pages_of_a_large_site_is_a_template(spark):
    rows = [(i, f"http://site.example/{i}", f"<div>{'<div>Our <b>shop</b></div>' * (i < 6)}<p>Text {i}</div>") for i in range(100)]
    found = page_texts(spark.createDataFrame(rows, "page_id long, url string, html string")).collect()
    assert {r.page_id: r.text for r in found} == {i: f"Text {i}" for i in range(100)}


def test_plain_menus_and_layout_tables_are_templates(spark):
    menu = "<ul><li><a href='/'>Home</a><li><a href='/a'>About</a></ul><table><tr><td>Call us</table><dl><dt>Open<dd>9 to 5</dl>"
    rows = [(i, f"http://site.example/{i}", f"{menu}<p>Text {i}<ul><li>Salt<li>Item {i}</ul>") for i in range(8)]
    found = page_texts(spark.createDataFrame(rows, "page_id long, url string, html string")).collect()
    assert {r.page_id: r.text for r in found} == {i: f"Text {i} Salt Item {i}" for i in range(8)}


def test_url_rules_and_trees(spark):
    rules = {"com/": "allow", "a.com/x/": "block", "org/": "block"}
    urls = ["http://B.a.com/x/1?q=1", "http://a.com/y", "https://z.org/", "nonsense", None, "http://xa.com/x/1", "http://q.net/1"]
    pages = spark.createDataFrame(list(enumerate(urls)), "page_id long, url string")
    labelled = [(f"http://{'spam-' * (i % 2)}site{i}.net/{i}", "block" if i % 2 else "allow") for i in range(60)]
    labelled = spark.createDataFrame(labelled, "url string, verdict string")
    found = {r.page_id: r for r in url_verdicts(pages, rules, labelled).collect()}
    assert [found[i].rule for i in range(7)] == ["a.com/x/", "com/", "org/", None, None, "com/", None]
    assert [found[i].verdict for i in (0, 1, 2, 5)] == ["block", "allow", "block", "allow"]
    assert (found[0].host, found[0].path) == ("b.a.com", "/x/1")
    assert (found[3].host, found[3].path, found[4].host) == ("", "", "")
    asked = spark.createDataFrame([(1, "http://spam-site7.net/9"), (2, "http://site8.net/9")], "page_id long, url string")
    found = {r.page_id: r.verdict for r in url_verdicts(asked, {}, labelled).collect()}
    assert found == {1: "block", 2: "allow"}
    assert {r.verdict for r in url_verdicts(asked, {}, labelled.limit(0)).collect()} == {"allow"}
