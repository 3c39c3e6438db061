"""Main texts of awkward pages, and mixes with weights and empty sources."""

import collections
import random
import time

import numpy as np
import pytest
from pyspark.sql import functions as F

from pacelab.llm import mixing
from pacelab.llm.page_text import LEAST_PAGES, PageTree, page_texts

PAGES = "page_id long, url string, html string"
STORY = "<h1>Title</h1><p>" + "word " * 60 + "end</p>"


@pytest.mark.parametrize(
    "around",
    [
        "<div class='site has-sidebar'>{}<div class='sidebar'>links</div></div>",
        "<div class='page no-header'>{}</div>",
        "<form action='/'>{}<input></form>",
        "<div class='post comments-open'>{}<div id='comments'>nice one</div></div>",
        "<div role='search'>find</div><div class='widget'>{}</div>",
    ],
)
def test_wrappers_keep_their_article(spark, around):
    row = (1, "http://a.example/", f"<body><nav>menu</nav>{around.format(STORY)}<footer>f</footer>")
    (found,) = page_texts(spark.createDataFrame([row], PAGES)).collect()
    assert found.text == "Title " + "word " * 60 + "end"


def test_many_comments_go(spark):
    row = (1, "http://a.example/", f"<div>{STORY}</div><div class='comments'>{'so true ' * 150}</div>")
    (found,) = page_texts(spark.createDataFrame([row], PAGES)).collect()
    assert "true" not in found.text and found.text.startswith("Title")


@pytest.mark.parametrize("tag", ["<li>x", "<b>x", "<p>x", "<td>x", "<div>x", "<b>x</i>"])
def test_open_tags_take_linear_time(tag):
    start = time.process_time()
    PageTree("<ul><table>" + tag * 50_000)
    assert time.process_time() - start < 3


def test_templates_are_the_boxes_that_recur_per_host(spark):
    draw = random.Random(1)
    boxes = [f"box{i} text" for i in range(12)]
    rows, own = [], {}
    for i in range(60):
        own[i] = sorted(draw.sample(range(12), draw.randint(0, 4)))
        html = "".join(f"<div>{boxes[b]}</div>" for b in own[i]) + f"<p>page {i}</p>"
        rows.append((i, f"http://host{i % 4}.example/{i}", html))
    seen = collections.Counter((i % 4, b) for i in own for b in own[i])
    found = {r.page_id: r.text for r in page_texts(spark.createDataFrame(rows, PAGES)).collect()}
    for i in own:
        left = [boxes[b] for b in own[i] if seen[i % 4, b] < LEAST_PAGES]
        assert found[i] == " ".join([*left, f"page {i}"])


def test_a_source_without_words_is_not_taken(spark):
    rows = [(1, "a", 0), (2, "a", None), (3, "b", 10), (4, None, 0)]
    docs = spark.createDataFrame(rows, "doc_id long, source string, n int")
    mixed = {r.doc_id: r for r in mixing.mixture(docs, F.coalesce("n", F.lit(0)), F.lit(1.0)).collect()}
    assert {i: (r.target, r.taken) for i, r in mixed.items()} == {1: (0, 0), 2: (0, 0), 3: (10, 10), 4: (0, 0)}


def test_weighted_draws_follow_exponential_keys(spark):
    """Chosen shares per weight as in drawing the smallest of -ln(u) / w, and no slot too large to sort."""
    n = 60_000
    docs = spark.range(n).selectExpr("id AS doc_id", "if(id < 50000, 'a', 'b') AS source", "if(id % 2 = 0, 0.1D, 1D) AS w")
    mixed = mixing.mixture(docs, F.lit(1), F.col("w")).where("source = 'b' AND taken > 0").toPandas()
    target = mixing.mixture(docs, F.lit(1), F.col("w")).where("source = 'b'").first().target
    epochs, extra = divmod(target, 10_000)
    chosen = mixed[mixed.taken > epochs]
    keys = np.sort(np.concatenate([np.random.default_rng(0).exponential(1 / w, 5_000) for w in (0.1, 1)]))
    heavy = 5_000 * (1 - np.exp(-keys[min(int(extra), 9_999)]))
    assert len(chosen) == pytest.approx(extra, abs=2)
    assert (chosen.doc_id % 2 == 1).sum() == pytest.approx(heavy, abs=0.05 * 5_000)
    keys = -np.log(np.random.default_rng(0).random(400_000))
    for w in (0.1, 0.5, 1):
        _, slot = np.unique(np.floor(np.log2(keys / w) * mixing.SLOTS), return_counts=True)
        assert slot.max() < 0.004 * len(keys)
