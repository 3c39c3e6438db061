"""Language identification by nearest centroid.

Texts become normalised TF-IDF vectors of hashed letter trigrams. Each language
has several centroids, clustered from a bounded sample of labelled texts. A text
takes the language of the centroid with the highest cosine, and is rejected if
it lies farther from that centroid than the centroid's own texts ever did.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from pacelab.llm.words import portions, text_bytes
from pacelab.session import materialize

DIMENSIONS = 4096
CENTROIDS = 4
CLUSTER_ROUNDS = 8
#: Labelled texts per language that the centroids are fitted on, about.
SAMPLE_TEXTS = 1000
PORTION_TEXTS = 1024
#: A text is rejected below this share of the least cosine among a centroid's own texts.
REJECTION_SHARE = 0.5

_LETTERS = np.arange(256, dtype=np.uint32)
_LETTERS[[b for b in range(128) if not chr(b).isalpha()]] = 32


def trigram_counts(texts: pa.Array) -> np.ndarray:
    """One row per text: how often each hashed trigram of letters and word edges occurs."""
    data, offsets = text_bytes(pc.utf8_lower(texts.fill_null("")))
    out = np.zeros((len(texts), DIMENSIONS), dtype=np.float32)
    for i, (a, b) in enumerate(zip(offsets[:-1], offsets[1:])):
        for at in range(a, b, 1 << 20):
            x = np.pad(_LETTERS[data[at : min(b, at + (1 << 20) + 2)]], 1, constant_values=32)
            codes = ((x[:-2] << 16 | x[1:-1] << 8 | x[2:]) * np.uint32(2654435761)) >> np.uint32(20)
            # A trigram without a letter says nothing.
            out[i] += np.bincount(codes[x[1:-1] != 32], minlength=DIMENSIONS)
    return out


def vectors(counts: np.ndarray, idf: np.ndarray) -> np.ndarray:
    weighted = np.log1p(counts) * idf
    return weighted / np.maximum(np.linalg.norm(weighted, axis=1, keepdims=True), 1e-9)


def clustered(rows: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Centroids of unit vectors by cosine, and the least cosine within each; starts from distant rows."""
    centroids = rows[:1]
    while len(centroids) < min(CENTROIDS, len(rows)):
        centroids = np.vstack([centroids, rows[np.argmin((rows @ centroids.T).max(axis=1))]])
    for _ in range(CLUSTER_ROUNDS):
        nearest = (rows @ centroids.T).argmax(axis=1)
        sums = np.array([rows[nearest == i].sum(axis=0) for i in np.unique(nearest)])
        centroids = sums / np.maximum(np.linalg.norm(sums, axis=1, keepdims=True), 1e-9)
    cosines = rows @ centroids.T
    nearest, best = cosines.argmax(axis=1), cosines.max(axis=1)
    return centroids, np.array([best[nearest == i].min(initial=1) for i in range(len(centroids))])


def _parts(batches):
    """Portions with bounded numbers of letters and of texts."""
    for part in portions(batches, "text"):
        for at in range(0, part.num_rows, PORTION_TEXTS):
            yield part.slice(at, PORTION_TEXTS)


def _document_frequencies(batches):
    total = np.zeros(DIMENSIONS)
    for part in _parts(batches):
        total += (trigram_counts(part.column("text")) > 0).sum(axis=0)
    yield pa.RecordBatch.from_arrays([pa.array([total], pa.list_(pa.float64()))], names=["texts"])


def _fit(idf: np.ndarray):
    def fit(table: pa.Table) -> pa.Table:
        texts = table.sort_by("text")["text"].combine_chunks()
        rows = vectors(trigram_counts(texts), idf)
        centroids, least = clustered(rows)
        return pa.table(
            {
                "lang": [table["lang"][0].as_py()] * len(centroids),
                "least": least.astype(np.float64),
                "centroid": pa.array([c.astype(np.float64) for c in centroids], pa.list_(pa.float64())),
            }
        )

    return fit


def fit_centroids(labelled: DataFrame):
    """(languages, centroids, least cosines, idf) from the columns ``text`` and ``lang``; None without usable rows.

    How many texts hold a trigram is counted over all of them. The centroids are
    fitted on a sample by hash of ``SAMPLE_TEXTS`` texts per language at most,
    about; repeated texts count once there.
    """
    labelled = labelled.select("text", "lang").where(r"lang IS NOT NULL AND text RLIKE '\\p{L}'")
    sizes = materialize(labelled.groupBy("lang").count(), "language-sizes")
    share = F.pmod(F.xxhash64("text"), F.lit(1 << 20)) * F.col("count") < F.lit(SAMPLE_TEXTS * (1 << 20))
    sample = materialize(labelled.join(sizes, "lang").where(share).select("lang", "text").distinct(), "language-sample")
    found = labelled.select("text").mapInArrow(_document_frequencies, "texts array<double>").toArrow()["texts"]
    if not len(found) or not sample.count():
        return None
    seen = np.sum([x.values.to_numpy() for x in found], axis=0)
    n_texts = sizes.agg(F.sum("count")).first()[0]
    idf = (np.log((1 + n_texts) / (1 + seen)) + 0.1).astype(np.float32)
    fitted = sample.groupBy("lang").applyInArrow(_fit(idf), "lang string, least double, centroid array<double>")
    fitted = fitted.toArrow().sort_by("lang")
    centroids = np.array([x.values.to_numpy() for x in fitted["centroid"]], dtype=np.float32)
    return fitted["lang"].to_pylist(), centroids, fitted["least"].to_numpy(), idf


def identify_languages(documents: DataFrame, labelled: DataFrame) -> DataFrame:
    """Predict the language of every text.

    Takes ``doc_id`` and ``text``, and ``text`` and ``lang`` to learn from; other
    columns are ignored. Returns ``doc_id``, ``lang_pred`` (a language of
    ``labelled``), ``score`` (cosine, 0 to 1) and ``rejected`` (too far from every
    known language). Repeated rows are judged alike. A null text or one without a letter gives ``und``, 0 and true;
    so does every text if there is nothing to learn from. An empty table gives an
    empty result.
    """
    model = documents.sparkSession.sparkContext.broadcast(fit_centroids(labelled))

    def predict(batches):
        for part in _parts(batches):
            named, best, far = ["und"] * part.num_rows, np.zeros(part.num_rows), np.full(part.num_rows, True)
            if model.value:
                langs, centroids, least, idf = model.value
                cosines = vectors(trigram_counts(part.column("text")), idf) @ centroids.T
                nearest = cosines.argmax(axis=1)
                letters = part.column("has_letter").to_numpy(zero_copy_only=False)
                best = np.where(letters, cosines.max(axis=1).clip(0, 1), 0).astype(np.float64)
                far = ~letters | (best < REJECTION_SHARE * least[nearest])
                named = [langs[i] if ok else "und" for i, ok in zip(nearest, letters)]
            yield pa.RecordBatch.from_arrays(
                [part.column("doc_id"), pa.array(named, pa.string()), pa.array(best), pa.array(far)],
                names=["doc_id", "lang_pred", "score", "rejected"],
            )

    rows = documents.select(
        F.col("doc_id").cast("long"), "text", F.coalesce(F.col("text").rlike(r"\p{L}"), F.lit(False)).alias("has_letter")
    )
    return rows.mapInArrow(predict, "doc_id long, lang_pred string, score double, rejected boolean")
