"""The corpus jobs over stored tables: each takes a session and the folder of the tables."""

from __future__ import annotations

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from pacelab.llm import quality
from pacelab.llm.centroids import cluster_vectors
from pacelab.llm.decontamination import benchmark_overlaps
from pacelab.llm.language_id import identify_languages
from pacelab.llm.language_model import language_model_scores
from pacelab.llm.lexical_search import ranked_documents
from pacelab.llm.licenses import license_scan
from pacelab.llm.mixing import mixture, text_weight
from pacelab.llm.near_duplicates import near_duplicates
from pacelab.llm.packing import packed_pieces
from pacelab.llm.page_text import page_texts
from pacelab.llm.token_counts import token_counts
from pacelab.llm.url_filter import matching_rule, url_verdicts, with_parts

#: Hosts and paths with a fixed verdict.
URL_RULES = {
    "com/": "allow",
    "example.com/en/": "block",
    "www.example.com/en/": "allow",
    "net/es/": "block",
    "net/fr/": "block",
}
VOCABULARY = "piece_bpe_32k.model"
WORD_VOCABULARY = "word_bpe_49k.json"


def table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{folder}/{name}.parquet")


def vocabulary_path(name: str = VOCABULARY) -> str:
    """The vocabulary file in the folder that ``TOKENIZER_DIR`` names."""
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


def _fold(folds: int) -> Column:
    """A fold per document that never changes."""
    return F.crc32(F.col("doc_id").cast("string")) % folds


def document_quality(spark: SparkSession, folder: str) -> DataFrame:
    """Which documents are worth keeping, by rules that vote."""
    measures = ["n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words"]
    judged = quality.quality_verdicts(table(spark, folder, "documents"))
    return judged.select("doc_id", *measures, "base_failed", "kept", F.col("quality").alias("quality_probability"))


def source_mixture(spark: SparkSession, folder: str) -> DataFrame:
    """How often a mix of all sources takes each document."""
    documents = table(spark, folder, "documents")
    mixed = mixture(documents, F.size(quality.words()), text_weight())
    return mixed.select("doc_id", "size", "source_size", "target", "taken", "times", "source")


def url_screening(spark: SparkSession, folder: str) -> DataFrame:
    """Which pages may be used, by their URL alone; the URLs that a rule decides train the trees for the others."""
    pages = table(spark, folder, "pages")
    listed = with_parts(pages.select("url")).withColumn("rule", matching_rule(URL_RULES)).where("rule IS NOT NULL")
    verdict = F.element_at(F.create_map(*[F.lit(x) for pair in URL_RULES.items() for x in pair]), F.col("rule"))
    return url_verdicts(pages, URL_RULES, listed.select("url", verdict.alias("verdict")))


def document_languages(spark: SparkSession, folder: str) -> DataFrame:
    """The language of every document; a fifth of them is held out from learning."""
    documents = table(spark, folder, "documents")
    named = identify_languages(documents, documents.where(_fold(5) != 0))
    return named.select("doc_id", (_fold(5) == 0).alias("held_out"), "lang_pred", "score", "rejected")


def document_tokens(spark: SparkSession, folder: str) -> DataFrame:
    """How many tokens each document has, and whether that is too many for one context."""
    return token_counts(table(spark, folder, "documents"), vocabulary_path())


def document_licenses(spark: SparkSession, folder: str) -> DataFrame:
    """Which documents are licence texts or carry licence notices."""
    return license_scan(table(spark, folder, "documents"))


def benchmark_leaks(spark: SparkSession, folder: str) -> DataFrame:
    """Which documents contain benchmark items, and where."""
    return benchmark_overlaps(table(spark, folder, "documents"), table(spark, folder, "benchmark"))


def article_texts(spark: SparkSession, folder: str) -> DataFrame:
    """The article text of every stored page."""
    return page_texts(table(spark, folder, "pages"))


def duplicate_groups(spark: SparkSession, folder: str) -> DataFrame:
    """Groups of near-duplicate documents, with the one of each to keep."""
    return near_duplicates(table(spark, folder, "documents"))


def document_likelihoods(spark: SparkSession, folder: str) -> DataFrame:
    """How likely each document is under models of the corpus; a seventh is held out from learning."""
    return language_model_scores(table(spark, folder, "documents"), vocabulary_path(), _fold(7) == 2)


def training_sequences(spark: SparkSession, folder: str) -> DataFrame:
    """Where each piece of each document lies in training sequences of 4096 tokens."""
    return packed_pieces(table(spark, folder, "documents"), vocabulary_path(WORD_VOCABULARY))


def benchmark_neighbours(spark: SparkSession, folder: str) -> DataFrame:
    """The ten documents that share most with each benchmark item, by weighted terms."""
    return ranked_documents(table(spark, folder, "documents"), table(spark, folder, "benchmark"))


def embedding_clusters(spark: SparkSession, folder: str) -> DataFrame:
    """The cluster of every embedding, with how tight each cluster is."""
    return cluster_vectors(table(spark, folder, "embeddings"))
