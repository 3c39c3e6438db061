"""From raw documents to a training mix, in five stages that are written one after another.

Every stage takes a session, the documents that the stage before it kept, and the
folder of the stored tables. All stages return the columns of ``documents``.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from pacelab.llm import queries
from pacelab.llm.decontamination import without_benchmark_texts
from pacelab.llm.language_id import identify_languages
from pacelab.llm.mixing import mixed_documents, mixture, text_weight
from pacelab.llm.near_duplicates import near_duplicates
from pacelab.llm.quality import quality_verdicts, words
from pacelab.session import materialize


def _only(docs: DataFrame, wanted: DataFrame) -> DataFrame:
    return docs.join(wanted.select("doc_id"), "doc_id", "left_semi").select(*docs.columns)


def known_language(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that are in no language of the labelled ones."""
    return _only(docs, identify_languages(docs, docs).where("NOT rejected"))


def good_quality(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that the quality rules vote out."""
    return _only(docs, quality_verdicts(docs).where("kept"))


def one_of_each(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep one document of each group whose shingle sets overlap by 80 percent or more."""
    return _only(docs, near_duplicates(docs, percent=80).where("kept"))


def no_benchmarks(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that contain benchmark items."""
    return without_benchmark_texts(docs, queries.table(spark, sf_dir, "benchmark"))


def source_mix(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Take documents by source weight; one that is taken twice comes twice."""
    return mixed_documents(docs, mixture(docs, F.size(words()), text_weight()))


STAGES = [
    ("language", known_language),
    ("quality", good_quality),
    ("near_duplicates", one_of_each),
    ("decontamination", no_benchmarks),
    ("mixture", source_mix),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply all stages to the table ``documents`` of the folder."""
    docs = queries.table(spark, sf_dir, "documents")
    for name, stage in STAGES:
        docs = materialize(stage(spark, docs, sf_dir), name)
    return docs
