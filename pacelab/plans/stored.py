"""Tables that jobs share: the first job that needs one builds and stores it, the others read it."""

from __future__ import annotations

import hashlib
from collections.abc import Callable, Iterable

from pyspark.sql import DataFrame, SparkSession

from pacelab.course import EDITION
from pacelab.session import checkpoint_dir, work_tables
from pacelab.sources.tables import table_path
from pacelab.store import TableStore

#: Part of every table's origin; raise it when a stored table would come out differently from the same input.
RULES = 3

VARIANT = ("race", "year", "variant")


def runner_store(spark: SparkSession, base: str) -> TableStore:
    """The store for the tables made from the folder ``base``.

    It lies in the folder that the setting ``spark.pacelab.store`` names, or else
    with the intermediate tables.
    """
    root = spark.conf.get("spark.pacelab.store", None) or f"{checkpoint_dir(spark).rstrip('/')}/pacelab/stores"
    return TableStore(spark, f"{root.rstrip('/')}/{hashlib.md5(base.rstrip('/').encode()).hexdigest()}")


def origin(spark: SparkSession, base: str, inputs: Iterable[str]) -> str:
    """Names the present state of some input tables by their number of files, their size and their last change."""
    found = [str(RULES)]
    for name in inputs:
        path = spark._jvm.org.apache.hadoop.fs.Path(table_path(base, name))
        files = path.getFileSystem(spark._jsc.hadoopConfiguration())
        summary = files.getContentSummary(path)
        changed = files.getFileStatus(path).getModificationTime()
        found.append(f"{name}:{summary.getFileCount()}:{summary.getLength()}:{changed}")
    return " ".join(found)


def stored_table(
    spark: SparkSession, base: str, name: str, inputs: Iterable[str], build: Callable[[], DataFrame],
    keys: Iterable[str] = EDITION, order: Iterable[str] = ("idp",), **wanted,
) -> DataFrame:
    """The rows of a stored table, or the chosen parts of it; builds it first if its inputs have changed since.

    Only parts that come out differently are written again. Intermediate tables
    that ``build`` makes are deleted afterwards.
    """
    store, source = runner_store(spark, base), origin(spark, base, inputs)
    if store.source(name) != source:
        with work_tables(spark), store.update() as update:
            update.replace(name, build(), keys, order, source=source)
    return store.read(name, **wanted)
