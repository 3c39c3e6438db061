"""Keeping the stored clean, imputed and extended runner tables up to date as fetches arrive."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from pacelab.course import EDITION
from pacelab.operators import assemble, clean, enrich, impute
from pacelab.plans.stored import VARIANT
from pacelab.session import stage, work_path, work_tables
from pacelab.sources.tables import read_table
from pacelab.store import TableStore

CUT_OFF = "2023-06-01 00:00:00 UTC"


def _editions(spark: SparkSession, editions: list[tuple]) -> DataFrame:
    return F.broadcast(spark.createDataFrame(editions, "race string, year int"))


def refresh(store: TableStore, entries: DataFrame, records: DataFrame, weather: DataFrame) -> list[tuple]:
    """Bring the three tables in line with all list entries and detail records so far; returns the changed editions.

    Editions whose clean rows are as stored are neither imputed nor written. An
    edition whose extended rows hold a null keeps its older extended rows. The
    three tables change together, or not at all if the run stops.
    """
    spark = store.spark
    with work_tables(spark), store.update() as update:
        judged = stage(clean.with_drop_reasons(assemble.assemble_runners(entries, records)), "cleaning")
        rows = clean.kept_rows(judged)
        changed = update.replace("clean_runners", rows)
        if not changed:
            return []
        rows = rows.join(_editions(spark, changed), EDITION, "left_semi")
        imputed = impute.valid_rows(impute.round_splits(stage(impute.impute(rows), "rebuilt")))
        imputed = stage(imputed.selectExpr(*clean.CLEAN_COLUMNS, "'knn' AS variant"), "imputed")
        update.replace("imputed_runners", imputed, VARIANT, covers=changed)
        extended = stage(enrich.enrich_features(imputed, weather), "extended")
        gaps = [(r.race, r.year) for r in enrich.null_cells(extended).where("NOT written").collect()]
        whole = extended.join(_editions(spark, gaps), EDITION, "left_anti")
        update.replace("extended_runners", whole, VARIANT, covers=set(changed) - set(gaps))
    return changed


def refresh_runner_store(spark: SparkSession, base: str, until: str = CUT_OFF) -> DataFrame:
    """Two runs over a new store, first with the fetches up to ``until`` and then with all, and what each edition has after them."""
    store = TableStore(spark, work_path(spark, "runner-store"))
    entries, records, weather = (read_table(spark, base, t) for t in ("result_rows", "split_records", "race_weather"))
    for known in (records.where(F.col("fetched_at") <= F.lit(until).cast("timestamp")), records):
        refresh(store, entries, known, weather)
    runs = [(*p.values, p.version) for p in store.parts("clean_runners")]
    out = spark.createDataFrame(runs, "race string, year int, last_run int")
    for table, column in (("clean_runners", "clean_rows"), ("imputed_runners", "imputed_rows"), ("extended_runners", "published_rows")):
        rows = store.read(table).groupBy(*EDITION).agg(F.count("*").alias(column))
        out = out.join(F.broadcast(rows), EDITION, "left").withColumn(column, F.coalesce(column, F.lit(0)))
    return out.select(*EDITION, "clean_rows", "imputed_rows", "published_rows", "last_run")
