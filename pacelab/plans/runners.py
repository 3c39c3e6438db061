"""Jobs over the runner tables: assemble, clean, audit and the pace-by-tier report.

Each public function takes a session and the folder holding the stored tables
and returns the result as a lazy DataFrame.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from pacelab.course import CHECKPOINTS, pace_cols
from pacelab.functions.recode import runner_type
from pacelab.operators import assemble, changes, clean
from pacelab.plans.stored import runner_store, stored_table
from pacelab.session import stage, work_path, work_tables
from pacelab.sources.tables import read_table
from pacelab.store import TableStore

#: The tables that the runner table is made from.
RECORDS = ("result_rows", "split_records")


def raw_runners(spark: SparkSession, base: str) -> DataFrame:
    """The full raw runner table: list entries joined with latest details."""
    return assemble.assemble_runners(read_table(spark, base, "result_rows"), read_table(spark, base, "split_records"))


def cleaning_stage(spark: SparkSession, base: str) -> DataFrame:
    """All raw runners with typed splits and the first rule that drops each, written once to the work folder."""
    return stage(clean.with_drop_reasons(raw_runners(spark, base)), "cleaning")


def clean_table(spark: SparkSession, base: str, **wanted) -> DataFrame:
    """The clean typed runner table, or chosen races and years of it, as in ``race="London"``."""
    build = lambda: clean.kept_rows(cleaning_stage(spark, base))
    return stored_table(spark, base, "clean_runners", RECORDS, build, **wanted)


def assemble_runners(spark: SparkSession, base: str) -> DataFrame:
    """Full raw runner table, every checkpoint cell split into time, pace, speed; stored by edition in bib order."""
    return stored_table(spark, base, "raw_runners", RECORDS, lambda: raw_runners(spark, base), order=assemble.bib_order())


def sort_by_bib(spark: SparkSession, base: str) -> DataFrame:
    """Each edition's raw runners in bib order with their 1-based position."""
    return assemble.sort_by_bib(raw_runners(spark, base))


def clean_runners(spark: SparkSession, base: str) -> DataFrame:
    """All six races cleaned into one typed runner table, stored by race and year."""
    return clean_table(spark, base)


def export_full_csv(spark: SparkSession, base: str) -> DataFrame:
    """The full raw runner table, exported as CSV text per edition and read back.

    A later export replaces the editions that have changed.
    """
    store = runner_store(spark, base)
    with store.update() as update:
        update.replace("raw_runners_csv", raw_runners(spark, base), save=assemble.save_csv, load=assemble.load_csv)
    return store.read("raw_runners_csv", assemble.load_csv)


def changed_editions(spark: SparkSession, base: str, since: str = "2023-06-01 00:00:00 UTC") -> DataFrame:
    """What detail fetches after ``since`` changed in the clean table, per edition.

    The clean table as of ``since`` is stored; only the editions with changes are
    then written anew.
    """
    entries, records = read_table(spark, base, "result_rows"), read_table(spark, base, "split_records")
    earlier = records.where(F.col("fetched_at") <= F.lit(since).cast("timestamp"))
    store, states = TableStore(spark, work_path(spark, "clean-store")), []
    with work_tables(spark):
        for known in (earlier, records):
            judged = stage(clean.with_drop_reasons(assemble.assemble_runners(entries, known)), "cleaning")
            with store.update() as update:
                update.replace("clean_runners", clean.kept_rows(judged))
            states.append(store.read("clean_runners"))
    return changes.changed_editions(*states)


def cleaning_audit(spark: SparkSession, base: str) -> DataFrame:
    """Rows entering cleaning and dropped by each rule in order, per edition."""
    return clean.cleaning_audit(cleaning_stage(spark, base))


def pace_by_tier(clean_df: DataFrame) -> DataFrame:
    """Mean pace at every checkpoint per runner tier.

    Aggregates the wide table first (ten counts and ten means per tier, with
    map-side partial aggregation) and only then unpivots the tiny result.
    """
    aggs = ", ".join(f"count({c}) AS {c}__n, avg({c}) AS {c}__mean" for c in pace_cols())
    structs = ", ".join(
        f"struct('{k}' AS checkpoint, {i + 1} AS position, {k}_pace__n AS runners, {k}_pace__mean AS mean_pace)"
        for i, k in enumerate(CHECKPOINTS)
    )
    return clean_df.sparkSession.sql(
        f"""
        SELECT runner_type, inline(array({structs}))
        FROM (SELECT {runner_type('k_finish_time')} AS runner_type, {aggs} FROM {{df}} GROUP BY 1)
        """,
        df=clean_df,
    )


def london_pace_by_tier(spark: SparkSession, base: str) -> DataFrame:
    """How mean pace changes along the course per runner tier, London finishers."""
    finishers = clean_table(spark, base, race="London").filter(F.col("race_state") == "Finished")
    return pace_by_tier(finishers)
