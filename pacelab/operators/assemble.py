"""Latest detail record per runner and the full raw runner table."""

from __future__ import annotations

from collections.abc import Iterable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from pacelab.course import CHECKPOINTS, METRICS, RUNNER, split_cols
from pacelab.functions.splits import cell_parts
from pacelab.operators.ranking import dense_position

DETAIL_FIELDS = ["fetched_at", "race_state", "last_split", "age_cat", "yob"] + CHECKPOINTS

RAW_COLUMNS = [
    "race",
    "year",
    "idp",
    "run_no",
    "gender",
    "age_cat",
    "half",
    "finish",
    "race_state",
    "last_split",
    "yob",
] + split_cols()


def newest(rows: DataFrame, keys: list[str]) -> DataFrame:
    """One row per key: the one with the greatest ``fetched_at``.

    Each task narrows its own rows first. Exact repeats collapse, and ties go to
    the greatest remaining values, so reruns give the same table.
    """
    fields = ["fetched_at", *[c for c in rows.columns if c not in (*keys, "fetched_at")]]
    return rows.groupBy(*keys).agg(F.max(F.struct(*fields)).alias("_newest")).select(*keys, "_newest.*")


def latest_details(split_records: DataFrame) -> DataFrame:
    """Each runner's latest detail record."""
    return newest(split_records.select(*RUNNER, *DETAIL_FIELDS), RUNNER)


def list_entries(result_rows: DataFrame) -> DataFrame:
    """Result list rows with a runner id, identical rows once.

    Hash-partitioned on the runner key first, so the de-duplication and the
    join with the details share one exchange.
    """
    return result_rows.filter(F.col("idp").isNotNull()).repartition(*RUNNER).distinct()


def assemble_runners(result_rows: DataFrame, split_records: DataFrame) -> DataFrame:
    """Join list entries with each runner's latest detail into the raw runner table.

    Both sides are hash-partitioned on the runner key (the details by their
    aggregate, the list by its de-duplication), so the join adds no exchange.
    """
    details = latest_details(split_records).withColumnRenamed("age_cat", "detail_age_cat")
    joined = list_entries(result_rows).join(details, RUNNER, "inner")
    # A projection of its own, so that every cell is split once and not once per part.
    joined = joined.withColumns({k: F.expr(cell_parts(k)) for k in CHECKPOINTS})
    cols = []
    for c in RAW_COLUMNS:
        if c == "age_cat":
            cols.append("coalesce(age_cat, detail_age_cat) AS age_cat")
        elif c.startswith("k_"):
            k, m = c.rsplit("_", 1)
            cols.append(f"get({k}, {METRICS.index(m)}) AS {c}")
        else:
            cols.append(c)
    return joined.selectExpr(*cols)


def bib_order() -> list[str]:
    """Sort keys of the bib order: numeric bibs of any length by their number, then other text, then null."""
    bib, numeric = "trim(run_no)", r"trim(run_no) RLIKE '^[0-9]+\\z'"
    number = f"trim(LEADING '0' FROM {bib})"
    return [
        f"CASE WHEN {numeric} THEN 0 WHEN run_no IS NOT NULL THEN 1 ELSE 2 END",
        f"CASE WHEN {numeric} THEN length({number}) END",
        f"CASE WHEN {numeric} THEN {number} ELSE {bib} END",
        "idp",
    ]


def sort_by_bib(raw: DataFrame) -> DataFrame:
    """Position of every raw runner within its edition in bib order.

    A global order by (edition, bib keys) is a range-partitioned sort, so even
    the largest edition is spread over many tasks; the position is then a
    running count that only needs per-partition offsets.
    """
    *keys, last = bib_order()
    names = [f"_bib{i}" for i in range(len(keys))]
    keyed = raw.selectExpr("*", *[f"{key} AS {name}" for key, name in zip(keys, names)])
    others = [c for c in raw.columns if c not in ("race", "year", "idp", "run_no")]
    ranked = dense_position(keyed, ["race", "year"], [*names, last, *others], "position")
    return ranked.select("race", "year", "idp", "run_no", "position")


#: Stands for null in exported text; text that starts with a backslash gets a second one.
NULL_TEXT = "\\N"
CSV_FORMAT = {
    "header": "true",
    "encoding": "UTF-8",
    "quote": '"',
    "escape": '"',
    "nullValue": NULL_TEXT,
    "ignoreLeadingWhiteSpace": "false",
    "ignoreTrailingWhiteSpace": "false",
}


def save_csv(rows: DataFrame, path: str, keys: Iterable[str]) -> None:
    """Write rows as CSV text with a header, in one folder per value of the keys.

    Null and empty text stay distinct, and so do blanks, quotes and line breaks.
    """
    texts = [c for c, kind in rows.dtypes if kind == "string" and c not in keys]
    marked = rows.withColumns({c: F.when(F.startswith(c, F.lit("\\")), F.concat(F.lit("\\"), c)).otherwise(F.col(c)) for c in texts})
    marked.write.partitionBy(*keys).options(**CSV_FORMAT, quoteAll="true", emptyValue="").csv(path)


def load_csv(spark: SparkSession, paths: list[str], schema: StructType, root: str) -> DataFrame:
    """Read such files back with their declared types; the schema has the stored columns first, then ``run`` and the keys."""
    rows = spark.read.schema(schema).options(**CSV_FORMAT, multiLine="true", emptyValue="", basePath=root).csv(paths)
    texts = [f.name for f in schema[: schema.names.index("run")] if f.dataType.typeName() == "string"]
    return rows.withColumns({c: F.when(F.startswith(c, F.lit("\\")), F.substr(c, F.lit(2))).otherwise(F.col(c)) for c in texts})
