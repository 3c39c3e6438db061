"""Readers for the stored tables, each with its declared schema.

Nothing is inferred: a file whose types differ from the declaration fails
loudly instead of drifting. Float NaN is turned into SQL NULL on entry.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from pacelab.course import CHECKPOINTS

_S = T.StringType()

SPLIT_RECORDS = T.StructType(
    [
        T.StructField("race", _S),
        T.StructField("year", T.IntegerType()),
        T.StructField("idp", _S),
        T.StructField("fetched_at", T.TimestampType()),
        T.StructField("race_state", _S),
        T.StructField("last_split", _S),
        T.StructField("age_cat", _S),
        T.StructField("yob", _S),
    ]
    + [T.StructField(k, _S) for k in CHECKPOINTS]
)

RESULT_ROWS = T.StructType(
    [
        T.StructField("race", _S),
        T.StructField("year", T.IntegerType()),
        T.StructField("idp", _S),
        T.StructField("run_no", _S),
        T.StructField("gender", _S),
        T.StructField("age_cat", _S),
        T.StructField("half", _S),
        T.StructField("finish", _S),
    ]
)

RACE_PAGES = T.StructType(
    [
        T.StructField("page_id", T.LongType()),
        T.StructField("url", _S),
        T.StructField("fetched_at", T.TimestampType()),
        T.StructField("status", T.IntegerType()),
        T.StructField("html", _S),
    ]
)

EDITIONS = T.StructType(
    [
        T.StructField("race", _S),
        T.StructField("year", T.IntegerType()),
        T.StructField("units", _S),
        T.StructField("layout", _S),
        T.StructField("event_id", _S),
        T.StructField("page_size", T.IntegerType()),
        T.StructField("list_url", _S),
        T.StructField("detail_url", _S),
        T.StructField("checkpoints", T.ArrayType(_S)),
    ]
)

RACE_WEATHER = T.StructType(
    [T.StructField("marathon", _S), T.StructField("year", T.IntegerType())]
    + [
        T.StructField(c, T.DoubleType())
        for c in ["daily_min_c", "daily_max_c", "medium_temp_c", "avg_humidity", "avg_barometer", "avg_windspeed"]
    ]
)

DROPOUT_SCORES = T.StructType(
    [
        T.StructField("model", _S),
        T.StructField("race", _S),
        T.StructField("year", T.IntegerType()),
        T.StructField("idp", _S),
        T.StructField("subset", _S),
        T.StructField("label", T.IntegerType()),
        T.StructField("score", T.DoubleType()),
        T.StructField("prediction", T.IntegerType()),
    ]
)

FINISH_FORECASTS = T.StructType(
    [
        T.StructField("model", _S),
        T.StructField("race", _S),
        T.StructField("year", T.IntegerType()),
        T.StructField("idp", _S),
        T.StructField("last_split", T.IntegerType()),
        T.StructField("actual", T.DoubleType()),
        T.StructField("predicted", T.DoubleType()),
    ]
)

SCHEMAS = {
    "split_records": SPLIT_RECORDS,
    "result_rows": RESULT_ROWS,
    "race_pages": RACE_PAGES,
    "editions": EDITIONS,
    "race_weather": RACE_WEATHER,
    "dropout_scores": DROPOUT_SCORES,
    "finish_forecasts": FINISH_FORECASTS,
}

TABLES = list(SCHEMAS)


def nan_to_null(df: DataFrame) -> DataFrame:
    """Replace float NaN by NULL in every double column."""
    cols = []
    for f in df.schema.fields:
        if isinstance(f.dataType, (T.DoubleType, T.FloatType)):
            cols.append(F.when(~F.isnan(F.col(f.name)), F.col(f.name)).alias(f.name))
        else:
            cols.append(F.col(f.name))
    return df.select(*cols)


def table_path(base: str, name: str) -> str:
    return f"{base.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, base: str, name: str, nan_as_null: bool = True) -> DataFrame:
    """Read one stored table with its declared schema."""
    df = spark.read.schema(SCHEMAS[name]).parquet(table_path(base, name))
    return nan_to_null(df) if nan_as_null else df


def read_raw(spark: SparkSession, base: str, name: str) -> DataFrame:
    """Read a table as stored (NaN kept), for profiling."""
    return spark.read.schema(SCHEMAS[name]).parquet(table_path(base, name))
