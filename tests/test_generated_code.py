"""The JVM never compiles a method of more than 8,000 bytes, so fused steps over all splits must stay smaller."""

import pytest

from pacelab.course import CHECKPOINTS
from pacelab.operators import clean, impute
from pacelab.operators.assemble import RAW_COLUMNS

LARGEST_COMPILED = 8000


def largest_method(df):
    debug = getattr(getattr(df.sparkSession._jvm.org.apache.spark.sql.execution.debug, "package$"), "MODULE$")
    stages = debug.codegenStringSeq(df._jdf.queryExecution().executedPlan())
    return max((stages.apply(i)._3().maxMethodCodeSize() for i in range(stages.size())), default=0)


@pytest.fixture
def stored(spark, tmp_path):
    def store(schema):
        path = str(tmp_path / "rows")
        spark.createDataFrame([], schema).write.parquet(path)
        return spark.read.schema(schema).parquet(path)

    return store


def test_cleaning_is_compiled(stored):
    raw = stored(", ".join(f"{c} {'int' if c == 'year' else 'string'}" for c in RAW_COLUMNS))
    assert largest_method(clean.with_drop_reasons(raw)) < LARGEST_COMPILED


def test_split_checks_are_compiled(stored):
    rows = stored("race string, " + ", ".join(f"{k}_time double, {k}_pace double, {k}_speed double" for k in CHECKPOINTS))
    assert largest_method(impute.valid_rows(impute.round_splits(rows))) < LARGEST_COMPILED
