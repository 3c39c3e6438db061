"""Whole jobs on the smallest stored tables: schemas, laws and reference SQL."""

import duckdb
import pytest

from pacelab.operators import evaluate, quality
from pacelab.plans import imputed, reports, runners, steps
from pacelab.sources.tables import TABLES


def test_entry_query_columns(spark, small):
    df = runners.london_pace_by_tier(spark, small)
    assert df.columns == ["runner_type", "checkpoint", "position", "runners", "mean_pace"]
    rows = df.collect()
    assert rows and {r["position"] for r in rows} <= set(range(1, 11))


def test_audit_accounts_for_every_row(spark, small):
    audit = runners.cleaning_audit(spark, small).collect()
    clean = runners.clean_runners(spark, small)
    per = {}
    for r in audit:
        per.setdefault((r["race"], r["year"]), []).append(r)
    counts = {(r["race"], r["year"]): r["count"] for r in clean.groupBy("race", "year").count().collect()}
    for key, rows in per.items():
        rows.sort(key=lambda r: r["step"])
        assert rows[0]["rule"] == "input" and rows[-1]["rule"] == "output"
        assert rows[0]["remaining"] - sum(r["dropped"] for r in rows) == rows[-1]["remaining"]
        assert rows[-1]["remaining"] == counts.get(key, 0)


def test_step_filters_nest(spark, small):
    a = steps.drop_non_starters(spark, small).count()
    b = steps.drop_incomplete_finishers(spark, small).count()
    c = steps.drop_time_only_splits(spark, small).count()
    d = steps.drop_implausible_speed(spark, small).count()
    assert a >= b >= c >= d == runners.clean_runners(spark, small).count()


def test_orphan_laws(spark, small):
    for r in reports.orphan_records(spark, small).collect():
        assert r["list_runners"] == r["matched"] + r["list_only"]
        assert r["detail_runners"] == r["matched"] + r["detail_only"]


def test_imputed_rows_pass_validation(spark, small):
    imp = imputed.impute_knn_runners(spark, small)
    assert imp.columns[-1] == "variant"
    assert sum(r["invalid"] for r in reports.validate_splits(spark, small).collect()) >= 0
    from pacelab.operators.reports import validate_splits

    assert sum(r["invalid"] for r in validate_splits(imp).collect()) == 0
    keys = imp.select("race", "year", "idp")
    assert keys.count() == keys.distinct().count()


def _duck(small):
    con = duckdb.connect()
    for t in TABLES:
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM '{small}/{t}.parquet'")
    return con


def _same(spark_rows, duck_rows, ndigits=6):
    def norm(rows):
        out = []
        for r in rows:
            out.append(tuple(round(v, ndigits) if isinstance(v, float) else v for v in r))
        return sorted(out, key=lambda t: tuple((x is None, str(x)) for x in t))

    return norm(spark_rows) == norm(duck_rows)


@pytest.mark.parametrize(
    "job,sql",
    [
        (reports.finish_forecast_report, evaluate.FINISH_FORECAST_REPORT_SQL),
        (reports.confusion_matrix, evaluate.CONFUSION_MATRIX_SQL),
        (reports.residuals, evaluate.RESIDUALS_SQL),
        (reports.actual_vs_predicted, evaluate.ACTUAL_VS_PREDICTED_SQL),
        (reports.orphan_records, quality.ORPHAN_RECORDS_SQL),
        (reports.precision_recall_curve, evaluate.PRECISION_RECALL_CURVE_SQL),
        (reports.dropout_model_report, evaluate.DROPOUT_MODEL_REPORT_SQL),
    ],
)
def test_against_reference_sql(spark, small, job, sql):
    got = [tuple(r) for r in job(spark, small).collect()]
    want = [tuple(r) for r in _duck(small).execute(sql).fetchall()]
    assert _same(got, want)
