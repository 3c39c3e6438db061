"""Evaluation tables over stored model outputs.

Ranking metrics (precision-recall, ROC area) are computed from counts per
distinct score, so the running sums run over at most the number of distinct
scores per model and subset, never over a sort of all rows in one task.
"""

from __future__ import annotations

from pyspark.sql import DataFrame

from pacelab.operators.reports import density, histogram


def _sql(df: DataFrame, query: str, **frames: DataFrame) -> DataFrame:
    return df.sparkSession.sql(query, df=df, **frames)


def confusion_matrix(scores: DataFrame) -> DataFrame:
    """Counts of actual against predicted labels per model and subset, all four cells."""
    return _sql(
        scores,
        """
        WITH s AS (SELECT model, subset, label, prediction FROM {df} WHERE prediction IS NOT NULL),
        c AS (SELECT model, subset, label AS actual, prediction AS predicted, count(*) AS n
              FROM s GROUP BY model, subset, label, prediction),
        t AS (SELECT model, subset, count(*) AS total FROM s GROUP BY model, subset),
        g AS (SELECT model, subset, total, a AS actual, p AS predicted FROM t
              LATERAL VIEW explode(array(0, 1)) x AS a LATERAL VIEW explode(array(0, 1)) y AS p)
        SELECT g.model, g.subset, g.actual, g.predicted, coalesce(c.n, 0L) AS count,
               coalesce(c.n, 0L) / g.total AS share
        FROM g LEFT JOIN c ON g.model = c.model AND g.subset = c.subset AND g.actual = c.actual
                           AND g.predicted = c.predicted
        """,
    )


def _score_counts(scores: DataFrame) -> DataFrame:
    """Per model, subset and distinct score: rows and positives, plus running sums."""
    return _sql(
        scores,
        """
        WITH c AS (
          SELECT model, subset, score, count(*) AS n, count_if(label = 1) AS pos
          FROM {df} WHERE score IS NOT NULL GROUP BY model, subset, score)
        SELECT *,
               sum(n) OVER w_ge AS n_ge, sum(pos) OVER w_ge AS pos_ge,
               coalesce(sum(n - pos) OVER w_lt, 0) AS neg_lt,
               sum(pos) OVER (PARTITION BY model, subset) AS p_total,
               sum(n - pos) OVER (PARTITION BY model, subset) AS n_total
        FROM c
        WINDOW w_ge AS (PARTITION BY model, subset ORDER BY score DESC
                        ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW),
               w_lt AS (PARTITION BY model, subset ORDER BY score ASC
                        ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING)
        """,
    )


def precision_recall_curve(scores: DataFrame) -> DataFrame:
    """Precision and recall at every distinct score, then the end point (1, 0)."""
    return _sql(
        _score_counts(scores),
        """
        SELECT model, subset, CAST(row_number() OVER (PARTITION BY model, subset
                                   ORDER BY is_end, threshold) AS INT) AS point,
               threshold, precision, recall
        FROM (
          SELECT model, subset, 0 AS is_end, score AS threshold, pos_ge / n_ge AS precision, pos_ge / p_total AS recall
          FROM {df} WHERE p_total > 0
          UNION ALL
          SELECT DISTINCT model, subset, 1, CAST(NULL AS DOUBLE), 1D, 0D FROM {df} WHERE p_total > 0)
        """,
    )


def dropout_model_report(scores: DataFrame) -> DataFrame:
    """Counts, confusion cells, precision, recall, accuracy and ROC area per model and subset."""
    auc = _sql(
        _score_counts(scores),
        """
        SELECT model, subset,
               CASE WHEN max(p_total) > 0 AND max(n_total) > 0
                    THEN sum(pos * (neg_lt + 0.5D * (n - pos))) / (max(p_total) * max(n_total)) END AS auc
        FROM {df} GROUP BY model, subset
        """,
    )
    return _sql(
        scores,
        """
        WITH m AS (
          SELECT model, subset, count(*) AS rows, count(score) AS scored, count_if(label = 1) AS positives,
                 count_if(score IS NOT NULL AND prediction = 1 AND label = 1) AS tp,
                 count_if(score IS NOT NULL AND prediction = 1 AND label = 0) AS fp,
                 count_if(score IS NOT NULL AND prediction = 0 AND label = 0) AS tn,
                 count_if(score IS NOT NULL AND prediction = 0 AND label = 1) AS fn
          FROM {df} GROUP BY model, subset)
        SELECT m.model, m.subset, m.rows, m.scored, m.positives, m.tp, m.fp, m.tn, m.fn,
               try_divide(m.tp, m.tp + m.fp) AS precision, try_divide(m.tp, m.tp + m.fn) AS recall,
               try_divide(m.tp + m.tn, m.scored) AS accuracy, a.auc
        FROM m LEFT JOIN {auc} a ON m.model = a.model AND m.subset = a.subset
        """,
        auc=auc,
    )


def finish_forecast_report(forecasts: DataFrame) -> DataFrame:
    return _sql(
        forecasts,
        """
        SELECT model, last_split, count(*) AS n, avg(abs(actual - predicted)) AS mae,
               sqrt(avg(power(actual - predicted, 2))) AS rmse, avg(actual - predicted) AS bias,
               avg(CASE WHEN actual > 0 THEN abs(actual - predicted) / actual END) AS mape,
               min(actual) AS min_actual, max(actual) AS max_actual,
               min(predicted) AS min_predicted, max(predicted) AS max_predicted
        FROM {df} GROUP BY model, last_split
        """,
    )


def _series(forecasts: DataFrame) -> DataFrame:
    return _sql(
        forecasts,
        "SELECT model, last_split, series, value FROM {df} "
        "LATERAL VIEW stack(2, 'actual', actual, 'predicted', predicted) t AS series, value WHERE value IS NOT NULL",
    )


def prediction_histogram(forecasts: DataFrame, bins: int = 10) -> DataFrame:
    return histogram(_series(forecasts), ["model", "last_split", "series"], bins)


def prediction_density(forecasts: DataFrame, bins: int = 10) -> DataFrame:
    return density(_series(forecasts), ["model", "last_split", "series"], bins=bins)


def residuals(forecasts: DataFrame) -> DataFrame:
    """Residual per forecast with the prediction range of its model and horizon."""
    return _sql(
        forecasts,
        """
        SELECT /*+ BROADCAST(r) */ f.model, f.race, f.year, f.idp, f.last_split, f.predicted, f.actual - f.predicted AS residual,
               r.min_predicted, r.max_predicted
        FROM {df} f JOIN (SELECT model, last_split, min(predicted) AS min_predicted, max(predicted) AS max_predicted
                          FROM {df} GROUP BY model, last_split) r
          ON f.model = r.model AND f.last_split = r.last_split
        """,
    )


def actual_vs_predicted(forecasts: DataFrame) -> DataFrame:
    """Each prediction with its actual value and the range of actuals."""
    return _sql(
        forecasts,
        """
        SELECT /*+ BROADCAST(r) */ f.model, f.race, f.year, f.idp, f.last_split, f.predicted, f.actual, r.min_actual, r.max_actual
        FROM {df} f JOIN (SELECT model, last_split, min(actual) AS min_actual, max(actual) AS max_actual
                          FROM {df} GROUP BY model, last_split) r
          ON f.model = r.model AND f.last_split = r.last_split
        """,
    )


# Reference SQL (DuckDB or Spark) over the ``finish_forecasts`` and
# ``dropout_scores`` tables, used by the tests to check the jobs above.

FINISH_FORECAST_REPORT_SQL = """
SELECT model, last_split, count(*) AS n, avg(abs(actual - predicted)) AS mae,
       sqrt(avg((actual - predicted) * (actual - predicted))) AS rmse, avg(actual - predicted) AS bias,
       avg(CASE WHEN actual > 0 THEN abs(actual - predicted) / actual END) AS mape,
       min(actual) AS min_actual, max(actual) AS max_actual, min(predicted) AS min_predicted,
       max(predicted) AS max_predicted
FROM finish_forecasts GROUP BY model, last_split
"""

CONFUSION_MATRIX_SQL = """
WITH s AS (SELECT model, subset, label, prediction FROM dropout_scores WHERE prediction IS NOT NULL),
t AS (SELECT model, subset, count(*) AS total FROM s GROUP BY model, subset),
g AS (SELECT model, subset, total, a.v AS actual, p.v AS predicted
      FROM t, (VALUES (0), (1)) a(v), (VALUES (0), (1)) p(v))
SELECT g.model, g.subset, g.actual, g.predicted, count(s.label) AS count, count(s.label) / g.total AS share
FROM g LEFT JOIN s ON s.model = g.model AND s.subset = g.subset AND s.label = g.actual AND s.prediction = g.predicted
GROUP BY g.model, g.subset, g.actual, g.predicted, g.total
"""

RESIDUALS_SQL = """
SELECT model, race, year, idp, last_split, predicted, actual - predicted AS residual,
       min(predicted) OVER (PARTITION BY model, last_split) AS min_predicted,
       max(predicted) OVER (PARTITION BY model, last_split) AS max_predicted
FROM finish_forecasts
"""

ACTUAL_VS_PREDICTED_SQL = """
SELECT model, race, year, idp, last_split, predicted, actual,
       min(actual) OVER (PARTITION BY model, last_split) AS min_actual,
       max(actual) OVER (PARTITION BY model, last_split) AS max_actual
FROM finish_forecasts
"""

PRECISION_RECALL_CURVE_SQL = """
WITH c AS (
  SELECT model, subset, score, count(*) AS n, count(*) FILTER (WHERE label = 1) AS pos
  FROM dropout_scores WHERE score IS NOT NULL GROUP BY model, subset, score),
r AS (
  SELECT *, sum(n) OVER (PARTITION BY model, subset ORDER BY score DESC) AS n_ge,
         sum(pos) OVER (PARTITION BY model, subset ORDER BY score DESC) AS pos_ge,
         sum(pos) OVER (PARTITION BY model, subset) AS p_total
  FROM c),
u AS (
  SELECT model, subset, 0 AS is_end, score AS threshold, pos_ge / n_ge AS precision, pos_ge / p_total AS recall
  FROM r WHERE p_total > 0
  UNION ALL
  SELECT DISTINCT model, subset, 1, CAST(NULL AS DOUBLE), 1.0, 0.0 FROM r WHERE p_total > 0)
SELECT model, subset, CAST(row_number() OVER (PARTITION BY model, subset ORDER BY is_end, threshold) AS INTEGER)
         AS point, threshold, precision, recall
FROM u
"""

DROPOUT_MODEL_REPORT_SQL = """
WITH c AS (
  SELECT model, subset, score, count(*) AS n, count(*) FILTER (WHERE label = 1) AS pos
  FROM dropout_scores WHERE score IS NOT NULL GROUP BY model, subset, score),
r AS (
  SELECT *, coalesce(sum(n - pos) OVER (PARTITION BY model, subset ORDER BY score
                                        ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING), 0) AS neg_lt,
         sum(pos) OVER (PARTITION BY model, subset) AS p_total,
         sum(n - pos) OVER (PARTITION BY model, subset) AS n_total
  FROM c),
a AS (
  SELECT model, subset,
         CASE WHEN max(p_total) > 0 AND max(n_total) > 0
              THEN sum(pos * (neg_lt + 0.5 * (n - pos))) / (max(p_total) * max(n_total)) END AS auc
  FROM r GROUP BY model, subset),
m AS (
  SELECT model, subset, count(*) AS rows, count(score) AS scored, count(*) FILTER (WHERE label = 1) AS positives,
         count(*) FILTER (WHERE score IS NOT NULL AND prediction = 1 AND label = 1) AS tp,
         count(*) FILTER (WHERE score IS NOT NULL AND prediction = 1 AND label = 0) AS fp,
         count(*) FILTER (WHERE score IS NOT NULL AND prediction = 0 AND label = 0) AS tn,
         count(*) FILTER (WHERE score IS NOT NULL AND prediction = 0 AND label = 1) AS fn
  FROM dropout_scores GROUP BY model, subset)
SELECT m.model, m.subset, m.rows, m.scored, m.positives, m.tp, m.fp, m.tn, m.fn,
       CASE WHEN m.tp + m.fp > 0 THEN m.tp / (m.tp + m.fp) END AS precision,
       CASE WHEN m.tp + m.fn > 0 THEN m.tp / (m.tp + m.fn) END AS recall,
       CASE WHEN m.scored > 0 THEN (m.tp + m.tn) / m.scored END AS accuracy, a.auc
FROM m LEFT JOIN a ON m.model = a.model AND m.subset = a.subset
"""
