"""Data-quality reports over the raw crawler tables."""

from __future__ import annotations

from pyspark.sql import DataFrame

from pacelab.course import CHECKPOINTS
from pacelab.functions.splits import lit

# Characters deleted from a cell before counting its parts.
BRACKETS_AND_QUOTES = "[]'\""


def _sql(df: DataFrame, query: str, **frames: DataFrame) -> DataFrame:
    return df.sparkSession.sql(query, df=df, **frames)


def null_profile(tables: dict[str, DataFrame]) -> DataFrame:
    """Row count, type and non-null count of every column of every table.

    One aggregate per table (all columns at once), unpivoted, then unioned.
    """
    parts = []
    for name, df in tables.items():
        fields = df.schema.fields
        aggs = ", ".join(f"count(`{f.name}`) AS c{i}" for i, f in enumerate(fields))
        structs = ", ".join(
            f"struct('{f.name}' AS column, {i + 1} AS position, '{f.dataType.simpleString()}' AS type, c{i} AS non_null)"
            for i, f in enumerate(fields)
        )
        parts.append(
            _sql(
                df,
                f"""
                SELECT '{name}' AS table, column, position, type, rows, non_null, rows - non_null AS nulls
                FROM (SELECT count(*) AS rows, {aggs} FROM {{df}})
                LATERAL VIEW inline(array({structs})) t
                """,
            )
        )
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


def orphan_records(result_rows: DataFrame, split_records: DataFrame) -> DataFrame:
    """Runners lost by the list-details join, per edition."""
    return _sql(
        result_rows,
        """
        WITH l AS (SELECT DISTINCT race, year, idp FROM {df} WHERE idp IS NOT NULL),
        d AS (SELECT DISTINCT race, year, idp FROM {sr}),
        j AS (
          SELECT coalesce(l.race, d.race) AS race, coalesce(l.year, d.year) AS year,
                 l.idp IS NOT NULL AS in_l, d.idp IS NOT NULL AS in_d
          FROM l FULL OUTER JOIN d ON l.race = d.race AND l.year = d.year AND l.idp = d.idp),
        k AS (
          SELECT race, year, count_if(in_l) AS list_runners, count_if(in_d) AS detail_runners,
                 count_if(in_l AND in_d) AS matched, count_if(in_l AND NOT in_d) AS list_only,
                 count_if(in_d AND NOT in_l) AS detail_only
          FROM j GROUP BY race, year),
        n AS (SELECT race, year, count_if(idp IS NULL) AS list_null_idp FROM {df} GROUP BY race, year)
        SELECT coalesce(k.race, n.race) AS race, coalesce(k.year, n.year) AS year,
               coalesce(k.list_runners, 0L) AS list_runners, coalesce(k.detail_runners, 0L) AS detail_runners,
               coalesce(k.matched, 0L) AS matched, coalesce(k.list_only, 0L) AS list_only,
               coalesce(k.detail_only, 0L) AS detail_only, coalesce(n.list_null_idp, 0L) AS list_null_idp
        FROM k FULL OUTER JOIN n ON k.race <=> n.race AND k.year <=> n.year
        """,
        sr=split_records,
    )


def duplicate_fetch_report(split_records: DataFrame) -> DataFrame:
    """Repeated and conflicting detail fetches per edition.

    A first aggregate per runner (map-side combined, so a runner fetched very
    often costs one partial row per task), then one per edition.
    """
    others = ["race_state", "last_split", "age_cat", "yob"] + CHECKPOINTS
    nn = " + ".join(f"CAST({k} IS NOT NULL AS INT)" for k in CHECKPOINTS)
    body = ", ".join(others)
    return _sql(
        split_records,
        f"""
        WITH r AS (
          SELECT race, year, idp, fetched_at, struct({body}) AS body, {nn} AS nn, count(*) AS copies
          FROM {{df}} GROUP BY race, year, idp, fetched_at, struct({body}), {nn}),
        latest AS (
          SELECT race, year, idp, max(fetched_at) AS last_at FROM r GROUP BY race, year, idp),
        p AS (
          SELECT r.race, r.year, r.idp, sum(r.copies) AS rows, count(*) AS distinct_rows,
                 count(DISTINCT r.fetched_at) AS fetches, count(DISTINCT r.body) AS bodies,
                 max(CASE WHEN r.fetched_at = l.last_at THEN r.nn END) AS latest_nn,
                 min(CASE WHEN r.fetched_at < l.last_at THEN r.nn END) AS earlier_min_nn
          FROM r JOIN latest l ON r.race = l.race AND r.year = l.year AND r.idp = l.idp
          GROUP BY r.race, r.year, r.idp)
        SELECT race, year, sum(rows) AS rows, count(*) AS runners, sum(rows - distinct_rows) AS exact_repeats,
               count_if(fetches > 1) AS refetched, count_if(bodies > 1) AS conflicting,
               count_if(latest_nn > earlier_min_nn) AS partial_superseded
        FROM p GROUP BY race, year
        """,
    )


def approx_distinct_runners(split_records: DataFrame, rsd: float = 0.01) -> DataFrame:
    """Exact rows and an approximate distinct runner count (HyperLogLog++) per edition."""
    return _sql(
        split_records,
        f"SELECT race, year, count(*) AS rows, approx_count_distinct(idp, {rsd}D) AS runners "
        "FROM {df} GROUP BY race, year",
    )


def _edition_check(ed: DataFrame) -> str:
    return "SELECT DISTINCT race, year, true AS known FROM {ed}"


def classify_result_rows(result_rows: DataFrame, editions: DataFrame) -> DataFrame:
    """``result_rows`` plus ``reason``: the first broken rule, null when valid."""
    return _sql(
        result_rows,
        f"""
        SELECT r.*, CASE WHEN e.known IS NULL THEN 'unknown_edition'
                         WHEN r.idp IS NULL THEN 'null_idp'
                         WHEN r.gender IS NOT NULL AND r.gender NOT IN ('M', 'W') THEN 'bad_gender' END AS reason
        FROM {{df}} r LEFT JOIN ({_edition_check(editions)}) e ON r.race = e.race AND r.year = e.year
        """,
        ed=editions,
    )


def bad_cell(k: str) -> str:
    """A cell that, without brackets and quotes, is not three comma-separated parts."""
    return f"({k} IS NOT NULL AND size(split(translate({k}, {lit(BRACKETS_AND_QUOTES)}, ''), ',', -1)) <> 3)"


def classify_split_records(split_records: DataFrame, editions: DataFrame) -> DataFrame:
    """``split_records`` plus ``reason``: the first broken rule, null when valid."""
    cells = " OR ".join(bad_cell(k) for k in CHECKPOINTS)
    return _sql(
        split_records,
        f"""
        SELECT s.*, CASE WHEN e.known IS NULL THEN 'unknown_edition'
                         WHEN s.idp IS NULL THEN 'null_idp'
                         WHEN {cells} THEN 'bad_cell' END AS reason
        FROM {{df}} s LEFT JOIN ({_edition_check(editions)}) e ON s.race = e.race AND s.year = e.year
        """,
        ed=editions,
    )


def quarantine_raw_records(result_rows: DataFrame, split_records: DataFrame, editions: DataFrame) -> DataFrame:
    """One row per raw row that breaks a basic rule: source, keys and the first reason."""
    rr = classify_result_rows(result_rows, editions).selectExpr(
        "'result_rows' AS source", "race", "year", "idp", "reason"
    )
    sr = classify_split_records(split_records, editions).selectExpr(
        "'split_records' AS source", "race", "year", "idp", "reason"
    )
    return rr.unionByName(sr).filter("reason IS NOT NULL")


# Reference SQL (DuckDB or Spark) over ``result_rows`` and ``split_records``,
# used by the tests to check ``orphan_records``.
ORPHAN_RECORDS_SQL = """
WITH l AS (SELECT DISTINCT race, year, idp FROM result_rows WHERE idp IS NOT NULL),
d AS (SELECT DISTINCT race, year, idp FROM split_records),
e AS (SELECT race, year FROM result_rows UNION SELECT race, year FROM split_records)
SELECT e.race, e.year,
       (SELECT count(*) FROM l WHERE l.race = e.race AND l.year = e.year) AS list_runners,
       (SELECT count(*) FROM d WHERE d.race = e.race AND d.year = e.year) AS detail_runners,
       (SELECT count(*) FROM l JOIN d USING (race, year, idp) WHERE l.race = e.race AND l.year = e.year) AS matched,
       (SELECT count(*) FROM l WHERE l.race = e.race AND l.year = e.year
          AND NOT EXISTS (SELECT 1 FROM d WHERE d.race = l.race AND d.year = l.year AND d.idp = l.idp)) AS list_only,
       (SELECT count(*) FROM d WHERE d.race = e.race AND d.year = e.year
          AND NOT EXISTS (SELECT 1 FROM l WHERE l.race = d.race AND l.year = d.year AND l.idp = d.idp)) AS detail_only,
       (SELECT count(*) FROM result_rows r WHERE r.race = e.race AND r.year = e.year AND r.idp IS NULL)
         AS list_null_idp
FROM e
"""
