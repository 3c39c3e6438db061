"""Operators on small tables built here, checked against worked values or brute force."""

import numpy as np
import pytest

from pacelab.course import CHECKPOINTS, split_cols
from pacelab.operators import assemble, distribution, enrich, evaluate, features, impute, reports

SPLITS = split_cols()
CLEAN_SCHEMA = "race string, year int, idp string, gender string, age_cat string, race_state string, " \
    "last_split string, " + ", ".join(
        f"{c} {'double' if c.endswith('speed') else 'int'}" for c in SPLITS
    )


def clean_row(idp, race="London", year=2019, gender="M", age="18-39", state="Finished", last="Finish", **splits):
    vals = {c: None for c in SPLITS}
    vals.update(splits)
    return (race, year, idp, gender, age, state, last, *[vals[c] for c in SPLITS])


def test_backfill_and_recompute(spark):
    rows = [
        clean_row("h1", race="Houston", k_15_time=4500, k_half_time=6329, k_half_pace=300),
        clean_row("b1", race="Boston", k_40_time=12000, k_finish_time=12700, k_30_time=9000, k_35_time=10500),
    ]
    df = spark.createDataFrame(rows, CLEAN_SCHEMA)
    h = impute.backfill_20k(df).filter("idp = 'h1'").collect()[0]
    assert (h["k_20_time"], h["k_20_pace"], h["k_20_speed"]) == (6000, 300, 12.0)
    b = impute.recompute_pace(df).filter("idp = 'b1'").collect()[0]
    assert (b["k_finish_pace"], b["k_finish_speed"]) == (319, 11.29)
    assert (b["k_35_pace"], b["k_35_speed"]) == (300, 12.0)


def test_rebuild_from_pace(spark):
    row = clean_row("r1", **{f"{k}_pace": 300 for k in CHECKPOINTS})
    df = spark.createDataFrame([row], CLEAN_SCHEMA)
    df = df.selectExpr(*df.columns, *[f"true AS _miss_{k}" for k in CHECKPOINTS])
    out = impute.rebuild_from_pace(df).collect()[0]
    times = [out[f"{k}_time"] for k in CHECKPOINTS]
    assert times == pytest.approx([1500, 3000, 4500, 6000, 6329.25, 7500, 9000, 10500, 12000, 12658.5])
    rounded = impute.round_splits(impute.rebuild_from_pace(df)).collect()[0]
    assert rounded["k_finish_time"] == 12658 and rounded["k_half_time"] == 6329


def test_robust_params(spark):
    rows = [clean_row(f"r{i}", k_5_pace=p) for i, p in enumerate([1, 2, 4, 10])]
    params = impute.robust_params(spark.createDataFrame(rows, CLEAN_SCHEMA)).filter("column = 'k_5_pace'").collect()[0]
    assert params["median"] == 3 and params["iqr"] == 3.75


def test_sample_skewness(spark):
    rows = [clean_row(f"r{i}", k_5_time=t) for i, t in enumerate([1, 2, 4, 10])]
    sk = reports.split_skewness(spark.createDataFrame(rows, CLEAN_SCHEMA))
    val = sk.filter("metric = 'time' AND checkpoint = 'k_5'").collect()[0]["skewness"]
    assert val == pytest.approx(1.469335, abs=1e-6)


def test_validate_splits_tolerance(spark):
    rows = [
        clean_row("ok", k_5_time=1000, k_10_time=2505, k_10_pace=300),
        clean_row("bad", k_5_time=1000, k_10_time=2506, k_10_pace=300),
    ]
    bad = reports.invalid_runners(spark.createDataFrame(rows, CLEAN_SCHEMA)).collect()
    assert [r["idp"] for r in bad] == ["bad"] and bad[0]["broken"] == ["k_10:pace"]


def test_dnf_share_by_label(spark):
    rows = [clean_row(f"d{i}", state="Started", last=lab) for i, lab in enumerate(["30K", "30K", "HALF"])]
    rows.append(clean_row("f1"))
    share = enrich.dnf_share(spark.createDataFrame(rows, CLEAN_SCHEMA)).collect()[0]
    assert share["30k_dnf_pct"] == 66.67 and share["half_dnf_pct"] == 33.33 and share["5k_dnf_pct"] == 0.0


def test_stratified_split_sizes(spark):
    rows = [(f"r{i}", 1 if i < 20 else 0) for i in range(100)]
    df = spark.createDataFrame(rows, "idp string, label int").selectExpr("'London' AS race", "2019 AS year", "*")
    out = features.assign_subsets(df, ["label"])
    counts = {(r["label"], r["subset"]): r["count"] for r in out.groupBy("label", "subset").count().collect()}
    assert counts == {(0, "train"): 48, (1, "train"): 12, (0, "val"): 16, (1, "val"): 4, (0, "test"): 16,
                      (1, "test"): 4}
    again = features.assign_subsets(df.repartition(7), ["label"])
    assert sorted(out.select("idp", "subset").collect()) == sorted(again.select("idp", "subset").collect())


def test_precision_recall_curve(spark):
    rows = [("m", "test", 0, 0.1), ("m", "test", 0, 0.4), ("m", "test", 1, 0.35), ("m", "test", 1, 0.8)]
    df = spark.createDataFrame(rows, "model string, subset string, label int, score double")
    pts = evaluate.precision_recall_curve(df).orderBy("point").collect()
    got = [(round(r["precision"], 6), r["recall"]) for r in pts]
    assert got == [(0.5, 1.0), (round(2 / 3, 6), 1.0), (0.5, 0.5), (1.0, 0.5), (1.0, 0.0)]


def test_auc_with_ties(spark):
    rows = [("m", "test", 0, 0.5, 1), ("m", "test", 1, 0.5, 1), ("m", "test", 1, 0.9, 1), ("m", "test", 0, 0.1, 0)]
    df = spark.createDataFrame(rows, "model string, subset string, label int, score double, prediction int")
    rep = evaluate.dropout_model_report(df).collect()[0]
    assert rep["auc"] == pytest.approx((1 + 1 + 1 + 0.5) / 4)


def likelihood(x, power):
    psi = distribution.yeo_johnson(x, power)
    return -len(x) / 2 * np.log(psi.var()) + (power - 1) * (np.sign(x) * np.log1p(abs(x))).sum()


def test_powers_maximise_the_likelihood(spark):
    draw = np.random.default_rng(3)
    columns = {
        "times": np.exp(9.6 + 0.25 * draw.normal(size=900)).round(),
        "negative": -np.exp(3 + 0.5 * draw.normal(size=900)),
        "both": draw.normal(size=900) ** 3,
        "steep": (1 + (20 + draw.normal(size=900)) * 30) ** (1 / 30) - 1,
    }
    df = spark.createDataFrame(list(zip(*(map(float, v) for v in columns.values()))), list(columns)).repartition(5)
    fitted = {r["column"]: r for r in features.fit_yeo_johnson(df, list(columns), gate=False).collect()}
    for c, x in columns.items():
        power = fitted[c]["lambda"]
        assert likelihood(x, power) >= max(likelihood(x, power + d) for d in (-0.01, 0.01)), c
    assert fitted["times"]["lambda"] == pytest.approx(0, abs=0.3) and fitted["steep"]["lambda"] > 10
    flat = spark.createDataFrame([(1.0, None)] * 5, "a double, b double")
    assert [(r["column"], r["transformed"]) for r in features.fit_yeo_johnson(flat, ["a", "b"]).collect()] == [("a", False)]


def test_repeated_values_are_fitted_once(spark):
    values = np.round(np.exp(5 + 0.3 * np.random.default_rng(5).normal(size=40)))
    df = spark.createDataFrame([(float(v), None if i % 2 else -1.5) for i, v in enumerate(values)] * 50, "a double, b double").repartition(4)
    counts = distribution.value_counts(df, ["a", "b"])
    different, times = np.unique(values, return_counts=True)
    expected = {("a", v): 50 * n for v, n in zip(different.tolist(), times.tolist())} | {("b", -1.5): 1000}
    assert counts.count() == len(expected) and {(r.c, r.value): r.n for r in counts.collect()} == expected
    x, power = np.repeat(values, 50), distribution.fit_powers(counts, ["a"])["a"]
    assert likelihood(x, power) >= max(likelihood(x, power + d) for d in (-0.01, 0.01))
    skewness = {r["column"]: r["skewness"] for r in features.skewness_table(counts).collect()}
    n, z = len(x), (x - x.mean()) / x.std()
    assert skewness["a"] == pytest.approx((n * (n - 1)) ** 0.5 / (n - 2) * (z**3).mean()) and skewness["b"] is None


def test_exact_percentiles_equal_numpy(spark):
    draw = np.random.default_rng(4)
    columns = {
        "close": 1000 + draw.normal(size=5000) * 1e-7,
        "wide": draw.normal(size=5000) * 10.0 ** draw.integers(-200, 200, 5000),
        "ties": draw.integers(-3, 3, 5000).astype(float),
        "one": np.full(5000, -0.0),
    }
    df = spark.createDataFrame(list(zip(*(map(float, v) for v in columns.values()))), list(columns)).repartition(6)
    shares = (0.0, 0.25, 0.5, 0.75, 0.999, 1.0)
    found = distribution.exact_percentiles(df.selectExpr("*", "CAST(NULL AS DOUBLE) AS empty"), [*columns, "empty"], shares)
    for c, x in columns.items():
        assert found[c] == pytest.approx(np.quantile(x, shares), rel=1e-12), c
    assert found["empty"] is None


def _brute_knn(rows, k):
    """Reference: nan-Euclidean nearest neighbours over paces and one-hots, ties by idp."""
    genders = sorted({r[1] for r in rows})
    ages = sorted({r[2] for r in rows})
    n_feat = 10 + len(genders) + len(ages)
    out = {}
    for i, (idp, g, a, paces) in enumerate(rows):
        for c in range(10):
            if not np.isnan(paces[c]):
                continue
            cands = []
            for j, (idp2, g2, a2, p2) in enumerate(rows):
                if j == i or np.isnan(p2[c]):
                    continue
                both = ~np.isnan(paces) & ~np.isnan(p2)
                s = float(np.sum((paces[both] - p2[both]) ** 2)) + 2.0 * (g != g2) + 2.0 * (a != a2)
                p = both.sum() + len(genders) + len(ages)
                cands.append((n_feat / p * s, idp2, p2[c]))
            cands.sort()
            if cands:
                out[(idp, c)] = float(np.mean([v for _, _, v in cands[:k]]))
    return out


def test_knn_fill_matches_brute_force(spark):
    # Made-up scaled paces with gaps, repeated distances and a tie on idp.
    rng = np.random.default_rng(7)
    rows = []
    for i in range(40):
        paces = np.round(rng.normal(0, 1, 10), 1)
        if i % 5 == 0:
            paces[rng.integers(3, 10):] = np.nan
        rows.append((f"r{i:02d}", "M" if i % 2 else "W", "18-39" if i % 3 else "40-44", paces))
    rows.append(("r99", "M", "18-39", rows[1][3].copy()))
    data = [("London", 2019, idp, g, a, *[None if np.isnan(x) else float(x) for x in p]) for idp, g, a, p in rows]
    schema = "race string, year int, idp string, gender string, age_cat string, " + ", ".join(
        f"{k}_pace double" for k in CHECKPOINTS
    )
    df = spark.createDataFrame(data, schema)
    expect = _brute_knn(rows, 5)
    assert expect
    # Large tables keep all their shuffle partitions, while small ones are merged into one.
    for merge in ("true", "false"):
        spark.conf.set("spark.sql.adaptive.coalescePartitions.enabled", merge)
        try:
            filled = {r["idp"]: r for r in impute.knn_fill(df, k=5, block_size=4).collect()}
        finally:
            spark.conf.set("spark.sql.adaptive.coalescePartitions.enabled", "true")
        for (idp, c), v in expect.items():
            assert filled[idp][f"{CHECKPOINTS[c]}_pace"] == pytest.approx(v), merge


def test_values_on_a_bin_edge_belong_to_the_bin_that_starts_there(spark):
    from pacelab.operators import reports

    values = spark.createDataFrame([("a", float(v)) for v in (0, 17, 34)], "k string, value double")
    bins = {r.bin: r["count"] for r in reports.histogram(values, ["k"], 50).collect()}
    assert sorted(b for b, n in bins.items() if n) == [1, 26, 50]


def test_bibs_of_any_length_sort_by_number(spark):
    """Bibs made up with leading zeros, blanks, 40 digits and a closing line break."""
    bibs = ["9" * 40, " 10 ", "0000000000000000000000000000000000000000009", "10\n", "A1", None, "000", "8"]
    rows = [("London", 2019, str(i), b) for i, b in enumerate(bibs)]
    ranked = assemble.sort_by_bib(spark.createDataFrame(rows, "race string, year int, idp string, run_no string"))
    assert [r.run_no for r in ranked.orderBy("position").collect()] == ["000", "8", bibs[2], " 10 ", "9" * 40, "10\n", "A1", None]
