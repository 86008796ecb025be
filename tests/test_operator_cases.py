"""Small inline cases for the operators, at both sides of their thresholds."""

import datetime as dt
import math
import random

import pytest
from pyspark.sql import functions as F

from lustra.functions import stats
from lustra.operators import anomalies as an
from lustra.operators import clean, quality, relational
from lustra.operators import validate as v


def nearest(vals, q):
    s = sorted(vals)
    return s[math.floor((len(s) - 1) * q + 0.5)]


def test_quartiles_use_nearest_rank(spark):
    df = spark.createDataFrame([(float(x),) for x in [1, 2, 3, 4]], "x double")
    _, qv = stats.exact_quantiles(df, ["x"], [0.25, 0.75])
    assert (qv[("x", 0.25)], qv[("x", 0.75)]) == (2.0, 3.0)


@pytest.mark.parametrize("seed,distinct", [(1, 50_000), (2, 37), (3, 5_000)])
def test_exact_ranks_narrowing_matches_brute_force(spark, seed, distinct):
    rnd = random.Random(seed)
    vals = [float(rnd.randrange(distinct)) for _ in range(40_000)] + [float("nan"), None]
    df = spark.createDataFrame([(x,) for x in vals], "x double").repartition(5)
    clean_vals = [x for x in vals if x is not None and not math.isnan(x)]
    n = len(clean_vals)
    ranks = sorted({stats.nearest_rank(n, q) for q in (0.0, 0.25, 0.5, 0.75, 1.0)})
    got = stats.exact_ranks(df, {"x": ranks}, max_local=50)
    s = sorted(clean_vals)
    assert all(got[("x", r)] == s[r] for r in ranks)


def test_median_even_count(spark):
    df = spark.createDataFrame([(1.0,), (2.0,), (10.0,), (None,), (4.0,)], "a double")
    assert stats.exact_median(df, "a") == 3.0


def test_clean_cases(spark):
    df = spark.createDataFrame([(1, 2, 3)], "a long, b long, c long")
    assert clean.drop_columns(df, ["b", "c", "zz"]).columns == ["a"]
    sparse = spark.createDataFrame([(1, None, 1), (2, None, None), (3, None, 3), (4, None, 4), (5, 1, 5)], "a long, b long, c long")
    out, report = clean.drop_sparse_columns(sparse, 0.5)
    assert out.columns == ["a", "c"]
    assert {r["column"]: r["dropped"] for r in report.collect()} == {"a": False, "b": True, "c": False}
    empty, rep = clean.drop_sparse_columns(spark.createDataFrame([], "a long"), 0.5)
    assert empty.columns == ["a"] and rep.collect()[0]["null_fraction"] == 0.0
    d = spark.createDataFrame([(1, "x"), (1, "x"), (2, "y")], "a long, b string")
    assert clean.dedup(d).count() == 2
    d2 = spark.createDataFrame([(1, "x", 2), (1, "y", 1), (2, "z", 1)], "a long, b string, o long")
    assert sorted(tuple(r) for r in clean.dedup(d2, ["a"], ["o"]).collect()) == [(1, "y", 1), (2, "z", 1)]


def test_trim_is_unicode_aware_and_idempotent(spark):
    # Made-up padded values for the test: tab, newline, no-break and ideographic spaces.
    df = spark.createDataFrame([("\t a b \n",), (" x　",), ("   ",), (None,)], "s string")
    once = clean.trim_strings(df)
    assert [r["s"] for r in once.collect()] == ["a b", "x", "", None]
    assert [r["s"] for r in clean.trim_strings(once).collect()] == ["a b", "x", "", None]


def test_fill_keeps_types(spark):
    df = spark.createDataFrame([(None, "x"), (2.5, None)], "a double, b string")
    rows = clean.fill_nulls(df, {"a": 0.0, "b": ""}).collect()
    assert [tuple(r) for r in rows] == [(0.0, "x"), (2.5, "")]


def test_coerce_numbers_and_dates(spark):
    df = spark.createDataFrame([("10.5", "2024-02-29"), ("invalid", "2023-02-29"), (" 4", "1/4/2025"), ("1d", "05-Mar-2024"), ("-.5e2", "05-MAR-2024")], "p string, d string")
    rows = clean.coerce_dates(clean.coerce_numbers(df, ["p"]), ["d"]).collect()
    assert [r["p"] for r in rows] == [10.5, None, None, None, -50.0]
    assert [r["d"] for r in rows] == [dt.date(2024, 2, 29), None, dt.date(2025, 1, 4), dt.date(2024, 3, 5), None]


def test_snake_names_and_collisions(spark):
    df = spark.createDataFrame([(1, 2, 3, 4)], "`First Name` long, `Last-Name` long, `Price ($)` long, `Qty.` long")
    assert clean.normalize_column_names(df).columns == ["first_name", "last_name", "price", "qty"]
    with pytest.raises(ValueError):
        clean.normalize_column_names(spark.createDataFrame([(1, 2)], "`a b` long, `a-b` long"))


def test_iqr_filter(spark):
    df = spark.createDataFrame([(float(x),) for x in [1, 2, 3, 4, 5, 100]], "val double")
    assert sorted(r["val"] for r in clean.iqr_filter(df, ["val"]).collect()) == [1, 2, 3, 4, 5]
    df2 = spark.createDataFrame([(float(x),) for x in [1, 2, 3, 4, 5]] + [(None,)], "val double")
    assert clean.iqr_filter(df2, ["val"]).count() == 5
    assert clean.iqr_filter(df2, ["val"], keep_nulls=True).count() == 6


def test_validation_cases(spark):
    res = v.validate(spark.createDataFrame([(1,), (None,), (3,)], "a long"), not_null=["a"])
    s = res.summary.collect()[0]
    assert not s["is_valid"] and s["rows_failed"] == 1
    assert [r["_validation_failed"] for r in res.rows.collect()] == [False, True, False]
    u = v.unique_check(spark.createDataFrame([(1,), (2,), (2,), (3,), (None,), (None,)], "id long"), "id").collect()[0]
    assert (u["distinct_values"], u["duplicates"]) == (4, 2)
    rep, flagged = v.range_check(spark.createDataFrame([(25,), (150,), (30,), (-5,), (None,)], "age long"), {"age": (0, 120)}, "_bad")
    assert rep.collect()[0]["violations"] == 2
    assert [r["_bad"] for r in flagged.collect()] == [False, True, False, True, False]
    t = v.validate(spark.createDataFrame([(1, 10.0, 10.0), (2, 20.0, 50.0), (3, 30.0, 90.0)], "quantity long, unit_price double, total double"), total_check=True)
    s = t.summary.collect()[0]
    assert s["total_mismatches"] == 1 and s["rows_failed"] == 0 and not s["is_valid"]


def test_rule_that_cannot_run_is_a_warning(spark):
    df = spark.createDataFrame([("a@b.co",), ("bad",), (None,)], "email string")
    rows, summary, warn = v.column_rule_check(df, "email", lambda c: c.rlike("^[^@]+@[^@]+\\.[^@]+$"))
    assert [r["failed"] for r in rows.collect()] == [False, True, False] and not warn
    rows, summary, warn = v.column_rule_check(df, "email", lambda c: F.col("no_such_column") > 1)
    assert rows is None and warn


def test_iqr_catches_what_zscore_misses(spark):
    df = spark.createDataFrame([(i, float(x)) for i, x in enumerate([10, 11, 12, 10, 11, 13, 12, 10, 11, 1000])], "id long, value double")
    f = an.anomaly_findings(df, ["id"], ["value"]).collect()
    assert [(r["detector"], r["id"]) for r in f] == [("iqr", 9)]


def test_zscore_critical_and_negatives(spark):
    vals = [10.0] * 30 + [1000.0]
    df = spark.createDataFrame([(i, x) for i, x in enumerate(vals)], "id long, price double")
    f = {(r["detector"], r["id"]): r for r in an.anomaly_findings(df, ["id"], ["price"]).collect()}
    assert f[("zscore", 30)]["severity"] == "critical"
    small = spark.createDataFrame([(i, float(x)) for i, x in enumerate([10, 20, -5, 30, -10, 99999])], "id long, price double")
    f = an.anomaly_findings(small, ["id"], ["price"]).collect()
    assert sorted((r["detector"], r["id"], r["severity"]) for r in f) == [("negative", 2, "critical"), ("negative", 4, "critical")]


def test_no_findings_on_uniform_or_empty(spark):
    df = spark.createDataFrame([(i, float(i)) for i in range(100)], "id long, value double")
    assert an.anomaly_findings(df, ["id"], ["value"]).count() == 0
    empty = spark.createDataFrame([], "id long, a double")
    assert an.anomaly_findings(empty, ["id"], ["a"]).count() == 0


def test_duplicate_content_guard(spark):
    rows = [(i, f"c{i}", "cash", "x") for i in range(30)] + [(100, "same", "card", "y"), (101, "same", "card", "y")]
    df = spark.createDataFrame(rows, "order_id long, note string, pay string, shop string")
    f = an.anomaly_findings(df, ["order_id"], []).collect()
    assert sorted(r["order_id"] for r in f) == [100, 101]
    many = spark.createDataFrame([(i, "same", "card", "y") for i in range(10)], "order_id long, note string, pay string, shop string")
    assert an.anomaly_findings(many, ["order_id"], []).count() == 0


def test_quality_thresholds(spark):
    # 34 nulls in 100 cells gives 65, as the score truncates.
    rows = [(None if i < 34 else i,) for i in range(100)]
    s = quality.scan_quality(spark.createDataFrame(rows, "a long"), dt.datetime(2026, 12, 31))
    assert s.completeness_score == 65
    ts = spark.createDataFrame([(dt.datetime(2026, 12, 30),), (dt.datetime(2025, 1, 1),)], "t timestamp_ntz")
    assert quality.scan_quality(ts, dt.datetime(2026, 12, 31)).freshness_score == 100
    old = spark.createDataFrame([(dt.datetime(2025, 9, 1),)], "t timestamp_ntz")
    assert quality.scan_quality(old, dt.datetime(2026, 12, 31)).freshness_score == 40
    none = spark.createDataFrame([(1,)], "a long")
    assert quality.scan_quality(none, dt.datetime(2026, 12, 31)).freshness_score == 50


def test_usage_rollup_totals(spark):
    calls = spark.createDataFrame(
        [("p", 1000, 500, 0.01, 200.0, None), ("p", 2000, 1000, 0.02, 300.0, None)],
        "provider string, input_tokens long, output_tokens long, cost_usd double, latency_ms double, error string",
    )
    tot = {r["provider"]: r for r in relational.usage_rollup(calls).collect()}["*"]
    assert (tot["calls"], tot["input_tokens"] + tot["output_tokens"], round(tot["cost_usd"], 6), tot["avg_latency_ms"]) == (2, 4500, 0.03, 250.0)


def test_results_do_not_depend_on_partitioning(spark):
    rnd = random.Random(7)
    rows = [(i, float(rnd.gauss(50, 10)) if i % 17 else 500.0) for i in range(3000)]
    df = spark.createDataFrame(rows, "id long, value double")
    def rounded(d):
        # Sums over different partitionings differ in the last bits only.
        return sorted(tuple(round(x, 9) if isinstance(x, float) else x for x in r) for r in d.collect())

    a = rounded(an.anomaly_findings(df.repartition(11), ["id"], ["value"]))
    b = rounded(an.anomaly_findings(df.coalesce(1), ["id"], ["value"]))
    assert a == b and a
