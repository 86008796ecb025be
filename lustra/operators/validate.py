"""Validation checks: not-null, unique, ranges, column rules, table checks.

Every count of :func:`validate` comes from one aggregate pass (the unique
check adds a distinct count); the row flag is a projection on the same rows.
Nothing is dropped: failing rows are only flagged.
"""

from __future__ import annotations

import logging
from collections.abc import Callable, Mapping
from dataclasses import dataclass, field

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from lustra.functions.text import quote

log = logging.getLogger(__name__)


def _c(name: str) -> Column:
    return F.col(quote(name))


def out_of_range(name: str, low: float | None, high: float | None) -> Column:
    """True for a non-null, non-NaN value outside the inclusive bounds; null otherwise."""
    v = _c(name).cast("double")
    bad = F.lit(False)
    if low is not None:
        bad = bad | (v < F.lit(float(low)))
    if high is not None:
        bad = bad | (v > F.lit(float(high)))
    return F.when(v.isNotNull() & ~F.isnan(v), bad)


def total_mismatch(quantity: str = "quantity", price: str = "unit_price", total: str = "total", tolerance: float = 0.01) -> Column:
    """True where all three are present and total differs from quantity x price by more than the tolerance."""
    return F.coalesce(F.abs(_c(total) - _c(quantity) * _c(price)) > F.lit(tolerance), F.lit(False))


def null_check(df: DataFrame, columns: list[str], flag_column: str | None = None) -> tuple[DataFrame, DataFrame]:
    """(report, flagged rows): null count per required column, and a row flag."""
    cols = [c for c in columns if c in df.columns]
    agg = df.agg(F.count("*").alias("_rows"), *[F.count_if(_c(c).isNull()).alias(f"_n{i}") for i, c in enumerate(cols)])
    pairs = ", ".join(f"'{c}', `_n{i}`" for i, c in enumerate(cols))
    report = agg.selectExpr(f"stack({len(cols)}, {pairs}) AS (column, null_count)", "_rows AS rows_checked").withColumn(
        "failed", F.col("null_count") > 0
    )
    flagged = df
    if flag_column:
        any_null = F.lit(False)
        for c in cols:
            any_null = any_null | _c(c).isNull()
        flagged = df.withColumn(flag_column, any_null)
    return report, flagged


def unique_check(df: DataFrame, column: str) -> DataFrame:
    """Rows, distinct values (null counting as one value) and duplicates; flags no rows."""
    return df.agg(
        F.lit(column).alias("column"),
        F.count("*").alias("rows"),
        F.count_distinct(F.struct(_c(column))).alias("distinct_values"),
    ).select(
        "column",
        "rows",
        "distinct_values",
        (F.col("rows") - F.col("distinct_values")).alias("duplicates"),
        (F.col("rows") > F.col("distinct_values")).alias("failed"),
    )


def range_check(df: DataFrame, ranges: Mapping[str, tuple[float | None, float | None]], flag_column: str | None = None) -> tuple[DataFrame, DataFrame]:
    """(report, flagged rows): violations per range; null and NaN are not violations."""
    items = [(c, lo, hi) for c, (lo, hi) in ranges.items() if c in df.columns]
    agg = df.agg(*[F.count_if(F.coalesce(out_of_range(c, lo, hi), F.lit(False))).alias(f"_v{i}") for i, (c, lo, hi) in enumerate(items)])
    rows = [
        F.struct(F.lit(c).alias("column"), F.lit(lo).cast("double").alias("low"), F.lit(hi).cast("double").alias("high"), F.col(f"_v{i}").alias("violations"))
        for i, (c, lo, hi) in enumerate(items)
    ]
    report = agg.select(F.inline(F.array(*rows)))
    flagged = df
    if flag_column:
        bad = F.lit(False)
        for c, lo, hi in items:
            bad = bad | F.coalesce(out_of_range(c, lo, hi), F.lit(False))
        flagged = df.withColumn(flag_column, bad)
    return report, flagged


def column_rule_check(
    df: DataFrame, column: str, rule: Callable[[Column], Column], keep: list[str] | None = None
) -> tuple[DataFrame | None, DataFrame | None, list[str]]:
    """(rows with ``failed``, one-row summary, warnings) for a per-value rule.

    ``rule(col)`` is true for valid values. Nulls are not judged. A rule that
    cannot be evaluated becomes a warning instead of failing the run.
    """
    try:
        ok = rule(_c(column))
        rows = df.select(*[_c(k) for k in (keep or [])], _c(column), F.when(_c(column).isNotNull(), ~F.coalesce(ok, F.lit(False))).otherwise(F.lit(False)).alias("failed"))
        rows.schema
    except Exception as exc:  # user rule that fails to build or resolve
        msg = f"rule on {column!r} could not be evaluated: {exc.__class__.__name__}"
        log.warning(msg)
        return None, None, [msg]
    summary = rows.agg(F.lit(column).alias("column"), F.count("*").alias("rows_checked"), F.count_if("failed").alias("failures"))
    return rows, summary, []


def table_checks(df: DataFrame, checks: Mapping[str, Callable[[DataFrame], str | None]]) -> DataFrame:
    """Run whole-table checks; each returns an error message or ``None``. Flags no rows."""
    out = []
    for name, check in checks.items():
        msg = check(df)
        out.append((name, msg is None, msg))
    return df.sparkSession.createDataFrame(out, "check string, passed boolean, error string")


@dataclass
class ValidationResult:
    summary: DataFrame
    rows: DataFrame
    messages: DataFrame
    warnings: list[str] = field(default_factory=list)


def validate(
    df: DataFrame,
    not_null: list[str] = (),
    ranges: Mapping[str, tuple[float | None, float | None]] | None = None,
    total_check: bool = False,
    rules: Mapping[str, list[Callable[[Column], Column]]] | None = None,
    flag_column: str = "_validation_failed",
) -> ValidationResult:
    """One-pass validation: per-check counts, a row flag and messages.

    The flag is the OR of not-null, range and rule failures and is never null;
    the total check counts rows but flags none. ``is_valid`` is true only when
    every count is zero, so it can be false with no flagged row.
    """
    ranges = dict(ranges or {})
    nn = [c for c in not_null if c in df.columns]
    rg = [(c, lo, hi) for c, (lo, hi) in ranges.items() if c in df.columns]
    checks: list[tuple[str, Column, bool]] = []  # (name, failing-row predicate, flags rows)
    texts: dict[str, str] = {}  # messages, with %d for the number of rows

    def column_text(c: str) -> str:
        return "Column '" + c.replace("%", "%%") + "'"

    for c in nn:
        checks.append((f"null_{c}", _c(c).isNull(), True))
        texts[f"null_{c}"] = f"{column_text(c)} has %d null values"
    for c, lo, hi in rg:
        checks.append((f"{c}_out_of_range", F.coalesce(out_of_range(c, lo, hi), F.lit(False)), True))
        texts[f"{c}_out_of_range"] = f"{column_text(c)}: %d values outside range [{lo}, {hi}]"
    warnings = []
    for c, fns in (rules or {}).items():
        for j, fn in enumerate(fns):
            try:
                ok = fn(_c(c))
                df.select(ok).schema
            except Exception as exc:  # user rule that fails to build or resolve
                warnings.append(f"rule {j} on {c!r} could not be evaluated: {exc.__class__.__name__}")
                continue
            checks.append((f"rule_{c}_{j}", _c(c).isNotNull() & ~F.coalesce(ok, F.lit(False)), True))
            texts[f"rule_{c}_{j}"] = f"{column_text(c)}: %d values break rule {j}"
    if total_check:
        checks.append(("total_mismatches", total_mismatch(), False))
        texts["total_mismatches"] = "%d rows where total ≠ quantity × unit_price"
    flag = F.lit(False)
    for _, pred, flags in checks:
        if flags:
            flag = flag | pred
    rows = df.withColumn(flag_column, flag)
    counts = [F.count_if(pred).alias(name) for name, pred, _ in checks]
    summary = rows.agg(F.count("*").alias("rows_checked"), *counts, F.count_if(F.col(flag_column)).alias("rows_failed"))
    valid = F.lit(True)
    for name, _, _ in checks:
        valid = valid & (F.col(name) == 0)
    summary = summary.withColumn("is_valid", valid)
    failures = [
        F.struct(F.lit(name).alias("check_name"), F.lit("error").alias("level"), F.format_string(texts[name], F.col(name)).alias("message"), F.col(name).alias("failed_rows"))
        for name, _, _ in checks
    ]
    schema = "check_name string, level string, message string, failed_rows bigint"
    messages = summary.select(F.inline(F.array(*failures))).where("failed_rows > 0") if failures else df.sparkSession.createDataFrame([], schema)
    return ValidationResult(summary, rows, messages, warnings)
