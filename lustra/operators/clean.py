"""Cleaning operators: drop, deduplicate, trim, fill, coerce, rename, filter, impute.

All are narrow projections except deduplication (a shuffle on the row or
key) and the statistics the sparse-column, outlier and median steps need
(one aggregate each, brought back as scalars).
"""

from __future__ import annotations

import re
from collections.abc import Mapping

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from lustra.functions import stats
from lustra.functions.text import parse_date, parse_decimal, quote, strip_ws


def drop_columns(df: DataFrame, names: list[str]) -> DataFrame:
    """Drop the named columns; unknown names are ignored."""
    present = [n for n in names if n in df.columns]
    return df.drop(*present) if present else df


def null_fractions(df: DataFrame) -> DataFrame:
    """One row per column in table order: column, null_fraction (0 on an empty table)."""
    cols = df.columns
    if not cols:
        return df.sparkSession.createDataFrame([], "column string, null_fraction double")
    agg = df.agg(F.count("*").alias("_rows"), *[F.count_if(F.col(quote(c)).isNull()).alias(f"_n{i}") for i, c in enumerate(cols)])
    pairs = ", ".join(f"{i}, '{c.replace(chr(39), chr(39) * 2)}', `_n{i}`" for i, c in enumerate(cols))
    return agg.selectExpr(f"stack({len(cols)}, {pairs}) AS (position, column, nulls)", "_rows").select(
        "position",
        "column",
        F.when(F.col("_rows") > 0, F.col("nulls") / F.col("_rows")).otherwise(F.lit(0.0)).alias("null_fraction"),
    )


def drop_sparse_columns(df: DataFrame, threshold: float = 0.5) -> tuple[DataFrame, DataFrame]:
    """Drop columns whose null fraction is strictly above ``threshold``.

    Returns the table without those columns and a report with one row per
    input column: column, null_fraction, dropped. The report is one aggregate
    over the table; its rows are bounded by the column count.
    """
    report = null_fractions(df).withColumn("dropped", F.col("null_fraction") > F.lit(float(threshold)))
    rows = report.collect()
    dropped = [r["column"] for r in rows if r["dropped"]]
    report = df.sparkSession.createDataFrame(
        [(r["column"], float(r["null_fraction"]), bool(r["dropped"])) for r in sorted(rows, key=lambda r: r["position"])],
        "column string, null_fraction double, dropped boolean",
    )
    return drop_columns(df, dropped), report


def dedup(df: DataFrame, subset: list[str] | None = None, order_by: list[str | Column] | None = None) -> DataFrame:
    """One row per whole row, or per ``subset`` key keeping the first by ``order_by``.

    Keyed dedup is a grouped ``min_by`` so it combines map-side: a hot key
    costs one partial row per task, not a skewed partition.
    """
    if not subset:
        return df.dropDuplicates()
    cols = df.columns
    if not order_by:
        return df.dropDuplicates(subset)
    # Ties on the order are broken by the whole row, so the kept row does not
    # depend on partitioning or on which task attempt ran.
    row = F.struct(*[F.col(quote(c)) for c in cols])
    order = F.struct(*[F.col(quote(o)) if isinstance(o, str) else o for o in order_by], row)
    picked = df.groupBy(*[F.col(quote(k)) for k in subset]).agg(F.min_by(row, order).alias("_row"))
    return picked.select(*[F.col("_row").getField(c).alias(c) for c in cols])


def trim_strings(df: DataFrame, columns: list[str] | None = None) -> DataFrame:
    """Strip outer Unicode white space from string columns (all by default)."""
    targets = set(columns) if columns is not None else {f.name for f in df.schema.fields if isinstance(f.dataType, T.StringType)}
    return df.select(*[strip_ws(quote(c)).alias(c) if c in targets else F.col(quote(c)) for c in df.columns])


def fill_nulls(df: DataFrame, values: Mapping[str, object]) -> DataFrame:
    """Replace nulls in chosen columns with constants; unknown columns are ignored.

    Uses ``coalesce`` rather than ``fillna``, which would silently cut 2.5 to 2
    in an integer column.
    """
    return df.select(
        *[F.coalesce(F.col(quote(c)), F.lit(values[c])).alias(c) if c in values else F.col(quote(c)) for c in df.columns]
    )


def coerce_dates(df: DataFrame, columns: list[str]) -> DataFrame:
    """Parse string columns in the accepted date forms; failures become null."""
    strings = {f.name for f in df.schema.fields if isinstance(f.dataType, T.StringType)}
    return df.select(*[parse_date(quote(c)).alias(c) if c in columns and c in strings else F.col(quote(c)) for c in df.columns])


def coerce_numbers(df: DataFrame, columns: list[str]) -> DataFrame:
    """Parse string columns that are wholly decimal numbers to double; others become null."""
    strings = {f.name for f in df.schema.fields if isinstance(f.dataType, T.StringType)}
    return df.select(*[parse_decimal(quote(c)).alias(c) if c in columns and c in strings else F.col(quote(c)) for c in df.columns])


def clean_table(
    df: DataFrame,
    remove_columns: list[str] | None = None,
    drop_null_threshold: float | None = None,
    drop_duplicates: bool = True,
    subset: list[str] | None = None,
    order_by: list[str] | None = None,
    normalize_strings: bool = True,
    fill: Mapping[str, object] | None = None,
    coerce_date_columns: list[str] | None = None,
    coerce_numeric_columns: list[str] | None = None,
) -> DataFrame:
    """The standard cleaning options in their fixed order.

    Remove columns, drop sparse columns, deduplicate, strip strings, fill
    nulls, coerce dates, coerce numbers. Deduplication runs before stripping,
    so rows that differ only in outer white space both remain.
    """
    if remove_columns:
        df = drop_columns(df, remove_columns)
    if drop_null_threshold is not None:
        df, _ = drop_sparse_columns(df, drop_null_threshold)
    if drop_duplicates:
        df = dedup(df, subset, order_by)
    if normalize_strings:
        df = trim_strings(df)
    if fill:
        df = fill_nulls(df, fill)
    if coerce_date_columns:
        df = coerce_dates(df, coerce_date_columns)
    if coerce_numeric_columns:
        df = coerce_numbers(df, coerce_numeric_columns)
    return df


def snake_name(name: str) -> str:
    """Lower-case, each run outside a-z0-9 to one '_', outer '_' removed."""
    return re.sub(r"[^a-z0-9]+", "_", name.lower()).strip("_")


def snake_name_col(c: Column) -> Column:
    """:func:`snake_name` as a column expression."""
    return F.regexp_replace(F.regexp_replace(F.lower(c), "[^a-z0-9]+", "_"), "^_+|_+$", "")


def normalize_column_names(df: DataFrame) -> DataFrame:
    """Rename columns to safe snake case; two columns mapping to one name is an error."""
    names = [snake_name(c) for c in df.columns]
    seen: dict[str, str] = {}
    for old, new in zip(df.columns, names):
        if new in seen:
            raise ValueError(f"columns {seen[new]!r} and {old!r} both normalise to {new!r}")
        seen[new] = old
    return df.toDF(*names)


def apply_mapping(df: DataFrame, mapping: list[tuple[str, str, float]] | DataFrame, min_confidence: float = 0.5) -> DataFrame:
    """Rename columns whose mapping confidence reaches ``min_confidence``.

    ``mapping`` rows are (source_column, target_column, confidence[, hint]);
    transform hints are ignored. Renaming onto a name already present is an error.
    """
    rows = mapping.collect() if isinstance(mapping, DataFrame) else mapping
    renames = {}
    for r in rows:
        src, dst, conf = r[0], r[1], r[2]
        if src in df.columns and conf is not None and conf >= min_confidence:
            renames[src] = dst
    final = [renames.get(c, c) for c in df.columns]
    dupes = {n for n in final if final.count(n) > 1}
    if dupes:
        pairs = [(c, renames.get(c, c)) for c in df.columns if renames.get(c, c) in dupes]
        raise ValueError(f"mapping renames collide: {pairs}")
    return df.select(*[F.col(quote(c)).alias(renames.get(c, c)) for c in df.columns])


def iqr_filter(df: DataFrame, columns: list[str], multiplier: float = 1.5, keep_nulls: bool = False) -> DataFrame:
    """Keep rows inside the nearest-rank IQR fences of every listed column.

    Bounds come from the unfiltered input. Rows null in a checked column are
    dropped unless ``keep_nulls``; all-null columns are skipped.
    """
    n, qv = stats.exact_quantiles(df, columns, [0.25, 0.75])
    cond = F.lit(True)
    for c in columns:
        if n[c] == 0:
            continue
        q1, q3 = qv[(c, 0.25)], qv[(c, 0.75)]
        iqr = q3 - q1
        v = F.col(quote(c)).cast("double")
        inside = v.between(F.lit(q1 - multiplier * iqr), F.lit(q3 + multiplier * iqr))
        cond = cond & ((inside | v.isNull()) if keep_nulls else F.coalesce(inside, F.lit(False)))
    return df.filter(cond)


def median_impute(df: DataFrame, columns: list[str]) -> DataFrame:
    """Fill nulls in each column with that column's exact median."""
    medians = {c: stats.exact_median(df, c) for c in columns}
    return df.select(
        *[
            F.coalesce(F.col(quote(c)), F.lit(medians[c]).cast(df.schema[c].dataType)).alias(c)
            if c in medians and medians[c] is not None
            else F.col(quote(c))
            for c in df.columns
        ]
    )
