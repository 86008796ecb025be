"""Five quality dimensions and a weighted overall score.

- Completeness: share of non-null cells.
- Consistency: mixed casing and stray outer white space in string columns.
- Uniqueness: share of distinct whole rows.
- Accuracy: extreme outliers (|z| > 5) and unexpected negatives in numeric columns.
- Freshness: age of the latest value of each date or timestamp column.

A table costs three passes however wide it is: one aggregate for all
per-column counts and moments, one aggregate for outlier counts (skipped when
the min and max already prove there are none), and one distinct count.
"""

from __future__ import annotations

import datetime as dt
import math
from collections.abc import Collection
from dataclasses import dataclass, field

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from lustra.functions.text import has_outer_ws, quote
from lustra.functions.types import TEMPORAL_TYPES, WIDE_NUMERIC_TYPES

# Name fragments of numeric columns where a negative value is implausible.
NEGATIVE_NAME_WORDS = ("price", "amount", "total", "quantity")
WEIGHTS = {"Completeness": 0.25, "Consistency": 0.20, "Uniqueness": 0.20, "Accuracy": 0.25, "Freshness": 0.10}
DIMENSIONS = list(WEIGHTS)


@dataclass
class QualityScan:
    rows: int = 0
    columns: int = 0
    nulls: dict = field(default_factory=dict)
    consistency: list = field(default_factory=list)  # (column, mixed_case, padded, issues)
    accuracy: list = field(default_factory=list)  # (column, extreme, negatives, issues)
    freshness: list = field(default_factory=list)  # (column, latest, age_days, score)
    temporal_columns: int = 0
    distinct_rows: int = 0

    @property
    def completeness_score(self) -> int:
        cells = self.rows * self.columns
        if cells == 0:
            return 100
        return int(math.floor((1 - sum(self.nulls.values()) / cells) * 100))

    @property
    def consistency_score(self) -> int:
        return max(0, 100 - 10 * sum(r[3] for r in self.consistency))

    @property
    def uniqueness_score(self) -> int:
        return 100 if self.rows == 0 else int(math.floor(self.distinct_rows / self.rows * 100))

    @property
    def accuracy_score(self) -> int:
        return max(0, 100 - 15 * sum(r[3] for r in self.accuracy))

    @property
    def freshness_score(self) -> int:
        if self.temporal_columns == 0:
            return 50
        if not self.freshness:
            return 100
        return min(r[3] for r in self.freshness)

    def scores(self) -> dict[str, int]:
        s = {
            "Completeness": self.completeness_score,
            "Consistency": self.consistency_score,
            "Uniqueness": self.uniqueness_score,
            "Accuracy": self.accuracy_score,
            "Freshness": self.freshness_score,
        }
        s["Overall"] = int(math.floor(sum(WEIGHTS[k] * s[k] for k in WEIGHTS)))
        return s


def freshness_points(age_days: int) -> int:
    if age_days > 365:
        return 40
    if age_days > 90:
        return 70
    return 100


def distinct_rows(df: DataFrame) -> int:
    """Number of distinct whole rows; text, bytes and nested values are shuffled as one digest."""
    fixed = [f.name for f in df.schema.fields if isinstance(f.dataType, (T.NumericType, T.BooleanType, *TEMPORAL_TYPES))]
    others = [F.col(quote(c)) for c in df.columns if c not in fixed]
    digest = [F.sha2(F.to_json(F.struct(*others), {"ignoreNullFields": "false"}), 256)] if others else []
    return df.select(*[F.col(quote(c)) for c in fixed], *digest).distinct().count() if df.columns else 0


def scan_quality(df: DataFrame, as_of: dt.datetime, dimensions: Collection[str] = tuple(DIMENSIONS)) -> QualityScan:
    """The quality counts of one table that the given dimensions need; other scores mean nothing."""
    cols = df.columns
    schema = {f.name: f.dataType for f in df.schema.fields}
    checked = cols if "Completeness" in dimensions else []
    strings = [c for c in cols if isinstance(schema[c], T.StringType) and "Consistency" in dimensions]
    numeric = [c for c in cols if isinstance(schema[c], WIDE_NUMERIC_TYPES) and "Accuracy" in dimensions]
    temporal = [c for c in cols if isinstance(schema[c], TEMPORAL_TYPES) and "Freshness" in dimensions]
    as_of_lit = F.lit(as_of).cast("timestamp_ntz")

    aggs = [F.count("*").alias("_rows")]
    for i, c in enumerate(checked):
        aggs.append(F.count_if(F.col(quote(c)).isNull()).alias(f"n{i}"))
    for i, c in enumerate(strings):
        col = F.col(quote(c))
        aggs += [
            F.count(col).alias(f"sn{i}"),
            F.count_if(col.rlike("[A-Z]")).alias(f"su{i}"),
            F.count_if(col.rlike("[a-z]")).alias(f"sl{i}"),
            F.count_if(has_outer_ws(col)).alias(f"sp{i}"),
        ]
    for i, c in enumerate(numeric):
        d = F.col(quote(c)).cast("double")
        v = F.when(~F.isnan(d), d)
        aggs += [
            F.count(v).alias(f"an{i}"),
            F.avg(v).alias(f"am{i}"),
            F.stddev_samp(v).alias(f"as{i}"),
            F.min(v).alias(f"alo{i}"),
            F.max(v).alias(f"ahi{i}"),
            F.count_if(v < 0).alias(f"aneg{i}"),
        ]
    for i, c in enumerate(temporal):
        latest = F.max(F.col(quote(c)).cast("timestamp_ntz"))
        aggs += [latest.alias(f"t{i}"), F.timestamp_diff("SECOND", latest, as_of_lit).alias(f"ts{i}")]
    row = df.agg(*aggs).collect()[0]

    scan = QualityScan(rows=row["_rows"], columns=len(cols), temporal_columns=len(temporal))
    scan.nulls = {c: row[f"n{i}"] for i, c in enumerate(checked)}
    for i, c in enumerate(strings):
        n, up, low, pad = row[f"sn{i}"], row[f"su{i}"], row[f"sl{i}"], row[f"sp{i}"]
        if n < 2:
            continue
        mixed = up > 0 and low > 0 and up < 0.9 * n
        scan.consistency.append((c, mixed, pad, int(mixed) + int(pad > 0)))

    # Outlier counts need the moments; skip the pass when min and max prove none exist.
    extreme_aggs = []
    acc = []
    for i, c in enumerate(numeric):
        n, mean, sd = row[f"an{i}"], row[f"am{i}"], row[f"as{i}"]
        if n < 5:
            continue
        negatives = row[f"aneg{i}"] if any(w in c.lower() for w in NEGATIVE_NAME_WORDS) else 0
        acc.append([c, 0, negatives])
        if sd and sd > 0:
            lo, hi = row[f"alo{i}"], row[f"ahi{i}"]
            if abs(hi - mean) / sd > 5 or abs(mean - lo) / sd > 5:
                d = F.col(quote(c)).cast("double")
                z = F.abs(d - F.lit(mean)) / F.lit(sd)
                extreme_aggs.append((len(acc) - 1, F.count_if(~F.isnan(d) & (z > 5))))
    if extreme_aggs:
        er = df.agg(*[e.alias(f"e{k}") for k, (_, e) in enumerate(extreme_aggs)]).collect()[0]
        for k, (j, _) in enumerate(extreme_aggs):
            acc[j][1] = er[f"e{k}"]
    scan.accuracy = [(c, ext, neg, int(ext > 0) + int(neg > 0)) for c, ext, neg in acc]

    for i, c in enumerate(temporal):
        latest, secs = row[f"t{i}"], row[f"ts{i}"]
        if latest is None:
            continue
        age = math.floor(secs / 86400)
        scan.freshness.append((c, latest, age, freshness_points(age)))

    if "Uniqueness" in dimensions:
        scan.distinct_rows = distinct_rows(df)
    return scan


def completeness_rows(scan: QualityScan) -> list[tuple]:
    out = [(c, n, None) for c, n in scan.nulls.items() if n > 0]
    out.append(("*", sum(scan.nulls.values()), scan.completeness_score))
    return out


def consistency_rows(scan: QualityScan) -> list[tuple]:
    out = [(c, mixed, pad, issues, None) for c, mixed, pad, issues in scan.consistency]
    out.append(("*", None, None, sum(r[3] for r in scan.consistency), scan.consistency_score))
    return out


def accuracy_rows(scan: QualityScan) -> list[tuple]:
    out = [(c, ext, neg, issues, None) for c, ext, neg, issues in scan.accuracy]
    out.append(("*", None, None, sum(r[3] for r in scan.accuracy), scan.accuracy_score))
    return out


def freshness_rows(scan: QualityScan) -> list[tuple]:
    out = list(scan.freshness)
    out.append(("*", None, None, scan.freshness_score))
    return out


COMPLETENESS_SCHEMA = "column string, null_count bigint, score int"
CONSISTENCY_SCHEMA = "column string, mixed_case boolean, padded_values bigint, issues int, score int"
UNIQUENESS_SCHEMA = "rows bigint, distinct_rows bigint, duplicate_rows bigint, score int"
ACCURACY_SCHEMA = "column string, extreme bigint, negatives bigint, issues int, score int"
FRESHNESS_SCHEMA = "column string, latest timestamp_ntz, age_days bigint, column_score int"
REPORT_SCHEMA = "name string, score int"


def quality_report(df: DataFrame, as_of: dt.datetime, scan: QualityScan | None = None) -> DataFrame:
    """One row per dimension plus Overall: name, score."""
    scan = scan or scan_quality(df, as_of)
    return df.sparkSession.createDataFrame(list(scan.scores().items()), REPORT_SCHEMA)
