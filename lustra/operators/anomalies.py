"""Anomaly detection over a table's rows.

Detectors:

- ``zscore``: values more than ``z_threshold`` sample deviations from the
  column mean (needs at least 10 values and a non-zero deviation).
- ``iqr``: values strictly outside the nearest-rank interquartile fences
  (needs at least 10 values and a non-zero IQR); a cell the z-score already
  reports is not reported again.
- ``negative``: negative values in numeric columns whose names say they
  should be positive.
- ``duplicate_content``: rows whose descriptive columns repeat another row's,
  reported only while such rows stay under 10% of the table.
- ``business_rule``: rows selected by caller-supplied SQL conditions.

Statistics come from one aggregate pass (``functions.stats``) and are inlined
as literals, so the per-cell detectors are one narrow projection; only the
duplicate-content detector shuffles (a grouped count on its content columns,
which combines map-side and so tolerates hot groups).
"""

from __future__ import annotations

import logging
from dataclasses import dataclass, field

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from lustra.functions import stats
from lustra.functions.text import quote
from lustra.functions.types import numeric_columns
from lustra.session import materialize

log = logging.getLogger(__name__)

# Name fragments of numeric columns that should never be negative.
POSITIVE_NAME_WORDS = ("price", "amount", "total", "quantity", "count", "cost", "revenue", "salary")

FINDING_FIELDS = ["detector", "column", "value", "anomaly_type", "severity", "confidence", "z"]


@dataclass
class DetectorFit:
    """Thresholds learned from one table, applied row by row afterwards."""

    zscore: dict[str, tuple[float, float]] = field(default_factory=dict)
    fences: dict[str, tuple[float, float]] = field(default_factory=dict)
    negative: list[str] = field(default_factory=list)
    z_threshold: float = 3.0
    content: list[str] = field(default_factory=list)
    id_columns: list[str] = field(default_factory=list)
    rows: int | None = None


def is_id_column(name: str) -> bool:
    low = name.lower()
    return low == "id" or low.endswith("_id")


def content_columns(df: DataFrame, numeric: list[str], limit: int = 5) -> list[str]:
    """First ``limit`` columns in table order that are neither ids nor numeric."""
    return [c for c in df.columns if not is_id_column(c) and c not in numeric][:limit]


def fit_detectors(
    df: DataFrame,
    numeric: list[str] | None = None,
    z_threshold: float = 3.0,
    iqr_multiplier: float = 1.5,
    min_values: int = 10,
    approximate_quartiles: bool = False,
    detectors=("zscore", "iqr", "negative"),
) -> DetectorFit:
    numeric = list(numeric) if numeric is not None else numeric_columns(df)
    fit = DetectorFit(z_threshold=z_threshold)
    known = None
    if numeric and "zscore" in detectors:
        mom = stats.moments(df, numeric)
        known = {c: mom[c].n for c in numeric}
        fit.rows = mom["*"].n
        for c in numeric:
            m = mom[c]
            if m.n >= min_values and m.std:
                fit.zscore[c] = (m.mean, m.std)
    if numeric and "iqr" in detectors:
        quartile_fn = stats.approx_quantiles if approximate_quartiles else stats.exact_quantiles
        n, qv = quartile_fn(df, numeric, [0.25, 0.75], known)
        for c in numeric:
            if n[c] >= min_values:
                q1, q3 = qv[(c, 0.25)], qv[(c, 0.75)]
                iqr = q3 - q1
                if iqr != 0:
                    fit.fences[c] = (q1 - iqr_multiplier * iqr, q3 + iqr_multiplier * iqr)
    num_types = set(numeric_columns(df))
    if "negative" in detectors:
        fit.negative = [c for c in numeric if c in num_types and any(w in c.lower() for w in POSITIVE_NAME_WORDS)]
    fit.id_columns = [c for c in df.columns if is_id_column(c)]
    fit.content = content_columns(df, numeric)
    return fit


def _finding(detector: str, column: str, value: Column, atype: str, severity: Column | str, confidence, z=None) -> Column:
    return F.struct(
        F.lit(detector).alias("detector"),
        F.lit(column).alias("column"),
        value.alias("value"),
        F.lit(atype).alias("anomaly_type"),
        (severity if isinstance(severity, Column) else F.lit(severity)).alias("severity"),
        (confidence if isinstance(confidence, Column) else F.lit(float(confidence))).alias("confidence"),
        (z if z is not None else F.lit(None).cast("double")).alias("z"),
    )


def cell_findings(fit: DetectorFit, detectors=("zscore", "iqr", "negative")) -> Column:
    """Array of the per-cell findings of one row (z-score, IQR, negative)."""
    parts = []
    columns = list(dict.fromkeys([*fit.zscore, *fit.fences, *fit.negative]))
    for c in columns:
        v = stats.clean_double(None, c)
        z_hit = F.lit(False)
        if "zscore" in detectors and c in fit.zscore:
            mean, sd = fit.zscore[c]
            z = F.abs(v - F.lit(mean)) / F.lit(sd)
            z_hit = F.coalesce(z > F.lit(fit.z_threshold), F.lit(False))
            sev = F.when(z < 5, "warning").otherwise("critical")
            parts.append(F.when(z_hit, _finding("zscore", c, v, "data_error", sev, F.least(F.lit(1.0), z / 10), z)))
        if "iqr" in detectors and c in fit.fences:
            lo, hi = fit.fences[c]
            out = (v < F.lit(lo)) | (v > F.lit(hi))
            parts.append(F.when(out & ~z_hit, _finding("iqr", c, v, "data_error", "warning", 0.7)))
        if "negative" in detectors and c in fit.negative:
            parts.append(F.when(v < 0, _finding("negative", c, v, "data_error", "critical", 0.95)))
    if not parts:
        return F.array().cast(
            "array<struct<detector:string,column:string,value:double,anomaly_type:string,"
            "severity:string,confidence:double,z:double>>"
        )
    return F.filter(F.array(*parts), lambda x: x.isNotNull())


def explode_cell_findings(df: DataFrame, fit: DetectorFit, key: list[str], detectors=("zscore", "iqr", "negative")) -> DataFrame:
    f = df.select(*[quote(k) for k in key], F.explode(cell_findings(fit, detectors)).alias("_f"))
    return f.select(*[quote(k) for k in key], *[F.col(f"_f.{n}").alias(n) for n in FINDING_FIELDS])


def zscore_findings(df: DataFrame, columns: list[str], key: list[str], threshold: float = 3.0) -> DataFrame:
    fit = fit_detectors(df, columns, z_threshold=threshold, detectors=("zscore",))
    return explode_cell_findings(df, fit, key, ("zscore",))


def iqr_findings(
    df: DataFrame, columns: list[str], key: list[str], multiplier: float = 1.5, approximate: bool = False
) -> DataFrame:
    fit = fit_detectors(df, columns, iqr_multiplier=multiplier, approximate_quartiles=approximate, detectors=("iqr",))
    return explode_cell_findings(df, fit, key, ("iqr",))


def negative_findings(df: DataFrame, key: list[str], numeric: list[str] | None = None) -> DataFrame:
    numeric = list(numeric) if numeric is not None else numeric_columns(df)
    fit = DetectorFit(negative=[c for c in numeric if any(w in c.lower() for w in POSITIVE_NAME_WORDS)])
    return explode_cell_findings(df, fit, key, ("negative",))


def _content_groups(df: DataFrame, content: list[str]) -> DataFrame:
    return df.groupBy(*[F.col(quote(c)).alias(f"_g{i}") for i, c in enumerate(content)]).agg(F.count("*").alias("_n"))


def repeated_content_groups(df: DataFrame, fit: DetectorFit, max_share: float = 0.1) -> DataFrame | None:
    """Content groups with more than one row, or ``None`` when the detector does not apply.

    The detector needs an id column and at least two content columns, and
    fires only when all copies of repeated rows together stay under
    ``max_share`` of the table.
    """
    if not fit.id_columns or len(fit.content) < 2:
        return None
    # One shuffle: the repeated groups are written once to the shared folder;
    # the guard reads their (small) counts and the join reuses the written table.
    repeated_groups = materialize(_content_groups(df, fit.content).filter(F.col("_n") > 1), "repeated-content")
    total = fit.rows if fit.rows is not None else df.count()
    repeated = repeated_groups.agg(F.sum("_n")).collect()[0][0] or 0
    if repeated == 0 or repeated >= max_share * total:
        return None
    return repeated_groups.drop("_n")


def _match_groups(df: DataFrame, groups: DataFrame, content: list[str], how: str) -> DataFrame:
    cond = [df[quote(c)].eqNullSafe(groups[f"_g{i}"]) for i, c in enumerate(content)]
    return df.join(groups, on=cond, how=how)


def _duplicate_rows(df: DataFrame, groups: DataFrame | None, fit: DetectorFit, key: list[str]) -> DataFrame:
    label = ",".join(fit.id_columns)
    out = _match_groups(df, groups, fit.content, "left_semi") if groups is not None else df.limit(0)
    return out.select(
        *[quote(k) for k in key],
        F.lit("duplicate_content").alias("detector"),
        F.lit(label).alias("column"),
        F.lit(None).cast("double").alias("value"),
        F.lit("potential_fraud").alias("anomaly_type"),
        F.lit("warning").alias("severity"),
        F.lit(0.6).alias("confidence"),
        F.lit(None).cast("double").alias("z"),
    )


def duplicate_content_findings(df: DataFrame, key: list[str], numeric: list[str] | None = None, max_share: float = 0.1) -> DataFrame:
    numeric = list(numeric) if numeric is not None else numeric_columns(df)
    fit = DetectorFit(id_columns=[c for c in df.columns if is_id_column(c)], content=content_columns(df, numeric))
    return _duplicate_rows(df, repeated_content_groups(df, fit, max_share), fit, key)


@dataclass
class BusinessRule:
    name: str = "custom_rule"
    condition: str = ""
    column: str = "multiple"


def business_rule_findings(df: DataFrame, rules: list[BusinessRule | dict], key: list[str]) -> tuple[DataFrame | None, list[str]]:
    """Rows selected by each rule's SQL condition; returns (findings, rule errors).

    A rule that does not parse or resolve is reported in the error list and
    skipped. The whole violating row is kept as JSON text in ``value``.
    """
    parts, errors = [], []
    row_json = F.to_json(F.struct(*[F.col(quote(c)) for c in df.columns]))
    for r in rules:
        r = r if isinstance(r, BusinessRule) else BusinessRule(**r)
        try:
            cond = F.expr(r.condition)
            sel = df.filter(F.coalesce(cond, F.lit(False)))
            sel.schema  # forces analysis so a bad rule fails here
        except Exception as exc:  # parse and analysis errors of user SQL
            msg = f"rule {r.name!r} skipped: {exc.__class__.__name__}"
            log.warning(msg)
            errors.append(msg)
            continue
        parts.append(
            sel.select(
                F.lit(r.name).alias("rule"),
                *[quote(k) for k in key],
                F.lit(r.column).alias("column"),
                row_json.alias("value"),
                F.lit("inconsistency").alias("anomaly_type"),
                F.lit("warning").alias("severity"),
                F.lit(0.9).alias("confidence"),
            )
        )
    if not parts:
        return None, errors
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out, errors


def anomaly_findings(
    df: DataFrame,
    key: list[str],
    numeric: list[str] | None = None,
    z_threshold: float = 3.0,
    iqr_multiplier: float = 1.5,
    business_rules: list | None = None,
    limit: int | None = None,
    fit: DetectorFit | None = None,
) -> DataFrame:
    """All detectors' findings with a ``detector`` column and the row key.

    No cap by default; ``limit`` keeps the first findings ordered by detector,
    column and key.
    """
    fit = fit if fit is not None else fit_detectors(df, numeric, z_threshold, iqr_multiplier)
    out = explode_cell_findings(df, fit, key)
    groups = repeated_content_groups(df, fit)
    if groups is not None:
        out = out.unionByName(_duplicate_rows(df, groups, fit, key))
    if business_rules:
        br, _ = business_rule_findings(df, business_rules, key)
        if br is not None:
            out = out.unionByName(
                br.select(
                    *[quote(k) for k in key],
                    F.lit("business_rule").alias("detector"),
                    "column",
                    F.lit(None).cast("double").alias("value"),
                    "anomaly_type",
                    "severity",
                    "confidence",
                    F.lit(None).cast("double").alias("z"),
                )
            )
    if limit is not None:
        out = out.orderBy("detector", "column", *[quote(k) for k in key]).limit(limit)
    return out


def severity_summary(findings: DataFrame, total_rows: int) -> DataFrame:
    return findings.agg(
        F.lit(total_rows).cast("long").alias("total_rows"),
        F.count("*").alias("findings"),
        F.count_if(F.col("severity") == "critical").alias("critical_count"),
        F.count_if(F.col("severity") == "warning").alias("warning_count"),
        F.count_if(F.col("severity") == "info").alias("info_count"),
    )


def anomaly_report(
    df: DataFrame, key: list[str], numeric: list[str] | None = None, business_rules: list | None = None
) -> tuple[DataFrame, DataFrame]:
    """(findings, one-row summary of total rows and findings by severity)."""
    fit = fit_detectors(df, numeric)
    findings = anomaly_findings(df, key, numeric, business_rules=business_rules, fit=fit)
    total = fit.rows if fit.rows is not None else df.count()
    return findings, severity_summary(findings, total)


def flag_anomalies(
    df: DataFrame,
    numeric: list[str] | None = None,
    flag_column: str = "_anomaly_flag",
    labels: tuple[str, str] = ("anomaly", "normal"),
    fit: DetectorFit | None = None,
    groups: DataFrame | None | bool = False,
) -> DataFrame:
    """Add a flag telling whether any detector reports a finding on the row.

    Works without a row key: the per-cell detectors are evaluated on the row
    itself and the duplicate-content detector by a null-safe join to the
    repeated content groups.
    """
    fit = fit if fit is not None else fit_detectors(df, numeric)
    hit = F.size(cell_findings(fit)) > 0
    groups = repeated_content_groups(df, fit) if groups is False else groups
    cols = [F.col(quote(c)) for c in df.columns]
    if groups is not None:
        marked = groups.withColumn("_dup", F.lit(True))
        joined = _match_groups(df, marked, fit.content, "left")
        hit = hit | F.col("_dup").isNotNull()
        return joined.select(*cols, F.when(hit, labels[0]).otherwise(labels[1]).alias(flag_column))
    return df.select(*cols, F.when(hit, labels[0]).otherwise(labels[1]).alias(flag_column))


def findings_and_flags(
    df: DataFrame,
    key: list[str],
    numeric: list[str] | None = None,
    flag_column: str = "_anomaly_flag",
    labels: tuple[str, str] = ("anomaly", "normal"),
    flag_rows: DataFrame | None = None,
) -> tuple[DataFrame, DataFrame]:
    """(findings, flagged rows) from one fit of the detectors.

    ``flag_rows`` defaults to ``df``; pass the same rows with extra columns
    (for example a validation flag) to flag those instead.
    """
    fit = fit_detectors(df, numeric)
    groups = repeated_content_groups(df, fit)
    findings = explode_cell_findings(df, fit, key)
    if groups is not None:
        findings = findings.unionByName(_duplicate_rows(df, groups, fit, key))
    flagged = flag_anomalies(flag_rows if flag_rows is not None else df, numeric, flag_column, labels, fit, groups)
    return findings, flagged
