"""Shared column statistics.

Every operator that needs a mean, a deviation or a quartile asks this module,
so one aggregate pass serves all columns. Results are bounded by the number of
columns and are brought to the driver as plain Python numbers, which the
operators then inline as literals (the one-row-aggregate pattern, without a
join).

Exact quantiles use the nearest-rank rule: over the ``n`` non-null, non-NaN
values sorted ascending, quantile ``q`` is the value at zero-based index
``floor((n - 1) * q + 0.5)``. Spark has no built-in with that rule, and exact
percentile aggregates buffer every distinct value of a column in one task, so
:func:`exact_ranks` narrows a value bracket around each wanted rank with
``percentile_approx`` until the bracket holds few distinct values, and only
then counts those values exactly.
"""

from __future__ import annotations

import math
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from lustra.functions.text import quote

# Distinct values a bracket may hold before it is counted exactly.
MAX_LOCAL_DISTINCT = 200_000
APPROX_ACCURACY = 10_000


def clean_double(df: DataFrame, c: str) -> Column:
    """The column as a double with NaN turned into null."""
    v = F.col(quote(c)).cast("double")
    return F.when(~F.isnan(v), v)


@dataclass(frozen=True)
class Moments:
    n: int
    mean: float | None
    std: float | None
    min: float | None
    max: float | None


def moments(df: DataFrame, columns: list[str]) -> dict[str, Moments]:
    """Count, mean, sample deviation, min and max of non-null, non-NaN values, in one pass."""
    if not columns:
        return {}
    aggs = [F.count(F.lit(1)).alias("_rows")]
    for i, c in enumerate(columns):
        v = clean_double(df, c)
        aggs += [
            F.count(v).alias(f"n{i}"),
            F.avg(v).alias(f"m{i}"),
            F.stddev_samp(v).alias(f"s{i}"),
            F.min(v).alias(f"lo{i}"),
            F.max(v).alias(f"hi{i}"),
        ]
    row = df.agg(*aggs).collect()[0]
    out = {
        c: Moments(row[f"n{i}"], row[f"m{i}"], row[f"s{i}"], row[f"lo{i}"], row[f"hi{i}"])
        for i, c in enumerate(columns)
    }
    # The table's row count rides along under the key "*".
    out["*"] = Moments(row["_rows"], None, None, None, None)
    return out


def counts(df: DataFrame, columns: list[str]) -> dict[str, int]:
    if not columns:
        return {}
    row = df.agg(*[F.count(clean_double(df, c)).alias(f"n{i}") for i, c in enumerate(columns)]).collect()[0]
    return {c: row[f"n{i}"] for i, c in enumerate(columns)}


def nearest_rank(n: int, q: float) -> int:
    """Zero-based index of quantile ``q`` among ``n`` sorted values."""
    return int(math.floor((n - 1) * q + 0.5))


@dataclass
class _Target:
    column: str
    rank: int
    lo: float | None = None
    hi: float | None = None
    below: int = 0
    size: int = 0
    value: float | None = None
    done: bool = False


def _in_bracket(v: Column, t: _Target) -> Column:
    cond = v.isNotNull()
    if t.lo is not None:
        cond = cond & (v >= F.lit(t.lo))
    if t.hi is not None:
        cond = cond & (v <= F.lit(t.hi))
    return cond


def _below(v: Column, t: _Target) -> Column:
    return v < F.lit(t.lo) if t.lo is not None else F.lit(False)


def exact_ranks(
    df: DataFrame,
    wanted: dict[str, list[int]],
    max_local: int = MAX_LOCAL_DISTINCT,
    accuracy: int = APPROX_ACCURACY,
    max_rounds: int = 6,
    whole: dict[str, tuple[int, int]] | None = None,
) -> dict[tuple[str, int], float]:
    """Exact values at zero-based ranks of each column's non-null, non-NaN values.

    ``wanted`` maps a column to the ranks needed. Each round is one aggregate
    pass that measures every open bracket (rows below it, rows and approximate
    distinct values inside it); brackets with few distinct values are resolved
    by an exact grouped count, the others are narrowed by ``percentile_approx``.
    Nothing larger than ``max_local`` distinct values per rank reaches the driver.
    ``whole`` (column -> (count, approximate distinct count) of all its values)
    lets the first round skip its measuring pass.
    """
    targets = [_Target(c, r) for c, ranks in wanted.items() for r in ranks]
    if not targets:
        return {}
    cols = sorted({t.column for t in targets})
    vals = df.select(*[clean_double(df, c).alias(f"v{i}") for i, c in enumerate(cols)])
    vcol = {c: F.col(f"v{i}") for i, c in enumerate(cols)}

    for _ in range(max_rounds):
        open_t = [t for t in targets if not t.done]
        if not open_t:
            break
        # Measure each distinct bracket once (ranks of one column often share it).
        brackets = {}
        for t in open_t:
            brackets.setdefault((t.column, t.lo, t.hi), t)
        index = {bk: j for j, bk in enumerate(brackets)}
        if whole is not None and all(bk[1] is None and bk[2] is None and bk[0] in whole for bk in brackets):
            row = {}
            for bk, j in index.items():
                row[f"b{j}"], row[f"s{j}"], row[f"d{j}"] = 0, whole[bk[0]][0], whole[bk[0]][1]
            whole = None
        else:
            aggs = []
            for j, (bk, t) in enumerate(brackets.items()):
                v = vcol[t.column]
                aggs += [
                    F.count_if(_below(v, t)).alias(f"b{j}"),
                    F.count_if(_in_bracket(v, t)).alias(f"s{j}"),
                    F.approx_count_distinct(F.when(_in_bracket(v, t), v), 0.02).alias(f"d{j}"),
                ]
            row = vals.agg(*aggs).collect()[0]
        small, large = [], []
        for t in open_t:
            j = index[(t.column, t.lo, t.hi)]
            t.below, t.size = row[f"b{j}"], row[f"s{j}"]
            if not (t.below <= t.rank < t.below + t.size):
                # The bracket lost the rank (not expected); widen it fully.
                t.lo = t.hi = None
                t.below = 0
                large.append(t)
                continue
            (small if row[f"d{j}"] <= max_local else large).append(t)
        if small:
            _resolve_by_counting(vals, vcol, small)
        if large:
            aggs = []
            for j, t in enumerate(large):
                v = vcol[t.column]
                rel = (t.rank - t.below + 0.5) / max(t.size, 1)
                step = 3.0 / accuracy
                probs = [max(0.0, rel - step), min(1.0, rel + step)]
                aggs.append(F.percentile_approx(F.when(_in_bracket(v, t), v), probs, accuracy).alias(f"p{j}"))
            row = vals.agg(*aggs).collect()[0]
            for j, t in enumerate(large):
                lo, hi = row[f"p{j}"]
                t.lo, t.hi = float(lo), float(hi)
    # Any bracket still open after the rounds is counted as it stands.
    rest = [t for t in targets if not t.done]
    if rest:
        _resolve_by_counting(vals, vcol, rest)
    return {(t.column, t.rank): t.value for t in targets}


def _resolve_by_counting(vals: DataFrame, vcol: dict[str, Column], targets: list[_Target]) -> None:
    pieces = [
        F.when(_in_bracket(vcol[t.column], t), F.struct(F.lit(j).alias("t"), vcol[t.column].alias("v")))
        for j, t in enumerate(targets)
    ]
    rows = (
        vals.select(F.explode(F.filter(F.array(*pieces), lambda x: x.isNotNull())).alias("e"))
        .groupBy(F.col("e.t").alias("t"), F.col("e.v").alias("v"))
        .count()
        .collect()
    )
    by_target: dict[int, list[tuple[float, int]]] = {}
    for r in rows:
        by_target.setdefault(r["t"], []).append((r["v"], r["count"]))
    for j, t in enumerate(targets):
        seen = t.below
        for v, k in sorted(by_target.get(j, [])):
            if seen + k > t.rank:
                t.value = v
                break
            seen += k
        t.done = True


def exact_quantiles(
    df: DataFrame, columns: list[str], qs: list[float], known_counts: dict[str, int] | None = None
) -> tuple[dict[str, int], dict[tuple[str, float], float]]:
    """Nearest-rank quantiles per column; returns (counts, {(column, q): value}).

    ``known_counts`` (non-null, non-NaN values per column, as from :func:`moments`)
    saves the counting pass.
    """
    whole = None
    if known_counts is not None:
        n = known_counts
    else:
        # One pass gives each column's count and distinct estimate, which also
        # serves as the first measurement of the whole-column brackets.
        row = df.agg(
            *[F.count(clean_double(df, c)).alias(f"n{i}") for i, c in enumerate(columns)],
            *[F.approx_count_distinct(clean_double(df, c), 0.02).alias(f"d{i}") for i, c in enumerate(columns)],
        ).collect()[0]
        n = {c: row[f"n{i}"] for i, c in enumerate(columns)}
        whole = {c: (row[f"n{i}"], row[f"d{i}"]) for i, c in enumerate(columns)}
    wanted = {c: sorted({nearest_rank(n[c], q) for q in qs}) for c in columns if n[c] > 0}
    vals = exact_ranks(df, wanted, whole=whole)
    out = {(c, q): vals[(c, nearest_rank(n[c], q))] for c in columns if n[c] > 0 for q in qs}
    return n, out


def approx_quantiles(
    df: DataFrame, columns: list[str], qs: list[float], known_counts: dict[str, int] | None = None, accuracy: int = APPROX_ACCURACY
) -> tuple[dict[str, int], dict[tuple[str, float], float]]:
    """Nearest-rank quantiles allowed a rank error of about ``n / accuracy``.

    ``percentile_approx(p)`` targets the value at one-based rank ``ceil(p * n)``,
    so ``p = (i + 0.5) / n`` aims at zero-based index ``i``. Two aggregate passes
    (a count, then the sketches), no value buffering.
    """
    n = known_counts if known_counts is not None else counts(df, columns)
    live = [c for c in columns if n[c] > 0]
    if not live:
        return n, {}
    aggs = []
    for i, c in enumerate(live):
        probs = [(nearest_rank(n[c], q) + 0.5) / n[c] for q in qs]
        aggs.append(F.percentile_approx(clean_double(df, c), probs, accuracy).alias(f"p{i}"))
    row = df.agg(*aggs).collect()[0]
    out = {}
    for i, c in enumerate(live):
        for q, v in zip(qs, row[f"p{i}"]):
            out[(c, q)] = float(v)
    return n, out


def exact_median(df: DataFrame, column: str) -> float | None:
    """Middle value, or the mean of the two middle values on an even count."""
    v = clean_double(df, column)
    row = df.agg(F.count(v).alias("n"), F.approx_count_distinct(v, 0.02).alias("d")).collect()[0]
    n = row["n"]
    if n == 0:
        return None
    lo_r, hi_r = (n - 1) // 2, n // 2
    vals = exact_ranks(df, {column: sorted({lo_r, hi_r})}, whole={column: (n, row["d"])})
    return (vals[(column, lo_r)] + vals[(column, hi_r)]) / 2.0
