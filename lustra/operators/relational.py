"""Joins, unions, distributions and roll-ups.

Dimension-side joins measure the side they might broadcast (one aggregate
over the small table) and broadcast it only under a byte limit; above it the
join is left to Catalyst and adaptive execution (sort-merge, with skewed
partitions of the large side split at run time).
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from lustra.functions.text import quote
from lustra.session import materialize

# Largest measured size of a side that is broadcast.
BROADCAST_LIMIT_BYTES = 64 * 1024 * 1024


def estimated_bytes(df: DataFrame) -> tuple[int, int]:
    """(rows, approximate bytes) of a table, measured by one aggregate pass."""
    sizes = []
    for f in df.schema.fields:
        c = F.col(quote(f.name))
        if isinstance(f.dataType, (T.StringType, T.BinaryType)):
            sizes.append(F.coalesce(F.octet_length(c), F.lit(0)) + 8)
        elif isinstance(f.dataType, (T.ArrayType, T.MapType, T.StructType)):
            sizes.append(F.coalesce(F.octet_length(F.to_json(c)), F.lit(0)) + 16)
        else:
            sizes.append(F.lit(8))
    row_size = sum(sizes, F.lit(16)) if sizes else F.lit(16)
    r = df.agg(F.count("*").alias("n"), F.sum(row_size.cast("long")).alias("b")).collect()[0]
    return r["n"], r["b"] or 0


def sized_broadcast(df: DataFrame, limit_bytes: int = BROADCAST_LIMIT_BYTES) -> DataFrame:
    """The table marked for broadcast when its measured size is under the limit."""
    _, size = estimated_bytes(df)
    return F.broadcast(df) if size <= limit_bytes else df


def one_per_key(df: DataFrame, key: str, columns: list[str]) -> DataFrame:
    """One row per key; the kept values all come from one row (the smallest by those values)."""
    picked = df.groupBy(F.col(quote(key))).agg(F.min(F.struct(*[F.col(quote(c)) for c in columns])).alias("_r"))
    return picked.select(F.col(quote(key)), *[F.col("_r").getField(c).alias(c) for c in columns])


def lookup_join(
    left: DataFrame, right: DataFrame, key: str, columns: list[str], suffix: str = "_product",
    limit_bytes: int = BROADCAST_LIMIT_BYTES,
) -> DataFrame:
    """Left equi-join to one right row per key; clashing right names get ``suffix``.

    If either side lacks the key, the left side is returned unchanged.
    """
    if key not in left.columns or key not in right.columns:
        return left
    dim = one_per_key(right, key, columns)
    renamed = {c: (c + suffix if c in left.columns else c) for c in columns}
    dim = dim.select(F.col(quote(key)), *[F.col(quote(c)).alias(renamed[c]) for c in columns])
    dim = sized_broadcast(dim, limit_bytes)
    joined = left.join(dim, on=key, how="left")
    return joined.select(*[F.col(quote(c)) for c in left.columns], *[F.col(quote(renamed[c])) for c in columns])


def union_by_name(frames: list[DataFrame]) -> DataFrame:
    """Stack tables by column name; missing columns become null, types widen.

    Dates become ISO text when the other side holds text, since ANSI mode
    refuses to mix them implicitly.
    """
    kinds: dict[str, set] = {}
    for df in frames:
        for f in df.schema.fields:
            kinds.setdefault(f.name, set()).add(type(f.dataType))
    text_cols = {n for n, ks in kinds.items() if T.StringType in ks and len(ks) > 1}
    out = None
    for df in frames:
        cols = [
            (F.date_format(F.col(quote(c)), "yyyy-MM-dd") if isinstance(df.schema[c].dataType, T.DateType) else F.col(quote(c)).cast("string")).alias(c)
            if c in text_cols and not isinstance(df.schema[c].dataType, T.StringType)
            else F.col(quote(c))
            for c in df.columns
        ]
        d = df.select(*cols)
        out = d if out is None else out.unionByName(d, allowMissingColumns=True)
    return out


def number_rows(df: DataFrame, order: list[Column], name: str = "rank") -> DataFrame:
    """The rows with their place in the given order, from 1, in column ``name``.

    Spark sorts the rows by ranges, one task each. Every row is written with
    its place in its range, and the sizes of the ranges (one number a task)
    say how many rows come before it.
    """
    placed = materialize(df.orderBy(*order).withColumn("_at", F.monotonically_increasing_id()), "numbered-rows")
    # These ids hold the number of the task above 33 bits of the row's place.
    placed = placed.withColumns({"_range": F.shiftright("_at", 33), "_at": F.col("_at").bitwiseAND(F.lit((1 << 33) - 1))})
    sizes = placed.groupBy("_range").agg(F.count("*").alias("_size"))
    before = F.sum("_size").over(Window.orderBy("_range")) - F.col("_size")
    starts = F.broadcast(sizes.select("_range", before.alias("_before")))
    return placed.join(starts, "_range").withColumn(name, F.col("_before") + F.col("_at") + 1).drop("_range", "_at", "_before")


def value_distribution(df: DataFrame, column: str) -> DataFrame:
    """Rows per value, largest first; rank breaks ties by value, null last."""
    counts = df.groupBy(F.col(quote(column)).alias("value")).agg(F.count("*").alias("count"))
    ranked = number_rows(counts, [F.desc("count"), F.asc_nulls_last("value")])
    return ranked.select("value", "count", F.col("rank").cast("int").alias("rank"))


def usage_rollup(calls: DataFrame, ok: Column | None = None) -> DataFrame:
    """Calls, tokens, cost and mean latency per provider plus a '*' total row.

    Only successful calls count (``ok``, by default ``error IS NULL``). The
    total row is computed from the per-provider rows, so the call log is
    shuffled once; it exists, with zeros, even when nothing succeeded.
    """
    ok = ok if ok is not None else F.col("error").isNull()
    per = calls.filter(ok).groupBy("provider").agg(
        F.count("*").alias("calls"),
        F.sum("input_tokens").alias("input_tokens"),
        F.sum("output_tokens").alias("output_tokens"),
        F.coalesce(F.sum("cost_usd"), F.lit(0.0)).alias("cost_usd"),
        F.sum("latency_ms").alias("_lat"),
    )
    total = per.agg(
        F.lit("*").alias("provider"),
        F.coalesce(F.sum("calls"), F.lit(0)).cast("long").alias("calls"),
        F.coalesce(F.sum("input_tokens"), F.lit(0)).cast("long").alias("input_tokens"),
        F.coalesce(F.sum("output_tokens"), F.lit(0)).cast("long").alias("output_tokens"),
        F.coalesce(F.sum("cost_usd"), F.lit(0.0)).alias("cost_usd"),
        F.coalesce(F.sum("_lat"), F.lit(0.0)).alias("_lat"),
    )
    both = per.select("provider", "calls", "input_tokens", "output_tokens", "cost_usd", "_lat").unionByName(total)
    return both.select(
        "provider", "calls", "input_tokens", "output_tokens", "cost_usd",
        F.when(F.col("calls") > 0, F.col("_lat") / F.col("calls")).otherwise(F.lit(0.0)).alias("avg_latency_ms"),
    )


def match_prices(models: DataFrame, prices: DataFrame) -> DataFrame:
    """The price row with the longest matching model prefix for each distinct ``provider`` and ``model``.

    An empty prefix is the provider default. Of rows with one prefix, the
    dearer one applies. A model is matched by looking up each of its prefixes,
    so the cost does not depend on how many prices a provider has. Models that
    no price matches are left out.
    """
    dearest = prices.groupBy("provider", "model_prefix").agg(F.max(F.struct("input_per_million", "output_per_million")).alias("_rates"))
    lengths = F.sequence(F.lit(0), F.length("model"))
    prefixes = F.transform(lengths, lambda n: F.substring(F.col("model"), F.lit(1), n))
    probes = models.select("provider", "model").distinct().withColumn("model_prefix", F.explode(prefixes))
    best = probes.join(dearest, ["provider", "model_prefix"]).groupBy("provider", "model").agg(
        F.max(F.struct(F.length("model_prefix").alias("n"), "model_prefix", "_rates")).alias("_best")
    )
    return best.select("provider", "model", F.col("_best.model_prefix").alias("matched_prefix"), "_best._rates.*")


def price_calls(calls: DataFrame, prices: DataFrame) -> DataFrame:
    """Price each call by the longest matching model prefix of its provider; cache hits are free.

    Only the distinct models of the log are matched with prices. Their rates
    are then joined back to the calls, which do not move if those are few.
    """
    rates = sized_broadcast(match_prices(calls, prices))
    tokens = F.col("input_tokens") * F.col("input_per_million") + F.col("output_tokens") * F.col("output_per_million")
    cost = F.when(F.col("cache_hit"), F.lit(0.0)).otherwise(tokens / 1_000_000.0)
    return calls.join(rates, ["provider", "model"], "left").select(
        "call_id", "model", "matched_prefix", F.when(F.col("matched_prefix").isNotNull(), cost).alias("priced_cost_usd")
    )


def reconcile_costs(calls: DataFrame, prices: DataFrame) -> DataFrame:
    """Logged cost of successful calls against the price list, per provider and model.

    Tokens are summed before they are priced, so the log is grouped once and
    never joined. Without a matching price, the listed cost is null.
    """
    billed = ~F.coalesce("cache_hit", F.lit(False)) & F.col("input_tokens").isNotNull() & F.col("output_tokens").isNotNull()
    sums = calls.where("error is null").groupBy("provider", "model").agg(
        F.count("*").alias("calls"),
        F.count_if(F.col("cost_usd").isNull()).alias("calls_without_cost"),
        F.coalesce(F.sum("cost_usd"), F.lit(0.0)).alias("logged_usd"),
        F.coalesce(F.sum(F.when(billed, F.col("input_tokens"))), F.lit(0)).alias("_in"),
        F.coalesce(F.sum(F.when(billed, F.col("output_tokens"))), F.lit(0)).alias("_out"),
    )
    listed = (F.col("_in") * F.col("input_per_million") + F.col("_out") * F.col("output_per_million")) / 1_000_000.0
    return sums.join(match_prices(sums, prices), ["provider", "model"], "left").select(
        "provider", "model", "calls", "calls_without_cost", "logged_usd", listed.alias("listed_usd"),
        F.round(F.col("logged_usd") - listed, 8).alias("difference_usd"),
    )


def price_drift(catalog: DataFrame, sales: DataFrame) -> DataFrame:
    """Products with several catalog prices, or sold at a price that the catalog does not have."""
    listed = catalog.where("product_id is not null").groupBy("product_id").agg(
        F.collect_set("price").alias("_prices"), F.min("price").alias("min_catalog_price"), F.max("price").alias("max_catalog_price")
    )
    off = (
        sales.where("unit_price is not null").select("product_id", "transaction_id", "unit_price")
        .join(sized_broadcast(listed.select("product_id", "_prices")), "product_id")
        .where(~F.array_contains("_prices", F.col("unit_price")))
        .groupBy("product_id").agg(
            F.count_distinct("transaction_id").alias("_off"), F.min("unit_price").alias("min_off_price"), F.max("unit_price").alias("max_off_price")
        )
    )
    return listed.join(off, "product_id", "left").where((F.size("_prices") > 1) | F.col("min_off_price").isNotNull()).select(
        "product_id", F.size("_prices").cast("bigint").alias("catalog_prices"), "min_catalog_price", "max_catalog_price",
        F.coalesce("_off", F.lit(0)).cast("bigint").alias("off_catalog_transactions"), "min_off_price", "max_off_price",
    )


def stage_audit(stages: list[tuple[str, DataFrame]]) -> tuple[DataFrame, DataFrame]:
    """(per-stage audit, column lineage) for a chain of named stage outputs.

    Each stage row has rows in and out and the sorted columns added and
    removed; the first stage's input is empty. Lineage names, for each final
    column, the stage that introduced it. Row counts are one aggregate per
    stage.
    """
    spark = stages[0][1].sparkSession
    rows, lineage = [], {}
    prev_cols: list[str] = []
    prev_rows = 0
    for i, (name, df) in enumerate(stages, 1):
        n = df.count()
        cols = df.columns
        added = sorted(set(cols) - set(prev_cols))
        removed = sorted(set(prev_cols) - set(cols))
        for c in added:
            lineage[c] = name
        for c in removed:
            lineage.pop(c, None)
        rows.append((i, name, prev_rows, n, added, removed))
        prev_cols, prev_rows = cols, n
    audit = spark.createDataFrame(
        rows, "step int, stage string, rows_in bigint, rows_out bigint, columns_added array<string>, columns_removed array<string>"
    )
    lin = spark.createDataFrame(sorted(lineage.items()), "column string, introduced_by string")
    return audit, lin
