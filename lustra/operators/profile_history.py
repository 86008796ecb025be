"""Column profiles that stay current as deliveries arrive.

Every month of deliveries leaves one small summary per column: counts, range,
sum, a sketch of its distinct values and one of its quantiles. A profile of
everything received so far merges summaries, so old rows are never read again.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from lustra.functions.text import quote
from lustra.functions.types import numeric_columns
from lustra.operators.profile import value_text

SUMMARY_COLUMNS = (
    "month date, column string, rows bigint, nulls bigint, low double, high double, total double, distinct_values binary, quantiles binary"
)
#: 2**14 registers have a standard error of 0.8% for distinct counts.
DISTINCT_PRECISION = 14
#: Quantile sketches of this size miss a rank by 0.3% of the values or less, 99 times in 100.
QUANTILE_SIZE = 1000


def summarize_months(df: DataFrame, received: str) -> DataFrame:
    """One summary per column and month of ``received``, in one pass over the rows."""
    numeric = numeric_columns(df)

    def summary(name: str) -> Column:
        value = F.col(quote(name))
        number = value.cast("double") if name in numeric else F.lit(None).cast("double")
        quantiles = F.kll_sketch_agg_double(number, F.lit(QUANTILE_SIZE)) if name in numeric else F.lit(None).cast("binary")
        # Sketches leave out empty texts, so every text gets a first character.
        distinct = F.hll_sketch_agg(F.concat(F.lit("="), value_text(df, name)), F.lit(DISTINCT_PRECISION))
        return F.struct(
            F.lit(name).alias("column"), F.count("*").alias("rows"), F.count_if(value.isNull()).alias("nulls"), F.min(number).alias("low"),
            F.max(number).alias("high"), F.sum(number).alias("total"), distinct.alias("distinct_values"), quantiles.alias("quantiles"),
        )

    month = F.trunc(F.col(quote(received)), "month").alias("month")
    months = df.groupBy(month).agg(F.array(*[summary(c) for c in df.columns]).alias("_columns"))
    return months.select("month", F.inline("_columns"))


def store_months(summaries: DataFrame, store: str) -> None:
    """Write summaries to the folder ``store``; those of a month replace that month's former ones."""
    summaries.write.mode("overwrite").option("partitionOverwriteMode", "dynamic").partitionBy("month").parquet(store)


def read_months(spark: SparkSession, store: str) -> DataFrame:
    return spark.read.schema(SUMMARY_COLUMNS).parquet(store)


def profiles_over_time(summaries: DataFrame) -> DataFrame:
    """For each month and column, the profile of all rows received up to the end of that month.

    Distinct counts (null counts as one value) and quartiles are estimates,
    the rest is exact. Quartiles are values of the column. Rows without a time
    of receipt have the month null, and count in every other month.
    """
    so_far = Window.partitionBy("column").orderBy("month").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    merged = summaries.select(
        "month", "column", *[F.sum(c).over(so_far).alias(c) for c in ("rows", "nulls", "total")],
        F.min("low").over(so_far).alias("low"), F.max("high").over(so_far).alias("high"),
        F.hll_sketch_estimate(F.hll_union_agg("distinct_values").over(so_far)).alias("distinct"),
        F.kll_merge_agg_double("quantiles").over(so_far).alias("quantiles"),
    )
    found = F.col("rows") - F.col("nulls")

    def quantile(share: float) -> Column:
        return F.when(F.kll_sketch_get_n_double("quantiles") > 0, F.kll_sketch_get_quantile_double("quantiles", F.lit(share)))

    return merged.select(
        "month", "column", F.col("rows").alias("row_count"), F.col("nulls").alias("null_count"),
        (F.least("distinct", found) + (F.col("nulls") > 0).cast("bigint")).alias("unique_count"),
        F.col("low").alias("min_value"), F.col("high").alias("max_value"), F.when(found > 0, F.col("total") / found).alias("mean_value"),
        quantile(0.25).alias("q1"), quantile(0.5).alias("median"), quantile(0.75).alias("q3"),
    )
