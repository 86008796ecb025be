"""References between tables, found by comparing what their text columns hold."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from lustra.functions.text import quote
from lustra.functions.types import string_columns

#: Longer values are compared by their digest.
LONGEST_VALUE = 64


def _comparable(name: str) -> Column:
    c = F.col(quote(name))
    # Digests are longer than any value that stays as it is, so the two never meet.
    return F.when(F.length(c) > LONGEST_VALUE, F.concat(F.lit("#"), F.sha2(c, 256))).otherwise(c)


def linked_columns(tables: dict[str, DataFrame], percent: int = 90) -> DataFrame:
    """Ordered pairs of text columns of different tables where the second has ``percent`` of the first's distinct values.

    Values are compared exactly; null is no value. ``unmatched_rows`` are the
    rows of the first column whose value the second doesn't have. Every value
    is counted once per column, then meets the other columns that hold it, so
    the work grows with the rows and never with pairs of rows.
    """
    columns = [(table, c) for table, df in tables.items() for c in string_columns(df)]
    place = {column: i for i, column in enumerate(columns)}
    cells = [
        df.select(F.inline(F.array(*[F.struct(F.lit(place[table, c]).alias("column"), _comparable(c).alias("value")) for c in string_columns(df)])))
        for table, df in tables.items() if string_columns(df)
    ]
    counts = reduce(DataFrame.union, cells).where("value is not null").groupBy("value", "column").agg(F.count("*").alias("n"))
    held = counts.groupBy("value").agg(F.collect_list(F.struct("column", "n")).alias("held"))
    pairs = held.select("held", F.inline("held")).select("column", "n", F.explode("held.column").alias("other"))
    shared = pairs.groupBy("column", "other").agg(F.count("*").alias("shared_values"), F.sum("n").alias("rows"))
    # A column shares all its values with itself.
    whole = F.max(F.when(F.col("column") == F.col("other"), F.struct(F.col("shared_values").alias("values"), "rows")))
    links = shared.join(shared.groupBy("column").agg(whole.alias("whole")), "column")
    names = F.array(*[F.struct(F.lit(t).alias("table"), F.lit(c).alias("column")) for t, c in columns])
    links = links.withColumns({"first": F.get(names, F.col("column")), "second": F.get(names, F.col("other"))})
    return links.where((F.col("first.table") != F.col("second.table")) & (100 * F.col("shared_values") >= percent * F.col("whole.values"))).select(
        F.col("first.table").alias("table_name"), F.col("first.column").alias("column"), F.col("second.table").alias("other_table"), F.col("second.column").alias("other_column"),
        F.col("whole.values").alias("distinct_values"), "shared_values", (F.col("whole.rows") - F.col("rows")).alias("unmatched_rows"),
    )
