"""Tables inside fetched HTML pages, extracted with regular expressions on the JVM.

A table is an opening ``<table...>`` up to the nearest ``</table>`` (so a
nested table cuts its outer table short); headers are all ``<th>`` texts;
rows are ``<tr>`` elements with at least one ``<td>``. Texts lose their tags
and outer white space; entities stay as they are. Whole pages are processed;
nothing leaves the executors.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from lustra.functions.text import strip_ws
from lustra.operators.clean import snake_name_col

# Case-insensitive, dot-matches-newline patterns of the markup that is read.
TABLE_PATTERN = r"(?is)<table[^>]*>(.*?)</table>"
HEADER_PATTERN = r"(?is)<th[^>]*>(.*?)</th>"
ROW_PATTERN = r"(?is)<tr[^>]*>(.*?)</tr>"
CELL_PATTERN = r"(?is)<td[^>]*>(.*?)</td>"
TAG_PATTERN = r"<[^>]+>"


def cell_text(c: Column) -> Column:
    return strip_ws(F.regexp_replace(c, TAG_PATTERN, ""))


def extract_tables(pages: DataFrame, key: str = "page_id", html: str = "html") -> DataFrame:
    """One row per table with kept rows: key, table_index, headers, rows (cut or padded)."""
    tables = pages.select(F.col(key), F.posexplode(F.regexp_extract_all(F.col(html), F.lit(TABLE_PATTERN), 1)).alias("table_index", "_t"))
    th = F.transform(F.regexp_extract_all(F.col("_t"), F.lit(HEADER_PATTERN), 1), cell_text)
    rows = F.filter(
        F.transform(
            F.regexp_extract_all(F.col("_t"), F.lit(ROW_PATTERN), 1),
            lambda r: F.transform(F.regexp_extract_all(r, F.lit(CELL_PATTERN), 1), cell_text),
        ),
        lambda cells: F.size(cells) > 0,
    )
    t = tables.select(F.col(key), F.col("table_index").cast("int").alias("table_index"), th.alias("_th"), rows.alias("_rows"))
    t = t.filter(F.size("_rows") > 0)
    first = F.size(F.get(F.col("_rows"), 0))
    generated = F.transform(F.array_repeat(F.lit(""), first), lambda _, i: F.concat(F.lit("col_"), i.cast("string")))
    headers = F.when(F.size("_th") > 0, F.col("_th")).otherwise(generated)
    h = F.size(headers)
    fitted = F.transform(
        F.col("_rows"),
        lambda cells: F.when(F.size(cells) >= h, F.slice(cells, 1, h)).otherwise(
            F.concat(cells, F.array_repeat(F.lit(""), h - F.size(cells)))
        ),
    )
    return t.select(F.col(key), "table_index", headers.alias("headers"), fitted.alias("rows"))


def table_rows(tables: DataFrame, key: str = "page_id") -> DataFrame:
    """One row per kept table row: key, table_index, row_index, headers, cells."""
    return tables.select(F.col(key), "table_index", "headers", F.posexplode("rows").alias("row_index", "cells")).select(
        key, "table_index", F.col("row_index").cast("int").alias("row_index"), "headers", "cells"
    )


def header_names(tables: DataFrame, key: str = "page_id") -> tuple[DataFrame, DataFrame]:
    """(names, collisions): snake-case names per header position, and tables whose names collide.

    A table with two headers mapping to one name gives no name rows; it is
    reported with the colliding headers instead.
    """
    t = tables.select(F.col(key), "table_index", "headers", F.transform("headers", snake_name_col).alias("names"))
    clash = F.size(F.array_distinct("names")) < F.size("names")
    names = t.filter(~clash).select(
        F.col(key), "table_index", F.posexplode(F.arrays_zip("headers", "names")).alias("position", "z")
    ).select(key, "table_index", F.col("position").cast("int").alias("position"), F.col("z.headers").alias("header"), F.col("z.names").alias("name"))
    dup_names = F.filter(F.array_distinct("names"), lambda n: F.size(F.filter("names", lambda m: m == n)) > 1)
    collisions = t.filter(clash).select(
        F.col(key), "table_index",
        F.transform(dup_names, lambda n: F.struct(n.alias("name"), F.filter(F.arrays_zip("headers", "names"), lambda z: z["names"] == n)["headers"].alias("headers"))).alias("collisions"),
    )
    return names, collisions
