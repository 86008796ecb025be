"""Spreadsheet workbooks (.xlsx): the first sheet of each file as text rows.

Files are read with Spark's ``binaryFile`` source and decoded on the
executors with the standard library (a workbook is a zip of XML parts); each
sheet row becomes an array of cell texts. The rows are then typed exactly as
uploaded delimited files are, by turning them into quoted CSV lines.
"""

from __future__ import annotations

import io
import re
import zipfile
from collections.abc import Iterator
from xml.etree import ElementTree

import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from lustra.session import ship_package
from lustra.sources import uploads

NS = {"m": "http://schemas.openxmlformats.org/spreadsheetml/2006/main"}
REL_NS = "{http://schemas.openxmlformats.org/officeDocument/2006/relationships}id"
PKG_REL = "{http://schemas.openxmlformats.org/package/2006/relationships}"


def _column_index(ref: str) -> int:
    letters = re.match(r"[A-Z]+", ref).group(0)
    n = 0
    for ch in letters:
        n = n * 26 + (ord(ch) - 64)
    return n - 1


def first_sheet_rows(data: bytes) -> list[list[str]]:
    """Cell texts of the first sheet, row by row, gaps filled with ''."""
    with zipfile.ZipFile(io.BytesIO(data)) as z:
        names = set(z.namelist())
        shared = []
        if "xl/sharedStrings.xml" in names:
            root = ElementTree.fromstring(z.read("xl/sharedStrings.xml"))
            for si in root.findall("m:si", NS):
                shared.append("".join(t.text or "" for t in si.iter(f"{{{NS['m']}}}t")))
        wb = ElementTree.fromstring(z.read("xl/workbook.xml"))
        first = wb.find("m:sheets/m:sheet", NS)
        rid = first.get(REL_NS)
        rels = ElementTree.fromstring(z.read("xl/_rels/workbook.xml.rels"))
        target = next(r.get("Target") for r in rels.iter(f"{PKG_REL}Relationship") if r.get("Id") == rid)
        sheet_path = target.lstrip("/") if target.startswith("/") else "xl/" + target
        sheet = ElementTree.fromstring(z.read(sheet_path))
    rows = []
    for row in sheet.iter(f"{{{NS['m']}}}row"):
        cells: dict[int, str] = {}
        for i, c in enumerate(row.findall("m:c", NS)):
            idx = _column_index(c.get("r")) if c.get("r") else i
            kind = c.get("t")
            if kind == "inlineStr":
                text = "".join(t.text or "" for t in c.iter(f"{{{NS['m']}}}t"))
            else:
                v = c.find("m:v", NS)
                text = v.text if v is not None and v.text is not None else ""
                if kind == "s" and text:
                    text = shared[int(text)]
                elif kind == "b":
                    text = "TRUE" if text == "1" else "FALSE"
            cells[idx] = text
        width = max(cells) + 1 if cells else 0
        rows.append([cells.get(i, "") for i in range(width)])
    return rows


def read_workbooks(spark: SparkSession, folder: str, glob: str = "*.xlsx") -> DataFrame:
    """One row per sheet row: path, row_no (from 1), cells; unreadable files give an error row."""
    ship_package(spark)
    files = spark.read.format("binaryFile").option("pathGlobFilter", glob).load(folder).select("path", "content")

    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for pdf in batches:
            out = []
            for path, content in zip(pdf["path"], pdf["content"]):
                try:
                    for n, cells in enumerate(first_sheet_rows(bytes(content)), 1):
                        out.append((path, n, cells, None))
                except (zipfile.BadZipFile, KeyError, ElementTree.ParseError, StopIteration, AttributeError) as exc:
                    out.append((path, 0, None, f"{exc.__class__.__name__}: {exc}"))
            yield pd.DataFrame(out, columns=["path", "row_no", "cells", "_error"])

    return files.mapInPandas(run, "path string, row_no int, cells array<string>, _error string")


def workbook_lines(rows: DataFrame) -> DataFrame:
    """Sheet rows as quoted CSV upload lines, so they are typed like delimited uploads."""
    quoted = F.transform("cells", lambda c: F.concat(F.lit('"'), F.replace(c, F.lit('"'), F.lit('""')), F.lit('"')))
    return rows.filter(F.col("_error").isNull()).select(
        F.xxhash64("path").alias("file_id"), F.concat(F.col("path"), F.lit("#.csv")).alias("path"),
        F.col("row_no").alias("line_no"), F.concat_ws(",", quoted).alias("line"),
    )


def ingest_workbooks(spark: SparkSession, folder: str) -> uploads.ParsedUploads:
    return uploads.parse_upload_lines(workbook_lines(read_workbooks(spark, folder)))
