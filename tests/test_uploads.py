import csv
import datetime as dt
import json
import os
import re
from collections import Counter

import pyarrow.parquet as pq
import pytest

from lustra.plans import ingest_jobs as q
from lustra.sources.uploads import NULL_TOKENS, SALES_UPLOAD_COLUMNS

MONTHS = ["Jan", "Feb", "Mar", "Apr", "May", "Jun", "Jul", "Aug", "Sep", "Oct", "Nov", "Dec"]


def _date(v):
    if v is None:
        return None
    try:
        if re.fullmatch(r"[0-9]{4}-[0-9]{2}-[0-9]{2}", v):
            return dt.date(int(v[:4]), int(v[5:7]), int(v[8:]))
        m = re.fullmatch(r"([0-9]{1,2})/([0-9]{1,2})/([0-9]{4})", v)
        if m:
            return dt.date(int(m[3]), int(m[1]), int(m[2]))
        m = re.fullmatch(r"([0-9]{2})-(%s)-([0-9]{4})" % "|".join(MONTHS), v)
        if m:
            return dt.date(int(m[3]), MONTHS.index(m[2]) + 1, int(m[1]))
    except ValueError:
        return None
    return None


def _typed(c, v):
    if v is None:
        return None
    if c == "quantity":
        return int(v) if re.fullmatch(r"[+-]?[0-9]+", v) else None
    if c in ("unit_price", "total"):
        return float(v) if re.fullmatch(r"[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)", v) else None
    if c == "date":
        return _date(v)
    return v


def _text(v):
    if v is None or isinstance(v, str):
        return v
    if isinstance(v, bool):
        return "true" if v else "false"
    return str(v)


def expected_rows(d):
    lines = pq.read_table(os.path.join(d, "upload_lines.parquet")).to_pylist()
    files = {}
    for r in lines:
        files.setdefault(r["file_id"], []).append(r)
    out = Counter()
    for fid, rows in files.items():
        rows.sort(key=lambda r: r["line_no"])
        suffix = rows[0]["path"].lower().rsplit(".", 1)[-1]
        if suffix == "ndjson":
            for r in rows:
                try:
                    o = json.loads(r["line"])
                except ValueError:
                    continue
                if isinstance(o, dict):
                    out[(fid, r["line_no"], *[_typed(c, _text(o.get(c))) for c in SALES_UPLOAD_COLUMNS])] += 1
            continue
        sep = {"csv": ",", "tsv": "\t"}[suffix]
        header = next(csv.reader([rows[0]["line"]], delimiter=sep, strict=True))
        for r in rows[1:]:
            if r["line"] == "":
                continue
            try:
                fields = next(csv.reader([r["line"]], delimiter=sep, strict=True))
            except csv.Error:
                continue
            vals = dict(zip(header, fields))
            out[(fid, r["line_no"], *[_typed(c, None if vals.get(c) in NULL_TOKENS else vals.get(c)) for c in SALES_UPLOAD_COLUMNS])] += 1
    return out


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_upload_ingest_matches_python_parsers(spark, data_root, folder):
    d = os.path.join(data_root, folder)
    got = Counter(tuple(r) for r in q.upload_ingest(spark, d).collect())
    assert got == expected_rows(d)


def test_malformed_lines_are_quarantined(spark):
    from lustra.sources.uploads import parse_upload_lines

    # Made-up upload lines for the test, including broken quoting and JSON.
    lines = spark.createDataFrame(
        [
            (1, "a.CSV", 1, "transaction_id,quantity,notes"),
            (1, "a.CSV", 2, 'T1,2,"said ""hi"", left"'),
            (1, "a.CSV", 3, 'T2,3,"unclosed'),
            (1, "a.CSV", 4, "T3,x,ok,extra"),
            (2, "b.ndjson", 1, '{"transaction_id": "T4", "quantity": "7"}'),
            (2, "b.ndjson", 2, '{"transaction_id": "T5", "quan'),
            (3, "c.txt", 1, "whatever"),
        ],
        "file_id long, path string, line_no int, line string",
    )
    res = parse_upload_lines(lines, ["transaction_id", "quantity", "notes"])
    rows = {r["line_no"] if r["file_id"] == 1 else -r["line_no"]: tuple(r) for r in res.rows.collect()}
    assert rows[2] == (1, 2, "T1", 2, 'said "hi", left')
    assert rows[4] == (1, 4, "T3", None, "ok")
    assert rows[-1] == (2, 1, "T4", 7, None)
    reasons = {(r["file_id"], r["line_no"]): r["reason"] for r in res.quarantine.collect()}
    assert reasons == {(1, 3): "malformed_quotes", (1, 4): "surplus_field", (2, 2): "unparsable_json", (3, 1): "unknown_format"}
