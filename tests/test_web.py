import json
import os
import re
from collections import Counter
from html.parser import HTMLParser

import pyarrow.parquet as pq
import pytest

from lustra.functions.text import WHITESPACE

FOLDERS = ["sf0.01", "odd"]


class TableReader(HTMLParser):
    """Reads the tables of a page event by event; ``nested`` tells whether one stands inside another."""

    def __init__(self, page):
        super().__init__(convert_charrefs=False)
        self.tables, self.open, self.nested, self.cell = [], 0, False, None
        self.feed(page)

    def handle_starttag(self, tag, attrs):
        if tag == "table":
            self.nested |= self.open > 0
            self.open += 1
            self.tables.append(([], []))
        elif tag == "tr" and self.open:
            self.tables[-1][1].append([])
        elif tag in ("th", "td") and self.open:
            self.cell = ""

    def handle_endtag(self, tag):
        if tag == "table":
            self.open -= 1
        elif tag in ("th", "td") and self.cell is not None:
            (self.tables[-1][0] if tag == "th" else self.tables[-1][1][-1]).append(self.cell.strip(WHITESPACE))
            self.cell = None

    def handle_data(self, data):
        if self.cell is not None:
            self.cell += data

    def handle_entityref(self, name):
        self.handle_data(f"&{name};")

    def handle_charref(self, name):
        self.handle_data(f"&#{name};")


# Made-up report pages, each with the rows it must give: table, row, headers, cells.
PAGES = [
    ("<TABLE class=x><TR><TH> Name </TH><th>Qty</th></TR><tr><td><b>Lamp</b>\n big</td><td>1</td></tr></TABLE>", [(0, 0, ["Name", "Qty"], ["Lamp\n big", "1"])]),
    ("<table><tr><td>a &amp; b</td><td>2</td></tr><tr><td>c</td></tr></table>", [(0, 0, ["col_0", "col_1"], ["a &amp; b", "2"]), (0, 1, ["col_0", "col_1"], ["c", ""])]),
    ("<table><tr><th>Only</th></tr></table><table><tr><th>One</th></tr><tr><td>1</td><td>2</td></tr></table>", [(1, 0, ["One"], ["1"])]),
    ("<table><tr><td>outer<table><tr><td>inner</td></tr></table></td></tr></table>", [(0, 0, ["col_0"], ["outerinner"])]),
    ("no table", []),
    (None, []),
]


@pytest.mark.parametrize("page, rows", PAGES)
def test_tables_of_a_page(spark, page, rows):
    from lustra.sources import html

    found = html.table_rows(html.extract_tables(spark.createDataFrame([(1, page)], "page_id long, html string")))
    assert [tuple(r)[1:] for r in found.orderBy("table_index", "row_index").collect()] == rows


def python_inventory(d):
    pages = pq.read_table(os.path.join(d, "inventory_pages.parquet")).to_pylist()
    best = {}
    for p in sorted(pages, key=lambda p: (p["status"] != 200, p["fetch_id"])):
        best.setdefault(p["endpoint"], p)

    def parse(p):
        if p["status"] != 200:
            return None
        try:
            b = json.loads(p["body"])
        except ValueError:
            return None
        if isinstance(b, dict) and isinstance(b.get("data"), list):
            return b["data"], b.get("next")
        if isinstance(b, list):
            return b, None
        if isinstance(b, dict):
            return [b], b.get("next")
        return None

    def qty(v):
        if isinstance(v, bool):
            return None
        if isinstance(v, int):
            return v
        if isinstance(v, str) and re.fullmatch(r"[0-9]+", v):
            return int(v)
        return None

    out = Counter()
    for start, p in best.items():
        if p["page"] != 1:
            continue
        cur, n = p, 1
        while cur is not None and n <= 10:
            got = parse(cur)
            if got is None:
                break
            recs, nxt = got
            for i, r in enumerate(recs, 1):
                r = r if isinstance(r, dict) else {}
                cost = r.get("unit_cost")
                out[(start, n, i, r.get("item_code"), r.get("item_name"), qty(r.get("stock_qty")),
                     float(cost) if isinstance(cost, (int, float)) and not isinstance(cost, bool) else None,
                     r.get("warehouse"), r.get("last_updated"), r.get("discontinued"))] += 1
            cur = best.get(nxt) if nxt else None
            n += 1
    return out


def test_mapping_collision_is_an_error(spark):
    from lustra.operators.clean import apply_mapping

    df = spark.createDataFrame([(1, 2)], "a long, b long")
    with pytest.raises(ValueError):
        apply_mapping(df, [("a", "b", 0.9)])


def test_colliding_headers_are_reported_not_named(spark):
    from lustra.sources import html

    # Made-up report page for the test: the second table's headers collide once normalised.
    page = (
        "<TABLE><tr><th>Unit Price</th><th>Qty</th></tr><tr><td>1</td><td>2</td></tr></TABLE>"
        "<table><tr><th>A-B</th><th>a b</th></tr><tr><td>x</td></tr></table>"
    )
    tables = html.extract_tables(spark.createDataFrame([(1, page)], "page_id long, html string"))
    names, collisions = html.header_names(tables)
    assert [tuple(r) for r in names.orderBy("position").collect()] == [(1, 0, 0, "Unit Price", "unit_price"), (1, 0, 1, "Qty", "qty")]
    c = collisions.collect()
    assert len(c) == 1 and c[0]["table_index"] == 1 and c[0]["collisions"][0]["headers"] == ["A-B", "a b"]
    rows = {r["table_index"]: r["cells"] for r in html.table_rows(tables).collect()}
    assert rows[1] == ["x", ""]
