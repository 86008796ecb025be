import json
import math
import os
import re

import pyarrow.parquet as pq
import pytest

from lustra.model.client import Reply

FOLDERS = ["sf0.01", "odd"]


def _table(d, name):
    return pq.read_table(os.path.join(d, f"{name}.parquet")).to_pylist()


def _legible(content):
    for line in content.split(b"\n"):
        try:
            text = line.decode("utf-8")
            obj = json.loads(text)
        except (UnicodeDecodeError, ValueError):
            continue
        if isinstance(obj, dict):
            return obj
    return None


def _records(d):
    out = {}
    for r in _table(d, "invoice_scans"):
        o = _legible(r["content"])
        if o is None:
            continue
        items = [
            {
                "description": it.get("description") or "",
                "quantity": float(it["quantity"]) if it.get("quantity") is not None else 1.0,
                "unit_price": float(it.get("unit_price") or 0.0),
                "total": float(it.get("total") or 0.0),
            }
            for it in (o.get("line_items") or [])
        ]
        rec = {k: (o.get(k) if o.get(k) is not None else "") for k in ["vendor_name", "vendor_address", "invoice_number", "invoice_date", "due_date", "notes"]}
        rec.update(
            line_items=items,
            subtotal=float(o.get("subtotal") or 0.0),
            tax=float(o.get("tax") or 0.0),
            total=float(o.get("total") or 0.0),
            currency=o.get("currency") if o.get("currency") is not None else "USD",
        )
        out[r["scan_id"]] = rec
    return out


class Naming:
    """Made-up replies for the test: the customer's name, and a street address where there is one."""

    provider, model, supports_vision = "naming", "n1", False

    def complete(self, request):
        results = []
        for item in json.loads(request.prompt.split("INPUT:\n", 1)[1])["items"]:
            cells = item["cells"]
            found = [{"column": "customer_name", "type": "person", "text": cells.get("customer_name")}]
            found += [{"column": "review_text", "type": "Address", "text": "12 Maple Street"}]
            results.append({"id": item["id"], "entities": found})
        return Reply(json.dumps({"results": results}), 1, 1, self.provider, self.model)


def test_model_entities_are_masked_with_the_patterns(spark, tmp_path):
    from lustra.model.service import Models
    from lustra.model.tasks import redact_with_model

    # Made-up review rows for the test: a name, a street address and an email.
    df = spark.createDataFrame(
        [("R1", "Ana Lopez", "Ship to 12 Maple Street please, mail ana@example.com"), ("R2", None, "fine")],
        "review_id string, customer_name string, review_text string",
    )
    out, ents = redact_with_model(df, "review_id", ["review_text", "customer_name"], Models(lambda: [Naming()], str(tmp_path)))
    rows = {r["review_id"]: r for r in out.collect()}
    assert rows["R1"]["customer_name"] == "***"
    assert "Maple" not in rows["R1"]["review_text"] and "ana@example.com" not in rows["R1"]["review_text"]
    assert rows["R2"]["review_text"] == "fine" and rows["R2"]["customer_name"] is None
    assert {(r["column"], r["pii_type"]) for r in ents.collect()} == {("customer_name", "person"), ("review_text", "address")}
