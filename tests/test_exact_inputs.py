"""Inputs that are easily lost or taken for others: long fields, final newlines, refetched pages, shared keys."""

import json

import pytest
from pyspark.sql import functions as F

from lustra.functions.text import parse_decimal
from lustra.model import reports, tasks
from lustra.model.client import Reply
from lustra.model.service import Models
from lustra.plans.sales_validation import email_rule
from lustra.sinks.files import read_table_file, write_table
from lustra.sources.uploads import fields_well_formed, split_fields, unquote


@pytest.mark.parametrize("sep", [",", "\t"])
def test_very_long_quoted_field(spark, sep):
    long = 'a""b' * 30_000
    line = spark.createDataFrame([(f'1{sep}"{long}"{sep}x',)], "line string")
    fields = split_fields(F.col("line"), sep)
    row = line.select(fields_well_formed(F.col("line"), fields, sep).alias("ok"), F.length(unquote(fields[1])).alias("n")).first()
    assert (row.ok, row.n) == (True, 90_000)


def test_final_newline_is_no_number_or_address(spark):
    rows = spark.createDataFrame([("4", "a@b.co"), ("4\n", "a@b.co\n")], "n string, email string")
    assert [tuple(r) for r in rows.select(parse_decimal("n"), email_rule(F.col("email"))).collect()] == [(4.0, True), (None, False)]


def test_csv_keeps_outer_spaces(spark, tmp_path):
    path = str(tmp_path / "spaces.csv")
    write_table(spark.createDataFrame([(" a ", "b")], "x string, y string"), path, "csv")
    assert read_table_file(spark, path, "csv").first().x == " a "


def test_invoice_reply_with_a_wrong_type_is_invalid():
    assert tasks.invoice_record_valid('{"total": 3, "vendor_name": "V", "line_items": [{"description": "d", "quantity": null}]}')
    for wrong in ('{"total": "abc"}', '{"vendor_name": 3}', '{"line_items": [{"description": "d", "total": "1"}]}'):
        assert not tasks.invoice_record_valid(wrong)


def test_rows_that_share_a_key_are_all_read(spark, tmp_path):
    class Silent:
        provider, model, supports_vision = "silent", "s1", False

        def complete(self, request):
            return Reply(request.prompt.split("INPUT:\n", 1)[1], 1, 1, self.provider, self.model)

    rows = spark.createDataFrame([("R1", "first text"), ("R1", "second text"), ("R1", "second text")], "review_id string, review_text string")
    models = Models(lambda: [Silent()], str(tmp_path))
    tasks.enrich(rows, "review_id", "review_text", models)
    sent = [json.loads(r.reply)["items"] for r in models.cache(spark).collect()]
    assert sorted(i["text"] for items in sent for i in items) == ["first text", "second text"]


@pytest.mark.parametrize("fence", ["{}", "```json\n{}\n```", "```\n{}\n```"])
def test_reply_in_any_fence(fence):
    assert json.loads(reports._unfenced(fence.format('{"columns": []}'))) == {"columns": []}
