import datetime as dt
import json

from lustra.sources import files


def test_delimited_typing_and_null_tokens(spark, tmp_path):
    # Made-up CSV rows for the test: null tokens, mixed date forms, a doubled quote and a ragged line.
    p = tmp_path / "sales.csv"
    p.write_text(
        "id,qty,price,day,note\n"
        '1,2,10.5,2024-01-05,"said ""hi"""\n'
        "2,N/A,3,1/4/2025,-\n"
        "3,4,1e2,05-Mar-2024,ok,extra\n"
    )
    df = files.read_file(spark, str(p))
    types = dict(df.dtypes)
    assert (types["id"], types["qty"], types["price"], types["day"], types["note"]) == ("bigint", "bigint", "double", "date", "string")
    rows = {r["id"]: r for r in df.collect()}
    assert rows[1]["note"] == 'said "hi"' and rows[2]["qty"] is None and rows[2]["note"] is None
    assert rows[2]["day"] == dt.date(2025, 1, 4) and rows[3]["price"] == 100.0
    assert rows[3]["_corrupt_record"] is not None and rows[1]["_corrupt_record"] is None


def test_tsv_json_and_union(spark, tmp_path):
    (tmp_path / "a.tsv").write_text("id\tname\n1\tx\n")
    (tmp_path / "b.json").write_text(json.dumps([{"id": 2, "name": "y", "extra": True}]))
    (tmp_path / "c.ndjson").write_text('{"id": 3}\n{"id": 3}\n')
    out = files.read_many(spark, [str(tmp_path / "a.tsv"), str(tmp_path / "b.json"), str(tmp_path / "c.ndjson")])
    got = sorted((r["id"], r["name"]) for r in out.collect())
    assert got == [(1, "x"), (2, "y"), (3, None), (3, None)]


def test_unknown_suffix_is_an_error(tmp_path):
    import pytest

    with pytest.raises(ValueError):
        files.format_of(str(tmp_path / "x.xml"))
