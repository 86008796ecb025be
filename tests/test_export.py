import os

import pyarrow.parquet as pq
import pytest
from lustra.sinks import files


@pytest.mark.parametrize("fmt", files.FORMATS)
def test_round_trip_each_format(spark, tmp_path, fmt):
    # Made-up rows for the test, with nulls, quotes, commas and newlines.
    df = spark.createDataFrame(
        [(1, 'say "hi", ok', 2.5), (2, None, None), (3, "line\nbreak", -1.0), (3, "line\nbreak", -1.0)],
        "id long, txt string, v double",
    )
    path = str(tmp_path / fmt)
    _, n, size = files.write_table(df.repartition(3), path, fmt)
    assert n == 4 and size > 0
    back = files.read_table_file(spark, path, fmt, df.schema if fmt in ("json", "ndjson") else None)
    if fmt == "csv":
        want = sorted((str(a), b, None if c is None else str(c)) for a, b, c in df.collect())
        got = sorted((a, b, c) for a, b, c in back.select("id", "txt", "v").collect())
        assert got == want
    else:
        assert sorted(back.select("id", "txt", "v").collect()) == sorted(df.collect())


def test_unknown_format_is_an_error(spark, tmp_path):
    with pytest.raises(ValueError):
        files.write_table(spark.range(1), str(tmp_path / "x.xml"))
