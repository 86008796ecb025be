"""Schema helpers: which columns count as numeric, text or temporal."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import types as T

NUMERIC_TYPES = (T.ByteType, T.ShortType, T.IntegerType, T.LongType, T.FloatType, T.DoubleType, T.DecimalType)
# 32- and 64-bit integer and float types, the ones scored for accuracy.
WIDE_NUMERIC_TYPES = (T.IntegerType, T.LongType, T.FloatType, T.DoubleType)
TEMPORAL_TYPES = (T.DateType, T.TimestampType, T.TimestampNTZType)


def columns_of(df: DataFrame, *types) -> list[str]:
    return [f.name for f in df.schema.fields if isinstance(f.dataType, types)]


def numeric_columns(df: DataFrame) -> list[str]:
    return columns_of(df, *NUMERIC_TYPES)


def string_columns(df: DataFrame) -> list[str]:
    return columns_of(df, T.StringType)


def temporal_columns(df: DataFrame) -> list[str]:
    return columns_of(df, *TEMPORAL_TYPES)


def is_float_type(dt) -> bool:
    return isinstance(dt, (T.FloatType, T.DoubleType))
