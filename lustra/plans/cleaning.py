"""Cleaning jobs over the sales, review and passenger tables."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from lustra.functions.text import DMY_DATE_PATTERN, ISO_DATE_PATTERN, US_DATE_PATTERN, WHITESPACE, parse_decimal
from lustra.operators import clean
from lustra.sources.tables import read_table

SALES_COLUMNS = [
    "transaction_id", "date", "customer_id", "product_id", "quantity", "unit_price", "total",
    "payment_method", "store_location", "salesperson", "notes", "source_file", "received_at",
]
SALES_STRINGS = [
    "transaction_id", "date", "customer_id", "product_id", "payment_method", "store_location",
    "salesperson", "notes", "source_file",
]
REVIEW_COLUMNS = ["review_id", "product_id", "customer_name", "email", "rating", "review_text", "date", "language"]
PASSENGER_COLUMNS = ["passenger_id", "survived", "pclass", "name", "sex", "age", "sibsp", "parch", "ticket", "fare", "cabin", "embarked"]
PASSENGER_STRINGS = ["name", "sex", "ticket", "cabin", "embarked"]

# Null replacements of the sales job.
SALES_FILLS = {"notes": "", "salesperson": "Unknown"}
# Null replacements of the review job.
REVIEW_FILLS = {"review_text": "", "language": "unknown"}


def drop_sparse_columns(spark: SparkSession, data_dir: str) -> DataFrame:
    """Null fraction of every sales column and whether it is above 0.5 (dropped)."""
    _, report = clean.drop_sparse_columns(read_table(spark, data_dir, "transactions"), 0.5)
    return report


def dedup_by_key(spark: SparkSession, data_dir: str) -> DataFrame:
    """One sales row per transaction_id: the first received."""
    tx = read_table(spark, data_dir, "transactions")
    return clean.dedup(tx, ["transaction_id"], ["received_at"])


def trim_strings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Reviews with outer Unicode white space stripped from every string value."""
    return clean.trim_strings(read_table(spark, data_dir, "reviews"))


def fill_nulls(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sales rows with null notes and salesperson replaced by the job's constants."""
    return clean.fill_nulls(read_table(spark, data_dir, "transactions"), SALES_FILLS)


def coerce_dates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sales rows with the mixed-format text date parsed to a date."""
    return clean.coerce_dates(read_table(spark, data_dir, "transactions"), ["date"])


def coerce_numbers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Review ratings parsed as numbers where the whole text is a decimal."""
    rv = read_table(spark, data_dir, "reviews")
    return rv.select("review_id", "rating", parse_decimal("rating").alias("rating_value"))


def clean_reviews(df: DataFrame) -> DataFrame:
    """The review job's cleaning: drop the name, dedup, strip, fill, coerce date and rating."""
    return clean.clean_table(
        df,
        remove_columns=["customer_name"],
        fill=REVIEW_FILLS,
        coerce_date_columns=["date"],
        coerce_numeric_columns=["rating"],
    )


def clean_table(spark: SparkSession, data_dir: str) -> DataFrame:
    """Reviews through the standard cleaning options in their fixed order."""
    return clean_reviews(read_table(spark, data_dir, "reviews"))


def iqr_filter(spark: SparkSession, data_dir: str) -> DataFrame:
    """Passengers whose fare lies inside the interquartile fences."""
    return clean.iqr_filter(read_table(spark, data_dir, "passengers"), ["fare"], 1.5)


def median_impute(spark: SparkSession, data_dir: str) -> DataFrame:
    """Distinct passenger rows with missing ages set to the median age."""
    return clean.median_impute(read_table(spark, data_dir, "passengers").dropDuplicates(), ["age"])


# DuckDB text of the white-space set, as a chr() concatenation.
WS_SQL = "(" + " || ".join(f"chr({ord(c)})" for c in WHITESPACE) + ")"


def _strip_sql(col: str) -> str:
    return f"trim({col}, {WS_SQL})"


def _date_sql(col: str) -> str:
    return (
        f"CASE WHEN regexp_full_match({col}, '{ISO_DATE_PATTERN}') THEN CAST(try_strptime({col}, '%Y-%m-%d') AS DATE) "
        f"WHEN regexp_full_match({col}, '{US_DATE_PATTERN}') THEN CAST(try_strptime({col}, '%m/%d/%Y') AS DATE) "
        f"WHEN regexp_full_match({col}, '{DMY_DATE_PATTERN}') THEN CAST(try_strptime({col}, '%d-%b-%Y') AS DATE) END"
    )


def _number_sql(col: str) -> str:
    return f"CASE WHEN regexp_full_match({col}, '[+-]?([0-9]+(\\.[0-9]*)?|\\.[0-9]+)([eE][+-]?[0-9]+)?') THEN TRY_CAST({col} AS DOUBLE) END"


DATE_SQL = _date_sql("date")

DROP_SPARSE_COLUMNS_SQL = (
    "WITH c AS (SELECT count(*) AS n, "
    + ", ".join(f"count(*) FILTER (WHERE {c} IS NULL) AS {c}" for c in SALES_COLUMNS)
    + " FROM transactions)\n"
    + "\nUNION ALL\n".join(
        f"SELECT '{c}' AS \"column\", CASE WHEN n > 0 THEN {c} / n ELSE 0.0 END AS null_fraction, "
        f"CASE WHEN n > 0 THEN {c} / n ELSE 0.0 END > 0.5 AS dropped FROM c"
        for c in SALES_COLUMNS
    )
)

DEDUP_BY_KEY_SQL = """
SELECT * EXCLUDE (rn) FROM (
  SELECT *, row_number() OVER (
    PARTITION BY transaction_id
    ORDER BY received_at, """ + ", ".join(f"{c} NULLS FIRST" for c in SALES_COLUMNS) + """) AS rn
  FROM transactions
) WHERE rn = 1
"""

TRIM_STRINGS_SQL = "SELECT " + ", ".join(f"{_strip_sql(c)} AS {c}" for c in REVIEW_COLUMNS) + " FROM reviews"

FILL_NULLS_SQL = "SELECT * REPLACE (coalesce(notes, '') AS notes, coalesce(salesperson, 'Unknown') AS salesperson) FROM transactions"

COERCE_DATES_SQL = f"SELECT * REPLACE ({_date_sql('date')} AS date) FROM transactions"

COERCE_NUMBERS_SQL = f"SELECT review_id, rating, {_number_sql('rating')} AS rating_value FROM reviews"

CLEAN_TABLE_SQL = f"""
WITH d AS (SELECT DISTINCT review_id, product_id, email, rating, review_text, date, language FROM reviews),
s AS (SELECT {", ".join(f"{_strip_sql(c)} AS {c}" for c in ["review_id", "product_id", "email", "rating", "review_text", "date", "language"])} FROM d)
SELECT review_id, product_id, email, {_number_sql('rating')} AS rating,
       coalesce(review_text, '') AS review_text, {_date_sql('date')} AS date, coalesce(language, 'unknown') AS language
FROM s
"""

_FARE_QUARTILES_SQL = """
ranked AS (
  SELECT fare, row_number() OVER (ORDER BY fare) - 1 AS i, count(*) OVER () AS n
  FROM passengers WHERE fare IS NOT NULL AND NOT isnan(fare)
),
q AS (
  SELECT max(CASE WHEN i = floor((n - 1) * 0.25 + 0.5) THEN fare END) AS q1,
         max(CASE WHEN i = floor((n - 1) * 0.75 + 0.5) THEN fare END) AS q3
  FROM ranked
)"""

IQR_FILTER_SQL = (
    "WITH"
    + _FARE_QUARTILES_SQL
    + """
SELECT p.* FROM passengers p, q
WHERE p.fare BETWEEN q.q1 - 1.5 * (q.q3 - q.q1) AND q.q3 + 1.5 * (q.q3 - q.q1)"""
)

MEDIAN_IMPUTE_SQL = """
WITH d AS (SELECT DISTINCT * FROM passengers),
m AS (SELECT median(age) AS med FROM d)
SELECT d.* REPLACE (coalesce(d.age, m.med) AS age) FROM d, m
"""

