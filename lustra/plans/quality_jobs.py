"""Profiling and quality-scoring jobs over the input tables."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from lustra.functions.text import WHITESPACE
from lustra.operators import profile, quality
from lustra.operators import profile_history as months
from lustra.operators.relationships import linked_columns
from lustra.session import scratch_path
from lustra.sources.tables import read_table

# Time at which freshness is measured.
AS_OF = dt.datetime(2026, 12, 31, 0, 0, 0)

# Tables scanned by the quality dashboard.
SCANNED_TABLES = [
    "transactions", "reviews", "catalog", "upload_lines", "inventory_pages",
    "invoice_scans", "passengers", "model_calls", "price_list", "portal_pages",
]

# Tables whose text columns are searched for references to each other.
RELATED_TABLES = ["transactions", "reviews", "catalog", "passengers", "model_calls", "price_list"]


def column_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Profile of every sales column with exact distinct counts."""
    return profile.column_profile(read_table(spark, data_dir, "transactions"))


def approx_column_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Profile of every sales column with sketched distinct counts (one pass)."""
    return profile.column_profile(read_table(spark, data_dir, "transactions"), approximate=True)


def table_relationships(spark: SparkSession, data_dir: str) -> DataFrame:
    """Columns of different tables that refer to the same things, and the rows whose reference leads nowhere."""
    return linked_columns({name: read_table(spark, data_dir, name) for name in RELATED_TABLES})


def profile_history(spark: SparkSession, data_dir: str, store: str | None = None, since: dt.date | None = None) -> DataFrame:
    """How the sales table's column profile changed month by month as deliveries arrived.

    ``store`` keeps a summary of each month. With ``since`` (a month's first
    day), only rows received from then on are read, the rest comes from there.
    """
    store = store or scratch_path(spark, "profile-history")
    sales = read_table(spark, data_dir, "transactions")
    if since:
        sales = sales.where(F.col("received_at") >= F.lit(since).cast("timestamp_ntz"))
    months.store_months(months.summarize_months(sales, "received_at"), store)
    return months.profiles_over_time(months.read_months(spark, store))


def dataset_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """One-row profile of the review table."""
    return profile.dataset_profile(read_table(spark, data_dir, "reviews"), "reviews")


def _scan(spark: SparkSession, data_dir: str, *dimensions: str) -> quality.QualityScan:
    return quality.scan_quality(read_table(spark, data_dir, "transactions"), AS_OF, dimensions)


def completeness_score(spark: SparkSession, data_dir: str) -> DataFrame:
    """Null counts per column and the completeness score of the sales table."""
    return spark.createDataFrame(quality.completeness_rows(_scan(spark, data_dir, "Completeness")), quality.COMPLETENESS_SCHEMA)


def consistency_score(spark: SparkSession, data_dir: str) -> DataFrame:
    """Casing and padding issues per string column and the consistency score."""
    return spark.createDataFrame(quality.consistency_rows(_scan(spark, data_dir, "Consistency")), quality.CONSISTENCY_SCHEMA)


def uniqueness_score(spark: SparkSession, data_dir: str) -> DataFrame:
    """Distinct whole rows of the sales table and the uniqueness score."""
    s = _scan(spark, data_dir, "Uniqueness")
    return spark.createDataFrame([(s.rows, s.distinct_rows, s.rows - s.distinct_rows, s.uniqueness_score)], quality.UNIQUENESS_SCHEMA)


def accuracy_score(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extreme outliers and unexpected negatives per numeric column, and the accuracy score."""
    return spark.createDataFrame(quality.accuracy_rows(_scan(spark, data_dir, "Accuracy")), quality.ACCURACY_SCHEMA)


def freshness_score(spark: SparkSession, data_dir: str) -> DataFrame:
    """Age of the latest value of each timestamp column and the freshness score."""
    return spark.createDataFrame(quality.freshness_rows(_scan(spark, data_dir, "Freshness")), quality.FRESHNESS_SCHEMA)


def quality_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """The five dimension scores of the sales table and their weighted overall score."""
    return quality.quality_report(read_table(spark, data_dir, "transactions"), AS_OF)


def table_quality_scan(spark: SparkSession, data_dir: str) -> DataFrame:
    """Dimension and overall scores of every input table, for a quality dashboard."""
    from concurrent.futures import ThreadPoolExecutor

    # Each table's scan is a few small jobs; running several at once keeps the cluster busy.
    with ThreadPoolExecutor(max_workers=4) as pool:
        scans = list(pool.map(lambda t: (t, quality.scan_quality(read_table(spark, data_dir, t), AS_OF)), SCANNED_TABLES))
    rows = [(t, name, score) for t, scan in scans for name, score in scan.scores().items()]
    return spark.createDataFrame(rows, "table_name string, name string, score int")


# ---------------------------------------------------------------------------
# Cross-check SQL (DuckDB dialect), generated from the declared table schemas.
# Kinds: s = string, n = 32/64-bit number, t = date or timestamp, o = other.

TABLE_SCHEMAS = {
    "transactions": [
        ("transaction_id", "s"), ("date", "s"), ("customer_id", "s"), ("product_id", "s"), ("quantity", "n"),
        ("unit_price", "n"), ("total", "n"), ("payment_method", "s"), ("store_location", "s"), ("salesperson", "s"),
        ("notes", "s"), ("source_file", "s"), ("received_at", "t"),
    ],
    "reviews": [(c, "s") for c in ["review_id", "product_id", "customer_name", "email", "rating", "review_text", "date", "language"]],
    "catalog": [("product_id", "s"), ("name", "s"), ("category", "s"), ("price", "n"), ("description", "s"), ("sku", "s")],
    "upload_lines": [("file_id", "n"), ("path", "s"), ("line_no", "n"), ("line", "s")],
    "inventory_pages": [("fetch_id", "n"), ("endpoint", "s"), ("page", "n"), ("fetched_at", "t"), ("status", "n"), ("body", "s")],
    "invoice_scans": [("scan_id", "n"), ("path", "s"), ("modified_at", "t"), ("content", "o")],
    "passengers": [
        ("passenger_id", "n"), ("survived", "n"), ("pclass", "n"), ("name", "s"), ("sex", "s"), ("age", "n"),
        ("sibsp", "n"), ("parch", "n"), ("ticket", "s"), ("fare", "n"), ("cabin", "s"), ("embarked", "s"),
    ],
    "model_calls": [
        ("call_id", "n"), ("provider", "s"), ("model", "s"), ("task", "s"), ("request_key", "s"), ("input_tokens", "n"),
        ("output_tokens", "n"), ("cost_usd", "n"), ("latency_ms", "n"), ("cache_hit", "o"), ("error", "s"), ("called_at", "t"),
    ],
    "price_list": [("provider", "s"), ("model_prefix", "s"), ("input_per_million", "n"), ("output_per_million", "n")],
    "portal_pages": [("page_id", "n"), ("url", "s"), ("fetched_at", "t"), ("html", "s")],
}

_WS_SQL = "(" + " || ".join(f"chr({ord(c)})" for c in WHITESPACE) + ")"
_AS_OF_SQL = "TIMESTAMP '2026-12-31 00:00:00'"


def _q(c: str) -> str:
    return '"' + c + '"'


def _dimension_ctes(table: str, p: str) -> str:
    """CTEs ``{p}comp``, ``{p}cons``, ``{p}uniq``, ``{p}acc``, ``{p}fresh`` for one table."""
    cols = TABLE_SCHEMAS[table]
    strs = [c for c, k in cols if k == "s"]
    nums = [c for c, k in cols if k == "n"]
    temps = [c for c, k in cols if k == "t"]
    null_terms = " + ".join(f"count(*) FILTER (WHERE {_q(c)} IS NULL)" for c, _ in cols)
    comp = (
        f"{p}comp AS (SELECT CASE WHEN count(*) = 0 THEN 100 ELSE "
        f"CAST(floor((1 - ({null_terms}) / (count(*) * {len(cols)}.0)) * 100) AS INTEGER) END AS score FROM {table})"
    )
    cons_parts = []
    for c in strs:
        qc = _q(c)
        cons_parts.append(
            f"SELECT '{c}' AS col, count({qc}) AS n, count(*) FILTER (WHERE regexp_matches({qc}, '[A-Z]')) AS up, "
            f"count(*) FILTER (WHERE regexp_matches({qc}, '[a-z]')) AS low, "
            f"count(*) FILTER (WHERE {qc} <> trim({qc}, {_WS_SQL})) AS pad FROM {table}"
        )
    cons_src = " UNION ALL ".join(cons_parts) if cons_parts else "SELECT NULL AS col, 0 AS n, 0 AS up, 0 AS low, 0 AS pad WHERE false"
    cons = (
        f"{p}consc AS ({cons_src}), "
        f"{p}consd AS (SELECT col, (up > 0 AND low > 0 AND up < 0.9 * n) AS mixed, pad, "
        f"CAST((up > 0 AND low > 0 AND up < 0.9 * n) AS INTEGER) + CAST(pad > 0 AS INTEGER) AS issues FROM {p}consc WHERE n >= 2), "
        f"{p}cons AS (SELECT greatest(0, 100 - 10 * coalesce(sum(issues), 0)) AS score FROM {p}consd)"
    )
    uniq = (
        f"{p}uniq AS (SELECT CASE WHEN (SELECT count(*) FROM {table}) = 0 THEN 100 ELSE "
        f"CAST(floor((SELECT count(*) FROM (SELECT DISTINCT * FROM {table})) / (SELECT count(*) FROM {table}) * 100) AS INTEGER) END AS score)"
    )
    acc_parts = []
    for c in nums:
        v = f"CAST({_q(c)} AS DOUBLE)"
        clean = f"{v} IS NOT NULL AND NOT isnan({v})"
        neg = any(w in c.lower() for w in quality.NEGATIVE_NAME_WORDS)
        acc_parts.append(
            f"SELECT '{c}' AS col, count(*) FILTER (WHERE {clean}) AS n, "
            f"count(*) FILTER (WHERE {clean} AND s.sd > 0 AND abs({v} - s.m) / s.sd > 5) AS extreme, "
            + (f"count(*) FILTER (WHERE {clean} AND {v} < 0)" if neg else "0")
            + f" AS negatives FROM {table}, (SELECT avg({v}) AS m, stddev_samp({v}) AS sd FROM {table} WHERE {clean}) s"
        )
    acc_src = " UNION ALL ".join(acc_parts) if acc_parts else "SELECT NULL AS col, 0 AS n, 0 AS extreme, 0 AS negatives WHERE false"
    acc = (
        f"{p}accc AS ({acc_src}), "
        f"{p}accd AS (SELECT col, extreme, negatives, CAST(extreme > 0 AS INTEGER) + CAST(negatives > 0 AS INTEGER) AS issues FROM {p}accc WHERE n >= 5), "
        f"{p}acc AS (SELECT greatest(0, 100 - 15 * coalesce(sum(issues), 0)) AS score FROM {p}accd)"
    )
    fresh_parts = [
        f"SELECT '{c}' AS col, CAST(max({_q(c)}) AS TIMESTAMP) AS latest FROM {table}" for c in temps
    ]
    fresh_src = " UNION ALL ".join(fresh_parts) if fresh_parts else "SELECT NULL AS col, NULL::TIMESTAMP AS latest WHERE false"
    fresh = (
        f"{p}freshc AS ({fresh_src}), "
        f"{p}freshd AS (SELECT col, latest, CAST(floor((epoch({_AS_OF_SQL}) - epoch(latest)) / 86400) AS BIGINT) AS age_days FROM {p}freshc WHERE latest IS NOT NULL), "
        f"{p}freshs AS (SELECT col, latest, age_days, CASE WHEN age_days > 365 THEN 40 WHEN age_days > 90 THEN 70 ELSE 100 END AS column_score FROM {p}freshd), "
        f"{p}fresh AS (SELECT CASE WHEN {len(temps)} = 0 THEN 50 ELSE coalesce(min(column_score), 100) END AS score FROM {p}freshs)"
    )
    return ", ".join([comp, cons, uniq, acc, fresh])


def _report_select(p: str, prefix_cols: str = "") -> str:
    overall = (
        f"CAST(floor(0.25 * (SELECT score FROM {p}comp) + 0.20 * (SELECT score FROM {p}cons) + 0.20 * (SELECT score FROM {p}uniq)"
        f" + 0.25 * (SELECT score FROM {p}acc) + 0.10 * (SELECT score FROM {p}fresh)) AS INTEGER)"
    )
    parts = [
        f"SELECT {prefix_cols}'Completeness' AS name, CAST((SELECT score FROM {p}comp) AS INTEGER) AS score",
        f"SELECT {prefix_cols}'Consistency', CAST((SELECT score FROM {p}cons) AS INTEGER)",
        f"SELECT {prefix_cols}'Uniqueness', CAST((SELECT score FROM {p}uniq) AS INTEGER)",
        f"SELECT {prefix_cols}'Accuracy', CAST((SELECT score FROM {p}acc) AS INTEGER)",
        f"SELECT {prefix_cols}'Freshness', CAST((SELECT score FROM {p}fresh) AS INTEGER)",
        f"SELECT {prefix_cols}'Overall', {overall}",
    ]
    return " UNION ALL ".join(parts)


_TX = "WITH " + _dimension_ctes("transactions", "") + " "

COMPLETENESS_SCORE_SQL = _TX + (
    "SELECT col AS \"column\", null_count, CAST(NULL AS INTEGER) AS score FROM ("
    + " UNION ALL ".join(
        f"SELECT '{c}' AS col, count(*) FILTER (WHERE {_q(c)} IS NULL) AS null_count FROM transactions"
        for c, _ in TABLE_SCHEMAS["transactions"]
    )
    + ") WHERE null_count > 0 UNION ALL SELECT '*', (SELECT "
    + " + ".join(f"count(*) FILTER (WHERE {_q(c)} IS NULL)" for c, _ in TABLE_SCHEMAS["transactions"])
    + " FROM transactions), (SELECT score FROM comp)"
)

CONSISTENCY_SCORE_SQL = _TX + (
    "SELECT col AS \"column\", mixed AS mixed_case, pad AS padded_values, CAST(issues AS INTEGER) AS issues, CAST(NULL AS INTEGER) AS score FROM consd "
    "UNION ALL SELECT '*', NULL, NULL, CAST((SELECT coalesce(sum(issues), 0) FROM consd) AS INTEGER), CAST((SELECT score FROM cons) AS INTEGER)"
)

UNIQUENESS_SCORE_SQL = """
SELECT count(*) AS rows, (SELECT count(*) FROM (SELECT DISTINCT * FROM transactions)) AS distinct_rows,
       count(*) - (SELECT count(*) FROM (SELECT DISTINCT * FROM transactions)) AS duplicate_rows,
       CASE WHEN count(*) = 0 THEN 100 ELSE CAST(floor((SELECT count(*) FROM (SELECT DISTINCT * FROM transactions)) / count(*) * 100) AS INTEGER) END AS score
FROM transactions
"""

ACCURACY_SCORE_SQL = _TX + (
    "SELECT col AS \"column\", extreme, negatives, CAST(issues AS INTEGER) AS issues, CAST(NULL AS INTEGER) AS score FROM accd "
    "UNION ALL SELECT '*', NULL, NULL, CAST((SELECT coalesce(sum(issues), 0) FROM accd) AS INTEGER), CAST((SELECT score FROM acc) AS INTEGER)"
)

FRESHNESS_SCORE_SQL = _TX + (
    "SELECT col AS \"column\", latest, age_days, column_score FROM freshs "
    "UNION ALL SELECT '*', NULL, NULL, CAST((SELECT score FROM fresh) AS INTEGER)"
)

QUALITY_REPORT_SQL = _TX + _report_select("")

TABLE_QUALITY_SCAN_SQL = (
    "WITH "
    + ", ".join(_dimension_ctes(t, f"t{i}_") for i, t in enumerate(SCANNED_TABLES))
    + " "
    + " UNION ALL ".join(_report_select(f"t{i}_", f"'{t}' AS table_name, ") for i, t in enumerate(SCANNED_TABLES))
)

_REVIEW_SCORES = " UNION ALL ".join(
    f"SELECT 100"
    f" - CASE WHEN p.np > 50 THEN 30 WHEN p.np > 20 THEN 15 WHEN p.np > 5 THEN 5 ELSE 0 END"
    f" - CASE WHEN p.up < 1 AND p.n > 100 THEN 10 ELSE 0 END AS score FROM ("
    f"SELECT count(*) AS n, CASE WHEN count(*) = 0 THEN 0 ELSE 100.0 * count(*) FILTER (WHERE {_q(c)} IS NULL) / count(*) END AS np,"
    f" CASE WHEN count(*) = 0 THEN 0 ELSE 100.0 * (count(DISTINCT {_q(c)}) + CAST(count(*) FILTER (WHERE {_q(c)} IS NULL) > 0 AS INTEGER)) / count(*) END AS up"
    f" FROM reviews) p"
    for c, _ in TABLE_SCHEMAS["reviews"]
)

DATASET_PROFILE_SQL = f"""
SELECT 'reviews' AS dataset_name, (SELECT count(*) FROM reviews) AS row_count, {len(TABLE_SCHEMAS['reviews'])} AS column_count,
       CAST(floor(avg(score)) AS INTEGER) AS overall_quality_score, '' AS summary,
       CAST([] AS VARCHAR[]) AS relationships, CAST([] AS VARCHAR[]) AS recommendations
FROM ({_REVIEW_SCORES})
"""
