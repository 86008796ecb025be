"""Lookup joins, distributions and model-usage accounting."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from lustra.operators import relational
from lustra.sources.tables import read_table

CATALOG_LOOKUP_COLUMNS = ["name", "category", "description"]


def catalog_lookup_join(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every sales row with its product's name, category and description."""
    tx = read_table(spark, data_dir, "transactions")
    catalog = read_table(spark, data_dir, "catalog")
    return relational.lookup_join(tx, catalog, "product_id", CATALOG_LOOKUP_COLUMNS)


def value_distribution(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rows per payment method as stored, largest first."""
    return relational.value_distribution(read_table(spark, data_dir, "transactions"), "payment_method")


def usage_rollup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Successful model calls, tokens, cost and mean latency per provider and in total."""
    return relational.usage_rollup(read_table(spark, data_dir, "model_calls"))


def call_pricing(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every logged call priced by the longest matching model prefix of its provider."""
    return relational.price_calls(read_table(spark, data_dir, "model_calls"), read_table(spark, data_dir, "price_list"))


def call_cost_reconciliation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Logged cost of model calls against their cost by the price list, per provider and model."""
    return relational.reconcile_costs(read_table(spark, data_dir, "model_calls"), read_table(spark, data_dir, "price_list"))


def catalog_price_drift(spark: SparkSession, data_dir: str) -> DataFrame:
    """Products whose catalog entries disagree on the price, or that were sold at another price."""
    return relational.price_drift(read_table(spark, data_dir, "catalog"), read_table(spark, data_dir, "transactions"))


CATALOG_LOOKUP_JOIN_SQL = """
WITH c AS (
  SELECT product_id, name, category, description,
         row_number() OVER (PARTITION BY product_id ORDER BY name NULLS FIRST, category NULLS FIRST, description NULLS FIRST) AS rn
  FROM catalog
)
SELECT t.*, c.name, c.category, c.description
FROM transactions t LEFT JOIN c ON t.product_id = c.product_id AND c.rn = 1
"""

VALUE_DISTRIBUTION_SQL = """
SELECT payment_method AS value, count(*) AS count,
       CAST(row_number() OVER (ORDER BY count(*) DESC, payment_method ASC NULLS LAST) AS INTEGER) AS rank
FROM transactions GROUP BY payment_method
"""

USAGE_ROLLUP_SQL = """
WITH ok AS (SELECT * FROM model_calls WHERE error IS NULL)
SELECT provider, count(*) AS calls, CAST(sum(input_tokens) AS BIGINT) AS input_tokens,
       CAST(sum(output_tokens) AS BIGINT) AS output_tokens, coalesce(sum(cost_usd), 0.0) AS cost_usd,
       avg(latency_ms) AS avg_latency_ms
FROM ok GROUP BY provider
UNION ALL
SELECT '*', count(*), CAST(coalesce(sum(input_tokens), 0) AS BIGINT), CAST(coalesce(sum(output_tokens), 0) AS BIGINT),
       coalesce(sum(cost_usd), 0.0), coalesce(avg(latency_ms), 0.0)
FROM ok
"""

CALL_PRICING_SQL = """
WITH p AS (SELECT DISTINCT provider, model_prefix, input_per_million, output_per_million FROM price_list),
m AS (
  SELECT c.call_id, c.model, c.cache_hit, c.input_tokens, c.output_tokens,
         p.model_prefix, p.input_per_million, p.output_per_million,
         row_number() OVER (PARTITION BY c.call_id
                            ORDER BY length(p.model_prefix) DESC NULLS LAST, p.input_per_million DESC, p.output_per_million DESC) AS rn
  FROM model_calls c LEFT JOIN p ON c.provider = p.provider AND starts_with(c.model, p.model_prefix)
)
SELECT call_id, model, model_prefix AS matched_prefix,
       CASE WHEN model_prefix IS NULL THEN NULL
            WHEN cache_hit THEN 0.0
            ELSE (input_tokens * input_per_million + output_tokens * output_per_million) / 1000000.0 END AS priced_cost_usd
FROM m WHERE rn = 1
"""

CALL_COST_RECONCILIATION_SQL = f"""
WITH priced AS ({CALL_PRICING_SQL})
SELECT c.provider, c.model, count(*) AS calls, count(*) - count(c.cost_usd) AS calls_without_cost,
       coalesce(sum(c.cost_usd), 0.0) AS logged_usd, sum(p.priced_cost_usd) AS listed_usd,
       round(coalesce(sum(c.cost_usd), 0.0) - sum(p.priced_cost_usd), 8) AS difference_usd
FROM (SELECT DISTINCT * FROM model_calls WHERE error IS NULL) c JOIN priced p USING (call_id)
GROUP BY c.provider, c.model
"""

CATALOG_PRICE_DRIFT_SQL = """
WITH listed AS (
  SELECT product_id, count(DISTINCT price) AS n, min(price) AS low, max(price) AS high
  FROM catalog WHERE product_id IS NOT NULL GROUP BY product_id
),
off AS (
  SELECT product_id, count(DISTINCT transaction_id) AS n, min(unit_price) AS low, max(unit_price) AS high
  FROM transactions t
  WHERE unit_price IS NOT NULL AND product_id IN (SELECT product_id FROM listed)
    AND NOT EXISTS (SELECT 1 FROM catalog c WHERE c.product_id = t.product_id AND c.price = t.unit_price)
  GROUP BY product_id
)
SELECT l.product_id, l.n AS catalog_prices, l.low AS min_catalog_price, l.high AS max_catalog_price,
       coalesce(o.n, 0) AS off_catalog_transactions, o.low AS min_off_price, o.high AS max_off_price
FROM listed l LEFT JOIN off o USING (product_id)
WHERE l.n > 1 OR o.product_id IS NOT NULL
"""
