"""Jobs over the price change log (``price_list``), some joined with the sales logs."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cairn.operators import catalogue as ops
from cairn.plans.common import SQL_SALES, materialize, output_dir
from cairn.sources import logs
from cairn.sources.sinks import list_versions, write_new_version
from cairn.sources.tables import read_table

CATALOGUE_SCHEMA = "product string, price double, change_id bigint, changed_at timestamp"


def _changes(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "price_list")


def _current(spark: SparkSession, data_dir: str) -> DataFrame:
    return ops.current_catalogue(_changes(spark, data_dir))


def current_catalogue(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """Merges the change log into the latest catalogue version at
    ``<out>/catalogue`` and writes the result as the next version.

    Only changes newer than the base version's largest change id are applied,
    so rerunning over the same log is idempotent. The version being read is
    never overwritten.
    """
    out = output_dir(spark, out_dir, "current_catalogue")
    base_dir = f"{out}/catalogue"
    versions = list_versions(spark, base_dir)
    changes = _changes(spark, data_dir)
    if versions:
        base = spark.read.schema(CATALOGUE_SCHEMA).parquet(f"{base_dir}/v{versions[-1]}")
        # The newest change folded into the base; removed products leave no row,
        # so the watermark is kept beside the table.
        mark = spark.read.parquet(f"{base_dir}/v{versions[-1]}_mark").first()["max_change_id"]
        newer = changes if mark is None else changes.where(F.col("change_id") > mark)
        merged = ops.current_catalogue(newer, base)
    else:
        mark = None
        merged = ops.current_catalogue(changes)
    # The mark never falls, and is there before the version that needs it: a version counts once it is whole.
    highest = F.greatest(F.max("change_id"), F.lit(mark).cast("bigint")).alias("max_change_id")
    changes.agg(highest).write.mode("overwrite").parquet(f"{base_dir}/v{versions[-1] + 1 if versions else 1}_mark")
    return write_new_version(merged, base_dir)[1]


def catalogue_price_history(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """When each product had which price, written to ``<out>/history``; a condition on
    ``valid_from`` and ``valid_to`` gives the catalogue of any moment."""
    out = output_dir(spark, out_dir, "catalogue_price_history")
    return materialize(ops.price_history(_changes(spark, data_dir)), f"{out}/history")


def products_in_price_range(spark: SparkSession, data_dir: str, lo: float = 5.0, hi: float = 100.0) -> DataFrame:
    return ops.products_in_range(_current(spark, data_dir), lo, hi).select("product", "price")


def apply_discount(spark: SparkSession, data_dir: str, pct: float = 20) -> DataFrame:
    return ops.apply_discount(_current(spark, data_dir), pct)


def lookup_prices(spark: SparkSession, data_dir: str) -> DataFrame:
    """Prices every product named in well-formed sales lines; -1.0 when unpriced."""
    sales = logs.load_sales(read_table(spark, data_dir, "sale_log"))
    return ops.lookup_prices(_current(spark, data_dir), sales)


def weighted_average_price_by_category(spark: SparkSession, data_dir: str) -> DataFrame:
    sales = logs.load_sales(read_table(spark, data_dir, "sale_log"))
    return ops.weighted_average_price_by_category(_current(spark, data_dir), sales)


def upsert_products(spark: SparkSession, data_dir: str) -> DataFrame:
    return ops.upsert_products(_changes(spark, data_dir))


def remove_products(spark: SparkSession, data_dir: str) -> DataFrame:
    """The upserted catalogue without every product that has a removal row."""
    changes = _changes(spark, data_dir)
    keys = changes.where(F.col("price").isNull())
    return ops.remove_products(ops.upsert_products(changes), keys).select("product", "price")


_CURRENT_SQL = """_cur AS (
    SELECT product, price, change_id, changed_at FROM (
      SELECT *, row_number() OVER (PARTITION BY product ORDER BY change_id DESC) AS r FROM price_list)
    WHERE r = 1 AND price IS NOT NULL)"""

CURRENT_CATALOGUE_SQL = f"WITH {_CURRENT_SQL} SELECT * FROM _cur"

PRODUCTS_IN_PRICE_RANGE_SQL = f"WITH {_CURRENT_SQL} SELECT product, price FROM _cur WHERE price BETWEEN 5.0 AND 100.0"

APPLY_DISCOUNT_SQL = f"WITH {_CURRENT_SQL} SELECT product, price AS old_price, price * (100 - 20) / 100 AS price FROM _cur"

LOOKUP_PRICES_SQL = f"""WITH {_CURRENT_SQL}, {SQL_SALES}
SELECT p.product, coalesce(c.price, -1.0) AS price
FROM (SELECT DISTINCT product FROM sales) p LEFT JOIN _cur c USING (product)"""

WEIGHTED_AVERAGE_PRICE_SQL = f"""WITH {_CURRENT_SQL}, {SQL_SALES},
  w AS (SELECT category, product, count(*) AS w FROM sales GROUP BY ALL)
SELECT category, sum(c.price * w) / sum(CASE WHEN c.price IS NOT NULL THEN w END) AS avg_price,
       coalesce(sum(CASE WHEN c.price IS NOT NULL THEN w END), 0)::BIGINT AS n_weight
FROM w LEFT JOIN _cur c USING (product) GROUP BY category"""

UPSERT_PRODUCTS_SQL = """SELECT product, price, change_id, changed_at FROM (
  SELECT *, row_number() OVER (PARTITION BY product ORDER BY change_id DESC) AS r
  FROM price_list WHERE price IS NOT NULL) WHERE r = 1"""

REMOVE_PRODUCTS_SQL = f"""SELECT product, price FROM ({UPSERT_PRODUCTS_SQL})
WHERE product NOT IN (SELECT product FROM price_list WHERE price IS NULL)"""

CATALOGUE_PRICE_HISTORY_SQL = """SELECT product, price, change_id, changed_at AS valid_from, next AS valid_to
FROM (SELECT *, lead(changed_at) OVER (PARTITION BY product ORDER BY change_id) AS next FROM price_list)
WHERE price IS NOT NULL"""
