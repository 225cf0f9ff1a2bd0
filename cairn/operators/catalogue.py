"""Price catalogue as a keyed table ``(product, price)`` maintained from a change
log ``(change_id, product, price, changed_at)`` in which a null price removes the
product. Products are exact text: case and spaces matter.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cairn.operators.ordering import with_neighbour

CHANGE_COLUMNS = ["product", "price", "change_id", "changed_at"]


def _latest(changes: DataFrame) -> DataFrame:
    """Per product, the change with the largest ``change_id`` (one aggregation)."""
    last = changes.groupBy("product").agg(
        F.max_by(F.struct("price", "change_id", "changed_at"), "change_id").alias("c")
    )
    return last.select("product", "c.price", "c.change_id", "c.changed_at")


def current_catalogue(changes: DataFrame, base: DataFrame | None = None) -> DataFrame:
    """Applies ordered changes to ``base`` (an earlier result of this function,
    or nothing): the last change per product wins and a null price removes it.

    Applying a log in ordered batches gives the same table as applying it at
    once, because a batch's changes all come after the base's.
    """
    rows = changes.select(*CHANGE_COLUMNS)
    if base is not None:
        rows = base.select(*CHANGE_COLUMNS).unionByName(rows)
    return _latest(rows).where(F.col("price").isNotNull())


def price_history(changes: DataFrame) -> DataFrame:
    """One row per price with the time from which and until which it was in force.

    A price ends with the product's next change, be it a removal or the same price
    again; it is open (``valid_to`` null) when none follows. Changes are spread by product and
    order, so that a product with very many of them is worked on by several tasks.
    """
    rows = with_neighbour(changes.select(*CHANGE_COLUMNS), ["product", "change_id"], ["product", "changed_at"], "_next", ahead=True)
    end = F.when(F.col("_next.product") == F.col("product"), F.col("_next.changed_at"))
    return rows.where(F.col("price").isNotNull()) \
        .select("product", "price", "change_id", F.col("changed_at").alias("valid_from"), end.alias("valid_to"))


def upsert_products(changes: DataFrame) -> DataFrame:
    """Inserts and replacements only: per product, its latest non-null price."""
    return _latest(changes.where(F.col("price").isNotNull()).select(*CHANGE_COLUMNS))


def remove_products(catalogue: DataFrame, keys: DataFrame) -> DataFrame:
    """Deletes every product named in ``keys``; unknown names change nothing."""
    return catalogue.join(keys.select("product").distinct(), "product", "left_anti")


def products_in_range(catalogue: DataFrame, lo: float, hi: float) -> DataFrame:
    """Products with ``lo <= price <= hi``."""
    return catalogue.where(F.col("price").between(lo, hi))


def apply_discount(catalogue: DataFrame, pct: float) -> DataFrame:
    """Reprices every product: ``price * (100 - pct) / 100``, keeping ``old_price``."""
    return catalogue.select(
        "product",
        F.col("price").alias("old_price"),
        (F.col("price") * (100 - pct) / 100).alias("price"),
    )


def lookup_prices(catalogue: DataFrame, requested: DataFrame, missing: float = -1.0) -> DataFrame:
    """Prices each requested product; ``missing`` when absent or removed."""
    wanted = requested.select("product").distinct()
    return wanted.join(catalogue.select("product", "price"), "product", "left").select(
        "product", F.coalesce(F.col("price"), F.lit(missing)).alias("price")
    )


def weighted_average(df: DataFrame, value: str, weight: str, by: list[str] | None = None,
                     name: str = "avg") -> DataFrame:
    """``sum(value * weight) / sum(weight)``, optionally per group; null when the
    weights sum to 0 or no row has a value."""
    kept = F.col(value).isNotNull()
    aggs = [
        F.try_divide(F.sum(F.col(value) * F.col(weight)), F.sum(F.when(kept, F.col(weight)))).alias(name),
        F.coalesce(F.sum(F.when(kept, F.col(weight))), F.lit(0)).cast("bigint").alias("n_weight"),
    ]
    return df.groupBy(*by).agg(*aggs) if by else df.agg(*aggs)


def weighted_average_price_by_category(catalogue: DataFrame, sales: DataFrame) -> DataFrame:
    """Per sales category, the catalogue price averaged with weights = sale
    lines per product. Sales are counted per (category, product) before the
    join, so the join sees one row per product and category."""
    w = sales.groupBy("category", "product").agg(F.count(F.lit(1)).alias("w"))
    priced = w.join(catalogue.select("product", "price"), "product", "left")
    return weighted_average(priced, "price", "w", ["category"], "avg_price")
