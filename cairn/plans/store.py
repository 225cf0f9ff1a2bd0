"""Jobs over the wide-column store (``store_cells``) and its mutation batches
(``cell_mutations``): current-cell scans, table migration, joins across tables
and versioned store updates."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cairn.functions.binary import utf8_text
from cairn.operators import cells as ops
from cairn.plans.common import materialize, output_dir, sql_date_parts
from cairn.session import durable
from cairn.sources.sinks import list_versions, replace_table, write_new_version
from cairn.sources.tables import read_table


def _cells(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "store_cells")


def scan_current_cells(spark: SparkSession, data_dir: str) -> DataFrame:
    return ops.scan_current(_cells(spark, data_dir))


# Output folder names of the migrated tables.
TARGET_TABLES = {"client": "clients", "magasin": "stores", "categorie": "categories",
                 "produit": "products", "vente": "sales"}


def _migrate(spark: SparkSession, data_dir: str, table: str, out_dir: str | None) -> DataFrame:
    out = output_dir(spark, out_dir, f"migrate_{TARGET_TABLES[table]}")
    return replace_table(ops.decoded_table(_cells(spark, data_dir), table), f"{out}/{TARGET_TABLES[table]}")


def migrate_clients(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    return _migrate(spark, data_dir, "client", out_dir)


def migrate_stores(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    return _migrate(spark, data_dir, "magasin", out_dir)


def migrate_categories(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    return _migrate(spark, data_dir, "categorie", out_dir)


def migrate_products(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    return _migrate(spark, data_dir, "produit", out_dir)


def migrate_sales(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    return _migrate(spark, data_dir, "vente", out_dir)


def migrate_store_tables(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """Drops and recreates the five fixed-schema tables below ``out_dir`` and
    returns the number of rows written per source table."""
    out = output_dir(spark, out_dir, "migrate_store_tables")
    cells = materialize(_cells(spark, data_dir).where(F.col("family") == ops.DATA_FAMILY), f"{out}/_cells")
    counts = []
    for table, target in TARGET_TABLES.items():
        written = replace_table(ops.decoded_table(cells, table), f"{out}/{target}")
        counts.append(written.agg(F.lit(table).alias("table_name"), F.count(F.lit(1)).alias("n_rows")))
    res = counts[0]
    for c in counts[1:]:
        res = res.unionByName(c)
    return res


def _tables(spark: SparkSession, data_dir: str) -> tuple[DataFrame, DataFrame, DataFrame]:
    cells = _cells(spark, data_dir)
    return (ops.decoded_table(cells, "vente"), ops.decoded_table(cells, "produit"),
            ops.decoded_table(cells, "categorie"))


def sales_count_by_category(spark: SparkSession, data_dir: str) -> DataFrame:
    return ops.sales_count_by_category(*_tables(spark, data_dir))


def denormalize_sales(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """Writes the enriched sale table to ``<out>/sales_enriched`` (a new table,
    never over its input) and returns it."""
    out = output_dir(spark, out_dir, "denormalize_sales")
    return replace_table(ops.denormalize_sales(*_tables(spark, data_dir)), f"{out}/sales_enriched")


def denormalized_category_counts(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """Counts per category name read from the stored enriched table: the count
    itself needs no join."""
    enriched = denormalize_sales(spark, data_dir, out_dir)
    return ops.category_counts(enriched)


def store_revenue_report(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """Sales, unpriced sales and revenue in cents per shop and year, written to ``<out>/report``."""
    out = output_dir(spark, out_dir, "store_revenue_report")
    cells = _cells(spark, data_dir)
    tables = [ops.decoded_table(cells, table) for table in ("vente", "produit", "magasin")]
    return materialize(ops.revenue_by_shop(*tables), f"{out}/report")


def check_store_tables(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every value that would be lost or wrong after a migration, with its problem."""
    return ops.check_tables(_cells(spark, data_dir))


def sync_migrated_tables(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """Brings the migrated tables up to date with the batch of mutations and returns the rows that changed.

    The tables are versioned below ``<out>/<table>``; where there is none yet, the store as it was
    is migrated first. Only rows that the batch names are migrated again: their ids are taken out of the
    latest version and put back as they are now, in a new version. Ids are compared as decoded text, so that
    row keys which decode alike are replaced together.
    """
    out = output_dir(spark, out_dir, "sync_migrated_tables")
    cells, muts = _cells(spark, data_dir), read_table(spark, data_dir, "cell_mutations")
    named = muts.select("table_name", utf8_text(F.col("row_key")).alias("row_id")).distinct()
    touched = durable(cells.withColumn("row_id", utf8_text(F.col("row_key"))).join(named, ["table_name", "row_id"], "left_semi"))
    before = ops.migrated_rows(ops.current_cells(touched))
    after = durable(ops.migrated_rows(ops.apply_mutations(touched, muts)))
    changes = materialize(ops.changed_rows(before, after), f"{out}/changes")
    for table, target in TARGET_TABLES.items():
        id_column, columns = ops.TABLE_SPECS[table]
        if not list_versions(spark, f"{out}/{target}"):
            write_new_version(ops.decoded_table(cells, table), f"{out}/{target}")
        latest = spark.read.parquet(f"{out}/{target}/v{list_versions(spark, f'{out}/{target}')[-1]}")
        gone = named.where(F.col("table_name") == table).select(F.col("row_id").alias(id_column))
        fresh = after.where(F.col("table_name") == table) \
            .select(F.col("row_id").alias(id_column), *[F.try_element_at("columns", F.lit(c)).alias(c) for c in columns])
        write_new_version(latest.join(gone, id_column, "left_anti").unionByName(fresh), f"{out}/{target}")
    return changes


def _apply(spark: SparkSession, data_dir: str, kinds: tuple[str, ...] | None) -> DataFrame:
    muts = read_table(spark, data_dir, "cell_mutations")
    if kinds:
        muts = muts.where(F.col("op").isin(*kinds))
    return ops.apply_mutations(_cells(spark, data_dir), muts)


def put_cells(spark: SparkSession, data_dir: str) -> DataFrame:
    return _apply(spark, data_dir, ("put",))


def delete_cells(spark: SparkSession, data_dir: str) -> DataFrame:
    return _apply(spark, data_dir, ("delete",))


def append_cells(spark: SparkSession, data_dir: str) -> DataFrame:
    return _apply(spark, data_dir, ("append",))


def increment_cells(spark: SparkSession, data_dir: str) -> DataFrame:
    return _apply(spark, data_dir, ("increment",))


def apply_mutations(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """Applies the whole mixed batch and writes the store as the next version
    under ``<out>/store``."""
    out = output_dir(spark, out_dir, "apply_mutations")
    _, res = write_new_version(_apply(spark, data_dir, None), f"{out}/store")
    return res


_CUR_SQL = """_cur AS (SELECT table_name, row_key, family, qualifier, value, version_ts FROM (
    SELECT *, row_number() OVER (PARTITION BY table_name, row_key, family, qualifier ORDER BY version_ts DESC) AS r
    FROM store_cells) WHERE r = 1)"""

SCAN_CURRENT_CELLS_SQL = f"""WITH {_CUR_SQL}
SELECT table_name, row_key, qualifier, value, version_ts FROM _cur WHERE family = 'defaultcf'"""

_DATA_SQL = _CUR_SQL + """,
  _data AS (SELECT table_name, row_key, qualifier, value FROM _cur WHERE family = 'defaultcf')"""


def _pivot_sql(table: str, id_col: str, quals: list[str]) -> str:
    cols = ", ".join(f"max(CASE WHEN qualifier = '{q}' THEN decode(value) END) AS {q}" for q in quals)
    return f"SELECT decode(row_key) AS {id_col}, {cols} FROM _data WHERE table_name = '{table}' GROUP BY row_key"


MIGRATE_STORES_SQL = f"WITH {_DATA_SQL} " + _pivot_sql("magasin", "idmag", ["adresse"])
MIGRATE_CATEGORIES_SQL = f"WITH {_DATA_SQL} " + _pivot_sql("categorie", "idcat", ["designation"])
MIGRATE_PRODUCTS_SQL = f"WITH {_DATA_SQL} " + _pivot_sql("produit", "idproduit", ["designation", "prix", "categorie"])
MIGRATE_SALES_SQL = f"WITH {_DATA_SQL} " + _pivot_sql("vente", "idvente", ["client", "produit", "magasin", "date"])

MIGRATE_STORE_TABLES_SQL = f"""WITH {_DATA_SQL}
SELECT table_name, count(DISTINCT row_key)::BIGINT AS n_rows FROM _data
WHERE table_name IN ('client', 'magasin', 'categorie', 'produit', 'vente') GROUP BY table_name"""

_TABLES_SQL = f"""{_DATA_SQL},
  v AS ({_pivot_sql("vente", "idvente", ["produit"])}),
  p AS ({_pivot_sql("produit", "idproduit", ["categorie"])}),
  c AS ({_pivot_sql("categorie", "idcat", ["designation"])})"""

SALES_COUNT_BY_CATEGORY_SQL = f"""WITH {_TABLES_SQL}
SELECT c.idcat, c.designation, count(v.idvente)::BIGINT AS n_sales
FROM c LEFT JOIN p ON p.categorie = c.idcat LEFT JOIN v ON v.produit = p.idproduit
GROUP BY c.idcat, c.designation"""

DENORMALIZE_SALES_SQL = f"""WITH {_TABLES_SQL}
SELECT v.idvente, v.produit, p.categorie AS category_id, c.designation AS category
FROM v LEFT JOIN p ON v.produit = p.idproduit LEFT JOIN c ON p.categorie = c.idcat"""

DENORMALIZED_CATEGORY_COUNTS_SQL = f"""SELECT category, count(*)::BIGINT AS n_sales
FROM ({DENORMALIZE_SALES_SQL}) GROUP BY category"""

STORE_REVENUE_REPORT_SQL = f"""WITH {_DATA_SQL},
  v AS ({_pivot_sql("vente", "idvente", ["produit", "magasin", "date"])}),
  p AS ({_pivot_sql("produit", "idproduit", ["prix"])}),
  m AS ({_pivot_sql("magasin", "idmag", ["adresse"])}),
  c AS (SELECT idproduit, CASE WHEN regexp_full_match(prix, '[0-9]+([.,][0-9]{{1,2}})?')
                               THEN round(replace(prix, ',', '.')::DECIMAL(30, 2) * 100)::BIGINT END AS cents FROM p),
  s AS (SELECT v.magasin AS idmag, ({sql_date_parts('v.date')}).year AS year, cents FROM v LEFT JOIN c ON v.produit = c.idproduit)
SELECT s.idmag, m.adresse, year, count(*)::BIGINT AS n_sales, count(*) FILTER (WHERE cents IS NULL)::BIGINT AS n_unpriced,
       coalesce(sum(cents), 0)::BIGINT AS revenue_cents
FROM s LEFT JOIN m ON s.idmag = m.idmag GROUP BY s.idmag, m.adresse, year"""
