"""Wide-column store tables held as cells
``(table_name, row_key, family, qualifier, value, version_ts)``.

A cell's current value is its version with the largest ``version_ts``. Cells
pivot into fixed-schema records per table, and batches of mutations
``(seq, op, table_name, row_key, family, qualifier, value, delta)`` apply to
the current store in ``seq`` order. Parquet files are immutable, so every
update produces a new table instead of changing one in place.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from cairn.functions.binary import be_bytes_to_long, long_to_be_bytes, utf8_text
from cairn.functions.parse import log_date, price_to_cents

ROW = ["table_name", "row_key"]
CELL = [*ROW, "family", "qualifier"]
DATA_FAMILY = "defaultcf"
MUTATION_KINDS = ("put", "delete", "append", "increment")

# Qualifiers copied into the fixed-schema tables, per source table: the
# output id column (from the row key) and the value columns, as text.
TABLE_SPECS: dict[str, tuple[str, list[str]]] = {
    "client": ("idclient", ["nom", "prenom"]),
    "magasin": ("idmag", ["adresse"]),
    "categorie": ("idcat", ["designation"]),
    "produit": ("idproduit", ["designation", "prix", "categorie"]),
    "vente": ("idvente", ["client", "produit", "magasin", "date"]),
}


def current_cells(cells: DataFrame) -> DataFrame:
    """Per cell (all families), the value and time of its latest version."""
    latest = cells.groupBy(*CELL).agg(F.max_by(F.struct("value", "version_ts"), "version_ts").alias("c"))
    return latest.select(*CELL, "c.value", "c.version_ts")


def scan_current(cells: DataFrame, family: str = DATA_FAMILY) -> DataFrame:
    """The current version of every cell of one family."""
    cur = current_cells(cells.where(F.col("family") == family))
    return cur.select("table_name", "row_key", "qualifier", "value", "version_ts")


def cells_to_rows(cells: DataFrame, table: str, qualifiers: list[str], family: str = DATA_FAMILY) -> DataFrame:
    """Pivots one table's cells to ``(row_key, <qualifier>...)`` of current bytes.

    Version choice and pivot are one aggregation per row key: for each wanted
    qualifier, ``max_by(value, version_ts)`` over that qualifier's versions.
    Rows with any cell of the family appear, with nulls for missing cells.
    """
    rows = cells.where((F.col("table_name") == table) & (F.col("family") == family))
    aggs = [
        F.max_by("value", F.when(F.col("qualifier") == q, F.col("version_ts"))).alias(q) for q in qualifiers
    ]
    return rows.groupBy("row_key").agg(*aggs)


def decoded_table(cells: DataFrame, table: str) -> DataFrame:
    """A fixed-schema text table: the id is the decoded row key, every column
    the decoded current cell (invalid UTF-8 replaced, never failing)."""
    id_col, quals = TABLE_SPECS[table]
    raw = cells_to_rows(cells, table, quals)
    return raw.select(utf8_text(F.col("row_key")).alias(id_col), *[utf8_text(F.col(q)).alias(q) for q in quals])


def sales_count_by_category(sales: DataFrame, products: DataFrame, categories: DataFrame) -> DataFrame:
    """Sales per category id, through product rows; 0 for categories without
    sales. Sales are counted per product before joining, so a hot product is
    one row in the join."""
    per_product = sales.where(F.col("produit").isNotNull()).groupBy("produit").agg(F.count(F.lit(1)).alias("n"))
    per_cat = per_product.join(products.select(F.col("idproduit").alias("produit"), "categorie"), "produit") \
        .groupBy("categorie").agg(F.sum("n").alias("n"))
    return categories.select("idcat", "designation").join(
        per_cat.withColumnRenamed("categorie", "idcat"), "idcat", "left"
    ).select("idcat", "designation", F.coalesce("n", F.lit(0)).cast("bigint").alias("n_sales"))


def denormalize_sales(sales: DataFrame, products: DataFrame, categories: DataFrame) -> DataFrame:
    """Every sale with its product's category id and the category's name
    (null when unmatched). Products get their category names first, so that sales
    are joined once, on the product; a product holding a large share of them is split by
    adaptive skew handling."""
    p = products.select(F.col("idproduit").alias("produit"), F.col("categorie").alias("category_id"))
    c = categories.select(F.col("idcat").alias("category_id"), F.col("designation").alias("category"))
    return sales.select("idvente", "produit").join(p.join(c, "category_id", "left"), "produit", "left") \
        .select("idvente", "produit", "category_id", "category")


def category_counts(enriched: DataFrame) -> DataFrame:
    """Sales per category name of an enriched sale table (null names form a row)."""
    return enriched.groupBy("category").agg(F.count(F.lit(1)).alias("n_sales"))


def revenue_by_shop(sales: DataFrame, products: DataFrame, shops: DataFrame) -> DataFrame:
    """Sales and revenue in cents per shop and year; a missing shop, or a date that is no real
    minute, forms its own group. Sales whose product has no readable price are counted as unpriced.

    Sales are counted per shop, year and product before the products are joined, so
    neither a hot product nor a hot shop is more than a few rows there.
    """
    date = log_date(F.col("date"), F.split("date", "_"))
    counted = sales.select(F.col("magasin").alias("idmag"), F.when(date["ts"].isNotNull(), date["year"]).alias("year"), "produit") \
        .groupBy("idmag", "year", "produit").agg(F.count(F.lit(1)).alias("n"))
    # Row keys that differ in invalid bytes only have one id; the id then stands for one of them.
    prices = products.groupBy(F.col("idproduit").alias("produit")).agg(price_to_cents(F.min("prix")).alias("cents"))
    addresses = shops.groupBy("idmag").agg(F.min("adresse").alias("adresse"))
    totals = counted.join(prices, "produit", "left").groupBy("idmag", "year").agg(
        F.sum("n").alias("n_sales"),
        F.coalesce(F.sum(F.when(F.col("cents").isNull(), F.col("n"))), F.lit(0)).alias("n_unpriced"),
        F.coalesce(F.sum(F.col("n") * F.col("cents")), F.lit(0)).alias("revenue_cents"),
    )
    return totals.join(addresses, "idmag", "left").select("idmag", "adresse", "year", "n_sales", "n_unpriced", "revenue_cents")


# ---------------------------------------------------------------- checks

# The columns to check per table, the id first, and the table that a column refers to.
CHECKED_COLUMNS: dict[str, list[str]] = {
    "client": ["idclient", "nom", "prenom"],
    "magasin": ["idmag", "adresse"],
    "categorie": ["idcat", "designation"],
    "produit": ["idprod", "designation", "prix", "categorie"],
    "vente": ["idvente", "client", "produit", "magasin", "date"],
}
REFERENCES = {("vente", "client"), ("vente", "produit"), ("vente", "magasin"), ("produit", "categorie")}


def check_tables(cells: DataFrame) -> DataFrame:
    """Every missing, unreadable or dangling value of the store's tables, with the first
    rule that it breaks: ``missing``, ``invalid_text``, ``wrong_id``, ``unknown_row``, ``bad_price``, ``bad_date``.

    References are reduced to distinct keys before they meet the tables' row keys, and only
    the dangling ones are joined back, so a product with very many sales is looked up once.
    """
    values = None
    for table, columns in CHECKED_COLUMNS.items():
        rows = cells_to_rows(cells, table, columns)
        each = [F.struct(F.lit(c).alias("qualifier"), F.col(c).alias("value"),
                         F.lit(c if (table, c) in REFERENCES else None).cast("string").alias("refers_to"),
                         F.lit(c == columns[0]).alias("is_id")) for c in columns]
        rows = rows.select(F.lit(table).alias("table_name"), "row_key", F.inline(F.array(*each)))
        values = rows if values is None else values.unionByName(rows)
    keys = cells.where(F.col("family") == DATA_FAMILY).select(F.col("table_name").alias("refers_to"), F.col("row_key").alias("value"))
    named = values.where("refers_to IS NOT NULL AND value IS NOT NULL").select("refers_to", "value").distinct()
    dangling = named.join(keys, ["refers_to", "value"], "left_anti").withColumn("dangling", F.lit(True))
    text = utf8_text(F.col("value"))
    problem = (
        F.when(F.col("value").isNull(), "missing")
        .when(~F.is_valid_utf8(F.col("value").cast("string")), "invalid_text")
        .when(F.col("is_id") & (F.col("value") != F.col("row_key")), "wrong_id")
        .when(F.col("dangling"), "unknown_row")
        .when((F.col("qualifier") == "prix") & ~text.rlike(r"^[0-9]+([.,][0-9]{1,2})?\z"), "bad_price")
        .when((F.col("qualifier") == "date") & log_date(text, F.split(text, "_"))["ts"].isNull(), "bad_date")
    )
    return values.join(dangling, ["refers_to", "value"], "left") \
        .select("table_name", "row_key", "qualifier", problem.alias("problem"), "value").where("problem IS NOT NULL")


# ---------------------------------------------------------------- mutations

def _checked(mutations: DataFrame) -> DataFrame:
    """Mutations, after failing on any kind other than the four known ones.

    The check is its own small job (it stops at the first offending row): a
    check inside the plan would be skipped, because each branch of the plan
    only reads the rows of its own kind.
    """
    bad = mutations.where(~F.col("op").isin(*MUTATION_KINDS) | F.col("op").isNull()).select("op").limit(1).collect()
    if bad:
        raise ValueError(f"unknown mutation kind: {bad[0]['op']!r}")
    return mutations


def _row_deletes(deletes: DataFrame) -> DataFrame:
    """Deletes as one row per row key: ``_whole``, the latest delete of the whole row, and maps from
    families and from (family, qualifier) to their latest deletes.

    A null family deletes the whole row, whatever the qualifier says; a family with a null
    qualifier deletes the family.
    """
    whole, family = F.col("family").isNull(), F.col("qualifier").isNull()
    latest = deletes.groupBy(*CELL).agg(F.max("seq").alias("seq"))

    def entries(cond: Column, key: Column) -> Column:
        return F.map_from_entries(F.collect_list(F.when(cond, F.struct(key.alias("k"), F.col("seq")))))

    return latest.groupBy(*ROW).agg(
        F.max(F.when(whole, F.col("seq"))).alias("_whole"),
        entries(~whole & family, F.col("family")).alias("_families"),
        entries(~whole & ~family, F.struct("family", "qualifier")).alias("_cells"),
    )


def _with_delete(rows: DataFrame, row_deletes: DataFrame) -> DataFrame:
    """Adds ``del_seq``, the latest delete that covers each cell, or null."""
    covering = F.greatest(
        F.col("_whole"),
        F.try_element_at("_families", F.col("family")),
        F.try_element_at("_cells", F.struct("family", "qualifier")),
    )
    return rows.join(row_deletes, ROW, "left").withColumn("del_seq", covering).drop("_whole", "_families", "_cells")


def apply_mutations(cells: DataFrame, mutations: DataFrame) -> DataFrame:
    """Applies mutations to the current values of the store's ``cells`` (all versions) in ``seq``
    order; returns ``(table_name, row_key, family, qualifier, value)`` of every cell present afterwards.

    put sets a cell; delete removes cells (see :func:`_row_deletes`); append adds bytes to the end
    (missing starts empty); increment adds ``delta`` to an 8-byte big-endian counter (missing is 0). Unknown
    kinds, appends mixed with increments on one cell, and increments of a value that is not 8 bytes fail the job.

    The batch is settled on its own first: per cell, its last put that no later delete covers, and
    the appends or increments since. The store is then dealt once, by row key, and meets the settled
    changes in the aggregation that picks its current values, and the deletes in a join on the same key.

    A put, append or increment that does not name a whole cell (null family or qualifier) addresses
    nothing and is skipped. A null put or append value counts as empty bytes and a null
    increment as 0, as the store would write them.
    """
    m = _checked(mutations)
    deletes = _row_deletes(m.where(F.col("op") == "delete"))
    changes = m.where((F.col("op") != "delete") & F.col("family").isNotNull() & F.col("qualifier").isNotNull()).select(
        "seq", "op", *CELL, F.coalesce("value", F.lit(b"")).alias("value"), F.coalesce("delta", F.lit(0)).alias("delta")
    )
    changes = _with_delete(changes, deletes)
    stands = F.col("del_seq").isNull() | (F.col("seq") > F.col("del_seq"))
    puts = changes.where((F.col("op") == "put") & stands) \
        .groupBy(*CELL).agg(F.max("seq").alias("put_seq"), F.max_by("value", "seq").alias("put_value"))
    since = stands & (F.col("put_seq").isNull() | (F.col("seq") > F.col("put_seq")))
    folded = changes.where(F.col("op") != "put").join(puts.drop("put_value"), CELL, "left").withColumn("since", since).groupBy(*CELL).agg(
        (F.bool_or(F.col("op") == "append") & F.bool_or(F.col("op") == "increment")).alias("conflict"),
        F.expr("listagg(CASE WHEN since AND op = 'append' THEN value END) WITHIN GROUP (ORDER BY seq)").alias("app"),
        F.sum(F.when(F.col("since") & (F.col("op") == "increment"), F.col("delta"))).alias("inc"),
    )
    settled = puts.join(folded, CELL, "full").select(*CELL, F.struct("put_seq", "put_value", "conflict", "app", "inc").alias("change"))

    stored = cells.select(*CELL, F.struct("version_ts", "value").alias("stored"))
    state = stored.unionByName(settled, allowMissingColumns=True).repartition(*ROW).groupBy(*CELL).agg(
        F.max_by("stored.value", "stored.version_ts").alias("stored"), F.any_value("change", ignoreNulls=True).alias("change")
    )
    state = _with_delete(state, deletes).select(*CELL, "stored", "change.*", "del_seq")
    base = F.when(F.col("put_seq").isNotNull(), F.col("put_value")).when(F.col("del_seq").isNull(), F.col("stored"))
    state = state.withColumn("base", F.when(
        F.col("conflict"), F.raise_error(F.lit("appends and increments on one cell"))).otherwise(base))
    counter = F.when(
        F.octet_length("base") != 8, F.raise_error(F.lit("increment of a cell that is not an 8-byte counter"))
    ).otherwise(F.coalesce(be_bytes_to_long(F.col("base")), F.lit(0)))
    value = (
        F.when(F.col("inc").isNotNull(), long_to_be_bytes(counter + F.col("inc")))
        .when(F.col("app").isNotNull(), F.concat(F.coalesce("base", F.lit(b"")), F.col("app")))
        .otherwise(F.col("base"))
    )
    return state.select(*CELL, value.alias("value")).where(F.col("value").isNotNull())


def migrated_rows(cells: DataFrame) -> DataFrame:
    """The fixed-schema rows of all tables in one frame: ``(table_name, row_key, row_id, columns)``,
    with the copied columns as a map from name to text (absent when missing)."""
    quals = F.create_map(*[F.lit(x) for t, (_, qs) in TABLE_SPECS.items() for x in (t, F.array(*[F.lit(q) for q in qs]))])
    rows = cells.where((F.col("family") == DATA_FAMILY) & F.col("table_name").isin(*TABLE_SPECS))
    copied = F.when(F.array_contains(quals[F.col("table_name")], F.col("qualifier")), F.struct("qualifier", utf8_text(F.col("value"))))
    return rows.groupBy(*ROW).agg(F.map_from_entries(F.array_sort(F.collect_list(copied))).alias("columns")) \
        .select(*ROW, utf8_text(F.col("row_key")).alias("row_id"), "columns")


def changed_rows(before: DataFrame, after: DataFrame) -> DataFrame:
    """Rows of :func:`migrated_rows` that were ``inserted``, ``deleted`` or ``updated``."""
    entries = [F.map_entries(x["columns"]).alias("columns") for x in (before, after)]
    old, new = before.select(*ROW, entries[0]).alias("old"), after.select(*ROW, entries[1]).alias("new")
    change = F.when(F.col("old.columns").isNull(), "inserted").when(F.col("new.columns").isNull(), "deleted") \
        .when(F.col("old.columns") != F.col("new.columns"), "updated")
    return old.join(new, ROW, "full").select(*ROW, change.alias("change")).where("change IS NOT NULL")
