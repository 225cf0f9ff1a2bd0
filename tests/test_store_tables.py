"""Checks of the wide-column store before a migration, and keeping migrated tables up to date."""

from __future__ import annotations

import os

import pytest
from pyspark.sql import functions as F

from cairn.operators import cells as ops
from cairn.plans import store

from .builders import folder, ts
from .helpers import multiset

T1, T2 = ts("2020-01-01"), ts("2020-01-02")


def cell(table, key, qualifier, value, at=T1, family="defaultcf"):
    return (table, key, family, qualifier, value, at)


def test_every_problem_is_named_once(spark):
    rows = [
        cell("client", b"C1", "idclient", b"C1"), cell("client", b"C1", "nom", b"\xff"), cell("client", b"C1", "prenom", b"Ann"),
        cell("magasin", b"M1", "idmag", b"M2"), cell("magasin", b"M1", "idmag", b"M1", T2), cell("magasin", b"M1", "adresse", b""),
        cell("categorie", b"K", "idcat", b"k"), cell("categorie", b"K", "designation", b"x"),
        cell("produit", b"P", "idprod", b"P"), cell("produit", b"P", "designation", b"x"), cell("produit", b"P", "prix", b"1,505"),
        cell("produit", b"P", "categorie", b"K"),
        cell("produit", b"Q", "stock", b"1"), cell("produit", b"R", "prix", b"2", family="oldcf"),
        cell("vente", b"V", "idvente", b"V"), cell("vente", b"V", "client", b"C9"), cell("vente", b"V", "produit", b"R"),
        cell("vente", b"V", "magasin", b"M1"), cell("vente", b"V", "date", b"31_2_2020_1_1\n"),
    ]
    found = {(r.table_name, bytes(r.row_key), r.qualifier): r.problem
             for r in store.check_store_tables(spark, folder(spark, {"store_cells": rows})).collect()}
    assert found == {
        ("client", b"C1", "nom"): "invalid_text", ("categorie", b"K", "idcat"): "wrong_id", ("produit", b"P", "prix"): "bad_price",
        ("vente", b"V", "client"): "unknown_row", ("vente", b"V", "produit"): "unknown_row", ("vente", b"V", "date"): "bad_date",
        **{("produit", b"Q", q): "missing" for q in ("idprod", "designation", "prix", "categorie")},
    }


@pytest.mark.parametrize("which", ["sf0.01", "odd"])
def test_synced_tables_equal_a_fresh_migration(spark, data_root, which, out_dir):
    data_dir = os.path.join(data_root, which)
    changes = {(r.table_name, bytes(r.row_key)): r.change for r in store.sync_migrated_tables(spark, data_dir, out_dir).collect()}
    after = store.apply_mutations(spark, data_dir).withColumn("version_ts", F.lit(T1))
    before = spark.read.parquet(f"{data_dir}/store_cells.parquet")
    expected = {}
    for table, target in store.TARGET_TABLES.items():
        latest = spark.read.parquet(f"{out_dir}/{target}/v2")
        fresh = ops.decoded_table(after, table)
        assert latest.columns == fresh.columns
        assert multiset(latest.collect()) == multiset(fresh.collect())
        qualifiers = ops.TABLE_SPECS[table][1]
        old, new = ({bytes(r[0]): tuple(None if v is None else bytes(v).decode("utf-8", "replace") for v in r[1:])
                     for r in ops.cells_to_rows(c, table, qualifiers).collect()} for c in (before, after))
        for key in old.keys() | new.keys():
            if old.get(key) != new.get(key):
                expected[table, key] = "inserted" if key not in old else "deleted" if key not in new else "updated"
    assert changes == expected and len(expected) > 10


def test_a_delete_without_a_family_removes_the_row(spark):
    cells = [cell("client", b"C1", "nom", b"a"), cell("client", b"C1", "prenom", b"b"), cell("client", b"C2", "nom", b"c")]
    d = folder(spark, {"store_cells": cells, "cell_mutations": [(1, "delete", "client", b"C1", None, "nom", None, None)]})
    assert [bytes(r.row_key) for r in store.delete_cells(spark, d).collect()] == [b"C2"]
