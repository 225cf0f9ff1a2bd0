"""Worked examples and the edge cases of the semantic rules,
on small tables built here. The four sentences of the letter count are a known
example with a known total; the other values are made up for the tests."""

from __future__ import annotations

import time

import pytest
from pyspark.errors import PythonException
from pyspark.sql import functions as F

from cairn.operators import catalogue as cat
from cairn.operators import cells, linalg, vectors
from cairn.operators.ordering import is_sorted
from cairn.plans import catalogue, matrices, search, store
from cairn.streaming import points, topics
from cairn.streaming.ordered import read_progress, with_lateness, write_progress
from cairn.streaming.runner import BatchTables

from .builders import folder, lines, ts

CATALOGUE = [("lantern", 14.25), ("kayak", 612.0), ("stool", 48.5), ("pencil", 0.75), ("kettle", 31.0)]


def _price_log(items, start=1):
    return [(start + i, p, v, ts("2025-01-01 00:00:00")) for i, (p, v) in enumerate(items)]


def test_weighted_average_example_and_true_mean(spark):
    df = spark.createDataFrame([(7.0, 1), (3.0, 4), (6.0, 5)], "v double, w bigint")
    assert cat.weighted_average(df, "v", "w").first()["avg"] == 4.9
    df2 = spark.createDataFrame([(1.5, 3), (4.5, 3)], "v double, w bigint")
    assert cat.weighted_average(df2, "v", "w").first()["avg"] == 3.0


def test_sortedness_examples(spark):
    df = spark.createDataFrame([([-7, 0, 2, 31],), ([5, 8, 1],), ([],), ([1],), ([2, 2],)], "v array<bigint>")
    got = df.select(is_sorted(F.col("v"), True).alias("a"), is_sorted(F.col("v"), False).alias("d")).collect()
    assert [(r.a, r.d) for r in got] == [(True, False), (False, False), (True, True), (True, True), (True, True)]


def test_catalogue_examples(spark):
    d = folder(spark, {"price_list": _price_log(CATALOGUE)})
    in_range = {r.product for r in catalogue.products_in_price_range(spark, d, 5.0, 100.0).collect()}
    assert in_range == {"lantern", "stool", "kettle"}
    halves = {r.product: (r.old_price, r.price) for r in catalogue.apply_discount(spark, d, 50).collect()}
    assert all(new == old / 2 for old, new in halves.values())
    assert {r.price for r in catalogue.apply_discount(spark, folder(spark, {"price_list": _price_log(
        [("x", 60.0)])}), 25).collect()} == {45.0}
    current = cat.current_catalogue(spark.read.parquet(f"{d}/price_list.parquet"))
    req = spark.createDataFrame([("anvil",), ("kettle",)], "product string")
    removed = cat.remove_products(current, spark.createDataFrame([("kettle",), ("nothing",)], "product string"))
    got = {r.product: r.price for r in cat.lookup_prices(removed, req).collect()}
    assert got == {"anvil": -1.0, "kettle": -1.0}


def test_catalogue_removal_and_last_write(spark):
    log = _price_log([("a", 1.0), ("b", 2.0), ("a", 3.0), ("b", None), (" a", 9.0), ("c", 0.0)])
    d = folder(spark, {"price_list": log})
    assert {(r.product, r.price) for r in catalogue.current_catalogue(spark, d).collect()} == \
        {("a", 3.0), (" a", 9.0), ("c", 0.0)}
    assert {(r.product, r.price) for r in catalogue.upsert_products(spark, d).collect()} == \
        {("a", 3.0), ("b", 2.0), (" a", 9.0), ("c", 0.0)}
    assert {r.product for r in catalogue.remove_products(spark, d).collect()} == {"a", " a", "c"}


def test_catalogue_versions_in_batches(spark, out_dir):
    log = _price_log([("a", 1.0), ("b", 2.0), ("a", None), ("c", 5.0), ("b", 7.0)])
    first = folder(spark, {"price_list": log[:3]})
    whole = folder(spark, {"price_list": log})
    catalogue.current_catalogue(spark, first, out_dir)
    res = catalogue.current_catalogue(spark, whole, out_dir)
    assert {(r.product, r.price) for r in res.collect()} == {("b", 7.0), ("c", 5.0)}
    again = catalogue.current_catalogue(spark, whole, out_dir)
    assert sorted(again.collect()) == sorted(res.collect())


def test_vector_examples(spark):
    x = spark.createDataFrame([(1, [5, 0, -3]), (2, [3, 7]), (3, [8, 6])], "vec_id bigint, vec array<bigint>")
    y = spark.createDataFrame([(1, [6, 2, 9]), (2, [-2, 10]), (3, [4])], "vec_id bigint, vec array<bigint>")
    sums, bad = vectors.add(vectors.paired(x, y))
    assert {r.vec_id: r.vec for r in sums.collect()}[1] == [11, 2, 6]
    assert [r.vec_id for r in bad.collect()] == [3]
    rows = {r.k: r.row for r in vectors.outer_products(vectors.paired(x, y)).where("vec_id = 2").collect()}
    assert rows == {0: [-6, 30], 1: [-14, 70]}


def test_compare_vectors_nulls(spark):
    x = spark.createDataFrame([(1, [1, None]), (2, None), (3, [1]), (4, [])], "vec_id bigint, vec array<bigint>")
    y = spark.createDataFrame([(1, [1, None]), (2, None), (3, [1, 2]), (5, [])], "vec_id bigint, vec array<bigint>")
    got = {r.vec_id: r.equal for r in vectors.compare(x, y).collect()}
    assert got == {1: True, 2: False, 3: False, 4: False, 5: False}


def test_matrix_from_rows_example(spark):
    d = folder(spark, {"matrix_lines": [("m", 10, "20 21"), ("m", 20, "30 31"), ("m", 30, "40 41")]})
    ent = matrices.load_matrix(spark, d).collect()
    assert all(r.v == 20 + 10 * r.i + r.j for r in ent) and len(ent) == 6


def test_ragged_and_non_integer_matrices_are_rejected(spark, out_dir):
    d = folder(spark, {"matrix_lines": [("r", 0, "1 2"), ("r", 1, "3"), ("q", 0, "1 x"), ("ok", 5, " -1\t+2 ")]})
    ent = matrices.load_matrix(spark, d, out_dir)
    assert {(r.matrix_name, r.i, r.j, r.v) for r in ent.collect()} == {("ok", 0, 0, -1), ("ok", 0, 1, 2)}
    rejected = {r.matrix_name: r.reason for r in spark.read.parquet(f"{out_dir}/rejected").collect()}
    assert rejected == {"r": "ragged", "q": "non_integer"}


def test_matrix_equality_needs_every_cell(spark):
    a = spark.createDataFrame([(0, 0, 1), (0, 1, 2), (1, 0, 3), (1, 1, 4)], "i bigint, j bigint, v bigint")
    b = spark.createDataFrame([(0, 0, 1), (0, 1, 2), (1, 0, 9), (1, 1, 9)], "i bigint, j bigint, v bigint")
    assert linalg.equals(a, b).first()["equal"] is False
    assert linalg.equals(a, a).first()["equal"] is True


def test_product_transpose_identity(spark):
    import numpy as np

    rng = np.random.default_rng(20)
    ma, mb = rng.integers(-99, 99, (5, 3)), rng.integers(-99, 99, (3, 4))

    def ent(m):
        return spark.createDataFrame([(i, j, int(m[i, j])) for i in range(m.shape[0]) for j in range(m.shape[1])],
                                     "i bigint, j bigint, v bigint")

    ab = {(r.i, r.j): r.v for r in linalg.multiply(ent(ma), ent(mb)).collect()}
    assert ab == {(i, j): int((ma @ mb)[i, j]) for i in range(5) for j in range(4)}
    btat = {(r.i, r.j): r.v for r in linalg.multiply(linalg.transpose(ent(mb)), linalg.transpose(ent(ma))).collect()}
    assert btat == {(j, i): v for (i, j), v in ab.items()}


def test_gram_is_exact_or_fails(spark):
    rows = spark.createDataFrame([(0, [3_000_000_000, -1]), (1, [2, 5])], "i bigint, vals array<bigint>")
    assert {(r.i, r.j): r.v for r in linalg.gram(rows).collect()} == {
        (0, 0): 9_000_000_000_000_000_004, (0, 1): -2_999_999_990, (1, 0): -2_999_999_990, (1, 1): 26}
    with pytest.raises(PythonException, match="OverflowError"):
        linalg.gram(spark.createDataFrame([(0, [4_000_000_000])], "i bigint, vals array<bigint>")).collect()


def test_sales_are_joined_once(spark):
    sales = spark.createDataFrame([(1, 10), (2, 11), (3, 12), (4, None)], "idvente bigint, produit bigint")
    products = spark.createDataFrame([(10, 7), (11, 8)], "idproduit bigint, categorie bigint")
    names = spark.createDataFrame([(7, "tools")], "idcat bigint, designation string")
    got = sorted(tuple(r) for r in cells.denormalize_sales(sales, products, names).collect())
    assert got == [(1, 10, 7, "tools"), (2, 11, 8, None), (3, 12, None, None), (4, None, None, None)]


def test_stream_mark_ignores_the_machine_time_zone(spark, out_dir, monkeypatch):
    monkeypatch.setenv("TZ", "America/New_York")
    time.tzset()
    try:
        tables = BatchTables(spark, out_dir)
        # This hour comes twice on clocks in New York.
        rows = spark.sql("SELECT 1L AS arrival_seq, timestamp_micros(1793514600000000) AS ts")
        assert write_progress(tables, 0, rows, (None, None)) == 1793514600000000
        assert read_progress(tables, 1) == (1, 1793514600000000)
        late = with_lateness(spark.sql("SELECT 2L AS arrival_seq, timestamp_micros(1793511000000000 - x) AS ts FROM VALUES (0), (1) t(x)").where("unix_micros(ts) < 1793511000000000"), 1793514600000000, 3600)
        assert late.first().late
    finally:
        monkeypatch.undo()
        time.tzset()


def test_ranks_do_not_depend_on_partitioning(spark):
    from cairn.operators.ordering import with_row_index

    df = spark.range(0, 5000).select((F.col("id") % 97).alias("k"), F.col("id"))
    a = with_row_index(df, ["k", "id"], "pos", n_partitions=3).collect()
    b = with_row_index(df, ["k", "id"], "pos", n_partitions=17).collect()
    assert sorted(a) == sorted(b)
    assert sorted(r.pos for r in a) == list(range(5000))


def test_search_slots(spark):
    d = folder(spark, {"search_lines": lines(
        "1_3_2020_14_29 c1 b+b", "1_3_2021_14_30 c2 a+a", "2_3_2020_14_10 c3 +a++c+", "1_3_2020_14_10 c3 +")})
    half = {(r.hour, r.slot_start): (r.top_keyword, r.top_count, r.n_searches)
            for r in search.search_slot_summary(spark, d).collect()}
    assert half == {(14, 0): ("b", 2, 2), (14, 30): ("a", 2, 1)}
    hourly = search.search_slot_summary_hourly(spark, d).collect()
    assert [(r.top_keyword, r.top_count, r.n_searches) for r in hourly] == [("a", 3, 3)]
    kw = {r.keyword: (r.n, r.n_searches) for r in search.keyword_count(spark, d).collect()}
    assert kw == {"a": (3, 2), "b": (2, 1), "c": (1, 1)}


def test_store_joins_keep_unmatched(spark):
    t0 = ts("2026-01-01 00:00:00")

    def cell(t, rk, q, v):
        return (t, rk.encode(), "defaultcf", q, v.encode(), t0)

    d = folder(spark, {"store_cells": [
        cell("categorie", "C1", "designation", "Audio"), cell("categorie", "C2", "designation", "Empty"),
        cell("produit", "P1", "categorie", "C1"), cell("produit", "P2", "categorie", "C2"),
        cell("vente", "V1", "produit", "P1"), cell("vente", "V2", "produit", "PX"),
        cell("vente", "V3", "produit", "P1")]})
    counts = {r.idcat: r.n_sales for r in store.sales_count_by_category(spark, d).collect()}
    assert counts == {"C1": 2, "C2": 0}
    enriched = {r.idvente: r.category for r in store.denormalize_sales(spark, d).collect()}
    assert enriched == {"V1": "Audio", "V2": None, "V3": "Audio"}


def test_put_increment_delete_increment(spark):
    t0 = ts("2026-01-01 00:00:00")
    five = (5).to_bytes(8, "big")
    d = folder(spark, {
        "store_cells": [("produit", b"P1", "defaultcf", "designation", b"x", t0)],
        "cell_mutations": [
            (1, "put", "produit", b"P1", "defaultcf", "stock", five, None),
            (2, "increment", "produit", b"P1", "defaultcf", "stock", None, 2),
            (3, "delete", "produit", b"P1", None, None, None, None),
            (4, "increment", "produit", b"P1", "defaultcf", "stock", None, 3)]})
    rows = store.apply_mutations(spark, d).collect()
    assert [(r.qualifier, int.from_bytes(r.value, "big", signed=True)) for r in rows] == [("stock", 3)]


def test_unknown_mutation_kind_fails(spark):
    import pytest

    d = folder(spark, {"store_cells": [], "cell_mutations": [(1, "merge", "t", b"r", "f", "q", b"v", None)]})
    with pytest.raises(Exception, match="unknown mutation kind"):
        store.apply_mutations(spark, d).collect()


def test_smoothing_rule(spark):
    w = spark.createDataFrame([(ts("2026-03-02 00:00:00"), 4.0), (ts("2026-03-02 00:00:05"), 2.0),
                               (ts("2026-03-02 00:00:15"), 4.0)], "window_start timestamp, ratio double")
    assert [r.smoothed for r in points.smooth(w, None).orderBy("window_start").collect()] == [4.0, 3.0, 3.5]
    assert [r.smoothed for r in points.smooth(w, 2.0).orderBy("window_start").collect()] == [3.0, 2.5, 3.25]


def test_delivery_rules(spark):
    t = ts("2026-03-02 00:00:00")
    reqs = [(1, t, "publish", "news", "p", "1"), (2, t, "subscribe", "news", "s", None),
            (3, t, "publish", "news", "p", "3"), (4, t, "subscribe", "x", "s", None),
            (5, t, "publish", "x", "p", "a"), (6, t, "publish", "x", "p", "a"), (7, t, "publish", "x", "p", "b")]
    d = folder(spark, {"topic_log": reqs})
    got = {(r.topic, r.payload, r.first_seq) for r in topics.deliver_messages(spark, d).collect()}
    assert got == {("news", "3", 3), ("x", "a", 5), ("x", "b", 7)}


def test_join_counts_equal_denormalized_counts_on_clean_data(spark):
    t0 = ts("2026-01-01 00:00:00")

    def cell(t, rk, q, v):
        return (t, rk.encode(), "defaultcf", q, v.encode(), t0)

    cells = [cell("categorie", f"C{c}", "designation", f"cat{c}") for c in range(3)]
    cells += [cell("produit", f"P{p}", "categorie", f"C{p % 3}") for p in range(7)]
    cells += [cell("vente", f"V{v}", "produit", f"P{(v * v) % 7}") for v in range(50)]
    d = folder(spark, {"store_cells": cells})
    by_join = {r.designation: r.n_sales for r in store.sales_count_by_category(spark, d).collect()}
    by_table = {r.category: r.n_sales for r in store.denormalized_category_counts(spark, d).collect()}
    assert by_join == by_table


@pytest.mark.parametrize("in_order", [True, False])
def test_delivery_in_batches_matches_brute_force(spark, out_dir, in_order):
    """Each batch is a run of its own; out of order, the log's parts come shuffled, one of them twice."""
    import random

    rng = random.Random(7)
    t = ts("2026-03-02 00:00:00")
    reqs = []
    for seq in range(1, 400):
        if rng.random() < 0.15:
            reqs.append((seq, t, "subscribe", f"t{rng.randrange(3)}", f"c{rng.randrange(5)}", None))
        else:
            payload = None if rng.random() < 0.05 else f"p{rng.randrange(6)}"
            reqs.append((seq, t, "publish", f"t{rng.randrange(3)}", f"c{rng.randrange(5)}", payload))
    since = {}
    for seq, _, kind, topic, client, _ in reqs:
        if kind == "subscribe":
            since[(client, topic)] = seq
    expected = {}
    for seq, _, kind, topic, _, payload in reqs:
        if kind != "publish" or payload is None:
            continue
        for (client, top), start in since.items():
            if top == topic and seq > start:
                key = (client, topic, payload)
                expected[key] = min(expected.get(key, seq), seq)
    schema = "seq bigint, ts timestamp, kind string, topic string, client string, payload string"
    parts = [reqs[lo:lo + 90] for lo in range(0, len(reqs), 90)]
    if not in_order:
        parts = [parts[k] for k in (3, 0, 4, 1, 0, 2)]
    for part in parts:
        spark.createDataFrame(part, schema).coalesce(1).write.mode("append").parquet(f"{out_dir}/in/topic_log.parquet")
        found = topics.deliver_messages(spark, f"{out_dir}/in", f"{out_dir}/out")
    assert {(r.subscriber, r.topic, r.payload): r.first_seq for r in found.collect()} == expected
