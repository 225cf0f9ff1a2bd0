"""Batches that come out of order, empty or twice lose nothing. All rows are made up."""

import datetime as dt

import pytest

from cairn.plans.catalogue import current_catalogue
from cairn.streaming import posts

POSTS = "arrival_seq bigint, ts timestamp, author string, value string"
CHANGES = "change_id bigint, product string, price double, changed_at timestamp"
WHEN = dt.datetime(2026, 3, 2)


def add(spark, folder, name, rows, schema, mode="append"):
    spark.createDataFrame(rows, schema).coalesce(1).write.mode(mode).parquet(f"{folder}/{name}.parquet")


def test_interleaved_files_lose_no_post(spark, out_dir):
    for batch in ([1, 2, 5, 6], [3, 4, 7, 8], [4, 8, 5]):
        add(spark, f"{out_dir}/in", "post_stream", [(i, WHEN, "a", f"#t{i}") for i in batch], POSTS)
        found = posts.ingest_post_stream(spark, f"{out_dir}/in", out_dir=f"{out_dir}/out")
    assert sorted(r.arrival_seq for r in found.collect()) == [*range(1, 9)]


def test_window_jobs_refuse_rows_out_of_order(spark, out_dir):
    add(spark, f"{out_dir}/in", "post_stream", [(i, WHEN, "a", "#t") for i in (1, 3)], POSTS)
    posts.trending_tumbling(spark, f"{out_dir}/in", out_dir=f"{out_dir}/out")
    add(spark, f"{out_dir}/in", "post_stream", [(2, WHEN, "a", "#t")], POSTS)
    with pytest.raises(Exception, match="deliver files in order"):
        posts.trending_tumbling(spark, f"{out_dir}/in", out_dir=f"{out_dir}/out")


def test_catalogue_keeps_changes_after_an_empty_batch(spark, out_dir):
    for rows in ([(1, "a", 1.0, WHEN)], [], [(2, "a", 2.0, WHEN), (3, "b", 3.0, WHEN)]):
        add(spark, f"{out_dir}/in", "price_list", rows, CHANGES, "overwrite")
        found = current_catalogue(spark, f"{out_dir}/in", f"{out_dir}/out")
    assert sorted((r.product, r.price) for r in found.collect()) == [("a", 2.0), ("b", 3.0)]
