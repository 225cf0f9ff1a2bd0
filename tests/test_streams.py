"""Stream jobs: a run split by a stop gives the same tables as one run, and
the stream results agree with their batch statements."""

from __future__ import annotations

import os
import shutil
import tempfile

import pyarrow.parquet as pq
import pytest

from cairn.streaming import points, posts, topics

from .helpers import duck, multiset


def _split_copy(src_dir: str, table: str, order: str, parts: int) -> tuple[str, list[str]]:
    """A folder whose ``table`` is a directory of ``parts`` files in arrival order,
    plus the part files kept aside to be added later."""
    t = pq.read_table(os.path.join(src_dir, f"{table}.parquet")).sort_by(order)
    d = tempfile.mkdtemp(prefix="cairn-stream-")
    os.makedirs(os.path.join(d, f"{table}.parquet"))
    aside = tempfile.mkdtemp(prefix="cairn-parts-")
    n = t.num_rows
    files = []
    for k in range(parts):
        lo, hi = k * n // parts, (k + 1) * n // parts
        f = os.path.join(aside, f"part-{k:03d}.parquet")
        pq.write_table(t.slice(lo, hi - lo), f)
        files.append(f)
    return d, files


def _add(d: str, table: str, f: str) -> None:
    shutil.copy(f, os.path.join(d, f"{table}.parquet", os.path.basename(f)))


CASES = [
    ("post_stream", "arrival_seq", posts.ingest_post_stream, posts.INGEST_POST_STREAM_SQL),
    ("post_stream", "arrival_seq", posts.extract_hashtags, posts.EXTRACT_HASHTAGS_SQL),
    ("post_stream", "arrival_seq", posts.hashtag_counts_sliding, posts.HASHTAG_COUNTS_SLIDING_SQL),
    ("post_stream", "arrival_seq", posts.trending_tumbling, posts.TRENDING_TUMBLING_SQL),
    ("post_stream", "arrival_seq", posts.rising_hashtags, posts.RISING_HASHTAGS_SQL),
    ("point_stream", "arrival_seq", points.stream_points, points.STREAM_POINTS_SQL),
    ("point_stream", "arrival_seq", points.windowed_hit_ratio, points.WINDOWED_HIT_RATIO_SQL),
    ("point_stream", "arrival_seq", points.smoothed_hit_ratio, points.SMOOTHED_HIT_RATIO_SQL),
    ("topic_log", "seq", topics.latest_by_topic, topics.LATEST_BY_TOPIC_SQL),
    ("topic_log", "seq", topics.deliver_messages, topics.DELIVER_MESSAGES_SQL),
]


@pytest.mark.parametrize("table,order,job,sql", CASES, ids=[c[2].__name__ for c in CASES])
def test_stop_and_resume_matches_one_run(spark, tiny, out_dir, table, order, job, sql):
    d, files = _split_copy(tiny, table, order, 3)
    _add(d, table, files[0])
    job(spark, d, out_dir, max_files_per_trigger=1)
    for f in files[1:]:
        _add(d, table, f)
    resumed = job(spark, d, out_dir, max_files_per_trigger=1)
    # A rerun with nothing new changes nothing.
    again = job(spark, d, out_dir, max_files_per_trigger=1)
    expected = duck(tiny).sql(sql).fetchall()
    assert multiset(resumed.collect()) == multiset(expected)
    assert multiset(again.collect()) == multiset(expected)


def test_late_rows_leave_windows_but_stay_in_totals(spark, out_dir):
    from .builders import folder, ts

    # Made-up posts: the third arrives 90 minutes behind the latest earlier arrival,
    # the fourth only 30 minutes behind; the last repeats an arrival (a redelivery).
    rows = [
        (1, ts("2026-03-02 10:00:00"), "a", "#x hello"),
        (2, ts("2026-03-02 12:00:00"), "b", "#x #y"),
        (3, ts("2026-03-02 10:30:00"), "c", "#late"),
        (4, ts("2026-03-02 11:30:00"), "d", "#x"),
        (4, ts("2026-03-02 11:30:00"), "d", "#x"),
    ]
    d = folder(spark, {"post_stream": rows})
    tumbling = {(r.window_start, r.tag): r.n for r in posts.trending_tumbling(spark, d, f"{out_dir}/t").collect()}
    assert ("#late" not in {tag for _, tag in tumbling})
    assert tumbling[(ts("2026-03-02 11:30:00"), "#x")] == 1
    totals = {r.tag: r.n for r in posts.hashtag_totals(spark, d).collect()}
    assert totals == {"#x": 3, "#y": 1, "#late": 1}
    assert posts.ingest_post_stream(spark, d, f"{out_dir}/i").count() == 4
