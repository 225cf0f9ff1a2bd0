"""Jobs over the publish / subscribe request log (``topic_log``): the
subscriptions in force, the latest payload per topic and per-subscriber
delivery of distinct payloads."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from cairn.operators.ordering import carry_forward, ordered_partitions
from cairn.plans.common import output_dir
from cairn.session import durable
from cairn.sources.tables import read_table, stream_table
from cairn.streaming.runner import BatchTables, run_batches


def subscriptions(requests: DataFrame) -> DataFrame:
    """Per (client, topic): the seq of its latest subscribe and how many it sent."""
    subs = requests.where(F.col("kind") == "subscribe")
    return subs.groupBy("client", "topic").agg(F.max("seq").alias("since_seq"), F.count(F.lit(1)).alias("n_requests"))


def current_subscriptions(spark: SparkSession, data_dir: str) -> DataFrame:
    return subscriptions(read_table(spark, data_dir, "topic_log"))


LATEST_SCHEMA = "topic string, payload string, seq bigint, n_published bigint"


def latest_by_topic(spark: SparkSession, data_dir: str, out_dir: str | None = None,
                    max_files_per_trigger: int | None = None, continuous: bool = False) -> DataFrame:
    """Keeps each topic's latest publish (null payloads included) as streaming
    aggregation state. Each batch adds its changed topics to ``<out>/latest``; a
    topic's row with the most publishes is the one in force."""
    out = output_dir(spark, out_dir, "latest_by_topic")
    tables = BatchTables(spark, out)
    pubs = stream_table(spark, data_dir, "topic_log", max_files_per_trigger).where(F.col("kind") == "publish")
    agg = pubs.groupBy("topic").agg(
        F.max_by(F.struct("payload", "seq"), "seq").alias("last"), F.count(F.lit(1)).alias("n_published")
    ).select("topic", "last.payload", "last.seq", "n_published")
    run_batches(agg, lambda changed, batch_id: tables.write("latest", batch_id, changed), f"{out}/_checkpoint",
                once=not continuous, output_mode="update")
    newest = tables.all("latest", LATEST_SCHEMA).groupBy("topic") \
        .agg(F.max_by(F.struct("payload", "seq", "n_published"), "n_published").alias("last"))
    return newest.select("topic", "last.*")


SUB_STATE = "client string, topic string, since_seq bigint"
PUBLISH_SCHEMA = "topic string, payload string, seq bigint"
DELIVERY_SCHEMA = "subscriber string, topic string, payload string, first_seq bigint"


def fan_out(subs: DataFrame, pubs: DataFrame) -> DataFrame:
    """Every distinct payload published after a subscription's start, with its first seq.

    Publishes are not compared with every subscriber of their topic. In one ordered pass, which splits a
    hot topic over many tasks, each publish learns the latest start before it; repeats of a payload between
    two starts then merge. What is left of a payload serves the starts since its occurrence before, so that
    each subscriber meets it once. Starts before a topic's first publish count as one.
    """
    first = pubs.groupBy("topic").agg((F.min("seq") - 1).alias("_low"))
    starts = subs.join(first, "topic").select("client", "topic", F.greatest("since_seq", "_low").alias("start"))
    starts = durable(starts)
    marks = starts.select("topic", F.col("start").alias("seq")).distinct()
    events = pubs.withColumn("_mark", F.lit(False)).unionByName(marks.withColumn("_mark", F.lit(True)), True)
    # At one seq the publish comes first: a subscription gets only later ones.
    parts = ordered_partitions(events, ["topic", "seq", "_mark", "payload"])
    parts = parts.withColumn("_start", F.when(F.col("_mark"), F.struct(F.col("topic").alias("of"), F.col("seq").alias("start"))))
    placed = carry_forward(parts, "_start", "_latest").where(~F.col("_mark") & (F.col("_latest.of") == F.col("topic")))
    merged = placed.groupBy("topic", "payload", F.col("_latest.start").alias("_until")).agg(F.min("seq").alias("first_seq"))
    before = F.lag("_until").over(Window.partitionBy("topic", "payload").orderBy("_until"))
    served = merged.withColumn("_after", before)
    mine = (F.col("start") <= F.col("_until")) & (F.col("_after").isNull() | (F.col("start") > F.col("_after")))
    return starts.join(served, "topic").where(mine).select(F.col("client").alias("subscriber"), "topic", "payload", "first_seq")


def latest_starts(subscribed: DataFrame) -> DataFrame:
    return subscribed.groupBy("client", "topic").agg(F.max("since_seq").alias("since_seq"))


def deliver_messages(spark: SparkSession, data_dir: str, out_dir: str | None = None,
                     max_files_per_trigger: int | None = None, continuous: bool = False) -> DataFrame:
    """Streams the request log and delivers each distinct payload to the subscribers of its topic.

    Every batch adds its subscriptions, publishes and new deliveries to tables below ``out_dir``; none is
    rewritten, and a replayed batch replaces its own part. Requests may come in any order: a subscription that
    starts anew is served from the stored publishes after its start, of which there are none if the log comes in
    order. Deliveries from before a subscription's latest start don't count any more.
    """
    out = output_dir(spark, out_dir, "deliver_messages")
    tables = BatchTables(spark, out)

    def handle(batch: DataFrame, batch_id: int) -> None:
        subscribed = batch.where("kind = 'subscribe'").select("client", "topic", F.col("seq").alias("since_seq"))
        tables.write("subscribed", batch_id, latest_starts(subscribed))
        published = batch.where("kind = 'publish' and payload is not null").select("topic", "payload", "seq")
        tables.write("published", batch_id, published.distinct())
        known = latest_starts(tables.all("subscribed", SUB_STATE, before=batch_id))
        sent = tables.all("subscribed", SUB_STATE, only=batch_id).withColumnRenamed("since_seq", "_sent")
        both = durable(known.join(sent, ["client", "topic"], "full"))
        is_new = F.col("_sent").isNotNull() & (F.col("since_seq").isNull() | (F.col("_sent") > F.col("since_seq")))
        started = both.where(is_new).select("client", "topic", F.col("_sent").alias("since_seq"))
        steady = both.where(~is_new).select("client", "topic", "since_seq")
        fresh = spark.createDataFrame([], DELIVERY_SCHEMA)
        if not steady.isEmpty():
            fresh = fan_out(steady, tables.all("published", PUBLISH_SCHEMA, only=batch_id))
        low = started.agg(F.min("since_seq")).first()[0]
        if low is not None:
            history = tables.all("published", PUBLISH_SCHEMA, before=batch_id + 1).where(F.col("seq") > F.lit(low))
            fresh = fresh.unionByName(fan_out(started, history))
        tables.write("delivered", batch_id, fresh)

    run_batches(stream_table(spark, data_dir, "topic_log", max_files_per_trigger), handle, f"{out}/_checkpoint",
                once=not continuous)
    starts = latest_starts(tables.all("subscribed", SUB_STATE)).withColumnRenamed("client", "subscriber")
    valid = tables.all("delivered", DELIVERY_SCHEMA).join(starts, ["subscriber", "topic"]).where("first_seq > since_seq")
    return valid.groupBy("subscriber", "topic", "payload").agg(F.min("first_seq").alias("first_seq"))


CURRENT_SUBSCRIPTIONS_SQL = """SELECT client, topic, max(seq)::BIGINT AS since_seq, count(*)::BIGINT AS n_requests
FROM topic_log WHERE kind = 'subscribe' GROUP BY client, topic"""

LATEST_BY_TOPIC_SQL = """SELECT topic, payload, seq::BIGINT AS seq, n::BIGINT AS n_published FROM (
  SELECT topic, payload, seq, count(*) OVER (PARTITION BY topic) AS n,
         row_number() OVER (PARTITION BY topic ORDER BY seq DESC) AS r
  FROM topic_log WHERE kind = 'publish') WHERE r = 1"""

DELIVER_MESSAGES_SQL = """WITH s AS (SELECT client, topic, max(seq) AS since FROM topic_log WHERE kind = 'subscribe' GROUP BY ALL)
SELECT s.client AS subscriber, p.topic, p.payload, min(p.seq)::BIGINT AS first_seq
FROM topic_log p JOIN s ON p.topic = s.topic AND p.seq > s.since
WHERE p.kind = 'publish' AND p.payload IS NOT NULL GROUP BY ALL"""
