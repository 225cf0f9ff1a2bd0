"""Track recommendations from listening tastes learned by matrix factorization.

Each user's last played track is hidden from the learner, so that every run also measures
how often the recommendations find it, next to a plain popularity list.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.ml.recommendation import ALS, ALSModel
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cairn.operators.listening import active_listens
from cairn.operators.ordering import rank_rows, top_k_per_group, with_row_index
from cairn.session import durable

# Few factors keep tastes close to what many users share, which found the most hidden tracks.
FACTORS, ITERATIONS, REGULARIZATION, SEED = 4, 8, 0.1, 1
# Every user is compared with this many tracks first, those with the longest factor vectors.
FIRST = 4096
# The other tracks follow in groups of this size, each dealt out to this many parts of the users.
GROUP, SPREAD = 1024, 16


def split_last_played(listens: DataFrame) -> tuple[DataFrame, DataFrame]:
    """The played ``(user_id, track_id)`` pairs to learn from, and the hidden ones: the track of
    the last played line (by log file and line) of every user with two tracks or more."""
    pairs = durable(active_listens(listens).groupBy("user_id", "track_id").agg(F.max(F.struct("log_file", "line_no")).alias("last")))
    per_user = pairs.groupBy("user_id").agg(F.max_by("track_id", "last").alias("track_id"), F.count(F.lit(1)).alias("n"))
    hidden = durable(per_user.where("n > 1").select("user_id", "track_id"))
    return durable(pairs.select("user_id", "track_id").join(hidden, ["user_id", "track_id"], "left_anti")), hidden


def learn_tastes(pairs: DataFrame) -> tuple[ALSModel, DataFrame, DataFrame]:
    """A factor model of the pairs, and the numbers by which it knows users and tracks."""
    users = with_row_index(pairs.select("user_id").distinct(), ["user_id"], "user").withColumn("user", F.col("user").cast("int"))
    tracks = with_row_index(pairs.select("track_id").distinct(), ["track_id"], "track").withColumn("track", F.col("track").cast("int"))
    learner = ALS(rank=FACTORS, maxIter=ITERATIONS, regParam=REGULARIZATION, implicitPrefs=True, seed=SEED,
                  userCol="user", itemCol="track", ratingCol="played")
    numbered = pairs.join(users, "user_id").join(tracks, "track_id").select("user", "track", F.lit(1.0).alias("played"))
    return learner.fit(numbered), users, tracks


def _best_new(tracks: np.ndarray, factors: np.ndarray, k: int):
    """For ``mapInPandas`` over ``(user, features, heard)``: each user's ``k`` best of the given tracks, which are in
    ascending order, without those heard. Of equal ratings the smaller track numbers are taken."""
    def best(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            for start in range(0, len(batch), 1000):
                part = batch.iloc[start:start + 1000]
                tastes = np.stack(part["features"].to_numpy()).astype(np.float32)
                ratings = np.zeros((len(part), len(tracks)), np.float32)
                # Added factor by factor, as in the other ratings, so that both round alike.
                for taste, factor in zip(tastes.T, factors.T, strict=True):
                    ratings += taste[:, None] * factor
                for row, heard in zip(ratings, part["heard"], strict=True):
                    if heard is not None:
                        row[np.searchsorted(tracks, heard)] = -np.inf
                least = np.partition(ratings, -k, axis=1)[:, [-k]] if k < len(tracks) else np.float32(-np.inf)
                above, equal = ratings > least, ratings == least
                room = k - above.sum(axis=1, keepdims=True)
                user, track = np.nonzero((above | equal & (equal.cumsum(axis=1) <= room)) & (ratings > -np.inf))
                yield pd.DataFrame({"user": part["user"].to_numpy()[user], "track": tracks[track], "rating": ratings[user, track]})
    return best


def recommend(model: ALSModel, users: DataFrame, tracks: DataFrame, pairs: DataFrame, k: int = 10,
              first: int = FIRST) -> DataFrame:
    """The ``k`` best tracks for every user that are not in the user's pairs; fewer only when
    fewer such tracks exist. There must be a pair.

    A rating is at most the product of the lengths of the user's and the track's factor vectors. So the ``first``
    tracks with the longest vectors are rated for every user, and of the others only those whose length still allows
    a place among the user's best ``k``. The result is the same as from rating all tracks.
    """
    known = durable(pairs.join(users, "user_id").join(tracks, "track_id").select("user", "track"))
    length = F.sqrt(sum(F.pow(F.get("features", F.lit(i)).cast("double"), 2) for i in range(model.rank)))
    rated = model.itemFactors.select(F.col("id").alias("track"), "features", length.alias("length"))
    rated = durable(with_row_index(rated, [F.desc("length"), F.col("track")], "place"))
    longest = rated.where(F.col("place") < first).orderBy("track").select("track", "features").toPandas()
    heard = known.join(F.broadcast(rated.where(F.col("place") < first).select("track")), "track").groupBy("user").agg(F.collect_list("track").alias("heard"))
    listeners = model.userFactors.select(F.col("id").alias("user"), "features")
    best = _best_new(longest["track"].to_numpy(), np.stack(longest["features"].to_numpy()).astype(np.float32), k)
    found = durable(listeners.join(heard, "user", "left").mapInPandas(best, "user int, track int, rating float"))
    if len(longest) == first:
        found = found.unionByName(_better_new(listeners.withColumn("length", length), rated.where(F.col("place") >= first), found, known, model.rank, k))
    top = top_k_per_group(found, ["user"], [F.desc("rating"), F.col("track")], k)
    return top.join(users, "user").join(tracks, "track").select("user_id", "rank", "track_id", F.col("rating").cast("double").alias("score"))


def _better_new(listeners: DataFrame, rated: DataFrame, found: DataFrame, known: DataFrame, rank: int, k: int) -> DataFrame:
    """The ``rated`` tracks new to a user that rate no lower than the worst of the ``k`` tracks found so far; all
    new ones for users with fewer than ``k``."""
    worst = found.groupBy("user").agg(F.when(F.count(F.lit(1)) >= k, F.min("rating")).alias("worst"))
    listeners = listeners.join(worst, "user", "left").withColumn("worst", F.coalesce("worst", F.lit(float("-inf")).cast("float")))
    rated = rated.withColumn("group", F.floor(F.col("place") / GROUP))
    groups = rated.groupBy("group").agg(F.max("length").alias("longest"))
    # The factor just above 1 covers the rounding of ratings.
    within = F.col("length") * F.col("longest") * 1.00001 > F.col("worst")
    wanted = listeners.join(F.broadcast(groups), within).select("user", "worst", "group", F.col("features").alias("taste"), (F.col("user") % SPREAD).alias("part"))
    dealt = rated.select("group", "track", "features", F.explode(F.sequence(F.lit(0), F.lit(SPREAD - 1))).alias("part"))
    rating = sum((F.get("taste", F.lit(i)) * F.get("features", F.lit(i)) for i in range(1, rank)), F.get("taste", F.lit(0)) * F.get("features", F.lit(0)))
    better = wanted.join(dealt, ["group", "part"]).select("user", "track", "worst", rating.alias("rating")).where(F.col("rating") >= F.col("worst"))
    return better.select("user", "track", "rating").join(known, ["user", "track"], "left_anti")


def hidden_track_shares(recommended: DataFrame, pairs: DataFrame, hidden: DataFrame, k: int = 10) -> DataFrame:
    """One row: users with a hidden track, and the shares of them who find it among their
    recommendations and among the ``k`` most popular tracks that are new to them.

    A hidden track is on a user's popularity list when fewer than ``k`` tracks that the user
    doesn't know are more popular, so the lists themselves are not built.
    """
    popular = pairs.groupBy("track_id").agg(F.count(F.lit(1)).alias("users"))
    popular = durable(rank_rows(popular, [F.desc("users"), "track_id"], "place").select("track_id", "place"))
    wanted = hidden.join(popular, "track_id", "left").select("user_id", F.col("track_id").alias("hidden_id"), F.col("place").alias("hidden_place"))
    heard = pairs.join(popular, "track_id").select("user_id", "place")
    ahead = wanted.join(heard, "user_id", "left").groupBy("user_id", "hidden_id", "hidden_place") \
        .agg(F.count_if(F.col("place") < F.col("hidden_place")).alias("heard"))
    hits = recommended.select("user_id", F.col("track_id").alias("hidden_id"), F.lit(True).alias("hit"))
    rows = ahead.join(hits, ["user_id", "hidden_id"], "left")
    return rows.agg(
        F.count(F.lit(1)).alias("n_hidden"),
        F.try_divide(F.count_if("hit"), F.count(F.lit(1))).alias("recommended_share"),
        F.try_divide(F.count_if(F.col("hidden_place") - F.col("heard") <= k), F.count(F.lit(1))).alias("popular_share"),
    )
