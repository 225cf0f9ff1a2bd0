"""Forecasts of monthly sales per category, learned from the same months of earlier years.

Several simple patterns are tried: last year's month, the month's average over some years, the overall
monthly average, and means of these. The one that would have forecast the last known year best is used, so a
forecast for a year rests on nothing that happened in it or later.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from cairn.session import durable

# Years whose months are averaged.
YEARS = 4
PATTERNS: dict[str, Column | str] = {
    "last": "last",
    "month": "month_mean",
    "level": "level",
    "month_and_level": "(month_mean + level) / 2",
    "mostly_level": "(month_mean + 3 * level) / 4",
    "last_and_level": "(last + 3 * level) / 4",
}


def monthly_counts(sales: DataFrame) -> DataFrame:
    """``(category, year, month, n)``: sales lines per category and month; from here on the
    data has one row per category and month."""
    return durable(sales.groupBy("category", "year", "month").agg(F.count(F.lit(1)).alias("n")))


def _features(counts: DataFrame, year: int) -> DataFrame:
    """Per category with sales before ``year + 1`` and month: last year's count, the month's
    average and the overall monthly average, all before ``year``."""
    known = counts.where(F.col("year") <= year)
    past = F.when(F.col("year") < year, F.col("n")).otherwise(0)
    recent = F.when(F.col("year") >= year - YEARS, past).otherwise(0)
    last = F.when(F.col("year") == year - 1, past).otherwise(0)
    months = known.groupBy("category", "month").agg(F.sum(recent).alias("recent"), F.sum(last).alias("last"))
    level = known.groupBy("category").agg((F.sum(last) / 12).alias("level"))
    grid = level.withColumn("month", F.explode(F.sequence(F.lit(1).cast("bigint"), F.lit(12).cast("bigint"))))
    joined = grid.join(months, ["category", "month"], "left")
    return joined.select("category", "month", "level", F.coalesce("last", F.lit(0)).alias("last"),
                         (F.coalesce("recent", F.lit(0)) / YEARS).alias("month_mean"))


def _best_pattern(counts: DataFrame, year: int) -> str:
    """The pattern with the smallest summed error over ``year``, forecast from the years before."""
    true = counts.where(F.col("year") == year).select("category", "month", "n")
    rows = _features(counts, year).join(true, ["category", "month"], "left").fillna(0, ["n"])
    errors = rows.agg(*[F.sum(F.abs(F.expr(p) - F.col("n"))).alias(name) for name, p in PATTERNS.items()]).first()
    return min(PATTERNS, key=lambda name: (errors[name] or 0, name))


def forecast_sales(counts: DataFrame, year: int) -> DataFrame:
    """``(category, month, forecast, n_sales)`` for the months of ``year`` and the next, for every
    category with sales up to ``year``. ``n_sales`` is the true count in ``year`` and null after it."""
    counts, parts = counts.where(F.col("year") <= year), []
    for target in (year, year + 1):
        pattern = _best_pattern(counts, target - 1)
        parts.append(_features(counts, target).select("category", F.make_date(F.lit(target), F.col("month").cast("int"), F.lit(1)).alias("date"), "month",
                                 F.expr(PATTERNS[pattern]).cast("double").alias("forecast"), F.lit(target).alias("year")))
    true = counts.where(F.col("year") == year)
    n = F.when(F.col("year") == year, F.coalesce("n", F.lit(0)))
    return parts[0].unionByName(parts[1]).join(true, ["category", "year", "month"], "left") \
        .select("category", F.col("date").alias("month"), "forecast", n.cast("bigint").alias("n_sales"))


def forecast_error(forecasts: DataFrame, counts: DataFrame, year: int) -> DataFrame:
    """One row: the summed error of the forecast over ``year`` and that of repeating the year before."""
    before = counts.where(F.col("year") == year - 1) \
        .select("category", F.make_date(F.lit(year), F.col("month").cast("int"), F.lit(1)).alias("month"), "n")
    rows = forecasts.where("n_sales IS NOT NULL").join(before, ["category", "month"], "left").fillna(0, ["n"])
    return rows.agg(F.sum(F.abs(F.col("forecast") - F.col("n_sales"))).alias("error"),
                    F.sum(F.abs(F.col("n") - F.col("n_sales"))).alias("repeated_error"))
