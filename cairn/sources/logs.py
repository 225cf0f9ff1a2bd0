"""Validating loaders for the kinds of raw log lines.

A log table has ``(log_file, line_no, line)``; a line is identified by
``(log_file, line_no)`` and a repeated identifier is a copy (a file read twice),
so every loader keeps one row per identifier. Parsing is a single projection of
built-in expressions; good and bad rows come from the same parsed frame, so the
quarantine output and the typed table always partition the input exactly.

Line formats (fields split on runs of white space after trimming):

* listens:  ``user_id track_id n_local n_radio n_skip``, counters ASCII digits;
* dated listens: ``date`` and the five fields of a listen;
* sales:    ``date store price product category``, date ``d_M_yyyy_H_m``, price ASCII digits;
* searches: ``date client keywords``, keywords ``+``-separated, at least one non-empty.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from cairn.functions.parse import ascii_digits_to_long, log_date
from cairn.functions.text import parse_once, plus_keywords, split_fields

LINE_KEY = ["log_file", "line_no"]


def distinct_lines(lines: DataFrame) -> DataFrame:
    """One row per ``(log_file, line_no)``: rows repeating an identifier are
    whole copies, so a hash ``distinct`` merges them map-side before one shuffle."""
    return lines.select(*LINE_KEY, "line").distinct()


# ---------------------------------------------------------------- listens

def _listen_fields(f: Column) -> Column:
    n_local, n_radio, n_skip = (ascii_digits_to_long(F.get(f, k)) for k in (2, 3, 4))
    reason = (
        F.when((F.size(f) == 1) & (F.get(f, 0) == ""), F.lit("empty"))
        .when(F.size(f) != 5, F.lit("field_count"))
        .when(n_local.isNull() | n_radio.isNull() | n_skip.isNull(), F.lit("bad_counter"))
    )
    return F.struct(
        reason.alias("reason"),
        F.get(f, 0).alias("user_id"),
        F.get(f, 1).alias("track_id"),
        n_local.alias("n_local"),
        n_radio.alias("n_radio"),
        n_skip.alias("n_skip"),
    )


def parse_listen_lines(lines: DataFrame) -> DataFrame:
    """Adds typed listen fields and a rejection ``reason`` (null for good lines).

    Each line is split once; every field and check reads that one array.
    """
    return parse_once(lines, [*LINE_KEY, "line"], {"_f": split_fields("line")}, _listen_fields)


LISTEN_COLUMNS = ["log_file", "line_no", "user_id", "track_id", "n_local", "n_radio", "n_skip"]


def load_listens(lines: DataFrame, idle_columns: list[str] = LISTEN_COLUMNS) -> DataFrame:
    """Typed listens: one row per distinct well-formed line.

    Lines are parsed and filtered where they are read, and copies then merge
    in a hash aggregation on the typed row (a copy is a whole-row repeat), so
    malformed lines never reach the shuffle and no sort is needed.

    A line whose three counters are 0 changes no sum, however often it is there. A caller that
    only adds counters up can name in ``idle_columns`` what it needs to know of such lines. Their
    other texts and line numbers are then null, and those that are equal merge before the shuffle.
    """
    listens = parse_listen_lines(lines).where(F.col("reason").isNull())
    counted = (F.col("n_local") != 0) | (F.col("n_radio") != 0) | (F.col("n_skip") != 0)
    spare = {"log_file", "line_no", "user_id", "track_id"} - set(idle_columns)
    return listens.select(*[F.when(counted, F.col(c)).alias(c) if c in spare else c for c in LISTEN_COLUMNS]).distinct()


DATED_LISTEN_COLUMNS = ["day", *LISTEN_COLUMNS[2:]]


def load_dated_listens(lines: DataFrame, columns: list[str] = DATED_LISTEN_COLUMNS) -> DataFrame:
    """Typed listens with the UTC ``day`` of their date field: one row per distinct
    well-formed line, with its key and the wanted columns only."""
    def fields(f: Column, d: Column) -> Column:
        date = log_date(F.get(f, 0), d)
        counters = [ascii_digits_to_long(F.get(f, k)).alias(n) for k, n in ((3, "n_local"), (4, "n_radio"), (5, "n_skip"))]
        ok = (F.size(f) == 6) & date["ts"].isNotNull()
        for c in counters:
            ok &= c.isNotNull()
        day = F.when(ok, F.make_date(date["year"].cast("int"), date["month"].cast("int"), date["day"].cast("int")))
        return F.struct(day.alias("day"), F.get(f, 1).alias("user_id"), F.get(f, 2).alias("track_id"), *counters)

    staged = lines.select(*LINE_KEY, split_fields("line").alias("_f"))
    staged = staged.select(*LINE_KEY, "_f", F.split(F.get(F.col("_f"), 0), "_").alias("_d"))
    parsed = parse_once(staged, LINE_KEY, {"_f": F.col("_f"), "_d": F.col("_d")}, fields)
    return parsed.where(F.col("day").isNotNull()).select(*LINE_KEY, *columns).distinct()


def rejected_listens(lines: DataFrame) -> DataFrame:
    """Quarantine output: every distinct malformed line with the first rule it breaks."""
    bad = parse_listen_lines(lines).where(F.col("reason").isNotNull())
    return bad.select("log_file", "line_no", "line", "reason").distinct()


# ---------------------------------------------------------------- sales

def _sale_fields(f: Column, d: Column) -> Column:
    date = log_date(F.get(f, 0), d)
    price = ascii_digits_to_long(F.get(f, 2))
    ok = (F.size(f) == 5) & (F.get(f, 0) != "") & date["ts"].isNotNull() & price.isNotNull()
    return F.struct(
        F.coalesce(ok, F.lit(False)).alias("ok"),
        date.alias("date"),
        F.get(f, 1).alias("store"),
        price.alias("price"),
        F.get(f, 3).alias("product"),
        F.get(f, 4).alias("category"),
    )


def parse_sale_lines(lines: DataFrame) -> DataFrame:
    """Adds typed sale fields and ``ok`` (true for well-formed lines)."""
    staged = lines.select(*LINE_KEY, "line", split_fields("line").alias("_f"))
    staged = staged.select(*LINE_KEY, "line", "_f", F.split(F.get(F.col("_f"), 0), "_").alias("_d"))
    return parse_once(staged, [*LINE_KEY, "line"], {"_f": F.col("_f"), "_d": F.col("_d")}, _sale_fields)


SALE_COLUMNS = ["log_file", "line_no", "ts", "store", "price", "product", "category"]


def load_sales(lines: DataFrame, with_parts: bool = False) -> DataFrame:
    """Typed sales: one row per distinct well-formed line.

    With ``with_parts`` the integer ``year`` and ``month`` of the date are kept
    too, for grouping without any time-zone conversion.
    """
    return typed_sales(parse_sale_lines(lines).where("ok"), with_parts).distinct()


def typed_sales(parsed: DataFrame, with_parts: bool = False) -> DataFrame:
    """The typed columns of parsed, well-formed sale lines."""
    cols = [F.col(c) for c in ("log_file", "line_no")] + [F.col("date.ts").alias("ts")]
    cols += [F.col(c) for c in ("store", "price", "product", "category")]
    if with_parts:
        cols += [F.col("date.year").alias("year"), F.col("date.month").alias("month")]
    return parsed.select(*cols)


def rejected_sales(lines: DataFrame) -> DataFrame:
    return parse_sale_lines(lines).where(~F.col("ok")).select("log_file", "line_no", "line").distinct()


# ---------------------------------------------------------------- searches

def _search_fields(f: Column, d: Column, words: Column) -> Column:
    date = log_date(F.get(f, 0), d)
    ok = (F.size(f) == 3) & (F.get(f, 0) != "") & date["ts"].isNotNull() & (F.size(words) > 0)
    return F.struct(
        F.coalesce(ok, F.lit(False)).alias("ok"),
        date.alias("date"),
        F.get(f, 1).alias("client"),
        F.get(f, 2).alias("keywords"),
        words.alias("words"),
    )


def parse_search_lines(lines: DataFrame) -> DataFrame:
    """Adds typed search fields, the keyword array and ``ok``."""
    staged = lines.select(*LINE_KEY, "line", split_fields("line").alias("_f"))
    staged = staged.select(*LINE_KEY, "line", "_f", F.split(F.get(F.col("_f"), 0), "_").alias("_d"),
                           plus_keywords(F.get(F.col("_f"), 2)).alias("_w"))
    return parse_once(staged, [*LINE_KEY, "line"], {"_f": F.col("_f"), "_d": F.col("_d"), "_w": F.col("_w")},
                      _search_fields)


def load_searches(lines: DataFrame, with_parts: bool = False) -> DataFrame:
    """Typed searches: one row per distinct well-formed line.

    ``words`` holds the keyword list; with ``with_parts`` the integer month,
    hour and minute of the date are kept for slotting.
    """
    return typed_searches(parse_search_lines(lines).where("ok"), with_parts).distinct()


def typed_searches(parsed: DataFrame, with_parts: bool = False) -> DataFrame:
    """The typed columns of parsed, well-formed search lines."""
    cols = [F.col("log_file"), F.col("line_no"), F.col("date.ts").alias("ts"), F.col("client"), F.col("keywords"),
            F.size("words").cast("bigint").alias("n_keywords"), F.col("words")]
    if with_parts:
        cols += [F.col("date.month").alias("month"), F.col("date.hour").alias("hour"),
                 F.col("date.minute").alias("minute")]
    return parsed.select(*cols)


def rejected_searches(lines: DataFrame) -> DataFrame:
    return parse_search_lines(lines).where(~F.col("ok")).select("log_file", "line_no", "line").distinct()
