"""Validating parsers for numbers and dates, as column expressions.

Every parser returns null for text that does not follow its rule, so a loader
can keep good rows and quarantine the rest in one pass, without Python.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


# A log date is day_month_year_hour_minute, unpadded, e.g. 1_1_2015_3_1.
DATE_FIELD_PATTERN = r"^[0-9]+_[0-9]+_[0-9]+_[0-9]+_[0-9]+\z"


def ascii_digits_to_long(c: Column) -> Column:
    """Text made only of ASCII digits, as a BIGINT; null otherwise or beyond 64 bits."""
    return F.when(c.rlike("^[0-9]+$"), c.try_cast("bigint"))


def price_to_cents(c: Column) -> Column:
    """Digits, optionally followed by ``.`` or ``,`` and one or two digits, as hundredths in
    a BIGINT; null otherwise. The digits are put together as text, so no rounding occurs."""
    whole = F.regexp_extract(c, r"^([0-9]+)(?:[.,]([0-9]{1,2}))?\z", 1)
    part = F.regexp_extract(c, r"^([0-9]+)(?:[.,]([0-9]{1,2}))?\z", 2)
    return F.when(whole != "", F.concat(whole, F.rpad(part, 2, "0")).try_cast("bigint"))


def signed_integer_to_long(c: Column) -> Column:
    """An optionally signed decimal integer as a BIGINT; null otherwise."""
    return F.when(c.rlike("^[+-]?[0-9]+$"), c.try_cast("bigint"))


def finite_double(c: Column) -> Column:
    """A finite decimal number as a DOUBLE; null for text, ``nan`` or infinities."""
    d = F.when(c.rlike(r"^[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?$"), c.try_cast("double"))
    return F.when(~F.isnan(d) & (F.abs(d) < F.lit(float("inf"))), d)


def log_date(text: Column, parts: Column) -> Column:
    """``struct(year, month, day, hour, minute, ts)`` of a ``d_M_yyyy_H_m`` field.

    ``parts`` must be ``split(text, "_")``, computed once by the caller. ``ts``
    is the UTC instant, seconds 0; it is null unless the text is five
    underscore-separated integers naming a real calendar minute. The integer
    parts come from the text itself, so month, hour and year never depend on
    the session time zone.
    """
    d, mo, y, h, mi = (F.get(parts, k).try_cast("int") for k in range(5))
    ts = F.when(text.rlike(DATE_FIELD_PATTERN), F.try_make_timestamp(y, mo, d, h, mi, F.lit(0), F.lit("UTC")))
    return F.struct(
        y.cast("bigint").alias("year"),
        mo.cast("bigint").alias("month"),
        d.cast("bigint").alias("day"),
        h.cast("bigint").alias("hour"),
        mi.cast("bigint").alias("minute"),
        ts.alias("ts"),
    )
