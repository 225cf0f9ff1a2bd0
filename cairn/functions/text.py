"""White-space handling and tokenization as JVM-side column expressions.

Two notions of white space are used, as the inputs define them:
log files and posts use space, tab, CR and LF; document text also treats the
form feed as a separator.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

# Characters that separate fields of log lines and tokens of posts.
LOG_WHITESPACE = " \t\r\n"
LOG_WHITESPACE_RUN = "[ \t\r\n]+"
# Characters that separate tokens of documents.
DOC_WHITESPACE_RUN = "[ \t\n\r\f]+"


def trim_ws(c: Column | str) -> Column:
    """Trims surrounding log white space (Spark's ``trim`` removes spaces only)."""
    return F.btrim(F.col(c) if isinstance(c, str) else c, F.lit(LOG_WHITESPACE))


def split_fields(c: Column | str) -> Column:
    """Fields of a log line: trimmed, then split on runs of white space.

    A blank line gives ``[""]``; callers test for blank lines before counting.
    """
    return F.split(trim_ws(c), LOG_WHITESPACE_RUN)


def parse_once(df: DataFrame, keep: list[str], staged: dict[str, Column], build) -> DataFrame:
    """Computes each ``staged`` column once per row, then the fields ``build``
    makes from them (a struct), as top-level columns next to ``keep``.

    Catalyst does not share a sub-expression between conditional branches or
    between a filter and a projection, so a parser that refers to
    ``split(line)`` ten times would split ten times. Here the staged values are
    projected first and the fields come from a one-row ``inline`` generator:
    filters on the fields stay above it and no projection folds into it, while
    everything remains generated code.
    """
    staged_df = df.select(*keep, *[c.alias(n) for n, c in staged.items()])
    row = build(*[F.col(n) for n in staged])
    return staged_df.select(*keep, F.inline(F.array(row)))


def tokens(c: Column | str, separators: str = LOG_WHITESPACE_RUN) -> Column:
    """Maximal runs of non-separator characters, in order, never empty.

    ``split`` keeps empty strings at leading or trailing separators; they are
    dropped here. A null text gives null, which ``explode`` turns into no rows.
    """
    col = F.col(c) if isinstance(c, str) else c
    return F.filter(F.split(col, separators), lambda t: t != F.lit(""))


def hashtags_with_position(c: Column | str) -> Column:
    """Array of ``struct(pos, tag)`` for the tokens of a post that contain ``#``.

    ``pos`` is the 0-based index among all tokens of the post.
    """
    toks = tokens(c)
    indexed = F.transform(toks, lambda t, i: F.struct(i.cast("bigint").alias("position"), t.alias("tag")))
    return F.filter(indexed, lambda s: s["tag"].contains("#"))


def plus_keywords(c: Column | str) -> Column:
    """Keywords of a search: the ``+``-separated parts with empty parts dropped."""
    col = F.col(c) if isinstance(c, str) else c
    return F.filter(F.split(col, r"\+"), lambda t: t != F.lit(""))
