"""Text expressions: Unicode-aware trimming and the application's search match."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# White space as Python's str.strip sees it: Unicode White_Space plus the
# information separators U+001C..U+001F.
_SPACE_CLASS = r"[\p{IsWhite_Space}\x{1C}-\x{1F}]"
_UPPER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ"
_LOWER = "abcdefghijklmnopqrstuvwxyz"


def trim_unicode(c: Column) -> Column:
    """Strip leading and trailing white space, Unicode spaces included."""
    return F.regexp_replace(c, rf"^{_SPACE_CLASS}+|{_SPACE_CLASS}+$", "")


def without_spaces(c: Column) -> Column:
    """The text without any white space, Unicode spaces included."""
    return F.regexp_replace(c, f"{_SPACE_CLASS}+", "")


def fold_ascii(c: Column) -> Column:
    """Lower-case ASCII letters only; accented, full-width and CJK letters stay."""
    return F.translate(c, _UPPER, _LOWER)


def contains_term(value: Column, term: Column, prefolded: bool = False) -> Column:
    """Whether ``value`` contains ``term`` under the search rules.

    ``%`` in the term matches any run of characters and ``_`` any single
    character; there is no escape character, so a backslash is literal; ASCII
    letters match regardless of case and every other character only exactly.
    With ``prefolded`` both sides are already passed through :func:`fold_ascii`.

    Terms without wildcards use a plain substring test; only wildcard terms
    go through LIKE, whose pattern Spark compiles per row when it is a column.
    """
    v = value if prefolded else fold_ascii(value)
    t = term if prefolded else fold_ascii(term)
    # Spark's LIKE treats a backslash as its escape character, so double it.
    pattern = F.concat(F.lit("%"), F.replace(t, F.lit("\\"), F.lit("\\\\")), F.lit("%"))
    wild = F.contains(t, F.lit("%")) | F.contains(t, F.lit("_"))
    return F.when(wild, F.like(v, pattern)).otherwise(F.contains(v, t))


def blank_to_null(c: Column) -> Column:
    """A trimmed term, or null when it is null or empty."""
    t = trim_unicode(c)
    return F.when(t == "", F.lit(None).cast("string")).otherwise(t)
