"""Field checks for flat review rows.

A flat review has ten positional cells. These expressions decide whether a
cell parses; :func:`quarry.operators.reviews.review_quarantine` applies them
in a fixed order and reports the first failure.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column
from pyspark.sql import functions as F

from quarry.functions.numbers import trim_space

# Cells of a flat review row in file order (field 0 to field 9).
REVIEW_CELLS = (
    "product",
    "title",
    "price",
    "user",
    "profile_name",
    "helpfulness",
    "score",
    "time",
    "summary",
    "text",
)

# Reasons reported by the quarantine, in the order the checks run.
CHECK_ORDER = ("short", "product", "user", "score", "time", "delimiter")

_INT_MAX = 2147483647
_ID = r"^[0-9]{1,10}$"
# A score is ASCII digits with an optional fraction and a value from 1 to 5.
_SCORE_BELOW_FIVE = r"^0*[1-4](\.[0-9]+)?$"
_SCORE_FIVE = r"^0*5(\.0+)?$"
_DIGITS = r"^[0-9]+$"
# Characters that would break a U+000E-delimited line layout.
_LAYOUT_BREAKERS = "[\u000e\r\n]"


def id_ok(c: Column) -> Column:
    """1 to 10 ASCII digits (after trimming) with a value that fits a 32-bit int."""
    t = trim_space(c)
    return F.coalesce(t.rlike(_ID) & (t.try_cast("bigint") <= _INT_MAX), F.lit(False))


def score_ok(c: Column) -> Column:
    """Digits with an optional fraction, between 1 and 5 inclusive (exact test)."""
    t = trim_space(c)
    return F.coalesce(t.rlike(_SCORE_BELOW_FIVE) | t.rlike(_SCORE_FIVE), F.lit(False))


def time_ok(c: Column) -> Column:
    """Trimmed cell is ASCII digits (seconds since the epoch)."""
    return F.coalesce(trim_space(c).rlike(_DIGITS), F.lit(False))


def breaks_layout(c: Column) -> Column:
    """Cell holds U+000E, a carriage return or a line feed."""
    return F.coalesce(c.rlike(_LAYOUT_BREAKERS), F.lit(False))


def any_null(cells) -> Column:
    return reduce(lambda a, b: a | b, [F.col(c).isNull() for c in cells])


def any_breaks_layout(cells) -> Column:
    return reduce(lambda a, b: a | b, [breaks_layout(F.col(c)) for c in cells])


def parsed_id(c: Column) -> Column:
    return trim_space(c).try_cast("int")


def parsed_score(c: Column) -> Column:
    return trim_space(c).try_cast("double")


def parsed_time(c: Column) -> Column:
    return trim_space(c).try_cast("bigint")


def first_failure(cells=REVIEW_CELLS) -> Column:
    """Name of the first failing check for a flat review row, or null."""
    return (
        F.when(any_null(cells), "short")
        .when(~id_ok(F.col("product")), "product")
        .when(~id_ok(F.col("user")), "user")
        .when(~score_ok(F.col("score")), "score")
        .when(~time_ok(F.col("time")), "time")
        .when(any_breaks_layout(cells), "delimiter")
    )
