"""Column expressions over text that the corpus operators share.

A word is a maximal run of characters other than space and the control
characters tab to carriage return. Null text has no words.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

SPACES = "[\\x20\\x09-\\x0D]+"
_UPPER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ"


def words(text: Column) -> Column:
    """The words of `text` in order; an empty array for null or blank text."""
    return F.array_remove(F.split(F.coalesce(text, F.lit("")), SPACES), "")


def ascii_lower(text: Column) -> Column:
    """`text` with A-Z in lower case and every other character as it is."""
    return F.translate(text, _UPPER, _UPPER.lower())


def let(value: Column, body: Callable[[Column], Column]) -> Column:
    """`body(value)` with `value` computed once per row.

    A column named inside a lambda is otherwise computed again for each element.
    """
    return F.element_at(F.transform(F.array(value), body), 1)


def as_one(docs: DataFrame, name: str = "doc") -> Column:
    """All columns of `docs` as one struct, so that helper columns never clash with them."""
    return F.struct(*[F.col(f"`{c}`") for c in docs.columns]).alias(name)
