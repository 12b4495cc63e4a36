"""Column expressions over whole texts, shared by the native operators."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column
from pyspark.sql import functions as F

#: ASCII white space; everything between two runs of it is a word.
WHITE_SPACE = r"[\x20\x09-\x0D]+"


def words(text: Column, separators: str = WHITE_SPACE) -> Column:
    """The words of a text in order; an empty array for NULL or a text without words."""
    return F.array_remove(F.split(F.coalesce(text, F.lit("")), separators), "")


def let(value: Column, body: Callable[[Column], Column]) -> Column:
    """`body(value)` with `value` computed once per row, and only if the result is needed.

    Inside a CASE branch that is never reached, neither of the two is computed.
    """
    return F.get(F.transform(F.array(value), body), F.lit(0))


def windows(items: Column, length: int) -> Column:
    """64-bit hashes of every run of `length` consecutive items.

    A shorter, non-empty array gives one hash of all its items; an empty one gives none.
    """

    def hashes(h: Column) -> Column:
        each = F.transform(h, lambda x, i: F.xxhash64(x, *[F.get(h, i + k) for k in range(1, length)]))
        return F.slice(each, F.lit(1), F.greatest(F.size(h) - (length - 1), F.lit(1)))

    return let(F.transform(items, lambda item: F.xxhash64(item)), hashes)
