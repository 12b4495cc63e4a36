"""Latest version per key, the building block of current-state tables and upserts.

The winner of each key is picked with `max_by` over a struct of the row, ordered by a
struct of (has updated_at, updated_at, has created_at, created_at).  This is an ordinary
aggregate: it combines map-side before the shuffle, so a key repeated across a third of the
table still reaches the final task as one partial row per map task.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def version_order(updated_at: str = "updated_at", created_at: str = "created_at") -> Column:
    """Ordering key of a row version: later updated_at wins, NULL oldest; then later created_at."""
    return F.struct(
        F.col(updated_at).isNotNull().alias("has_updated"),
        F.col(updated_at).alias("updated"),
        F.col(created_at).isNotNull().alias("has_created"),
        F.col(created_at).alias("created"),
    )


def latest_version(
    df: DataFrame,
    key: str,
    columns: Sequence[str] | None = None,
    order: Column | None = None,
) -> DataFrame:
    """One row per non-NULL `key`: the row that is latest by `order` (default version_order()).

    Exact repeats collapse to one row; among different rows tied on the order, one is kept.
    """
    columns = list(columns or df.columns)
    order = order if order is not None else version_order()
    return (
        df.where(F.col(key).isNotNull())
        .groupBy(key)
        .agg(F.max_by(F.struct(*[F.col(c) for c in columns]), order).alias("_row"))
        .select(*[F.col("_row")[c].alias(c) for c in columns])
    )
