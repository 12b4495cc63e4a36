"""Current-state tables of bookings and reviews, and upserts of change batches into them.

A current-state table holds the latest version of each key: the row with the latest
updated_at (NULL oldest), then the latest created_at.  An upsert merges a batch by key with
the same ordering, so a newer batch row replaces the stored one, a new key is inserted,
an older version arriving late never wins, a soft delete is just a newer version, and
merging the same batch twice leaves the table unchanged.

Tables are Parquet without row-level updates, so they are split into buckets by key, and a merge
writes new versions of the buckets that the batch touches (see `lodgepole.sources.buckets`).
Readers never see a half-merged table.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from lodgepole.operators.versions import latest_version
from lodgepole.sources import buckets, catalog, schemas
from lodgepole.sources.tables import conform

BOOKING_KEY = "booking_id"
REVIEW_KEY = "review_id"


def bookings_current_state(bookings: DataFrame) -> DataFrame:
    """Latest version of every non-NULL booking_id."""
    return latest_version(conform(bookings, "bookings"), BOOKING_KEY, schemas.BOOKING_COLUMNS)


def reviews_current_state(reviews: DataFrame) -> DataFrame:
    """Latest version of every non-NULL review_id; a latest version that deletes stays, flagged."""
    return latest_version(conform(reviews, "reviews"), REVIEW_KEY, schemas.REVIEW_COLUMNS)


def merged(target: DataFrame, batch: DataFrame, key: str) -> DataFrame:
    """Target rows and batch rows reduced to the latest version per key."""
    columns = target.columns
    return latest_version(target.unionByName(batch.select(*columns)), key, columns)


def upsert(spark: SparkSession, schema: str, table: str, batch: DataFrame, key: str) -> DataFrame:
    """Merge `batch` into the published table `schema.table` by `key`; returns the new table."""
    buckets.merge(spark, batch, schema, table, lambda stored, new: merged(stored, new, key))
    return catalog.read_published(spark, schema, table)


def publish_current_state(spark: SparkSession, schema: str, table: str, df: DataFrame, key: str, n: int = 32) -> DataFrame:
    """Publish an initial current-state table in `n` buckets of its `key` and return it as stored."""
    buckets.publish(spark, df, schema, table, key, n)
    return catalog.read_published(spark, schema, table)
