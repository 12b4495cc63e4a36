"""Streaming versions of the ingest, enrichment, current state and running totals.

All jobs read the bookings (and reviews) as streams and run until the available files are
processed (`availableNow`); scheduled again, they continue from their checkpoint.  Listings
and destinations are tables fixed for the run.

* Bronze ingest appends through Spark's file sink, whose commit log makes every file land
  exactly once across restarts.
* Silver enrichment is a stream-static join appended through the same file sink.
* Running totals are stateful streaming aggregations: the state store keeps the sums and
  the distinct ids, and each micro-batch (update mode) republishes only the groups it
  changed.  No watermark is set, so late rows are never dropped.
* The current state of bookings is merge-on-read: versions are appended through the file
  sink and the latest version per key is taken when read.
* The price table is recomputed from checkpointed per-property state; replays are
  idempotent.
"""

from __future__ import annotations

import threading

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from lodgepole.functions.values import nights, valid_checkout
from lodgepole.plans import current_state, layers, prediction, refresh
from lodgepole.plans.activity import utc_date
from lodgepole.sources import catalog, schemas
from lodgepole.sources.tables import read_source
from lodgepole.streaming.common import checkpoint_root, data_path, run_to_end, source_stream, stream_schema
from lodgepole.streaming.totals import PerformanceTotals, run_all, start_update


def _resolve(source_dir: str, schema: str | None) -> str:
    return schema or stream_schema(source_dir)


def _sink_table(spark: SparkSession, schema: str, table: str) -> DataFrame:
    """Name a stream's sink folder in the catalog, with comment and tags, and read it by that name.

    The file sink's commit log tells which files count, also when the table is read.
    """
    catalog.register_files(spark, schema, table, data_path(spark, schema, table))
    catalog.annotate(spark, schema, table, refresh.table_infos("rental_analytics", "data_engineering")[table])
    return catalog.read_published(spark, schema, table)


def _bronze_stream(spark, source_dir, name, table, schema, max_files_per_trigger) -> DataFrame:
    schema = _resolve(source_dir, schema)
    path = data_path(spark, schema, table)
    stamped = source_stream(spark, source_dir, name, max_files_per_trigger).withColumn(
        schemas.INGESTED_AT, F.current_timestamp()
    )
    query = (
        stamped.writeStream.format("parquet")
        .option("path", path)
        .option("checkpointLocation", f"{checkpoint_root(spark, schema)}/{table}")
        .trigger(availableNow=True)
        .queryName(f"{schema}_{table}")
        .start()
    )
    run_to_end(query)
    return _sink_table(spark, schema, table)


def stream_bronze_bookings(
    spark: SparkSession, source_dir: str, schema: str | None = None, max_files_per_trigger: int | None = None
) -> DataFrame:
    """Append every arriving bookings row, stamped with its batch time, to the bronze table."""
    return _bronze_stream(spark, source_dir, "bookings", "bronze_bookings", schema, max_files_per_trigger)


def stream_bronze_reviews(
    spark: SparkSession, source_dir: str, schema: str | None = None, max_files_per_trigger: int | None = None
) -> DataFrame:
    """Append every arriving reviews row, deleted ones included, to the bronze table."""
    return _bronze_stream(spark, source_dir, "reviews", "bronze_reviews", schema, max_files_per_trigger)


def stream_silver_bookings(
    spark: SparkSession, source_dir: str, schema: str | None = None, max_files_per_trigger: int | None = None
) -> DataFrame:
    """Enrich arriving bookings with their listings and drop invalid stays as they arrive.

    A stream-static join pairs each booking with its listing rows; kept pairs are appended
    through the file sink (exactly once).  A second, stateful query keeps the running
    valid_checkout passed and failed pair counts (`expectation_totals`).
    """
    schema = _resolve(source_dir, schema)
    root = checkpoint_root(spark, schema)
    listings = read_source(spark, source_dir, "listings")
    pairs = layers.enriched_bookings(source_stream(spark, source_dir, "bookings", max_files_per_trigger), listings)
    rule = valid_checkout()
    kept = pairs.where(rule).withColumn("nights_stayed", nights()).select(
        *[c for c in schemas.SILVER_BOOKING_COLUMNS if c != schemas.INGESTED_AT]
    )
    rows_path = data_path(spark, schema, "silver_bookings")
    rows = (
        kept.writeStream.format("parquet")
        .option("path", rows_path)
        .option("checkpointLocation", f"{root}/silver_bookings")
        .trigger(availableNow=True)
        .queryName(f"{schema}_silver_bookings")
        .start()
    )
    counts = pairs.groupBy(F.lit(layers.VALID_CHECKOUT).alias("expectation")).agg(
        F.count_if(rule).alias("passed_rows"), F.count_if(~rule).alias("failed_rows")
    )
    run_all([rows, start_update(counts, schema, EXPECTATIONS, ["expectation"], f"{root}/{EXPECTATIONS}")])
    return _sink_table(spark, schema, "silver_bookings")


EXPECTATIONS = "silver_bookings_expectations"


def expectation_totals(spark: SparkSession, schema: str) -> DataFrame:
    """Running valid_checkout totals of the streaming silver bookings in `schema`."""
    return catalog.read_published(spark, schema, EXPECTATIONS)


def stream_latest_bookings(
    spark: SparkSession, source_dir: str, schema: str | None = None, max_files_per_trigger: int | None = None
) -> DataFrame:
    """Keep every booking_id at its latest known version while booking versions stream in.

    Merge on read: each micro-batch appends its versions through the file sink (exactly
    once, cost of the batch only), and the current state is the latest version per
    booking_id over that log (`current_bookings`), an aggregate that combines map-side.
    An older version arriving after a newer one never wins, whatever the arrival order.
    Each run ends by publishing that state as the table `bookings_current_state`.
    """
    schema = _resolve(source_dir, schema)
    path = data_path(spark, schema, BOOKING_VERSIONS)
    query = (
        source_stream(spark, source_dir, "bookings", max_files_per_trigger)
        .where(F.col(current_state.BOOKING_KEY).isNotNull())
        .writeStream.format("parquet")
        .option("path", path)
        .option("checkpointLocation", f"{checkpoint_root(spark, schema)}/{BOOKING_VERSIONS}")
        .trigger(availableNow=True)
        .queryName(f"{schema}_{BOOKING_VERSIONS}")
        .start()
    )
    run_to_end(query)
    return publish_current_bookings(spark, schema)


BOOKING_VERSIONS = "booking_versions"


def current_bookings(spark: SparkSession, schema: str) -> DataFrame:
    """The current state of every booking from the streamed version log of `schema`."""
    versions = spark.read.parquet(data_path(spark, schema, BOOKING_VERSIONS))
    return current_state.bookings_current_state(versions)


def publish_current_bookings(spark: SparkSession, schema: str) -> DataFrame:
    """Compaction: publish the current booking state as the table `bookings_current_state`.

    For readers that want a stored table; the streamed version log stays the source of truth.
    """
    catalog.materialize(spark, current_bookings(spark, schema), schema, "bookings_current_state")
    return catalog.read_published(spark, schema, "bookings_current_state")


def stream_property_bookings(
    spark: SparkSession, source_dir: str, schema: str | None = None, max_files_per_trigger: int | None = None
) -> DataFrame:
    """Running per-property booking rows, distinct bookings, amount and nights.

    Two stateful streaming aggregations over the valid bookings joined to the (static)
    listing row counts: running sums per property, and distinct (property, booking) pairs
    deduplicated in the state store and counted per property.  Each micro-batch emits only
    the properties it changed; they replace their rows in two published totals tables.
    Nothing is dropped for lateness and arrival order does not matter.
    """
    schema = _resolve(source_dir, schema)
    root = checkpoint_root(spark, schema)
    repeats = layers.listing_rows(read_source(spark, source_dir, "listings"))
    valid = (
        source_stream(spark, source_dir, "bookings", max_files_per_trigger)
        .where(valid_checkout() & F.col("property_id").isNotNull())
        .join(repeats, "property_id", "inner")
    )
    sums = valid.groupBy("property_id").agg(
        F.sum("listing_rows").cast("bigint").alias("booking_rows"),
        F.sum(F.col("total_amount") * F.col("listing_rows")).alias("amount_sum"),
        F.sum(nights() * F.col("listing_rows")).cast("bigint").alias("nights_sum"),
    )
    distinct = (
        valid.where(F.col("booking_id").isNotNull())
        .select("property_id", "booking_id")
        .dropDuplicates(["property_id", "booking_id"])
        .groupBy("property_id")
        .agg(F.count(F.lit(1)).alias("booking_count"))
    )
    run_all(
        [
            start_update(sums, schema, "property_booking_sums", ["property_id"], f"{root}/property_booking_sums"),
            start_update(distinct, schema, "property_booking_counts", ["property_id"], f"{root}/property_booking_counts"),
        ]
    )
    return property_booking_totals(spark, schema)


def property_booking_totals(spark: SparkSession, schema: str) -> DataFrame:
    """The running per-property totals of `stream_property_bookings` as currently published."""
    sums = catalog.read_published(spark, schema, "property_booking_sums")
    counts = catalog.read_published(spark, schema, "property_booking_counts")
    return sums.join(counts, "property_id", "left").select(
        "property_id",
        "booking_rows",
        F.coalesce(F.col("booking_count"), F.lit(0)).cast("bigint").alias("booking_count"),
        "amount_sum",
        "nights_sum",
    )


def stream_daily_bookings(
    spark: SparkSession, source_dir: str, schema: str | None = None, max_files_per_trigger: int | None = None
) -> DataFrame:
    """Bookings created per UTC day; a late row still updates its own day's totals.

    Running sums per day and distinct (day, booking) pairs are kept in the streaming state
    store; each micro-batch republishes only the days it changed.
    """
    schema = _resolve(source_dir, schema)
    root = checkpoint_root(spark, schema)
    dated = (
        source_stream(spark, source_dir, "bookings", max_files_per_trigger)
        .where(F.col("created_at").isNotNull())
        .withColumn("created_date", utc_date("created_at"))
    )
    sums = dated.groupBy("created_date").agg(
        F.count(F.lit(1)).alias("booking_rows"), F.sum("total_amount").alias("amount_sum")
    )
    distinct = (
        dated.where(F.col("booking_id").isNotNull())
        .select("created_date", "booking_id")
        .dropDuplicates(["created_date", "booking_id"])
        .groupBy("created_date")
        .agg(F.count(F.lit(1)).alias("booking_count"))
    )
    run_all(
        [
            start_update(sums, schema, "daily_booking_sums", ["created_date"], f"{root}/daily_booking_sums"),
            start_update(distinct, schema, "daily_booking_counts", ["created_date"], f"{root}/daily_booking_counts"),
        ]
    )
    return daily_booking_totals(spark, schema)


def daily_booking_totals(spark: SparkSession, schema: str) -> DataFrame:
    """The running per-day totals of `stream_daily_bookings` as currently published."""
    sums = catalog.read_published(spark, schema, "daily_booking_sums")
    counts = catalog.read_published(spark, schema, "daily_booking_counts")
    return sums.join(counts, "created_date", "left").select(
        "created_date",
        "booking_rows",
        F.coalesce(F.col("booking_count"), F.lit(0)).cast("bigint").alias("booking_count"),
        "amount_sum",
    )


_PUBLISH_LOCK = threading.Lock()


def stream_price_prediction(
    spark: SparkSession,
    source_dir: str,
    schema: str | None = None,
    max_files_per_trigger: int | None = None,
    publish_each_batch: bool = False,
) -> DataFrame:
    """Keep the price prediction table current while bookings and reviews stream in.

    The per-property inputs of the performance table are kept as running totals in the
    state store (see `lodgepole.streaming.totals`); every micro-batch merges the properties
    it changed into the totals tables.  The prediction is recomputed from those
    per-property tables, never from the raw rows, once the run has folded in what arrived
    (with `publish_each_batch`, after every micro-batch), so every row of a segment touched
    by a late booking or review reflects it.  Publishing is serialised and reads the totals
    at write time, so the last publish is never stale.
    """
    schema = _resolve(source_dir, schema)
    totals = PerformanceTotals(spark, schema, checkpoint_root(spark, schema), prefix="price_")
    totals.load_listings(read_source(spark, source_dir, "listings"), read_source(spark, source_dir, "destinations"))

    def publish() -> None:
        with _PUBLISH_LOCK:
            properties = catalog.read_published(spark, schema, "silver_properties")
            pred = prediction.gold_price_prediction(totals.performance(), properties)
            catalog.materialize(spark, pred, schema, "gold_price_prediction")

    totals.run(
        source_stream(spark, source_dir, "bookings", max_files_per_trigger),
        source_stream(spark, source_dir, "reviews", max_files_per_trigger),
        after=publish if publish_each_batch else None,
    )
    publish()
    return catalog.read_published(spark, schema, "gold_price_prediction")
