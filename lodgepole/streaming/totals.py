"""Running per-property inputs of the performance table, kept in Spark's state store.

Valid bookings (repeated by the listing join) and live reviews are unioned into one stream
of per-property events, and two stateful aggregations turn it into per-property totals:

* sums: booking amounts, live review rows, rated rows and rating sums;
* ids: distinct booking ids and distinct review ids (dropDuplicates, then counts).

Each runs in update mode: a micro-batch emits only the properties it changed, and those
rows replace their previous rows in a published totals table.  The performance table is
then built from the totals and the listing tables, never from the raw rows, so bringing in
a new batch or load costs the batch plus one pass over per-property tables, however long
the history.  Progress and state are checkpointed; a rerun after a stop continues where
the last committed batch ended and a replayed batch rewrites the same totals.
"""

from __future__ import annotations

from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from lodgepole.functions.values import is_live, valid_checkout
from lodgepole.plans import layers, performance
from lodgepole.sources import catalog, schemas
from lodgepole.sources.tables import conform
from lodgepole.streaming.common import checkpoint_root, run_to_end, stream_table

# Totals tables and their schemas.
TOTALS = {
    "sums": "property_id bigint, amount_sum double, review_rows bigint, rated_rows bigint, rating_sum double",
    "ids": "property_id bigint, booking_count bigint, review_count bigint",
}

BOOKING, REVIEW = "b", "r"


def merge_changed_groups(schema: str, table: str, keys: list[str], after: Callable[[], None] | None = None):
    """foreachBatch handler: replace the groups an update-mode batch reports, keep the rest.

    Update mode emits only groups whose totals changed, with their full new totals, so the
    published table is the previous version minus those keys plus the batch.  Replaying a
    batch writes the same totals again, so it is idempotent.
    """

    def process(batch: DataFrame, batch_id: int) -> None:
        session = batch.sparkSession
        changed = batch.persist()
        try:
            if catalog.table_exists(session, schema, table):
                previous = catalog.read_published(session, schema, table)
                merged = previous.join(changed.select(*keys), keys, "left_anti").unionByName(changed)
            else:
                merged = changed
            catalog.materialize(session, merged, schema, table)
        finally:
            changed.unpersist()
        if after is not None:
            after()

    return process


def start_update(
    aggregated: DataFrame,
    schema: str,
    table: str,
    keys: list[str],
    checkpoint: str,
    after: Callable[[], None] | None = None,
) -> StreamingQuery:
    """Start an update-mode aggregation over the available input that merges its changes."""
    return (
        aggregated.writeStream.outputMode("update")
        .foreachBatch(merge_changed_groups(schema, table, keys, after))
        .option("checkpointLocation", checkpoint)
        .trigger(availableNow=True)
        .queryName(f"{schema}_{table}")
        .start()
    )


def run_all(queries: list[StreamingQuery]) -> None:
    """Wait for independent queries started together; re-raise the first failure."""
    for query in queries:
        run_to_end(query)


@dataclass
class PerformanceTotals:
    """Per-property totals in `schema`, fed by booking and review streams."""

    spark: SparkSession
    schema: str
    checkpoints: str
    prefix: str = "perf_"

    def table(self, name: str) -> str:
        return f"{self.prefix}{name}"

    def load_listings(self, listings: DataFrame, destinations: DataFrame) -> None:
        """Publish the listing tables the totals are joined to; they are fixed for a run."""
        catalog.materialize(self.spark, layers.bronze_properties(listings), self.schema, "bronze_properties")
        bronze = catalog.read_published(self.spark, self.schema, "bronze_properties")
        silver = layers.silver_properties(bronze, conform(destinations, "destinations"))
        catalog.materialize(self.spark, silver, self.schema, "silver_properties")

    def stored(self, name: str) -> DataFrame:
        if catalog.table_exists(self.spark, self.schema, self.table(name)):
            return catalog.read_published(self.spark, self.schema, self.table(name))
        return self.spark.createDataFrame([], TOTALS[name])

    def events(self, bookings: DataFrame, reviews: DataFrame) -> DataFrame:
        """Valid bookings and live reviews as one stream of per-property events."""
        repeats = layers.listing_rows(catalog.read_published(self.spark, self.schema, "bronze_properties"))
        booked = (
            bookings.where(valid_checkout() & F.col("property_id").isNotNull())
            .join(repeats, "property_id", "inner")
            .select(
                "property_id",
                F.lit(BOOKING).alias("kind"),
                F.col("booking_id").alias("id"),
                (F.col("total_amount") * F.col("listing_rows")).alias("amount"),
                F.lit(None).cast("double").alias("rating"),
            )
        )
        reviewed = reviews.where(is_live() & F.col("property_id").isNotNull()).select(
            "property_id",
            F.lit(REVIEW).alias("kind"),
            F.col("review_id").alias("id"),
            F.lit(None).cast("double").alias("amount"),
            "rating",
        )
        return booked.unionByName(reviewed)

    def aggregations(self, bookings: DataFrame, reviews: DataFrame) -> dict[str, DataFrame]:
        """The two update-mode aggregations over the event stream."""
        events = self.events(bookings, reviews)
        review = F.col("kind") == REVIEW
        return {
            "sums": events.groupBy("property_id").agg(
                F.sum(F.when(F.col("kind") == BOOKING, F.col("amount"))).alias("amount_sum"),
                F.count_if(review).alias("review_rows"),
                F.count_if(review & F.col("rating").isNotNull()).alias("rated_rows"),
                F.sum(F.when(review, F.col("rating"))).alias("rating_sum"),
            ),
            "ids": events.where(F.col("id").isNotNull())
            .select("property_id", "kind", "id")
            .dropDuplicates(["property_id", "kind", "id"])
            .groupBy("property_id")
            .agg(
                F.count_if(F.col("kind") == BOOKING).alias("booking_count"),
                F.count_if(review).alias("review_count"),
            ),
        }

    def run(self, bookings: DataFrame, reviews: DataFrame, after: Callable[[], None] | None = None) -> None:
        """Fold everything the two streams have available into the totals (both queries at once)."""
        run_all(
            [
                start_update(
                    aggregated, self.schema, self.table(name), ["property_id"], f"{self.checkpoints}/{self.table(name)}", after
                )
                for name, aggregated in self.aggregations(bookings, reviews).items()
            ]
        )

    def performance(self) -> DataFrame:
        """The performance table over everything folded in so far."""
        totals = self.stored("sums").join(self.stored("ids"), "property_id", "left")
        booking_side = totals.select("property_id", "booking_count", "amount_sum")
        review_side = totals.select("property_id", "review_rows", "review_count", "rated_rows", "rating_sum")
        properties = catalog.read_published(self.spark, self.schema, "silver_properties")
        return performance.performance_from_sides(properties, booking_side, review_side).select(
            *schemas.PERFORMANCE_COLUMNS
        )


@dataclass
class IncrementalPerformance:
    """The performance table maintained load by load from files landing in a folder.

    `landing_dir` holds `bookings/` and `reviews/` folders; each load adds Parquet files
    (any layout below them).  `apply_pending` folds every file not yet folded into the
    per-property totals, so a load is taken in without recomputing earlier ones, and a
    stop between or during loads is recovered by calling it again.
    """

    spark: SparkSession
    schema: str
    landing_dir: str

    @property
    def totals(self) -> PerformanceTotals:
        root = checkpoint_root(self.spark, self.schema)
        return PerformanceTotals(self.spark, self.schema, root, prefix="incremental_")

    def load_dimensions(self, listings: DataFrame, destinations: DataFrame) -> None:
        """Publish the listing tables once; loads then bring only bookings and reviews."""
        self.totals.load_listings(listings, destinations)

    def apply_pending(self) -> None:
        """Fold all booking and review files that arrived since the last call."""
        bookings = stream_table(self.spark, f"{self.landing_dir}/bookings", "bookings", recursive=True)
        reviews = stream_table(self.spark, f"{self.landing_dir}/reviews", "reviews", recursive=True)
        self.totals.run(bookings, reviews)

    def publish(self) -> DataFrame:
        """Publish the performance table over every folded load and return it as stored."""
        catalog.materialize(self.spark, self.totals.performance(), self.schema, "gold_property_performance")
        return catalog.read_published(self.spark, self.schema, "gold_property_performance")
