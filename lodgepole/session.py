"""Recommended Spark session settings for the refresh and the reports.

The jobs rely on adaptive query execution: joins whose inputs turn out small at run time
become broadcast joins (the size check happens on real shuffle sizes, with the sort-merge
join as the fallback), skewed join partitions are split, and small shuffle partitions are
coalesced.  Streaming state is kept in RocksDB so large distinct-id state spills to local
disk.  Everything else is left to Spark's defaults or to the cluster's settings.

Sizing for large inputs: the widest shuffles are the bookings-to-listings join of silver
bookings and the (property, booking) partial aggregates; after column pruning they carry
roughly a third of the bookings' bytes.  Set `spark.sql.shuffle.partitions` to about that
shuffle size / 200 MB (for example 50,000 for a 10 TB shuffle) and let adaptive execution
coalesce the many small shuffles of the per-property and per-segment steps.  Scans split
files at `spark.sql.files.maxPartitionBytes` (128 MB by default), which suits Parquet
row groups.  Nothing is broadcast unless Spark measures it below the broadcast threshold;
the only broadcasts that stay small at any scale are the destination dimension (a fixed
list of places) and the per-segment tables (one row per property type and destination).
"""

from __future__ import annotations

from pyspark.sql import SparkSession

RECOMMENDED = {
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.adaptive.autoBroadcastJoinThreshold": "64MB",
    "spark.sql.session.timeZone": "UTC",
    # Checkpointed intermediates are removed once no longer referenced.
    "spark.cleaner.referenceTracking.cleanCheckpoints": "true",
    # Streaming state (distinct ids of running totals) lives on local disk, not the heap.
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
}


def configure(builder: SparkSession.Builder, settings: dict[str, str] | None = None) -> SparkSession.Builder:
    """Apply the recommended settings (and any overrides) to a session builder."""
    for key, value in {**RECOMMENDED, **(settings or {})}.items():
        builder = builder.config(key, value)
    return builder


def get_session(app_name: str = "lodgepole", settings: dict[str, str] | None = None) -> SparkSession:
    """A session with the recommended settings; master and resources come from spark-submit."""
    return configure(SparkSession.builder.appName(app_name), settings).getOrCreate()
