"""Stream sources, checkpoint locations and the run helper shared by the streaming jobs."""

from __future__ import annotations

import hashlib

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery

from lodgepole.sources import catalog, schemas


def stream_table(
    spark: SparkSession,
    folder: str,
    name: str,
    max_files_per_trigger: int | None = None,
    recursive: bool = False,
) -> DataFrame:
    """Read the Parquet files of source table `name` arriving in `folder` as a stream.

    The declared source schema is applied, so a file missing a column fails the batch.
    `folder` may be a path pattern; `recursive` also reads files in subfolders (for example one subfolder per load).
    """
    reader = spark.readStream.schema(schemas.SOURCES[name])
    if recursive:
        reader = reader.option("recursiveFileLookup", "true")
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", int(max_files_per_trigger))
    return reader.parquet(folder)


def source_stream(spark: SparkSession, source_dir: str, name: str, max_files_per_trigger: int | None = None) -> DataFrame:
    """Stream of one source table: `<name>.parquet` and `<name>-*.parquet`, each a file or a folder.

    New files of the table (for example bookings-0002.parquet, or a part added to the folder)
    are picked up by the next run; files already processed are skipped by the checkpoint.
    A missing table is an error, not an empty stream.
    """
    files = f"{source_dir.rstrip('/')}/{{{name},{name}-*}}.parquet"
    spark.read.schema(schemas.SOURCES[name]).parquet(files)  # raises if nothing matches
    return stream_table(spark, files, name, max_files_per_trigger)


def stream_schema(source_dir: str, prefix: str = "rental_stream") -> str:
    """A schema name tied to one source folder, so two folders never share stream state."""
    digest = hashlib.sha1(source_dir.rstrip("/").encode()).hexdigest()[:10]
    return f"{prefix}_{digest}"


def checkpoint_root(spark: SparkSession, schema: str) -> str:
    """Where stream progress is kept: the session's spark.checkpoint.dir, else the schema's storage.

    The path includes the schema's catalog generation, so checkpoints are resumed only
    together with the tables they published.
    """
    configured = spark.conf.get("spark.checkpoint.dir", None)
    base = configured.rstrip("/") if configured else catalog.ensure_schema(spark, schema) + "/_checkpoints"
    return f"{base}/{schema}/g_{catalog.schema_generation(spark, schema)}"


def run_to_end(query: StreamingQuery) -> None:
    """Wait for an available-now query to finish and re-raise its failure, if any."""
    query.awaitTermination()
    failure = query.exception()
    if failure is not None:
        raise RuntimeError(f"stream {query.name} failed: {failure}")


def data_path(spark: SparkSession, schema: str, name: str) -> str:
    """Storage folder of a streamed table inside the schema (per catalog generation)."""
    return f"{catalog.ensure_schema(spark, schema)}/g_{catalog.schema_generation(spark, schema)}/{name}"
