"""Full refresh: recompute and publish the seven layer tables into one schema.

Order: the three bronze tables, then silver bookings and silver properties, then gold
performance, then gold price prediction; tables of the same level are published
concurrently.  Each table is computed from the tables published before it in the same
run and published atomically (see `lodgepole.sources.catalog`), with its comment
and tags re-applied.  Source schemas are checked before anything is written, the
valid_checkout pass and fail counts are appended to an expectation log, and bookings lost
on the way to silver are published as a quarantine table.

A refresh that stops part-way leaves every table either at its previous version or at its
new one, so rerunning the refresh needs no cleanup and ends with exactly the tables of an
uninterrupted run.  Refreshes of one schema run one at a time, also from different processes.
"""

from __future__ import annotations

import threading
import uuid
from concurrent.futures import ThreadPoolExecutor
from collections.abc import Iterator, Mapping, Sequence
from contextlib import contextmanager
from datetime import datetime, timezone

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from lodgepole.operators.quality import Expectation
from lodgepole.plans import layers, performance, prediction, quality
from lodgepole.sources import catalog
from lodgepole.sources.catalog import TableInfo
from lodgepole.sources.lease import Lease
from lodgepole.sources.tables import read_source

LAYER_TABLES = [
    "bronze_bookings",
    "bronze_properties",
    "bronze_reviews",
    "silver_bookings",
    "silver_properties",
    "gold_property_performance",
    "gold_price_prediction",
]

QUARANTINE_TABLE = "booking_quarantine"
EXPECTATION_LOG = "expectation_log"

_LOCKS: dict[str, threading.Lock] = {}
_LOCKS_GUARD = threading.Lock()


@contextmanager
def one_at_a_time(spark: SparkSession, schema: str) -> Iterator[None]:
    """Let one refresh or report run at a time change a schema, whatever process it runs in."""
    with _LOCKS_GUARD:
        lock = _LOCKS.setdefault(schema.lower(), threading.Lock())
    with lock, Lease(spark, f"{catalog.ensure_schema(spark, schema)}/_turns"):
        yield


def table_infos(project: str, team: str) -> dict[str, TableInfo]:
    """Comment and tags of every table the refresh publishes."""

    def base(layer: str) -> dict[str, str]:
        return {"quality": layer, "layer": layer, "project": project, "team": team}

    return {
        "bronze_bookings": TableInfo(
            "Raw bookings as received, with the ingest time of the run", {**base("bronze"), "source": "bookings"}
        ),
        "bronze_properties": TableInfo(
            "Raw listings (properties) as received, with the ingest time of the run",
            {**base("bronze"), "source": "listings"},
        ),
        "bronze_reviews": TableInfo(
            "Raw reviews as received, soft-deleted ones included, with the ingest time of the run",
            {**base("bronze"), "source": "reviews"},
        ),
        "silver_bookings": TableInfo(
            "Bookings joined to their listing's type, destination and price; invalid stays dropped",
            {**base("silver"), "dq_rule_1": "valid_checkout: check_out > check_in, drop row"},
        ),
        "silver_properties": TableInfo(
            "Listings joined to destination name, country and state; unknown destinations dropped",
            {**base("silver"), "join": "listings inner join destinations on destination_id"},
        ),
        "gold_property_performance": TableInfo(
            "Per-property booking count, revenue, mean live rating and review count",
            {**base("gold"), "grain": "property_id"},
        ),
        "gold_price_prediction": TableInfo(
            "Rule-based optimal price and pricing label per property from demand and rating signals",
            {
                **base("gold"),
                "grain": "property_id",
                "model_version": prediction.DEFAULT_RULES.model_version,
                "model_type": prediction.DEFAULT_RULES.model_type,
            },
        ),
        QUARANTINE_TABLE: TableInfo(
            "Bookings rows that did not reach silver bookings, with the reason",
            {**base("silver"), "source": "bookings"},
        ),
    }


def publish_layer(
    spark: SparkSession,
    schema: str,
    name: str,
    df: DataFrame,
    expectation: Expectation | None = None,
    project: str = "rental_analytics",
    team: str = "data_engineering",
) -> DataFrame:
    """Replace one layer table of `schema` by `df`, with its comment and tags, and return it as stored.

    The passed and failed counts of `expectation`, which `df` must apply, go to the expectation log.
    """
    with one_at_a_time(spark, schema):
        version = uuid.uuid4().hex
        catalog.materialize(spark, df, schema, name, table_infos(project, team)[name], version)
        if expectation is not None:
            _log_expectation(spark, schema, version, name, expectation)
        return catalog.read_published(spark, schema, name)


def full_refresh(
    spark: SparkSession,
    source_dir: str | Mapping[str, str],
    schema: str,
    tables: Sequence[str] | None = None,
    project: str = "rental_analytics",
    team: str = "data_engineering",
    quarantine: bool = True,
) -> DataFrame:
    """Recompute and publish the layer tables into `schema`; returns (table_name, row_count).

    The sources are a folder or names of catalog tables.  `tables` limits the run to some of the seven tables (their inputs must already be
    published); by default all seven are written in dependency order.
    """
    wanted = list(LAYER_TABLES if tables is None else tables)
    unknown = [t for t in wanted if t not in LAYER_TABLES]
    if unknown:
        raise ValueError(f"unknown layer tables: {unknown}")
    with one_at_a_time(spark, schema):
        return _run(spark, source_dir, schema, wanted, project, team, quarantine)


# Dependency levels: every table reads only sources and tables of earlier levels, so the
# tables of one level are published concurrently.
LEVELS = [
    ["bronze_bookings", "bronze_properties", "bronze_reviews"],
    ["silver_bookings", "silver_properties"],
    ["gold_property_performance"],
    ["gold_price_prediction"],
]


def _run(spark, source_dir, schema, wanted, project, team, quarantine) -> DataFrame:
    quality.require_source_columns(quality.source_schema_check(spark, source_dir))
    run_id = uuid.uuid4().hex
    run_at = F.lit(datetime.now(timezone.utc)).cast("timestamp")
    infos = table_infos(project, team)
    catalog.ensure_schema(spark, schema)

    def stored(name: str) -> DataFrame:
        return catalog.read_published(spark, schema, name)

    def publish(name: str, df: DataFrame) -> None:
        catalog.materialize(spark, df, schema, name, infos[name], version=run_id)

    def build(name: str) -> int:
        if name == "bronze_bookings":
            publish(name, layers.bronze_bookings(read_source(spark, source_dir, "bookings"), run_at))
        elif name == "bronze_properties":
            publish(name, layers.bronze_properties(read_source(spark, source_dir, "listings"), run_at))
        elif name == "bronze_reviews":
            publish(name, layers.bronze_reviews(read_source(spark, source_dir, "reviews"), run_at))
        elif name == "silver_bookings":
            expectation = layers.valid_checkout_expectation()
            publish(name, layers.silver_bookings(stored("bronze_bookings"), stored("bronze_properties"), expectation))
            _log_expectation(spark, schema, run_id, name, expectation)
            if quarantine:
                lost = quality.booking_quarantine(stored("bronze_bookings"), stored("bronze_properties"))
                publish(QUARANTINE_TABLE, lost)
        elif name == "silver_properties":
            destinations = read_source(spark, source_dir, "destinations")
            publish(name, layers.silver_properties(stored("bronze_properties"), destinations))
        elif name == "gold_property_performance":
            perf = performance.gold_property_performance(
                stored("silver_properties"), performance.booking_side(stored("silver_bookings")), stored("bronze_reviews")
            )
            publish(name, perf)
        elif name == "gold_price_prediction":
            pred = prediction.gold_price_prediction(
                stored("gold_property_performance"), stored("silver_properties"), computed_at=run_at
            )
            publish(name, pred)
        return stored(name).count()

    counts: dict[str, int] = {}
    for level in LEVELS:
        names = [n for n in level if n in wanted]
        if not names:
            continue
        with ThreadPoolExecutor(max_workers=len(names)) as pool:
            futures = {name: pool.submit(build, name) for name in names}
            for name, future in futures.items():
                counts[name] = future.result()
    rows = [(name, counts[name]) for name in LAYER_TABLES if name in counts]
    return spark.createDataFrame(rows, "table_name string, row_count bigint")


def _log_expectation(spark: SparkSession, schema: str, run_id: str, table: str, expectation) -> None:
    """Append the expectation's pass and fail counts of this run to the expectation log."""
    got = expectation.counts()
    row = [(run_id, datetime.now(timezone.utc), table, expectation.name, got["passed"], got["failed"])]
    log = spark.createDataFrame(
        row,
        "run_id string, logged_at timestamp, table_name string, expectation string, "
        "passed_rows bigint, failed_rows bigint",
    )
    root = catalog.ensure_schema(spark, schema)
    log.write.mode("append").option("path", f"{root}/{EXPECTATION_LOG}").saveAsTable(f"{schema}.{EXPECTATION_LOG}")


def table_annotations(spark: SparkSession, schema: str, project: str = "rental_analytics", team: str = "data_engineering") -> DataFrame:
    """One row per (table_name, tag) stored on the seven layer tables, comment included."""
    infos = table_infos(project, team)
    rows = []
    for name in LAYER_TABLES:
        stored_tags = catalog.table_tags(spark, schema, name, keys=list(infos[name].tags))
        rows.extend((name, tag, value) for tag, value in stored_tags.items())
    return spark.createDataFrame(rows, "table_name string, tag string, value string")
