"""Reading the four source tables with their declared schemas.

A `source` is either a folder with one Parquet file or folder per table, or a mapping from table
names to tables of the catalog, such as {"bookings": "raw.bookings", ...}.
"""

from __future__ import annotations

import os
from collections.abc import Mapping
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from lodgepole.sources import schemas


class MissingSourceColumn(ValueError):
    """A source table lacks a column that the refresh reads."""


def source_path(source_dir: str, name: str) -> str:
    """Location of one source table: a Parquet file or directory named after the table."""
    return os.path.join(source_dir, f"{name}.parquet")


def conform(df: DataFrame, name: str) -> DataFrame:
    """Select the declared columns of source `name` in declared order, cast to declared types.

    Names match ignoring case, as Spark resolves them.  A missing column raises
    MissingSourceColumn; extra columns are dropped.  Casting is a no-op when the stored
    type already is the declared one, so Parquet pushdown and pruning stay intact.
    """
    declared = schemas.SOURCES[name]
    present = {c.lower(): c for c in df.columns}
    missing = [f.name for f in declared.fields if f.name.lower() not in present]
    if missing:
        raise MissingSourceColumn(f"source table {name!r} lacks column(s) {', '.join(missing)}")
    stored = {f.name.lower(): f.dataType for f in df.schema.fields}
    cols = []
    for field in declared.fields:
        col = F.col(present[field.name.lower()])
        if stored[field.name.lower()] != field.dataType:
            col = col.cast(field.dataType)
        cols.append(col.alias(field.name))
    return df.select(*cols)


def stored_source(spark: SparkSession, source: str | Mapping[str, str], name: str) -> DataFrame:
    """One source table as it is stored, from its folder or from the catalog."""
    if isinstance(source, Mapping):
        return spark.table(source[name])
    return spark.read.parquet(source_path(source, name))


def read_source(spark: SparkSession, source: str | Mapping[str, str], name: str) -> DataFrame:
    """Full scan of one source table, conformed to its declared schema."""
    return conform(stored_source(spark, source, name), name)


@dataclass(frozen=True)
class Sources:
    """The four raw tables of one refresh."""

    bookings: DataFrame
    listings: DataFrame
    reviews: DataFrame
    destinations: DataFrame


def load_sources(spark: SparkSession, source_dir: str | Mapping[str, str]) -> Sources:
    """Read all four source tables from a folder or the catalog."""
    return Sources(
        bookings=read_source(spark, source_dir, "bookings"),
        listings=read_source(spark, source_dir, "listings"),
        reviews=read_source(spark, source_dir, "reviews"),
        destinations=read_source(spark, source_dir, "destinations"),
    )
