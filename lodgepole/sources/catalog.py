"""Catalog sink: publish a DataFrame as a named table, with its comment and tags.

Each write goes to a new folder under the schema's location and the table is then pointed
at it in one catalog operation.  Readers therefore see either the previous complete
version or the new complete one, never a half-written table, and a run that stops in the
middle of a write leaves the previous version in place; rerunning simply writes again.
Earlier version folders are left untouched for the operator to expire; the latest ones can be
listed and read by name.
"""

from __future__ import annotations

import re
import uuid
from collections.abc import Mapping
from dataclasses import dataclass, field

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

_NAME = re.compile(r"^[A-Za-z_][A-Za-z0-9_]*$")


def _check_name(name: str) -> str:
    if not _NAME.match(name):
        raise ValueError(f"not a plain identifier: {name!r}")
    return name


def _quote(text: str) -> str:
    return "'" + text.replace("\\", "\\\\").replace("'", "\\'") + "'"


@dataclass(frozen=True)
class TableInfo:
    """Comment and string tags stored on a published table."""

    comment: str
    tags: Mapping[str, str] = field(default_factory=dict)


GENERATION = "lodgepole.generation"
#: Table property with the versions published so far, latest first, and how many it names.
VERSIONS = "lodgepole.versions"
NAMED_VERSIONS = 30
#: Codec of stored tables.  Every version is written whole, so size matters more than speed.
COMPRESSION = "zstd"


def ensure_schema(spark: SparkSession, schema: str) -> str:
    """Create the schema if needed and return its storage location."""
    if not spark.catalog.databaseExists(_check_name(schema)):
        generation = uuid.uuid4().hex[:12]
        spark.sql(f"CREATE DATABASE IF NOT EXISTS {schema} WITH DBPROPERTIES ({_quote(GENERATION)} = {_quote(generation)})")
    return spark.catalog.getDatabase(schema).locationUri.rstrip("/")


def schema_generation(spark: SparkSession, schema: str) -> str:
    """Identifier of this catalog entry of the schema.

    State kept in storage for a schema (stream checkpoints and sinks) lives under its
    generation, so it is only resumed while the catalog still holds the tables it
    published; a schema registered afresh (a new catalog over old storage) starts clean.
    """
    ensure_schema(spark, schema)
    rows = spark.sql(f"DESCRIBE DATABASE EXTENDED {schema}").collect()
    props = next((r[1] for r in rows if r[0] == "Properties"), "") or ""
    marker = f"({GENERATION},"
    if marker in props:
        return props.split(marker, 1)[1].split(")", 1)[0]
    generation = uuid.uuid4().hex[:12]
    spark.sql(f"ALTER DATABASE {schema} SET DBPROPERTIES ({_quote(GENERATION)} = {_quote(generation)})")
    return generation


def table_exists(spark: SparkSession, schema: str, name: str) -> bool:
    """Whether the catalog holds table `schema.name`."""
    return spark.catalog.tableExists(f"{_check_name(schema)}.{_check_name(name)}")


def annotate(spark: SparkSession, schema: str, name: str, info: TableInfo) -> None:
    """Store the table comment and tags (re-applied after every publish)."""
    fq = f"{_check_name(schema)}.{_check_name(name)}"
    spark.sql(f"COMMENT ON TABLE {fq} IS {_quote(info.comment)}")
    if info.tags:
        props = ", ".join(f"{_quote(k)} = {_quote(v)}" for k, v in info.tags.items())
        spark.sql(f"ALTER TABLE {fq} SET TBLPROPERTIES ({props})")


def _columns(struct: StructType) -> list[tuple[str, str]]:
    """Names and types of a schema, ignoring nullability (Parquet stores every column nullable)."""
    return [(f.name, f.dataType.simpleString()) for f in struct.fields]


def materialize(
    spark: SparkSession,
    df: DataFrame,
    schema: str,
    name: str,
    info: TableInfo | None = None,
    version: str | None = None,
) -> str:
    """Write `df` as a new version of table `schema.name` and publish it; returns its path."""
    root = ensure_schema(spark, schema)
    fq = f"{schema}.{_check_name(name)}"
    version = version or uuid.uuid4().hex
    path = f"{root}/{name}/v_{version}"
    df.write.mode("errorifexists").option("compression", COMPRESSION).parquet(path)

    exists = table_exists(spark, schema, name)
    earlier = published_versions(spark, schema, name) if exists else []
    if exists and spark.catalog.getTable(fq).tableType != "EXTERNAL":
        raise ValueError(f"{fq} is a managed table not published by this library; refusing to replace it")
    if exists and _columns(spark.table(fq).schema) == _columns(df.schema):
        spark.sql(f"ALTER TABLE {fq} SET LOCATION {_quote(path)}")
    else:
        # Published tables are external, so dropping one removes only its catalog entry.
        spark.sql(f"DROP TABLE IF EXISTS {fq}")
        spark.catalog.createTable(fq, path=path, source="parquet")
    named = ",".join([version, *(v for v in earlier if v != version)][:NAMED_VERSIONS])
    spark.sql(f"ALTER TABLE {fq} SET TBLPROPERTIES ({_quote(VERSIONS)} = {_quote(named)})")
    spark.sql(f"REFRESH TABLE {fq}")
    if info is not None:
        annotate(spark, schema, name, info)
    return path


def read_published(spark: SparkSession, schema: str, name: str) -> DataFrame:
    """Read the current version of one published table of a schema.

    The table is refreshed first: another session (a stream's micro-batch, another job)
    may have published a newer version since this session last listed its files.
    """
    fq = f"{_check_name(schema)}.{_check_name(name)}"
    spark.catalog.refreshTable(fq)
    return spark.table(fq)


def published_versions(spark: SparkSession, schema: str, name: str) -> list[str]:
    """Versions published of a table, latest first."""
    named = table_tags(spark, schema, name, keys=[VERSIONS]).get(VERSIONS, "")
    return [version for version in named.split(",") if version]


def read_version(spark: SparkSession, schema: str, name: str, version: str) -> DataFrame:
    """Read one published version of a table; it stays the same when the table is replaced."""
    if version not in published_versions(spark, schema, name):
        raise ValueError(f"{schema}.{name} has no version {version!r}")
    return spark.read.parquet(f"{ensure_schema(spark, schema)}/{name}/v_{version}")


def register_files(spark: SparkSession, schema: str, name: str, path: str) -> str:
    """Name existing Parquet files `schema.name` in the catalog, in place of an earlier such name."""
    ensure_schema(spark, schema)
    fq = f"{schema}.{_check_name(name)}"
    if table_exists(spark, schema, name):
        if spark.catalog.getTable(fq).tableType != "EXTERNAL":
            raise ValueError(f"{fq} is a managed table; refusing to replace it")
        spark.sql(f"DROP TABLE {fq}")
    spark.catalog.createTable(fq, path=path, source="parquet")
    return fq


def table_tags(spark: SparkSession, schema: str, name: str, keys: list[str] | None = None) -> dict[str, str]:
    """Comment and tags stored on a table; `keys` limits the tags to those named."""
    fq = f"{_check_name(schema)}.{_check_name(name)}"
    props = {r["key"]: r["value"] for r in spark.sql(f"SHOW TBLPROPERTIES {fq}").collect()}
    if keys is not None:
        props = {k: props[k] for k in keys if k in props}
    comment = spark.catalog.getTable(fq).description
    if comment is not None:
        props["comment"] = comment
    return props
