"""Tables split by the hash of a key, so that a merge rewrites only the buckets it touches.

Every write adds a folder with the buckets it made.  The table's name in the catalog is a view
that takes each bucket from the folder that holds its latest version; replacing the view is one
catalog step, so readers see a whole merge or none of it.  Earlier folders stay as they are.
"""

from __future__ import annotations

import json
import uuid
from collections.abc import Callable
from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from lodgepole.sources import catalog

BUCKET = "_bucket"
#: View property with the state below.
STATE = "lodgepole.buckets"


def bucket_of(key: str, n: int) -> Column:
    return F.pmod(F.xxhash64(key), F.lit(n)).cast("int")


def table_state(spark: SparkSession, schema: str, name: str) -> dict:
    """`key`, number of buckets `n`, `columns`, and `versions`: the folder of every bucket."""
    return json.loads(catalog.table_tags(spark, schema, name, keys=[STATE])[STATE])


def _by_folder(state: dict, buckets: list[int]) -> dict[str, str]:
    """The folders that hold the buckets, each with a condition for those it is read for."""
    parts: dict[str, list[int]] = {}
    for bucket in sorted(buckets):
        parts.setdefault(state["versions"][bucket], []).append(bucket)
    return {folder: f"{BUCKET} in ({', '.join(map(str, inside))})" for folder, inside in parts.items()}


def _write(spark: SparkSession, rows: DataFrame, schema: str, name: str, state: dict, touched: list[int]) -> None:
    """Store the touched buckets in a new folder and let the view read them from there."""
    root = f"{catalog.ensure_schema(spark, schema)}/{name}"
    folder = f"{root}/v_{uuid.uuid4().hex}"
    # Small buckets get one file each; adaptive execution splits large ones.
    bucketed = rows.select(*state["columns"], bucket_of(state["key"], state["n"]).alias(BUCKET)).hint("rebalance", BUCKET)
    bucketed.write.partitionBy(BUCKET).parquet(folder)
    # A file without rows tells the columns even if no bucket has any.
    rows.select(*state["columns"]).limit(0).write.parquet(f"{folder}/{BUCKET}=-1")

    versions = [folder if bucket in touched else old for bucket, old in enumerate(state["versions"])]
    state = {**state, "versions": versions}
    columns = ", ".join(f"`{c}`" for c in state["columns"])
    parts = _by_folder(state, list(range(state["n"])))
    selects = [f"SELECT {columns} FROM parquet.`{path}` WHERE {condition}" for path, condition in parts.items()]
    text = json.dumps(state).replace("\\", "\\\\").replace("'", "\\'")
    spark.sql(f"CREATE OR REPLACE VIEW {schema}.{name} TBLPROPERTIES ('{STATE}' = '{text}') AS {' UNION ALL '.join(selects)}")


def publish(spark: SparkSession, df: DataFrame, schema: str, name: str, key: str, n: int = 32) -> None:
    """Store `df` as the table `schema.name` in `n` buckets; choose `n` so that one takes a few tasks to rewrite."""
    if catalog.table_exists(spark, schema, name) and spark.catalog.getTable(f"{schema}.{name}").tableType != "VIEW":
        raise ValueError(f"{schema}.{name} is not a bucketed table; refusing to replace it")
    state = {"key": key, "n": n, "columns": df.columns, "versions": [None] * n}
    _write(spark, df, schema, name, state, list(range(n)))


def merge(
    spark: SparkSession, batch: DataFrame, schema: str, name: str, combine: Callable[[DataFrame, DataFrame], DataFrame]
) -> None:
    """Replace the buckets that hold keys of `batch` by `combine(stored rows, batch)`; NULL keys are left out."""
    state = table_state(spark, schema, name)
    keyed = batch.where(F.col(state["key"]).isNotNull())
    place = bucket_of(state["key"], state["n"])
    touched = [row[0] for row in keyed.select(place).distinct().collect()]
    if touched:
        parts = [spark.read.parquet(path).where(condition) for path, condition in _by_folder(state, touched).items()]
        stored = reduce(DataFrame.union, [part.select(*state["columns"]) for part in parts])
        _write(spark, combine(stored, keyed), schema, name, state, touched)
