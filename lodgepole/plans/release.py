"""Releases of all layer tables together, each only after a check of its size.

New tables are made in a schema of their own, `<schema>_candidates`.  What readers see is named by
one small table, `released`, which holds the folder of every released table.  It is replaced in one
catalog operation, so readers always get seven tables of one delivery.
"""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from lodgepole.plans import refresh
from lodgepole.sources import catalog
from lodgepole.sources.catalog import TableInfo

RELEASED, CHECKS = "released", "release_checks"
RELEASED_INFO = TableInfo("The folder and row count of every table that readers see", {"layer": "release"})
#: Rows that a new table needs, in percent of the released one.
MIN_PERCENT = 90

CHECK_COLUMNS = "delivery int, table_name string, published_rows bigint, candidate_rows bigint, passed boolean, released boolean"


def read_released(spark: SparkSession, schema: str) -> dict[str, DataFrame]:
    """The released tables by name, all of one delivery; none before the first release.

    They stay readable as they are when a later delivery is released.
    """
    if not catalog.table_exists(spark, schema, RELEASED):
        return {}
    return {row.table_name: spark.read.parquet(row.folder) for row in catalog.read_published(spark, schema, RELEASED).collect()}


def release(
    spark: SparkSession, sources: str | Mapping[str, str], schema: str, min_percent: int = MIN_PERCENT
) -> DataFrame:
    """Make all layer tables from `sources` and release them if none shrank too much.

    Returns one row per table with its check, which is also appended to the stored
    `release_checks`.  If a single table fails, every released table stays as it is.
    """
    with refresh.one_at_a_time(spark, schema):
        before, delivery = {}, 1
        if catalog.table_exists(spark, schema, RELEASED):
            before = {row.table_name: row.row_count for row in catalog.read_published(spark, schema, RELEASED).collect()}
        if catalog.table_exists(spark, schema, CHECKS):
            delivery += catalog.read_published(spark, schema, CHECKS).agg(F.max("delivery")).first()[0] or 0

        candidates = f"{schema}_candidates"
        made = {row.table_name: row.row_count for row in refresh.full_refresh(spark, sources, candidates).collect()}
        passed = {name: 100 * rows >= min_percent * before.get(name, 0) for name, rows in made.items()}
        good = all(passed.values())
        if good:
            root = catalog.ensure_schema(spark, candidates)
            folders = [
                (name, f"{root}/{name}/v_{catalog.published_versions(spark, candidates, name)[0]}", rows) for name, rows in made.items()
            ]
            released = spark.createDataFrame(folders, "table_name string, folder string, row_count bigint")
            catalog.materialize(spark, released, schema, RELEASED, RELEASED_INFO)
        rows = [(delivery, name, before.get(name, 0), made[name], passed[name], good) for name in made]
        checks = spark.createDataFrame(rows, CHECK_COLUMNS)
        root = catalog.ensure_schema(spark, schema)
        checks.write.mode("append").option("path", f"{root}/{CHECKS}").saveAsTable(f"{schema}.{CHECKS}")
        return checks
