"""Reports stored as tables, made from the stored gold tables alone.

The run reads one version of each gold table, so its reports agree with each other even if a
refresh replaces the tables meanwhile, and making them again without a refresh changes nothing.
"""

from __future__ import annotations

from collections.abc import Callable, Mapping
from concurrent.futures import ThreadPoolExecutor

from pyspark.sql import DataFrame, SparkSession

from lodgepole.plans import prediction, refresh, reports
from lodgepole.sources import catalog, schemas
from lodgepole.sources.catalog import TableInfo
from lodgepole.sources.tables import source_path

PERFORMANCE, PREDICTION = "gold_property_performance", "gold_price_prediction"

#: Every report with the gold table it is made from.
REPORTS: dict[Callable[[DataFrame], DataFrame], str] = {
    reports.top_properties_by_revenue: PERFORMANCE,
    reports.revenue_by_property_type: PERFORMANCE,
    reports.top_destinations: PERFORMANCE,
    reports.recommendation_distribution: PREDICTION,
    reports.high_demand_properties: PREDICTION,
    reports.kpi_total_revenue: PERFORMANCE,
    reports.kpi_property_count: PERFORMANCE,
    reports.kpi_average_rating: PERFORMANCE,
    reports.revenue_by_type_series: PERFORMANCE,
    reports.property_listing: PERFORMANCE,
}


def register_sources(spark: SparkSession, source_dir: str, schema: str) -> dict[str, str]:
    """Name the four source files of a folder in the catalog; returns source name -> table name."""
    return {name: catalog.register_files(spark, schema, name, source_path(source_dir, name)) for name in schemas.SOURCES}


def publish_reports(spark: SparkSession, schema: str, sources: Mapping[str, str] | None = None) -> DataFrame:
    """Store all reports in `schema`; returns one row per report with its gold table and row count.

    With `sources`, the names of the source tables in the catalog, all layer tables are refreshed
    first; without, the reports are made from the gold tables as they stand.
    """
    if sources is not None:
        refresh.full_refresh(spark, sources, schema)
    with refresh.one_at_a_time(spark, schema):
        gold = {
            name: catalog.read_version(spark, schema, name, catalog.published_versions(spark, schema, name)[0])
            for name in (PERFORMANCE, PREDICTION)
        }

        def store(report: Callable[[DataFrame], DataFrame]) -> tuple[str, str, int]:
            name, table = report.__name__, REPORTS[report]
            info = TableInfo(report.__doc__.splitlines()[0], {"layer": "report", "source": table})
            catalog.materialize(spark, report(gold[table]), schema, name, info)
            return name, table, catalog.read_published(spark, schema, name).count()

        with ThreadPoolExecutor(max_workers=4) as pool:
            rows = list(pool.map(store, REPORTS))
    return spark.createDataFrame(rows, "report string, source_table string, row_count bigint")


def latest_recommendation_changes(spark: SparkSession, schema: str) -> DataFrame:
    """Properties whose label the last refresh changed, from the last two stored prediction tables.

    After a first refresh there is nothing to compare with, and no row.
    """
    versions = catalog.published_versions(spark, schema, PREDICTION)
    later, earlier = (catalog.read_version(spark, schema, PREDICTION, v) for v in (versions[0], versions[:2][-1]))
    return prediction.recommendation_changes(earlier, later)
