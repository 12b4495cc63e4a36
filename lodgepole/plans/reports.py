"""Reports over the gold tables: leaderboards, breakdowns and dashboard figures.

`perf` is the per-property performance table and `pred` the price prediction table.
Ranked reports break ties on their keys, ascending with NULLs last, so the output order
is deterministic.  Top-k reports sort and limit in one step, which Spark plans as a
per-partition top-k followed by a merge of n rows per partition.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from lodgepole.functions.pricing import OPTIMALLY_PRICED, OVERPRICED, UNDERPRICED


def top_properties_by_revenue(perf: DataFrame, n: int = 20) -> DataFrame:
    """The n highest-revenue properties (revenue rounded to cents), ties by id then title."""
    return (
        perf.select(
            "property_id",
            "title",
            "property_type",
            "destination",
            "country",
            "booking_count",
            F.round("total_revenue", 2).alias("total_revenue"),
            "avg_review_rating",
            "avg_base_price",
        )
        .orderBy(
            F.desc_nulls_last("total_revenue"),
            F.asc_nulls_last("property_id"),
            F.asc_nulls_last("title"),
        )
        .limit(n)
    )


def revenue_by_property_type(perf: DataFrame) -> DataFrame:
    """Per property type: listings, bookings, revenue, mean rating and mean price."""
    return (
        perf.groupBy("property_type")
        .agg(
            F.count(F.lit(1)).alias("num_properties"),
            F.sum("booking_count").alias("total_bookings"),
            F.round(F.sum("total_revenue"), 2).alias("total_revenue"),
            F.round(F.avg("avg_review_rating"), 2).alias("avg_rating"),
            F.round(F.avg("avg_base_price"), 2).alias("avg_price"),
        )
        .orderBy(F.desc_nulls_last("total_revenue"), F.asc_nulls_last("property_type"))
    )


def top_destinations(perf: DataFrame, n: int = 15) -> DataFrame:
    """The n destinations with the most bookings, with listings, revenue and mean rating."""
    return (
        perf.groupBy("destination", "country")
        .agg(
            F.count(F.lit(1)).alias("num_properties"),
            F.sum("booking_count").alias("total_bookings"),
            F.round(F.sum("total_revenue"), 2).alias("total_revenue"),
            F.round(F.avg("avg_review_rating"), 2).alias("avg_rating"),
        )
        .orderBy(
            F.desc_nulls_last("total_bookings"),
            F.asc_nulls_last("destination"),
            F.asc_nulls_last("country"),
        )
        .limit(n)
    )


def recommendation_distribution(pred: DataFrame) -> DataFrame:
    """Per pricing label: properties, mean listed price, mean predicted price, mean gap."""
    both = F.col("actual_price").isNotNull() & F.col("predicted_optimal_price").isNotNull()
    return (
        pred.groupBy("pricing_recommendation")
        .agg(
            F.count(F.lit(1)).alias("property_count"),
            F.round(F.avg("actual_price"), 2).alias("avg_actual_price"),
            F.round(F.avg("predicted_optimal_price"), 2).alias("avg_predicted_price"),
            F.round(
                F.avg(F.when(both, F.col("predicted_optimal_price") - F.col("actual_price"))), 2
            ).alias("avg_price_gap"),
        )
        .orderBy(F.desc("property_count"), F.asc_nulls_last("pricing_recommendation"))
    )


def high_demand_properties(pred: DataFrame, threshold: float = 1.5, n: int = 25) -> DataFrame:
    """Up to n properties whose demand index exceeds `threshold`, busiest first."""
    return (
        pred.where(F.col("demand_index") > F.lit(threshold))
        .select(
            "property_id",
            "title",
            "property_type",
            "destination",
            "actual_price",
            "predicted_optimal_price",
            "demand_index",
            "avg_review_rating",
            "pricing_recommendation",
        )
        .orderBy(
            F.desc_nulls_last("demand_index"),
            F.asc_nulls_last("property_id"),
            F.asc_nulls_last("title"),
        )
        .limit(n)
    )


def kpi_total_revenue(perf: DataFrame) -> DataFrame:
    """Dashboard figure: unrounded revenue over all properties."""
    return perf.agg(F.sum("total_revenue").alias("total_revenue"))


def kpi_property_count(perf: DataFrame) -> DataFrame:
    """Dashboard figure: distinct non-NULL property ids.

    Counted as distinct ids first and rows second, so no single task ever holds the
    full set of ids.
    """
    ids = perf.where(F.col("property_id").isNotNull()).select("property_id").distinct()
    return ids.agg(F.count(F.lit(1)).alias("property_count"))


def kpi_average_rating(perf: DataFrame) -> DataFrame:
    """Dashboard figure: unweighted mean of per-property mean ratings."""
    return perf.agg(F.avg("avg_review_rating").alias("avg_rating"))


def revenue_by_type_series(perf: DataFrame) -> DataFrame:
    """Dashboard series: unrounded revenue per property type, largest first."""
    return (
        perf.groupBy("property_type")
        .agg(F.sum("total_revenue").alias("total_revenue"))
        .orderBy(F.desc_nulls_last("total_revenue"), F.asc_nulls_last("property_type"))
    )


def property_listing(perf: DataFrame) -> DataFrame:
    """Dashboard table: every performance row, unsorted and unfiltered."""
    return perf.select("title", "property_type", "country", "total_revenue", "booking_count", "avg_review_rating")


def destination_type_revenue(perf: DataFrame) -> DataFrame:
    """Revenue, bookings and listings per (destination, country, property type)."""
    return perf.groupBy("destination", "country", "property_type").agg(
        F.count(F.lit(1)).alias("num_properties"),
        F.sum("booking_count").alias("total_bookings"),
        F.sum("total_revenue").alias("total_revenue"),
    )


def price_position_in_segment(pred: DataFrame) -> DataFrame:
    """Where each listed price sits against the stored segment quartiles."""
    actual, p25, p75 = F.col("actual_price"), F.col("benchmark_p25_price"), F.col("benchmark_p75_price")
    position = (
        F.when(actual.isNull() | p25.isNull() | p75.isNull(), F.lit(None).cast("string"))
        .when(actual < p25, F.lit("below_p25"))
        .when(actual > p75, F.lit("above_p75"))
        .otherwise(F.lit("within"))
    )
    return pred.select(
        "property_id", "actual_price", "benchmark_p25_price", "benchmark_p75_price", position.alias("position")
    )


def pricing_model_error(pred: DataFrame) -> DataFrame:
    """Per (property type, destination): mean absolute and mean signed gap to the prediction."""
    both = F.col("actual_price").isNotNull() & F.col("predicted_optimal_price").isNotNull()
    gap = F.when(both, F.col("predicted_optimal_price") - F.col("actual_price"))
    return pred.groupBy("property_type", "destination").agg(
        F.count_if(both).alias("priced_rows"),
        F.avg(F.abs(gap)).alias("mean_abs_gap"),
        F.avg(gap).alias("mean_gap"),
    )


def segment_report(pred: DataFrame) -> DataFrame:
    """Per (property type, destination): label counts and mean demand index."""
    label = F.col("pricing_recommendation")
    return pred.groupBy("property_type", "destination").agg(
        F.count(F.lit(1)).alias("property_count"),
        F.count_if(label == UNDERPRICED).alias("underpriced"),
        F.count_if(label == OPTIMALLY_PRICED).alias("optimally_priced"),
        F.count_if(label == OVERPRICED).alias("overpriced"),
        F.avg("demand_index").alias("avg_demand_index"),
    )


def revenue_inflation_check(revenues: DataFrame) -> DataFrame:
    """Stored revenue beside per-booking revenue for each listing group, and their ratio.

    `revenues` holds both forms per group (see performance.revenue_forms), so the two
    performance tables never have to be built separately and matched on ten keys.
    """
    return revenues.select(
        "property_id",
        "title",
        "as_joined_revenue",
        "per_booking_revenue",
        F.when(F.col("per_booking_revenue") != 0, F.col("as_joined_revenue") / F.col("per_booking_revenue")).alias(
            "inflation"
        ),
    )
