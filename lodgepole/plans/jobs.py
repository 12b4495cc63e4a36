"""Runnable jobs: each takes a SparkSession and the folder of the four source tables.

Every job reads the source tables and returns a DataFrame; nothing is collected.  Jobs named
after a stored table replace that table in a catalog schema and return it as stored.  Reports and
checks build the layers they need lazily, in memory; `refresh` stores all layer tables, each
computed from the ones stored before it, and `published` makes the reports from stored tables.
"""

from __future__ import annotations

import datetime
from dataclasses import dataclass
from functools import cached_property

from pyspark.sql import DataFrame, SparkSession

from lodgepole.functions.pricing import DOCUMENTED_RULES
from lodgepole.operators.quality import expectation_counts as _expectation_counts
from lodgepole.operators.quality import live_reviews as _live_reviews
from lodgepole.plans import (
    activity,
    bookings_history,
    current_state,
    forecast,
    layers,
    learned,
    nearby,
    performance,
    prediction,
    published,
    quality,
    refresh,
    reports,
    timing,
)
from lodgepole.functions.values import valid_checkout
from lodgepole.sources import catalog
from lodgepole.sources.tables import Sources, load_sources


@dataclass
class Layers:
    """Lazily built layer DataFrames over one set of sources."""

    sources: Sources

    @cached_property
    def bronze_bookings(self) -> DataFrame:
        return layers.bronze_bookings(self.sources.bookings)

    @cached_property
    def bronze_properties(self) -> DataFrame:
        return layers.bronze_properties(self.sources.listings)

    @cached_property
    def bronze_reviews(self) -> DataFrame:
        return layers.bronze_reviews(self.sources.reviews)

    @cached_property
    def silver_bookings(self) -> DataFrame:
        return layers.silver_bookings(self.sources.bookings, self.sources.listings)

    @cached_property
    def silver_properties(self) -> DataFrame:
        return layers.silver_properties(self.sources.listings, self.sources.destinations)

    @cached_property
    def booking_totals(self) -> DataFrame:
        return performance.booking_totals(self.sources.bookings, self.sources.listings)

    @cached_property
    def performance(self) -> DataFrame:
        return performance.gold_property_performance(
            self.silver_properties, self.booking_totals, self.sources.reviews
        )

    @cached_property
    def performance_per_booking(self) -> DataFrame:
        return performance.gold_property_performance(
            self.silver_properties,
            self.booking_totals,
            self.sources.reviews,
            revenue=performance.PER_BOOKING,
            bookings_df=self.sources.bookings,
        )

    @cached_property
    def context(self) -> DataFrame:
        return prediction.segment_context(self.performance, self.silver_properties)

    @cached_property
    def scored(self) -> DataFrame:
        return prediction.scored(self.context)

    @cached_property
    def prediction(self) -> DataFrame:
        return prediction.gold_price_prediction(self.performance, self.silver_properties)


def build_layers(spark: SparkSession, source_dir: str) -> Layers:
    """The layer DataFrames over the source tables in `source_dir`."""
    return Layers(load_sources(spark, source_dir))


# ---- layer tables -----------------------------------------------------------------------

DEFAULT_SCHEMA = "rental"


def bronze_bookings(spark: SparkSession, source_dir: str, schema: str = DEFAULT_SCHEMA) -> DataFrame:
    """Store raw bookings with their ten columns and one ingest time."""
    return refresh.publish_layer(spark, schema, "bronze_bookings", build_layers(spark, source_dir).bronze_bookings)


def bronze_properties(spark: SparkSession, source_dir: str, schema: str = DEFAULT_SCHEMA) -> DataFrame:
    """Store raw listings with their thirteen columns and one ingest time."""
    return refresh.publish_layer(spark, schema, "bronze_properties", build_layers(spark, source_dir).bronze_properties)


def bronze_reviews(spark: SparkSession, source_dir: str, schema: str = DEFAULT_SCHEMA) -> DataFrame:
    """Store raw reviews, deleted ones included, with one ingest time."""
    return refresh.publish_layer(spark, schema, "bronze_reviews", build_layers(spark, source_dir).bronze_reviews)


def silver_bookings(spark: SparkSession, source_dir: str, schema: str = DEFAULT_SCHEMA) -> DataFrame:
    """Store bookings enriched with listing attributes, valid stays only, and log the rule's counts."""
    lay, rule = build_layers(spark, source_dir), layers.valid_checkout_expectation()
    rows = layers.silver_bookings(lay.bronze_bookings, lay.bronze_properties, rule)
    return refresh.publish_layer(spark, schema, "silver_bookings", rows, rule)


def silver_properties(spark: SparkSession, source_dir: str, schema: str = DEFAULT_SCHEMA) -> DataFrame:
    """Store listings enriched with their destination; unknown places dropped."""
    lay = build_layers(spark, source_dir)
    rows = layers.silver_properties(lay.bronze_properties, lay.sources.destinations)
    return refresh.publish_layer(spark, schema, "silver_properties", rows)


def gold_property_performance(spark: SparkSession, source_dir: str, schema: str = DEFAULT_SCHEMA) -> DataFrame:
    """Store per-property performance with the review-multiplied revenue."""
    return refresh.publish_layer(
        spark, schema, "gold_property_performance", build_layers(spark, source_dir).performance
    )


def gold_price_prediction(spark: SparkSession, source_dir: str, schema: str = DEFAULT_SCHEMA) -> DataFrame:
    """Store the rule-based price recommendation table."""
    return refresh.publish_layer(spark, schema, "gold_price_prediction", build_layers(spark, source_dir).prediction)


def gold_property_performance_per_booking(spark: SparkSession, source_dir: str) -> DataFrame:
    """Per-property performance with revenue summed once per valid booking row."""
    return build_layers(spark, source_dir).performance_per_booking


def gold_price_prediction_documented_bounds(spark: SparkSession, source_dir: str) -> DataFrame:
    """Price recommendations with the rating premium clamped to the documented +-20%."""
    lay = build_layers(spark, source_dir)
    pred = prediction.gold_price_prediction(lay.performance, lay.silver_properties, rules=DOCUMENTED_RULES)
    return prediction.documented_bounds_report(pred)


# ---- pricing model steps ----------------------------------------------------------------


def segment_benchmarks(spark: SparkSession, source_dir: str) -> DataFrame:
    """Exact price benchmarks per (property type, destination) segment."""
    return prediction.segment_benchmarks(build_layers(spark, source_dir).silver_properties)


def approx_segment_benchmarks(spark: SparkSession, source_dir: str) -> DataFrame:
    """Segment benchmarks with sketch-based quartiles."""
    return prediction.segment_benchmarks(build_layers(spark, source_dir).silver_properties, approximate=True)


def segment_context(spark: SparkSession, source_dir: str) -> DataFrame:
    """Priced rows with segment benchmarks and segment mean bookings and rating."""
    return prediction.segment_context_report(build_layers(spark, source_dir).context)


def demand_index(spark: SparkSession, source_dir: str) -> DataFrame:
    """Demand index per priced row."""
    return prediction.demand_index_report(build_layers(spark, source_dir).scored)


def rating_premium(spark: SparkSession, source_dir: str) -> DataFrame:
    """Rating premium per priced row."""
    return prediction.rating_premium_report(build_layers(spark, source_dir).scored)


def predicted_price(spark: SparkSession, source_dir: str) -> DataFrame:
    """Predicted optimal price per priced row."""
    return prediction.predicted_price_report(build_layers(spark, source_dir).scored)


def pricing_recommendation(spark: SparkSession, source_dir: str) -> DataFrame:
    """Pricing label per priced row."""
    return prediction.pricing_recommendation_report(build_layers(spark, source_dir).scored)


# ---- quality ----------------------------------------------------------------------------


def expectation_counts(spark: SparkSession, source_dir: str) -> DataFrame:
    """Passed and failed rows of valid_checkout over bookings joined to listings."""
    src = load_sources(spark, source_dir)
    pairs = layers.enriched_bookings(src.bookings, src.listings)
    return _expectation_counts(pairs, layers.VALID_CHECKOUT, valid_checkout())


def live_reviews(spark: SparkSession, source_dir: str) -> DataFrame:
    """Reviews that are not soft-deleted."""
    return _live_reviews(load_sources(spark, source_dir).reviews)


def booking_quarantine(spark: SparkSession, source_dir: str, schema: str = DEFAULT_SCHEMA) -> DataFrame:
    """Store the bookings rows that never reach silver, with the reason."""
    src = load_sources(spark, source_dir)
    lost = quality.booking_quarantine(src.bookings, src.listings)
    return refresh.publish_layer(spark, schema, refresh.QUARANTINE_TABLE, lost)


def source_schema_check(spark: SparkSession, source_dir: str) -> DataFrame:
    """Declared against stored type of every column the refresh reads."""
    return quality.source_schema_check(spark, source_dir)


def orphan_bookings(spark: SparkSession, source_dir: str) -> DataFrame:
    """Bookings whose property_id matches no listing; the refresh loses them silently."""
    src = load_sources(spark, source_dir)
    return quality.orphan_bookings(src.bookings, src.listings)


def orphan_reviews(spark: SparkSession, source_dir: str) -> DataFrame:
    """Reviews whose property_id matches no listing; they never reach a rating."""
    src = load_sources(spark, source_dir)
    return quality.orphan_reviews(src.reviews, src.listings)


def unknown_destination_properties(spark: SparkSession, source_dir: str) -> DataFrame:
    """Listings dropped from silver for a missing or unknown destination, with their valid bookings."""
    src = load_sources(spark, source_dir)
    return quality.unknown_destination_properties(src.listings, src.destinations, src.bookings)


def duplicate_keys_report(spark: SparkSession, source_dir: str) -> DataFrame:
    """Repeated booking, listing and review keys, exact repeats told from conflicting versions."""
    src = load_sources(spark, source_dir)
    return quality.duplicate_keys_report(src.bookings, src.listings, src.reviews)


def null_profile(spark: SparkSession, source_dir: str) -> DataFrame:
    """NULL counts of every declared column of the four source tables."""
    src = load_sources(spark, source_dir)
    return quality.null_profile(src.bookings, src.listings, src.reviews, src.destinations)


def review_booking_mismatch(spark: SparkSession, source_dir: str) -> DataFrame:
    """Reviews whose property differs from that of the booking they cite."""
    src = load_sources(spark, source_dir)
    return quality.review_booking_mismatch(src.reviews, src.bookings)


def status_breakdown(spark: SparkSession, source_dir: str) -> DataFrame:
    """Booking rows, distinct bookings and amount per status exactly as stored."""
    return quality.status_breakdown(load_sources(spark, source_dir).bookings)


def cancellation_rate_by_type(spark: SparkSession, source_dir: str) -> DataFrame:
    """Share of silver bookings per property type whose status is a cancellation."""
    return quality.cancellation_rate_by_type(build_layers(spark, source_dir).silver_bookings)


def rating_distribution(spark: SparkSession, source_dir: str) -> DataFrame:
    """Live review rows per distinct rating value and their share."""
    return quality.rating_distribution(load_sources(spark, source_dir).reviews)


# ---- reports ----------------------------------------------------------------------------


def top_properties_by_revenue(spark: SparkSession, source_dir: str) -> DataFrame:
    """The 20 highest-revenue properties for the revenue leaderboard."""
    return reports.top_properties_by_revenue(build_layers(spark, source_dir).performance)


def revenue_by_property_type(spark: SparkSession, source_dir: str) -> DataFrame:
    """Revenue, bookings, listings, mean rating and mean price per property type."""
    return reports.revenue_by_property_type(build_layers(spark, source_dir).performance)


def top_destinations(spark: SparkSession, source_dir: str) -> DataFrame:
    """The 15 destinations with the most bookings."""
    return reports.top_destinations(build_layers(spark, source_dir).performance)


def recommendation_distribution(spark: SparkSession, source_dir: str) -> DataFrame:
    """Properties, mean listed and predicted price and mean gap per pricing label."""
    return reports.recommendation_distribution(build_layers(spark, source_dir).prediction)


def high_demand_properties(spark: SparkSession, source_dir: str) -> DataFrame:
    """Up to 25 properties with a demand index above 1.5, busiest first."""
    return reports.high_demand_properties(build_layers(spark, source_dir).prediction)


def kpi_total_revenue(spark: SparkSession, source_dir: str) -> DataFrame:
    """Dashboard figure: total stored revenue."""
    return reports.kpi_total_revenue(build_layers(spark, source_dir).performance)


def kpi_property_count(spark: SparkSession, source_dir: str) -> DataFrame:
    """Dashboard figure: distinct properties in the performance table."""
    return reports.kpi_property_count(build_layers(spark, source_dir).performance)


def kpi_average_rating(spark: SparkSession, source_dir: str) -> DataFrame:
    """Dashboard figure: unweighted mean of per-property ratings."""
    return reports.kpi_average_rating(build_layers(spark, source_dir).performance)


def revenue_by_type_series(spark: SparkSession, source_dir: str) -> DataFrame:
    """Dashboard series: unrounded revenue per property type, largest first."""
    return reports.revenue_by_type_series(build_layers(spark, source_dir).performance)


def property_listing(spark: SparkSession, source_dir: str) -> DataFrame:
    """Dashboard table: title, type, country, revenue, bookings and rating of every property."""
    return reports.property_listing(build_layers(spark, source_dir).performance)


def destination_type_revenue(spark: SparkSession, source_dir: str) -> DataFrame:
    """Revenue, bookings and listings per destination and property type."""
    return reports.destination_type_revenue(build_layers(spark, source_dir).performance)


def price_position_in_segment(spark: SparkSession, source_dir: str) -> DataFrame:
    """Each priced property's listed price against its segment's stored quartiles."""
    return reports.price_position_in_segment(build_layers(spark, source_dir).prediction)


def pricing_model_error(spark: SparkSession, source_dir: str) -> DataFrame:
    """Mean absolute and signed gap between prediction and listed price per segment."""
    return reports.pricing_model_error(build_layers(spark, source_dir).prediction)


def segment_report(spark: SparkSession, source_dir: str) -> DataFrame:
    """Label counts and mean demand index per property type and destination."""
    return reports.segment_report(build_layers(spark, source_dir).prediction)


def revenue_inflation_check(spark: SparkSession, source_dir: str) -> DataFrame:
    """Stored revenue beside per-booking revenue per listing group."""
    lay = build_layers(spark, source_dir)
    revenues = performance.revenue_forms(
        lay.silver_properties, lay.booking_totals, lay.sources.reviews, lay.sources.bookings
    )
    return reports.revenue_inflation_check(revenues)


# ---- activity ---------------------------------------------------------------------------


def property_booking_stats(spark: SparkSession, source_dir: str) -> DataFrame:
    """Per property: silver booking rows, distinct bookings, amount and nights."""
    return activity.property_booking_stats(build_layers(spark, source_dir).booking_totals)


def property_review_stats(spark: SparkSession, source_dir: str) -> DataFrame:
    """Per property: live review rows, distinct reviews, rated rows and mean rating."""
    return activity.property_review_stats(load_sources(spark, source_dir).reviews)


def monthly_booking_trend(spark: SparkSession, source_dir: str) -> DataFrame:
    """Valid booking rows, distinct bookings, nights and amount per check-in month."""
    src = load_sources(spark, source_dir)
    return activity.monthly_booking_trend(src.bookings, src.listings)


def review_activity_by_month(spark: SparkSession, source_dir: str) -> DataFrame:
    """Live review rows, rated rows and mean rating per UTC month of creation."""
    return activity.review_activity_by_month(load_sources(spark, source_dir).reviews)


def average_nightly_rate(spark: SparkSession, source_dir: str) -> DataFrame:
    """Realised nightly rate per property beside its listed price."""
    src = load_sources(spark, source_dir)
    return activity.average_nightly_rate(src.bookings, src.listings)


def guest_booking_summary(spark: SparkSession, source_dir: str) -> DataFrame:
    """Per guest: distinct bookings and properties, nights and spend."""
    src = load_sources(spark, source_dir)
    return activity.guest_booking_summary(src.bookings, src.listings)


def host_performance(spark: SparkSession, source_dir: str) -> DataFrame:
    """Per host: listings, distinct valid bookings, per-booking revenue and mean live rating."""
    lay = build_layers(spark, source_dir)
    return activity.host_performance(lay.silver_properties, lay.sources.bookings, lay.sources.reviews)


def approx_distinct_guests_by_destination(spark: SparkSession, source_dir: str) -> DataFrame:
    """Estimated distinct guests per destination (HyperLogLog++)."""
    return activity.approx_distinct_guests_by_destination(build_layers(spark, source_dir).silver_bookings)


def approx_booking_amount_quantiles(spark: SparkSession, source_dir: str) -> DataFrame:
    """Sketch-based median and 90th percentile booking amount per property type."""
    return activity.approx_booking_amount_quantiles(build_layers(spark, source_dir).silver_bookings)


# ---- publishing -------------------------------------------------------------------------


def full_refresh(spark: SparkSession, source_dir: str, schema: str = DEFAULT_SCHEMA) -> DataFrame:
    """Publish all seven layer tables into `schema`; returns rows stored per table."""
    return refresh.full_refresh(spark, source_dir, schema)


def publish_reports(
    spark: SparkSession, source_dir: str, schema: str = DEFAULT_SCHEMA, source_schema: str = "rental_sources"
) -> DataFrame:
    """Name the source files in the catalog, refresh `schema` from those names, and store every report."""
    sources = published.register_sources(spark, source_dir, source_schema)
    return published.publish_reports(spark, schema, sources)


def table_annotations(spark: SparkSession, source_dir: str, schema: str = DEFAULT_SCHEMA) -> DataFrame:
    """Refresh `schema`, then list the comment and tags stored on each layer table."""
    refresh.full_refresh(spark, source_dir, schema)
    return refresh.table_annotations(spark, schema)


# ---- current state ----------------------------------------------------------------------


def bookings_current_state(spark: SparkSession, source_dir: str) -> DataFrame:
    """Latest version of every booking."""
    return current_state.bookings_current_state(load_sources(spark, source_dir).bookings)


def reviews_current_state(spark: SparkSession, source_dir: str) -> DataFrame:
    """Latest version of every review."""
    return current_state.reviews_current_state(load_sources(spark, source_dir).reviews)


def booking_version_history(spark: SparkSession, source_dir: str, schema: str = DEFAULT_SCHEMA) -> DataFrame:
    """Store every version of every booking with the period in which it held."""
    history = bookings_history.booking_version_history(load_sources(spark, source_dir).bookings)
    catalog.materialize(spark, history, schema, "booking_version_history", bookings_history.HISTORY_INFO)
    return catalog.read_published(spark, schema, "booking_version_history")


def overbooked_periods(spark: SparkSession, source_dir: str) -> DataFrame:
    """Runs of nights for which a property is promised to several bookings."""
    history = bookings_history.booking_version_history(load_sources(spark, source_dir).bookings)
    return bookings_history.overbooked_periods(history)


def revenue_reconciliation(spark: SparkSession, source_dir: str) -> DataFrame:
    """The steps from the dashboard's total revenue to what current, uncancelled bookings amount to."""
    lay = build_layers(spark, source_dir)
    return bookings_history.revenue_reconciliation(lay.performance, lay.silver_properties, lay.sources.bookings)


def host_portfolio_concentration(spark: SparkSession, source_dir: str) -> DataFrame:
    """Each host's share of a destination's listings and revenue."""
    lay = build_layers(spark, source_dir)
    return activity.host_portfolio_concentration(lay.silver_properties, lay.sources.bookings)


def demand_forecast(
    spark: SparkSession, source_dir: str, first_month: datetime.date = datetime.date(2025, 7, 1)
) -> DataFrame:
    """Forecast and actual booked nights per destination for the half-year from `first_month` on."""
    lay = build_layers(spark, source_dir)
    return forecast.demand_forecast(lay.silver_bookings, lay.sources.destinations, first_month)


def booking_pace(spark: SparkSession, source_dir: str) -> DataFrame:
    """How booked nights build up before each arrival month, per destination."""
    lay = build_layers(spark, source_dir)
    return timing.booking_pace(bookings_history.booking_version_history(lay.sources.bookings), lay.silver_properties)


def booking_time_features(spark: SparkSession, source_dir: str) -> DataFrame:
    """What was known about a property each time it was booked, with the rate paid."""
    src = load_sources(spark, source_dir)
    return timing.booking_time_features(bookings_history.booking_version_history(src.bookings), src.bookings, src.reviews)


def seasonal_price_calendar(spark: SparkSession, source_dir: str) -> DataFrame:
    """Twelve monthly prices per property that follow its destination's season."""
    lay = build_layers(spark, source_dir)
    return timing.seasonal_price_calendar(lay.scored, lay.silver_bookings)


def nearby_price_comparison(spark: SparkSession, source_dir: str) -> DataFrame:
    """Each listing's price against the nearest similar listings, whatever their destination."""
    return nearby.nearby_price_comparison(load_sources(spark, source_dir).listings)


# ---- learned model ----------------------------------------------------------------------


def learned_price_model(spark: SparkSession, source_dir: str) -> DataFrame:
    """Log-linear price model fitted on silver listings, scored on every complete listing."""
    return learned.learned_price_model(build_layers(spark, source_dir).silver_properties)


def segment_price_drift(spark: SparkSession, source_dir: str) -> DataFrame:
    """Realised nightly rate per segment and check-in month against the listed segment mean."""
    lay = build_layers(spark, source_dir)
    return activity.segment_price_drift(lay.silver_bookings, prediction.segment_benchmarks(lay.silver_properties))


def listing_version_conflicts(spark: SparkSession, source_dir: str) -> DataFrame:
    """Property ids whose listing rows disagree, with the attributes that differ."""
    return quality.listing_version_conflicts(load_sources(spark, source_dir).listings)


def review_response_latency(spark: SparkSession, source_dir: str) -> DataFrame:
    """Days from check-out to review per month of review creation."""
    src = load_sources(spark, source_dir)
    return activity.review_response_latency(src.reviews, src.bookings)


def destination_occupancy(spark: SparkSession, source_dir: str) -> DataFrame:
    """Booked nights per destination and check-in month against the nights on offer."""
    lay = build_layers(spark, source_dir)
    return activity.destination_occupancy(lay.sources.bookings, lay.sources.listings, lay.silver_properties)
