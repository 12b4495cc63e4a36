"""Pieces of DuckDB SQL text shared by the reference queries that test each job.

The reference queries restate what each job returns in plain SQL over the four source
tables, registered under their own names.  They are only used to check the Spark jobs.
"""

from __future__ import annotations


def round_half_away(expr: str, digits: int) -> str:
    """DuckDB rounding that matches Spark's `round` on doubles.

    Spark rounds the shortest decimal form of the double half away from zero; rounding
    the double itself in DuckDB can land on the other side of a tie.  Going through the
    decimal text of the value gives the same result as Spark.
    """
    return f"CAST(round(CAST(CAST(({expr}) AS VARCHAR) AS DECIMAL(38, 18)), {digits}) AS DOUBLE)"


# Source tables conformed to their declared columns, plus the silver layer, as CTEs.
SILVER_PROPERTIES_CTE = """
silver_properties AS (
  SELECT l.property_id, l.host_id, l.destination_id, l.title, l.description, l.base_price,
         l.property_type, l.max_guests, l.bedrooms, l.bathrooms, l.property_latitude,
         l.property_longitude, l.created_at,
         d.destination, d.country, d.state_or_province, d.state_or_province_code
  FROM listings l JOIN destinations d ON l.destination_id = d.destination_id
)"""

SILVER_BOOKINGS_CTE = """
silver_bookings AS (
  SELECT b.booking_id, b.user_id, b.property_id, b.check_in, b.check_out,
         CAST(date_diff('day', b.check_in, b.check_out) AS INTEGER) AS nights_stayed,
         b.guests_count, b.total_amount, b.status, b.created_at, b.updated_at,
         l.property_type, l.destination_id, l.base_price
  FROM bookings b JOIN listings l ON b.property_id = l.property_id
  WHERE b.check_out > b.check_in
)"""

LIVE_REVIEWS_CTE = """
live_reviews AS (
  SELECT * FROM reviews WHERE is_deleted = false
)"""

VALID_BOOKINGS_CTE = """
valid_bookings AS (
  SELECT b.* FROM bookings b
  WHERE b.check_out > b.check_in
    AND b.property_id IN (SELECT property_id FROM listings WHERE property_id IS NOT NULL)
)"""
