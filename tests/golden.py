"""A small hand-built rental data set whose results were worked out by hand.

All names and values are made up for the tests.  Each row exercises one rule: clamps at
both ends, the review multiplication of revenue, soft deletes, NULL dates, prices and
types, an unknown destination and an orphan booking.
"""

from __future__ import annotations

import os
from datetime import date, datetime, timezone

from pyspark.sql import DataFrame, SparkSession

from lodgepole.sources import schemas
from lodgepole.sources.tables import Sources

TS = datetime(2024, 1, 1, tzinfo=timezone.utc)

DESTINATIONS = [
    (1, "Lisbon", "Portugal", "Lisboa", "LX"),
    (2, "Kyoto", "Japan", None, None),
    (3, "Oslo", "Norway", "Oslo", "OS"),
]

# property_id, destination_id, property_type, base_price
_PROPERTIES = [
    (1, 1, "Apartment", 100.0),
    (2, 1, "Apartment", 240.0),
    (3, 1, "Apartment", 300.0),
    (4, 1, "Apartment", 400.0),
    (5, 2, "Villa", 500.0),
    (6, 2, "Cabin", None),
    (7, 1, None, 150.0),
    (8, 99, "Villa", 700.0),
]

# booking_id, property_id, check_in, check_out, total_amount, status
_BOOKINGS = [
    (1, 1, date(2024, 1, 1), date(2024, 1, 2), 100.0, "confirmed"),
    (2, 1, date(2024, 2, 28), date(2024, 3, 1), 200.0, "confirmed"),
    (3, 1, date(2024, 4, 1), date(2024, 4, 4), 300.0, "pending"),
    (4, 1, date(2024, 5, 1), date(2024, 5, 5), 400.0, "cancelled"),
    (5, 2, date(2024, 1, 10), date(2024, 1, 11), 250.0, "confirmed"),
    (6, 3, date(2024, 1, 10), date(2024, 1, 10), 300.0, "confirmed"),
    (7, 3, date(2024, 1, 12), date(2024, 1, 10), 300.0, "confirmed"),
    (8, 4, date(2024, 1, 10), None, 400.0, "confirmed"),
    (9, 7, date(2024, 1, 10), date(2024, 1, 11), 80.0, "confirmed"),
    (10, 8, date(2024, 1, 10), date(2024, 1, 11), 700.0, "confirmed"),
    (11, 999, date(2024, 1, 10), date(2024, 1, 11), 50.0, "confirmed"),
]

# review_id, property_id, rating, is_deleted
_REVIEWS = [
    (1, 1, 5.0, False),
    (2, 1, 4.0, False),
    (3, 1, 1.0, True),
    (4, 2, 2.0, False),
    (5, 2, 5.0, None),
    (6, 3, 4.0, False),
    (7, 3, None, False),
    (8, 4, 3.0, True),
]


def listing_rows(extra=()):
    rows = [
        (pid, 10, dest, f"Listing {pid}", "A quiet place", price, ptype, 2, 1, 1, 0.0, 0.0, TS)
        for pid, dest, ptype, price in _PROPERTIES
    ]
    return rows + list(extra)


def booking_rows(extra=()):
    rows = [
        (bid, 100 + bid, pid, cin, cout, 2, amount, status, TS, TS)
        for bid, pid, cin, cout, amount, status in _BOOKINGS
    ]
    return rows + list(extra)


def review_rows(extra=()):
    rows = [(rid, rid, pid, 200 + rid, rating, "fine", deleted, TS, TS) for rid, pid, rating, deleted in _REVIEWS]
    return rows + list(extra)


def sources(spark: SparkSession, bookings=None, listings=None, reviews=None, destinations=None) -> Sources:
    def make(rows, schema) -> DataFrame:
        return spark.createDataFrame(rows, schema)

    return Sources(
        bookings=make(booking_rows() if bookings is None else bookings, schemas.BOOKINGS),
        listings=make(listing_rows() if listings is None else listings, schemas.LISTINGS),
        reviews=make(review_rows() if reviews is None else reviews, schemas.REVIEWS),
        destinations=make(DESTINATIONS if destinations is None else destinations, schemas.DESTINATIONS),
    )


def write_sources(src: Sources, folder: str) -> str:
    """Store the four tables as Parquet under `folder`, one folder per table."""
    for name in ("bookings", "listings", "reviews", "destinations"):
        getattr(src, name).coalesce(1).write.parquet(os.path.join(folder, f"{name}.parquet"))
    return folder
