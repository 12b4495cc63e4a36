"""Rental-marketplace analytics on Apache Spark.

Raw listings, bookings, reviews and destinations are refined through bronze,
silver and gold tables, scored by a rule-based pricing model and summarised in
revenue, demand and data-quality reports.  Every step is a function from
DataFrames to a DataFrame, so Catalyst plans each job end to end.
"""

__version__ = "0.1.0"
