"""Short-term-rental market analytics on Spark.

Raw listing scrapes and nightly calendars become a cleaned per-listing table
of revenue, booking-rate and pricing features; from it the library computes
market insights, profiles, correlations and seasonal trends, and fits, tunes
and scores regression models for many cities in one job.
"""

__all__ = ["__version__"]
__version__ = "0.1.0"
