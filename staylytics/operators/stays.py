"""What happened to nights between scrapes, and which open nights nobody can book.

All steps group or order within (city, listing_id), so one exchange on that
key serves them all.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F


def monthly_bookings(parsed: DataFrame, tasks: Sequence[int] = ()) -> DataFrame:
    """Bookings per city and month of stay, from all scrapes of parsed nights.

    A night that was open in one scrape and taken in the next was booked, the
    reverse was released.  Scrapes that don't say, or contradict themselves,
    are left out.  ``tasks`` as from :func:`staylytics.operators.calendar.tasks_for`.
    """
    night = ["city", "listing_id", "date"]
    scrapes = parsed.repartition(*tasks, "city", "listing_id").groupBy(*night, "scraped_at").agg(
        F.expr("bool_and(coalesce(available = 1, false))").alias("open"),
        F.expr("bool_and(coalesce(available = 0, false))").alias("taken"), F.max("price").alias("price"))
    later = F.lead("open").over(Window.partitionBy(*night).orderBy("scraped_at"))
    pairs = scrapes.where("open OR taken").withColumn("later_open", later).where("later_open IS NOT NULL")
    counts = pairs.groupBy("city", F.trunc("date", "month").alias("month_start")).agg(
        F.count("*").alias("compared"), F.expr("count_if(open AND NOT later_open)").alias("booked"),
        F.expr("count_if(NOT open AND later_open)").alias("released"), F.expr("count_if(open)").alias("began_open"),
        F.expr("sum(if(open AND NOT later_open, coalesce(price, 0D), 0D))").alias("booked_value"))
    return counts.selectExpr("city", "month_start", "compared", "booked", "released",
                             "100D * booked / nullif(began_open, 0) AS booking_share", "booked_value")


def unbookable_nights(nights: DataFrame) -> DataFrame:
    """Per listing: open nights, the gaps they form, and those in gaps too short to book.

    A stay may begin on any night whose minimum stay fits into the rest of its
    gap, and may last to the gap's end.  So all nights from the first such
    night on can be booked, and those before it can't.
    """
    listing = ["city", "listing_id"]
    days = nights.groupBy(*listing, "date").agg(
        F.expr("bool_and(coalesce(available = 1, false))").alias("open"),
        F.expr("greatest(coalesce(max(minimum_nights), 1), 1)").alias("stay"),
        F.expr("coalesce(max(price), 0D)").alias("price"))
    # Consecutive dates less their running number are the same date.
    number = F.row_number().over(Window.partitionBy(*listing, "open").orderBy("date"))
    gaps = days.withColumn("number", number).withColumn("gap", F.expr("if(open, date_sub(date, number), NULL)"))
    gap = Window.partitionBy(*listing, "open", "gap")
    placed = (gaps.withColumn("last", F.max("date").over(gap)).withColumn("length", F.count("*").over(gap))
              .withColumn("bookable_from", F.min(F.expr("if(datediff(last, date) + 1 >= stay, date, NULL)")).over(gap))
              .withColumn("lost", F.expr("open AND (bookable_from IS NULL OR date < bookable_from)")))
    return placed.groupBy(*listing).agg(
        F.expr("count_if(open)").alias("open_nights"), F.expr("count_if(open AND date = last)").alias("gaps"),
        F.expr("max(if(open, length, 0L))").alias("longest_gap"), F.expr("count_if(lost)").alias("unbookable_nights"),
        F.expr("sum(if(lost, price, 0D))").alias("unbookable_value"))
