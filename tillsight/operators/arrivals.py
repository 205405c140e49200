"""Delivery delay of event lines: how long after the sale a line was landed.

The landing path carries the delivery day (``.../yyyy-MM-dd/...``); the sale
day comes from the event time. Lines delivered two or more days late shift
yesterday's reports, so they are counted per store and delivery day.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillsight.functions.text import unicode_trim
from tillsight.functions.timestamps import parse_event_time

# A delivery folder: a yyyy-MM-dd path segment.
DELIVERY_DAY_PATTERN = r"/([0-9]{4}-[0-9]{2}-[0-9]{2})/"


def with_delivery_lag(events: DataFrame) -> DataFrame:
    """Add ``delivery_date`` (from the path), ``sale_date`` and ``lag_days``; null when unreadable."""
    delivery = F.regexp_extract(F.concat(F.lit("/"), F.col("source_file")), DELIVERY_DAY_PATTERN, 1)
    delivery = F.nullif(delivery, F.lit("")).try_cast("date")
    sale = F.to_date(parse_event_time(unicode_trim(F.col("event_timestamp"))))
    return events.select(
        "*",
        delivery.alias("delivery_date"),
        sale.alias("sale_date"),
        F.date_diff(delivery, sale).alias("lag_days"),
    )


def late_arrivals(events: DataFrame, min_lag_days: int = 2) -> DataFrame:
    """Per (trimmed store_id, delivery_date): lines, lines at least ``min_lag_days`` late, largest lag.

    Lines without a readable delivery day or event time are left out.
    """
    lagged = with_delivery_lag(events).where(F.col("lag_days").isNotNull())
    return lagged.groupBy(unicode_trim(F.col("store_id")).alias("store_id"), "delivery_date").agg(
        F.count(F.lit(1)).alias("total_lines"),
        F.count_if(F.col("lag_days") >= min_lag_days).alias("late_lines"),
        F.max("lag_days").alias("max_lag_days"),
    )
