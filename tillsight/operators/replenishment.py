"""How many units of each product a store needs at the start of a week."""

from __future__ import annotations

import math
from fractions import Fraction

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def reorder_levels(typed: DataFrame, service_level: float = 0.95) -> DataFrame:
    """Per store and product, the units that were enough in ``service_level`` of all weeks, at the least.

    Weeks run from Monday to Sunday and from the first to the last one with any
    line in ``typed``; those without a sale of the product count as demand 0.
    ``typed`` is read twice and should be stored.
    """
    week = F.date_sub(F.to_date("event_timestamp"), F.weekday("event_timestamp"))
    first, last = typed.agg(F.min(week), F.max(week)).first()
    weeks = (last - first).days // 7 + 1 if first else 1
    enough = math.ceil(weeks * Fraction(str(service_level)))
    weekly = typed.groupBy("store_id", "product_id", week.alias("week")).agg(F.coalesce(F.sum("quantity"), F.lit(0)).alias("demand"))
    # A product has one demand per week at most.
    products = weekly.groupBy("store_id", "product_id").agg(F.sort_array(F.collect_list("demand")).alias("demands"), F.sum("demand").alias("total"))
    sold = F.size("demands")
    # The weeks without sales come first in order of demand.
    place = F.lit(enough - weeks) + sold
    return products.select(
        "store_id",
        "product_id",
        F.when(place > 0, F.get("demands", place - 1)).otherwise(0).cast("long").alias("reorder_level"),
        sold.cast("long").alias("weeks_sold"),
        F.element_at("demands", -1).cast("long").alias("peak_demand"),
        (F.col("total") / weeks).cast("double").alias("mean_demand"),
    )
