"""Expected baskets per store and day, to plan staff and checkouts."""

from __future__ import annotations

from datetime import date, timedelta

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def daily_baskets(txn: DataFrame) -> DataFrame:
    """store_id, sale_date and the number of baskets."""
    days = txn.select("store_id", F.to_date("transaction_timestamp").alias("sale_date")).where("sale_date is not null")
    return days.groupBy("store_id", "sale_date").agg(F.count("*").alias("transactions"))


def _days(daily: DataFrame, first: date, n: int) -> DataFrame:
    return daily.sparkSession.range(n).select(F.date_add(F.lit(first), F.col("id").cast("int")).alias("sale_date"))


def forecast(daily: DataFrame, first: date, start: date, horizon: int = 28) -> DataFrame:
    """Expected baskets of every store in ``daily`` for ``horizon`` days from ``start``, learned from ``first`` to the day before.

    The whole chain's mean for the day of the week is shared out by each
    store's part of all baskets. Days without sales count as 0.
    """
    stores = daily.groupBy("store_id").agg(F.coalesce(F.sum(F.when(F.col("sale_date") < F.lit(start), F.col("transactions"))), F.lit(0)).alias("own"))
    totals = daily.where(F.col("sale_date") < F.lit(start)).groupBy("sale_date").agg(F.sum("transactions").alias("transactions"))
    known = _days(daily, first, max(0, (start - first).days)).join(totals, "sale_date", "left")
    known = known.select(F.weekday("sale_date").alias("weekday"), F.coalesce("transactions", F.lit(0)).alias("transactions"))
    weekdays = known.groupBy("weekday").agg(F.avg("transactions").alias("expected"))
    every = stores.agg(F.sum("own").alias("every"))
    ahead = _days(daily, start, horizon).withColumn("weekday", F.weekday("sale_date")).join(weekdays, "weekday", "left")
    # Every store gets every day ahead: the days and the total are a few rows.
    pairs = stores.crossJoin(F.broadcast(every)).crossJoin(F.broadcast(ahead))
    share = F.when(F.col("every") > 0, F.col("own") / F.col("every"))
    return pairs.select("store_id", "sale_date", F.coalesce(F.col("expected") * share, F.lit(0.0)).alias("predicted_transactions"))


def tested_forecast(daily: DataFrame, first: date, last: date, horizon: int = 28) -> DataFrame:
    """The forecast for the last ``horizon`` days up to ``last``, learned from earlier ones, beside what came."""
    predicted = forecast(daily, first, last - timedelta(days=horizon - 1), horizon)
    return predicted.join(daily, ["store_id", "sale_date"], "left").select(
        "store_id", "sale_date", F.coalesce("transactions", F.lit(0)).alias("actual_transactions"), "predicted_transactions"
    )
