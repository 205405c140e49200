"""Why a store earns more or less than the average store: baskets, units per basket or revenue per unit."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

WHOLE = "decimal(38,0)"


def _money(numerator: Column, denominator: Column) -> Column:
    """numerator / denominator whole cents, rounded half away from zero without an inexact step, as an amount."""
    doubled = F.abs(numerator) * 2 + denominator
    cents = F.call_function("div", doubled.cast(WHOLE), F.when(denominator > 0, denominator * 2).cast(WHOLE))
    return (F.when(numerator < 0, -cents).otherwise(cents) / 100).cast("double")


def store_revenue_drivers(transactions: DataFrame) -> DataFrame:
    """Per store_id: its sums and its gap to the average store, split into three effects that add up to the gap.

    The effects change one figure at a time from the chain's to the store's:
    the number of transactions, then units per transaction, then revenue per
    unit. The last two are null if no units were sold at all.
    """
    cents = F.coalesce(F.sum("transaction_value"), F.lit(0)) * 100
    sums = [F.count(F.lit(1)), F.coalesce(F.sum("total_quantity"), F.lit(0)), cents]
    names = ["baskets", "units", "cents"]
    stores = transactions.groupBy("store_id").agg(*[c.cast(WHOLE).alias(name) for c, name in zip(sums, names)])
    chain = stores.agg(F.count(F.lit(1)).cast(WHOLE).alias("stores"), *[F.sum(name).cast(WHOLE).alias(f"all_{name}") for name in names])
    # One row, so the broadcast has a proven size.
    rows = stores.crossJoin(F.broadcast(chain))
    baskets, units, cents, n = (F.col(name) for name in (*names, "stores"))
    all_baskets, all_units, all_cents = (F.col(f"all_{name}") for name in names)
    return rows.select(
        "store_id",
        baskets.cast("long").alias("transactions"),
        units.cast("long").alias("total_quantity"),
        (cents / 100).cast("double").alias("total_revenue"),
        _money(cents * n - all_cents, n).alias("revenue_gap"),
        _money(all_cents * (baskets * n - all_baskets), all_baskets * n).alias("transactions_effect"),
        _money(all_cents * (units * all_baskets - baskets * all_units), all_baskets * all_units).alias("basket_size_effect"),
        _money(cents * all_units - units * all_cents, all_units).alias("unit_revenue_effect"),
    )
