"""What a promotion did for its product: sales while it ran against the days before."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tillsight.functions.rounding import half_up, half_up_ratio
from tillsight.functions.timestamps import real_date

PROMOTION_PERIOD = ["promotion_id", "product_id", "start_date", "end_date"]


def promotion_uplift(typed: DataFrame, promotions: DataFrame) -> DataFrame:
    """Per listed promotion period, sales of its product against as many days just before it.

    All lines of the product count, whatever promotion they name, and a line
    counts in every period it falls into. Without lines the measures are 0;
    without two real dates in order they are null.
    """
    start, end = real_date(F.col("start_date")), real_date(F.col("end_date"))
    periods = promotions.select(*PROMOTION_PERIOD).distinct().withColumns({"first_day": start, "last_day": end})
    usable = F.coalesce(F.col("last_day") >= F.col("first_day"), F.lit(False))
    before = F.date_sub("first_day", F.datediff("last_day", "first_day") + 1)
    lines = typed.select(
        "product_id", "transaction_id", "quantity", "final_price", "discount_amount", F.to_date("event_timestamp").alias("day")
    )
    sold = lines.join(periods.where(usable).withColumn("before", before), "product_id").where("day between before and last_day")
    promoted = F.col("day") >= F.col("first_day")
    measures = sold.groupBy(*PROMOTION_PERIOD).agg(
        F.count_distinct(F.when(promoted, F.col("transaction_id"))).alias("promoted_transactions"),
        F.count_distinct(F.when(~promoted, F.col("transaction_id"))).alias("baseline_transactions"),
        F.sum(F.when(promoted, F.col("quantity"))).alias("promoted_quantity"),
        F.sum(F.when(~promoted, F.col("quantity"))).alias("baseline_quantity"),
        F.sum(F.when(promoted, F.col("final_price"))).alias("promoted_revenue"),
        F.sum(F.when(~promoted, F.col("final_price"))).alias("baseline_revenue"),
        F.sum(F.when(promoted, F.col("discount_amount"))).alias("promoted_discount"),
    )
    same = reduce(Column.__and__, [F.col(f"p.{c}").eqNullSafe(F.col(f"m.{c}")) for c in PROMOTION_PERIOD])
    joined = periods.alias("p").join(measures.alias("m"), same, "left").select(
        *[F.col(f"p.{c}") for c in PROMOTION_PERIOD],
        *[F.when(usable, F.coalesce(c, F.lit(0))).alias(c) for c in measures.columns if c not in PROMOTION_PERIOD],
    )
    change = (F.col("promoted_quantity") - F.col("baseline_quantity")) * 100
    money = ["promoted_revenue", "baseline_revenue", "promoted_discount"]
    return joined.withColumn("quantity_change_percent", half_up_ratio(change, F.col("baseline_quantity"))).withColumns(
        {c: half_up(F.col(c)) for c in money}
    )
