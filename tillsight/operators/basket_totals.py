"""Basket totals per store, day and hour, kept current from what changed in the keyed store.

A basket counts on the day of its first line, and its lines can lie on several
days. A refresh therefore compares two states of the store: it finds the
baskets with a line that was added, changed or removed since the last refresh,
takes what they contributed then out of the totals, and puts in what they
contribute now. All other baskets are neither grouped nor summed again.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import DateType, DecimalType, IntegerType, LongType, StringType, StructField, StructType

from tillsight.functions.rounding import half_up
from tillsight.operators.keyed_store import MOST_BROADCAST_KEYS, stored_events
from tillsight.operators.views import transaction_summary, typed_events
from tillsight.schemas import TRANSACTION_KEYS
from tillsight.sources.parted import changed_parts, last_write, read_parts, replace_parts
from tillsight.sources.workspace import store_once

KEYS = ["store_id", "sale_hour", "sale_date"]
SUMS = ["transactions", "product_lines", "total_quantity", "revenue"]
TOTALS_SCHEMA = StructType(
    [StructField("store_id", StringType()), StructField("sale_hour", IntegerType())]
    + [StructField(name, LongType()) for name in SUMS[:3]]
    + [StructField("revenue", DecimalType(38, 2)), StructField("sale_date", DateType())]
)
LINE_COLUMNS = [*TRANSACTION_KEYS, "event_timestamp", "product_id", "quantity", "final_price"]


def basket_totals(events: DataFrame) -> DataFrame:
    """Baskets of keyed ``events``, their lines, units and exact revenue per store, day and hour of their first line."""
    baskets = transaction_summary(typed_events(events.select(LINE_COLUMNS)))
    time = F.col("transaction_timestamp")
    return baskets.groupBy("store_id", F.hour(time).alias("sale_hour"), F.to_date(time).alias("sale_date")).agg(
        F.count(F.lit(1)).alias("transactions"),
        F.sum("product_lines").alias("product_lines"),
        F.coalesce(F.sum("total_quantity"), F.lit(0)).alias("total_quantity"),
        F.coalesce(F.sum("transaction_value"), F.lit(0)).cast("decimal(38,2)").alias("revenue"),
    )


def changed_baskets(spark: SparkSession, store: str, since: int) -> DataFrame:
    """transaction_id of every basket with a line that was added, changed or removed after write ``since``.

    A line that is the same in both states cancels itself out of its basket's
    check sums (two of 64 bits), so that only a row per basket is sent, not every line.
    """
    days = changed_parts(spark, store, since)
    now, before = (stored_events(spark, store, days, as_of) for as_of in (None, since))
    hashes = [F.xxhash64(F.lit(seed), "row_key", *LINE_COLUMNS).alias(f"hash_{seed}") for seed in (1, 2)]
    lines = now.select("transaction_id", *hashes).unionByName(before.select("transaction_id", *hashes))
    sums = lines.groupBy("transaction_id").agg(F.bit_xor("hash_1").alias("first"), F.bit_xor("hash_2").alias("second"))
    return sums.where("first <> 0 or second <> 0").select("transaction_id")


def lines_of(events: DataFrame, baskets: DataFrame, few: bool) -> DataFrame:
    """The lines of ``baskets``; if these are ``few``, all other lines are dropped by a hash of the ID before any is sent."""
    if few:
        hashes = baskets.select(F.xxhash64("transaction_id").alias("id_hash")).distinct()
        events = events.withColumn("id_hash", F.xxhash64("transaction_id")).join(F.broadcast(hashes), "id_hash", "left_semi").drop("id_hash")
    return events.join(baskets, "transaction_id", "left_semi")


def refresh_basket_totals(spark: SparkSession, store: str, path: str) -> None:
    """Bring the totals at ``path`` up to date with the keyed store; days without a changed basket keep their files."""
    now, done = last_write(spark, store)[0], last_write(spark, path)[1]
    if now == done:
        return
    if done:
        changed = store_once(changed_baskets(spark, store, done), "changed-baskets")
        few = changed.count() <= MOST_BROADCAST_KEYS
        after, before = (basket_totals(lines_of(stored_events(spark, store, None, as_of), changed, few)) for as_of in (now, done))
        taken_out = before.select(*KEYS, *[(-F.col(name)).cast(TOTALS_SCHEMA[name].dataType).alias(name) for name in SUMS])
        difference = store_once(after.unionByName(taken_out), "totals-difference")
    else:
        difference = store_once(basket_totals(stored_events(spark, store)), "totals-difference")
    dates = [r[0] for r in difference.select("sale_date").distinct().collect()]
    every = read_parts(spark, path, TOTALS_SCHEMA, "sale_date", dates).unionByName(difference)
    totals = every.groupBy(*KEYS).agg(*[F.sum(name).cast(TOTALS_SCHEMA[name].dataType).alias(name) for name in SUMS]).where("transactions > 0")
    replace_parts(totals.select(TOTALS_SCHEMA.names), path, "sale_date", dates, ["store_id", "sale_hour"], source_write=now)


def stored_basket_totals(spark: SparkSession, path: str) -> DataFrame:
    """store_id, sale_date, sale_hour, transactions, product_lines, total_quantity and total_revenue as of the last refresh."""
    totals = read_parts(spark, path, TOTALS_SCHEMA, "sale_date")
    return totals.select("store_id", "sale_date", "sale_hour", *SUMS[:3], half_up(F.col("revenue")).alias("total_revenue"))
