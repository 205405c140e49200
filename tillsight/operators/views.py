"""Typed view of the keyed events and the per-transaction roll-up.

``typed_events`` parses the stored strings once: event time, whole-number
quantity and two-decimal money. ``transaction_summary`` groups typed lines by
the seven transaction attributes; lines of one transaction that disagree in
any of them give separate rows. Both can be registered as SQL views.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillsight.functions.numeric import TOTAL_MONEY, VIEW_MONEY, whole_part
from tillsight.functions.timestamps import parse_event_time
from tillsight.schemas import TRANSACTION_KEYS, TYPED_COLUMNS

FLAT_VIEW = "retail_events_flat"
TYPED_VIEW = "retail_events_analytics"
TRANSACTION_VIEW = "transaction_summary"


def typed_events(keyed: DataFrame) -> DataFrame:
    """Keyed rows without promotion_id, with time, quantity and money typed.

    Columns absent from ``keyed`` are left out, so a caller may pass a pruned table.
    """
    cols = []
    for name in [c for c in TYPED_COLUMNS if c in keyed.columns]:
        c = F.col(name)
        if name == "event_timestamp":
            c = parse_event_time(c)
        elif name == "quantity":
            c = whole_part(c, "int")
        elif name in ("unit_price", "discount_amount", "final_price"):
            c = c.try_cast(VIEW_MONEY)
        cols.append(c.alias(name))
    return keyed.select(*cols)


def transaction_summary(typed: DataFrame) -> DataFrame:
    """One row per transaction attribute combination: time, lines, products, units, value."""
    return typed.groupBy(*TRANSACTION_KEYS).agg(
        F.min("event_timestamp").alias("transaction_timestamp"),
        F.count(F.lit(1)).alias("product_lines"),
        F.count_distinct("product_id").alias("distinct_products"),
        F.sum("quantity").cast("long").alias("total_quantity"),
        F.sum("final_price").cast(TOTAL_MONEY).alias("transaction_value"),
    )


def register_views(keyed: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Register the flat, typed and transaction views for SQL users; return (typed, txn)."""
    typed = typed_events(keyed)
    txn = transaction_summary(typed)
    keyed.createOrReplaceTempView(FLAT_VIEW)
    typed.createOrReplaceTempView(TYPED_VIEW)
    txn.createOrReplaceTempView(TRANSACTION_VIEW)
    return typed, txn
