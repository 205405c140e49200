"""Batch pipeline cleaning and derived columns.

``clean_events`` keeps raw lines whose text has the exported shape and whose
values make sense, then trims and types them; failures are dropped silently.
``transform_events`` appends the calendar, net sales, discount percentage and
promotion status. Neither removes repeated lines.

All checks are column predicates inside one filter, so Catalyst fuses them
into a single whole-stage-codegen scan; every cast is a ``try_cast`` so that
no ordering of the predicates can raise.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tillsight.functions.numeric import DIGITS_PATTERN, PLAIN_DECIMAL_PATTERN
from tillsight.functions.text import pipeline_trim
from tillsight.functions.timestamps import PADDED_SHAPE, english_day_name, parse_event_time
from tillsight.schemas import EVENT_FIELDS

_TRIMMED = EVENT_FIELDS[:10]
_AMOUNTS = ["unit_price", "discount_amount", "final_price"]


def _non_empty_after_trim(name: str) -> Column:
    return F.coalesce(pipeline_trim(F.col(name)) != F.lit(""), F.lit(False))


def ids_present(df: DataFrame) -> Column:
    """event_id is present and not the header word (a blank one passes); other IDs non-empty."""
    return (
        F.col("event_id").isNotNull()
        & (F.col("event_id") != F.lit("event_id"))
        & _non_empty_after_trim("transaction_id")
        & _non_empty_after_trim("store_id")
        & _non_empty_after_trim("product_id")
    )


def text_has_pipeline_shape() -> Column:
    """Untrimmed timestamp and numbers have exactly the exported digit shapes."""
    ok = F.col("event_timestamp").rlike(PADDED_SHAPE) & F.col("quantity").rlike(DIGITS_PATTERN)
    for name in _AMOUNTS:
        ok = ok & F.col(name).rlike(PLAIN_DECIMAL_PATTERN)
    return F.coalesce(ok, F.lit(False))


def trim_and_type(df: DataFrame) -> DataFrame:
    """Trim the first ten fields, type quantity as int and amounts as double."""
    cols = []
    for name in EVENT_FIELDS:
        if name in _TRIMMED:
            cols.append(pipeline_trim(F.col(name)).alias(name))
        elif name == "quantity":
            cols.append(F.col(name).try_cast("int").alias(name))
        elif name in _AMOUNTS:
            cols.append(F.col(name).try_cast("double").alias(name))
        else:
            cols.append(F.col(name))
    return df.select(*cols)


def values_valid() -> Column:
    """Positive quantity and non-negative amounts (null fails)."""
    ok = F.col("quantity") > 0
    for name in _AMOUNTS:
        ok = ok & (F.col(name) >= 0)
    return F.coalesce(ok, F.lit(False))


def clean_events(raw: DataFrame) -> DataFrame:
    """Raw event lines that pass the pipeline's filters, trimmed and typed (18 columns)."""
    shaped = raw.where(ids_present(raw) & text_has_pipeline_shape())
    return trim_and_type(shaped).where(values_valid())


def transform_events(clean: DataFrame) -> DataFrame:
    """Append hour_of_day, day_of_week, month, weekend_indicator, net_sales,
    discount_percentage and promotion_status to clean event lines."""
    ts = parse_event_time(F.col("event_timestamp"))
    gross = F.col("quantity") * F.col("unit_price")
    day = F.dayofweek(ts)
    flag = F.col("promotion_flag")
    return clean.select(
        *[F.col(c) for c in EVENT_FIELDS],
        F.hour(ts).alias("hour_of_day"),
        english_day_name(ts).alias("day_of_week"),
        F.month(ts).alias("month"),
        F.when(ts.isNull(), F.lit(None).cast("string"))
        .when(day.isin(1, 7), F.lit("Y"))
        .otherwise(F.lit("N"))
        .alias("weekend_indicator"),
        (gross - F.col("discount_amount")).alias("net_sales"),
        F.when(gross > 0, F.col("discount_amount") / gross * 100)
        .otherwise(F.lit(0.0))
        .alias("discount_percentage"),
        F.when(flag.isNull(), F.lit(None).cast("string"))
        .when(flag == F.lit("Y"), F.lit("Promotional"))
        .otherwise(F.lit("Non-Promotional"))
        .alias("promotion_status"),
    )
