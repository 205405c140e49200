"""Profiling and data-quality reports over the raw event feed.

Everything here is a distributed aggregate over the whole feed: one pass for
the profile and the counters, grouped counts for the lists. Reference-list
membership is a join with the distinct list keys.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillsight.functions.membership import flag_known
from tillsight.functions.numeric import is_finite_number, number_is_negative, number_is_positive
from tillsight.functions.text import is_blank, unicode_trim
from tillsight.functions.timestamps import parse_event_time


def source_profile(events: DataFrame, stores: DataFrame, products: DataFrame, promotions: DataFrame) -> DataFrame:
    """One row: feed size, distinct IDs as given, list sizes and the parseable time range."""
    ts = parse_event_time(unicode_trim(F.col("event_timestamp")), allow_t=True)
    feed = events.agg(
        F.count(F.lit(1)).alias("total_events"),
        F.count_distinct("transaction_id").alias("unique_transactions"),
        F.count_distinct("store_id").alias("unique_stores"),
        F.count_distinct("product_id").alias("unique_products"),
        F.min(ts).alias("earliest_timestamp"),
        F.max(ts).alias("latest_timestamp"),
    )
    sizes = (
        stores.agg(F.count(F.lit(1)).alias("store_rows"))
        .crossJoin(products.agg(F.count(F.lit(1)).alias("product_rows")))
        .crossJoin(promotions.agg(F.count(F.lit(1)).alias("promotion_rows")))
    )
    # All sides are single rows.
    return feed.crossJoin(sizes).select(
        "total_events",
        "unique_transactions",
        "unique_stores",
        "unique_products",
        "store_rows",
        "product_rows",
        "promotion_rows",
        "earliest_timestamp",
        "latest_timestamp",
    )


def distinct_values(events: DataFrame, columns: tuple[str, ...] = ("category", "store_region")) -> DataFrame:
    """Distinct non-null values of each column, as (column, value)."""
    stacked = events.select(
        F.explode(F.array(*[F.struct(F.lit(c).alias("column"), F.col(c).alias("value")) for c in columns])).alias("p")
    ).select("p.column", "p.value")
    return stacked.where(F.col("value").isNotNull()).distinct().orderBy("column", "value")


def column_profile(df: DataFrame) -> DataFrame:
    """Per column: SQL type name, present and missing counts (one aggregate pass)."""
    counts = df.agg(F.count(F.lit(1)).alias("__rows"), *[F.count(F.col(f"`{c}`")).alias(f"__nn_{i}") for i, c in enumerate(df.columns)])
    entries = [
        F.struct(
            F.lit(name).alias("column"),
            F.lit(dtype).alias("data_type"),
            F.col(f"__nn_{i}").alias("non_null"),
            (F.col("__rows") - F.col(f"__nn_{i}")).alias("missing"),
        )
        for i, (name, dtype) in enumerate(df.dtypes)
    ]
    return counts.select(F.inline(F.array(*entries)))


def quality_summary(events: DataFrame, stores: DataFrame, products: DataFrame) -> DataFrame:
    """Nine counters: size, baskets, duplicate IDs, invalid times and amounts, unknown IDs."""
    df = flag_known(events, F.col("store_id"), stores, "store_id", "store_known")
    df = flag_known(df, F.col("product_id"), products, "product_id", "product_known")
    ts = parse_event_time(F.col("event_timestamp"))
    q = unicode_trim(F.col("quantity"))
    unit = unicode_trim(F.col("unit_price"))
    final = unicode_trim(F.col("final_price"))

    def bad_amount(v):
        return ~is_finite_number(v) | number_is_negative(v)

    agg = df.agg(
        F.count(F.lit(1)).alias("total_events"),
        F.count_distinct("transaction_id").alias("unique_transactions"),
        F.count_distinct("event_id").alias("_distinct_ids"),
        F.max(F.col("event_id").isNull().cast("int")).alias("_any_null_id"),
        F.count_if(ts.isNull()).alias("invalid_timestamps"),
        F.count_if(~is_finite_number(q) | ~number_is_positive(q)).alias("invalid_quantities"),
        F.count_if(bad_amount(unit)).alias("invalid_unit_prices"),
        F.count_if(bad_amount(final)).alias("invalid_final_prices"),
        F.count_if(~F.col("store_known")).alias("unknown_stores"),
        F.count_if(~F.col("product_known")).alias("unknown_products"),
    )
    duplicates = F.col("total_events") - F.col("_distinct_ids") - F.coalesce(F.col("_any_null_id"), F.lit(0))
    return agg.select(
        "total_events",
        "unique_transactions",
        duplicates.cast("long").alias("duplicate_event_ids"),
        "invalid_timestamps",
        "invalid_quantities",
        "invalid_unit_prices",
        "invalid_final_prices",
        "unknown_stores",
        "unknown_products",
    )


def unknown_references(events: DataFrame, stores: DataFrame, products: DataFrame) -> DataFrame:
    """Trimmed store and product IDs absent from the lists, with their line counts.

    Each side is counted per ID first (partial aggregation absorbs a hot ID),
    and only then checked against the list.
    """
    out = None
    for reference, column, ref_df in (("store", "store_id", stores), ("product", "product_id", products)):
        ids = unicode_trim(F.col(column))
        counted = (
            events.select(ids.alias("id"))
            .where(~is_blank(F.col("id")))
            .groupBy("id")
            .agg(F.count(F.lit(1)).alias("line_count"))
        )
        flagged = flag_known(counted, F.col("id"), ref_df, column, "known")
        part = flagged.where(~F.col("known")).select(F.lit(reference).alias("reference"), "id", "line_count")
        out = part if out is None else out.unionByName(part)
    return out


def duplicate_event_ids(events: DataFrame, lines_per_task: int = 1_000_000) -> DataFrame:
    """Event IDs on two or more lines, with line and distinct file counts.

    Nearly all IDs are unique, so counting them where they are read would only
    fill the memory of those tasks. The lines are first dealt out by ID, to as
    many tasks as leave each about ``lines_per_task``.
    """
    tasks = max(int(events.sparkSession.conf.get("spark.sql.shuffle.partitions")), -(-events.count() // lines_per_task))
    return (
        events.where(F.col("event_id").isNotNull())
        .select("event_id", "source_file")
        .repartition(tasks, "event_id")
        .groupBy("event_id")
        .agg(F.count(F.lit(1)).alias("line_count"), F.count_distinct("source_file").alias("file_count"))
        .where(F.col("line_count") >= 2)
    )


def rejection_reason_counts(events: DataFrame, stores: DataFrame, products: DataFrame) -> DataFrame:
    """Per ingest rejection reason: lines failing it and their share of all lines.

    A line failing several rules counts once under each. Shows which exporter
    faults dominate the rejects; the reasons are those of the keyed load. The
    feed is read once: lines are first counted per combination of reasons
    (few distinct combinations), and both the per-reason counts and the total
    come from that small table.
    """
    from pyspark.sql import Window

    from tillsight.operators.validation import ingest_reasons, validate_for_ingest

    validated = validate_for_ingest(events, stores, products)
    reasons = F.when(~F.col("accepted"), ingest_reasons(F.col("event_time"))).otherwise(F.lit(""))
    combos = validated.groupBy(reasons.alias("reasons")).agg(F.count(F.lit(1)).alias("lines"))
    # One row per combination of reasons, so this unpartitioned window is small.
    combos = combos.withColumn("_total", F.sum("lines").over(Window.partitionBy()))
    exploded = combos.where(F.col("reasons") != "").select(
        F.explode(F.split(F.col("reasons"), "; ")).alias("reason"), "lines", "_total"
    )
    counted = exploded.groupBy("reason").agg(F.sum("lines").alias("line_count"), F.first("_total").alias("_lines"))
    return counted.select(
        "reason",
        F.col("line_count").cast("long").alias("line_count"),
        F.round(F.col("line_count") * 100.0 / F.col("_lines"), 2).alias("share_percent"),
    )


BASKET_ATTRIBUTES = ("store_id", "store_city", "province", "store_region", "payment_type", "loyalty_flag")


def basket_consistency(keyed_table: DataFrame) -> DataFrame:
    """Baskets whose lines disagree in store, its place, payment type or loyalty flag.

    These are the transactions that the per-transaction roll-up splits into
    several rows. One row per such transaction ID: its line count and the
    sorted distinct values of each attribute. The value lists hold distinct
    values only, so they stay small however many lines a basket has.
    """
    grouped = keyed_table.groupBy("transaction_id").agg(
        F.count(F.lit(1)).alias("line_count"),
        F.array_sort(F.collect_set("store_id")).alias("store_ids"),
        F.array_sort(F.collect_set("payment_type")).alias("payment_types"),
        F.array_sort(F.collect_set("loyalty_flag")).alias("loyalty_flags"),
        F.array_sort(F.collect_set("store_city")).alias("store_cities"),
        F.array_sort(F.collect_set("province")).alias("provinces"),
        F.array_sort(F.collect_set("store_region")).alias("store_regions"),
        # A missing value splits a basket as well, and a set of single values would not show it.
        F.size(F.collect_set(F.struct(*BASKET_ATTRIBUTES))).alias("_kinds"),
    )
    return grouped.where("_kinds > 1").drop("_kinds")


def promotion_date_mismatch(keyed_table: DataFrame, promotions: DataFrame) -> DataFrame:
    """Per promotion ID used on keyed lines: lines, and lines sold outside the promotion's dates.

    A line counts as outside when its sale date is before ``start_date`` or
    after ``end_date`` (both inclusive bounds, ``yyyy-MM-dd``) of every list
    row with its promotion ID. IDs missing from the list are reported with
    ``listed`` false and every line outside.
    """
    lines = keyed_table.where(F.col("promotion_id") != F.lit("")).select(
        "row_key", "promotion_id", F.to_date(parse_event_time(F.col("event_timestamp"))).alias("sale_date")
    )
    windows = promotions.select(
        F.col("promotion_id").alias("_pid"),
        F.col("start_date").try_cast("date").alias("_start"),
        F.col("end_date").try_cast("date").alias("_end"),
    )
    inside = (F.col("sale_date") >= F.col("_start")) & (F.col("sale_date") <= F.col("_end"))
    judged = (
        lines.join(windows, F.col("promotion_id") == F.col("_pid"), "left")
        .groupBy("row_key", "promotion_id")
        .agg(F.max(F.col("_pid").isNotNull()).alias("listed"), F.max(F.coalesce(inside, F.lit(False))).alias("inside"))
    )
    return judged.groupBy("promotion_id").agg(
        F.max("listed").alias("listed"),
        F.count(F.lit(1)).alias("promoted_lines"),
        F.count_if(~F.col("inside")).alias("lines_outside_dates"),
    )


def key_conflicts(entries: DataFrame, name: str, key: str) -> DataFrame:
    """Per ID on several rows of a reference list and attribute in which they differ: the values found.

    A missing value differs from any other. Rows without an ID are left out,
    as no line can refer to them.
    """
    attributes = [(c, kind) for c, kind in entries.dtypes if c != key]
    found = entries.where(F.col(key).isNotNull()).groupBy(F.col(key).alias("id")).agg(
        F.count(F.lit(1)).alias("row_count"),
        *[F.sort_array(F.collect_set(c)).alias(f"{c}_values") for c, _ in attributes],
        *[F.count_if(F.col(c).isNull()).alias(f"{c}_missing") for c, _ in attributes],
    )
    cells = [
        F.struct(
            F.lit(c).alias("attribute"),
            F.col(f"{c}_missing").alias("missing_count"),
            (F.col(f"{c}_values") if kind == "string" else F.lit(None)).cast("array<string>").alias("text_values"),
            (F.col(f"{c}_values") if kind != "string" else F.lit(None)).cast("array<double>").alias("number_values"),
        )
        for c, kind in attributes
    ]
    rows = found.where("row_count > 1").select(F.lit(name).alias("list"), "id", "row_count", F.inline(F.array(*cells)))
    kinds = F.size(F.coalesce("text_values", F.col("number_values").cast("array<string>"))) + (F.col("missing_count") > 0).cast("int")
    return rows.where(kinds > 1).select("list", "id", "attribute", "row_count", "missing_count", "text_values", "number_values")
