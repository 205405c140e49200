"""The keyed event table: one row per ``store#reversed-time#event`` key.

The key puts a store's events together and its newest first. Loading keeps,
for every key, the accepted line that arrived last (file, then line number),
so a rerun over the same feed gives the same table. The table is stored as
Parquet range-partitioned and sorted by ``row_key``: row-group statistics then
let point gets, prefix scans and range reads skip almost every file.

Deduplication is a hash aggregate of ``max_by(row, arrival)`` per key. It
aggregates partially before the shuffle and needs no sort, and because keys
contain the event ID, no key is hot even when one store is.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import DecimalType

from tillsight.functions.text import empty_as_blank, unicode_trim
from tillsight.functions.timestamps import epoch_millis, parse_event_time
from tillsight.operators.validation import TRIMMED_PREFIX, ingest_reasons, t, validate_for_ingest, with_ingest_reasons
from tillsight.schemas import KEYED_COLUMNS
from tillsight.sources.workspace import store_once

# Largest signed 64-bit value; the key holds it minus the event's epoch milliseconds.
LONG_MAX = 9223372036854775807

VALUE_COLUMNS = KEYED_COLUMNS[1:]


def row_key(store_id: Column, event_time: Column, event_id: Column, zone: str = "UTC") -> Column:
    """``store#(2^63-1 - epoch ms)#event``, with the time read in ``zone``; exact for times before 1970 too."""
    if zone != "UTC":
        event_time = F.convert_timezone(F.lit(zone), F.lit("UTC"), event_time)
    reversed_ms = F.lit(LONG_MAX).cast(DecimalType(20, 0)) - epoch_millis(event_time).cast(DecimalType(20, 0))
    return F.concat(store_id, F.lit("#"), reversed_ms.cast("string"), F.lit("#"), event_id)


def keyed_values() -> list[Column]:
    """The seventeen stored cells from trimmed fields, null written as ''."""
    return [empty_as_blank(t(name)).alias(name) for name in VALUE_COLUMNS]


def accepted_rows(validated: DataFrame) -> DataFrame:
    """Accepted lines as keyed rows, still one per line, with their arrival position."""
    return validated.where(F.col("accepted")).select(
        row_key(t("store_id"), F.col("event_time"), t("event_id")).alias("row_key"),
        *keyed_values(),
        "source_file",
        "line_number",
    )


def latest_per_key(rows: DataFrame, order_cols: list[str], columns: list[str] | None = None) -> DataFrame:
    """One row per ``row_key``: the one greatest in ``order_cols``.

    ``columns`` limits the carried value columns. Catalyst cannot prune fields
    out of the aggregated struct, so a caller that needs a few columns names
    them here and the shuffle carries only those.
    """
    values = [c for c in VALUE_COLUMNS if columns is None or c in columns]
    winner = F.max_by(F.struct(*values), F.struct(*order_cols)).alias("w")
    return rows.groupBy("row_key").agg(winner).select("row_key", *[F.col(f"w.{c}").alias(c) for c in values])


def build_keyed(
    events: DataFrame, stores: DataFrame, products: DataFrame, columns: list[str] | None = None
) -> DataFrame:
    """The keyed table as a DataFrame: validate, key, keep the last arrival per key.

    With ``columns``, only those value columns (plus ``row_key``) are kept.
    """
    validated = validate_for_ingest(events, stores, products)
    return latest_per_key(accepted_rows(validated), ["source_file", "line_number"], columns)


def load_summary(validated: DataFrame, expected_processed: int | None = None) -> DataFrame:
    """processed, inserted (accepted lines), rejected and errors (accepted without a key).

    With ``expected_processed``, a ``matches_expected`` column tells whether
    the load read exactly that many lines, the check a scheduled load makes
    against the size its source announced.
    """
    key = row_key(t("store_id"), F.col("event_time"), t("event_id"))
    summary = validated.agg(
        F.count(F.lit(1)).alias("processed"),
        F.count_if(F.col("accepted")).alias("inserted"),
        F.count_if(~F.col("accepted")).alias("rejected"),
        F.count_if(F.col("accepted") & key.isNull()).alias("errors"),
    )
    if expected_processed is None:
        return summary
    return summary.withColumn("matches_expected", F.col("processed") == F.lit(expected_processed))


def reject_log(validated: DataFrame) -> DataFrame:
    """Rejected lines with their landing position, event ID and reasons."""
    return with_ingest_reasons(validated.where(~F.col("accepted"))).select(
        "source_file", "line_number", "event_id", F.col("reasons").alias("rejection_reason")
    )


def write_keyed(
    keyed_table: DataFrame, path: str, partitions: int | None = None, max_rows_per_file: int = 10_000_000
) -> None:
    """Write the table range-partitioned and sorted by row_key; refuses an existing path.

    Without ``partitions``, the range count follows the input: at least one
    range per input file and never fewer than the shuffle setting, so the
    sort work per task stays near one input file whatever the total size.
    Files hold at most ``max_rows_per_file`` rows; a task's files keep key
    order in their names, so reading files in name order reads keys in order.
    """
    spark = keyed_table.sparkSession
    n = partitions or max(int(spark.conf.get("spark.sql.shuffle.partitions")), len(keyed_table.inputFiles()))
    _write_ranges(keyed_table.repartitionByRange(n, "row_key"), path, max_rows_per_file)


def _write_ranges(ranges: DataFrame, path: str, max_rows_per_file: int = 10_000_000) -> None:
    """Write a table whose partitions are key ranges, each sorted by row_key."""
    writer = ranges.sortWithinPartitions("row_key").write.mode("errorifexists").option("maxRecordsPerFile", max_rows_per_file)
    writer.parquet(path, compression="zstd")


def load_keyed_events(
    events: DataFrame,
    stores: DataFrame,
    products: DataFrame,
    table_path: str,
    reject_path: str | None = None,
    existing: DataFrame | None = None,
    zone: str = "UTC",
    rows_per_range: int = 2_000_000,
) -> tuple[DataFrame, DataFrame]:
    """Validate, key and write the table (and the reject log); return (table, summary).

    With ``existing``, a keyed table loaded earlier with the same ``zone``, the
    result holds its rows too; a delivered line replaces the row of its key.
    The earlier feed is not read again. ``table_path`` must be a new folder.

    The number of key ranges grows with the rows, so that each sorting task
    has about ``rows_per_range`` of them at any size. Lines go to their range
    first and are compared there, so they are sent between executors only once.
    """
    spark = events.sparkSession
    verdict = line_verdicts(events, stores, products, zone)
    lines = verdict.where("accepted").select("row_key", *VALUE_COLUMNS, F.lit(True).alias("delivered"), "source_file", "line_number")
    if existing is not None:
        lines = lines.unionByName(existing.withColumn("delivered", F.lit(False)), allowMissingColumns=True)
    ranges = max(int(spark.conf.get("spark.sql.shuffle.partitions")), -(-lines.count() // rows_per_range))
    _write_ranges(latest_per_key(lines.repartitionByRange(ranges, "row_key"), ["delivered", "source_file", "line_number"]), table_path)
    if reject_path is not None:
        rejects_of(verdict).write.mode("errorifexists").parquet(reject_path)
    return spark.read.parquet(table_path), summary_of(verdict)


def line_verdicts(events: DataFrame, stores: DataFrame, products: DataFrame, zone: str = "UTC") -> DataFrame:
    """Validate the feed once and store a narrow verdict per line in the shared folder.

    All lines have their cells, accepted ones also their row key and the day of its time, rejected ones their event ID.
    Reasons are told from the cells by :func:`rejects_of`, for the rejected lines only.
    """
    validated = validate_for_ingest(events, stores, products)
    accepted = F.col("accepted")
    time = F.col("event_time") if zone == "UTC" else F.convert_timezone(F.lit(zone), F.lit("UTC"), F.col("event_time"))
    verdict = validated.select(
        "accepted",
        "source_file",
        "line_number",
        F.when(~accepted, F.col("event_id")).alias("event_id"),
        row_key(t("store_id"), F.col("event_time"), t("event_id"), zone).alias("row_key"),
        F.to_date(time).alias("sale_day"),
        *keyed_values(),
        "store_known",
        "product_known",
    )
    return store_once(verdict, "verdicts")


def rejects_of(verdict: DataFrame) -> DataFrame:
    """The rejected lines among :func:`line_verdicts` with their reasons."""
    rejected = verdict.where("not accepted")
    trimmed = {TRIMMED_PREFIX + name: F.col(name) for name in VALUE_COLUMNS}
    rejected = rejected.withColumns({**trimmed, TRIMMED_PREFIX + "event_id": unicode_trim("event_id")})
    reasons = ingest_reasons(parse_event_time(t("event_timestamp"))).alias("rejection_reason")
    return rejected.select("source_file", "line_number", "event_id", reasons)


def summary_of(verdict: DataFrame) -> DataFrame:
    """How many lines :func:`line_verdicts` processed, inserted and rejected, and accepted without a key."""
    return verdict.agg(
        F.count(F.lit(1)).alias("processed"),
        F.count_if("accepted").alias("inserted"),
        F.count_if(~F.col("accepted")).alias("rejected"),
        F.count_if(F.col("accepted") & F.col("row_key").isNull()).alias("errors"),
    )


# Lookups. Keys compare by UTF-8 bytes, Spark's default string ordering.


def keyed_count(keyed: DataFrame) -> DataFrame:
    return keyed.agg(F.count(F.lit(1)).alias("key_count"))


def keyed_scan(keyed: DataFrame, n: int = 3) -> DataFrame:
    return keyed.orderBy("row_key").limit(n)


def keyed_get(keyed: DataFrame, key: str) -> DataFrame:
    return keyed.where(F.col("row_key") == F.lit(key))


def store_prefix_scan(keyed: DataFrame, store: str, n: int = 5) -> DataFrame:
    """The store's n newest events: keys that start with ``store#``."""
    rows = keyed.where(F.col("row_key").startswith(store + "#"))
    return rows.orderBy("row_key").limit(n).select(
        "row_key", "event_timestamp", "transaction_id", "product_name", "final_price"
    )


def transaction_lookup(keyed: DataFrame, transaction_id: str) -> DataFrame:
    rows = keyed.where(F.col("transaction_id") == F.lit(transaction_id))
    return rows.orderBy("row_key").select(
        "row_key", "transaction_id", "event_timestamp", "product_name", "quantity", "final_price"
    )


def product_lookup(keyed: DataFrame, product_id: str, n: int = 5) -> DataFrame:
    rows = keyed.where(F.col("product_id") == F.lit(product_id))
    return rows.orderBy("row_key").limit(n).select(
        "row_key", "product_id", "product_name", "store_id", "event_timestamp", "quantity", "final_price"
    )


# Column families: the keyed table's cells grouped the way lookups read them.
FAMILIES = {
    "transaction": ["transaction_id", "event_timestamp", "payment_type", "loyalty_flag"],
    "product": ["product_id", "product_name", "category"],
    "store": ["store_id", "city", "province", "region"],
    "sales": ["quantity", "unit_price", "discount_amount", "final_price", "promotion_flag", "promotion_id"],
}

# Cell names inside the store family that differ from the flat column names.
_FAMILY_NAMES = {"city": "store_city", "region": "store_region"}


def to_families(keyed_table: DataFrame) -> DataFrame:
    """``row_key`` plus one struct per family; store_city and store_region become city and region."""
    return keyed_table.select(
        "row_key",
        *[
            F.struct(*[F.col(_FAMILY_NAMES.get(cell, cell)).alias(cell) for cell in cells]).alias(family)
            for family, cells in FAMILIES.items()
        ],
    )


def flatten_families(families: DataFrame) -> DataFrame:
    """The 18 flat string columns again, with the original names and order."""
    where = {
        _FAMILY_NAMES.get(cell, cell): f"{family}.{cell}" for family, cells in FAMILIES.items() for cell in cells
    }
    return families.select("row_key", *[F.col(where[c]).alias(c) for c in VALUE_COLUMNS])
