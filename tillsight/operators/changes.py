"""Corrections and deletions from the change feed, applied to the keyed table.

Per row key only the latest valid change counts (by change time, then change
ID), so applying the same feed twice gives the same table. The merge is a
left anti join of the table against the changed keys plus the surviving
upserts: two shuffles keyed by ``row_key``, no per-row Python, and no
in-place update, since the result is written to a new location.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillsight.functions.text import is_blank, unicode_trim
from tillsight.operators.keyed import VALUE_COLUMNS, keyed_values, row_key
from tillsight.operators.validation import t, validate_for_ingest, with_ingest_reasons
from tillsight.schemas import KEYED_COLUMNS


def judge_changes(changes: DataFrame, stores: DataFrame, products: DataFrame) -> DataFrame:
    """Every change with ``op_norm``, ``row_key``, its stored values and ``ignore_reason``."""
    validated = with_ingest_reasons(validate_for_ingest(changes, stores, products))
    op = F.upper(unicode_trim(F.col("op")))
    blank_part = is_blank(t("store_id")) | is_blank(t("event_timestamp")) | is_blank(t("event_id"))
    reason = (
        F.when(~op.isin("UPSERT", "DELETE"), F.lit("Unknown operation"))
        .when(blank_part, F.lit("Blank key part"))
        .when(F.col("event_time").isNull(), F.lit("Unreadable timestamp"))
        .when((op == "UPSERT") & ~F.col("accepted"), F.concat(F.lit("Rejected upsert: "), F.col("reasons")))
    )
    return validated.select(
        "change_id",
        "change_time",
        op.alias("op_norm"),
        row_key(t("store_id"), F.col("event_time"), t("event_id")).alias("row_key"),
        F.to_date("event_time").alias("sale_day"),
        *keyed_values(),
        reason.alias("ignore_reason"),
    )


def latest_changes(judged: DataFrame) -> DataFrame:
    """Per row key, the latest change that is not ignored."""
    valid = judged.where(F.col("ignore_reason").isNull())
    winner = F.max_by(F.struct("op_norm", *VALUE_COLUMNS), F.struct("change_time", "change_id")).alias("w")
    return valid.groupBy("row_key").agg(winner).select(
        "row_key", F.col("w.op_norm").alias("op_norm"), *[F.col(f"w.{c}").alias(c) for c in VALUE_COLUMNS]
    )


def apply_event_changes(
    keyed: DataFrame, changes: DataFrame, stores: DataFrame, products: DataFrame
) -> tuple[DataFrame, DataFrame]:
    """Return (changed table, ignored changes with their reason)."""
    judged = judge_changes(changes, stores, products)
    latest = latest_changes(judged)
    kept = keyed.join(latest.select("row_key"), "row_key", "left_anti")
    upserts = latest.where(F.col("op_norm") == "UPSERT").select(*KEYED_COLUMNS)
    table = kept.select(*KEYED_COLUMNS).unionByName(upserts)
    ignored = judged.where(F.col("ignore_reason").isNotNull()).select("change_id", "ignore_reason")
    return table, ignored
