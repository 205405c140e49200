"""Rejected event lines whose store, product or time can be told from elsewhere."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tillsight.functions.text import is_blank, unicode_trim
from tillsight.operators.keyed import row_key
from tillsight.operators.validation import t, validate_for_ingest, with_ingest_reasons
from tillsight.schemas import ARRIVAL_FIELDS, EVENT_FIELDS
from tillsight.sources.workspace import store_once

REPAIRED = ["event_timestamp", "product_id", "store_id"]


def only_one(rows: DataFrame, key: Column, value: Column, name: str) -> DataFrame:
    """``name`` by ``name``_key: the value of each key that has a single one; blank keys and values don't count."""
    found = rows.select(key.alias(f"{name}_key"), value.alias(name)).where(~is_blank(F.col(f"{name}_key")) & ~is_blank(F.col(name)))
    found = found.groupBy(f"{name}_key").agg(F.min(name).alias(name), F.max(name).alias("other"))
    return found.where(F.col(name) == F.col("other")).drop("other")


def repair_rejected_lines(events: DataFrame, stores: DataFrame, products: DataFrame) -> tuple[DataFrame, DataFrame]:
    """(repaired lines, lines beyond repair with their ``reasons``), both with all event fields, trimmed.

    Only a value that breaks an ingest rule is repaired. A ``T`` between date
    and time becomes a space. An unknown ID becomes the listed one that differs
    in case only; failing that, the store is that of the accepted lines of the
    basket, the product the one listed under the same name. Where several IDs
    fit, none is taken. Exact copies of a line count once. Repaired lines have
    their ``row_key`` and the ``repaired_fields``.
    """
    validated = validate_for_ingest(events, stores, products)
    fields = [*[t(c).alias(c) for c in EVENT_FIELDS], *ARRIVAL_FIELDS, "event_time", "store_known", "product_known"]
    rejected = store_once(validated.where("not accepted").select(*fields).dropDuplicates(ARRIVAL_FIELDS), "rejected-lines")
    homeless = rejected.where("not store_known").select(F.col("transaction_id").alias("t_transaction_id")).distinct()
    baskets = validated.where("accepted").join(homeless, "t_transaction_id", "left_semi")
    name = lambda column: F.lower(unicode_trim(F.col(column)))
    found = (
        (only_one(stores, F.lower("store_id"), F.col("store_id"), "listed_store"), F.lower("store_id")),
        (only_one(baskets, t("transaction_id"), t("store_id"), "basket_store"), F.col("transaction_id")),
        (only_one(products, F.lower("product_id"), F.col("product_id"), "listed_product"), F.lower("product_id")),
        (only_one(products, name("product_name"), F.col("product_id"), "named_product"), name("product_name")),
    )
    lines = rejected
    for (values, key), column in zip(found, ("listed_store", "basket_store", "listed_product", "named_product")):
        lines = lines.join(values, key == F.col(f"{column}_key"), "left")
    spaced = F.regexp_replace("event_timestamp", r"\A([0-9-]+)T([0-9:]+)\z", "$1 $2")
    fixed = {
        "event_timestamp": F.when(F.col("event_time").isNull(), spaced).otherwise(F.col("event_timestamp")),
        "product_id": F.when(F.col("product_known"), F.col("product_id")).otherwise(F.coalesce("listed_product", "named_product", "product_id")),
        "store_id": F.when(F.col("store_known"), F.col("store_id")).otherwise(F.coalesce("listed_store", "basket_store", "store_id")),
    }
    changed = F.array_compact(F.array(*[F.when(~fixed[c].eqNullSafe(F.col(c)), F.lit(c)) for c in REPAIRED]))
    tried = lines.select(*[fixed.get(c, F.col(c)).alias(c) for c in EVENT_FIELDS], *ARRIVAL_FIELDS, changed.alias("repaired_fields"))
    tried = store_once(with_ingest_reasons(validate_for_ingest(tried, stores, products)), "repaired-lines")
    key = row_key(t("store_id"), F.col("event_time"), t("event_id")).alias("row_key")
    repaired = tried.where("accepted").select(*ARRIVAL_FIELDS, key, *EVENT_FIELDS, "repaired_fields")
    return repaired, tried.where("not accepted").select(*ARRIVAL_FIELDS, *EVENT_FIELDS, "reasons")
