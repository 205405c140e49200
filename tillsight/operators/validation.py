"""Rule sets that judge raw event lines, each returning reasons in rule order.

A rule is an ordered pair of a failure predicate and its message; a rule set
evaluates to one ``concat_ws('; ', ...)`` expression, so every line's
verdict is computed inside the scan with no Python and no extra pass.

Two sets exist and must not be merged:

* ``ingest_reasons``: the gate of the keyed load. Amounts must be present
  and finite, and IDs must be known after trimming.
* ``audit_reasons``: the audit report. Empty amounts pass, and an ID is also
  reported unknown when it is blank.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tillsight.functions.membership import flag_known
from tillsight.functions.numeric import NOT_NEGATIVE_PATTERN, POSITIVE_PATTERN, is_finite_number, number_is_negative, number_is_positive
from tillsight.functions.text import is_blank, unicode_trim
from tillsight.functions.timestamps import parse_event_time
from tillsight.schemas import EVENT_FIELDS

REQUIRED_IDS = ["event_id", "transaction_id", "store_id", "product_id", "event_timestamp"]

# Amount rules: column, message when unreadable, message when negative.
AMOUNT_RULES = [
    ("unit_price", "Invalid unit price", "Unit price cannot be negative"),
    ("discount_amount", "Invalid discount amount", "Discount amount cannot be negative"),
    ("final_price", "Invalid final price", "Final price cannot be negative"),
]

TRIMMED_PREFIX = "t_"


def with_trimmed_fields(events: DataFrame) -> DataFrame:
    """Add ``t_<field>``: each event field with Unicode white space trimmed."""
    return events.select("*", *[unicode_trim(F.col(c)).alias(TRIMMED_PREFIX + c) for c in EVENT_FIELDS])


def t(name: str) -> Column:
    return F.col(TRIMMED_PREFIX + name)


def _join_reasons(rules: list[tuple[Column, str]]) -> Column:
    messages = [F.when(F.coalesce(cond, F.lit(False)), F.lit(msg)) for cond, msg in rules]
    return F.concat_ws("; ", *messages)


def _missing_rules() -> list[tuple[Column, str]]:
    return [(is_blank(t(name)), f"Missing required field: {name}") for name in REQUIRED_IDS]


def ingest_reasons(time_col: Column) -> Column:
    """Ingest rules over trimmed fields; requires ``store_known``/``product_known``."""
    rules = _missing_rules()
    rules.append((~is_blank(t("event_timestamp")) & time_col.isNull(), "Invalid timestamp"))
    q = t("quantity")
    rules.append((~is_finite_number(q), "Invalid quantity"))
    rules.append((is_finite_number(q) & ~number_is_positive(q), "Quantity must be positive"))
    for name, invalid, negative in AMOUNT_RULES:
        v = t(name)
        rules.append((~is_finite_number(v), invalid))
        rules.append((is_finite_number(v) & number_is_negative(v), negative))
    rules.append((~is_blank(t("store_id")) & ~F.col("store_known"), "Unknown store"))
    rules.append((~is_blank(t("product_id")) & ~F.col("product_known"), "Unknown product"))
    return _join_reasons(rules)


def audit_reasons(time_col: Column) -> Column:
    """Audit rules over trimmed fields; requires ``store_known``/``product_known``."""
    rules = _missing_rules()
    rules.append((~is_blank(t("event_timestamp")) & time_col.isNull(), "Invalid timestamp"))
    audited = [("quantity", "Invalid quantity", "Quantity must be positive")]
    audited += [rule for rule in AMOUNT_RULES if rule[0] != "discount_amount"]
    for name, invalid, sign_message in audited:
        v = t(name)
        readable = is_blank(v) | is_finite_number(v)
        rules.append((~readable, invalid))
        if name == "quantity":
            rules.append((is_finite_number(v) & ~number_is_positive(v), sign_message))
        else:
            rules.append((is_finite_number(v) & number_is_negative(v), sign_message))
    rules.append((~F.col("store_known"), "Unknown store"))
    rules.append((~F.col("product_known"), "Unknown product"))
    return _join_reasons(rules)


def with_reference_flags(df: DataFrame, stores: DataFrame, products: DataFrame) -> DataFrame:
    """Add ``store_known`` and ``product_known`` for the trimmed IDs."""
    df = flag_known(df, t("store_id"), stores, "store_id", "store_known")
    return flag_known(df, t("product_id"), products, "product_id", "product_known")


def ingest_accepted(time_col: Column) -> Column:
    """True when a line passes every ingest rule: the cheap test used by the load.

    Equivalent to ``ingest_reasons(...) == ''`` but without building the text.
    """
    ok = F.lit(True)
    for name in REQUIRED_IDS:
        ok = ok & ~is_blank(t(name))
    ok = ok & time_col.isNotNull() & t("quantity").rlike(POSITIVE_PATTERN)
    for name, _, _ in AMOUNT_RULES:
        ok = ok & t(name).rlike(NOT_NEGATIVE_PATTERN)
    ok = ok & F.col("store_known") & F.col("product_known")
    return F.coalesce(ok, F.lit(False))


def validate_for_ingest(events: DataFrame, stores: DataFrame, products: DataFrame) -> DataFrame:
    """Every input row plus trimmed fields, ``event_time`` and ``accepted``."""
    df = with_reference_flags(with_trimmed_fields(events), stores, products)
    df = df.select("*", parse_event_time(t("event_timestamp")).alias("event_time"))
    return df.select("*", ingest_accepted(F.col("event_time")).alias("accepted"))


def with_ingest_reasons(validated: DataFrame) -> DataFrame:
    """Add ``reasons``: every failed ingest rule, in rule order, joined by '; '."""
    return validated.withColumn("reasons", ingest_reasons(F.col("event_time")))


def rejected_records(events: DataFrame, stores: DataFrame, products: DataFrame) -> DataFrame:
    """Audit: every failing line with status REJECTED and all its reasons in rule order."""
    df = with_reference_flags(with_trimmed_fields(events), stores, products)
    time_col = parse_event_time(t("event_timestamp"), allow_t=True)
    df = df.withColumn("rejection_reason", audit_reasons(time_col))
    return df.where(F.col("rejection_reason") != F.lit("")).select(
        "event_id",
        F.lit("REJECTED").alias("validation_status"),
        "rejection_reason",
    )
