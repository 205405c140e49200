"""Raw exported CSV text: one physical line per row, split into the event fields.

Two splitters exist because the exporters differ. The plain splitter cuts at
every comma, which is what a naive reader of the landed files does and what
the batch pipeline expects; a product name with a bare comma shifts the later
fields. The quote-aware splitter keeps a quoted field whole. Both run inside
the JVM: ``split`` for the plain form and ``from_csv`` for the quoted one.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from pyspark.sql.types import StringType, StructField, StructType

from tillsight.schemas import EVENT_FIELDS, RAW_FIELDS_SCHEMA

_FIELD_COUNT = len(EVENT_FIELDS)
# An opening quote and what it encloses, up to the closing quote.
_QUOTED = r'"((?:[^"]++|"")*+)'


def _without_trailing_cr(line: Column) -> Column:
    return F.regexp_replace(line, r"\r\z", "")


def _keep_data_lines(df: DataFrame) -> DataFrame:
    # Blank lines give a null first field; headers may carry a byte-order mark.
    first = F.regexp_replace(F.col("event_id"), "\\A\ufeff", "")
    return df.where(F.col("event_id").isNotNull() & (first != F.lit("event_id")))


def read_event_lines(lines: DataFrame) -> DataFrame:
    """Split ``(source_file, line_number, line)`` rows on every comma.

    Quotes are ordinary characters. Empty and missing fields are null and
    fields after the eighteenth are dropped; headers and blank lines go.
    """
    parts = F.split(_without_trailing_cr(F.col("line")), ",", -1)
    fields = [
        F.when(F.size(parts) > i, F.nullif(parts.getItem(i), F.lit(""))).alias(name)
        for i, name in enumerate(EVENT_FIELDS)
    ]
    return _keep_data_lines(lines.select("source_file", "line_number", *fields))


def read_quoted_lines(lines: DataFrame) -> DataFrame:
    """Split ``(source_file, line_number, line)`` rows quote-aware.

    A field that opens with a double quote runs to the closing quote, with a
    doubled quote standing for one; commas inside it do not split, and text
    between the closing quote and the next comma is appended. A quote that is
    never closed runs to the end of the line. Otherwise as ``read_event_lines``.
    """
    line = F.concat(F.lit(","), _without_trailing_cr(F.col("line")))
    parts = F.regexp_extract_all(line, F.lit(rf',({_QUOTED}(?:"[^,]*|\z)|[^,]*)'), F.lit(1)).alias("parts")

    def unquoted(part: Column) -> Column:
        inside = F.replace(F.regexp_extract(part, rf"\A{_QUOTED}", 1), F.lit('""'), F.lit('"'))
        after = F.regexp_replace(part, rf'\A{_QUOTED}"?', "")
        return F.when(part.startswith('"'), F.concat(inside, after)).otherwise(part)

    split = lines.select("source_file", "line_number", parts)
    fields = [F.nullif(unquoted(F.get("parts", F.lit(i))), F.lit("")).alias(name) for i, name in enumerate(EVENT_FIELDS)]
    return _keep_data_lines(split.select("source_file", "line_number", *fields))


def read_raw_csv(spark: SparkSession, path: str) -> DataFrame:
    """Landed event files split positionally, without quoting, into 18 strings.

    Headers and blank lines are dropped by value, as ``read_event_lines`` does.
    """
    raw = (
        spark.read.schema(RAW_FIELDS_SCHEMA)
        .option("quote", "")
        .option("header", "false")
        .option("mode", "PERMISSIVE")
        .option("ignoreLeadingWhiteSpace", "false")
        .option("ignoreTrailingWhiteSpace", "false")
        .csv(path)
    )
    first = F.regexp_replace(F.col("event_id"), "\\A\ufeff", "")
    return raw.where(F.col("event_id").isNotNull() & (first != F.lit("event_id")))


def read_header_csv(spark: SparkSession, path: str, infer_types: bool = False) -> DataFrame:
    """Quote-aware CSV with a header line naming the columns."""
    reader = spark.read.option("header", "true").option("escape", '"')
    if infer_types:
        reader = reader.option("inferSchema", "true")
    return reader.csv(path)


def read_typed_csv(spark: SparkSession, path: str, schema: StructType, drop_header_rows: bool = True) -> DataFrame:
    """Landed files split positionally and typed by ``schema``.

    A value that does not convert becomes null and the row stays; with
    ``drop_header_rows``, rows whose first field is null or repeats the first
    column's name are dropped, which removes headers anywhere in a file.
    """
    names = [f.name for f in schema.fields]
    raw = (
        spark.read.schema(StructType([StructField(n, StringType()) for n in names]))
        .option("quote", "")
        .option("header", "false")
        .csv(path)
    )
    if drop_header_rows:
        first = F.regexp_replace(F.col(f"`{names[0]}`"), "\\A\ufeff", "")
        raw = raw.where(F.col(f"`{names[0]}`").isNotNull() & (first != F.lit(names[0])))
    return raw.select(*[F.col(f"`{f.name}`").try_cast(f.dataType).alias(f.name) for f in schema.fields])


def read_reference_csvs(spark: SparkSession, folder: str) -> tuple[DataFrame, DataFrame, DataFrame]:
    """The store, product and promotion lists from ``stores.csv``, ``products.csv`` and ``promotions.csv``.

    Split positionally with declared types; header rows (and rows with a null
    key) are dropped by value, and prices and rates become doubles.
    """
    from tillsight.schemas import PRODUCTS_SCHEMA, PROMOTIONS_SCHEMA, STORES_SCHEMA

    base = folder.rstrip("/")
    return (
        read_typed_csv(spark, f"{base}/stores.csv", STORES_SCHEMA),
        read_typed_csv(spark, f"{base}/products.csv", PRODUCTS_SCHEMA),
        read_typed_csv(spark, f"{base}/promotions.csv", PROMOTIONS_SCHEMA),
    )
