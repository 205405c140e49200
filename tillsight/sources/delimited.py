"""Writers for stage outputs and hand-off files.

Stage outputs are headerless, unquoted, comma-separated text with null
written as an empty field, exactly as the downstream loaders expect. The
line is built with ``concat_ws`` so that no CSV writer option can quote,
escape or trim a value. The files are gzipped, which loaders of text undo by
the name, as plain text takes many times the room. Writers refuse to replace an
existing folder.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F


def delimited_line(df: DataFrame, sep: str = ",") -> DataFrame:
    """One ``value`` column holding each row as separated text."""
    cells = [F.coalesce(F.col(f"`{name}`").cast("string"), F.lit("")) for name in df.columns]
    return df.select(F.concat_ws(sep, *cells).alias("value"))


def write_delimited(df: DataFrame, path: str, sep: str = ",") -> int:
    """Write headerless delimited text and return the number of rows written.

    Fails when ``path`` already exists. The rows are counted while they are
    written (an observed metric), so counting costs no second pass.
    """
    observed = Observation(f"rows written to {path}")
    lines = delimited_line(df.observe(observed, F.count(F.lit(1)).alias("rows")), sep)
    lines.write.mode("errorifexists").option("zlib.compress.level", "BEST_SPEED").text(path, compression="gzip")
    return int(observed.get["rows"])


def count_written_lines(spark: SparkSession, path: str) -> int:
    """Number of records in a folder written by ``write_delimited``."""
    return spark.read.text(path).count()


def write_header_csv(df: DataFrame, path: str) -> None:
    """Quote-aware CSV with a header line, also when there are no rows."""
    (
        df.write.mode("errorifexists")
        .option("header", "true")
        .option("escape", '"')
        .option("emptyValue", "")
        .option("ignoreLeadingWhiteSpace", "false")
        .option("ignoreTrailingWhiteSpace", "false")
        .csv(path)
    )
