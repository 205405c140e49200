"""Parquet tables of the landing zone: the event feeds and the reference lists."""

from __future__ import annotations

from pyspark.errors import PySparkNotImplementedError
from pyspark.sql import DataFrame, SparkSession

from tillsight.schemas import PRODUCTS_SCHEMA, PROMOTIONS_SCHEMA, RAW_EVENTS_SCHEMA, STORES_SCHEMA


def table_path(data_dir: str, name: str) -> str:
    return f"{data_dir.rstrip('/')}/{name}.parquet"


def spread_narrow_scan(df: DataFrame) -> DataFrame:
    """Spread a scan that yields fewer input splits than the session has cores.

    A feed landed as a few files is read by a few tasks only (a file with one
    row group cannot be split), and the validation rules are CPU-bound, so
    such a scan is redistributed round-robin. A scan of many files has at
    least as many splits as files and is left untouched, so on a large
    landing zone this adds no shuffle. Counting splits plans the scan but
    reads nothing, and costs the same for a thousand files as for one.
    """
    try:
        target = df.sparkSession.sparkContext.defaultParallelism
        splits = df.rdd.getNumPartitions()
    except (AttributeError, PySparkNotImplementedError):
        # A remote (Spark Connect) session exposes neither; leave the scan as it is.
        return df
    if splits < target:
        return df.repartition(target)
    return df


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """One landed table, ``<data_dir>/<name>.parquet``."""
    return spark.read.parquet(table_path(data_dir, name))


def read_feed(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """A landed feed (event lines or changes), spread over the cores when narrow."""
    return spread_narrow_scan(read_table(spark, data_dir, name))


def read_retail_events(spark: SparkSession, data_dir: str) -> DataFrame:
    """The raw event feed with its declared schema: 18 strings, file and line."""
    return spread_narrow_scan(spark.read.schema(RAW_EVENTS_SCHEMA).parquet(table_path(data_dir, "retail_events")))


def read_reference_lists(spark: SparkSession, data_dir: str) -> tuple[DataFrame, DataFrame, DataFrame]:
    """The store, product and promotion lists, with their declared schemas."""
    return tuple(
        spark.read.schema(schema).parquet(table_path(data_dir, name))
        for name, schema in (("stores", STORES_SCHEMA), ("products", PRODUCTS_SCHEMA), ("promotions", PROMOTIONS_SCHEMA))
    )
