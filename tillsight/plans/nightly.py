"""The nightly run: landed files into the keyed stores, corrections on top, then all reports.

Two stores are kept under one folder: ``loaded`` has what the files delivered,
``corrected`` also what the change feed made of it. Files are taken in once. If
a run stops half-way, the next one takes its files in again, which changes
nothing that was already merged.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import IntegerType, LongType, StringType, StructField, StructType

from tillsight.operators import keyed
from tillsight.operators.keyed_store import changed_rows, delivered_rows, merge_rows, store_schema, stored_events
from tillsight.plans.reporting import run_reports
from tillsight.sources.lines import read_quoted_lines
from tillsight.sources.parted import last_write, read_parts, replace_parts

#: Lines of a later feed replace those of an earlier one, whichever night they come.
FEEDS = ["retail_events", "event_lines"]

COUNTS = ["read_lines", "accepted_lines", "rejected_lines"]
FILES_SCHEMA = StructType(
    [StructField("feed", StringType()), StructField("source_file", StringType())] + [StructField(c, LongType()) for c in COUNTS] + [StructField("night", IntegerType())]
)


def take_in(feed: str, landed: DataFrame, stores: DataFrame, products: DataFrame, root: str, night: int) -> tuple[DataFrame, DataFrame]:
    """Judge the files of ``landed`` that are new and log their rejects; return the rows to merge and counts per new file."""
    spark = landed.sparkSession
    known = read_parts(spark, f"{root}/files", FILES_SCHEMA, "night").where(F.col("feed") == feed).select("source_file")
    new = landed.join(known, "source_file", "left_anti")
    verdicts = keyed.line_verdicts(read_quoted_lines(new) if feed == "event_lines" else new, stores, products)
    replace_parts(keyed.rejects_of(verdicts).withColumn("night", F.lit(night)), f"{root}/rejects/{feed}", "night", [night], ["source_file", "line_number"])
    counts = verdicts.groupBy("source_file").agg(
        F.count(F.lit(1)).alias("read_lines"), F.count_if("accepted").alias("accepted_lines"), F.count_if(~F.col("accepted")).alias("rejected_lines")
    )
    # A file of headers and blank lines has no events, but was read.
    files = new.select("source_file").distinct().join(counts, "source_file", "left")
    files = files.select(F.lit(feed).alias("feed"), "source_file", *[F.coalesce(c, F.lit(0)).alias(c) for c in COUNTS], F.lit(night).alias("night"))
    return delivered_rows(verdicts, FEEDS.index(feed)), files


def file_log(spark: SparkSession, root: str) -> DataFrame:
    """Per file taken in so far: its lines, how many are stored now, and how many of those a correction touched."""
    files = read_parts(spark, f"{root}/files", FILES_SCHEMA, "night").drop("night")
    loaded, corrected = (read_parts(spark, f"{root}/{store}", store_schema(), "sale_day") for store in ("loaded", "corrected"))
    changed = corrected.where("change_time is not null").select("row_key", F.lit(True).alias("changed"))
    feed = F.array(*[F.lit(name) for name in FEEDS])[F.col("delivery")].alias("feed")
    stored = loaded.select("row_key", "source_file", feed).join(changed, "row_key", "left").groupBy("feed", "source_file").agg(
        F.count(F.lit(1)).alias("stored_lines"), F.count("changed").alias("changed_lines")
    )
    both = files.join(stored, ["feed", "source_file"], "left")
    return both.select("feed", "source_file", *COUNTS, *[F.coalesce(c, F.lit(0)).alias(c) for c in ("stored_lines", "changed_lines")])


def nightly_run(events: DataFrame, lines: DataFrame, changes: DataFrame, stores: DataFrame, products: DataFrame, root: str) -> DataFrame:
    """Take in the new files of both feeds, apply all changes, refresh the reports; return :func:`file_log`.

    ``root`` is the same folder every night. Rejected lines lie under
    ``rejects``, ignored changes and reports under the night's number.
    """
    spark = events.sparkSession
    night = last_write(spark, f"{root}/files")[0] + 1
    (rows, files), (more_rows, more_files) = (take_in(feed, landed, stores, products, root, night) for feed, landed in zip(FEEDS, (events, lines)))
    # All that came tonight is merged at once, as each merge writes the days it touches again.
    delivered = rows.unionByName(more_rows)
    changed, ignored = changed_rows(changes, stores, products)
    merge_rows(delivered, f"{root}/loaded")
    merge_rows(delivered.unionByName(changed), f"{root}/corrected")
    # A run that was stopped may have left folders under the same number.
    tonight = f"{root}/nights/{night}-{last_write(spark, f'{root}/corrected')[0]}"
    ignored.write.parquet(f"{tonight}/ignored")
    run_reports(stored_events(spark, f"{root}/corrected"), tonight)
    replace_parts(files.unionByName(more_files), f"{root}/files", "night", [night], ["feed", "source_file"])
    return file_log(spark, root)
