"""Every version of each keyed event with its period of validity."""

from __future__ import annotations

import datetime

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tillsight.operators.keyed import VALUE_COLUMNS
from tillsight.schemas import KEYED_COLUMNS


def event_history(loaded: DataFrame, judged: DataFrame) -> DataFrame:
    """Versions of the ``loaded`` keyed rows under the changes that :func:`changes.judge_changes` let pass.

    A version holds from valid_from, null for loaded rows, until the next
    change of its row at valid_to, null if none follows. A deletion ends a
    version and begins none. Of changes at the same time the highest ID counts.
    """
    last = F.max_by(F.struct("op_norm", *VALUE_COLUMNS), "change_id").alias("last")
    steps = judged.where("ignore_reason is null").groupBy("row_key", F.col("change_time").cast("timestamp_ntz").alias("valid_from")).agg(last)
    following = F.lead("valid_from").over(Window.partitionBy("row_key").orderBy("valid_from"))
    versions = steps.withColumn("valid_to", following).where("last.op_norm = 'UPSERT'").select("row_key", "last.*", "valid_from", "valid_to")
    # Only the changed keys are looked up; the loaded rows are not sorted.
    first_change = steps.groupBy("row_key").agg(F.min("valid_from").alias("valid_to"))
    loaded = loaded.select(KEYED_COLUMNS).join(first_change, "row_key", "left").withColumn("valid_from", F.lit(None).cast("timestamp_ntz"))
    columns = [*KEYED_COLUMNS, "valid_from", "valid_to"]
    return loaded.select(columns).unionByName(versions.select(columns))


def table_at(history: DataFrame, time: datetime.datetime) -> DataFrame:
    """The keyed table as it stood at ``time``."""
    at = F.lit(time).cast("timestamp_ntz")
    valid = F.coalesce(F.col("valid_from") <= at, F.lit(True)) & F.coalesce(F.col("valid_to") > at, F.lit(True))
    return history.where(valid).select(KEYED_COLUMNS)
