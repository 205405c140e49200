"""Event-time parsing without time zones.

Event times are written ``yyyy-M-d H:m:s`` with optional leading zeros. A text
is a real date-time only when its fields form an existing calendar moment, so
30 February and month 13 are rejected. Times stay zone-free
(TIMESTAMP_NTZ), so the session time zone never shifts them.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# yyyy-M-d H:m:s with one space between date and time; leading zeros optional.
SPACE_SEPARATED = r"\A([0-9]{4})-([0-9]{1,2})-([0-9]{1,2}) ([0-9]{1,2}):([0-9]{1,2}):([0-9]{1,2})\z"
# The same, also accepting 'T' between date and time.
SPACE_OR_T_SEPARATED = r"\A([0-9]{4})-([0-9]{1,2})-([0-9]{1,2})[ T]([0-9]{1,2}):([0-9]{1,2}):([0-9]{1,2})\z"
# The pipeline's fixed shape: dddd-dd-dd dd:dd:dd, every field zero-padded.
PADDED_SHAPE = r"\A[0-9]{4}-[0-9]{2}-[0-9]{2} [0-9]{2}:[0-9]{2}:[0-9]{2}\z"


def parse_event_time(text: Column, allow_t: bool = False) -> Column:
    """TIMESTAMP_NTZ for a real date-time, else null.

    The pattern fixes the accepted shape; Spark's zone-free string cast then
    checks the calendar (30 February, hour 24 and second 60 are refused).
    """
    pattern = SPACE_OR_T_SEPARATED if allow_t else SPACE_SEPARATED
    return F.when(text.rlike(pattern), text.try_cast("timestamp_ntz"))


def real_date(text: Column) -> Column:
    """The date written as yyyy-MM-dd, null if there is no such day."""
    return F.when(text.rlike(r"\A[0-9]{4}-[0-9]{2}-[0-9]{2}\z"), text.try_cast("date"))


def epoch_millis(ts_ntz: Column) -> Column:
    """Milliseconds since 1970-01-01 00:00, reading the zone-free time as UTC."""
    since_epoch = ts_ntz - F.lit("1970-01-01 00:00:00").cast("timestamp_ntz")
    return since_epoch.cast("interval second").cast("long") * 1000


def english_day_name(ts_ntz: Column) -> Column:
    """Full English weekday name, 'Monday' to 'Sunday'."""
    return F.date_format(ts_ntz, "EEEE")


def monday_first_day_number(ts_ntz: Column) -> Column:
    """1 for Monday to 7 for Sunday."""
    return F.weekday(ts_ntz) + 1
