"""Added data-quality queries, checked against plain Python over the same rows."""

from __future__ import annotations

import collections
import datetime
import re

from tillsight.operators import arrivals, keyed, quality
from tillsight.operators.validation import validate_for_ingest
from tillsight.sources.tables import read_reference_lists, read_retail_events

_TIME = re.compile(r"\A([0-9]{4})-([0-9]{1,2})-([0-9]{1,2}) ([0-9]{1,2}):([0-9]{1,2}):([0-9]{1,2})\Z")
_DAY = re.compile(r"/([0-9]{4}-[0-9]{2}-[0-9]{2})/")


def _sale_day(text):
    m = _TIME.match((text or "").strip())
    if not m:
        return None
    try:
        y, mo, d, h, mi, s = map(int, m.groups())
        return datetime.datetime(y, mo, d, h, mi, s).date()
    except ValueError:
        return None


def _delivery_day(path):
    m = _DAY.search("/" + path)
    if not m:
        return None
    try:
        return datetime.date.fromisoformat(m.group(1))
    except ValueError:
        return None


def test_late_arrivals_match_python(spark, sf001):
    raw = read_retail_events(spark, sf001)
    expected = collections.defaultdict(lambda: [0, 0, None])
    for r in raw.collect():
        sale, delivery = _sale_day(r["event_timestamp"]), _delivery_day(r["source_file"])
        if sale is None or delivery is None:
            continue
        lag = (delivery - sale).days
        cell = expected[((r["store_id"] or "").strip() if r["store_id"] is not None else None, delivery)]
        cell[0] += 1
        cell[1] += lag >= 2
        cell[2] = lag if cell[2] is None else max(cell[2], lag)
    got = {(r["store_id"], r["delivery_date"]): [r["total_lines"], r["late_lines"], r["max_lag_days"]]
           for r in arrivals.late_arrivals(raw).collect()}
    assert got == dict(expected)
    assert sum(v[1] for v in got.values()) > 0


def test_rejection_reason_counts_add_up(spark, sf001):
    raw = read_retail_events(spark, sf001)
    stores, products, _ = read_reference_lists(spark, sf001)
    log = keyed.reject_log(validate_for_ingest(raw, stores, products)).collect()
    expected = collections.Counter(reason for r in log for reason in r["rejection_reason"].split("; "))
    rows = quality.rejection_reason_counts(raw, stores, products).collect()
    assert {r["reason"]: r["line_count"] for r in rows} == dict(expected)
    total = raw.count()
    assert all(abs(r["share_percent"] - round(r["line_count"] * 100 / total, 2)) < 1e-9 for r in rows)
