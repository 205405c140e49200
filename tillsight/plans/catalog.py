"""Named queries over a landing folder of Parquet tables.

Each function takes a session and the folder holding ``retail_events``,
``event_lines``, ``event_changes``, ``stores``, ``products`` and
``promotions`` (``<dir>/<table>.parquet``), and returns the query's result as
a lazy DataFrame. Queries that must write (loads, exports, streams) write
under the session's shared checkpoint folder, in a fresh folder per run.
"""

from __future__ import annotations

from datetime import date, timedelta

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillsight.operators import (
    arrivals,
    basket_rules as rules,
    basket_totals,
    category_reports,
    changes,
    demand,
    discount_audit,
    enrich,
    findings,
    high_value,
    history,
    keyed,
    keyed_reports,
    keyed_store,
    period_counts as period_summaries,
    pipeline_aggregates,
    promotion_effect,
    quality,
    rankings,
    reconciliation,
    repair,
    replenishment,
    revenue_drivers,
    stats,
    transaction_reports,
    validation,
    views,
)
from tillsight.operators.cleaning import clean_events as _clean, transform_events as _transform
from tillsight.plans import etl, nightly, reporting
from tillsight.sources.workspace import new_run_dir, store_once
from tillsight.sources import lines as line_sources
from tillsight.sources.delimited import write_delimited, write_header_csv
from tillsight.sources.lines import read_header_csv
from tillsight.sources.parted import last_write
from tillsight.streaming import keyed_stream
from tillsight.sources.tables import read_feed, read_reference_lists, read_retail_events


# Inputs -------------------------------------------------------------------


def _raw(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_retail_events(spark, data_dir)


def _lists(spark: SparkSession, data_dir: str):
    return read_reference_lists(spark, data_dir)


def _transformed(spark: SparkSession, data_dir: str) -> DataFrame:
    return _transform(_clean(_raw(spark, data_dir)))


# Value columns each family of reports reads from the keyed table.
_STORE_REPORT = ["store_id", "store_city", "store_region", "quantity", "final_price"]
_COUNT_REPORT = ["transaction_id", "store_id", "product_id"]
_CATEGORY_REPORT = ["category", "promotion_flag", "quantity", "discount_amount", "final_price"]
_PRODUCT_REPORT = ["product_id", "product_name", "category", "quantity", "final_price"]
_TRANSACTION_REPORT = [
    "transaction_id", "store_id", "store_city", "province", "store_region", "payment_type", "loyalty_flag",
    "event_timestamp", "product_id", "quantity", "final_price",
]


def _keyed(spark: SparkSession, data_dir: str, columns: list[str] | None = None) -> DataFrame:
    stores, products, _ = _lists(spark, data_dir)
    return keyed.build_keyed(_raw(spark, data_dir), stores, products, columns)


def _typed(spark: SparkSession, data_dir: str, columns: list[str] | None = None) -> DataFrame:
    return views.typed_events(_keyed(spark, data_dir, columns))


def _txn(spark: SparkSession, data_dir: str) -> DataFrame:
    return views.transaction_summary(_typed(spark, data_dir, _TRANSACTION_REPORT))


def _extract(spark: SparkSession, data_dir: str) -> DataFrame:
    return stats.transaction_extract(_txn(spark, data_dir))


def _extract_read_back(spark: SparkSession, data_dir: str) -> DataFrame:
    path = new_run_dir(spark, "transaction_extract")
    write_header_csv(_extract(spark, data_dir), path)
    return read_header_csv(spark, path)


def _written(spark: SparkSession, name: str, df: DataFrame) -> DataFrame:
    """Compute ``df`` once; write it as headerless delimited text to a fresh run folder and return it."""
    stored = store_once(df, f"{name}-rows")
    write_delimited(stored, new_run_dir(spark, name))
    return stored


# Batch pipeline -----------------------------------------------------------


def etl_run(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the whole batch pipeline into a fresh folder; row count of every stage output and of the raw feed."""
    stores, products, promotions = _lists(spark, data_dir)
    counts, _ = etl.etl_run(_raw(spark, data_dir), stores, products, promotions, new_run_dir(spark, "etl_run"))
    return counts


def read_event_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Raw CSV lines split on every comma into the 18 event fields; headers and blank lines dropped."""
    return line_sources.read_event_lines(read_feed(spark, data_dir, "event_lines"))


def read_quoted_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Raw CSV lines split quote-aware, so quoted commas stay inside a field."""
    return line_sources.read_quoted_lines(read_feed(spark, data_dir, "event_lines"))


def clean_events(spark: SparkSession, data_dir: str) -> DataFrame:
    """Raw event lines passing the pipeline's shape and value filters, trimmed and typed; written as text."""
    return _written(spark, "clean_events", _clean(_raw(spark, data_dir)))


def clean_event_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """The CSV-line feed split plainly and cleaned with the pipeline's filters; written as text."""
    return _written(spark, "clean_event_lines", _clean(read_event_lines(spark, data_dir)))


def transform_events(spark: SparkSession, data_dir: str) -> DataFrame:
    """Clean lines with calendar, net sales, discount percentage and promotion status; written as text."""
    return _written(spark, "transform_events", _transformed(spark, data_dir))


def enrich_events(spark: SparkSession, data_dir: str) -> DataFrame:
    """Transformed lines with store, catalogue and promotion attributes by left joins; written as text."""
    stores, products, promotions = _lists(spark, data_dir)
    enriched = enrich.enrich_events(_transformed(spark, data_dir), stores, products, promotions)
    return _written(spark, "enrich_events", enriched)


def promotion_coverage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per promotion ID on either side: lines using it and list rows defining it."""
    _, _, promotions = _lists(spark, data_dir)
    return enrich.promotion_coverage(_transformed(spark, data_dir), promotions)


def export_datasets(spark: SparkSession, data_dir: str) -> DataFrame:
    """Export the six processed datasets to a fresh folder and reconcile row counts."""
    stores, products, promotions = _lists(spark, data_dir)
    outputs = etl.pipeline_outputs(_raw(spark, data_dir), stores, products, promotions)
    datasets = etl.export_inputs(outputs, stores, products, promotions)
    return etl.export_datasets(datasets, new_run_dir(spark, "exports"))


def preview_events(spark: SparkSession, data_dir: str, n: int = 5) -> DataFrame:
    """A few transformed lines for inspection."""
    return _transformed(spark, data_dir).limit(n)


def store_sales(spark: SparkSession, data_dir: str) -> DataFrame:
    """Net sales, baskets and units per store and city spelling; written as text."""
    return _written(spark, "store_sales", pipeline_aggregates.store_sales(_transformed(spark, data_dir)))


def product_sales(spark: SparkSession, data_dir: str) -> DataFrame:
    """Units, net revenue and price spread per product as written on the lines; written as text."""
    return _written(spark, "product_sales", pipeline_aggregates.product_sales(_transformed(spark, data_dir)))


def category_sales(spark: SparkSession, data_dir: str) -> DataFrame:
    """Net sales, units and discount levels per category spelling; written as text."""
    return _written(spark, "category_sales", pipeline_aggregates.category_sales(_transformed(spark, data_dir)))


def promotion_analysis(spark: SparkSession, data_dir: str) -> DataFrame:
    """Promotional against regular lines: net sales, units, price, discount, lines; written as text."""
    return _written(spark, "promotion_analysis", pipeline_aggregates.promotion_analysis(_transformed(spark, data_dir)))


def top_stores(spark: SparkSession, data_dir: str, k: int = 10) -> DataFrame:
    """The k stores with the highest net sales; written as text."""
    totals = pipeline_aggregates.store_sales(_transformed(spark, data_dir))
    return _written(spark, "top_stores", rankings.top_stores(totals, k))


def top_products(spark: SparkSession, data_dir: str, k: int = 10) -> DataFrame:
    """The k products with the highest net revenue; written as text."""
    totals = pipeline_aggregates.product_sales(_transformed(spark, data_dir))
    return _written(spark, "top_products", rankings.top_products(totals, k))


def bottom_products(spark: SparkSession, data_dir: str, k: int = 10) -> DataFrame:
    """The k sold products with the lowest net revenue; written as text."""
    totals = pipeline_aggregates.product_sales(_transformed(spark, data_dir))
    return _written(spark, "bottom_products", rankings.bottom_products(totals, k))


def highest_discounts(spark: SparkSession, data_dir: str, k: int = 10) -> DataFrame:
    """The k lines with the largest discounts; written as text."""
    return _written(spark, "highest_discounts", rankings.highest_discounts(_transformed(spark, data_dir), k))


def top_categories(spark: SparkSession, data_dir: str, k: int = 10) -> DataFrame:
    """The k categories with the highest net sales; written as text."""
    totals = pipeline_aggregates.category_sales(_transformed(spark, data_dir))
    return _written(spark, "top_categories", rankings.top_categories(totals, k))


# Keyed table --------------------------------------------------------------


def load_keyed_events(spark: SparkSession, data_dir: str) -> DataFrame:
    stores, products, _ = _lists(spark, data_dir)
    run = new_run_dir(spark, "keyed_load")
    table, summary = keyed.load_keyed_events(
        _raw(spark, data_dir), stores, products, f"{run}/table", f"{run}/rejects"
    )
    summary.write.mode("errorifexists").parquet(f"{run}/summary")
    return table


def load_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Counts of one keyed load: processed, inserted, rejected and unexpected failures."""
    stores, products, _ = _lists(spark, data_dir)
    return keyed.load_summary(validation.validate_for_ingest(_raw(spark, data_dir), stores, products))


def _keyed_store(spark: SparkSession, data_dir: str, store_path: str | None, zone: str = "UTC") -> str:
    """The keyed store at ``store_path``, else a new one with the main feed."""
    if store_path:
        return store_path
    stores, products, _ = _lists(spark, data_dir)
    path = f"{new_run_dir(spark, 'keyed_store')}/events"
    keyed_store.add_delivery(_raw(spark, data_dir), stores, products, path, zone)
    return path


def extend_keyed_table(spark: SparkSession, data_dir: str, store_path: str | None = None, zone: str = "UTC") -> DataFrame:
    """The keyed store with the second exporter's lines merged in; rejects and summary go to a fresh folder.

    The store at ``store_path`` is extended, else the main feed is loaded
    first. ``zone`` is that in which event times are read for the keys.
    """
    stores, products, _ = _lists(spark, data_dir)
    path = _keyed_store(spark, data_dir, store_path, zone)
    _, verdicts = keyed_store.add_delivery(read_quoted_lines(spark, data_dir), stores, products, path, zone)
    run = new_run_dir(spark, "keyed_extension")
    keyed.rejects_of(verdicts).write.parquet(f"{run}/rejects")
    keyed.summary_of(verdicts).write.parquet(f"{run}/summary")
    return keyed_store.stored_events(spark, path)


def _corrected_store(spark: SparkSession, data_dir: str, path: str) -> None:
    """Merge the change feed into the keyed store at ``path``; log the ignored changes in a fresh folder."""
    stores, products, _ = _lists(spark, data_dir)
    _, ignored = keyed_store.add_changes(read_feed(spark, data_dir, "event_changes"), stores, products, path)
    ignored.write.parquet(f"{new_run_dir(spark, 'keyed_changes')}/ignored")


def apply_event_changes(spark: SparkSession, data_dir: str, store_path: str | None = None) -> DataFrame:
    """The keyed store after the latest valid change per key; only days with a change are written again, to new folders."""
    path = _keyed_store(spark, data_dir, store_path)
    _corrected_store(spark, data_dir, path)
    return keyed_store.stored_events(spark, path)


def restated_store_revenue(spark: SparkSession, data_dir: str, store_path: str | None = None) -> DataFrame:
    """Per store, revenue before and after the change feed was merged into the keyed store."""
    path = _keyed_store(spark, data_dir, store_path)
    before = last_write(spark, path)[0]
    _corrected_store(spark, data_dir, path)
    loaded, corrected = (keyed_store.stored_events(spark, path, as_of=as_of) for as_of in (before, None))
    return keyed_reports.restated_store_revenue(loaded, corrected)


def event_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every version of each keyed event with its period of validity; stored in a fresh folder."""
    stores, products, _ = _lists(spark, data_dir)
    judged = changes.judge_changes(read_feed(spark, data_dir, "event_changes"), stores, products)
    return store_once(history.event_history(_keyed(spark, data_dir), judged), "event-history")


def refresh_daily_totals(spark: SparkSession, data_dir: str, store_path: str | None = None, totals_path: str | None = None) -> DataFrame:
    """Basket totals per store, day and hour, stored and then brought up to date with the change feed."""
    path = _keyed_store(spark, data_dir, store_path)
    totals = totals_path or f"{new_run_dir(spark, 'basket_totals')}/hours"
    basket_totals.refresh_basket_totals(spark, path, totals)
    _corrected_store(spark, data_dir, path)
    basket_totals.refresh_basket_totals(spark, path, totals)
    return basket_totals.stored_basket_totals(spark, totals)


def period_counts(spark: SparkSession, data_dir: str, store_path: str | None = None, summaries_path: str | None = None) -> DataFrame:
    """Lines, baskets and products of every period of whole months, from summaries stored per sale day."""
    path = _keyed_store(spark, data_dir, store_path)
    summaries = summaries_path or f"{new_run_dir(spark, 'period_counts')}/days"
    period_summaries.refresh_summaries(spark, path, summaries)
    return period_summaries.counts_by_period(spark, summaries)


def keyed_families(spark: SparkSession, data_dir: str, store_path: str | None = None) -> DataFrame:
    """The keyed table with its cells grouped by column family, as wide-column systems take it; stored in a fresh folder."""
    return store_once(keyed.to_families(keyed_store.stored_events(spark, _keyed_store(spark, data_dir, store_path))), "keyed-families")


def report_refresh(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the keyed table, register the views and run every report; one row per report."""
    stores, products, _ = _lists(spark, data_dir)
    _, counts = reporting.report_refresh(_raw(spark, data_dir), stores, products, new_run_dir(spark, "report_refresh"))
    return counts


def nightly_run(spark: SparkSession, data_dir: str, root: str | None = None) -> DataFrame:
    """Take in new files of both feeds, apply corrections and refresh all reports; one row per file.

    ``root`` is the folder of earlier nights, by default a fresh one.
    """
    stores, products, _ = _lists(spark, data_dir)
    feeds = (read_feed(spark, data_dir, name) for name in ("event_lines", "event_changes"))
    return nightly.nightly_run(_raw(spark, data_dir), *feeds, stores, products, root or new_run_dir(spark, "nightly"))


def typed_events(spark: SparkSession, data_dir: str) -> DataFrame:
    """The typed view of the keyed events, registered for SQL users."""
    typed = _typed(spark, data_dir)
    typed.createOrReplaceTempView(views.TYPED_VIEW)
    return typed


def keyed_count(spark: SparkSession, data_dir: str) -> DataFrame:
    """Number of row keys in the keyed table."""
    return keyed.keyed_count(_keyed(spark, data_dir, []))


def keyed_scan(spark: SparkSession, data_dir: str, n: int = 3) -> DataFrame:
    """The first n keyed rows in key order."""
    return keyed.keyed_scan(_keyed(spark, data_dir), n)


def _sample_key(table: DataFrame, column: str) -> str:
    """A real value of ``column`` to look up: the one of the greatest row key.

    Picks one scalar on the driver so that the lookup itself is a literal
    predicate that Parquet statistics and Bloom filters can prune.
    """
    row = table.agg(F.max_by(column, "row_key")).first()
    return row[0] or ""


def keyed_get(spark: SparkSession, data_dir: str, key: str | None = None, store_path: str | None = None) -> DataFrame:
    """One keyed row by exact key (by default the greatest key, as a sample lookup)."""
    path = _keyed_store(spark, data_dir, store_path)
    return keyed_store.stored_get(spark, path, key if key is not None else _sample_key(keyed_store.stored_events(spark, path), "row_key"))


def store_prefix_scan(spark: SparkSession, data_dir: str, store: str | None = None, n: int = 5, store_path: str | None = None) -> DataFrame:
    """A store's n newest events by key prefix (by default the store of the greatest key)."""
    table = keyed_store.stored_events(spark, _keyed_store(spark, data_dir, store_path))
    return keyed.store_prefix_scan(table, store if store is not None else _sample_key(table, "store_id"), n)


def transaction_lookup(spark: SparkSession, data_dir: str, transaction_id: str | None = None, store_path: str | None = None) -> DataFrame:
    """All lines of one transaction in key order (by default that of the greatest key)."""
    table = keyed_store.stored_events(spark, _keyed_store(spark, data_dir, store_path))
    return keyed.transaction_lookup(table, transaction_id if transaction_id is not None else _sample_key(table, "transaction_id"))


def product_lookup(spark: SparkSession, data_dir: str, product_id: str | None = None, n: int = 5, store_path: str | None = None) -> DataFrame:
    """The first n events of one product in key order (by default that of the greatest key)."""
    table = keyed_store.stored_events(spark, _keyed_store(spark, data_dir, store_path))
    return keyed.product_lookup(table, product_id if product_id is not None else _sample_key(table, "product_id"), n)


def _landed_events_glob(data_dir: str) -> str:
    # The feed may be one landed file; a glob lets the file source watch it.
    return f"{data_dir.rstrip('/')}/retail_events.parque[t]"


def keyed_load_stream(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stream the feed into the keyed table until all landed data is consumed."""
    stores, products, _ = _lists(spark, data_dir)
    root = new_run_dir(spark, "keyed_stream")
    events = keyed_stream.event_stream(spark, _landed_events_glob(data_dir))
    keyed_stream.start_keyed_load(events, stores, products, root).awaitTermination()
    return keyed_stream.keyed_table(spark, root)


def revenue_by_store_stream(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stream the feed through the live store report and return it once caught up."""
    stores, products, _ = _lists(spark, data_dir)
    root = new_run_dir(spark, "store_report_stream")
    events = keyed_stream.event_stream(spark, _landed_events_glob(data_dir))
    keyed_stream.start_store_report(events, stores, products, root).awaitTermination()
    return keyed_stream.store_report(spark, root)


# Profiling and quality ----------------------------------------------------


def source_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """One-row profile of the feed and reference lists: sizes, distinct IDs, time range."""
    stores, products, promotions = _lists(spark, data_dir)
    return quality.source_profile(_raw(spark, data_dir), stores, products, promotions)


def distinct_values(spark: SparkSession, data_dir: str) -> DataFrame:
    """Distinct category and store region values present in the feed."""
    return quality.distinct_values(_raw(spark, data_dir))


def column_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Type, present and missing counts of every feed column."""
    return quality.column_profile(_raw(spark, data_dir))


def quality_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Nine data-quality counters over the feed."""
    stores, products, _ = _lists(spark, data_dir)
    return quality.quality_summary(_raw(spark, data_dir), stores, products)


def rejected_records(spark: SparkSession, data_dir: str) -> DataFrame:
    """The audit; writes the rejected rows as CSV with a header and the processed and rejected totals."""
    stores, products, _ = _lists(spark, data_dir)
    raw = _raw(spark, data_dir)
    rejected = store_once(validation.rejected_records(raw, stores, products), "rejected_rows")
    run = new_run_dir(spark, "rejected_records")
    write_header_csv(rejected, f"{run}/rejected")
    totals = rejected.agg(F.count(F.lit(1)).alias("rejected"))
    # Both sides are single rows.
    raw.agg(F.count(F.lit(1)).alias("processed")).crossJoin(totals).write.mode("errorifexists").parquet(f"{run}/totals")
    return rejected


def repair_rejected_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rejected lines with a store, product or time that could be told from elsewhere; writes them and the others to a fresh folder."""
    stores, products, _ = _lists(spark, data_dir)
    repaired, beyond = repair.repair_rejected_lines(_raw(spark, data_dir), stores, products)
    run = new_run_dir(spark, "repaired_lines")
    repaired.write.parquet(f"{run}/repaired")
    beyond.write.parquet(f"{run}/beyond_repair")
    return repaired.select("source_file", "line_number", "row_key", "event_timestamp", "store_id", "product_id", "repaired_fields")


def unknown_references(spark: SparkSession, data_dir: str) -> DataFrame:
    """Store and product IDs unknown to the reference lists, with their line counts."""
    stores, products, _ = _lists(spark, data_dir)
    return quality.unknown_references(_raw(spark, data_dir), stores, products)


def duplicate_event_ids(spark: SparkSession, data_dir: str) -> DataFrame:
    """Event IDs on more than one line, with line and file counts."""
    return quality.duplicate_event_ids(_raw(spark, data_dir))


def list_key_conflicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """IDs listed more than once in a reference list, with the attributes in which their entries differ."""
    stores, products, promotions = _lists(spark, data_dir)
    parts = [
        quality.key_conflicts(stores, "stores", "store_id"),
        quality.key_conflicts(products, "products", "product_id"),
        quality.key_conflicts(promotions, "promotions", "promotion_id"),
    ]
    return parts[0].unionByName(parts[1]).unionByName(parts[2])


def rejection_reason_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Lines failing each ingest rule, with their share of the feed."""
    stores, products, _ = _lists(spark, data_dir)
    return quality.rejection_reason_counts(_raw(spark, data_dir), stores, products)


def basket_consistency(spark: SparkSession, data_dir: str) -> DataFrame:
    """Keyed baskets whose lines disagree in store, its place, payment type or loyalty flag."""
    table = _keyed(spark, data_dir, ["transaction_id", *quality.BASKET_ATTRIBUTES])
    return quality.basket_consistency(table)


def promotion_date_mismatch(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per promotion ID on keyed lines: lines, and lines sold outside the promotion's dates."""
    _, _, promotions = _lists(spark, data_dir)
    table = _keyed(spark, data_dir, ["promotion_id", "event_timestamp"])
    return quality.promotion_date_mismatch(table, promotions)


def late_arrivals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per store and delivery day: lines landed, lines two or more days late, largest delay."""
    return arrivals.late_arrivals(_raw(spark, data_dir))


# Reports over the keyed events --------------------------------------------


def dataset_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Exact counts of keyed lines, transactions, stores and products."""
    return keyed_reports.dataset_counts(_keyed(spark, data_dir, _COUNT_REPORT))


def approx_dataset_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Keyed line count with HyperLogLog estimates of distinct transactions, stores and products."""
    return keyed_reports.approx_dataset_counts(_keyed(spark, data_dir, _COUNT_REPORT))


def revenue_by_store(spark: SparkSession, data_dir: str) -> DataFrame:
    """Revenue, lines, units and average line value per store over the keyed events."""
    return keyed_reports.revenue_by_store(_keyed(spark, data_dir, _STORE_REPORT))


def revenue_by_category(spark: SparkSession, data_dir: str) -> DataFrame:
    """Revenue, lines, units and average line value per category over the keyed events."""
    return keyed_reports.revenue_by_category(_keyed(spark, data_dir, ["category", "quantity", "final_price"]))


def revenue_by_payment_type(spark: SparkSession, data_dir: str) -> DataFrame:
    """Revenue, lines, baskets and units per payment type over the keyed events."""
    table = _keyed(spark, data_dir, ["payment_type", "transaction_id", "quantity", "final_price"])
    return keyed_reports.revenue_by_payment_type(table)


def revenue_by_loyalty(spark: SparkSession, data_dir: str) -> DataFrame:
    """Revenue, lines, baskets and units per loyalty flag over the keyed events."""
    table = _keyed(spark, data_dir, ["loyalty_flag", "transaction_id", "quantity", "final_price"])
    return keyed_reports.revenue_by_loyalty(table)


def promotion_impact(spark: SparkSession, data_dir: str) -> DataFrame:
    """Revenue, discount, lines and baskets per promotion flag over the keyed events."""
    table = _keyed(spark, data_dir, ["promotion_flag", "transaction_id", "quantity", "discount_amount", "final_price"])
    return keyed_reports.promotion_impact(table)


def daily_store_revenue(spark: SparkSession, data_dir: str) -> DataFrame:
    """Lines, baskets, units and revenue per store and sale day over the keyed events."""
    table = _keyed(spark, data_dir, ["store_id", "event_timestamp", "transaction_id", "quantity", "final_price"])
    return keyed_reports.daily_store_revenue(table)


def revenue_reconciliation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Lines and amounts by how the pipeline's net sales and the reports' revenue treat them."""
    stores, products, _ = _lists(spark, data_dir)
    return reconciliation.revenue_reconciliation(_raw(spark, data_dir), stores, products)


def basket_rules(spark: SparkSession, data_dir: str, min_support: float = 0.001, min_confidence: float = 0.05) -> DataFrame:
    """Association rules between products over all keyed baskets."""
    return rules.basket_rules(_keyed(spark, data_dir, ["transaction_id", "product_id"]), min_support, min_confidence)


def top_products_by_revenue(spark: SparkSession, data_dir: str, k: int = 10) -> DataFrame:
    """The k products with the highest revenue over the keyed events."""
    return keyed_reports.top_products_by_revenue(_keyed(spark, data_dir, _PRODUCT_REPORT), k)


def top_products_by_quantity(spark: SparkSession, data_dir: str, k: int = 10) -> DataFrame:
    """The k products with the most units over the keyed events."""
    return keyed_reports.top_products_by_quantity(_keyed(spark, data_dir, _PRODUCT_REPORT), k)


# Reports over the typed view and the transaction roll-up ------------------


def transaction_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    txn = _txn(spark, data_dir)
    txn.createOrReplaceTempView(views.TRANSACTION_VIEW)
    return txn


def transaction_overview(spark: SparkSession, data_dir: str) -> DataFrame:
    """One-row overview of all transactions."""
    return transaction_reports.transaction_overview(_txn(spark, data_dir))


def transactions_by_store(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per store: baskets, revenue, average basket value, units and products per basket."""
    return transaction_reports.transactions_by_store(_txn(spark, data_dir))


def regional_performance(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per region: stores, baskets, units, revenue, average basket value, revenue per store."""
    return transaction_reports.regional_performance(_txn(spark, data_dir))


def hourly_activity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Baskets, units and revenue by hour of day."""
    return transaction_reports.hourly_activity(_txn(spark, data_dir))


def weekday_activity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Baskets, units and revenue by weekday, Monday first."""
    return transaction_reports.weekday_activity(_txn(spark, data_dir))


def busiest_weekdays(spark: SparkSession, data_dir: str) -> DataFrame:
    """Weekdays ranked by number of baskets."""
    return transaction_reports.busiest_weekdays(_txn(spark, data_dir))


def busiest_hours(spark: SparkSession, data_dir: str, k: int = 5) -> DataFrame:
    """The k hours with the most baskets."""
    return transaction_reports.busiest_hours(_txn(spark, data_dir), k)


def top_transactions(spark: SparkSession, data_dir: str, k: int = 10) -> DataFrame:
    """The k highest-value baskets."""
    return transaction_reports.top_transactions(_txn(spark, data_dir), k)


def transaction_calendar(spark: SparkSession, data_dir: str) -> DataFrame:
    """Hour, weekday name and number of every basket."""
    return transaction_reports.transaction_calendar(_txn(spark, data_dir))


def sales_per_store_by_region(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per region, store count and revenue per store from rounded store figures."""
    return transaction_reports.sales_per_store_by_region(_txn(spark, data_dir))


def view_consistency(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cross-check of the typed and transaction views."""
    typed = _typed(spark, data_dir, _TRANSACTION_REPORT + ["category"])
    return transaction_reports.view_consistency(typed, views.transaction_summary(typed))


def store_revenue_drivers(spark: SparkSession, data_dir: str) -> DataFrame:
    """What sets each store's revenue apart from the average store's: baskets, basket size or revenue per unit."""
    return revenue_drivers.store_revenue_drivers(_txn(spark, data_dir))


def key_findings(spark: SparkSession, data_dir: str) -> DataFrame:
    """The final report's key findings from current data."""
    typed = store_once(_typed(spark, data_dir, [*_TRANSACTION_REPORT, "category", "promotion_flag", "discount_amount"]), "typed-events")
    return findings.key_findings(typed, store_once(views.transaction_summary(typed), "baskets"))


def regional_revenue_rank(spark: SparkSession, data_dir: str) -> DataFrame:
    """Regions ranked by basket revenue."""
    return transaction_reports.regional_revenue_rank(_txn(spark, data_dir))


def store_revenue_rank(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stores ranked by basket revenue across the chain."""
    return transaction_reports.store_revenue_rank(_txn(spark, data_dir))


def store_revenue_deviation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each store's revenue against the average store."""
    return transaction_reports.store_revenue_deviation(_txn(spark, data_dir))


def store_rank_in_region(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stores ranked by basket revenue within their region."""
    return transaction_reports.store_rank_in_region(_txn(spark, data_dir))


def promotion_by_category(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per category and promotion flag: lines, units, discount, revenue, average line value."""
    return category_reports.promotion_by_category(_typed(spark, data_dir, _CATEGORY_REPORT))


def promotion_value_comparison(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per category, promoted against regular average line value and units."""
    return category_reports.promotion_value_comparison(_typed(spark, data_dir, _CATEGORY_REPORT))


def category_contribution(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per category: lines, units, revenue, average line value and share of all revenue."""
    return category_reports.category_contribution(_typed(spark, data_dir, _CATEGORY_REPORT))


def category_revenue_rank(spark: SparkSession, data_dir: str) -> DataFrame:
    """Categories ranked by revenue, with their share."""
    return category_reports.category_revenue_rank(_typed(spark, data_dir, _CATEGORY_REPORT))


def contribution_check(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sum of the category revenue shares: 100.00 unless revenue is zero."""
    return category_reports.contribution_check(_typed(spark, data_dir, _CATEGORY_REPORT))


def promotion_share_in_category(spark: SparkSession, data_dir: str) -> DataFrame:
    """Within each category, the revenue share of each promotion flag."""
    return category_reports.promotion_share_in_category(_typed(spark, data_dir, _CATEGORY_REPORT))


def promoted_category_rank(spark: SparkSession, data_dir: str) -> DataFrame:
    """Categories ranked by revenue from promoted lines only."""
    return category_reports.promoted_category_rank(_typed(spark, data_dir, _CATEGORY_REPORT))


def promotion_uplift(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sales of each promotion's product while it ran against as many days just before."""
    columns = ["product_id", "transaction_id", "event_timestamp", "quantity", "final_price", "discount_amount"]
    return promotion_effect.promotion_uplift(_typed(spark, data_dir, columns), _lists(spark, data_dir)[2])


def promotion_discount_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per promotion, the lines it covers by whether the till gave the promised discount."""
    columns = ["product_id", "event_timestamp", "quantity", "unit_price", "discount_amount"]
    return discount_audit.promotion_discount_audit(_typed(spark, data_dir, columns), _lists(spark, data_dir)[2])


def reorder_levels(spark: SparkSession, data_dir: str, service_level: float = 0.95) -> DataFrame:
    """Units of each product that a store needs at the start of a week."""
    typed = store_once(_typed(spark, data_dir, ["store_id", "product_id", "event_timestamp", "quantity"]), "sold-units")
    return replenishment.reorder_levels(typed, service_level)


def store_demand_forecast(spark: SparkSession, data_dir: str, horizon: int = 28) -> DataFrame:
    """Daily baskets per store in the last ``horizon`` days as forecast from earlier ones; writes the days ahead too."""
    daily = store_once(demand.daily_baskets(_txn(spark, data_dir)), "daily-baskets")
    first, last = daily.agg(F.min("sale_date"), F.max("sale_date")).first()
    if last is None:
        first = last = date.today()  # no stores, so no rows either
    ahead = demand.forecast(daily, first, last + timedelta(days=1), horizon)
    ahead.write.parquet(new_run_dir(spark, "demand-ahead"))
    return demand.tested_forecast(daily, first, last, horizon)


# Statistics ---------------------------------------------------------------


def high_value_breakdown(spark: SparkSession, data_dir: str, k: float = 1.5) -> DataFrame:
    """Unusually large baskets by store, region, category, loyalty flag and payment type."""
    return high_value.high_value_breakdown(_typed(spark, data_dir, [*_TRANSACTION_REPORT, "category"]), k)


def transaction_extract(spark: SparkSession, data_dir: str) -> DataFrame:
    """The eight-column basket extract, also written as CSV with a header."""
    path = new_run_dir(spark, "transaction_extract")
    extract = store_once(_extract(spark, data_dir), "transaction_extract_rows")
    write_header_csv(extract, path)
    return extract


def coerce_numeric(spark: SparkSession, data_dir: str) -> DataFrame:
    """Present and missing counts of the extract's measures, read back from its CSV."""
    return stats.coerce_numeric(_extract_read_back(spark, data_dir))


def describe_numeric(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count, mean, sample std, range and exact quartiles of the extract's measures."""
    return stats.describe_numeric(_extract(spark, data_dir))


def value_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """One-row summary of basket values."""
    return stats.value_summary(_extract(spark, data_dir))


def value_histogram(spark: SparkSession, data_dir: str, bins: int = 15) -> DataFrame:
    """Basket values counted in equal-width right-closed ranges."""
    return stats.value_histogram(_extract(spark, data_dir), bins)


def iqr_outliers(spark: SparkSession, data_dir: str, k: float = 1.5) -> DataFrame:
    """Baskets outside the interquartile fences."""
    return stats.iqr_outliers(_extract(spark, data_dir), k)


def iqr_summary(spark: SparkSession, data_dir: str, k: float = 1.5) -> DataFrame:
    """Interquartile fences with outlier count and share."""
    return stats.iqr_summary(_extract(spark, data_dir), k)


def top_outliers(spark: SparkSession, data_dir: str, k: int = 10) -> DataFrame:
    """The k highest-value outlier baskets."""
    return stats.top_outliers(_extract(spark, data_dir), k)


def approx_value_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Approximate quartiles and median of basket values with a 1% rank error bound."""
    return stats.approx_value_quantiles(_extract(spark, data_dir))
