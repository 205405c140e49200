"""The batch pipeline: raw events to cleaned, derived, aggregated, ranked,
enriched and exported datasets.

Each stage is a DataFrame function; this runner materialises the transformed
lines once (as Parquet in the shared folder) because every later stage reads
them, writes each stage output as headerless delimited text, and reports the
row count of every output.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from tillsight.operators import enrich, pipeline_aggregates as agg, rankings
from tillsight.operators.cleaning import clean_events, transform_events
from tillsight.sources.delimited import count_written_lines, write_delimited
from tillsight.sources.workspace import store_once

EXPORTED_DATASETS = ["clean", "transformed", "store", "product", "promotion", "joined"]


def pipeline_outputs(
    raw: DataFrame, stores: DataFrame, products: DataFrame, promotions: DataFrame, materialise: bool = True
) -> dict[str, DataFrame]:
    """Every stage output of the pipeline by stage name, lazily built."""
    clean = clean_events(raw)
    transformed = transform_events(clean)
    if materialise:
        transformed = store_once(transformed, "transformed")
    store_totals = agg.store_sales(transformed)
    product_totals = agg.product_sales(transformed)
    category_totals = agg.category_sales(transformed)
    return {
        "clean_events": transformed.select(*clean.columns),
        "transform_events": transformed,
        "store_sales": store_totals,
        "product_sales": product_totals,
        "category_sales": category_totals,
        "promotion_analysis": agg.promotion_analysis(transformed),
        "top_stores": rankings.top_stores(store_totals),
        "top_products": rankings.top_products(product_totals),
        "bottom_products": rankings.bottom_products(product_totals),
        "highest_discounts": rankings.highest_discounts(transformed),
        "top_categories": rankings.top_categories(category_totals),
        "promotion_coverage": enrich.promotion_coverage(transformed, promotions),
        "enrich_events": enrich.enrich_events(transformed, stores, products, promotions),
    }


def export_datasets(datasets: dict[str, DataFrame], destination: str) -> DataFrame:
    """Write each dataset to ``destination/<name>`` and reconcile row counts.

    Fails when a destination folder exists. Returns (dataset, processed,
    exported, matches), one row per dataset.
    """
    spark = next(iter(datasets.values())).sparkSession
    rows = []
    for name, df in datasets.items():
        path = f"{destination.rstrip('/')}/{name}"
        processed = write_delimited(df, path)
        exported = count_written_lines(spark, path)
        rows.append((name, processed, exported, processed == exported))
    return spark.createDataFrame(rows, "dataset string, processed bigint, exported bigint, matches boolean")


def export_inputs(outputs: dict[str, DataFrame], stores: DataFrame, products: DataFrame,
                  promotions: DataFrame) -> dict[str, DataFrame]:
    """The six exported datasets, by export name."""
    return {
        "clean": outputs["clean_events"],
        "transformed": outputs["transform_events"],
        "store": stores,
        "product": products,
        "promotion": promotions,
        "joined": outputs["enrich_events"],
    }


def etl_run(
    raw: DataFrame, stores: DataFrame, products: DataFrame, promotions: DataFrame, output_dir: str
) -> tuple[DataFrame, DataFrame]:
    """Run the whole pipeline, writing under ``output_dir``.

    Stage outputs go to ``output_dir/stages/<stage>`` and exports to
    ``output_dir/exports/<dataset>``; an existing folder is never replaced.
    Returns (stage row counts including 'raw', export reconciliation).
    """
    spark: SparkSession = raw.sparkSession
    outputs = pipeline_outputs(raw, stores, products, promotions)
    # The enriched lines are both a stage output and an export.
    outputs["enrich_events"] = store_once(outputs["enrich_events"], "enriched")
    counts = [("raw", raw.count())]
    for stage, df in outputs.items():
        path = f"{output_dir.rstrip('/')}/stages/{stage}"
        counts.append((stage, write_delimited(df, path)))
    reconciliation = export_datasets(export_inputs(outputs, stores, products, promotions), f"{output_dir.rstrip('/')}/exports")
    stage_counts = spark.createDataFrame(counts, "stage string, row_count bigint")
    return stage_counts, reconciliation
