"""Why the pipeline's net sales and the reports' revenue differ, line by line.

The two follow different rules. The pipeline keeps every well-written line,
repeats included, and takes quantity x unit price - discount. The reports keep
the last accepted line of each row key and take its final price.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import DecimalType

from tillsight.functions.rounding import half_up_total
from tillsight.operators.cleaning import ids_present, text_has_pipeline_shape
from tillsight.operators.keyed import row_key
from tillsight.operators.validation import t, validate_for_ingest

GROUPS = ["agree", "amounts_differ", "replaced", "rejected", "report_only", "neither"]

#: Amounts to twelve decimals; the product with a quantity is exact. Larger amounts are added as doubles.
AMOUNT, EXACT = DecimalType(27, 12), DecimalType(38, 12)


def _net_sales() -> Column:
    """Exact net sales of a line in the pipeline's shape; null if too large for it."""
    gross = F.col("quantity").try_cast("int").cast(DecimalType(10, 0)) * F.col("unit_price").try_cast(AMOUNT)
    return (gross.cast(EXACT) - F.col("discount_amount").try_cast(AMOUNT)).cast(EXACT)


def _net_sales_as_double() -> Column:
    return F.col("quantity").try_cast("int") * F.col("unit_price").try_cast("double") - F.col("discount_amount").try_cast("double")


def _amount(exact: Column, double: Column) -> Column:
    """An amount as struct<exact, large>: exact where it fits, else as a double."""
    return F.struct(exact.alias("exact"), F.when(exact.isNull(), double).alias("large"))


def _sums(name: str) -> list[Column]:
    return [F.sum(f"{name}.{part}").alias(f"{name}_{part}") for part in ("exact", "large")]


def line_groups(events: DataFrame, stores: DataFrame, products: DataFrame) -> DataFrame:
    """(line_group, lines, pipeline and report amounts): all lines, added up per row key at most.

    Of several lines with one row key, the last to arrive is stored, and of exact copies one.
    """
    kept = ids_present(events) & text_has_pipeline_shape() & F.coalesce(F.col("quantity").try_cast("int") > 0, F.lit(False))
    price = t("final_price")
    lines = validate_for_ingest(events, stores, products).select(
        "accepted",
        F.when(F.col("accepted"), row_key(t("store_id"), F.col("event_time"), t("event_id"))).alias("row_key"),
        "source_file",
        "line_number",
        F.when(kept, _amount(_net_sales(), _net_sales_as_double())).alias("pipeline"),
        F.when(F.col("accepted"), _amount(price.try_cast(AMOUNT).cast(EXACT), price.try_cast("double"))).alias("report"),
    )
    count = F.count(F.lit(1)).alias("lines")
    rejected = lines.where("not accepted").groupBy(F.when(F.col("pipeline").isNull(), "neither").otherwise("rejected").alias("line_group"))
    rejected = rejected.agg(count, *_sums("pipeline"), *[F.lit(None).cast(kind).alias(f"report_{part}") for part, kind in (("exact", EXACT), ("large", "double"))])

    last = F.max_by(F.struct("pipeline", "report"), F.struct("source_file", "line_number")).alias("last")
    keys = lines.where("accepted").groupBy("row_key").agg(last, count, F.count("pipeline").alias("kept"), *_sums("pipeline"))
    pipeline, report = F.col("last.pipeline"), F.col("last.report")
    same = F.coalesce(pipeline["exact"] == report["exact"], pipeline["large"] == report["large"], F.lit(False))
    group = F.when(pipeline.isNull(), "report_only").when(same, "agree").otherwise("amounts_differ")
    nothing = [F.lit(None).cast(EXACT), F.lit(None).cast("double")]

    def entry(name: Column, n: Column, ours: list[Column], theirs: list[Column]) -> Column:
        names = ["line_group", "lines", "pipeline_exact", "pipeline_large", "report_exact", "report_large"]
        return F.struct(*[c.alias(a) for a, c in zip(names, [name, n.cast("long"), *ours, *theirs])])

    # What the stored line leaves of its key's sums belongs to lines that it replaced.
    others = F.col("kept") - pipeline.isNotNull().cast("int")
    rest = [(F.col("pipeline_exact") - F.coalesce(pipeline["exact"], F.lit(0))).cast(EXACT), F.col("pipeline_large") - F.coalesce(pipeline["large"], F.lit(0.0))]
    stored = entry(group, F.lit(1), [pipeline["exact"], pipeline["large"]], [report["exact"], report["large"]])
    replaced = entry(F.lit("replaced"), others, [F.when(others > 0, c) for c in rest], nothing)
    neither = entry(F.lit("neither"), F.col("lines") - 1 - others, nothing, nothing)
    return rejected.unionByName(keys.select(F.inline(F.array(stored, replaced, neither))))


def revenue_reconciliation(events: DataFrame, stores: DataFrame, products: DataFrame) -> DataFrame:
    """Six rows: how many lines each group has, and what they bring in by either rule.

    ``agree`` and ``amounts_differ`` count in both, ``replaced`` and
    ``rejected`` in the pipeline only, ``report_only`` in the reports only and
    ``neither`` in none.
    """
    sums = ["lines", "pipeline_exact", "pipeline_large", "report_exact", "report_large"]
    found = line_groups(events, stores, products).groupBy("line_group").agg(*[F.sum(name).alias(name) for name in sums])
    groups = events.sparkSession.createDataFrame([(name,) for name in GROUPS], "line_group string").join(found, "line_group", "left")
    ours, theirs = (F.coalesce(f"{side}_exact", F.lit(0)).cast("decimal(38,12)") for side in ("pipeline", "report"))
    large = F.coalesce("pipeline_large", F.lit(0.0)) - F.coalesce("report_large", F.lit(0.0))
    return groups.select(
        "line_group",
        F.coalesce("lines", F.lit(0)).alias("line_count"),
        half_up_total(ours, F.col("pipeline_large")).alias("pipeline_revenue"),
        half_up_total(theirs, F.col("report_large")).alias("report_revenue"),
        half_up_total((ours - theirs).cast("decimal(38,12)"), F.when(large != 0, large)).alias("difference"),
    )
