"""Products that are bought together, as association rules over all baskets."""

from __future__ import annotations

import math
from fractions import Fraction

from pyspark.ml.fpm import FPGrowth
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tillsight.sources.workspace import store_once


def _at_least(part: str, share: Fraction, whole: str) -> Column:
    """part / whole >= share, without rounding."""
    wide = "decimal(19,0)"
    return F.col(part).cast(wide) * F.lit(share.denominator).cast(wide) >= F.col(whole).cast(wide) * F.lit(share.numerator).cast(wide)


def basket_rules(keyed: DataFrame, min_support: float = 0.001, min_confidence: float = 0.05) -> DataFrame:
    """Every rule "baskets with ``antecedent`` also hold ``consequent``" that is frequent and reliable enough.

    A basket is the set of products of one transaction. A rule needs all its
    products in ``min_support`` of all baskets, and its consequent in
    ``min_confidence`` of those with its antecedent. Both are compared as exact fractions.
    """
    support, confidence = Fraction(str(min_support)), Fraction(str(min_confidence))
    baskets = store_once(keyed.groupBy("transaction_id").agg(F.collect_set("product_id").alias("items")).select("items"), "baskets")
    total = baskets.count()
    schema = "antecedent array<string>, consequent string, basket_count long, support double, confidence double, lift double"
    if not total:
        return keyed.sparkSession.createDataFrame([], schema)
    least = max(math.ceil(total * support), 1)
    # Half a basket less than needed, so that rounding cannot change which sets are found.
    found = FPGrowth(itemsCol="items", minSupport=(least - 0.5) / total).fit(baskets).freqItemsets
    sets = store_once(found.select(F.sort_array("items").alias("items"), "freq"), "frequent-sets")
    rules = sets.where(F.size("items") > 1).select("items", F.col("freq").alias("basket_count"), F.explode("items").alias("consequent"))
    rules = rules.withColumn("antecedent", F.array_remove("items", F.col("consequent")))
    rules = rules.join(sets.select(F.col("items").alias("antecedent"), F.col("freq").alias("with_antecedent")), "antecedent")
    singles = sets.where(F.size("items") == 1).select(F.col("items")[0].alias("consequent"), F.col("freq").alias("with_consequent"))
    rules = rules.where(_at_least("basket_count", confidence, "with_antecedent")).join(singles, "consequent")
    reliable = F.col("basket_count") / F.col("with_antecedent")
    return rules.select(
        "antecedent",
        "consequent",
        "basket_count",
        (F.col("basket_count") / total).alias("support"),
        reliable.alias("confidence"),
        (reliable / (F.col("with_consequent") / total)).alias("lift"),
    )
