"""Revenue under two rule sets and products bought together, against values worked out by hand and brute force."""

from __future__ import annotations

import itertools
import random
from fractions import Fraction

import pytest

from tests.rows import event, events_df, lists
from tillsight.operators.basket_rules import basket_rules
from tillsight.operators.cleaning import clean_events, transform_events
from tillsight.operators.reconciliation import revenue_reconciliation


def test_each_line_falls_into_one_group(spark):
    stores, products, _ = lists(spark)
    later = "incoming/2026-07-24/a.csv"
    rows = [
        event(1, quantity="3", unit_price="0.10", final_price="0.3"),  # 3 x 0.10 is 0.3 exactly
        event(2, final_price="8.99"),
        event(3, final_price="1.00"), event(3, later, final_price="9.000"),  # the first one is replaced
        event(4), event(4), event(4),  # one of three copies is stored
        event(5, store_id="unknown"),
        event(6, quantity=" 2"), event(6, "a", quantity=" 2"),  # not in the pipeline's shape
        event(7, quantity="0"), event(8, event_timestamp=None),
        event(9, quantity="1", unit_price="1e2", final_price="1e2"),
    ]
    got = {r.line_group: tuple(r)[1:] for r in revenue_reconciliation(events_df(spark, rows), stores, products).collect()}
    assert got == {
        "agree": (3, 18.3, 18.3, 0.0),
        "amounts_differ": (1, 9.0, 8.99, 0.01),
        "replaced": (3, 27.0, 0.0, 27.0),
        "rejected": (1, 9.0, 0.0, 9.0),
        "report_only": (2, 0.0, 109.0, -109.0),
        "neither": (3, 0.0, 0.0, 0.0),
    }
    empty = revenue_reconciliation(events_df(spark, []), stores, products).collect()
    assert len(empty) == 6 and all(tuple(r)[1:] == (0, 0.0, 0.0, 0.0) for r in empty)


def rules_by_brute_force(baskets, support, confidence):
    sets = {}
    for basket in baskets:
        for size in range(1, len(basket) + 1):
            for items in itertools.combinations(sorted(basket), size):
                sets[items] = sets.get(items, 0) + 1
    found = {}
    for items, n in sets.items():
        for product in items if len(items) > 1 else ():
            rest = tuple(i for i in items if i != product)
            if Fraction(n, len(baskets)) >= Fraction(support) and Fraction(n, sets[rest]) >= Fraction(confidence):
                lift = n / sets[rest] / (sets[product,] / len(baskets))
                found[rest, product] = (n, n / len(baskets), n / sets[rest], lift)
    return found


@pytest.mark.parametrize("support, confidence", [("0.03", "0.05"), ("0.1", "0.5"), ("0.05", "0.25")])
def test_basket_rules_equal_brute_force(spark, support, confidence):
    rng = random.Random(2)
    baskets = [set(rng.choices("abcdefgh", [8, 6, 4, 3, 2, 1, 1, 1], k=rng.randint(1, 6))) for _ in range(200)]
    lines = [(f"T{i}", product) for i, basket in enumerate(baskets) for product in basket for _ in range(rng.randint(1, 2))]
    rng.shuffle(lines)
    rules = basket_rules(spark.createDataFrame(lines, "transaction_id string, product_id string"), float(support), float(confidence))
    found = {(tuple(r.antecedent), r.consequent): tuple(r)[2:] for r in rules.collect()}
    expected = rules_by_brute_force(baskets, support, confidence)
    assert found.keys() == expected.keys() and len(expected) > 5
    assert all(found[rule] == pytest.approx(expected[rule]) for rule in expected)


def test_no_baskets(spark):
    assert basket_rules(spark.createDataFrame([], "transaction_id string, product_id string")).count() == 0
