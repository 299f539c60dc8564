import random

import pytest

from tests.building import NAN, feed, rows, sale, table
from tillhouse.operators import formula
from tillhouse.operators.records import select_sales
from tillhouse.plans.training import load_or_train_estimator

UNKNOWN = {"total_amount": None, "discount_applied": None}


def make_sales_from_amounts(spark, *amount_rows):
    sales = (
        sale(i, **dict(zip(formula.MONEY_FIELDS, row)))
        for i, row in enumerate(amount_rows)
    )
    return select_sales(feed(spark, *sales))


def collect_in_feed_order(df, *columns):
    return [row[1:] for row in rows(df, "feed_seq", *columns)]


@pytest.fixture(scope="module")
def history(spark):
    """Return historical sales with totals of about 100 per order item, or 200 in BR-02."""
    rng, sales = random.Random(5), []
    for i in range(600):
        n_items = rng.randint(1, 5)
        branch = rng.choice(("BR-01", "BR-02", ""))
        sales.append(
            sale(
                i,
                branch_id=branch,
                payment_method=rng.choice(("CASH", "POS", "TRANSFER")),
                order_channel=rng.choice(("ONLINE", "PHONE")),
                order_items=", ".join(["fizz"] * n_items),
                total_amount=n_items * (200 if branch == "BR-02" else 100)
                + rng.uniform(-9, 9),
            )
        )
    return select_sales(feed(spark, *sales))


@pytest.fixture(scope="module")
def unknown(spark):
    overrides = {**UNKNOWN, "order_items": "a, b, c"}
    branches = ("BR-01", "BR-02", "never seen", None)
    return select_sales(
        feed(
            spark, *(sale(i, branch_id=b, **overrides) for i, b in enumerate(branches))
        )
    )


def test_discount_is_applied_as_rate_not_amount(spark):
    complete_rows = (1234.56, 0.15, 1049.38), (80.0, 0.5, 79.5), (80.0, 0.0, 80.0)
    sales_df = make_sales_from_amounts(spark, *complete_rows, (1.0, NAN, 1.0))
    assert formula.validate_formula(sales_df).first() == (3, 2, 2 / 3)
    assert rows(formula.discount_negative_control(sales_df)) == [("BR-01", 2, 1, 1, 0)]
    mismatches_df = formula.formula_mismatches(sales_df, "feed_seq")
    assert rows(mismatches_df, "feed_seq", "predicted_total") == [(1, 40)]


def test_recovers_single_missing_money_field(spark):
    sales_df = make_sales_from_amounts(
        spark,
        *[(200.0, 0.25, None), (None, 0.25, 150.0), (200.0, NAN, 150.0)],
        *[(None, 1.0, 0.0), (0.0, None, 0.0), (None, None, 5.0), (5.0, 0.0, 5.0)],
    )
    assert collect_in_feed_order(
        formula.recover_money_field(sales_df), "missing_field", "recovered_value"
    ) == [
        ("total_amount", 150.0),
        ("order_subtotal", 200.0),
        ("discount_applied", 0.25),
        ("order_subtotal", None),
        ("discount_applied", None),
    ]
