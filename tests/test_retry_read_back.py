"""Tests for looking up the stored warehouse values of retried rows."""

from decimal import Decimal

from pyspark.sql.functions import col, raise_error, when

from tests.building import as_stored, make_expense, rows, sale, table, uuid
from tillhouse.queries.loads import _with_stored_values
from tillhouse.sources.scratch import materialize


def test_sums_item_quantities_only_for_retried_sales(spark, any_size):
    items_df = table(
        spark, "wh_sale_items", [(i, uuid(i // 2), i, 3) for i in range(6)]
    )
    guarded_qty = when(col("record_id") == uuid(1), col("quantity"))
    guarded_qty = guarded_qty.otherwise(
        raise_error("the items of another sale were summed")
    )
    tables = {
        "wh_sales": table(spark, "wh_sales", [as_stored(sale(i)) for i in range(3)]),
        "wh_sale_items": materialize(items_df, "items").withColumn(
            "quantity", guarded_qty
        ),
        "wh_expenses": table(spark, "wh_expenses", [as_stored(make_expense(7))]),
    }
    outcomes_df = spark.createDataFrame(
        [
            ("SALE", 1, "T1", "loaded"),
            ("SALE", 2, None, "refused"),
            ("EXPENSE", 3, uuid(7), "loaded"),
        ],
        "record_type string, line_seq long, business_key string, outcome string",
    )
    result_df = _with_stored_values(materialize(outcomes_df, "outcomes"), tables)
    assert rows(result_df, "line_seq", "stored_amount", "stored_quantity") == [
        (1, Decimal(100), 6),
        (2, None, None),
        (3, Decimal(50), None),
    ]
