import random
from decimal import Decimal

from pyspark.sql.functions import array_contains

from tests.building import NAN, as_stored, make_expense, lists, rows, sale, table, uuid
from tillhouse import schemas
from tillhouse.operators import rules


def run_sales_checks(spark, sales, stored_sales=(), **options):
    return rules.validate_sales(
        table(spark, "staged_sales", sales),
        table(spark, "wh_sales", map(as_stored, stored_sales)),
        lists(spark)["branch_registry"],
        ["line_seq"],
        **options,
    )


def test_invalid_rows_are_quarantined_with_all_columns_and_violations(spark):
    sales = [
        sale(
            1,
            record_id=uuid(1).upper(),
            discount_applied=NAN,
            total_amount=99_999_999.99,
        ),
        sale(2, total_amount=NAN, payment_method="CARD"),
        sale(3, branch_id=None, total_amount=99_999_999.991),
    ]
    validation = run_sales_checks(spark, sales)
    valid_df = validation.valid
    quarantined_df = validation.quarantined
    assert rows(valid_df, "line_seq") == [1]
    assert quarantined_df.columns == [*schemas.STAGED_SALES.names, "broken_rules"]
    assert rows(quarantined_df, "line_seq", "broken_rules") == [
        (2, ["total_amount", "payment_method"]),
        (3, ["total_amount", "branch_id"]),
    ]
    expected_counts = [("branch_id", 1), ("payment_method", 1), ("total_amount", 2)]
    assert rows(validation.rule_counts) == expected_counts


def test_rule_can_be_overridden(spark):
    custom_rules = rules.SALES_RULES | {
        "payment_method": "payment_method IN ('CASH', 'CARD')"
    }
    validation = run_sales_checks(
        spark, [sale(payment_method="CARD")], rules=custom_rules
    )
    assert rows(validation.rows, "broken_rules") == [[]]


def test_approver_is_required_only_for_approved_expenses(spark):
    statuses = ("APPROVED", "PENDING", None)
    expenses = [
        make_expense(i, approved_by=None, approval_status=s)
        for i, s in enumerate(statuses)
    ]
    registry_df = lists(spark)["branch_registry"]
    validation = rules.validate_expenses(
        table(spark, "staged_expenses", expenses), registry_df
    )
    assert rows(validation.violations("line_seq")) == [
        (0, "approved_by"),
        (2, "approval_status"),
    ]


def test_reused_record_ids_match_brute_force_reference(spark, any_size):
    rng = random.Random(2)
    stored_sales = [sale(i) for i in range(6)]
    ids = [
        None,
        *(
            convert_case(uuid(i))
            for i in range(40)
            for convert_case in (str.lower, str.upper)
        ),
    ]
    transaction_ids = (None, "T1", "T1", "T2")
    sales = [
        sale(i, record_id=rng.choice(ids), transaction_id=rng.choice(transaction_ids))
        for i in range(-60, 120)
    ]

    def has_id_conflict(row, other):
        ids = [
            record[name]
            for record in (row, other)
            for name in ("record_id", "transaction_id")
        ]
        return None not in ids and ids[0].lower() == ids[2].lower() and ids[1] != ids[3]

    expected = [
        row["line_seq"]
        for i, row in enumerate(sales)
        if any(has_id_conflict(row, other) for other in stored_sales + sales[:i])
    ]
    validated_df = run_sales_checks(spark, sales, stored_sales).rows
    reused_df = validated_df.filter(array_contains("broken_rules", "record_id_reused"))
    assert rows(reused_df, "line_seq") == expected != []


def test_money_is_rounded_half_up_from_shortest_decimal_representation(spark):
    staged_df = table(
        spark, "staged_sales", [sale(total_amount=2.675, discount_applied=0.125)]
    )
    row = rules.cast_to_table_schema(staged_df, schemas.SALES).first()
    assert (row.total_amount, row.discount_applied) == (
        Decimal("2.68"),
        Decimal("0.13"),
    )
    assert row.order_items_typo_fixed is False
