"""Generate a dataset of mostly edge-case rows. All data, including corrupt text, is synthetic."""

import random
from datetime import datetime, timedelta
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql.pandas.types import to_arrow_schema

from tests.building import (
    BRANCHES,
    DISHES,
    NAN,
    REGIONS,
    as_stored,
    batch_body,
    make_expense,
    sale,
    uuid,
)
from tillhouse import schemas

ENTRIES = (
    *(
        "fizz",
        "FIZZ(X2)",
        "fzzi",
        "fiz",
        "fizz (x007)",
        "fizz(x0)",
        "fizz(x1234567890)",
        "(x2)",
    ),
    *(
        "red stew(x2)(x3)",
        "red  stew",
        "rde stew(x3)",
        "red stew x2",
        "corn fake",
        "Corn Bake",
    ),
    *(
        "sesame bun",
        "AÇAÍ CUP",
        "acai cup",
        "🎂",
        "饺子(x2)",
        '12" tray',
        "a\\b",
        "old pie",
    ),
    *("", " ", " fizz　", "\tcorn cake\n", "corn\r\ncake(x2)", "fizz(x2) "),
)
BAD_TIMES = (
    *(
        None,
        "",
        "soon",
        "2026-02-30T12:00:00Z",
        "2026-06-17T24:00:00Z",
        "2026-06-17T12:00:60Z",
    ),
    *("2026-06-17 12:00:00", "2026-06-17T12:00:00Z\n", "2026-6-17T12:00:00Z"),
    "0000-01-01T00:00:00Z",
)
EDGE_CASE_VALUES = {
    "record_id": (
        None,
        "",
        "not-a-uuid",
        uuid(1).upper(),
        uuid(2),
        uuid(500),
        uuid(3) + "\n",
    ),
    "record_type": (None, "sale", "REFUND"),
    "batch_id": (None, "", "b" * 60, "b" * 61),
    "branch_id": (None, "", "br-01", "BR-01 ", "BR-77", "BR-09"),
    "branch_name": (None, "", "Wrong"),
    "transaction_id": (None, "", "🎂" * 20, "t" * 21),
    "membership_id": ("", "M1", "m" * 21),
    "order_channel": (None, "", "KIOSK"),
    "order_items": (None, " ,, ", " "),
    "order_items_clean": (None, ""),
    "order_subtotal": (None, NAN, 0.0, -5.0, 1.005, 99_999_999.99, 99_999_999.991),
    "discount_applied": (None, NAN, 1.0, 1.5, -0.1, 0.125, 0.995),
    "total_amount": (None, NAN, -1.0, 0.0, 2.675, 1e9),
    "payment_method": (None, "CARD", "POS "),
    "transaction_status": (None, "completed"),
    "order_source": (None, "APP"),
    "customer_arrival_time": BAD_TIMES,
    "customer_departure_time": BAD_TIMES,
    "ingested_at": BAD_TIMES,
    "imputation_method": ("guess", "regression", "algebraic"),
    "expense_category": (None, "", "produce", "c" * 51),
    "amount": (None, NAN, -1.0, 0.0, 0.005, 1e8),
    "currency": (None, "", "USD", "NAIRA"),
    "approved_by": (None, "", "a" * 101),
    "approval_status": (None, "approved"),
    "expense_date": (None, "2026-02-30", "2026-6-1", "2026-06-01T00:00:00Z"),
}


def write_tables(folder: Path, tables: dict[str, list]) -> None:
    """Write every dataset table as Parquet. Tables missing from ``tables`` are written empty."""
    for name, schema in schemas.TABLES.items():
        rows = tables.get(name, [])
        records = [
            row if isinstance(row, dict) else dict(zip(schema.names, row))
            for row in rows
        ]
        arrow_table = pa.Table.from_pylist(records, to_arrow_schema(schema))
        pq.write_table(arrow_table, folder / f"{name}.parquet")


def generate_edge_case_tables(seed: int) -> dict[str, list]:
    rng = random.Random(seed)

    def format_timestamp(base: datetime, offset_minutes: float) -> str:
        return f"{base + timedelta(minutes=offset_minutes):%Y-%m-%dT%H:%M:%SZ}"

    def make_base_sale(number: int) -> dict:
        # 02:30 on 8 March falls in a DST gap in the test session's time zone.
        arrival_times = (
            "03-08T02:30",
            "03-19T15:00",
            "05-18T14:59",
            "06-10T15:00",
            "06-17T00:00",
        )
        arrived_at = datetime.fromisoformat(f"2026-{rng.choice(arrival_times)}")
        subtotal = rng.randrange(1, 40) * 12.25
        discount = rng.choice((0.0, 0.0, 0.1, 0.25))
        separator = rng.choice((", ", ",", " , "))
        order_items = separator.join(rng.choices(ENTRIES, k=rng.randint(1, 5)))
        return sale(
            number,
            batch_id=f"B{rng.randrange(150)}",
            branch_id=rng.choice(("BR-01", "BR-01", "BR-02", "BR-09")),
            membership_id=rng.choice((None, None, "", "M1")),
            order_channel=rng.choice(("ONLINE", "PHONE", "IN_STORE")),
            order_source=rng.choice(("ONLINE", "PHYSICAL")),
            order_items=order_items,
            order_items_clean=order_items,
            order_subtotal=subtotal,
            discount_applied=discount,
            total_amount=round(subtotal * (1 - discount), 2),
            payment_method=rng.choice(("CASH", "POS", "TRANSFER")),
            transaction_status=rng.choice(("COMPLETED", "COMPLETED", "FAILED")),
            customer_arrival_time=format_timestamp(arrived_at, 0),
            customer_departure_time=format_timestamp(
                arrived_at, rng.choice((-5, 0, 0.5, 45, 3000))
            ),
            ingested_at=format_timestamp(arrived_at, rng.choice((60, 20_000))),
            order_items_typo_fixed=rng.random() < 0.2,
            total_amount_imputed=rng.random() < 0.3,
        )

    def make_base_expense(number: int) -> dict:
        return make_expense(
            number,
            batch_id=f"B{rng.randrange(150)}",
            branch_id=rng.choice(("BR-01", "BR-02", "BR-10")),
            expense_category=rng.choice(("PRODUCE", "HAULAGE", "")),
            amount=rng.randrange(500) / 4,
            approved_by=rng.choice(("Ed", "Ed", None)),
            approval_status=rng.choice(("APPROVED", "PENDING", "REJECTED")),
            expense_date=rng.choice(("2026-01-31", "2026-06-01")),
        )

    def inject_edge_cases(record: dict) -> dict:
        if record["record_type"] == "SALE":
            # A third of all sales share one transaction ID; some others duplicate random IDs.
            transaction_ids = (
                "T1",
                f"T{rng.randrange(1200)}",
                record["transaction_id"],
            )
            record["transaction_id"] = rng.choice(transaction_ids)
            null_columns = rng.choice(
                ((), (), ("total_amount",), ("total_amount", "discount_applied"))
            )
            record |= dict.fromkeys(null_columns)
            record["total_amount_imputed"] = rng.choice((None, True, False))
        elif rng.random() < 0.5:
            record["record_id"] = uuid(rng.randrange(40)).upper()
        for column in rng.sample(sorted(EDGE_CASE_VALUES), rng.choice((0, 1, 1, 4))):
            record[column] = rng.choice(EDGE_CASE_VALUES[column])
        return record

    def make_records(
        numbers: range, factories=(make_base_sale, make_base_sale, make_base_expense)
    ) -> list[dict]:
        records = [
            inject_edge_cases(rng.choice(factories)(number)) for number in numbers
        ]
        return rng.sample(records, len(records))

    def make_batch_file(number: int) -> tuple:
        records = make_records(range(2000 + 15 * number, 2015 + 15 * number))
        json_records = [
            {k: None if v is NAN else v for k, v in record.items()}
            for record in records
        ]
        body = batch_body(
            *json_records, indent=rng.choice((None, 1)), ensure_ascii=number % 2 == 0
        )
        malformed_bodies = (
            "",
            " ",
            "null",
            "{}",
            body[:-2],
            f"[{body}]",
            body + " x",
            body + body,
        )
        key_time = datetime(2026, 6, 15 + number % 10, 18)
        key = f"{key_time:year=%Y/month=%m/day=%d}/batch_{number}_{key_time:%Y%m%dT%H%M%S}Z.json"
        malformed_keys = {
            20: "loose.json",
            21: "year=2026/month=02/day=30/b_20260230T000000Z.json",
        }
        landed_at = key_time + timedelta(hours=rng.choice((0, 0, 0, 6, 30)))
        return (
            malformed_keys.get(number, key),
            landed_at,
            malformed_bodies[number] if number < len(malformed_bodies) else body,
        )

    def make_fixes(numbers: range, factory) -> list[dict]:
        base_fixes = [
            factory(number) for number in rng.choices(numbers, k=2 * len(numbers))
        ]
        fixes = [
            inject_edge_cases(fix) if rng.random() < 0.4 else fix for fix in base_fixes
        ]
        return [fix | {"fix_seq": seq} for seq, fix in enumerate(fixes)]

    stored_menu = [
        (1, "fizz"),
        (3, "FIZZ "),
        (7, " Sesame Bun "),
        (8, "old pie"),
        (9, "red stew"),
    ]
    sale_item_pairs = {
        (uuid(rng.randrange(70)), rng.choice(stored_menu)[0]) for _ in range(120)
    }
    return {
        "batch_files": [make_batch_file(number) for number in range(40)],
        "raw_records": make_records(range(-10, 900)),
        "branch_registry": BRANCHES,
        "state_regions": REGIONS,
        "menu_list": list(enumerate((*DISHES, "fizz", "Red Stew")))[::-1],
        "staged_sales": make_records(range(1000, 1500), [make_base_sale]),
        "staged_expenses": make_records(range(1000, 1200), [make_base_expense]),
        "wh_branches": [
            (*BRANCHES[0], "Metro"),
            (*BRANCHES[1], None),
            (
                "BR-09",
                "Brindlepot Brindlepot Öld",
                "Old",
                "Upshire",
                "9 Lane",
                "Gus",
                "Metro",
            ),
            ("BR-10", "Brindlepot Idle", "Idle", "Farshire", "10 Lane", "Hal", "Other"),
        ],
        "wh_menu_items": stored_menu,
        "wh_sales": [as_stored(make_base_sale(number)) for number in range(80)],
        "wh_sale_items": [
            (n * 3, *pair, 1 + n % 3) for n, pair in enumerate(sorted(sale_item_pairs))
        ],
        "wh_expenses": [as_stored(make_base_expense(number)) for number in range(20)],
        "sale_fixes": make_fixes(range(990, 1500), make_base_sale),
        "expense_fixes": make_fixes(range(990, 1200), make_base_expense),
    }
