"""Builders for small test tables and files. All names, ids and amounts are synthetic."""

import json
import os
from datetime import UTC, date, datetime
from decimal import Decimal
from pathlib import Path
from uuid import UUID

from pyspark.sql import DataFrame

from tillhouse import schemas
from tillhouse.sources.tables import create_local_dataframe

NAN = float("nan")
DISHES = ("red stew", "fizz", "corn cake", "corn bake", " Sesame Bun ", "açaí cup")
BRANCHES = [
    (
        "BR-01",
        "Brindlepot North",
        "Quay, North",
        "Upshire",
        '1 "Arch"\nLane',
        "Ann Örn",
    ),
    ("BR-02", "Brindlepot South", "South", "Downshire", "2 Lane", "Bo Lind"),
    ("BR-06", "Brindlepot East", "East", "Farshire", "3 Lane", "Cy Holt"),
]
REGIONS = [("Upshire", "Metro"), ("Downshire", "West")]


def uuid(number: int) -> str:
    return str(UUID(int=(0xABCDEF << 100) + number))


def sale(number: int = 1, **overrides) -> dict:
    """Build a valid sale record with the raw feed fields and the fields added by cleaning."""
    return {
        "feed_seq": number,
        "line_seq": number,
        "record_id": uuid(number),
        "record_type": "SALE",
        "batch_id": "B1",
        "branch_id": "BR-01",
        "branch_name": "Brindlepot North",
        "branch_manager": "Ann Örn",
        "transaction_id": f"T{number}",
        "order_channel": "IN_STORE",
        "order_items": "fizz",
        "order_items_clean": "fizz",
        "order_subtotal": 100.0,
        "discount_applied": 0.0,
        "total_amount": 100.0,
        "payment_method": "CASH",
        "transaction_status": "COMPLETED",
        "order_source": "PHYSICAL",
        "customer_arrival_time": "2026-06-17T12:00:00Z",
        "customer_departure_time": "2026-06-17T12:30:00Z",
        "ingested_at": "2026-06-17T13:00:00Z",
    } | overrides


def make_expense(number: int = 1, **overrides) -> dict:
    """Build a valid expense record."""
    return {
        "feed_seq": number,
        "line_seq": number,
        "record_id": uuid(number),
        "record_type": "EXPENSE",
        "batch_id": "B1",
        "branch_id": "BR-01",
        "expense_category": "PRODUCE",
        "amount": 50.0,
        "currency": "NGN",
        "raised_by": "Di",
        "approved_by": "Ed",
        "paid_by": "Flo",
        "approval_status": "APPROVED",
        "expense_date": "2026-06-16",
        "ingested_at": "2026-06-17T13:00:00Z",
    } | overrides


def as_stored(record: dict) -> dict:
    """Convert a valid sale or expense record to the warehouse column types."""
    converted = {
        "order_items_typo_fixed": False,
        "total_amount_imputed": False,
    } | record
    for name, value in record.items():
        if isinstance(value, float):
            converted[name] = Decimal(f"{value:.2f}")
        elif name.endswith(("_time", "_at")):
            converted[name] = datetime.fromisoformat(value).replace(tzinfo=None)
        elif name.endswith("_date"):
            converted[name] = date.fromisoformat(value)
    return converted


def table(spark, name: str, rows) -> DataFrame:
    """Build a DataFrame with the named table's schema from tuples or dicts.

    Missing dict keys become null and extra keys are ignored.
    """
    schema = schemas.TABLES[name]
    values = [
        map(row.get, schema.names) if isinstance(row, dict) else row for row in rows
    ]
    return create_local_dataframe(spark, schema, values)


def feed(spark, *records: dict) -> DataFrame:
    return table(spark, "raw_records", records)


def lists(spark) -> dict[str, DataFrame]:
    return {
        "branch_registry": table(spark, "branch_registry", BRANCHES),
        "state_regions": table(spark, "state_regions", REGIONS),
        "menu_list": table(spark, "menu_list", enumerate(DISHES, 1)),
    }


def batch_body(*records: dict, **json_options) -> str:
    payload = [
        {name: r[name] for name in schemas.RECORD.names if name in r} for r in records
    ]
    return json.dumps(
        {"batch_id": "B1", "ingested_at": None, "records": payload}, **json_options
    )


def write_landing_file(
    folder: Path, name: str, body: str, at: str = "2026-06-17T13:00", day: str = ""
) -> str:
    """Write a landing file to the ``day`` partition and return its key.

    ``at`` is the landing time in UTC, set as the file's mtime. ``day`` defaults to its date.
    """
    landed_at = datetime.fromisoformat(at).replace(tzinfo=UTC)
    key = f"{date.fromisoformat(day or at[:10]):year=%Y/month=%m/day=%d}/{name}.json"
    path = folder / key
    path.parent.mkdir(parents=True, exist_ok=True)
    path.write_text(body, encoding="utf-8")
    os.utime(path, (landed_at.timestamp(), landed_at.timestamp()))
    return key


def rows(df: DataFrame, *columns: str) -> list:
    """Collect the given columns (default: all) as sorted tuples, or scalars for a single column."""
    selected_df = df.select(*columns or df.columns)
    sorted_rows = selected_df.orderBy(selected_df.columns).collect()
    return [row[0] if len(row) == 1 else tuple(row) for row in sorted_rows]
