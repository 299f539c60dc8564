"""Explicit schemas for every table and file. Schema inference is never used."""

from pyspark.sql.types import (
    ArrayType,
    BooleanType,
    DataType,
    DateType,
    DecimalType,
    DoubleType,
    IntegerType,
    LongType,
    StringType,
    StructField,
    StructType,
    TimestampNTZType,
)

STRING = StringType()
INT = IntegerType()
LONG = LongType()
DOUBLE = DoubleType()
BOOLEAN = BooleanType()
DATE = DateType()
TIME = TimestampNTZType()
MONEY = DecimalType(10, 2)
MONEY_SUM = DecimalType(20, 2)
RATE = DecimalType(5, 2)


def schema(*base_schemas: StructType, **columns: DataType) -> StructType:
    """Build a schema from the fields of ``base_schemas`` followed by nullable ``columns``."""
    fields = [field for base_schema in base_schemas for field in base_schema.fields]
    return StructType(
        fields + [StructField(name, dtype) for name, dtype in columns.items()]
    )


# The feed uses a single wide schema for both sale and expense records.
RECORD = schema(
    record_id=STRING,
    record_type=STRING,
    batch_id=STRING,
    branch_id=STRING,
    branch_name=STRING,
    branch_manager=STRING,
    transaction_id=STRING,
    membership_id=STRING,
    order_channel=STRING,
    order_items=STRING,
    order_subtotal=DOUBLE,
    discount_applied=DOUBLE,
    total_amount=DOUBLE,
    payment_method=STRING,
    transaction_status=STRING,
    order_source=STRING,
    customer_arrival_time=STRING,
    customer_departure_time=STRING,
    ingested_at=STRING,
    expense_category=STRING,
    amount=DOUBLE,
    currency=STRING,
    raised_by=STRING,
    approved_by=STRING,
    paid_by=STRING,
    approval_status=STRING,
    expense_date=STRING,
)
SHARED_FIELDS = (
    "record_id",
    "record_type",
    "batch_id",
    "branch_id",
    "branch_name",
    "ingested_at",
)
EXPENSE_ONLY_FIELDS = (
    "expense_category",
    "amount",
    "currency",
    "raised_by",
    "approved_by",
    "paid_by",
    "approval_status",
    "expense_date",
)
SALE_ONLY_FIELDS = tuple(
    name for name in RECORD.names if name not in SHARED_FIELDS + EXPENSE_ONLY_FIELDS
)
SALE_RECORD = StructType(
    [field for field in RECORD if field.name not in EXPENSE_ONLY_FIELDS]
)
EXPENSE_RECORD = StructType(
    [field for field in RECORD if field.name not in SALE_ONLY_FIELDS]
)

ENVELOPE = schema(batch_id=STRING, ingested_at=STRING, records=ArrayType(RECORD))
LANDED_FILE = schema(object_key=STRING, last_modified=TIME)
BATCH_FILES = schema(LANDED_FILE, body=STRING)
FEED = schema(schema(feed_seq=LONG), RECORD)

# A record's source file and position. Sorting by these columns gives delivery order.
LINEAGE = schema(last_modified=TIME, object_key=STRING, record_pos=INT)

# A row's ordering key across all loads. Either line_seq or the lineage columns are null.
LOAD_POSITION = schema(schema(load_version=INT, line_seq=LONG), LINEAGE)

CLEANED_SALES = schema(
    LINEAGE,
    SALE_RECORD,
    order_items_clean=STRING,
    order_items_typo_fixed=BOOLEAN,
    total_amount_imputed=BOOLEAN,
    imputation_method=STRING,
    imputation_flagged_implausible=BOOLEAN,
)
CLEANED_EXPENSES = schema(LINEAGE, EXPENSE_RECORD)

BRANCH_REGISTRY = schema(
    branch_id=STRING,
    branch_name=STRING,
    city=STRING,
    state=STRING,
    address=STRING,
    branch_manager=STRING,
)
STATE_REGIONS = schema(state=STRING, region=STRING)
MENU_LIST = schema(menu_pos=LONG, item_name=STRING)

BRANCHES = schema(BRANCH_REGISTRY, region=STRING)
MENU_ITEMS = schema(menu_item_id=LONG, item_name=STRING)
SALES = schema(
    record_id=STRING,
    transaction_id=STRING,
    batch_id=STRING,
    branch_id=STRING,
    membership_id=STRING,
    order_channel=STRING,
    order_subtotal=MONEY,
    discount_applied=RATE,
    total_amount=MONEY,
    payment_method=STRING,
    transaction_status=STRING,
    order_source=STRING,
    customer_arrival_time=TIME,
    customer_departure_time=TIME,
    ingested_at=TIME,
    order_items_typo_fixed=BOOLEAN,
    total_amount_imputed=BOOLEAN,
    imputation_method=STRING,
)
SALE_ITEMS = schema(
    sales_item_id=LONG, record_id=STRING, menu_item_id=LONG, quantity=INT
)
EXPENSES = schema(
    record_id=STRING,
    batch_id=STRING,
    branch_id=STRING,
    expense_category=STRING,
    amount=MONEY,
    currency=STRING,
    raised_by=STRING,
    approved_by=STRING,
    paid_by=STRING,
    approval_status=STRING,
    expense_date=DATE,
    ingested_at=TIME,
)


def _to_staging_schema(warehouse_schema: StructType) -> StructType:
    """Derive a staging schema, with decimals as doubles and dates and timestamps as strings."""
    type_map = {MONEY: DOUBLE, RATE: DOUBLE, TIME: STRING, DATE: STRING}
    columns = {
        field.name: type_map.get(field.dataType, field.dataType)
        for field in warehouse_schema
    }
    return schema(line_seq=LONG, **columns)


STAGED_SALES = schema(_to_staging_schema(SALES), order_items_clean=STRING)
STAGED_EXPENSES = _to_staging_schema(EXPENSES)

REFERENCE_TABLES = {
    "branch_registry": BRANCH_REGISTRY,
    "state_regions": STATE_REGIONS,
    "menu_list": MENU_LIST,
}
WAREHOUSE_TABLES = {
    "wh_branches": BRANCHES,
    "wh_menu_items": MENU_ITEMS,
    "wh_sales": SALES,
    "wh_sale_items": SALE_ITEMS,
    "wh_expenses": EXPENSES,
}
TABLES = {
    "batch_files": BATCH_FILES,
    "raw_records": FEED,
    **REFERENCE_TABLES,
    "staged_sales": STAGED_SALES,
    "staged_expenses": STAGED_EXPENSES,
    "sale_fixes": schema(schema(fix_seq=LONG), STAGED_SALES),
    "expense_fixes": schema(schema(fix_seq=LONG), STAGED_EXPENSES),
    **WAREHOUSE_TABLES,
}
