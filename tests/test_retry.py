import pytest

from tests.building import lists, rows, sale, table
from tillhouse.plans.retry import retry_quarantine

CARD = {"payment_method": "CARD"}


def fixes(spark, table_name, *fixes):
    return table(
        spark, table_name, [fix | {"fix_seq": i} for i, fix in enumerate(fixes)]
    )


def collect_snapshot(store):
    return {name: rows(df) for name, df in store.snapshot().items()}


def test_retry_handles_missing_quarantine_and_rejects_fix_without_row_key(spark, store):
    assert retry_quarantine(store).collect() == []
    with pytest.raises(ValueError, match="must name its row"):
        retry_quarantine(store, fixes(spark, "sale_fixes", sale()).drop("line_seq"))
