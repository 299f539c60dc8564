"""State persisted for retries: rejected rows and the load positions of applied rows.

Rejected rows are deduplicated across resends. The two ledgers tell a retry whether a later row
has since updated a record, and which record ids are already used by earlier rows.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit, lower, sha2, struct, to_json, when

from tillhouse import schemas
from tillhouse.functions.columns import alias_columns
from tillhouse.functions.sales import exact_total
from tillhouse.sources.store import Draft

SALES_LEDGER = "applied_sales"
EXPENSES_LEDGER = "applied_expenses"

# Recomputed on every load, so excluded from the hash that identifies a rejected row.
_AUDIT_COLUMNS = ("broken_rules", "imputation_method", "imputation_flagged_implausible")


def get_load_order_columns(df: DataFrame) -> list[str]:
    """Return the sort columns for cleaned rows: ``line_seq`` if present, else the lineage columns.

    Rows rejected across earlier loads have all ``LOAD_POSITION`` columns and are sorted by those.
    """
    if set(schemas.LOAD_POSITION.names) <= set(df.columns):
        return schemas.LOAD_POSITION.names
    return ["line_seq"] if "line_seq" in df.columns else schemas.LINEAGE.names


def with_load_position(df: DataFrame, version: int) -> DataFrame:
    """Add missing ``LOAD_POSITION`` columns: ``version`` for ``load_version``, otherwise null."""
    missing_columns = {
        field.name: lit(version if field.name == "load_version" else None).cast(
            field.dataType
        )
        for field in schemas.LOAD_POSITION
        if field.name not in df.columns
    }
    return df.withColumns(missing_columns)


def set_aside(draft: Draft, table_name: str, rejected: DataFrame) -> None:
    """Deduplicate and quarantine rejected rows with the ``load_version`` that last rejected them.

    The upsert key, ``row_digest``, is a hash of the row's input position and original content.
    """
    if "row_digest" not in rejected.columns:
        rejected = rejected.withColumn("row_digest", _row_hash(rejected))
    if "load_version" not in rejected.columns:
        rejected = rejected.withColumn("load_version", lit(draft.version + 1))
    deduplicated = rejected.dropDuplicates(["row_digest"])
    draft.ensure({table_name: rejected.schema}).merge(
        table_name,
        rejected.select("row_digest"),
        lambda existing: existing.limit(0).unionByName(
            deduplicated, allowMissingColumns=True
        ),
    )


def record_applied_rows(
    draft: Draft, ledger: str, df: DataFrame, took_effect: bool = True
) -> None:
    """Append each record's ``first`` and ``last`` load position to a ledger.

    If ``took_effect`` is false, the rows still reserve their record ids, but ``last`` is null.
    """
    key_columns = [lower("record_id").alias("record_id")]
    if ledger == SALES_LEDGER:
        key_columns.append(col("transaction_id"))
    position = struct(*schemas.LOAD_POSITION.names)
    per_record = with_load_position(df, draft.version + 1).groupBy(*key_columns)
    last = when(lit(took_effect), F.max(position))
    draft.append(
        ledger, per_record.agg(F.min(position).alias("first"), last.alias("last"))
    )


def _row_hash(df: DataFrame) -> Column:
    hash_columns = {
        name: col(name) for name in sorted(df.columns) if name not in _AUDIT_COLUMNS
    }
    if "imputation_method" in df.columns:
        hash_columns["total_amount"] = exact_total()
    return sha2(to_json(struct(*alias_columns(**hash_columns))), 256)
