"""Retry quarantined rows and rolled-back batches once the cause of rejection is fixed.

A retried row keeps its original position in the global load order, so it cannot overwrite a later
correction and is validated as if it had been correct when first loaded.
"""

import logging
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bool_and,
    coalesce,
    col,
    count,
    desc,
    isnotnull,
    isnull,
    lit,
    lower,
    struct,
    when,
)
from pyspark.sql.types import StructType

from tillhouse import schemas
from tillhouse.operators import rules
from tillhouse.operators.combine import (
    broadcast_if_small,
    with_labels,
    skew_safe_join,
    union_all,
)
from tillhouse.operators.ranking import rank_within_groups
from tillhouse.operators.records import EXPENSE, SALE
from tillhouse.plans import warehouse
from tillhouse.plans.quarantine import (
    EXPENSES_LEDGER,
    SALES_LEDGER,
    record_applied_rows,
    with_load_position,
)
from tillhouse.plans.warehouse import Screened
from tillhouse.session import run_concurrently
from tillhouse.sources.scratch import materialize
from tillhouse.sources.store import Draft, TableStore
from tillhouse.sources.tables import TableProvider, create_local_dataframe

log = logging.getLogger(__name__)

REFUSED = "refused"
SUPERSEDED = "superseded"
LOADED = "loaded"

_POSITION_COLUMNS = schemas.LOAD_POSITION.names
_BATCH_KEY = ("load_version", "refused_batch")


@dataclass(frozen=True)
class _QuarantineSpec:
    """The staging schema, quarantine tables, ledger and business key for one record type."""

    record_type: str
    staged: StructType
    quarantined: str
    rolled_back: str
    ledger: str
    key: str

    def business_key(self) -> Column:
        key = lower(self.key) if self.key == "record_id" else col(self.key)
        return key.alias("business_key")


_SALES_SPEC = _QuarantineSpec(
    SALE,
    schemas.STAGED_SALES,
    "quarantined_sales",
    "rolled_back_sales",
    SALES_LEDGER,
    "transaction_id",
)
_EXPENSES_SPEC = _QuarantineSpec(
    EXPENSE,
    schemas.STAGED_EXPENSES,
    "quarantined_expenses",
    "rolled_back_expenses",
    EXPENSES_LEDGER,
    "record_id",
)


def retry_quarantine(
    store: TableStore,
    sale_fixes: DataFrame | None = None,
    expense_fixes: DataFrame | None = None,
    lists: TableProvider | None = None,
) -> DataFrame:
    """Fix, revalidate and load previously rejected rows, then publish all changes atomically.

    A fix is a full replacement row. It matches its target by ``line_seq`` or lineage columns, plus
    ``load_version`` if present; if several match, the highest ``fix_seq`` is used. Reference data
    in ``lists``, if given, is loaded first, which resolves rows rejected for an unknown branch.

    Returns each row's ``record_type``, load position, ``business_key`` and ``outcome``. The outcome
    is 'refused' if the row, or any row rolled back with it, fails validation; the row then stays
    quarantined with its fix and current violations. Otherwise it is 'superseded' if a later row
    for the same record was applied, or 'loaded' if not. Retries are idempotent.
    """
    spark = store.spark
    draft = store.draft().ensure(schemas.WAREHOUSE_TABLES)
    if lists:
        warehouse.merge_branches(
            draft, lists["branch_registry"], lists["state_regions"]
        )
        warehouse.insert_dishes(draft, lists["menu_list"])
    (sales, related), expenses = run_concurrently(
        spark,
        lambda: _validate_sales(draft, _apply_fixes(draft, _SALES_SPEC, sale_fixes)),
        lambda: _validate_expenses(
            draft, _apply_fixes(draft, _EXPENSES_SPEC, expense_fixes)
        ),
    )
    invalid_batches = _find_invalid_batches(sales, expenses)
    sales, expenses = run_concurrently(
        spark,
        lambda: _with_outcomes(draft, _SALES_SPEC, sales, invalid_batches),
        lambda: _with_outcomes(draft, _EXPENSES_SPEC, expenses, invalid_batches),
    )
    run_concurrently(
        spark,
        lambda: warehouse.load_sales_with_items(
            draft, _release_from_quarantine(draft, _SALES_SPEC, sales, related)
        ),
        lambda: warehouse.load_expenses(
            draft, _release_from_quarantine(draft, _EXPENSES_SPEC, expenses)
        ),
    )
    draft.publish()
    outcomes = union_all(
        with_labels(
            df.select(*_POSITION_COLUMNS, "business_key", "outcome"),
            record_type=spec.record_type,
        )
        for spec, df in ((_SALES_SPEC, sales), (_EXPENSES_SPEC, expenses))
    )
    log.info(
        "retried rows per outcome: %s",
        dict(outcomes.groupBy("outcome").count().collect()),
    )
    return outcomes


def _apply_fixes(
    draft: Draft, spec: _QuarantineSpec, fixes: DataFrame | None
) -> DataFrame:
    """Return the rejected rows of one record type, each replaced by its latest fix, if any."""
    schema = schemas.schema(
        spec.staged, row_digest=schemas.STRING, refused_batch=schemas.STRING
    )
    rejected = create_local_dataframe(draft.store.spark, schema)
    if spec.rolled_back in draft:
        rejected = rejected.unionByName(
            draft[spec.rolled_back], allowMissingColumns=True
        )
        rejected = rejected.withColumn(
            "refused_batch", coalesce("refused_batch", "batch_id", lit(""))
        )
    if spec.quarantined in draft:
        quarantined = draft[spec.quarantined].drop("refused_batch")
        rejected = rejected.unionByName(quarantined, allowMissingColumns=True)
    rejected = with_load_position(rejected.drop("broken_rules"), draft.version)
    if fixes is None:
        return rejected

    join_keys = [name for name in _POSITION_COLUMNS if name in fixes.columns]
    if not set(join_keys) - {"load_version"}:
        raise ValueError("a fix must name its row by line_seq or by origin")
    value_columns = [
        name for name in spec.staged.names if name not in _POSITION_COLUMNS
    ]
    latest = rank_within_groups(
        fixes, [desc("fix_seq")], "recency", by=join_keys, top=1
    )
    joined = rejected.join(
        latest.select(*join_keys, struct(*value_columns).alias("fix")),
        join_keys,
        "left",
    )
    fixed_row = coalesce("fix", struct(*value_columns))
    corrected = joined.withColumns({name: fixed_row[name] for name in value_columns})
    return materialize(corrected.select(rejected.columns), "mended")


def _validate_sales(draft: Draft, sales: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Return the validated sales and the existing sales that share an id with them."""
    id_mappings = rules.deduplicate_id_mappings(sales, _POSITION_COLUMNS)
    existing = related = warehouse.find_related_sales(draft, id_mappings)
    if SALES_LEDGER in draft:
        applied = draft[SALES_LEDGER].select(
            *rules.ID_MAPPING_SCHEMA.names, col("first").alias("place")
        )
        existing = related.unionByName(applied, allowMissingColumns=True)
    validation = rules.validate_sales(
        sales, existing, draft["wh_branches"], _POSITION_COLUMNS, id_mappings
    )
    return validation.computed().rows, related


def _validate_expenses(draft: Draft, expenses: DataFrame) -> DataFrame:
    return rules.validate_expenses(expenses, draft["wh_branches"]).computed().rows


def _rollback_batch() -> Column:
    """Return the key of a row's rolled-back batch, or null if it was rejected individually."""
    return when(isnotnull("refused_batch"), struct(*_BATCH_KEY)).alias("batch")


def _find_invalid_batches(*validated_dfs: DataFrame) -> DataFrame:
    rows = union_all(
        df.select(_rollback_batch(), "broken_rules") for df in validated_dfs
    ).dropna()
    batches = rows.groupBy("batch").agg(
        bool_and(rules.is_valid()).alias("sound"), count("*").alias("n_refused")
    )
    return materialize(batches.filter(~col("sound")).drop("sound"), "bad-batches")


def _with_outcomes(
    draft: Draft,
    spec: _QuarantineSpec,
    validated: DataFrame,
    invalid_batches: DataFrame,
) -> DataFrame:
    df = validated.select("*", spec.business_key(), _rollback_batch())
    outcome = when(~rules.is_valid() | isnotnull("n_refused"), REFUSED)
    if spec.ledger in draft:
        keys = materialize(
            df.groupBy("business_key").agg(count("*").alias("n_tries")), "keys"
        )
        applied = draft[spec.ledger].select(spec.business_key(), "last")
        applied = applied.join(broadcast_if_small(keys), "business_key")
        latest = applied.groupBy("business_key", "n_tries").agg(
            F.max("last").alias("last_applied")
        )
        df = skew_safe_join(
            df, materialize(latest, "latest"), "business_key", "n_tries"
        )
        df = materialize(df, "with-latest")
        outcome = outcome.when(
            col("last_applied") > struct(*_POSITION_COLUMNS), SUPERSEDED
        )
    df = skew_safe_join(df, invalid_batches, "batch", "n_refused")
    outcome = outcome.otherwise(LOADED).alias("outcome")
    return materialize(
        df.select(*validated.columns, "business_key", outcome), "outcomes"
    )


def _release_from_quarantine(
    draft: Draft,
    spec: _QuarantineSpec,
    retried: DataFrame,
    related: DataFrame | None = None,
) -> Screened:
    """Keep only the rows that are still rejected in quarantine, and return the rows to load."""

    def filter_by_outcome(outcome: str) -> DataFrame:
        return retried.filter(col("outcome") == outcome).drop("outcome", "business_key")

    is_row_level = isnull("refused_batch")
    for table, condition in (
        (spec.quarantined, is_row_level),
        (spec.rolled_back, ~is_row_level),
    ):
        if table in draft:
            draft.replace(
                table,
                filter_by_outcome(REFUSED)
                .filter(condition)
                .select(draft[table].columns),
            )
    record_applied_rows(
        draft, spec.ledger, filter_by_outcome(SUPERSEDED), took_effect=False
    )
    to_load = filter_by_outcome(LOADED).drop("broken_rules")
    return Screened(to_load, to_load, None, spec.quarantined, related)
