"""Queries for parsing order text and correcting misspelled item names."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession

from tillhouse.operators import spelling
from tillhouse.operators.orders import top_raw_item_names, explode_order_entries
from tillhouse.queries.inputs import read_feed_sales
from tillhouse.reports.dishes import TOP_N_ITEMS
from tillhouse.sources.tables import DataFolder


def _read_sales_and_menu(
    spark: SparkSession, data_dir: str
) -> tuple[DataFrame, spelling.Menu]:
    return read_feed_sales(spark, data_dir), spelling.Menu.of(
        DataFolder(spark, data_dir)["menu_list"]
    )


def order_entries_parsed(spark: SparkSession, data_dir: str) -> DataFrame:
    """Explode orders into one row per entry, with its item name and quantity."""
    return explode_order_entries(
        read_feed_sales(spark, data_dir), "order_items", ["feed_seq"]
    )


def menu_candidate_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score each unrecognised name against every menu item and rank the matches by similarity."""
    return spelling.score_candidates(*_read_sales_and_menu(spark, data_dir))


def item_name_corrections(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each distinct spelling with its closest menu item and whether it is corrected."""
    return spelling.build_spelling_dictionary(*_read_sales_and_menu(spark, data_dir))


def order_items_cleaned(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each order's cleaned text and whether a typo was corrected."""
    corrected = spelling.correct_orders(*_read_sales_and_menu(spark, data_dir))
    return corrected.select("feed_seq", "order_items_clean", "order_items_typo_fixed")


def corrected_orders(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the original and cleaned text of orders that were corrected, for manual review."""
    corrected = spelling.correct_orders(*_read_sales_and_menu(spark, data_dir))
    changed_orders = corrected.filter("order_items_typo_fixed")
    return changed_orders.select(
        "feed_seq", "transaction_id", "order_items", "order_items_clean"
    )


def item_correction_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each sale's corrected and unmatched order entries with their match scores."""
    audit = spelling.build_correction_audit(
        *_read_sales_and_menu(spark, data_dir), keep=["feed_seq", "transaction_id"]
    )
    return audit.select(
        "feed_seq",
        "entry_pos",
        "transaction_id",
        "original",
        "corrected",
        "changed",
        "match_score",
    )


def typo_rate_by_batch(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each batch's typo rate and its counts of orders with corrected or unmatched items."""
    return spelling.compute_typo_rates(*_read_sales_and_menu(spark, data_dir))


def typo_cutoff_sweep(
    spark: SparkSession, data_dir: str, cutoffs: Sequence[int] = (60, 75, 85)
) -> DataFrame:
    """Count the entries in the feed that each similarity cutoff would correct or leave unmatched."""
    return spelling.sweep_cutoffs(*_read_sales_and_menu(spark, data_dir), cutoffs)


def top_ordered_items(
    spark: SparkSession, data_dir: str, top: int = TOP_N_ITEMS
) -> DataFrame:
    """Return the most frequent item names before and after spelling correction."""
    corrected = spelling.correct_orders(*_read_sales_and_menu(spark, data_dir))
    return top_raw_item_names(
        corrected, {"raw": "order_items", "clean": "order_items_clean"}, top
    )
