"""Correct misspelled item names by fuzzy matching against the menu.

Order entries stay in an array column on the sale's row. Only names missing from the menu are sent
to Python, where each task scores each distinct name once. Orders are never shuffled, so skew from
a very frequent item or typo adds no cost.
"""

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_contains,
    array_join,
    array_max,
    array_position,
    bround,
    coalesce,
    col,
    concat,
    concat_ws,
    count,
    count_if,
    explode,
    inline,
    lit,
    lower,
    posexplode,
    posexplode_outer,
    sort_array,
    split,
    struct,
    transform,
    when,
    zip_with,
)

from tillhouse.functions.columns import holds, alias_columns, null_to_empty
from tillhouse.functions.numbers import safe_divide, sum_or_zero
from tillhouse.functions.similarity import nearest_dishes, similarities
from tillhouse.functions.text import (
    entry_name,
    entry_quantity,
    item_key,
    split_entries,
    trim,
)
from tillhouse.operators.orders import explode_order_entries

# A transposition in a four-letter name scores exactly 75; unrelated items score far lower.
DEFAULT_CUTOFF = 75.0
MAX_MENU_ITEMS = 20_000


@dataclass(frozen=True)
class Menu:
    """Distinct menu item names, trimmed and lowercased, in their original order."""

    dishes: tuple[str, ...]

    @classmethod
    def of(cls, menu_list: DataFrame, max_dishes: int = MAX_MENU_ITEMS) -> "Menu":
        """Build a menu from a DataFrame with any number of rows.

        The menu is sent to every task, so more than ``max_dishes`` distinct items raises ValueError.
        """
        non_null_df = menu_list.filter(col("item_name").isNotNull())
        first_seen_df = non_null_df.groupBy(item_key("item_name")).agg(
            F.min("menu_pos").alias("first")
        )
        rows = first_seen_df.orderBy("first").take(max_dishes + 1)
        if len(rows) > max_dishes:
            raise ValueError(f"the menu has more than {max_dishes} distinct dishes")
        return cls(tuple(name for name, _ in rows))

    def has(self, name: Column) -> Column:
        return name.isin(*self.dishes) if self.dishes else lit(False)


def match_order_entries(
    sales: DataFrame, menu: Menu, cutoff: float = DEFAULT_CUTOFF
) -> DataFrame:
    """Add ``entries``, an array with the match result for each entry in ``order_items``.

    ``written`` is the corrected, normalized entry. ``changed`` indicates whether its name was
    replaced, and ``on_menu`` whether the final name is on the menu. A name with no exact match is
    returned lowercased as ``unknown_name``, with its ``similarity`` to the closest menu item.
    """

    def parse_entry(entry: Column) -> Column:
        return struct(
            *alias_columns(
                name=lower(entry_name(entry)), quantity=entry_quantity(entry)
            )
        )

    def build_match_result(entry: Column, match: Column) -> Column:
        is_corrected = match["dish"].isNotNull() & (match["similarity"] >= cutoff)
        name = when(is_corrected, match["dish"]).otherwise(entry["name"])
        suffix = when(
            entry["quantity"] > 1, concat(lit("(x"), entry["quantity"], lit(")"))
        )
        fields = alias_columns(
            written=concat_ws("", name, suffix),
            changed=is_corrected,
            on_menu=is_corrected | match.isNull(),
            unknown_name=when(match.isNotNull(), entry["name"]),
            similarity=match["similarity"],
        )
        return struct(*fields)

    unknown_names = transform("entries.name", lambda name: when(~menu.has(name), name))
    parsed_df = sales.withColumn(
        "entries", transform(split_entries("order_items"), parse_entry)
    )
    match_results = zip_with(
        "entries", nearest_dishes(unknown_names, menu.dishes), build_match_result
    )
    return parsed_df.withColumn("entries", match_results)


def correct_orders(
    sales: DataFrame, menu: Menu, cutoff: float = DEFAULT_CUTOFF
) -> DataFrame:
    """Add the corrected text as ``order_items_clean``, and an ``order_items_typo_fixed`` flag.

    Names scoring below ``cutoff`` are lowercased and kept for manual review. Quantities are written
    only when above 1. Normalizing case, whitespace or the suffix does not count as a typo fix.
    """
    return match_order_entries(sales, menu, cutoff).select(
        *sales.columns,
        array_join("entries.written", ", ").alias("order_items_clean"),
        _any_entry("changed", True).alias("order_items_typo_fixed"),
    )


def compute_typo_rates(
    sales: DataFrame, menu: Menu, cutoff: float = DEFAULT_CUTOFF
) -> DataFrame:
    """Compute each batch's typo rate and its counts of total, corrected and off-menu orders."""
    counts_df = (
        match_order_entries(sales, menu, cutoff)
        .groupBy(null_to_empty("batch_id"))
        .agg(
            count("*").alias("n_orders"),
            count_if(_any_entry("changed", True)).alias("n_typo_fixed"),
            count_if(_any_entry("on_menu", False)).alias("n_off_menu"),
        )
    )
    return counts_df.withColumn("typo_rate", safe_divide("n_typo_fixed", "n_orders"))


def build_spelling_dictionary(
    sales: DataFrame, menu: Menu, cutoff: float = DEFAULT_CUTOFF
) -> DataFrame:
    """Return one row per distinct lowercased name, with its best match and corrected name."""
    corrected_df = _with_correction(
        _count_item_names(sales), col("item_name"), menu, cutoff
    )
    return corrected_df.select(
        "item_name",
        "n_entries",
        "best_match",
        "match_score",
        "changed",
        col("corrected").alias("corrected_name"),
        menu.has(col("corrected")).alias("on_menu"),
    )


def build_correction_audit(
    sales: DataFrame, menu: Menu, keep: Sequence[str], cutoff: float = DEFAULT_CUTOFF
) -> DataFrame:
    """Return one row per entry with no exact menu match, with its correction and match score."""
    entries_df = explode_order_entries(sales, "order_items", keep).withColumnRenamed(
        "item_name", "original"
    )
    name = lower("original")
    corrected_df = _with_correction(
        entries_df.filter(~menu.has(name)), name, menu, cutoff
    )
    return corrected_df.select(
        *keep, "entry_pos", "original", "corrected", "changed", "match_score"
    )


def score_candidates(sales: DataFrame, menu: Menu) -> DataFrame:
    """Score every menu item against each distinct unknown name, ranked by descending similarity."""
    unknown_df = _count_item_names(sales).filter(~menu.has(col("item_name")))
    candidates = transform(
        similarities(col("item_name"), menu.dishes),
        lambda similarity, index: struct(
            (-similarity).alias("negated"), index.alias("dish")
        ),
    )
    menu_items = lit(list(menu.dishes)).cast("array<string>")
    return unknown_df.select(
        "item_name", posexplode(sort_array(candidates)).alias("place", "candidate")
    ).select(
        "item_name",
        menu_items[col("candidate.dish")].alias("menu_item"),
        bround(F.abs("candidate.negated"), 1).alias("score"),
        (col("place") + 1).alias("candidate_rank"),
    )


def sweep_cutoffs(sales: DataFrame, menu: Menu, cutoffs: Sequence[int]) -> DataFrame:
    """Compute correction metrics for each cutoff, reading and scoring the feed only once."""
    # An order is fixed if and only if its top-scoring unknown entry is, so count it by that entry.
    best_index = (
        array_position("entries.similarity", array_max("entries.similarity")) - 1
    )
    name_counts_df = (
        match_order_entries(sales, menu)
        .withColumn("best", best_index)
        .select("best", posexplode_outer("entries").alias("place", "entry"))
        .filter(col("entry.unknown_name").isNotNull())
        .groupBy("entry.unknown_name", "entry.similarity")
        .agg(
            count("*").alias("entries"),
            count_if(col("place") == col("best")).alias("orders"),
        )
    )

    def build_cutoff_metrics(cutoff: int) -> Column:
        is_corrected = col("similarity") >= cutoff
        return struct(
            lit(cutoff).alias("cutoff"),
            sum_or_zero("entries", is_corrected).alias("entries_corrected"),
            sum_or_zero("entries", ~is_corrected).alias("entries_left"),
            count_if(is_corrected).alias("names_corrected"),
            count_if(~is_corrected).alias("names_left"),
            sum_or_zero("orders", is_corrected).alias("orders_fixed"),
        )

    return name_counts_df.agg(
        array(*map(build_cutoff_metrics, cutoffs)).alias("sweep")
    ).select(inline("sweep"))


def _split_order_items() -> Column:
    return split(coalesce("order_items", lit("")), ",")


def _any_entry(flag: str, value: bool) -> Column:
    return holds(array_contains(f"entries.{flag}", value))


def _count_item_names(sales: DataFrame) -> DataFrame:
    """Count entries per lowercased name, pre-aggregating identical tokens to parse each once."""
    token_counts_df = (
        sales.select(explode(_split_order_items()).alias("piece"))
        .groupBy("piece")
        .count()
    )
    entries_df = token_counts_df.withColumn("entry", trim("piece"))
    # Drop blank tokens after the sum, because Spark would push a plain filter below the count.
    n_entries = F.sum(when(col("entry") != "", col("count"))).alias("n_entries")
    name = lower(entry_name(col("entry"))).alias("item_name")
    return entries_df.groupBy(name).agg(n_entries).filter(col("n_entries").isNotNull())


def _with_correction(
    df: DataFrame, name: Column, menu: Menu, cutoff: float
) -> DataFrame:
    """Add ``best_match``, ``match_score``, ``changed`` and ``corrected`` for one name per row."""
    best_match = col("_nearest.dish")
    similarity = col("_nearest.similarity")
    is_corrected = holds((best_match != name) & (similarity >= cutoff))
    return df.withColumn(
        "_nearest", nearest_dishes(array(name), menu.dishes)[0]
    ).select(
        *df.columns,
        best_match.alias("best_match"),
        bround(similarity, 1).alias("match_score"),
        is_corrected.alias("changed"),
        when(is_corrected, best_match).otherwise(name).alias("corrected"),
    )
