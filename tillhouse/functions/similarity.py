"""Fuzzy matching of item names against the dishes on a menu.

Similarity is 200 x the length of the longest common subsequence (LCS) / the sum of both lengths,
ranging from 0 to 100. A transposition costs half as much as under edit distance, so typos in
four-letter names can still match. Spark has no built-in equivalent, so this module uses small Arrow
UDFs. They are self-contained closures, so executors do not need this package installed.
"""

from collections.abc import Callable, Iterator, Sequence
from functools import lru_cache

import numpy as np
import pyarrow as pa
from pyspark.sql import Column
from pyspark.sql.functions import arrow_udf
from pyspark.sql.pandas.types import to_arrow_type
from pyspark.sql.types import ArrayType, StructType

from tillhouse.schemas import DOUBLE, STRING, schema

MAX_CACHED_TEXTS = 100_000

MATCH_SCHEMA = schema(dish=STRING, similarity=DOUBLE)


def build_menu_scorer(menu: Sequence[str]) -> Callable[[str], np.ndarray]:
    """Build a function that returns a name's similarity to each dish, in menu order.

    Uses the bit-parallel LCS recurrence of Hyyrö (2004). All dishes are packed into one integer,
    separated by a padding bit, so a single pass over a name compares it with every dish.
    """
    lengths = np.array([len(dish) for dish in menu], dtype=np.int64)
    starts = np.cumsum(lengths + 1) - lengths - 1
    n_bytes = int(lengths.sum() + len(menu)) // 8 + 1
    char_masks: dict[str, int] = {}
    for start, dish in zip(starts.tolist(), menu):
        for position, char in enumerate(dish, start):
            char_masks[char] = char_masks.get(char, 0) | 1 << position
    full_mask = sum(char_masks.values())

    def score(name: str) -> np.ndarray:
        unmatched = full_mask
        for char in name:
            hits = unmatched & char_masks.get(char, 0)
            unmatched = ((unmatched + hits) | (unmatched - hits)) & full_mask
        matched = np.frombuffer(
            (full_mask ^ unmatched).to_bytes(n_bytes, "little"), np.uint8
        )
        lcs_len = np.add.reduceat(
            np.unpackbits(matched, bitorder="little"), starts, dtype=np.int64
        )
        return 200.0 * lcs_len / np.maximum(lengths + len(name), 1)

    return score


def similarities(name: Column, menu: Sequence[str]) -> Column:
    """Return an array with the similarity of ``name`` to each dish, in menu order."""
    score = build_menu_scorer(menu)

    @arrow_udf("array<double>")
    def menu_similarities(names: pa.Array) -> pa.Array:
        scores = [None if name is None else score(name) for name in names.to_pylist()]
        return pa.array(scores, pa.list_(pa.float64()))

    return menu_similarities(name)


def nearest_dishes(names: Column, menu: Sequence[str]) -> Column:
    """Return the best-matching ``dish`` and its ``similarity`` for each name in an array.

    Ties are broken by menu order. A null name yields null, and an empty menu yields a null dish
    with similarity 0.
    """
    return _map_with_cache(names, _build_matcher(menu), MATCH_SCHEMA)


def _build_matcher(menu: Sequence[str]) -> Callable[[str], tuple[str | None, float]]:
    dishes = tuple(menu)
    score = build_menu_scorer(menu)

    def find_best_match(name: str) -> tuple[str | None, float]:
        if not dishes:
            return None, 0.0
        scores = score(name)
        best_idx = scores.argmax()
        return dishes[best_idx], float(scores[best_idx])

    return find_best_match


def _map_with_cache(
    texts: Column, func: Callable[[str], tuple | None], result_schema: StructType
) -> Column:
    """Map ``func`` over an array of strings, caching results per distinct string in each task."""
    arrow_type = to_arrow_type(result_schema)

    @arrow_udf(ArrayType(result_schema))
    def map_batches(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        cached_func = lru_cache(MAX_CACHED_TEXTS)(func)
        for batch in batches:
            encoded = batch.values.dictionary_encode()
            results = pa.array(
                map(cached_func, encoded.dictionary.to_pylist()), arrow_type
            )
            yield pa.ListArray.from_arrays(batch.offsets, results.take(encoded.indices))

    # Mark the UDF nondeterministic so Spark does not re-evaluate it for a filter on its result.
    return map_batches.asNondeterministic()(texts)
