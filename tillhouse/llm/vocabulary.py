"""Count word frequencies in a corpus and look up frequent words inside tasks."""

from collections.abc import Callable, Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import floor, log2

from tillhouse.llm.arrays import hashes, split_batches

# A task flushes its buffered counts once they exceed this size.
MAX_HELD_BYTES = 24 * 2**20


def word_counts(
    texts: DataFrame, split_fn: Callable[[pa.Array], pa.Array]
) -> DataFrame:
    """Split ``text`` with ``split_fn`` and return each ``word`` (binary) and its count, ``uses``."""

    def merge_counts(counts: list[pa.StructArray]) -> list[pa.RecordBatch]:
        table = pa.Table.from_struct_array(pa.chunked_array(counts))
        sums = table.group_by("values", use_threads=False).aggregate(
            [("counts", "sum")]
        )
        return pa.table(
            {"word": sums["values"], "uses": sums["counts_sum"]}
        ).to_batches()

    def count_words(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        buffer = []
        for batch in split_batches(batches, 4 * 2**20):
            words = [
                split_fn(chunk["text"]).cast(pa.binary())
                for chunk in split_batches([batch])
            ]
            buffer.append(pc.value_counts(pa.chunked_array(words)))
            if sum(counts.nbytes for counts in buffer) > MAX_HELD_BYTES:
                yield from merge_counts(buffer)
                buffer = []
        if buffer:
            yield from merge_counts(buffer)

    partial_counts = texts.select("text").mapInArrow(
        count_words, "word binary, uses long"
    )
    return partial_counts.groupBy("word").agg(F.sum("uses").alias("uses"))


def collect_most_frequent(
    words: DataFrame, row_bytes: Column, max_bytes: int
) -> pa.Table:
    """Collect the most frequent words that fit in ``max_bytes``, sorted by descending ``uses``.

    Words are selected in whole log-scale frequency bins, so the selection depends only on counts.
    """
    frequency_bin = floor(8 * log2("uses"))
    bin_sizes = (
        words.groupBy(frequency_bin.alias("band")).agg(F.sum(row_bytes)).collect()
    )
    selected_bins, remaining_bytes = [], max_bytes
    for bin_index, size in sorted(bin_sizes, reverse=True):
        remaining_bytes -= size
        if remaining_bytes >= 0:
            selected_bins.append(bin_index)
    frequent_words = words.where(frequency_bin.isin(selected_bins)).toArrow()
    return frequent_words.sort_by(
        [("uses", "descending"), ("word", "ascending")]
    ).combine_chunks()


class WordIndex:
    """Hash index that maps words to their positions in an array of distinct words."""

    def __init__(self, words: pa.Array):
        self._words = words.cast(pa.large_binary())
        self._hashes = pd.Index(hashes(words))

    def __len__(self) -> int:
        return len(self._words)

    @property
    def nbytes(self) -> int:
        return self._words.nbytes

    def extend(self, words: pa.Array) -> None:
        self._words = pa.concat_arrays([self._words, words.cast(pa.large_binary())])
        self._hashes = self._hashes.append(pd.Index(hashes(words)))

    def find(self, words: pa.Array) -> np.ndarray:
        """Return each word's index, or -1 if absent. Matches are checked for hash collisions."""
        words = words.cast(pa.large_binary())
        if not len(self) or not self._hashes.is_unique:
            return (
                pc.index_in(words, self._words)
                .fill_null(-1)
                .to_numpy()
                .astype(np.int64)
            )
        indices = self._hashes.get_indexer(hashes(words))
        is_match = pc.equal(self._words.take(np.maximum(indices, 0)), words)
        return np.where(is_match.to_numpy(zero_copy_only=False), indices, -1)
