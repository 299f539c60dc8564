"""Exact substring deduplication using super-k-mer partitioning.

A window's minimiser is the minimum hash of its word n-grams. Identical windows have the same
minimiser, so they are partitioned into the same bucket. Adjacent windows usually share a minimiser
and are shuffled as one packed string, a super-k-mer. The shuffle therefore carries about 3x the
text, compressed, instead of 35x for individual windows. Each bucket then sorts its windows to
count them exactly.

Two techniques limit bucket skew. A task that sees a string twice flags it as a duplicate and emits
its text only once. If a bucket is still oversized because many different passages share a phrase,
its windows are repartitioned by the minimiser of longer n-grams.
"""

import math
from collections.abc import Iterator
from dataclasses import dataclass, replace
from itertools import pairwise
from typing import NamedTuple

import numpy as np
import pandas as pd
import pyarrow as pa
import zstandard
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    arrow_udf,
    coalesce,
    col,
    collect_set,
    lit,
    octet_length,
    struct,
    xxhash64,
)

from tillhouse.llm import arrays
from tillhouse.llm.arrays import Words
from tillhouse.llm.rows import (
    prefix_input_columns,
    row_key,
    stored,
    restore_input_columns,
    text_or_empty,
)

# A super-k-mer's source row and word span, and whether the emitting task saw it more than once.
_ORIGIN_DTYPE = np.dtype(
    [("key", "V16"), ("start", "<i4"), ("end", "<i4"), ("repeated", "?")]
)
_SLICE_BYTES = 4 * 2**20
_MAX_CACHE_BYTES = 16 * 2**20


def remove_repeated_passages(
    documents: DataFrame, window: int = 35, bucket_words: int = 1_000_000
) -> DataFrame:
    """Remove every word covered by a window that occurs more than once in the corpus.

    A window is ``window`` consecutive words of one text. Duplicates are detected on the original
    input, and all occurrences are removed, including those within a single text. Adds ``n_words``,
    ``n_removed``, ``kept_text`` (the remaining words, joined by single spaces) and
    ``removed_spans`` (word ranges ``[start, end)``). ``bucket_words`` is the target number of words
    per bucket and does not affect the result.

    Nothing is removed from texts that are null, empty or shorter than a window. Duplicate rows
    count as repeated text regardless of their ids. Empty input returns an empty DataFrame.
    """
    if window < 1:
        raise ValueError("a window has at least one word")
    df = prefix_input_columns(documents, key=row_key())
    df = df.join(repeated_spans(documents, window, bucket_words), "key", "left")
    result = _remove_spans(coalesce("input_text", lit("")), col("spans"))
    df = df.withColumn("result", result).select("*", "result.*")
    return restore_input_columns(
        df, "n_words", "n_removed", "kept_text", "removed_spans"
    )


def repeated_spans(documents: DataFrame, window: int, bucket_words: int) -> DataFrame:
    """Return the ``key`` of each row with duplicate windows and the word ``spans`` they cover."""
    texts = documents.select(row_key().alias("key"), text_or_empty().alias("text"))
    # Sorting makes duplicates adjacent and ensures a retried task emits the same bundles.
    texts = texts.sortWithinPartitions(xxhash64("text"), "key")
    partitioner = _plan_buckets(texts, window, bucket_words)

    def find_duplicates(bundles: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        yield _find_repeats_in_bucket(bundles, window)

    bundles = texts.mapInArrow(
        partitioner.bundles, "bucket long, strings binary, origins binary"
    )
    spans = bundles.groupBy("bucket").applyInArrow(
        find_duplicates, "key binary, start int, end int"
    )
    spans_by_key = spans.groupBy("key").agg(
        collect_set(struct("start", "end")).alias("spans")
    )
    return stored(spans_by_key, "repeated-spans")


class _SuperKmers(NamedTuple):
    buckets: np.ndarray
    origins: np.ndarray
    strings: list[bytes]


@dataclass(frozen=True)
class _WindowPartitioner:
    """Assigns each window to a bucket based only on the window's words."""

    window: int
    per_level: int
    crowded: tuple[int, ...] = ()

    @property
    def run_lengths(self) -> list[int]:
        """The minimiser n-gram length at each level. The last level uses the whole window."""
        return sorted({min(4, self.window), (self.window + 1) // 2, self.window})

    def loads(self, batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        """Yield the number of words this task would shuffle to each bucket."""
        for buckets, origins, strings in self._super_kmers(batches):
            has_text = np.fromiter(map(bool, strings), bool, len(strings))
            n_words = pd.Series(
                (origins["end"] - origins["start"]) * has_text, dtype=np.int64
            )
            sizes = n_words.groupby(buckets).sum()
            yield pa.record_batch(
                {"bucket": sizes.index.to_numpy(), "words": sizes.to_numpy()}
            )

    def bundles(self, batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        """Yield one compressed bundle of super-k-mers per input slice and bucket."""
        compress = zstandard.ZstdCompressor(level=1).compress
        for buckets, origins, strings in self._super_kmers(batches):
            order = np.argsort(buckets, kind="stable")
            bucket_ids, starts = np.unique(buckets[order], return_index=True)
            parts = [
                slice(*bounds) for bounds in pairwise([*starts.tolist(), len(order)])
            ]
            origins, strings = origins[order], [strings[i] for i in order.tolist()]
            yield pa.record_batch(
                {
                    "bucket": bucket_ids,
                    "strings": [compress(b"\n".join(strings[part])) for part in parts],
                    "origins": [compress(origins[part].tobytes()) for part in parts],
                }
            )

    def _super_kmers(self, batches: Iterator[pa.RecordBatch]) -> Iterator[_SuperKmers]:
        """Yield super-k-mers per slice. Any already emitted are blanked and bucketed by row key."""
        known_duplicates: set[bytes] = set()
        for batch in arrays.split_batches(batches, _SLICE_BYTES):
            words = Words.split(batch["text"])
            text_indices, starts, ends, buckets = self._runs(words)
            if not len(text_indices):
                continue
            data = words.data.tobytes()
            first_seen = {}
            strings = []
            origins = np.zeros(len(text_indices), _ORIGIN_DTYPE)
            is_duplicate = origins["repeated"]
            bounds = zip(
                words.word_offsets[starts].tolist(), words.word_offsets[ends].tolist()
            )
            for i, (low, high) in enumerate(bounds):
                string = data[low:high]
                if string in known_duplicates or first_seen.setdefault(string, i) != i:
                    known_duplicates.add(string)
                    is_duplicate[i] = is_duplicate[first_seen.get(string, i)] = True
                    string = b""
                strings.append(string)
            origins["key"] = arrays.flatten_strings(batch["key"])[0].view("V16")[
                text_indices
            ]
            origins["start"] = starts - words.text_offsets[text_indices]
            origins["end"] = ends - words.text_offsets[text_indices]
            key_buckets = (arrays.hashes(batch["key"]) % self.per_level).astype(
                np.int64
            )[text_indices]
            has_text = np.fromiter(map(bool, strings), bool, len(strings))
            yield _SuperKmers(
                np.where(has_text, buckets, key_buckets), origins, strings
            )
            if sum(map(len, known_duplicates)) > _MAX_CACHE_BYTES:
                known_duplicates.clear()

    def _runs(self, words: Words) -> tuple[np.ndarray, ...]:
        """Return text index, start word, end word and bucket per run of same-minimiser windows."""
        text_indices, starts = words.windows(self.window)
        word_hashes = arrays.hashes(words.strings())
        minimisers = np.zeros(len(starts), np.uint64)
        buckets = np.zeros(len(starts), np.int64)
        pending = np.arange(len(starts))
        for level, length in enumerate(self.run_lengths):
            ngram_hashes = arrays.window_hashes(word_hashes, length)
            min_hashes = arrays.sliding_reduce(
                ngram_hashes, self.window - length + 1, np.minimum
            )[starts[pending]]
            minimisers[pending] = min_hashes
            buckets[pending] = (
                level * self.per_level + arrays.mix64(min_hashes) % self.per_level
            )
            pending = pending[np.isin(buckets[pending], self.crowded)]
            if not len(pending):
                break
        same_run = (minimisers[1:] == minimisers[:-1]) & (
            text_indices[1:] == text_indices[:-1]
        )
        first, last = _run_boundaries(
            same_run & (buckets[1:] == buckets[:-1]), len(starts)
        )
        return (
            text_indices[first],
            starts[first],
            starts[last] + self.window,
            buckets[first],
        )


def _plan_buckets(
    texts: DataFrame, window: int, bucket_words: int
) -> _WindowPartitioner:
    n_bytes = texts.agg(F.sum(octet_length("text"))).first()[0] or 0
    # A word averages about six bytes and is shuffled about three times.
    partitioner = _WindowPartitioner(
        window, max(math.ceil(n_bytes / 2 / bucket_words), 256)
    )
    for level in range(len(partitioner.run_lengths) - 1):
        sizes = texts.mapInArrow(partitioner.loads, "bucket long, words long")
        sizes = sizes.where(col("bucket") >= level * partitioner.per_level)
        sizes = sizes.groupBy("bucket").agg(F.sum("words").alias("words"))
        skewed = sizes.where(col("words") > 2 * bucket_words).select("bucket").collect()
        if not skewed:
            break
        partitioner = replace(
            partitioner, crowded=(*partitioner.crowded, *(row.bucket for row in skewed))
        )
    return partitioner


def _find_repeats_in_bucket(
    bundles: Iterator[pa.RecordBatch], window: int
) -> pa.RecordBatch:
    decompress = zstandard.ZstdDecompressor().decompress
    string_to_id: dict[bytes, int] = {}
    string_ids, origins = [], []
    for batch in bundles:
        for strings in batch["strings"].to_pylist():
            super_kmers = decompress(strings).split(b"\n")
            string_ids += [
                string_to_id.setdefault(string, len(string_to_id))
                for string in super_kmers
            ]
        origins += map(decompress, batch["origins"].to_pylist())
    string_ids = np.array(string_ids)
    origins = np.frombuffer(b"".join(origins), _ORIGIN_DTYPE)

    is_full_match = origins["repeated"] | (np.bincount(string_ids)[string_ids] > 1)
    unique_origin = np.full(len(string_to_id), -1)
    unique_origin[string_ids[~is_full_match]] = np.flatnonzero(~is_full_match)
    strings, starts, ends = _find_duplicate_windows(
        pa.array(string_to_id.keys(), pa.binary()), window
    )
    is_partial_match = unique_origin[strings] >= 0
    partial_spans = origins[unique_origin[strings[is_partial_match]]]
    partial_spans["end"] = partial_spans["start"] + ends[is_partial_match]
    partial_spans["start"] += starts[is_partial_match]

    spans = np.concatenate([origins[is_full_match], partial_spans])
    keys = arrays.unflatten_strings(
        spans["key"].copy().view(np.uint8), 16 * np.arange(len(spans) + 1)
    )
    columns = {name: spans[name].copy() for name in ("start", "end")}
    return pa.record_batch({"key": keys.cast(pa.binary()), **columns})


def _find_duplicate_windows(strings: pa.Array, window: int) -> tuple[np.ndarray, ...]:
    """Return string index, start word and end word for each run of duplicate windows.

    Sorting window hashes filters out most strings. The remaining candidates are verified by
    sorting their windows by the actual words.
    """
    words = Words.split(strings)
    string_indices, starts = words.windows(window)
    fingerprints = arrays.window_hashes(arrays.hashes(words.strings()), window)[starts]
    candidates = np.unique(string_indices[_duplicate_mask(fingerprints)])

    words = Words.split(strings.take(candidates))
    string_indices, starts = words.windows(window)
    word_ids = words.strings().dictionary_encode().indices.to_numpy().astype(np.int64)
    is_duplicate = _duplicate_mask(
        arrays.sliding_reduce(word_ids, window, _pair_ranks)[starts]
    )
    string_indices, starts = (
        string_indices[is_duplicate],
        (starts - words.text_offsets[string_indices])[is_duplicate],
    )
    first, last = _run_boundaries(
        (np.diff(string_indices) == 0) & (np.diff(starts) <= window), len(starts)
    )
    return candidates[string_indices[first]], starts[first], starts[last] + window


def _pair_ranks(left: np.ndarray, right: np.ndarray) -> np.ndarray:
    return np.unique(left << 32 | right, return_inverse=True)[1]


def _duplicate_mask(values: np.ndarray) -> np.ndarray:
    ordered = np.sort(values)
    return pd.Series(values).isin(ordered[1:][ordered[1:] == ordered[:-1]]).to_numpy()


def _run_boundaries(
    same_run: np.ndarray, n_items: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return each run's first and last index. ``same_run[i]`` means items i and i + 1 share a run."""
    breaks = np.flatnonzero(~same_run)
    if not n_items:
        return breaks, breaks
    return np.concatenate([[0], breaks + 1]), np.concatenate([breaks, [n_items - 1]])


def _remove_spans(text: Column, spans: Column) -> Column:
    @arrow_udf(
        "n_words long, n_removed long, kept_text string, "
        "removed_spans array<struct<start: long, end: long>>"
    )
    def remove_spans_udf(
        batches: Iterator[tuple[pa.Array, pa.Array]],
    ) -> Iterator[pa.Array]:
        for texts, span_lists in batches:
            for rows in arrays.slice_by_bytes(texts):
                yield _remove_spans_batch(Words.split(texts[rows]), span_lists[rows])

    # Mark as nondeterministic so Spark does not re-evaluate the UDF for a filter on its result.
    return remove_spans_udf.asNondeterministic()(text, spans)


def _remove_spans_batch(words: Words, span_lists: pa.Array) -> pa.StructArray:
    text_offsets = words.text_offsets
    n_words = words.text_offsets[-1]
    base_offsets = np.repeat(
        text_offsets[:-1], np.diff(arrays.list_offsets(span_lists))
    )
    start_counts, end_counts = (
        np.bincount(bound.to_numpy() + base_offsets, minlength=n_words + 1)
        for bound in span_lists.flatten().flatten()
    )
    keep_mask = np.cumsum(start_counts - end_counts)[:-1] == 0
    kept = np.flatnonzero(keep_mask)
    removed = np.flatnonzero(~keep_mask)
    kept_offsets = np.searchsorted(kept, text_offsets)
    n_kept = np.diff(kept_offsets)

    data, offsets = arrays.flatten_strings(words.strings().take(kept))
    trailing_spaces = offsets[kept_offsets[1:][n_kept > 0]] - 1
    kept_text = arrays.unflatten_strings(
        np.delete(data, trailing_spaces),
        offsets[kept_offsets] - arrays.lengths_to_offsets(n_kept > 0),
    )

    text_indices = np.repeat(np.arange(len(n_kept)), words.counts() - n_kept)
    removed -= text_offsets[text_indices]
    first, last = _run_boundaries(
        (np.diff(text_indices) == 0) & (np.diff(removed) == 1), len(removed)
    )
    spans = arrays.make_struct_array(start=removed[first], end=removed[last] + 1)
    return arrays.make_struct_array(
        n_words=words.counts(),
        n_removed=words.counts() - n_kept,
        kept_text=kept_text.cast(pa.binary()).view(pa.string()),
        removed_spans=arrays.make_list_array(
            spans, np.searchsorted(text_indices[first], np.arange(len(text_offsets)))
        ),
    )
