"""Read and write token ids as flat binary files that a trainer can memory-map.

The output directory has one part per partition, sorted by ascending ``doc_id``:

- ``NAME.ids``: the token ids of all documents in the part, as little-endian uint16, or uint32 if
  the vocabulary requires it;
- ``NAME.offsets``: uint64 offsets into the token ids, one per document plus a final end offset;
- ``NAME.docs``: the document ids as int64.

The ``manifest`` Parquet table lists the parts. Its ``base`` column is the prefix sum of their token
counts, which converts a part-local offset to a global one. The manifest is written last, so a
directory without one is incomplete.
"""

import math
import os
from collections.abc import Iterator
from itertools import chain
from pathlib import Path

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, octet_length, xxhash64
from tokenizers import Tokenizer

from tillhouse.llm import arrays
from tillhouse.llm.arrays import Words
from tillhouse.llm.rows import stored, text_or_empty
from tillhouse.llm.task_files import (
    new_attempt_name,
    create_file,
    create_output_dir,
    open_file,
    get_partition_id,
)
from tillhouse.llm.vocabulary import WordIndex
from tillhouse.sources.files import HadoopPath

PART_TEXT_BYTES = 256 * 2**20
# A task clears its encoding cache once the cached words exceed this size.
_MAX_CACHE_BYTES = 32 * 2**20
_SLICE_BYTES = 8 * 2**20
# Fixed per-document overhead in a part: one offset and one document id.
_INDEX_BYTES = 16
_READ_TOKENS = 2**20
_PARTS_SCHEMA = "part int, name string, dtype string, n_documents long, n_unnamed long, n_tokens long"


def write_token_files(
    documents: DataFrame,
    path: str,
    tokenizer_file: str,
    eos_id: int,
    part_text_bytes: int = PART_TEXT_BYTES,
) -> None:
    """Tokenize each text, append ``eos_id`` and write the token ids to a new directory at ``path``.

    ``tokenizer_file`` is a ``tokenizers`` JSON file, applied without special tokens, padding or
    truncation. Null or empty text produces only the EOS id. Null document ids sort first, rows with
    the same id are ordered by text hash, and duplicate rows are kept. Other columns are not
    written. Empty input produces a manifest with no parts.
    """
    spark = documents.sparkSession
    tokenizer_json = Path(tokenizer_file).read_text(encoding="utf-8")
    max_token_id = max(eos_id, *Tokenizer.from_str(tokenizer_json).get_vocab().values())
    dtype = "<u2" if max_token_id < 2**16 else "<u4"
    tokenizer_broadcast = spark.sparkContext.broadcast(tokenizer_json)
    folder = create_output_dir(spark, path)

    def write_part(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        if (first_batch := next(batches, None)) is not None:
            encoder = _Encoder(tokenizer_broadcast.value, dtype)
            yield _write_part(chain([first_batch], batches), folder, encoder, eos_id)

    texts = documents.select(col("doc_id").cast("long"), text_or_empty().alias("text"))
    n_bytes = texts.agg(F.sum(octet_length("text") + _INDEX_BYTES)).first()[0] or 0
    n_parts = max(
        math.ceil(n_bytes / part_text_bytes), spark.sparkContext.defaultParallelism
    )
    sort_keys = "doc_id", xxhash64("text")
    sorted_df = texts.repartitionByRange(n_parts, *sort_keys).sortWithinPartitions(
        *sort_keys
    )
    parts = stored(sorted_df.mapInArrow(write_part, _PARTS_SCHEMA), "token-parts")
    base_offset = F.sum("n_tokens").over(Window.orderBy("part")) - col("n_tokens")
    parts.withColumn("base", base_offset).write.parquet(f"{folder}/manifest")


def read_token_files(
    spark: SparkSession, path: str, as_bytes: bool = False
) -> DataFrame:
    """Read each document's ``doc_id``, global ``start`` offset, ``n_tokens`` and ``ids``.

    ``ids`` is an array, or packed little-endian uint32 bytes if ``as_bytes`` is set.
    """
    folder = str(HadoopPath(spark, path))

    def read_parts(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in batch.to_pylist():
                yield from _read_part(folder, part, as_bytes)

    manifest = spark.read.schema(f"{_PARTS_SCHEMA}, base long").parquet(
        f"{folder}/manifest"
    )
    manifest = manifest.repartitionByRange(max(manifest.count(), 1), "part")
    ids_type = "binary" if as_bytes else "array<long>"
    return manifest.mapInArrow(
        read_parts, f"doc_id long, start long, n_tokens long, ids {ids_type}"
    )


def _write_part(
    batches: Iterator[pa.RecordBatch], folder: str, encoder: "_Encoder", eos_id: int
) -> pa.RecordBatch:
    name = new_attempt_name()
    n_documents = 0
    n_null_ids = 0
    n_tokens = 0
    with (
        create_file(f"{folder}/{name}.ids") as ids_file,
        create_file(f"{folder}/{name}.offsets") as offsets_file,
        create_file(f"{folder}/{name}.docs") as docs_file,
    ):
        offsets_file.write(np.zeros(1, "<u8"))
        for batch in arrays.split_batches(batches, _SLICE_BYTES):
            ids, offsets = encoder.encode(batch["text"])
            ids_file.write(np.insert(ids, offsets[1:], eos_id))
            offsets_file.write(
                (n_tokens + np.cumsum(np.diff(offsets) + 1)).astype("<u8")
            )
            docs_file.write(batch["doc_id"].fill_null(0).to_numpy().astype("<i8"))
            n_documents += len(batch)
            n_null_ids += batch["doc_id"].null_count
            n_tokens += len(ids) + len(batch)
    partition_id = pa.array([get_partition_id()], pa.int32())
    counts = {
        "n_documents": [n_documents],
        "n_unnamed": [n_null_ids],
        "n_tokens": [n_tokens],
    }
    return pa.record_batch(
        {"part": partition_id, "name": [name], "dtype": [encoder.dtype], **counts}
    )


def _read_part(folder: str, part: dict, as_bytes: bool) -> Iterator[pa.RecordBatch]:
    stem = f"{folder}/{part['name']}"
    dtype = np.dtype(part["dtype"])
    with (
        open_file(f"{stem}.ids") as ids_file,
        open_file(f"{stem}.offsets") as offsets_file,
        open_file(f"{stem}.docs") as docs_file,
    ):
        offsets = np.frombuffer(offsets_file.read_buffer(), "<u8").astype(np.int64)
        doc_ids = np.frombuffer(docs_file.read_buffer(), "<i8")
        sizes = len(doc_ids), len(offsets) - 1, ids_file.size()
        if sizes != (
            part["n_documents"],
            part["n_documents"],
            part["n_tokens"] * dtype.itemsize,
        ):
            raise ValueError(f"the token files {stem} do not match their manifest")
        for rows in arrays.slice_by_offsets(offsets, _READ_TOKENS):
            batch_offsets = offsets[rows.start : rows.stop + 1] - offsets[rows.start]
            ids = np.frombuffer(
                ids_file.read_buffer(batch_offsets[-1] * dtype.itemsize), dtype
            )
            if as_bytes:
                ids = arrays.unflatten_strings(
                    ids.astype("<u4"), 4 * batch_offsets
                ).cast(pa.binary())
            else:
                ids = arrays.make_list_array(ids.astype(np.int64), batch_offsets)
            null_mask = np.arange(rows.start, rows.stop) < part["n_unnamed"]
            yield pa.record_batch(
                {
                    "doc_id": pa.array(doc_ids[rows], mask=null_mask),
                    "start": part["base"] + offsets[rows],
                    "n_tokens": np.diff(batch_offsets),
                    "ids": ids,
                }
            )


def _words(texts: pa.Array) -> Words:
    """Split on whitespace, and between a letter and a following period or comma."""
    data, offsets = arrays.flatten_strings(texts)
    is_letter = (data[:-1] | 32) - np.uint8(ord("a")) < 26
    split_points = (
        np.flatnonzero(is_letter & ((data[1:] == ord(".")) | (data[1:] == ord(","))))
        + 1
    )
    spaced = np.insert(data, split_points, ord(" "))
    return Words.split(
        arrays.unflatten_strings(
            spaced, offsets + np.searchsorted(split_points, offsets)
        )
    )


class _Encoder:
    """Encodes texts, caching token ids per distinct word if a probe string shows that the
    tokenizer encodes words independently, regardless of the whitespace between them."""

    _PROBE = (
        "It's  a\tprobe:\n\n12 345, e \u0301 (x) .\r\n the, the... www.a.com \v\fend."
    )

    def __init__(self, tokenizer_json: str, dtype: str):
        # Spark already runs one task per core.
        os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")
        self.dtype = dtype
        self._tokenizer = Tokenizer.from_str(tokenizer_json)
        self._tokenizer.no_truncation()
        self._tokenizer.no_padding()
        added_tokens = [
            token.content
            for token in self._tokenizer.get_added_tokens_decoder().values()
        ]
        probe = pa.array([" ".join([self._PROBE, *added_tokens])])
        self._by_word = np.array_equal(
            self._each(probe)[0], self._each(_words(probe).strings())[0]
        )
        self._forget()

    def encode(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Return the flattened token ids of all texts, and each text's offset into them."""
        if not self._by_word:
            return self._each(texts)
        if self._words.nbytes > _MAX_CACHE_BYTES:
            self._forget()
        word_batches = [_words(texts[rows]) for rows in arrays.slice_by_bytes(texts)]
        cache_indices = [self._words.find(words.strings()) for words in word_batches]
        misses = [
            words.strings().filter(indices < 0)
            for words, indices in zip(word_batches, cache_indices)
        ]
        new_indices = self._learn(pa.concat_arrays(misses))

        ids, lengths = [], []
        for words, indices in zip(word_batches, cache_indices):
            n_misses = np.count_nonzero(indices < 0)
            indices[indices < 0], new_indices = (
                new_indices[:n_misses],
                new_indices[n_misses:],
            )
            starts = self._offsets[indices]
            n_ids = self._offsets[indices + 1] - starts
            ids.append(self._ids[arrays.concat_ranges(starts, n_ids)])
            lengths.append(
                np.diff(arrays.lengths_to_offsets(n_ids)[words.text_offsets])
            )
        return np.concatenate(ids), arrays.lengths_to_offsets(np.concatenate(lengths))

    def _learn(self, words: pa.Array) -> np.ndarray:
        """Encode and cache new words, which may include duplicates, and return their cache indices."""
        dict_array = words.dictionary_encode()
        cache_indices = len(self._words) + dict_array.indices.to_numpy()
        ids, offsets = self._each(dict_array.dictionary)
        self._offsets = np.concatenate([self._offsets, len(self._ids) + offsets[1:]])
        self._ids = np.concatenate([self._ids, ids])
        self._words.extend(dict_array.dictionary)
        return cache_indices

    def _forget(self) -> None:
        self._words = WordIndex(pa.array([], pa.binary()))
        self._ids, self._offsets = np.zeros(0, self.dtype), np.zeros(1, np.int64)

    def _each(self, strings: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        ids, lengths = [], []
        for rows in arrays.slice_by_bytes(strings, 2**14):
            raw = strings[rows].cast(pa.large_binary()).to_numpy(zero_copy_only=False)
            texts = [text.decode(errors="replace") for text in raw]
            encodings = self._tokenizer.encode_batch_fast(
                texts, add_special_tokens=False
            )
            id_lists = [encoding.ids for encoding in encodings]
            ids.append(np.fromiter(chain.from_iterable(id_lists), self.dtype))
            lengths += map(len, id_lists)
        return np.concatenate(
            [np.zeros(0, self.dtype), *ids]
        ), arrays.lengths_to_offsets(lengths)
