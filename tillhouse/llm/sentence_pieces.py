"""Encode documents as SentencePiece ids and decode them back to text.

Each distinct word in the corpus is encoded through the lattice once. Ids of frequent words are
broadcast, up to a size limit. Ids of rare words, which cannot be hot keys, are joined back to their
documents. Before that join, each document is reduced to its word indices in the broadcast table.
"""

from collections.abc import Iterator
from itertools import pairwise

import numpy as np
import pyarrow as pa
import zstandard
from pyspark import Broadcast
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array_compact,
    arrow_udf,
    col,
    collect_set,
    length,
    make_valid_utf8,
    size,
    sort_array,
    struct,
    xxhash64,
)
from sentencepiece import SentencePieceProcessor

from tillhouse.llm import arrays
from tillhouse.llm.piece_lattice import encode_words
from tillhouse.llm.piece_model import Decoder, PieceModel
from tillhouse.llm.rows import (
    prefix_input_columns,
    row_key,
    stored,
    restore_input_columns,
    text_or_empty,
)
from tillhouse.llm.vocabulary import WordIndex, collect_most_frequent, word_counts

BROADCAST_BYTES = 16 * 2**20
# Words with fewer occurrences are cheaper to join than to broadcast to every executor.
MIN_BROADCAST_USES = 8
# A word's lattice edges are collected into one row, so longer words bypass the lattice.
MAX_LATTICE_BYTES = 1024


def encode_documents(
    documents: DataFrame,
    model: PieceModel,
    with_decoded: bool = False,
    broadcast_bytes: int = BROADCAST_BYTES,
) -> DataFrame:
    """Add ``piece_ids``, plus ``decoded_text`` and ``decodes_to_text`` if ``with_decoded`` is set.

    The ids match the SentencePiece library's output, without BOS or EOS ids. As in the library,
    U+2581 is treated as a space. Null or empty text produces no ids. Every row is encoded regardless
    of its id, including duplicates. ``broadcast_bytes`` does not affect the result.
    """
    texts = documents.select(row_key().alias("key"), text_or_empty().alias("text"))
    words = stored(word_counts(texts, lambda batch: model.split(batch)[0]), "words")
    vocab = stored(_with_ids(words, model), "word-pieces")

    candidates = vocab.filter(col("uses") >= MIN_BROADCAST_USES)
    table = collect_most_frequent(
        candidates, length("word") + 4 * size("ids") + 8, broadcast_bytes
    )
    if table.num_rows:
        vocab = vocab.filter(col("uses") < table["uses"][-1].as_py())
    broadcast = documents.sparkSession.sparkContext.broadcast
    frequent_words, frequent_ids = (
        broadcast(table[name].combine_chunks()) for name in ("word", "ids")
    )

    indices = _compressed_word_indices(text_or_empty(), frequent_words, model)
    digest = xxhash64(text_or_empty())
    df = prefix_input_columns(documents, key=row_key(), places=indices, digest=digest)
    df = df.join(_rare_word_ids(texts, vocab, frequent_words, model), "key", "left")
    result = _assemble_piece_ids(
        col("places"), col("rare_ids"), frequent_ids, model, with_decoded
    )
    df = df.withColumn("result", result).select("*", "result.*")
    if not with_decoded:
        return restore_input_columns(df, "piece_ids")
    text = _as_text(col("decoded"))
    matches_input = xxhash64("decoded") == col("digest")
    return restore_input_columns(
        df, "piece_ids", decoded_text=text, decodes_to_text=matches_input
    )


def decode_documents(
    df: DataFrame, model: PieceModel, ids_col: str = "piece_ids"
) -> DataFrame:
    """Add ``decoded_text`` by decoding the piece ids in ``ids_col``.

    A null array decodes to an empty string, and null ids and control ids are skipped. Invalid UTF-8
    bytes are replaced with U+FFFD. An id outside the model's vocabulary raises an error.
    """
    decode = Decoder(model)

    @arrow_udf("binary")
    def decode_ids(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for id_lists in batches:
            yield from (
                decode(id_lists[i : i + 256]) for i in range(0, len(id_lists), 256)
            )

    return df.withColumn("decoded_text", _as_text(decode_ids(array_compact(ids_col))))


def _with_ids(words: DataFrame, model: PieceModel) -> DataFrame:
    """Encode distinct words, falling back to SentencePiece for those too long for a lattice."""
    model_proto = model.unprefixed_definition

    @arrow_udf("array<int>")
    def encode_long_words(long_words: pa.Array) -> pa.Array:
        encode = SentencePieceProcessor(model_proto=model_proto).encode
        return pa.array(map(encode, long_words.to_pylist()), pa.list_(pa.int32()))

    fits_lattice = length("word") <= MAX_LATTICE_BYTES
    # Words are small but costly to encode, so fix the partition count to prevent AQE coalescing.
    n_partitions = int(words.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    encoded = encode_words(
        words.filter(fits_lattice).repartition(n_partitions, "word"), model
    )
    return encoded.unionByName(
        words.filter(~fits_lattice).withColumn("ids", encode_long_words("word"))
    )


def _rare_word_ids(
    texts: DataFrame, vocab: DataFrame, frequent_words: Broadcast, model: PieceModel
) -> DataFrame:
    """Return ``rare_ids``, in word order, for each ``key`` that has non-broadcast words."""

    def extract_rare_words(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        index = WordIndex(frequent_words.value)
        for batch in arrays.split_batches(batches):
            words, offsets = model.split(batch["text"])
            rare_indices = np.flatnonzero(index.find(words) < 0)
            rows = np.searchsorted(offsets, rare_indices, "right") - 1
            word = words.take(rare_indices).cast(pa.binary())
            position = rare_indices - offsets[rows]
            yield pa.record_batch(
                {"key": batch["key"].take(rows), "place": position, "word": word}
            )

    rare_words = texts.mapInArrow(
        extract_rare_words, "key binary, place long, word binary"
    )
    rare_words = rare_words.join(vocab, "word").groupBy("key")
    ordered_ids = sort_array(collect_set(struct("place", "ids")))["ids"]
    return stored(rare_words.agg(ordered_ids.alias("rare_ids")), "rare-word-pieces")


def _compressed_word_indices(
    text: Column, frequent_words: Broadcast, model: PieceModel
) -> Column:
    """Look up each word's index in ``frequent_words`` (-1 if absent) and compress them per text."""

    @arrow_udf("binary")
    def compress_indices(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        index = WordIndex(frequent_words.value)
        compress = zstandard.ZstdCompressor(level=1).compress
        for texts in batches:
            for rows in arrays.slice_by_bytes(texts):
                words, offsets = model.split(texts[rows])
                # Split into byte planes: most indices are small, so their high bytes compress well.
                planes = index.find(words).astype("<i4").view(np.uint8).reshape(-1, 4).T
                buffers = (
                    planes[:, start:end].tobytes()
                    for start, end in pairwise(offsets.tolist())
                )
                yield pa.array(map(compress, buffers), pa.binary())

    return compress_indices(text)


def _assemble_piece_ids(
    word_indices: Column,
    rare_ids: Column,
    frequent_ids: Broadcast,
    model: PieceModel,
    with_decoded: bool,
) -> Column:
    decode = Decoder(model)

    @arrow_udf("piece_ids array<int>, decoded binary")
    def assemble(batches: Iterator[tuple[pa.Array, pa.Array]]) -> Iterator[pa.Array]:
        for compressed, rare_lists in batches:
            for rows in arrays.slice_by_bytes(compressed, arrays.SLICE_BYTES // 4):
                indices, offsets = _decompress_word_indices(compressed[rows])
                frequent_lists = frequent_ids.value.take(indices[indices >= 0])
                ids_by_word = _interleave(
                    indices < 0, rare_lists[rows].flatten(), frequent_lists
                )
                ids = arrays.make_list_array(
                    ids_by_word.flatten(), arrays.list_offsets(ids_by_word)[offsets]
                )
                decoded = (
                    decode(ids) if with_decoded else pa.nulls(len(ids), pa.binary())
                )
                yield arrays.make_struct_array(piece_ids=ids, decoded=decoded)

    return assemble.asNondeterministic()(word_indices, rare_ids)


def _decompress_word_indices(compressed: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return the flattened word indices for a batch of texts, and each text's offset into them."""
    buffers = map(zstandard.ZstdDecompressor().decompress, compressed.to_pylist())
    planes = [np.frombuffer(buffer, np.uint8).reshape(4, -1) for buffer in buffers]
    indices = np.frombuffer(np.concatenate(planes, axis=1).T.tobytes(), "<i4")
    return indices, arrays.lengths_to_offsets([plane.shape[1] for plane in planes])


def _interleave(
    is_rare: np.ndarray, rare_ids: pa.Array, frequent_ids: pa.Array
) -> pa.Array:
    """Merge id lists in order, taking from ``rare_ids`` where ``is_rare``, else ``frequent_ids``."""
    lengths = np.empty(len(is_rare), np.int64)
    lengths[is_rare] = np.diff(arrays.list_offsets(rare_ids))
    lengths[~is_rare] = np.diff(arrays.list_offsets(frequent_ids))
    rare_mask = np.repeat(is_rare, lengths)
    ids = np.empty(len(rare_mask), np.int32)
    ids[rare_mask], ids[~rare_mask] = rare_ids.flatten(), frequent_ids.flatten()
    return arrays.make_list_array(ids, arrays.lengths_to_offsets(lengths))


def _as_text(decoded: Column) -> Column:
    return make_valid_utf8(decoded.cast("string"))
