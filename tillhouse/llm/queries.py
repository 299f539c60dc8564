"""Queries that run each corpus operator on a full table in a data directory and summarize it."""

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_join,
    arrays_overlap,
    coalesce,
    col,
    crc32,
    lit,
    log2,
    lower,
    sha2,
    size,
)

from tillhouse.llm import mixing, quality_rules, token_files, warc
from tillhouse.llm.exact_dedup import find_exact_duplicates
from tillhouse.llm.masked_lm import train_and_score
from tillhouse.llm.minhash import MinHash
from tillhouse.llm.near_dedup import find_near_duplicates
from tillhouse.llm.piece_model import PieceModel
from tillhouse.llm.rows import text_or_empty
from tillhouse.llm.sentence_pieces import encode_documents
from tillhouse.llm.sharding import document_bytes, shard_documents
from tillhouse.llm.substring_dedup import remove_repeated_passages
from tillhouse.sources.scratch import new_scratch_path

PIECE_MODEL = "piece_bpe_32k.model"
WORD_TOKENIZER = "word_bpe_49k.json"
END_ID = 2
SOURCE_WEIGHTS = (1, 2, 3)


def tokenizer_path(name: str, folder: str | None = None) -> str:
    """Return the path of a vocabulary file in ``folder``, which defaults to ``$TOKENIZER_DIR``."""
    return os.path.join(folder or os.environ["TOKENIZER_DIR"], name)


def read_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    return spark.read.parquet(f"{data_dir}/documents.parquet")


def substring_dedup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Remove all repeated 35-word passages and summarize each document's remaining text."""
    deduplicated = remove_repeated_passages(_read_texts(spark, data_dir), window=35)
    digest = sha2("kept_text", 256).alias("kept_sha256")
    return deduplicated.select(
        "doc_id", "n_words", "n_removed", digest, "removed_spans"
    )


def source_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the words sampled from each row, including duplicates, for a corpus-sized mix."""
    documents = read_documents(spark, data_dir)
    rates = mixing.repetition_rates(documents, mixing.cyclic_weights(*SOURCE_WEIGHTS))
    columns = "doc_id", "size", "source_size", "target"
    allocations = mixing.allocate_copies(documents, rates).select(*columns, "copies")
    mix = mixing.explode_copies(allocations, keep_skipped=True)
    # Copies are indexed from 0, so the last index gives the count without a shuffle.
    last_copies = mix.filter("copy is null or copy = copies - 1")
    n_copies = coalesce(col("copy") + 1, lit(0))
    return last_copies.select(
        *columns, (col("size") * n_copies).alias("taken"), n_copies.alias("copies")
    )


def quality_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's quality metrics and its results for the base and prose rules."""
    evaluated = quality_rules.evaluate_quality(_read_texts(spark, data_dir))
    base_rules = lit([rule.name for rule in quality_rules.BASE_RULES])
    metric_columns = (
        "n_words",
        "word_chars",
        "n_symbols",
        "n_dup_lines",
        "n_repeat_words",
    )
    base_failed = arrays_overlap("broken_rules", base_rules).alias("base_failed")
    broken_rules = array_join("broken_rules", ",").alias("broken_rules")
    return evaluated.select(
        "doc_id", *metric_columns, base_failed, "kept", broken_rules
    )


def exact_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Map each document to the retained document with identical text."""
    labeled = find_exact_duplicates(_read_texts(spark, data_dir))
    return labeled.withColumn("text_sha256", lower(F.hex("digest"))).drop("digest")


def masked_lm_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's pseudo-likelihood under a masked LM trained on the whole corpus."""
    return train_and_score(_read_texts(spark, data_dir)).drop("text")


def sentence_piece_ids(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's SentencePiece ids and whether they decode to the original text."""
    model = PieceModel.load(tokenizer_path(PIECE_MODEL))
    return encode_documents(
        _read_texts(spark, data_dir), model, with_decoded=True
    ).select(
        "doc_id",
        size("piece_ids").cast("long").alias("n_tokens"),
        "piece_ids",
        sha2("decoded_text", 256).alias("decoded_sha256"),
        "decodes_to_text",
    )


def token_file_digests(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write and read back binary token files, returning each document's offset and id checksum."""
    path = new_scratch_path(spark, "token-files")
    tokenizer = tokenizer_path(WORD_TOKENIZER)
    token_files.write_token_files(_read_texts(spark, data_dir), path, tokenizer, END_ID)
    tokenized = token_files.read_token_files(spark, path, as_bytes=True)
    return tokenized.select(
        "doc_id", "start", "n_tokens", crc32("ids").alias("ids_crc32")
    )


def warc_records(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write pages to a WARC archive with deduplicated payloads and read back their records."""
    path = new_scratch_path(spark, "warc")
    warc.write_archive(spark.read.parquet(f"{data_dir}/pages.parquet"), path)
    columns = "page_id", "payload_bytes", "payload_digest", "record_type", "refers_to"
    return warc.read_archive(spark, path).select(*columns)


def near_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's near-duplicate cluster, linked by Jaccard similarity >= 0.85."""
    labeled = find_near_duplicates(
        _read_texts(spark, data_dir), MinHash(threshold=0.85)
    )
    return labeled.select("doc_id", "n_shingles", "component_id", "kept", "group_size")


def shard_places(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign documents to 16 byte-balanced shards, stratified by language, source and length."""
    documents = read_documents(spark, data_dir).withColumns(
        {"size": document_bytes(), "text_crc32": crc32(text_or_empty().cast("binary"))}
    )
    sharded = shard_documents(documents, ["lang", "source", log2("size")], n_shards=16)
    balance_by = lit("bytes").alias("law")
    grown_shard = lit(None).cast("int").alias("grown_shard")
    return sharded.select(
        "doc_id", "size", "text_crc32", balance_by, "shard", "slot", grown_shard
    )


def _read_texts(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_documents(spark, data_dir).select("doc_id", "text")
