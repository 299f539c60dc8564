"""Corpus pipeline from raw documents to token ids: filter, deduplicate, mix and tokenize.

Each stage takes ``(spark, docs, sf_dir)`` and processes the full output of the previous stage.
All stages except the last preserve their input columns. The first stage drops null and empty
texts; see each operator's docstring for other edge cases. Empty input produces empty output.
"""

from argparse import ArgumentParser

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import size

from tillhouse.llm.exact_dedup import drop_exact_duplicates
from tillhouse.llm.minhash import MinHash
from tillhouse.llm.mixing import cyclic_weights, mix_sources
from tillhouse.llm.near_dedup import drop_near_duplicates
from tillhouse.llm.piece_model import PieceModel
from tillhouse.llm.quality_rules import drop_low_quality
from tillhouse.llm.queries import (
    PIECE_MODEL,
    SOURCE_WEIGHTS,
    read_documents,
    tokenizer_path,
)
from tillhouse.llm.rows import step_settings
from tillhouse.llm.sentence_pieces import encode_documents
from tillhouse.session import build_session
from tillhouse.sources.scratch import new_scratch_path, scratch_scope


def quality_rules(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that fail any text quality rule."""
    return drop_low_quality(docs)


def exact_dedup(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Deduplicate by exact text, keeping the document with the largest id."""
    return drop_exact_duplicates(docs)


def near_dedup(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep the document with the smallest id in each near-duplicate cluster."""
    return drop_near_duplicates(docs, MinHash(threshold=0.8, shingle_words=5))


def source_mix(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Upsample or downsample each source according to its weight. Copies keep the original id."""
    return mix_sources(docs, cyclic_weights(*SOURCE_WEIGHTS))


def sentence_pieces(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Tokenize each input row into piece ids and flag whether they decode back to its text."""
    model = PieceModel.load(tokenizer_path(PIECE_MODEL))
    encoded_df = encode_documents(docs, model, with_decoded=True)
    n_tokens = size("piece_ids").cast("long").alias("n_tokens")
    return encoded_df.select(
        "doc_id", "source", n_tokens, "piece_ids", "decodes_to_text"
    )


STAGES = [
    ("quality_rules", quality_rules),
    ("exact_dedup", exact_dedup),
    ("near_dedup", near_dedup),
    ("source_mix", source_mix),
    ("sentence_pieces", sentence_pieces),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on the documents in ``sf_dir``, materializing each output as Parquet."""
    docs = read_documents(spark, sf_dir)
    for name, stage in STAGES:
        path = new_scratch_path(spark, name)
        with scratch_scope(spark), step_settings(spark):
            result_df = stage(spark, docs, sf_dir)
            result_df.write.parquet(path)
        docs = spark.read.schema(result_df.schema).parquet(path)
    return docs


def main() -> None:
    parser = ArgumentParser(description="Filter, deduplicate, mix and encode a corpus.")
    parser.add_argument("data", help="folder with the Parquet table documents.parquet")
    parser.add_argument("output", help="new Parquet table for the piece ids")
    args = parser.parse_args()
    run(build_session("corpus pipeline"), args.data).write.parquet(args.output)


if __name__ == "__main__":
    main()
