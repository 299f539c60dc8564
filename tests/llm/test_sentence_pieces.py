import random
from functools import cache
from pathlib import Path

import pytest
from pyspark.sql.functions import lit
from sentencepiece import SentencePieceProcessor, sentencepiece_model_pb2

from tests.llm.corpora import (
    EDGE_CASE_TEXTS,
    collect_by_id,
    collect_sorted,
    make_documents_df,
    get_executed_plan,
    generate_prose,
    table,
)
from tests.scaling import as_if_large
from tillhouse.llm.piece_lattice import encode_words
from tillhouse.llm.piece_model import PieceModel
from tillhouse.llm.queries import PIECE_MODEL, tokenizer_path
from tillhouse.llm.sentence_pieces import decode_documents, encode_documents


@pytest.fixture(scope="module")
def model():
    return PieceModel.load(tokenizer_path(PIECE_MODEL))


@pytest.fixture(scope="module")
def library():
    return SentencePieceProcessor(model_file=tokenizer_path(PIECE_MODEL))


@pytest.fixture
def definition():
    data = Path(tokenizer_path(PIECE_MODEL)).read_bytes()
    return sentencepiece_model_pb2.ModelProto.FromString(data)


@pytest.mark.parametrize("broadcast_bytes", [0, 20_000, 10**8])
def test_encoding_matches_sentencepiece(spark, model, library, broadcast_bytes):
    rng = random.Random(broadcast_bytes)
    pieces = list(model.ids)
    texts = ["".join(rng.choices(pieces, k=30)) for _ in range(600)]
    texts += [
        "".join(rng.choices(chars, k=40))
        for chars in ("ab ", "-=*", "  .x", "ots") * 50
    ]
    texts += [f"a{char * n}b{char * n}" for char in " -.=o\n" for n in range(1, 50)]
    texts += [*EDGE_CASE_TEXTS, generate_prose(1, 250_000)]
    actual = collect_by_id(
        encode_documents(make_documents_df(spark, texts), model, True, broadcast_bytes)
    )
    mismatches = [
        text
        for doc_id, text in enumerate(text or "" for text in texts)
        if (actual[doc_id].piece_ids, actual[doc_id].decoded_text)
        != (library.encode(text), text)
    ]
    assert mismatches == []


def test_encodes_long_text_without_word_boundaries(spark, model, library):
    texts = [
        "ab" * 100_000,
        " " * 5000,
        "x" + "то" * 3000,
        "a " + "-" * 1023,
        "a " + "-" * 1024,
    ]
    decoded_df = decode_documents(
        encode_documents(make_documents_df(spark, texts), model), model
    )
    assert collect_sorted(decoded_df, "doc_id", "decoded_text", "piece_ids") == [
        (doc_id, text, library.encode(text)) for doc_id, text in enumerate(texts)
    ]


def test_decoding_matches_sentencepiece(spark, model, library):
    rng = random.Random(0)
    space_id = model.first_byte_id + ord(" ")
    sequences = [rng.choices(range(259, 32_000), k=20) for _ in range(300)]
    sequences += [
        [],
        [1, *library.encode(" a ▁b"), 2],
        [0, 500],
        [space_id, 500],
        [258, 500],
    ]
    ids_df = spark.createDataFrame(
        enumerate([*sequences, None, [None]]), "doc_id long, ids array<int>"
    )
    decoded = collect_sorted(
        decode_documents(ids_df, model, "ids"), "doc_id", "decoded_text"
    )
    assert decoded == list(enumerate([*map(library.decode, sequences), "", ""]))


def test_unigram_model_selects_highest_scoring_segmentation(
    spark, definition, tmp_path
):
    rng = random.Random(0)
    definition.trainer_spec.model_type = definition.trainer_spec.UNIGRAM
    for piece in definition.pieces:
        piece.score = -rng.randrange(1000, 9000) / 1024
    (tmp_path / "unigram.model").write_bytes(definition.SerializeToString())
    model = PieceModel.load(str(tmp_path / "unigram.model"))

    @cache
    def best_score(text):
        prefixes = [
            text[:n] for n in range(1, len(text) + 1) if text[:n] in model.scores
        ]
        return max(
            (
                model.scores[prefix] + best_score(text[len(prefix) :])
                for prefix in prefixes
            ),
            default=0,
        )

    texts = [generate_prose(n, 12) + " internationalisation" for n in range(30)]
    for row in encode_documents(
        make_documents_df(spark, texts), model, with_decoded=True
    ).collect():
        assert row.decoded_text == row.text
        assert sum(definition.pieces[n].score for n in row.piece_ids) == best_score(
            " " + row.text
        )


def test_rejects_model_with_lossy_normalization(definition, tmp_path):
    definition.normalizer_spec.remove_extra_whitespaces = True
    (tmp_path / "lossy.model").write_bytes(definition.SerializeToString())
    with pytest.raises(ValueError, match="lossless"):
        PieceModel.load(str(tmp_path / "lossy.model"))


def test_lattice_plan_uses_broadcast_join_without_python_udfs(spark, model):
    plan = get_executed_plan(
        encode_words(spark.range(9).selectExpr("binary(string(id)) word"), model)
    )
    assert "BroadcastHashJoin" in plan and "Python" not in plan


def test_handles_null_ids_duplicate_rows_and_column_collisions(spark, model, library):
    rows = [
        (None, "first text"),
        (1, "other words"),
        (1, "same words"),
        (1, "same words"),
    ]
    documents_df = table(spark, rows).withColumns(
        {"key": lit("own"), "piece_ids": lit(0)}
    )
    encoded_df = encode_documents(documents_df, model, broadcast_bytes=0)
    assert collect_sorted(encoded_df, "doc_id", "text", "key", "piece_ids") == [
        (doc_id, text, "own", library.encode(text)) for doc_id, text in rows
    ]


def test_handles_empty_input(spark, model):
    assert (
        decode_documents(
            encode_documents(make_documents_df(spark, []), model), model
        ).collect()
        == []
    )


def test_unselected_text_column_is_pruned_from_join(spark, model):
    with as_if_large(spark):
        encoded_df = encode_documents(
            make_documents_df(spark, ["some words"]), model, with_decoded=True
        )
        plan = get_executed_plan(encoded_df.drop("text"))
    assert "Exchange" in plan and "input_text" not in plan
