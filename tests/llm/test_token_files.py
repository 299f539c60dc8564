import random
from itertools import accumulate

import numpy as np
import pytest
from pyspark.errors import PythonException
from pyspark.sql.functions import lit
from tokenizers import Tokenizer

from tests.llm.corpora import (
    EDGE_CASE_TEXTS,
    collect_sorted,
    make_documents_df,
    generate_prose,
    table,
)
from tillhouse.llm.queries import WORD_TOKENIZER, tokenizer_path
from tillhouse.llm.token_files import read_token_files, write_token_files


def encoded(name: str, texts: list[str | None], end_id: int) -> list[list[int]]:
    tokenizer = Tokenizer.from_file(tokenizer_path(name))
    return [
        [*tokenizer.encode(text or "", add_special_tokens=False).ids, end_id]
        for text in texts
    ]


@pytest.mark.parametrize(
    "name, end_id, dtype",
    [(WORD_TOKENIZER, 2, "<u2"), ("byte_bpe_50k.json", 2**32 - 1, "<u4")],
)
def test_token_files_match_reference_tokenizer_in_order(
    spark, tmp_path, name, end_id, dtype
):
    rng = random.Random(0)
    output_dir = tmp_path / "token files"
    texts = ["".join(rng.choices("aAΣs' \n1.é́ ", k=40)) for _ in range(200)]
    texts += [
        *EDGE_CASE_TEXTS,
        generate_prose(1, 200_000),
        *(generate_prose(n, 50) for n in range(50)),
    ]
    rows = rng.sample(list(enumerate(texts)), len(texts))
    write_token_files(table(spark, rows), str(output_dir), tokenizer_path(name), end_id)

    expected = encoded(name, texts, end_id)
    expected_offsets = [0, *accumulate(map(len, expected))]
    actual = collect_sorted(
        read_token_files(spark, str(output_dir)), "doc_id", "start", "n_tokens", "ids"
    )
    assert actual == [
        (n, expected_offsets[n], len(ids), ids) for n, ids in enumerate(expected)
    ]

    parts = spark.read.parquet(str(output_dir / "manifest")).orderBy("part").collect()
    token_arrays = [
        np.memmap(output_dir / f"{part.name}.ids", dtype, "r") for part in parts
    ]
    offsets = [
        np.memmap(output_dir / f"{part.name}.offsets", "<u8", "r") + part.base
        for part in parts
    ]
    assert len(parts) > 1
    assert np.concatenate(token_arrays).tolist() == [
        token for ids in expected for token in ids
    ]
    assert np.unique(np.concatenate(offsets)).tolist() == expected_offsets


def test_handles_null_ids_duplicate_rows_and_column_collisions(spark, tmp_path):
    rows = [(None, "unnamed"), (-4, None), (0, "twin"), (0, "twin")]
    documents_df = table(spark, rows[::-1]).withColumns(
        {"start": lit(9), "part": lit("own")}
    )
    write_token_files(
        documents_df, str(tmp_path / "t"), tokenizer_path(WORD_TOKENIZER), 2
    )
    actual = collect_sorted(
        read_token_files(spark, str(tmp_path / "t"), True), "start", "doc_id", "ids"
    )
    expected = encoded(WORD_TOKENIZER, [text for _, text in rows], 2)
    assert [row[1:] for row in actual] == [
        (doc_id, np.array(ids, "<u4").tobytes())
        for (doc_id, _), ids in zip(rows, expected)
    ]


def test_ignores_orphan_file_and_detects_truncated_file(spark, tmp_path):
    output_dir = tmp_path / "t"
    documents_df = make_documents_df(spark, ["a few words"])
    write_token_files(documents_df, str(output_dir), tokenizer_path(WORD_TOKENIZER), 2)
    [ids_file] = output_dir.glob("*.ids")
    (output_dir / "000000-lost-attempt.ids").write_bytes(b"half")
    assert read_token_files(spark, str(output_dir)).count() == 1
    ids_file.write_bytes(ids_file.read_bytes()[:-2])
    with pytest.raises(PythonException, match="do not match their manifest"):
        read_token_files(spark, str(output_dir)).collect()


def test_handles_empty_input_and_rejects_existing_output_dir(spark, tmp_path):
    args = (
        make_documents_df(spark, []),
        str(tmp_path / "t"),
        tokenizer_path(WORD_TOKENIZER),
        2,
    )
    write_token_files(*args)
    assert read_token_files(spark, str(tmp_path / "t")).collect() == []
    with pytest.raises(FileExistsError):
        write_token_files(*args)
