from collections import Counter

import pytest
from pyspark.sql.functions import lit

import corpus_pipeline
from tests.llm.corpora import (
    EDGE_CASE_TEXTS,
    replace_random_words,
    collect_sorted,
    generate_prose,
    table,
)

COLUMNS = "lang string, source string, n_chars long"


def test_pipeline_output_reflects_every_stage(spark, tmp_path):
    texts = [generate_prose(seed, 200) for seed in range(6)]
    texts += [texts[0], replace_random_words(texts[1], 1, 2), "junk " * 50, None]
    # After filtering and deduplication, the two sources are the same size, with weights 1 and 2.
    rows = [(n, text, "en", "ab"[n % 2], 0) for n, text in enumerate(texts)]
    table(spark, rows, COLUMNS).write.parquet(str(tmp_path / "documents.parquet"))
    result = corpus_pipeline.run(spark, str(tmp_path)).collect()
    copies = Counter(row.doc_id for row in result)
    assert set(copies) <= {1, 2, 3, 4, 5, 6}
    assert all(copies[n] in ((1, 2) if n % 2 else (0, 1)) for n in range(1, 7))
    assert all(row.decodes_to_text and row.n_tokens > 200 for row in result)


@pytest.mark.parametrize("name, stage", corpus_pipeline.STAGES)
def test_stage_handles_edge_case_rows_and_conflicting_columns(spark, name, stage):
    rows = [(n, text, None, None, None) for n, text in enumerate(EDGE_CASE_TEXTS)]
    rows += [(None, generate_prose(1, 50_000), None, None, None)] + [
        (20, generate_prose(2, 60), "en", None, 1)
    ] * 2
    conflicting_columns = dict.fromkeys(
        ("row", "key", "kept", "size", "n_tokens", "a.b"), lit("own")
    )
    documents = table(spark, rows, COLUMNS).withColumns(conflicting_columns)
    result_df = stage(spark, documents, "")
    n_dropped = {
        "quality_rules": len(EDGE_CASE_TEXTS),
        "exact_dedup": 2,
        "near_dedup": 1,
    }.get(name, 0)
    assert len(collect_sorted(result_df, "doc_id")) == len(rows) - n_dropped
    assert name == "sentence_pieces" or result_df.columns == documents.columns


def test_handles_empty_input(spark, tmp_path):
    table(spark, [], COLUMNS).write.parquet(str(tmp_path / "documents.parquet"))
    assert corpus_pipeline.run(spark, str(tmp_path)).collect() == []
