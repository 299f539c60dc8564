"""Test every corpus query on nulls, duplicate rows, conflicting column names and empty tables."""

from collections import Counter
from concurrent.futures import ThreadPoolExecutor

import pytest
from pyspark.sql.functions import lit

from tests.llm.corpora import (
    EDGE_CASE_TEXTS,
    replace_random_words,
    generate_prose,
    table,
)
from tests.llm.test_queries import QUERIES
from tillhouse.llm import queries

CONFLICTING_COLUMNS = """
    key size kept digest tokens place rank shard slot target rate copy copies weight n_words
    source_size source_rank content n response_id input_text result
""".split()
ROWS = [
    *((n, text, None, None, None) for n, text in enumerate(EDGE_CASE_TEXTS)),
    *[(20, generate_prose(1, 120), "en", "web", 1)] * 3,
    (21, replace_random_words(generate_prose(1, 120), 1, 1), "en", "", -1),
    (21, generate_prose(2, 120), "de", "", 0),
    (None, generate_prose(3, 30_000), "en", "books", 0),
    (None, None, None, None, None),
]


def run_all_queries(spark, folder, rows) -> dict:
    extra_columns = dict.fromkeys(CONFLICTING_COLUMNS, lit("own"))
    documents = table(spark, rows, "lang string, source string, n_chars long").coalesce(
        2
    )
    pages = documents.selectExpr(
        "doc_id AS page_id", "source AS url", "text AS html", "lang text"
    )
    documents.withColumns(extra_columns).write.parquet(
        str(folder / "documents.parquet")
    )
    pages.withColumns(extra_columns).write.parquet(str(folder / "pages.parquet"))
    with ThreadPoolExecutor(5) as pool:
        return {
            q: pool.submit(lambda q=q: q(spark, str(folder)).collect()) for q in QUERIES
        }


@pytest.fixture(scope="module")
def on_odd_rows(spark, tmp_path_factory):
    return run_all_queries(spark, tmp_path_factory.mktemp("odd-corpus"), ROWS)


@pytest.fixture(scope="module")
def on_no_rows(spark, tmp_path_factory):
    return run_all_queries(spark, tmp_path_factory.mktemp("empty-corpus"), [])


@pytest.mark.parametrize("query", QUERIES)
def test_returns_one_row_per_input_row(on_odd_rows, query):
    actual = on_odd_rows[query].result()
    assert Counter(row[0] for row in actual) == Counter(row[0] for row in ROWS)


def test_source_mix_caps_copies_at_three(on_odd_rows):
    for row in on_odd_rows[queries.source_mix].result():
        assert row.taken == row.size * row.copies and row.copies <= 3


@pytest.mark.parametrize("query", QUERIES)
def test_handles_empty_input(on_no_rows, query):
    assert on_no_rows[query].result() == []
