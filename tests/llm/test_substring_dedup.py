import random
from collections import Counter

import pytest
from pyspark.sql.functions import lit

from tests.llm.brute_force import dedup_substrings
from tests.llm.corpora import (
    EDGE_CASE_TEXTS,
    collect_by_id,
    collect_sorted,
    make_documents_df,
    generate_prose,
    table,
    words_of,
)
from tillhouse.llm import substring_dedup
from tillhouse.llm.rows import row_key
from tillhouse.llm.substring_dedup import remove_repeated_passages


def assert_matches_brute_force(spark, texts, window, **options):
    actual = collect_by_id(
        remove_repeated_passages(make_documents_df(spark, texts), window, **options)
    )
    for doc_id, expected_words in enumerate(dedup_substrings(texts, window)):
        row, words = actual[doc_id], words_of(texts[doc_id])
        assert (row.n_words, row.n_removed) == (
            len(words),
            len(words) - len(expected_words),
        )
        assert row.kept_text == " ".join(expected_words)
        removed_indices = {
            i for span in row.removed_spans for i in range(span.start, span.end)
        }
        assert [
            word for i, word in enumerate(words) if i not in removed_indices
        ] == expected_words


def test_removes_duplicate_passages_at_any_offset_unless_shorter_than_window(spark):
    long = generate_prose(1, 80)
    exact = generate_prose(2, 35)
    short = generate_prose(3, 34)
    texts = [
        f"{generate_prose(4, 50)} {long} {generate_prose(5, 50)}",
        long.replace(" ", " \n\t") + " " + generate_prose(6, 10),
        f"{exact} once {exact}",
        f"{short} left",
        f"{short} right",
        long.upper(),
        "again " * 5000,
        generate_prose(7, 150_000) + " " + long,
        *EDGE_CASE_TEXTS,
    ]
    assert_matches_brute_force(spark, texts, 35)


@pytest.mark.parametrize("window, bucket_words", [(1, 1000), (9, 10**6), (12, 20)])
def test_matches_brute_force_on_two_word_vocabulary(spark, window, bucket_words):
    rng = random.Random(window)
    texts = [" ".join(rng.choices(["a", "bb"], k=rng.randrange(60))) for _ in range(40)]
    assert_matches_brute_force(
        spark, [*texts, "alone"], window, bucket_words=bucket_words
    )


def test_shared_phrases_and_duplicates_do_not_skew_buckets(spark):
    texts = [
        f"{generate_prose(10 + n, 30)} {generate_prose(n % 3, 16)} {generate_prose(5000 + n, 30)}"
        for n in range(3000)
    ]
    texts += [generate_prose(4, 200)] * 1500
    keyed_df = make_documents_df(spark, texts).select(row_key().alias("key"), "text")
    buckets = substring_dedup._plan_buckets(keyed_df, 35, bucket_words=2000)
    words_per_bucket = Counter()
    for bucket, n_words in keyed_df.mapInArrow(
        buckets.loads, "bucket long, words long"
    ).collect():
        words_per_bucket[bucket] += n_words
    assert buckets.crowded and max(words_per_bucket.values()) <= 4000


def test_handles_null_and_duplicate_ids_duplicate_rows_and_column_collisions(spark):
    duplicate_text = generate_prose(1, 40)
    unique_text = generate_prose(2, 41)
    rows = [
        (1, duplicate_text, "k"),
        (1, duplicate_text, "k"),
        (1, unique_text, "k"),
        (None, generate_prose(3, 42), None),
    ]
    documents_df = table(spark, rows, "key string").withColumn(
        "N_WORDS", lit("replaced")
    )
    result_df = remove_repeated_passages(documents_df)
    assert result_df.columns[:4] == ["doc_id", "text", "key", "n_words"]
    assert collect_sorted(result_df, "doc_id", "key", "n_words", "n_removed") == [
        (None, None, 42, 0),
        (1, "k", 40, 40),
        (1, "k", 40, 40),
        (1, "k", 41, 0),
    ]


def test_handles_empty_input(spark):
    assert remove_repeated_passages(make_documents_df(spark, [])).collect() == []
