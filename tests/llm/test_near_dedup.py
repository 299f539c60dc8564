import random
from collections import Counter

import pyarrow as pa
import pytest
from pyspark.sql.functions import lit

from tests.llm.brute_force import components, near_duplicate_components, shingles
from tests.llm.corpora import (
    EDGE_CASE_TEXTS,
    collect_by_id,
    replace_random_words,
    collect_sorted,
    make_documents_df,
    generate_prose,
    table,
)
from tillhouse.llm.components import connected_components
from tillhouse.llm.minhash import MinHash
from tillhouse.llm.near_dedup import drop_near_duplicates, find_near_duplicates


def assert_matches_brute_force(spark, texts, threshold_pct, **options):
    expected = near_duplicate_components(dict(enumerate(texts)), threshold_pct)
    sizes = Counter(expected.values())
    actual = collect_by_id(
        find_near_duplicates(
            make_documents_df(spark, texts), MinHash(threshold_pct / 100), **options
        )
    )
    assert {doc_id: tuple(row) for doc_id, row in actual.items()} == {
        doc_id: (
            doc_id,
            len(shingles(texts[doc_id])),
            min_id,
            sizes[min_id],
            doc_id == min_id,
        )
        for doc_id, min_id in expected.items()
    }
    return expected


def test_handles_transitive_matches_thresholds_and_edge_case_texts(spark):
    words = generate_prose(1, 400).split()
    texts = [
        generate_prose(2, 104),
        generate_prose(2, 89),
        generate_prose(3, 104),
        generate_prose(3, 88),
    ]
    texts += [" ".join(words[i : i + 104]) for i in range(200, 0, -7)]
    texts += [
        *EDGE_CASE_TEXTS,
        *EDGE_CASE_TEXTS,
        "TWO words",
        "two words more",
        "É",
        "é",
    ]
    texts += [
        generate_prose(4, 60_000),
        replace_random_words(generate_prose(4, 60_000), 1, 300),
        generate_prose(4, 30_000),
    ]
    expected = assert_matches_brute_force(spark, texts, 85)
    assert [expected[doc_id] for doc_id in (1, 3, 32)] == [0, 3, 4]


def test_finds_all_matches_when_bucket_spans_many_tiles(spark, any_size):
    base_text = generate_prose(1, 150)
    texts = [replace_random_words(base_text, n, 2 + n % 3) for n in range(70)]
    texts += [
        replace_random_words(text, 100 + n, 2) for n, text in enumerate(texts[:30])
    ]
    expected = assert_matches_brute_force(spark, texts, 80, tile_shingles=3000)
    assert 10 < len(set(expected.values())) < 70


def test_signature_agreement_approximates_jaccard_similarity():
    minhash = MinHash(n_hashes=1000)
    shingle_sets = minhash.shingle_sets(
        pa.array(
            [
                generate_prose(1, 50_004),
                generate_prose(1, 30_004),
                generate_prose(2, 100),
            ]
        )
    )
    full_sig, prefix_sig, unrelated_sig = minhash.signatures(shingle_sets)
    assert (full_sig == prefix_sig).mean() == pytest.approx(0.6, abs=0.05)
    assert (full_sig == unrelated_sig).mean() < 0.01


def test_rejects_threshold_too_low_for_hash_count():
    with pytest.raises(ValueError, match="cannot find"):
        MinHash(threshold=0.3, n_hashes=8)


def test_connected_components_on_path_star_and_random_graphs(spark):
    rng = random.Random(0)
    path = rng.sample(range(200), 200)
    edges = list(zip(path, path[1:])) + [(1500, n) for n in range(1000, 2000)]
    edges += [
        (rng.randrange(3000, 3300), rng.randrange(3000, 3300)) for _ in range(200)
    ]
    edges_df = spark.createDataFrame(
        [*edges, (None, 1), (9000, 9000)], "a long, b long"
    )
    expected = components({node for edge in edges for node in edge}, edges)
    actual = sorted(map(tuple, connected_components(edges_df).collect()))
    assert actual == sorted(
        (node, root) for node, root in expected.items() if node != root
    )


def test_handles_null_and_shared_ids_duplicate_rows_and_conflicting_columns(spark):
    text_a = generate_prose(1, 100)
    text_b = generate_prose(2, 100)
    text_c = generate_prose(3, 100)
    rows = [
        (5, text_a),
        (5, text_a),
        (None, replace_random_words(text_a, 1, 1)),
        (9, text_a),
        (9, text_b),
        (None, text_c),
    ]
    documents = table(spark, rows).withColumns({"key": lit("own"), "kept": lit(False)})
    deduplicated_df = drop_near_duplicates(documents)
    assert deduplicated_df.columns == documents.columns
    assert collect_sorted(deduplicated_df, "doc_id", "text") == [
        (None, text_c),
        (5, text_a),
        (9, text_b),
    ]


def test_handles_empty_input(spark):
    assert find_near_duplicates(make_documents_df(spark, [])).collect() == []
