import hashlib
import random
from collections import Counter

import pyarrow as pa
import pytest
from pyspark.sql.functions import lit

from tests.llm.corpora import (
    EDGE_CASE_TEXTS,
    collect_by_id,
    collect_sorted,
    make_documents_df,
    generate_prose,
    table,
)
from tillhouse.llm import exact_dedup
from tillhouse.llm.exact_dedup import (
    drop_exact_duplicates,
    find_exact_duplicates,
    misra_gries,
)


def skewed_texts() -> list[str | None]:
    texts = ["hot"] * 300 + ["warm"] * 120 + [f"text {n % 400}" for n in range(480)]
    texts += [
        *EDGE_CASE_TEXTS,
        "Hot",
        "hot ",
        generate_prose(1, 200_000),
        generate_prose(1, 200_000),
        generate_prose(1, 200_001),
    ]
    random.Random(0).shuffle(texts)
    return texts


@pytest.mark.parametrize("counters", [1, 9, 5000])
def test_keeps_largest_id_regardless_of_heavy_hitter_count(spark, counters):
    texts = skewed_texts()
    sizes = Counter(text or "" for text in texts)
    max_ids = {text or "": doc_id for doc_id, text in enumerate(texts)}
    actual = collect_by_id(
        find_exact_duplicates(make_documents_df(spark, texts), counters)
    )
    for doc_id, text in enumerate(text or "" for text in texts):
        digest = hashlib.sha256(text.encode()).digest()
        assert actual[doc_id] == (
            doc_id,
            max_ids[text],
            sizes[text],
            doc_id == max_ids[text],
            digest,
        )
    assert set(
        collect_by_id(drop_exact_duplicates(make_documents_df(spark, texts), counters))
    ) == set(max_ids.values())


def test_heavy_hitters_are_digests_above_frequency_threshold(spark):
    digests_df = exact_dedup._materialize_digests(
        make_documents_df(spark, skewed_texts())
    )
    assert collect_sorted(
        exact_dedup.find_heavy_hitters(digests_df, 9), "group_size"
    ) == [(120,), (300,)]


def test_misra_gries_respects_size_and_error_bounds():
    rng = random.Random(1)
    items = [str(int(rng.paretovariate(0.5))).encode() for _ in range(5000)]
    summary = misra_gries((pa.array(items[i : i + 64]) for i in range(0, 5000, 64)), 19)
    lower_bounds = dict(zip(*summary.to_pydict().values()))
    assert len(lower_bounds) <= 19
    assert all(
        0 <= n - lower_bounds.get(item, 0) <= 5000 / 20
        for item, n in Counter(items).items()
    )


@pytest.mark.parametrize("counters", [1, 100])
def test_handles_null_ids_duplicate_rows_and_conflicting_columns(spark, counters):
    rows = [(7, "a"), (7, "a"), (None, "a"), (None, "b"), (None, "b"), (7, "c")]
    documents = table(spark, rows).withColumns({"digest": lit("own"), "rank": lit(5)})
    retained_df = find_exact_duplicates(documents, counters).filter("kept")
    assert collect_sorted(retained_df, "doc_id", "group_size") == [
        (None, 2),
        (7, 1),
        (7, 3),
    ]
    deduplicated_df = drop_exact_duplicates(documents, counters)
    assert collect_sorted(deduplicated_df, "text", "doc_id", "digest", "rank") == [
        ("a", 7, "own", 5),
        ("b", None, "own", 5),
        ("c", 7, "own", 5),
    ]


def test_handles_empty_input(spark):
    assert find_exact_duplicates(make_documents_df(spark, [])).collect() == []
    assert drop_exact_duplicates(make_documents_df(spark, [])).collect() == []
