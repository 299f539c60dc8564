import math
from collections import Counter

import pytest
from pyspark.sql.functions import lit

from tests.llm.brute_force import allocate_targets
from tests.llm.corpora import collect_sorted, generate_prose, table
from tillhouse.llm.mixing import (
    allocate_copies,
    cyclic_weights,
    mix_sources,
    named_weights,
    repetition_rates,
)

# Number of ten-word documents per source, with sources listed in code point order.
N_DOCUMENTS = {"": 30, "Z": 3000, "a": 10, "é": 900, "￿": 250, "🙂": 600, None: 1200}
SIZES = {source: 10 * n for source, n in N_DOCUMENTS.items()}


@pytest.fixture(scope="module")
def documents(spark):
    sources = [source for source, n in N_DOCUMENTS.items() for _ in range(n)]
    rows = [(n, generate_prose(n, 10), source) for n, source in enumerate(sources)]
    return table(spark, rows, "source string")


@pytest.fixture(scope="module")
def rates(documents):
    return repetition_rates(documents, cyclic_weights(1, 2, 3))


def test_caps_targets_and_redistributes_excess(rates):
    expected = allocate_targets(
        SIZES, dict(zip(SIZES, [1, 2, 3, 1, 2, 3, 1])), sum(SIZES.values())
    )
    assert {row.source: row.target for row in rates.collect()} == pytest.approx(
        expected
    )
    assert sum(expected[source] == 3 * SIZES[source] for source in SIZES) == 4


def test_copy_count_is_floor_or_ceiling_of_rate(documents, rates, any_size):
    sampled_words = Counter()
    for row in allocate_copies(documents, rates).collect():
        rate = row.target / row.source_size
        assert math.floor(rate) <= row.copies <= min(math.ceil(rate), 3)
        sampled_words[row.source] += row.copies * row.size
    for row in rates.collect():
        assert abs(sampled_words[row.source] - row.target) <= 4 * 5 * math.sqrt(
            row.n_documents
        )


def test_mix_depends_on_seed_but_not_partitioning(documents, rates):
    def count_copies(df, seed):
        mixed_df = mix_sources(df, cyclic_weights(1, 2, 3), seed=seed)
        return Counter(row.doc_id for row in mixed_df.collect())

    expected = {
        row.doc_id: row.copies for row in allocate_copies(documents, rates).collect()
    }
    assert (
        count_copies(documents.repartition(3), 0)
        == Counter(expected)
        != count_copies(documents, 1)
    )


def test_oversized_budget_upsamples_only_weighted_sources_to_cap(documents):
    rates = repetition_rates(
        documents, named_weights({"a": 1, None: 0.5}), 10**9, max_rate=2
    )
    assert {row.source: row.rate for row in rates.collect() if row.rate} == {
        "a": 2,
        None: 2,
    }


def test_handles_edge_case_rows_and_conflicting_columns(spark, any_size):
    rows = [
        (1, None, "mute"),
        (2, "", "mute"),
        (None, "a b", None),
        (None, "a b", None),
    ]
    rows.append((3, generate_prose(1, 100_000), "long"))
    documents = table(spark, rows, "source string").withColumns(
        {name: lit(name) for name in ("rate", "copies", "copy", "row", "weight")}
    )
    mixed_df = mix_sources(documents, lit(1), total_words=10**6)
    assert mixed_df.columns == documents.columns
    assert (
        collect_sorted(mixed_df, "doc_id", "copies")
        == [(None, "copies")] * 6 + [(3, "copies")] * 3
    )


def test_handles_empty_input(spark):
    assert (
        mix_sources(table(spark, [], "source string"), cyclic_weights(1)).collect()
        == []
    )
