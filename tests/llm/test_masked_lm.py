import math
import random
from collections import Counter

import numpy as np
import pytest
from pyspark.sql.functions import lit

from tests.llm.corpora import (
    EDGE_CASE_TEXTS,
    collect_by_id,
    collect_sorted,
    make_documents_df,
    generate_prose,
    table,
    words_of,
)
from tests.scaling import as_if_large
from tillhouse.llm.masked_lm import (
    MaskedModel,
    TrainingConfig,
    score_documents,
    train_and_score,
    train_masked_model,
)
from tillhouse.llm.window_network import WindowNetwork

SMALL_NETWORK = WindowNetwork(radix=4)
SHARDED_TRAINING = TrainingConfig(shard_tokens=90_000)


def generate_sentences(seed: int, n_sentences: int = 40) -> str:
    """Generate synthetic sentences, each made of three words with the same numeric suffix."""
    suffixes = random.Random(seed).choices(range(20), k=n_sentences)
    return " ".join(f"who{n} does{n} what{n}" for n in suffixes)


def random_weights(network: WindowNetwork) -> np.ndarray:
    n_weights = len(network.initial_weights(np.ones(network.n_tokens), 0))
    return np.random.default_rng(0).normal(0, 0.4, n_weights)


@pytest.fixture(scope="module")
def corpus(spark):
    return make_documents_df(spark, [generate_sentences(seed) for seed in range(6000)])


@pytest.fixture(scope="module")
def model(corpus):
    return train_masked_model(corpus, SHARDED_TRAINING)


def test_model_beats_unigram_baseline_on_held_out_text(spark, model):
    text = generate_sentences(-1, 500)
    words = text.split()
    unigram_entropy = -sum(
        n * math.log(n / len(words)) for n in Counter(words).values()
    ) / len(words)
    shuffled = " ".join(random.Random(0).sample(words, len(words)))
    scores = collect_by_id(
        score_documents(make_documents_df(spark, [text, shuffled]), model)
    )
    assert scores[0].pseudo_perplexity < math.exp(unigram_entropy) / 10
    assert scores[1].pseudo_perplexity > math.exp(unigram_entropy)


def test_model_is_partition_independent_and_round_trips(spark, corpus, model, tmp_path):
    train_masked_model(corpus.repartition(3), SHARDED_TRAINING).save(
        spark, str(tmp_path / "m")
    )
    loaded = MaskedModel.load(spark, str(tmp_path / "m"))
    assert np.array_equal(loaded.weights, model.weights)
    documents = make_documents_df(spark, [generate_sentences(-1), "unseen words"])
    assert (
        score_documents(documents, loaded).collect()
        == score_documents(documents, model).collect()
    )


def test_token_probabilities_at_a_position_sum_to_one():
    sequences = np.array(
        [[3, 7, token, 1, 9] for token in range(SMALL_NETWORK.n_tokens)], np.uint16
    )
    log_probs = SMALL_NETWORK.log_chances(
        random_weights(SMALL_NETWORK), sequences.ravel(), np.full(len(sequences), 5)
    )
    assert np.exp(log_probs[2::5]).sum() == pytest.approx(1)


def test_context_is_bidirectional_and_respects_document_boundaries():
    def score_target(tokens, lengths):
        return SMALL_NETWORK.log_chances(
            random_weights(SMALL_NETWORK), np.array(tokens), np.array(lengths)
        )[3]

    baseline = score_target([1, 2, 3, 4, 5, 6, 7], [7])
    assert score_target([9, 2, 3, 4, 5, 6, 9], [7]) == pytest.approx(baseline)
    assert score_target([1, 9, 3, 4, 5, 6, 7], [7]) != pytest.approx(baseline)
    assert score_target([1, 2, 3, 4, 5, 9, 7], [7]) != pytest.approx(baseline)
    assert score_target([1, 2, 3, 4, 5], [3, 2]) == pytest.approx(
        score_target([9, 9, 9, 4, 5], [3, 2])
    )


def test_gradient_matches_finite_differences():
    rng = np.random.default_rng(1)
    weights = random_weights(SMALL_NETWORK)
    tokens = rng.integers(SMALL_NETWORK.n_tokens, size=60)
    lengths = np.array([45, 15])
    gradient = SMALL_NETWORK.gradient(weights, *SMALL_NETWORK._padded(tokens, lengths))
    for step in rng.normal(0, 1e-7, (5, len(weights))):
        f_plus, f_minus = (
            SMALL_NETWORK.log_chances(weights + delta, tokens, lengths)
            for delta in (step, -step)
        )
        assert gradient @ step == pytest.approx((f_minus - f_plus).mean() / 2, rel=1e-4)


def test_token_counts_include_out_of_lexicon_words(spark):
    texts = [generate_prose(n, 200) for n in range(20)]
    lexicon = train_masked_model(
        make_documents_df(spark, texts), TrainingConfig(SMALL_NETWORK, lexicon_bytes=60)
    ).lexicon
    assert sorted(lexicon.words.to_pylist()) == [b"and ", b"of ", b"the "]
    assert lexicon.token_counts.sum() == 20 * 200 + SMALL_NETWORK.n_tokens // 2


def test_truncated_lexicon_scores_match_full_lexicon(spark, tmp_path):
    rng = random.Random(0)
    words = [f"w{n}" for n in range(1500)]
    zipf_weights = [1 / (n + 1) for n in range(1500)]
    rows = [(n, " ".join(rng.choices(words, zipf_weights, k=200))) for n in range(30)]
    rows += [rows[0], rows[0], (None, rows[1][1]), (2, "w900 w900 w901")]
    documents = table(spark, rows)
    unseen_df = table(spark, [(99, "w0 never seen w900")])
    full_model = train_masked_model(documents, TrainingConfig(SMALL_NETWORK))
    truncated_config = TrainingConfig(SMALL_NETWORK, lexicon_bytes=400)
    train_masked_model(documents, truncated_config).save(spark, str(tmp_path / "m"))
    truncated_model = MaskedModel.load(spark, str(tmp_path / "m"))
    assert (
        full_model.rare_words.isEmpty()
        and truncated_model.rare_words.filter("uses > 1").count() > 300
    )

    def collect_scores(model):
        scored_df = score_documents(documents.union(unseen_df), model)
        return [
            score
            for _, _, score in collect_sorted(
                scored_df, "doc_id", "text", "log_likelihood"
            )
        ]

    with as_if_large(spark):
        actual = collect_scores(truncated_model)
    assert len(actual) == len(rows) + 1 and actual == pytest.approx(
        collect_scores(full_model), rel=1e-6
    )


def test_train_and_score_matches_separate_steps(spark):
    documents = make_documents_df(
        spark, [*EDGE_CASE_TEXTS, *(generate_prose(n % 15, 200) for n in range(20))]
    )
    config = TrainingConfig(SMALL_NETWORK, mixing_steps=2, lexicon_bytes=60)
    expected = collect_by_id(
        score_documents(documents, train_masked_model(documents, config))
    )
    assert collect_by_id(train_and_score(documents, config)) == {
        doc_id: pytest.approx(tuple(row)) for doc_id, row in expected.items()
    }


def test_handles_edge_case_rows_and_conflicting_columns(spark):
    texts = [
        *EDGE_CASE_TEXTS,
        "x" * 10**6,
        generate_prose(1, 200_000),
        "twin twin",
        "twin twin",
    ]
    documents = table(spark, [(None, text) for text in texts]).withColumn(
        "n_tokens", lit("own")
    )
    scored_df = score_documents(
        documents, train_masked_model(documents.withColumn("draw", lit(1)))
    )
    assert collect_sorted(scored_df, "n_tokens") == sorted(
        (len(words_of(text)),) for text in texts
    )
    for row in scored_df.collect():
        if row.n_tokens:
            assert -math.inf < row.log_likelihood < 0 and row.pseudo_perplexity > 1
        else:
            assert (row.log_likelihood, row.pseudo_perplexity) == (0, None)


def test_handles_empty_input(spark):
    model = train_masked_model(make_documents_df(spark, []))
    assert score_documents(make_documents_df(spark, []), model).collect() == []
    [row] = score_documents(make_documents_df(spark, ["never seen"]), model).collect()
    assert row.pseudo_perplexity == pytest.approx(model.network.n_tokens / 2, rel=0.01)
