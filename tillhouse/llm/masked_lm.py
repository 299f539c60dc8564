"""Pseudo-likelihood document scoring with a masked language model trained on the full corpus.

Each word is predicted from its left and right context, and a document's score is the sum of those
log-probabilities (Salazar et al., "Masked Language Model Scoring", 2020).

The most frequent words get dedicated tokens. All others are hashed to shared tokens by their suffix
bytes, a strong signal of language and punctuation, and split the token's probability in proportion
to their corpus counts. Counts are exact for every word: frequent words are broadcast, and rare
words are joined.

Training uses iterative parameter mixing (McDonald et al., 2010): size-bounded shards each train
from the current weights, and the results are averaged by tree aggregation. Every document is used.
"""

import io
import math
from collections.abc import Iterator
from dataclasses import astuple, dataclass, replace

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    arrow_udf,
    coalesce,
    col,
    exp,
    explode,
    expr,
    length,
    lit,
    log,
    monotonically_increasing_id,
    pmod,
    rint,
    try_divide,
    xxhash64,
)

from tillhouse.llm import arrays
from tillhouse.llm.arrays import Words
from tillhouse.llm.rows import (
    prefix_input_columns,
    row_key,
    stored,
    restore_input_columns,
    text_or_empty,
)
from tillhouse.llm.vocabulary import WordIndex, collect_most_frequent, word_counts
from tillhouse.llm.window_network import WindowNetwork

_SUFFIX_BYTES = 2
# Number of weight vectors merged per group in the tree aggregation.
_FAN_IN = 64
# Fixed-point resolution for summing logarithms, so the result is independent of summation order.
_LOG_UNIT = 2.0**-28


@dataclass(frozen=True)
class Lexicon:
    """Frequent words by descending count, with their tokens and log counts, plus all token counts.

    Each shared token's count is incremented by one to account for unseen words.
    """

    words: pa.Array
    word_tokens: np.ndarray
    word_log_uses: np.ndarray
    token_counts: np.ndarray

    def tokens(self, words: pa.Array, indices: np.ndarray) -> np.ndarray:
        """Return each word's token ID, given its index in the lexicon (-1 if absent)."""
        tokens = _suffix_tokens(words, len(self.token_counts))
        known = np.flatnonzero(indices >= 0)
        tokens[known] = self.word_tokens[indices[known]]
        return tokens


@dataclass(frozen=True)
class MaskedModel:
    """A trained model. ``rare_words`` holds each out-of-lexicon ``word`` and its count, ``uses``.

    That table grows with the corpus and stays distributed; the rest is bounded by the config.
    """

    network: WindowNetwork
    lexicon: Lexicon
    rare_words: DataFrame
    weights: np.ndarray

    def save(self, spark: SparkSession, path: str) -> None:
        """Save the model as two Parquet tables under ``path``. Fails if they already exist."""
        fields = dict(vars(self.lexicon))
        fields["words"], word_offsets = arrays.flatten_strings(self.lexicon.words)
        archive = io.BytesIO()
        shape = astuple(self.network)
        np.savez(
            archive,
            shape=shape,
            weights=self.weights,
            word_offsets=word_offsets,
            **fields,
        )
        self.rare_words.write.parquet(f"{path}/rare_words")
        row = pa.table({"npz": [archive.getvalue()]})
        spark.createDataFrame(row).write.parquet(f"{path}/network")

    @classmethod
    def load(cls, spark: SparkSession, path: str) -> "MaskedModel":
        fields = dict(
            np.load(io.BytesIO(spark.read.parquet(f"{path}/network").first().npz))
        )
        network = WindowNetwork(*fields.pop("shape").tolist())
        weights = fields.pop("weights")
        fields["words"] = arrays.unflatten_strings(
            fields["words"], fields.pop("word_offsets")
        )
        return cls(
            network,
            Lexicon(**fields),
            spark.read.parquet(f"{path}/rare_words"),
            weights,
        )


@dataclass(frozen=True)
class TrainingConfig:
    """Hyperparameters for training a model over ``epochs`` full passes of the corpus.

    Each epoch has ``mixing_steps`` steps, each on a disjoint split of the corpus, in shards of
    about ``shard_tokens`` tokens. Splits and shards are assigned by hash, so the model does not
    depend on input partitioning. ``lexicon_bytes`` limits the broadcast size and does not affect
    scores as long as all words with dedicated tokens fit.
    """

    network: WindowNetwork = WindowNetwork()
    epochs: int = 1
    mixing_steps: int = 4
    shard_tokens: int = 500_000
    learning_rate: float = 0.02
    lexicon_bytes: int = 8 * 2**20
    seed: int = 0


def train_masked_model(
    documents: DataFrame, config: TrainingConfig = TrainingConfig()
) -> MaskedModel:
    """Train on all documents. If the corpus has no words, all shared tokens are equally likely."""
    return _encode_and_train(documents, config)[0]


def score_documents(documents: DataFrame, model: MaskedModel) -> DataFrame:
    """Add ``n_tokens``, ``log_likelihood`` and ``pseudo_perplexity`` columns.

    ``log_likelihood`` sums the natural log of each word's probability given its context; unseen
    words get a count of 1. Lower ``pseudo_perplexity`` means more typical text. Text that is null
    or has no words gets a log-likelihood of 0 and a null perplexity. IDs do not affect scores, and
    identical texts score the same up to floating-point error.
    """
    return _with_scores(
        documents, stored(_encode_documents(documents, model.lexicon), "tokens"), model
    )


def train_and_score(
    documents: DataFrame, config: TrainingConfig = TrainingConfig()
) -> DataFrame:
    """Train on the documents and score them as in ``score_documents``, encoding them only once."""
    model, encoded = _encode_and_train(documents, config)
    return _with_scores(documents, encoded, model)


def _encode_and_train(
    documents: DataFrame, config: TrainingConfig
) -> tuple[MaskedModel, DataFrame]:
    """Return the trained model and the checkpointed, encoded documents it was trained on."""
    network = config.network
    n_splits = config.mixing_steps
    seed = config.seed
    lexicon, rare_words = _build_lexicon(
        documents, network.n_tokens, config.lexicon_bytes
    )
    weights = network.initial_weights(lexicon.token_counts, seed)
    model = MaskedModel(network, lexicon, rare_words, weights)
    n_shards = max(
        math.ceil(lexicon.token_counts.sum() / n_splits / config.shard_tokens), 1
    )

    encoded = _encode_documents(documents, lexicon).withColumn(
        "draw", xxhash64(lit(seed), "key")
    )
    encoded = encoded.withColumn("part", pmod("draw", lit(n_splits)))
    encoded = stored(encoded.sortWithinPartitions("part"), "tokens")
    shard_id = pmod(xxhash64("draw"), lit(n_shards)).alias("shard")
    train_df = encoded.filter("n_tokens > 0").select("part", "draw", "tokens", shard_id)
    n_steps = config.epochs * n_splits
    for step in range(n_steps):
        split_df = train_df.filter(col("part") == step % n_splits)
        lr = config.learning_rate * (1 - step / n_steps)
        model = replace(
            model,
            weights=_train_and_average_shards(
                split_df, n_shards, model, lr, seed + step
            ),
        )
    return model, encoded


def _with_scores(
    documents: DataFrame, encoded: DataFrame, model: MaskedModel
) -> DataFrame:
    network, weights = model.network, model.weights

    @arrow_udf("double")
    def sum_log_probs(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for batch in batches:
            for rows in arrays.slice_by_bytes(batch):
                data, offsets = arrays.flatten_strings(batch[rows])
                lengths = np.diff(offsets) // 2
                log_probs = network.log_chances(weights, data.view("<u2"), lengths)
                yield pa.array(_sums_by_text(log_probs, lengths))

    # Encoding assumes a count of 1 for rare words. That holds for most, so only correct the rest.
    log_units = rint(log("uses") / _LOG_UNIT).cast("long").alias("units")
    repeated_words = model.rare_words.filter("uses > 1").select("word", log_units)
    matches = encoded.select("place", explode("rare").alias("word")).join(
        repeated_words, "word"
    )
    corrections = matches.groupBy("place").agg(
        (F.sum("units") * _LOG_UNIT).alias("gain")
    )

    base_score = (sum_log_probs("tokens") + col("log_share")).alias("base")
    scores = encoded.select("key", "place", "n_tokens", base_score).join(
        corrections, "place", "left"
    )
    log_likelihood = F.max(col("base") + coalesce("gain", lit(0.0))).alias(
        "log_likelihood"
    )
    scores = stored(scores.groupBy("key", "n_tokens").agg(log_likelihood), "scores")
    df = prefix_input_columns(documents, key=row_key()).join(scores, "key", "left")
    perplexity = exp(-try_divide("log_likelihood", "n_tokens"))
    return restore_input_columns(
        df, "n_tokens", "log_likelihood", pseudo_perplexity=perplexity
    )


def _build_lexicon(
    documents: DataFrame, vocab_size: int, max_bytes: int
) -> tuple[Lexicon, DataFrame]:
    """Build a lexicon of at most ``max_bytes`` and a DataFrame of counts for all other words."""
    texts = documents.select(text_or_empty().alias("text"))
    counts_df = stored(
        word_counts(texts, lambda batch: Words.split(batch).strings()), "word-counts"
    )
    top_words = collect_most_frequent(counts_df, length("word") + 16, max_bytes)
    words = top_words["word"].combine_chunks()
    counts = top_words["uses"].to_numpy()
    tokens = _suffix_tokens(words, vocab_size)
    n_dedicated = min(len(words), _n_dedicated_tokens(vocab_size))
    tokens[:n_dedicated] = np.arange(n_dedicated)

    @arrow_udf("int")
    def suffix_token(batch: pa.Array) -> pa.Array:
        return pa.array(_suffix_tokens(batch, vocab_size), pa.int32())

    rare_words = (
        counts_df.filter(col("uses") < int(counts.min())) if len(counts) else counts_df
    )
    token_counts = np.bincount(tokens, counts, vocab_size).astype(np.float64)
    token_counts[_n_dedicated_tokens(vocab_size) :] += 1
    for token, count in (
        rare_words.groupBy(suffix_token("word")).agg(F.sum("uses")).collect()
    ):
        token_counts[token] += count
    return Lexicon(words, tokens, np.log(counts), token_counts), rare_words


def _n_dedicated_tokens(vocab_size: int) -> int:
    return vocab_size // 2


def _suffix_tokens(words: pa.Array, vocab_size: int) -> np.ndarray:
    """Hash each word's suffix to a shared token ID. Words must include their trailing space."""
    data, offsets = arrays.flatten_strings(words)
    suffixes = np.zeros(len(words), np.uint64)
    for from_end in range(2, _SUFFIX_BYTES + 2):
        suffixes = (
            suffixes << 8 | data[np.maximum(offsets[1:] - from_end, offsets[:-1])]
        )
    n_dedicated = _n_dedicated_tokens(vocab_size)
    return (
        n_dedicated
        + ((arrays.mix64(suffixes) >> 32) * (vocab_size - n_dedicated) >> 32)
    ).astype(np.uint16)


def _encode_documents(documents: DataFrame, lexicon: Lexicon) -> DataFrame:
    """Encode each row as its ``key``, unique row ID ``place``, 16-bit ``tokens`` and ``rare`` words.

    ``log_share`` is the sum of log P(word | token), assuming a count of 1 for each rare word.
    """
    lexicon_broadcast = documents.sparkSession.sparkContext.broadcast(vars(lexicon))

    @arrow_udf("n_tokens long, tokens binary, log_share double, rare array<binary>")
    def encode(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        local_lexicon = Lexicon(**lexicon_broadcast.value)
        lookup = WordIndex(local_lexicon.words)
        log_counts = np.append(local_lexicon.word_log_uses, 0.0)
        log_totals = np.log(np.maximum(local_lexicon.token_counts, 1))
        for words in (
            Words.split(batch[rows])
            for batch in batches
            for rows in arrays.slice_by_bytes(batch)
        ):
            strings = words.strings()
            offsets = words.text_offsets
            indices = lookup.find(strings)
            tokens = local_lexicon.tokens(strings, indices)
            rare_idx = np.flatnonzero(indices < 0)
            rare_words = strings.take(rare_idx).cast(pa.binary())
            yield arrays.make_struct_array(
                n_tokens=words.counts(),
                tokens=arrays.unflatten_strings(tokens.astype("<u2"), 2 * offsets).cast(
                    pa.binary()
                ),
                log_share=_sums_by_text(
                    log_counts[indices] - log_totals[tokens], words.counts()
                ),
                rare=arrays.make_list_array(
                    rare_words, np.searchsorted(rare_idx, offsets)
                ),
            )

    encoded = encode.asNondeterministic()(text_or_empty()).alias("encoded")
    df = documents.select(row_key().alias("key"), encoded)
    return df.select("key", monotonically_increasing_id().alias("place"), "encoded.*")


def _sums_by_text(word_values: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    text_idx = np.repeat(np.arange(len(lengths)), lengths)
    return np.bincount(text_idx, word_values, len(lengths)).astype(np.float64)


def _train_and_average_shards(
    df: DataFrame, n_shards: int, model: MaskedModel, learning_rate: float, seed: int
) -> np.ndarray:
    """Train each shard from the model's weights and average the results, weighted by token count."""
    network = model.network
    initial_weights = model.weights
    schema = "shard long, n_tokens long, weights binary"

    def make_result(shard_id: int, n_tokens: int, weights: np.ndarray) -> pa.Table:
        weights = weights.astype(np.float32).tobytes()
        return pa.table(
            {"shard": [shard_id], "n_tokens": [n_tokens], "weights": [weights]}
        )

    def train_shard(shard: pa.Table) -> pa.Table:
        data, offsets = arrays.flatten_strings(
            shard.sort_by("draw")["tokens"].combine_chunks()
        )
        tokens = data.view("<u2")
        lengths = np.diff(offsets) // 2
        weights = network.trained(initial_weights, tokens, lengths, learning_rate, seed)
        return make_result(shard["shard"][0].as_py(), len(tokens), weights)

    def average(results: pa.Table) -> pa.Table:
        results = results.sort_by("shard")
        shard_sizes = results["n_tokens"].to_numpy()
        weights = [
            np.frombuffer(buffer, np.float32)
            for buffer in results["weights"].to_pylist()
        ]
        mean = np.average(weights, axis=0, weights=shard_sizes)
        return make_result(
            results["shard"][0].as_py() // _FAN_IN, int(shard_sizes.sum()), mean
        )

    # Shards are small but CPU-heavy, so set the partition count to stop AQE coalescing by size.
    n_cores = df.sparkSession.sparkContext.defaultParallelism
    n_tasks = max(min(2 * n_shards, 4 * n_cores), n_shards // 16)
    results = (
        df.repartition(n_tasks, "shard")
        .groupBy("shard")
        .applyInArrow(train_shard, schema)
    )
    while n_shards > 1:
        groups = results.withColumn("group", expr(f"shard div {_FAN_IN}")).groupBy(
            "group"
        )
        results, n_shards = groups.applyInArrow(average, schema), math.ceil(
            n_shards / _FAN_IN
        )
    averaged = results.collect()
    return (
        np.frombuffer(averaged[0].weights, np.float32) if averaged else initial_weights
    )
