"""Check each corpus query on sample tables against SQL, brute force or the tokenizer libraries."""

import base64
import hashlib
import math
import zlib
from collections import Counter, defaultdict
from concurrent.futures import ThreadPoolExecutor

import duckdb
import pyarrow.parquet as pq
import pytest
from sentencepiece import SentencePieceProcessor
from tokenizers import Tokenizer

from tests.comparing import assert_same_rows
from tests.llm import brute_force
from tests.llm.corpora import words_of
from tillhouse.llm import queries, queries_sql

QUERIES = (
    queries.near_duplicates,
    queries.shard_places,
    queries.sentence_piece_ids,
    queries.masked_lm_scores,
    queries.substring_dedup,
    queries.source_mix,
    queries.quality_verdicts,
    queries.exact_duplicates,
    queries.token_file_digests,
    queries.warc_records,
)


@pytest.fixture(scope="module")
def folder(data_root):
    return data_root / "sf0.01"


@pytest.fixture(scope="module")
def documents(folder):
    return pq.read_table(folder / "documents.parquet").sort_by("doc_id").to_pylist()


@pytest.fixture(scope="module")
def result(spark, folder):
    """Run all queries and return a function that gets a query's rows sorted by ID."""
    with ThreadPoolExecutor(5) as pool:
        futures = {
            q: pool.submit(lambda q=q: q(spark, str(folder)).collect()) for q in QUERIES
        }
    return lambda query: sorted(futures[query].result(), key=lambda row: row[0])


@pytest.fixture(scope="module")
def labels(folder):
    return {
        row["doc_id"]: row
        for row in pq.read_table(folder / "labels.parquet").to_pylist()
    }


@pytest.mark.parametrize(
    "query, sql",
    [
        (queries.exact_duplicates, queries_sql.EXACT_DUPLICATES),
        (queries.near_duplicates, queries_sql.NEAR_DUPLICATES),
    ],
    ids=["exact", "near"],
)
def test_duplicate_queries_match_reference_sql(result, folder, query, sql):
    with duckdb.connect() as connection:
        connection.read_parquet(str(folder / "documents.parquet")).create_view(
            "documents"
        )
        expected = connection.sql(sql)
        assert list(result(query)[0].asDict()) == expected.columns
        assert_same_rows(result(query), expected.fetchall())


def test_substring_dedup(result, documents):
    expected = brute_force.dedup_substrings(
        [document["text"] for document in documents], 35
    )
    for row, expected_words in zip(
        result(queries.substring_dedup), expected, strict=True
    ):
        assert row.n_words - row.n_removed == len(expected_words)
        assert (
            row.kept_sha256
            == hashlib.sha256(" ".join(expected_words).encode()).hexdigest()
        )


def test_source_mix(result, documents):
    source_sizes = Counter()
    for document in documents:
        source_sizes[document["source"]] += len(words_of(document["text"]))
    weights = {source: 1 + rank % 3 for rank, source in enumerate(sorted(source_sizes))}
    targets = brute_force.allocate_targets(source_sizes, weights, source_sizes.total())
    rows = result(queries.source_mix)
    for row, document in zip(rows, documents, strict=True):
        assert row.size == len(words_of(document["text"]))
        assert row.source_size == source_sizes[document["source"]]
        assert row.target == pytest.approx(targets[document["source"]])
        assert abs(row.taken / row.size - row.target / row.source_size) < 1
    assert sum(row.taken for row in rows) == pytest.approx(
        source_sizes.total(), rel=0.06
    )


def test_quality_verdicts(result, documents, labels):
    label_matches = []
    for row, document in zip(result(queries.quality_verdicts), documents, strict=True):
        assert row.asDict().items() >= brute_force.text_counts(document["text"]).items()
        assert row.base_failed == (
            row.n_words < 10 or 5 * row.n_repeat_words > row.n_words
        )
        assert not (row.base_failed and row.kept)
        if row.doc_id in labels and not row.base_failed:
            label_matches.append(row.kept == labels[row.doc_id]["quality"])
    assert sum(label_matches) >= 0.99 * len(label_matches)


def test_masked_lm_scores_outperform_unigram_baseline(result, documents):
    word_counts = Counter(
        word for document in documents for word in words_of(document["text"])
    )
    n_words, gains = word_counts.total(), []
    for row, document in zip(result(queries.masked_lm_scores), documents, strict=True):
        words = words_of(document["text"])
        assert row.n_tokens == len(words)
        gains.append(
            row.log_likelihood
            - sum(math.log(word_counts[word] / n_words) for word in words)
        )
    assert sum(gains) > 0.1 * n_words
    assert sum(gain > 0 for gain in gains) > 0.9 * len(gains)


def test_sentence_piece_ids(result, documents):
    processor = SentencePieceProcessor(
        model_file=queries.tokenizer_path(queries.PIECE_MODEL)
    )
    for row, document in zip(
        result(queries.sentence_piece_ids), documents, strict=True
    ):
        assert (
            row.piece_ids == processor.encode(document["text"]) and row.decodes_to_text
        )


def test_token_file_digests(result, documents):
    tokenizer = Tokenizer.from_file(queries.tokenizer_path(queries.WORD_TOKENIZER))
    offset = 0
    for row, document in zip(
        result(queries.token_file_digests), documents, strict=True
    ):
        ids = [*tokenizer.encode(document["text"], add_special_tokens=False).ids, 2]
        checksum = zlib.crc32(b"".join(token.to_bytes(4, "little") for token in ids))
        assert row == (document["doc_id"], offset, len(ids), checksum)
        offset += len(ids)


def test_warc_records(result, folder):
    pages = pq.read_table(folder / "pages.parquet").sort_by("page_id").to_pylist()
    last_id_by_html = {page["html"]: page["page_id"] for page in pages}
    for row, page in zip(result(queries.warc_records), pages, strict=True):
        payload = page["html"].encode()
        response_id = last_id_by_html[page["html"]]
        digest = base64.b32encode(hashlib.sha1(payload).digest()).decode()
        type_and_ref = (
            ("response", None)
            if response_id == page["page_id"]
            else ("revisit", response_id)
        )
        assert row == (page["page_id"], len(payload), digest, *type_and_ref)


def test_shard_assignments(result, documents):
    shards = defaultdict(list)
    bytes_by_text = Counter()
    shard_by_text = {}
    for row, document in zip(result(queries.shard_places), documents, strict=True):
        text = document["text"].encode()
        assert (row.size, row.text_crc32) == (len(text) + 1, zlib.crc32(text))
        assert shard_by_text.setdefault(text, row.shard) == row.shard
        shards[row.shard].append(row)
        bytes_by_text[text] += row.size
    assert sorted(shards) == list(range(16))
    for rows in shards.values():
        assert sorted(row.slot for row in rows) == list(range(len(rows)))
        assert abs(sum(row.size for row in rows) - bytes_by_text.total() / 16) <= max(
            bytes_by_text.values()
        )
