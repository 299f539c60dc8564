import numpy as np
import pyarrow as pa
from hypothesis import given, settings
from hypothesis import strategies as st

from tests.llm.corpora import words_of
from tillhouse.llm import arrays, vocabulary
from tillhouse.llm.arrays import Words
from tillhouse.llm.vocabulary import WordIndex

TEXTS = st.lists(st.text("ab é\t\n\r\x0b\x0c\x00\x1c ", max_size=30), max_size=6)


@given(TEXTS)
@settings(deadline=None)
def test_splits_words_on_ascii_whitespace_only(texts):
    words = Words.split(pa.array(["skipped", *texts])[1:])
    expected = [words_of(text) for text in texts]
    assert words.counts().tolist() == list(map(len, expected))
    assert words.strings().to_pylist() == [
        f"{word} ".encode() for doc in expected for word in doc
    ]


@given(st.lists(st.text("a\x00", max_size=40), max_size=30))
@settings(deadline=None)
def test_hashes_match_only_for_equal_strings(strings):
    hashes = arrays.hashes(pa.array(strings, pa.string())).tolist()
    assert len(set(hashes)) == len(set(strings)) == len(set(zip(strings, hashes)))


@given(st.lists(st.integers(0, 9), max_size=30), st.integers(1, 12))
@settings(deadline=None)
def test_sliding_reduce_matches_brute_force(values, width):
    expected = [min(values[i : i + width]) for i in range(len(values) - width + 1)]
    assert (
        arrays.sliding_reduce(np.array(values), width, np.minimum).tolist() == expected
    )


def test_word_index_handles_hash_collisions(monkeypatch):
    def hash_by_length(words):
        return np.diff(arrays.flatten_strings(words)[1])

    monkeypatch.setattr(vocabulary, "hashes", hash_by_length)
    index = WordIndex(pa.array(["a", "bb"]))
    lookup_words = pa.array(["bb", "c", "a", "ddd"])
    assert index.find(lookup_words).tolist() == [1, -1, 0, -1]
    index.extend(pa.array(["c"]))
    assert index.find(lookup_words).tolist() == [1, 2, 0, -1]
