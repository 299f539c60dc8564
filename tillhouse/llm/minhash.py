"""Shingling, MinHash signatures and near-duplicate clustering within a block of documents."""

import math
from dataclasses import dataclass
from fractions import Fraction
from itertools import accumulate, pairwise

import numpy as np
import pyarrow as pa
import xxhash

from tillhouse.llm import arrays
from tillhouse.llm.arrays import Words

# Maximum probability that LSH banding, or the signature filter, misses a pair at the threshold.
FALSE_NEGATIVE_RATE = 1e-6
# Number of shingles hashed at a time, chosen to fit in the CPU cache.
_CHUNK_SIZE = 2**15


@dataclass(frozen=True)
class MinHash:
    """Detects near-duplicates: texts whose shingle sets have Jaccard similarity >= ``threshold``.

    Each shingle is a 64-bit hash of ``shingle_words`` consecutive words, with ASCII letters
    lowercased. A text with fewer words produces a single shingle containing all of them.
    """

    threshold: float = 0.8
    shingle_words: int = 5
    n_hashes: int = 128
    seed: int = 0

    def __post_init__(self) -> None:
        if not 0 < self.threshold <= 1 or self._band_miss(1) > FALSE_NEGATIVE_RATE:
            raise ValueError(
                f"{self.n_hashes} hashes cannot find a similarity of {self.threshold}"
            )

    @property
    def band_rows(self) -> int:
        """The largest number of rows per LSH band that stays within ``FALSE_NEGATIVE_RATE``."""
        band_sizes = range(1, self.n_hashes + 1)
        return max(
            rows for rows in band_sizes if self._band_miss(rows) <= FALSE_NEGATIVE_RATE
        )

    @property
    def least_agreement(self) -> int:
        """The number of signature values required to match, given ``FALSE_NEGATIVE_RATE``."""
        n, p = self.n_hashes, self.threshold
        cdf = accumulate(
            math.comb(n, k) * p**k * (1 - p) ** (n - k) for k in range(n + 1)
        )
        return sum(prob <= FALSE_NEGATIVE_RATE for prob in cdf)

    def _band_miss(self, rows_per_band: int) -> float:
        return (1 - self.threshold**rows_per_band) ** (self.n_hashes // rows_per_band)

    def shingle_sets(self, texts: pa.Array) -> list[np.ndarray]:
        """Return the sorted, distinct shingle hashes of each text."""
        words = Words.split(texts)
        np.bitwise_or(
            words.data, (words.data - np.uint8(65) < 26) * np.uint8(32), out=words.data
        )
        shingles = arrays.window_hashes(
            arrays.hashes(words.strings()), self.shingle_words
        )
        sets = []
        for start, end in pairwise(words.text_offsets.tolist()):
            if end - start >= self.shingle_words:
                hashes = np.sort(shingles[start : end - self.shingle_words + 1])
                sets.append(hashes[np.concatenate([[True], hashes[1:] != hashes[:-1]])])
            else:
                text = words.data[words.word_offsets[start] : words.word_offsets[end]]
                sets.append(
                    np.array([xxhash.xxh64_intdigest(text)] * (end > start), np.uint64)
                )
        return sets

    def sketches(self, texts: pa.Array) -> pa.StructArray:
        """Compute ``n_shingles``, a 128-bit ``set_digest`` and the ``signature`` of each text."""
        sets = self.shingle_sets(texts)
        return arrays.make_struct_array(
            n_shingles=np.array([len(shingles) for shingles in sets], np.int64),
            set_digest=pa.array(map(xxhash.xxh128_digest, sets), pa.binary()),
            signature=pa.array(
                [row.tobytes() for row in self.signatures(sets)], pa.binary()
            ),
        )

    def signatures(self, sets: list[np.ndarray]) -> np.ndarray:
        """Compute each set's MinHash signature, keeping 16 bits of each hash function's minimum.

        Hash functions are drawn from the universal multiply-add-shift family, ``(a * x + b) >> 32``.
        """
        rng = np.random.default_rng(self.seed)
        multipliers, addends = rng.integers(
            2**64, size=(2, self.n_hashes), dtype=np.uint64
        )
        shingles = np.concatenate(sets) >> 32
        set_ids = np.repeat(
            np.arange(len(sets)), [len(shingle_set) for shingle_set in sets]
        )
        min_hashes = np.full((self.n_hashes, len(sets)), 2**64 - 1, np.uint64)
        for offset in range(0, len(shingles), _CHUNK_SIZE):
            chunk = shingles[offset : offset + _CHUNK_SIZE]
            ids, starts = np.unique(
                set_ids[offset : offset + _CHUNK_SIZE], return_index=True
            )
            hashed = np.empty_like(chunk)
            chunk_min = np.empty((self.n_hashes, len(ids)), np.uint64)
            for multiplier, addend, row in zip(multipliers, addends, chunk_min):
                np.multiply(chunk, multiplier, out=hashed)
                hashed += addend
                np.minimum.reduceat(hashed, starts, out=row)
            min_hashes[:, ids] = np.minimum(min_hashes[:, ids], chunk_min)
        return (min_hashes.T >> 32).astype("<u2")

    def join_groups(
        self,
        labels: np.ndarray,
        signatures: pa.Array,
        texts: pa.Array,
        min_matches: int,
    ) -> np.ndarray:
        """Merge groups connected by a near-duplicate pair, keeping the smallest group label.

        A pair is compared only while its texts are in different groups. Candidates are filtered by
        signature first, then verified against the full shingle sets.
        """
        labels = labels.copy()
        min_hashes = (
            arrays.flatten_strings(signatures)[0].view("<u2").reshape(len(labels), -1)
        )
        sets = None
        for i in range(len(labels) - 1):
            candidates = i + 1 + np.flatnonzero(labels[i + 1 :] != labels[i])
            candidates = candidates[
                (min_hashes[candidates] == min_hashes[i]).sum(axis=1) >= min_matches
            ]
            if len(candidates):
                sets = sets or _DeltaEncodedSets(self.shingle_sets(texts))
                to_merge = labels[
                    [i, *candidates[sets.similar(i, candidates, self.threshold)]]
                ]
                labels[np.isin(labels, to_merge)] = to_merge.min()
        return labels


class _DeltaEncodedSets:
    """Shingle sets stored as symmetric differences (deltas) from the shingles most of them share.

    Two sets have the same symmetric difference as their deltas, which are small for near-duplicates.
    """

    def __init__(self, sets: list[np.ndarray]):
        self._sizes = np.array([len(shingles) for shingles in sets])
        _, ids, counts = np.unique(
            np.concatenate(sets), return_inverse=True, return_counts=True
        )
        majority_ids = np.flatnonzero(2 * counts > len(sets))
        deltas = [
            np.setxor1d(shingle_ids, majority_ids, assume_unique=True)
            for shingle_ids in np.split(ids, np.cumsum(self._sizes)[:-1])
        ]
        self._ids = np.concatenate(deltas)
        self._lengths = np.array([len(delta) for delta in deltas])
        self._offsets = arrays.lengths_to_offsets(self._lengths)
        self._marked = np.zeros(len(counts), bool)

    def similar(self, idx: int, candidates: np.ndarray, threshold: float) -> np.ndarray:
        delta = self._ids[self._offsets[idx] : self._offsets[idx + 1]]
        lengths = self._lengths[candidates]
        self._marked[delta] = True
        hits = self._marked[
            self._ids[arrays.concat_ranges(self._offsets[candidates], lengths)]
        ]
        self._marked[delta] = False
        n_shared = np.diff(
            arrays.lengths_to_offsets(hits)[arrays.lengths_to_offsets(lengths)]
        )
        n_diff = len(delta) + lengths - 2 * n_shared
        n_total = self._sizes[idx] + self._sizes[candidates]
        ratio = Fraction(str(threshold)).limit_denominator(10**6)
        return (n_total - n_diff) * ratio.denominator >= (
            n_total + n_diff
        ) * ratio.numerator
