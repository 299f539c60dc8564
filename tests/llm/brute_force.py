"""Brute-force reference implementations of the operators, for small corpora."""

from collections import Counter, defaultdict
from fractions import Fraction
from itertools import combinations

from tests.llm.corpora import words_of


def windows(words: list[str], width: int) -> list[tuple]:
    return [tuple(words[i : i + width]) for i in range(len(words) - width + 1)]


def dedup_substrings(texts: list[str | None], width: int) -> list[list[str]]:
    """Return each text's words, excluding those in any n-gram repeated within or across texts."""
    tokenized = list(map(words_of, texts))
    ngram_counts = Counter(
        ngram for words in tokenized for ngram in windows(words, width)
    )
    deduplicated = []
    for words in tokenized:
        starts = [
            i
            for i, ngram in enumerate(windows(words, width))
            if ngram_counts[ngram] > 1
        ]
        duplicate_positions = {
            i for start in starts for i in range(start, start + width)
        }
        deduplicated.append(
            [word for i, word in enumerate(words) if i not in duplicate_positions]
        )
    return deduplicated


def text_counts(text: str | None) -> dict[str, int]:
    words = words_of(text)
    lines = [line for line in (text or "").split("\n") if words_of(line)]
    return {
        "n_words": len(words),
        "word_chars": sum(map(len, words)),
        "n_symbols": sum(character in "#*$%&|<>" for character in text or ""),
        "n_dup_lines": len(lines) - len(set(lines)),
        "n_repeat_words": len(words) - len(dedup_substrings([text], 5)[0]),
    }


def shingles(text: str | None) -> set[tuple]:
    words = words_of((text or "").encode().lower().decode())
    return set(windows(words, min(len(words), 5))) if words else set()


def components(nodes, edges) -> dict:
    """Map each node to the smallest node in its connected component, using union-find."""
    parent = {node: node for node in nodes}

    def find_root(node):
        while parent[node] != node:
            node = parent[node]
        return node

    for src, dst in edges:
        low, high = sorted([find_root(src), find_root(dst)])
        parent[high] = low
    return {node: find_root(node) for node in nodes}


def near_duplicate_components(
    texts: dict[int, str | None], threshold_pct: int
) -> dict[int, int]:
    shingle_sets = {doc_id: shingles(text) for doc_id, text in texts.items()}
    inverted_index = defaultdict(list)
    for doc_id, doc_shingles in shingle_sets.items():
        for shingle in doc_shingles:
            inverted_index[shingle].append(doc_id)
    overlaps = Counter(
        pair for ids in inverted_index.values() for pair in combinations(ids, 2)
    )
    edges = [
        (a, b)
        for (a, b), n in overlaps.items()
        if 100 * n >= threshold_pct * (len(shingle_sets[a]) + len(shingle_sets[b]) - n)
    ]
    return components(texts, edges)


def allocate_targets(sizes: dict, weights: dict, total: int, max_rate: int = 3) -> dict:
    """Allocate ``total`` across sources by weight, redistributing any excess over their caps."""
    capped = {}
    while True:
        remaining, uncapped = total - sum(capped.values()), [
            name for name in sizes if name not in capped
        ]
        total_weight = sum(weights[name] for name in uncapped) or 1
        shares = {
            name: Fraction(remaining * weights[name], total_weight) for name in uncapped
        }
        over_cap = [name for name in uncapped if shares[name] > max_rate * sizes[name]]
        if not over_cap:
            return {name: float(value) for name, value in (shares | capped).items()}
        capped |= {name: max_rate * sizes[name] for name in over_cap}
