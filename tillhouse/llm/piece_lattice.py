"""Subword tokenization using only joins and higher-order functions.

Every substring of a word, up to the maximum piece length, is joined to the piece table. The matches
form the edges of the word's lattice. A Viterbi pass visits them by end position, records the last
edge of the best path to each position, and then backtracks. Single-character steps are always
valid, so they need no edge and are the fallback wherever no edge was selected.

The selection criterion depends on the model. A unigram model maximizes the sum of scores. BPE
scores are merge priorities and cannot be summed, so an edge is selected if its two halves are
adjacent when its merge would be applied. This is equivalent to iterative pairwise merging.
"""

import json
from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    broadcast,
    coalesce,
    col,
    collect_list,
    concat,
    conv,
    explode,
    flatten,
    from_json,
    get,
    instr,
    isnotnull,
    least,
    lit,
    regexp_extract_all,
    sequence,
    sort_array,
    struct,
    substring,
    transform,
    when,
)

from tillhouse.functions.columns import alias_columns
from tillhouse.llm.piece_model import PieceModel

_EDGE = "struct<end: int, length: int, right: int, score: double, id: int>"


def encode_words(words: DataFrame, model: PieceModel) -> DataFrame:
    """Add token ``ids`` to a DataFrame of distinct words, stored as UTF-8 bytes in ``word``."""
    edge = when(isnotnull("id"), struct("end", "length", "right", "score", "id"))
    lattices = (
        _build_lattice_edges(words, model)
        .groupBy(*words.columns)
        .agg(collect_list(edge).alias("edges"))
    )
    relax = _relax_by_merge_order if model.is_bpe else _relax_by_score
    winners = aggregate(sort_array("edges"), array().cast(f"array<{_EDGE}>"), relax)
    return lattices.select(*words.columns, _backtrack_ids(winners, model).alias("ids"))


def _build_lattice_edges(words: DataFrame, model: PieceModel) -> DataFrame:
    """Return a row per multi-character match, plus a null-``id`` row so no word is dropped."""
    # Safe to broadcast: the piece table scales with the model, not the corpus.
    pieces = broadcast(words.sparkSession.createDataFrame(model.piece_table()))
    word = col("word").cast("string")
    end = col("end")
    length = col("length")
    min_length = least(end, lit(2))
    max_length = least(end, lit(max(map(len, model.ids))))
    substrings = (
        words.withColumn("end", explode(sequence(lit(1), F.length(word))))
        .withColumn("length", explode(sequence(min_length, max_length)))
        .withColumn("piece", substring(word, end - length + 1, length))
    )
    return substrings.join(pieces, "piece", "left").filter("id is not null or end = 1")


def _relax_by_score(winners: Column, edge: Column) -> Column:
    """Prepend ``edge``, with its path score, to ``winners`` if it improves on the best path."""

    def best_score_at(end: Column) -> Column:
        return coalesce(
            _first_match(winners, lambda e: e["end"] <= end)["score"], lit(0.0)
        )

    path_score = best_score_at(edge["end"] - edge["length"]) + edge["score"]
    scored_edge = array(edge.withField("score", path_score))
    return when(
        path_score > best_score_at(edge["end"]), concat(scored_edge, winners)
    ).otherwise(winners)


def _relax_by_merge_order(winners: Column, edge: Column) -> Column:
    """Prepend ``edge`` to ``winners`` if it merges the last piece with its left neighbour.

    The left neighbour is the longest piece ending at the split with at least the edge's priority.
    """
    last_edge = get(winners, 0)
    split_pos = edge["end"] - edge["right"]
    right = when(last_edge["end"] == edge["end"], last_edge["length"]).otherwise(1)
    left = _first_match(
        winners, lambda e: (e["end"] == split_pos) & (e["score"] >= edge["score"])
    )
    left = coalesce(left["length"], lit(1))
    can_merge = (right == edge["right"]) & (left == edge["length"] - edge["right"])
    return when(can_merge, concat(array(edge), winners)).otherwise(winners)


def _first_match(winners: Column, predicate: Callable[[Column], Column]) -> Column:
    return get(F.filter(winners, predicate), 0)


def _backtrack_ids(winners: Column, model: PieceModel) -> Column:
    """Backtrack through the selected edges and return the token ids in reading order."""
    word = col("word").cast("string")

    def prepend_gap_ids(end: Column, path: Column) -> Column:
        """Prepend the single-character ids between ``end`` and the path's start to its ids."""
        gap_ids = transform(
            sequence(end + 1, path["start"]),
            lambda pos: _character_ids(substring(word, pos, 1), model),
        )
        extended_ids = concat(flatten(gap_ids), path["ids"])
        return when(end < path["start"], extended_ids).otherwise(path["ids"])

    def extend_path(path: Column, edge: Column) -> Column:
        ids = concat(array(edge["id"]), prepend_gap_ids(edge["end"], path))
        extended_path = struct(
            *alias_columns(start=edge["end"] - edge["length"], ids=ids)
        )
        return when(edge["end"] <= path["start"], extended_path).otherwise(path)

    empty_path = struct(
        *alias_columns(start=F.length(word), ids=array().cast("array<int>"))
    )
    return aggregate(
        winners, empty_path, extend_path, lambda path: prepend_gap_ids(lit(0), path)
    )


def _character_ids(character: Column, model: PieceModel) -> Column:
    """Return a character's piece id, falling back to byte ids if it is out of vocabulary."""
    alphabet = {
        piece: piece_id for piece, piece_id in model.ids.items() if len(piece) == 1
    }
    ids = from_json(lit(json.dumps(list(zip(alphabet.values())))), "array<array<int>>")
    byte_ids = transform(
        regexp_extract_all(F.hex(character), lit(".."), 0),
        lambda hex_byte: conv(hex_byte, 16, 10).cast("int") + model.first_byte_id,
    )
    return coalesce(get(ids, instr(lit("".join(alphabet)), character) - 1), byte_ids)
