"""SentencePiece model loading, piece table construction, pre-tokenization and decoding."""

import math
from dataclasses import dataclass
from itertools import pairwise
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from sentencepiece import sentencepiece_model_pb2

from tillhouse.llm import arrays

# The marker SentencePiece uses to represent a space.
_SPACE_SIGN = "▁"
# A unigram model scores an unknown character as the minimum piece score minus this penalty.
_UNKNOWN_PENALTY = 10


@dataclass(frozen=True)
class PieceModel:
    """A BPE or unigram model with byte fallback and no text normalization."""

    is_bpe: bool
    prefix: bytes
    scores: dict[str, float]
    ids: dict[str, int]
    first_byte_id: int
    surfaces: list[bytes]
    joined_pairs: np.ndarray
    unprefixed_definition: bytes

    @classmethod
    def load(cls, path: str) -> "PieceModel":
        model = sentencepiece_model_pb2.ModelProto.FromString(Path(path).read_bytes())
        piece_types = model.SentencePiece
        trainer = model.trainer_spec
        normalizer = model.normalizer_spec
        if (
            trainer.model_type not in (trainer.BPE, trainer.UNIGRAM)
            or not trainer.byte_fallback
            or trainer.treat_whitespace_as_suffix
            or normalizer.precompiled_charsmap
            or normalizer.remove_extra_whitespaces
            or any(
                piece.type in (piece_types.USER_DEFINED, piece_types.UNUSED)
                for piece in model.pieces
            )
        ):
            raise ValueError(f"{path} is not a plain, lossless BPE or unigram model")

        scores = {}
        ids = {}
        surfaces = []
        joined_pairs = np.zeros(2**16, bool)
        for piece_id, piece in enumerate(model.pieces):
            text = piece.piece.replace(_SPACE_SIGN, " ")
            if piece.type == piece_types.NORMAL:
                scores[text], ids[text] = piece.score, piece_id
                surfaces.append(text.encode())
            elif piece.type == piece_types.BYTE:
                surfaces.append(bytes.fromhex(text[3:5]))
            else:
                surfaces.append(
                    trainer.unk_surface.encode() * (piece.type == piece_types.UNKNOWN)
                )
        joined_pairs[
            [a << 8 | b for text in ids for a, b in pairwise(text.encode())]
        ] = True
        joined_pairs.reshape(256, 256)[:, 0x80:0xC0] = True
        first_byte_id = [piece.piece for piece in model.pieces].index("<0x00>")
        prefix = b" " * normalizer.add_dummy_prefix
        is_bpe = trainer.model_type == trainer.BPE
        normalizer.add_dummy_prefix = False
        serialized = model.SerializeToString()
        return cls(
            is_bpe,
            prefix,
            scores,
            ids,
            first_byte_id,
            surfaces,
            joined_pairs,
            serialized,
        )

    def piece_table(self) -> pa.Table:
        """Return ``piece``, ``id``, ``right`` and ``score`` for each multi-character piece.

        For BPE, ``right`` is the length of the piece's right half. A piece cannot be merged before
        its halves exist, so its score is the minimum over its merges. For a unigram model, the
        score is the gain over encoding each character separately.
        """
        unk_score = min(self.scores.values()) - _UNKNOWN_PENALTY

        def build_row(piece: str) -> tuple:
            if self.is_bpe:
                return piece, self.ids[piece], *self._last_merge(piece)
            char_score_sum = sum(
                self.scores.get(character, unk_score) for character in piece
            )
            return piece, self.ids[piece], 0, self.scores[piece] - char_score_sum

        fields = {"piece": "string", "id": "int32", "right": "int32", "score": "double"}
        rows = pa.array(
            [build_row(piece) for piece in self.ids if len(piece) > 1],
            pa.struct(fields),
        )
        return pa.Table.from_struct_array(rows)

    def _last_merge(self, piece: str) -> tuple[int, float]:
        """Return a piece's right-half length and score, or ``(0, -inf)`` if BPE cannot form it."""
        symbols = list(piece)
        right_length = 0
        min_score = math.inf
        while len(symbols) > 1:
            scores = [self.scores.get(a + b, -math.inf) for a, b in pairwise(symbols)]
            best_score = max(scores)
            if best_score == -math.inf:
                return 0, best_score
            i = scores.index(best_score)
            right_length = len(symbols[i + 1])
            min_score = min(min_score, best_score)
            symbols[i : i + 2] = [symbols[i] + symbols[i + 1]]
        return right_length, min_score

    def split(self, texts: pa.Array) -> tuple[pa.Array, np.ndarray]:
        """Split texts into a flat array of words, and return it with each text's offset into it.

        Word boundaries fall between bytes that are never adjacent in a piece, such as a letter
        followed by a space. No piece can span a boundary, so words can be encoded independently.
        """
        texts = texts.cast(pa.binary())
        data = arrays.flatten_strings(texts)[0]
        if _SPACE_SIGN.encode() in data.tobytes():
            texts = pc.replace_substring(texts, _SPACE_SIGN, " ")
        prefixes = pc.if_else(pc.greater(pc.binary_length(texts), 0), self.prefix, b"")
        data, offsets = arrays.flatten_strings(
            pc.binary_join_element_wise(prefixes, texts, b"")
        )
        continues_word = np.zeros(len(data) + 1, bool)
        continues_word[1:-1] = self.joined_pairs[
            data[:-1].astype(np.uint16) << 8 | data[1:]
        ]
        continues_word[offsets] = False
        boundaries = np.flatnonzero(~continues_word)
        return arrays.unflatten_strings(data, boundaries), np.searchsorted(
            boundaries, offsets
        )


class Decoder:
    """Decodes lists of token ids to bytes. Control tokens produce no output."""

    def __init__(self, model: PieceModel):
        self._surfaces = pa.array(model.surfaces, pa.large_binary())
        self._has_prefix = np.zeros(len(model.surfaces), bool)
        if model.prefix:
            self._has_prefix[
                [i for piece, i in model.ids.items() if piece.startswith(" ")]
            ] = True

    def __call__(self, id_lists: pa.Array) -> pa.Array:
        ids = id_lists.flatten().to_numpy()
        data, offsets = arrays.flatten_strings(self._surfaces.take(ids))
        text_offsets = offsets[arrays.list_offsets(id_lists)]
        has_prefix = np.diff(text_offsets) > 0
        first_pieces = (
            np.searchsorted(offsets, text_offsets[:-1][has_prefix], "right") - 1
        )
        has_prefix[has_prefix] = self._has_prefix[ids[first_pieces]]
        data = np.delete(data, text_offsets[:-1][has_prefix])
        texts = arrays.unflatten_strings(
            data, text_offsets - arrays.lengths_to_offsets(has_prefix)
        )
        return texts.cast(pa.binary())
