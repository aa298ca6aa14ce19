"""SentencePiece encoding and decoding for BPE models, using a backtracking search.

A piece sequence matches the BPE output if and only if every adjacent pair is compatible: applying
BPE to the pair's characters yields the same two pieces. Each word can therefore be segmented by
search: take the longest Aho-Corasick match at each position, fall back to shorter pieces until one
is compatible with the previous piece, and record dead ends in a bitset to avoid revisiting them.
"""

import re
from collections.abc import Callable, Iterator
from functools import cached_property, lru_cache
from itertools import pairwise
from pathlib import Path

import numpy as np
import pyarrow as pa
from ahocorasick import Automaton
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from sentencepiece.sentencepiece_model_pb2 import ModelProto, TrainerSpec

from scoremill.llm.frames import sanitized_text
from scoremill.llm.tasks import pack, ship_library, chunk_slices, unpack
from scoremill.llm.token_ids import ID_DTYPE, ids_from_arrow, ids_to_arrow, ids_type

SPACE = "▁"

_PieceType = ModelProto.SentencePiece
_WORD = re.compile(f"{SPACE}*[^{SPACE}]+|{SPACE}+")
_MISSING_PIECE_SCORE = float("-inf")
_INVALID_BYTE_REPLACEMENTS = dict.fromkeys(range(0xDC80, 0xDD00), "�")

# Per-worker cache and chunk size limits. They bound memory usage and do not affect results.
_MAX_CACHED_WORDS = 600_000
_MAX_CACHED_WORD_LENGTH = 32
_MAX_CACHED_PAIRS = 200_000
_BYTES_PER_CHUNK = 1 << 20


def encode_texts(
    documents: DataFrame, model_path: str, *, packed: bool = False
) -> DataFrame:
    """Add a ``token_ids`` column with the BOS id, the piece ids of all of ``text``, and the EOS id.

    Null or empty text yields only BOS and EOS. Rows are encoded independently, so duplicate rows
    and null ids need no special handling, and empty input produces empty output. See the
    ``token_ids`` module for the ``packed`` format.
    """

    def encode(codec: PieceCodec, texts: pa.Array) -> pa.Array:
        return ids_to_arrow(*unpack(codec.encode(texts), ID_DTYPE), packed)

    ids = _apply_codec(
        documents, model_path, encode, sanitized_text(), ids_type(packed)
    )
    return documents.withColumn("token_ids", ids)


def decode_ids(df: DataFrame, model_path: str) -> DataFrame:
    """Decode packed or unpacked ``token_ids`` into a ``decoded`` column; null yields empty text.

    Control ids are dropped, and each byte piece that is not part of a valid UTF-8 sequence becomes
    U+FFFD. An out-of-vocabulary id raises an error.
    """
    decoded = _apply_codec(
        df, model_path, PieceCodec.decode, F.col("token_ids"), "string"
    )
    return df.withColumn("decoded", decoded)


def round_trip(documents: DataFrame, model_path: str) -> DataFrame:
    """Encode and decode in a single pass, adding packed ``token_ids`` and ``decoded`` columns."""

    def encode_and_decode(codec: PieceCodec, texts: pa.Array) -> pa.Array:
        ids = codec.encode(texts)
        return pa.StructArray.from_arrays([ids, codec.decode(ids)], ["ids", "text"])

    result = _apply_codec(
        documents,
        model_path,
        encode_and_decode,
        sanitized_text(),
        "ids binary, text string",
    )
    return documents.withColumn("decoded", result).withColumns(
        {"token_ids": F.col("decoded.ids"), "decoded": F.col("decoded.text")}
    )


class PieceCodec:
    """Encoder and decoder for one model. Search structures are built lazily on the executor."""

    def __init__(self, model_path: str):
        model = ModelProto.FromString(Path(model_path).read_bytes())
        _validate_model(model)
        self._adds_space = model.normalizer_spec.add_dummy_prefix
        self._begin = _pack_token_id(model.trainer_spec.bos_id)
        self._end = _pack_token_id(model.trainer_spec.eos_id)
        self._scores: dict[str, float] = {}
        self._ids: dict[str, bytes] = {}
        self._byte_ids: dict[int, bytes] = {}
        surfaces = []
        for token_id, entry in enumerate(model.pieces):
            if entry.type == _PieceType.NORMAL:
                self._scores[entry.piece] = entry.score
                self._ids[entry.piece] = _pack_token_id(token_id)
                surfaces.append(entry.piece.replace(SPACE, " ").encode())
            elif entry.type == _PieceType.BYTE:
                byte = int(entry.piece.strip("<>"), 16)
                self._byte_ids[byte] = _pack_token_id(token_id)
                surfaces.append(bytes([byte]))
            else:
                is_unknown = entry.type == _PieceType.UNKNOWN
                surfaces.append(
                    model.trainer_spec.unk_surface.encode() if is_unknown else b""
                )
        self._surfaces = pa.array(surfaces, pa.large_binary())
        self._kinds = np.array([entry.type for entry in model.pieces], np.uint8)
        self._known_words: dict[str, bytes] = {}

    def encode(self, texts: pa.Array) -> pa.Array:
        """Encode each text as packed token ids."""
        return pa.array(
            (self._encode_text(text.as_py()) for text in texts), pa.binary()
        )

    def decode(self, token_ids: pa.Array) -> pa.Array:
        """Decode each row of token ids to text."""
        ids, offsets = ids_from_arrow(token_ids)
        content, starts = unpack(self._surfaces.take(ids))
        # Byte pieces must not combine across a control id, so decode each segment separately.
        boundaries = np.union1d(
            offsets, np.flatnonzero(self._kinds[ids] == _PieceType.CONTROL)
        )
        segments = [
            _decode_utf8(segment)
            for segment in pack(content, starts[boundaries]).to_pylist()
        ]
        texts = [
            "".join(segments[a:b])
            for a, b in pairwise(np.searchsorted(boundaries, offsets))
        ]
        if self._adds_space:
            first_nonempty = np.searchsorted(starts, starts[offsets[:-1]], "right") - 1
            for row, token_idx in enumerate(first_nonempty):
                if texts[row] and self._kinds[ids[token_idx]] == _PieceType.NORMAL:
                    texts[row] = texts[row].removeprefix(" ")
        return pa.array(texts, pa.string())

    def _encode_text(self, text: str) -> bytes:
        normalized = (f" {text}" if text and self._adds_space else text).replace(
            " ", SPACE
        )
        get_cached = self._known_words.get
        encoded_words = [
            get_cached(word) or self._encode_word(word)
            for word in _WORD.findall(normalized)
        ]
        return self._begin + b"".join(encoded_words) + self._end

    def _encode_word(self, word: str) -> bytes:
        get_id = self._ids.get
        ids = b"".join(
            [get_id(piece) or self._as_bytes(piece) for piece in self._search(word)]
        )
        if len(word) <= _MAX_CACHED_WORD_LENGTH:
            if len(self._known_words) >= _MAX_CACHED_WORDS:
                self._known_words.clear()
            self._known_words[word] = ids
        return ids

    def _as_bytes(self, character: str) -> bytes:
        return b"".join([self._byte_ids[byte] for byte in character.encode()])

    def _search(self, word: str) -> list[str]:
        """Segment a word into pieces. Each out-of-vocabulary character stays a separate piece."""
        longest_match = list(word)
        for last_idx, (offset, piece) in self._matcher.iter(word):
            longest_match[last_idx - offset] = piece
        is_compatible = self._fits
        get_prefix = self._next_shorter.get
        dead_ends = bytearray(len(word) // 8 + 1)
        pieces = [""]
        position = 0
        piece = longest_match[0]
        while True:
            end = position + len(piece)
            if not dead_ends[end >> 3] >> (end & 7) & 1 and is_compatible(
                pieces[-1], piece
            ):
                pieces.append(piece)
                if end == len(word):
                    return pieces[1:]
                position, piece = end, longest_match[end]
                continue
            while (piece := get_prefix(piece)) is None:
                dead_ends[position >> 3] |= 1 << (position & 7)
                piece = pieces.pop()
                position -= len(piece)

    @cached_property
    def _matcher(self) -> Automaton:
        matcher = Automaton()
        for piece in self._next_shorter:
            matcher.add_word(piece, (len(piece) - 1, piece))
        matcher.make_automaton()
        return matcher

    @cached_property
    def _next_shorter(self) -> dict[str, str]:
        """Map each multi-character piece to its longest proper prefix that is also a piece."""

        def find_longest_prefix(piece: str) -> str:
            prefixes = (piece[:length] for length in range(len(piece) - 1, 1, -1))
            return next(
                (prefix for prefix in prefixes if prefix in self._scores), piece[0]
            )

        return {
            piece: find_longest_prefix(piece)
            for piece in self._scores
            if len(piece) > 1
        }

    @cached_property
    def _fits(self) -> Callable[[str, str], bool]:
        """Cached check that two pieces can be adjacent. ``left`` is empty at the start of a word."""
        scores = self._scores

        @lru_cache(_MAX_CACHED_PAIRS)
        def is_compatible(left: str, right: str) -> bool:
            return apply_bpe_merges(left + right, scores) == (
                [left, right] if left else [right]
            )

        return is_compatible


def apply_bpe_merges(text: str, scores: dict[str, float]) -> list[str]:
    """Merge the highest-scoring adjacent pair, leftmost on ties, until no merge is possible."""
    parts = list(text)
    pair_scores = [
        scores.get(left + right, _MISSING_PIECE_SCORE)
        for left, right in pairwise(parts)
    ]
    while pair_scores and (best_score := max(pair_scores)) > _MISSING_PIECE_SCORE:
        idx = pair_scores.index(best_score)
        parts[idx] += parts.pop(idx + 1)
        del pair_scores[idx]
        if idx:
            pair_scores[idx - 1] = scores.get(
                parts[idx - 1] + parts[idx], _MISSING_PIECE_SCORE
            )
        if idx < len(pair_scores):
            pair_scores[idx] = scores.get(
                parts[idx] + parts[idx + 1], _MISSING_PIECE_SCORE
            )
    return parts


def _apply_codec(
    df: DataFrame,
    model_path: str,
    batch_fn: Callable[[PieceCodec, pa.Array], pa.Array],
    input_col: Column,
    result_type: str,
) -> Column:
    """Apply ``batch_fn`` to ``input_col`` as an Arrow UDF.

    The codec is broadcast so that each worker reuses its caches across tasks.
    """
    ship_library(df.sparkSession)
    broadcast_codec = df.sparkSession.sparkContext.broadcast(PieceCodec(model_path))

    @F.arrow_udf(result_type)
    def sentencepiece(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for batch in batches:
            for chunk in chunk_slices(batch, _BYTES_PER_CHUNK):
                yield batch_fn(broadcast_codec.value, batch[chunk])

    return sentencepiece(input_col)


def _validate_model(model: ModelProto) -> None:
    """Raise ``ValueError`` if the backtracking encoder cannot reproduce the model's token ids."""
    trainer = model.trainer_spec
    normalizer = model.normalizer_spec
    piece_types = {entry.type for entry in model.pieces}
    requirements = {
        "the BPE type": trainer.model_type == TrainerSpec.BPE,
        "byte fallback": trainer.byte_fallback,
        "begin and end ids": min(trainer.bos_id, trainer.eos_id) >= 0,
        "no normalisation but marking spaces": normalizer.escape_whitespaces
        and not (
            normalizer.precompiled_charsmap or normalizer.remove_extra_whitespaces
        ),
        "no user-defined or unused pieces": not piece_types
        & {_PieceType.USER_DEFINED, _PieceType.UNUSED},
        "no pieces that span words": all(
            _WORD.fullmatch(entry.piece) for entry in model.pieces
        ),
    }
    if unmet := [
        requirement for requirement, is_met in requirements.items() if not is_met
    ]:
        raise ValueError(f"the model must have {' and '.join(unmet)}")


def _pack_token_id(token_id: int) -> bytes:
    return token_id.to_bytes(4, "little")


def _decode_utf8(content: bytes) -> str:
    try:
        return content.decode()
    except UnicodeDecodeError:
        return content.decode(errors="surrogateescape").translate(
            _INVALID_BYTE_REPLACEMENTS
        )
