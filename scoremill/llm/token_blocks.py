"""Block format for token files. Each block holds whole documents and can be decoded independently.

All numbers are little-endian. A block contains, in order:

- the header: magic bytes ``SMT2``; document, distinct token and word counts; the token ids' CRC-32
- the document ids (8 bytes each), followed by the document lengths (4 bytes each)
- the distinct token ids by descending frequency (4 bytes each); tokens are encoded as indices into
  this list
- the word count per lane (2 bytes each), followed by the range coder's words (4 bytes each)
- the CRC-32 of all preceding bytes
"""

import struct
import zlib
from dataclasses import dataclass
from typing import Self

import numpy as np

from scoremill.llm import range_coder
from scoremill.llm.token_ids import ID_DTYPE

_MAGIC = b"SMT2"
_HEADER = struct.Struct("<4sIIII")
_CHECKSUM = struct.Struct("<I")


class CorruptBlockError(ValueError):
    """Raised when a block fails checksum validation or has an unsupported format."""


@dataclass(frozen=True)
class TokenBlock:
    """The ids, lengths and concatenated token ids of a batch of documents."""

    doc_ids: np.ndarray
    lengths: np.ndarray
    token_ids: np.ndarray

    @classmethod
    def joined(cls, blocks: list[Self]) -> Self:
        """Concatenate several blocks into one."""
        columns = zip(
            *((b.doc_ids, b.lengths, b.token_ids) for b in blocks), strict=True
        )
        return cls(*map(np.concatenate, columns))

    def to_bytes(self) -> bytes:
        """Compress the block using a newly initialized probability model."""
        ids = np.ascontiguousarray(self.token_ids, ID_DTYPE)
        if ids.max(initial=0) >= range_coder.MAX_ALPHABET:
            raise ValueError(f"token ids must be below {range_coder.MAX_ALPHABET}")
        counts = np.bincount(ids, minlength=1)
        alphabet = np.argsort(-counts, kind="stable")[
            : max(1, np.count_nonzero(counts))
        ]
        id_to_symbol = np.zeros(len(counts), np.int32)
        id_to_symbol[alphabet] = np.arange(len(alphabet))
        words, lane_lengths = range_coder.encode(id_to_symbol[ids], len(alphabet))

        sizes = len(self.doc_ids), len(alphabet), len(words)
        sections = (
            self.doc_ids.astype("<i8"),
            self.lengths.astype("<u4"),
            alphabet.astype(ID_DTYPE),
            lane_lengths.astype("<u2"),
            words.astype("<u4"),
        )
        body = b"".join([_HEADER.pack(_MAGIC, *sizes, zlib.crc32(ids)), *sections])
        return body + _CHECKSUM.pack(zlib.crc32(body))

    @classmethod
    def from_bytes(cls, block: bytes) -> Self:
        """Decompress a block, verifying the checksums of its bytes and of the decoded token ids."""
        body, checksum = block[: -_CHECKSUM.size], block[-_CHECKSUM.size :]
        if len(body) < _HEADER.size or checksum != _CHECKSUM.pack(zlib.crc32(body)):
            raise CorruptBlockError(
                "the bytes of a token block do not match its checksum"
            )
        magic, num_docs, alphabet_size, num_words, ids_checksum = _HEADER.unpack_from(
            body
        )
        if magic != _MAGIC:
            raise CorruptBlockError(
                f"a token block has the format {magic!r}, not {_MAGIC!r}"
            )
        offset = _HEADER.size

        def read_section(dtype: str, count: int) -> np.ndarray:
            nonlocal offset
            values = np.frombuffer(body, dtype, count, offset).copy()
            offset += values.nbytes
            return values

        doc_ids, lengths = read_section("<i8", num_docs), read_section("<u4", num_docs)
        alphabet, num_tokens = read_section(ID_DTYPE, alphabet_size), int(lengths.sum())
        lane_lengths = read_section("<u2", range_coder.lane_count(num_tokens))
        words = read_section("<u4", num_words)
        ids = alphabet[
            range_coder.decode(words, lane_lengths, num_tokens, alphabet_size)
        ]
        if zlib.crc32(ids) != ids_checksum:
            raise CorruptBlockError(
                "the decoded ids of a token block do not match its checksum"
            )
        return cls(doc_ids, lengths, ids)
