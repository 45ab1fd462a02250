"""Binary file format for a shard of token ids.

A file has an eight-byte signature followed by sections, each a little-endian 32-bit length and a
checksummed Zstandard frame. The sections are the document ids (int64), their null mask (one byte each),
the token count per document (int64), the alphabet (uint32), and the bit planes of a wavelet matrix.
Matrix symbols are indices into the alphabet, which lists the shard's token ids by descending frequency,
so the high-order planes are sparse and compress very well.
"""

import struct
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import zstandard

from fleettrail.llm.arrays import lengths_to_offsets
from fleettrail.llm.wavelet import BitPlane, WaveletMatrix

SIGNATURE = b"WAVETOK1"

_LENGTH_STRUCT = struct.Struct("<I")


@dataclass(frozen=True)
class TokenShard:
    """The tokens of consecutive documents. Document ``i`` starts at position ``offsets[i]``."""

    doc_ids: pa.Int64Array
    offsets: np.ndarray
    alphabet: np.ndarray
    matrix: WaveletMatrix

    @classmethod
    def build(
        cls, doc_ids: pa.Int64Array, lengths: np.ndarray, ids: np.ndarray
    ) -> "TokenShard":
        """Build a shard from per-document token counts and the concatenated token ids."""
        counts = np.bincount(ids)
        alphabet = np.argsort(-counts, kind="stable")[: np.count_nonzero(counts)]
        id_to_symbol = np.zeros(len(counts), np.min_scalar_type(len(alphabet)))
        id_to_symbol[alphabet] = np.arange(len(alphabet))
        return cls(
            doc_ids,
            lengths_to_offsets(lengths),
            alphabet.astype("<u4"),
            WaveletMatrix.build(id_to_symbol[ids]),
        )

    @classmethod
    def parse(cls, content: bytes) -> "TokenShard":
        """Deserialize a shard from the output of :meth:`serialize`."""
        if not content.startswith(SIGNATURE):
            raise ValueError("not a token shard")
        sections, position = [], len(SIGNATURE)
        while position < len(content):
            (length,), position = (
                _LENGTH_STRUCT.unpack_from(content, position),
                position + _LENGTH_STRUCT.size,
            )
            sections.append(
                np.frombuffer(
                    zstandard.decompress(content[position : position + length]),
                    np.uint8,
                )
            )
            position += length
        doc_ids, null_mask, lengths, alphabet, *planes = sections
        offsets = lengths_to_offsets(lengths.view("<i8"))
        matrix = WaveletMatrix(
            [BitPlane(packed, int(offsets[-1])) for packed in planes]
        )
        return cls(
            pa.array(doc_ids.view("<i8"), mask=null_mask.view(bool)),
            offsets,
            alphabet.view("<u4"),
            matrix,
        )

    def serialize(self) -> bytes:
        """Serialize the shard to its binary file format."""
        sections = [
            self.doc_ids.fill_null(0).to_numpy().astype("<i8"),
            self.doc_ids.is_null().to_numpy(zero_copy_only=False),
            np.diff(self.offsets).astype("<i8"),
            self.alphabet,
            *(plane.packed for plane in self.matrix.planes),
        ]
        compressor = zstandard.ZstdCompressor(level=1, write_checksum=True)
        frames = (compressor.compress(section.tobytes()) for section in sections)
        return SIGNATURE + b"".join(
            _LENGTH_STRUCT.pack(len(frame)) + frame for frame in frames
        )

    def ids(self) -> np.ndarray:
        """Decode all token ids as little-endian uint32."""
        return self.alphabet[self.matrix.symbols()]

    def at(self, positions: np.ndarray) -> np.ndarray:
        """Return the token ids at the given positions without decoding the whole shard."""
        return self.alphabet[self.matrix.access(positions)]

    def counts(self, start: int, end: int) -> np.ndarray:
        """Count the occurrences of each alphabet token in positions ``[start, end)``."""
        return self.matrix.count(np.arange(len(self.alphabet)), start, end)

    def occurrences(self, token_id: int) -> np.ndarray:
        """Return all positions of a token in ascending order."""
        symbols = np.flatnonzero(self.alphabet == token_id)
        return self.matrix.occurrences(int(symbols[0])) if len(symbols) else symbols
