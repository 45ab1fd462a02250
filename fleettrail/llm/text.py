"""Vectorized text and word operations on a batch of texts stored in one UTF-8 buffer."""

from collections.abc import Iterator
from dataclasses import dataclass
from functools import cached_property

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from xxhash import xxh3_64_intdigest

from fleettrail.llm.arrays import (
    GOLDEN_RATIO_64,
    LOW_BYTE_MASKS,
    octets,
    lengths_to_offsets,
    parent_indices,
    chunk_by_size,
    concat_ranges,
    mix64,
)

SPACE, NEWLINE = b" \n"

_LONG_WORD_BYTES = 32
# Per-row overhead, so that a block of empty texts still has a bounded size.
_ROW_BYTES = 64


@dataclass(frozen=True)
class Texts:
    """Byte strings stored in a contiguous buffer. Text ``i`` is ``data[offsets[i]:offsets[i + 1]]``."""

    data: np.ndarray
    offsets: np.ndarray

    @classmethod
    def of(cls, column: pa.Array | pa.ChunkedArray) -> "Texts":
        """Build from an Arrow string or binary column, treating nulls as empty texts."""
        if isinstance(column, pa.ChunkedArray):
            column = column.combine_chunks()
        column = column.cast(pa.large_binary()).fill_null(b"")
        _, offsets, data = column.buffers()
        offsets = np.frombuffer(offsets, np.int64, len(column) + 1, 8 * column.offset)
        return cls(
            np.frombuffer(data or b"", np.uint8)[offsets[0] : offsets[-1]],
            offsets - offsets[0],
        )

    def __len__(self) -> int:
        return len(self.offsets) - 1

    @property
    def lengths(self) -> np.ndarray:
        """The number of bytes in each text."""
        return np.diff(self.offsets)

    def to_arrow(self) -> pa.LargeBinaryArray:
        """Return a zero-copy Arrow view of the texts."""
        buffers = [None, pa.py_buffer(self.offsets), pa.py_buffer(self.data)]
        return pa.Array.from_buffers(pa.large_binary(), len(self), buffers)

    def blocks(self, max_bytes: int) -> Iterator[tuple[slice, "Texts"]]:
        """Yield consecutive blocks of whole texts as ``(row slice, texts)`` pairs."""
        for rows in chunk_by_size(self.lengths + _ROW_BYTES, max_bytes):
            offsets = self.offsets[rows.start : rows.stop + 1]
            yield rows, Texts(self.data[offsets[0] : offsets[-1]], offsets - offsets[0])

    def excerpts(self, starts: np.ndarray, lengths: np.ndarray) -> "Texts":
        """Copy the given byte ranges of the buffer into a new batch."""
        return Texts(
            self.data[concat_ranges(starts, lengths)], lengths_to_offsets(lengths)
        )

    def terminated(self) -> "Texts":
        """Append a newline to each text so that words and lines never cross text boundaries."""
        empty, newline = (pa.scalar(value, pa.large_binary()) for value in (b"", b"\n"))
        return Texts.of(pc.binary_join_element_wise(self.to_arrow(), empty, newline))

    def translated(self, table: bytes) -> "Texts":
        """Map each byte through a 256-entry translation table."""
        return Texts(
            np.frombuffer(self.data.tobytes().translate(table), np.uint8), self.offsets
        )

    def lowered(self) -> "Texts":
        """Lowercase ASCII letters, leaving all other characters unchanged."""
        return self.translated(bytes(range(256)).lower())

    def count(self, mask: np.ndarray) -> np.ndarray:
        """Count the bytes in each text that are selected by a mask over the buffer."""
        return np.diff(np.searchsorted(np.flatnonzero(mask), self.offsets))


def is_space(data: np.ndarray) -> np.ndarray:
    """Return a mask of ASCII whitespace bytes."""
    return (data == SPACE) | (data - 0x09 <= 0x0D - 0x09)


def is_continuation(data: np.ndarray) -> np.ndarray:
    """Return a mask of UTF-8 continuation bytes."""
    return data & 0xC0 == 0x80


class Words:
    """Words delimited by ASCII whitespace, indexed across all texts in a batch.

    ``starts`` and ``ends`` are byte offsets into ``texts``, where each text has a newline appended.
    The words of text ``i`` have indices in ``[offsets[i], offsets[i + 1])``.
    """

    def __init__(self, texts: Texts):
        self.texts = texts.terminated()
        self._inside = ~is_space(self.texts.data)
        bounds = np.flatnonzero(np.diff(self._inside, prepend=False))
        self.starts = bounds[0::2].copy()
        self.ends = bounds[1::2].copy()
        self.offsets = np.searchsorted(self.starts, self.texts.offsets)

    def __len__(self) -> int:
        return len(self.starts)

    @property
    def counts(self) -> np.ndarray:
        """The number of words in each text."""
        return np.diff(self.offsets)

    @cached_property
    def owner(self) -> np.ndarray:
        """The index of the text that contains each word."""
        return parent_indices(self.offsets)

    @cached_property
    def hashes(self) -> np.ndarray:
        """A 64-bit hash of each word, deterministic across tasks."""
        lengths = self.ends - self.starts
        uint64_view = octets(self.texts.data)
        hashes = mix64(
            uint64_view[self.starts] & LOW_BYTE_MASKS[np.minimum(lengths, 8)]
        )
        for offset in range(8, _LONG_WORD_BYTES, 8):
            active = np.flatnonzero(lengths > offset)
            chunk = (
                uint64_view[self.starts[active] + offset]
                & LOW_BYTE_MASKS[np.minimum(lengths[active] - offset, 8)]
            )
            hashes[active] = mix64(hashes[active] ^ chunk)
        for word_idx in np.flatnonzero(lengths > _LONG_WORD_BYTES):
            hashes[word_idx] = xxh3_64_intdigest(
                self.texts.data[self.starts[word_idx] : self.ends[word_idx]]
            )
        return mix64(hashes + lengths.astype(np.uint64) * np.uint64(GOLDEN_RATIO_64))

    def spaced(self) -> Texts:
        """Return each word with one trailing space, so consecutive words form a contiguous byte range."""
        keep_mask = self._inside.copy()
        keep_mask[self.ends] = True
        spaced = Texts(
            self.texts.data[keep_mask], lengths_to_offsets(self.ends - self.starts + 1)
        )
        spaced.data[spaced.offsets[1:] - 1] = SPACE
        return spaced

    def windows(self, length: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Return the text index, start word and exclusive end word of each n-gram of ``length`` words.

        A non-empty text with fewer words produces one shorter window. A text with no words produces none.
        """
        sizes = np.minimum(self.counts, length)
        counts = np.where(sizes > 0, self.counts - sizes + 1, 0)
        text_idx = parent_indices(lengths_to_offsets(counts))
        starts = concat_ranges(self.offsets[:-1], counts)
        return text_idx, starts, starts + sizes[text_idx]
