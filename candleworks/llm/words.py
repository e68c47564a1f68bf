"""Vectorised word tokenisation, word hashing and shingling."""

import string
from collections.abc import Iterable
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from candleworks.llm.tasks import (
    list_array,
    lengths_to_offsets,
    offsets_to_row_indices,
    concat_ranges,
)


def _make_translation_table(separators: Iterable[int]) -> bytes:
    """Build a translation table that lowercases A-Z and maps the separator bytes to spaces."""
    separator_set = set(separators)
    return bytes(
        ord(" ") if byte in separator_set else byte for byte in range(256)
    ).lower()


WHITE_SPACE = _make_translation_table(b" \t\n\v\f\r")
PUNCTUATION = _make_translation_table(
    byte for byte in range(128) if not chr(byte).isalnum()
)

# Word-shape table: splits on whitespace, and maps every letter to a or A and every digit to 0.
SHAPES = bytes.maketrans(
    b"\t\n\v\f\r"
    + (string.ascii_lowercase + string.ascii_uppercase + string.digits).encode()
    + bytes(range(128, 256)),
    b" " * 5 + b"a" * 26 + b"A" * 26 + b"0" * 10 + b"a" * 128,
)

# 2**64 divided by the golden ratio, and the two multipliers of the SplitMix64 finaliser.
HASH_MULTIPLIER = np.uint64(0x9E3779B97F4A7C15)
_MIX_MULTIPLIERS = np.uint64(0xBF58476D1CE4E5B9), np.uint64(0x94D049BB133111EB)

_PREFIX_MASKS = np.array(
    [(1 << 8 * num_bytes) - 1 for num_bytes in range(9)], np.uint64
)


def mix64(values: np.ndarray) -> np.ndarray:
    """Apply the bijective SplitMix64 finaliser to unsigned 64-bit values."""
    values = (values ^ (values >> 30)) * _MIX_MULTIPLIERS[0]
    values = (values ^ (values >> 27)) * _MIX_MULTIPLIERS[1]
    return values ^ (values >> 31)


def encode_utf8(texts: pa.Array) -> list[bytes]:
    """Return the UTF-8 bytes of each text, treating nulls as empty strings."""
    return texts.cast(pa.large_binary()).fill_null(b"").to_pylist()


def sliding_uint64(data: bytes) -> np.ndarray:
    """Return the zero-padded little-endian uint64 at each byte offset from 0 to ``len(data)`` inclusive."""
    return np.ndarray(len(data) + 1, "<u8", data + bytes(8), strides=(1,))


@dataclass(frozen=True)
class Words:
    """Lowercased words of a batch of texts, as byte ranges. Text ``i`` has words ``offsets[i]:offsets[i + 1]``."""

    data: bytes
    starts: np.ndarray
    lengths: np.ndarray
    offsets: np.ndarray

    @classmethod
    def of(cls, texts: pa.Array, translation_table: bytes = WHITE_SPACE) -> "Words":
        """Tokenise ``texts``. Null and blank texts yield no words. Non-ASCII bytes are kept as is within words."""
        encoded = encode_utf8(texts)
        data = b" ".join([b"", *encoded, b""]).translate(translation_table)
        is_separator = np.frombuffer(data, np.uint8) == ord(" ")
        boundaries = np.flatnonzero(is_separator[1:] != is_separator[:-1]) + 1
        starts = boundaries[::2].copy()
        text_starts = lengths_to_offsets([len(text) + 1 for text in encoded])
        return cls(
            data,
            starts,
            boundaries[1::2] - starts,
            np.searchsorted(starts, text_starts),
        )

    @classmethod
    def listed(cls, tokens: pa.Array) -> "Words":
        """Build from already tokenised and lowercased words, treating each as a separate text."""
        data = pc.binary_join(
            list_array(np.array([0, len(tokens)]), tokens.cast(pa.binary())), b""
        )[0].as_py()
        byte_offsets = lengths_to_offsets(pc.binary_length(tokens).to_numpy())
        return cls(
            data, byte_offsets[:-1], np.diff(byte_offsets), np.arange(len(byte_offsets))
        )

    @property
    def counts(self) -> np.ndarray:
        return np.diff(self.offsets)

    @property
    def text_numbers(self) -> np.ndarray:
        return offsets_to_row_indices(self.offsets)

    def spelled(self) -> pa.Array:
        """Return the words as an Arrow binary array."""
        buffers = [
            None,
            pa.py_buffer(lengths_to_offsets(self.lengths)),
            pa.py_buffer(self.data.translate(None, b" ")),
        ]
        return pa.Array.from_buffers(pa.large_binary(), len(self.starts), buffers).cast(
            pa.binary()
        )

    def heads(self, size: int) -> np.ndarray:
        """Pack the first ``size`` bytes (at most eight) of each word into an integer."""
        return (
            sliding_uint64(self.data)[self.starts]
            & _PREFIX_MASKS[np.minimum(self.lengths, size)]
        )

    def tails(self, size: int) -> np.ndarray:
        """Pack the last ``size`` bytes (at most eight) of each word into an integer."""
        suffix_lengths = np.minimum(self.lengths, size)
        return (
            sliding_uint64(self.data)[self.starts + self.lengths - suffix_lengths]
            & _PREFIX_MASKS[suffix_lengths]
        )

    def hashes(self) -> np.ndarray:
        """Return a 64-bit hash of each word, computed over all of its bytes."""
        hashes = mix64(self.heads(8)) + self.lengths.astype(np.uint64)
        long_idx = np.flatnonzero(self.lengths > 8)
        n_chunks = (self.lengths[long_idx] - 1) // 8
        word_idx = np.repeat(long_idx, n_chunks)
        pos = 8 * concat_ranges(1, n_chunks)
        rest = sliding_uint64(self.data)[self.starts[word_idx] + pos]
        rest &= _PREFIX_MASKS[np.minimum(self.lengths[word_idx] - pos, 8)]
        hashes[long_idx] += np.add.reduceat(
            mix64(mix64(rest) + pos.astype(np.uint64)),
            lengths_to_offsets(n_chunks)[:-1],
        )
        return mix64(hashes)

    def shingle_sets(self, size: int) -> tuple[np.ndarray, np.ndarray]:
        """Return each text's distinct ``size``-word shingles as sorted 64-bit hashes, with per-text offsets.

        A text with fewer than ``size`` words yields one shingle of all its words. A text with no words yields none.
        """
        counts = self.counts
        padded_starts = lengths_to_offsets(counts + size - 1)
        padded = np.zeros(padded_starts[-1] + size - 1, np.uint64)
        padded[concat_ranges(padded_starts[:-1], counts)] = self.hashes()
        rolling_hashes = np.zeros(padded_starts[-1], np.uint64)
        for i in range(size):
            rolling_hashes *= HASH_MULTIPLIER
            rolling_hashes += padded[i : i + len(rolling_hashes)]

        n_shingles = np.maximum(counts - size + 1, counts > 0)
        shingles = rolling_hashes[concat_ranges(padded_starts[:-1], n_shingles)]
        offsets = lengths_to_offsets(n_shingles)
        for text_shingles in np.split(shingles, offsets[1:-1]):
            text_shingles.sort()
        is_first_occurrence = np.ones(len(shingles) + 1, bool)
        is_first_occurrence[1:-1] = shingles[1:] != shingles[:-1]
        is_first_occurrence[offsets] = True
        unique_idx = np.flatnonzero(is_first_occurrence[:-1])
        return shingles[unique_idx], np.searchsorted(unique_idx, offsets)
