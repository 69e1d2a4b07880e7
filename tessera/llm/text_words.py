"""Words, shingles and their 64-bit hashes for whole Arrow batches of text, in numpy.

All delimiters used here are single ASCII bytes, so UTF-8 text can be cut byte by byte. A batch
is worked through in pieces of a few megabytes; a longer text is a piece of its own and is never
shortened.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa

PIECE_BYTES = 2_000_000


def mix(x: np.ndarray) -> np.ndarray:
    """The splitmix64 finaliser: every input bit reaches every output bit."""
    with np.errstate(over="ignore"):
        x = (x ^ (x >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
        x = (x ^ (x >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
        return x ^ (x >> np.uint64(31))


_BYTE_CODES = mix(np.arange(1, 257, dtype=np.uint64) * np.uint64(0x9E3779B97F4A7C15))
_STEP = np.uint64(0xD6E8FEB86659FD93)

_ALL = np.arange(256)
#: Bytes of a word that ends at white space (space and 0x09 to 0x0D).
SPACED = ~((_ALL == 0x20) | ((_ALL >= 0x09) & (_ALL <= 0x0D)))
#: Bytes of a word of letters and digits; everything beyond ASCII counts as a letter.
LETTERS = (((_ALL >= 0x30) & (_ALL <= 0x39)) | ((_ALL >= 0x41) & (_ALL <= 0x5A))
           | ((_ALL >= 0x61) & (_ALL <= 0x7A)) | (_ALL >= 0x80))
_LOWER = np.where((_ALL >= 0x41) & (_ALL <= 0x5A), _ALL + 32, _ALL).astype(np.uint8)


@dataclass
class Texts:
    """Consecutive rows of a batch: their bytes on end, and where each row's bytes begin."""

    first_row: int
    data: np.ndarray
    offsets: np.ndarray

    def __len__(self) -> int:
        return len(self.offsets) - 1


@dataclass
class Words:
    """Words in text order: the row each belongs to, its first byte, the byte after it, its hash."""

    row: np.ndarray
    start: np.ndarray
    end: np.ndarray
    code: np.ndarray

    def per_row(self, rows: int) -> np.ndarray:
        """Index of each row's first word, and the number of words at the end."""
        return np.searchsorted(self.row, np.arange(rows + 1))


def texts_of(column: pa.Array) -> Iterator[Texts]:
    """The column's UTF-8 bytes in pieces of whole rows; null reads as empty text."""
    column = column.cast(pa.large_binary()).fill_null(b"")
    if len(column) == 0:
        return
    _, offsets_buffer, data_buffer = column.buffers()
    offsets = np.frombuffer(offsets_buffer, np.int64)[column.offset:column.offset + len(column) + 1]
    data = (np.frombuffer(data_buffer, np.uint8) if data_buffer is not None and data_buffer.size
            else np.zeros(0, np.uint8))
    first = 0
    while first < len(column):
        last = int(np.searchsorted(offsets, offsets[first] + PIECE_BYTES, side="right")) - 1
        last = min(max(last, first + 1), len(column))
        yield Texts(first, data[offsets[first]:offsets[last]], offsets[first:last + 1] - offsets[first])
        first = last


def words_of(texts: Texts, word_bytes: np.ndarray, lower: bool = True, hashed: bool = True) -> Words:
    """The longest runs of ``word_bytes`` in each row; ``lower`` folds A-Z before hashing. Without
    ``hashed``, ``code`` stays empty."""
    inside = word_bytes[texts.data]
    n = len(inside)
    if not inside.any():
        none = np.zeros(0, np.int64)
        return Words(none, none, none, np.zeros(0, np.uint64))
    first_byte = np.zeros(n + 1, bool)
    first_byte[texts.offsets] = True
    before = np.concatenate(([False], inside[:-1]))
    starts = np.flatnonzero(inside & (~before | first_byte[:-1]))
    after = np.concatenate((inside[1:], [False]))
    ends = np.flatnonzero(inside & (~after | first_byte[1:])) + 1
    row = np.searchsorted(texts.offsets, starts, side="right") - 1
    if not hashed:
        return Words(row, starts, ends, np.zeros(0, np.uint64))
    lengths = ends - starts
    data = texts.data[inside]
    codes = _BYTE_CODES[_LOWER[data] if lower else data]
    first = np.concatenate(([0], np.cumsum(lengths)[:-1]))
    place = np.arange(len(data)) - np.repeat(first, lengths)
    with np.errstate(over="ignore"):
        powers = np.cumprod(np.full(int(lengths.max()), _STEP))
        code = mix(np.add.reduceat(codes * powers[place], first))
    return Words(row, starts, ends, code)


def word_codes(words: list[str]) -> np.ndarray:
    """Hashes of single lower-case words, equal to those of the same words in a text."""
    return np.array([words_of(next(texts_of(pa.array([w]))), LETTERS).code[0] for w in words],
                    dtype=np.uint64)


def sequence_code(codes: np.ndarray) -> np.ndarray:
    """Hash of each row of a two-dimensional array of word hashes, order counting."""
    with np.errstate(over="ignore"):
        powers = np.cumprod(np.full(codes.shape[1], _STEP))
        return mix((codes * powers).sum(axis=1, dtype=np.uint64) + np.uint64(codes.shape[1]))


def shingle_sets(column: pa.Array, size: int) -> Iterator[np.ndarray]:
    """For every row of ``column`` the sorted distinct hashes of its runs of ``size`` words.

    Words end at white space and A-Z count as a-z. A text with fewer words has one shingle, its
    whole sequence; a text without words, or null, has none.
    """
    for texts in texts_of(column):
        words = words_of(texts, SPACED)
        bounds = words.per_row(len(texts))
        runs = (sequence_code(np.lib.stride_tricks.sliding_window_view(words.code, size))
                if len(words.code) >= size else np.zeros(0, np.uint64))
        for a, b in zip(bounds[:-1], bounds[1:], strict=True):
            if b - a >= size:
                yield np.unique(runs[a:b - size + 1])
            elif b > a:
                yield sequence_code(words.code[None, a:b])
            else:
                yield np.zeros(0, np.uint64)


def packed(array: np.ndarray) -> bytes:
    """The array's values, compressed."""
    data = array.tobytes()
    return len(data).to_bytes(8, "little") + pa.compress(data, codec="zstd", asbytes=True)


def unpacked(data: bytes, dtype) -> np.ndarray:
    size = int.from_bytes(data[:8], "little")
    return np.frombuffer(pa.decompress(data[8:], decompressed_size=size, codec="zstd", asbytes=True), dtype)
