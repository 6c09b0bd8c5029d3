"""Directly addressable codes (Brisaboa, Ladra and Navarro, 2013): compression with random access.

Each value is split into chunks, least significant bits first. Level 0 holds the first chunk of
every value, and each further level holds the next chunk of the values that need one. A continuation
bitmap flags those values, and the number of set bits before a value is its index on the next level.
A rank directory stores that count every 512 bits, so a lookup costs three small reads per level.

Everything is stored as little-endian unsigned 64-bit words:

    header: the number of levels, then each level's chunk width and number of chunks
    body: each level's packed chunks and, except on the last level, its bitmap and rank directory
"""

from __future__ import annotations

from collections.abc import Callable
from typing import NamedTuple

import numpy as np

_WORD_DTYPE = np.dtype("<u8")
_WORD_BITS = 64
_WORDS_PER_RANK = 8
_BITS_PER_RANK = _WORDS_PER_RANK * _WORD_BITS


def encode(values: np.ndarray) -> bytes:
    """Encode unsigned 32-bit values, using the chunk widths that minimise the encoded size."""
    widths = optimal_chunk_widths(values)
    header, body = [len(widths)], []
    for level, width in enumerate(widths, start=1):
        header += [width, len(values)]
        body.append(_pack(values & (2**width - 1), width))
        if level < len(widths):
            values = values >> width
            has_next = values != 0
            bitmap = np.packbits(
                _pad_to_multiple(has_next, _BITS_PER_RANK), bitorder="little"
            ).view(_WORD_DTYPE)
            counts = (
                np.bitwise_count(bitmap)
                .reshape(-1, _WORDS_PER_RANK)
                .sum(axis=1, dtype=_WORD_DTYPE)
            )
            body += [bitmap, np.cumsum(counts) - counts]
            values = values[np.flatnonzero(has_next)]
    return np.concatenate([np.array(header, _WORD_DTYPE), *body]).tobytes()


def optimal_chunk_widths(values: np.ndarray) -> list[int]:
    """Find the per-level chunk widths that minimise the total size, using dynamic programming."""
    bit_length_counts = np.bincount(np.frexp(values | 1)[1], minlength=2)
    max_bits = len(bit_length_counts) - 1
    num_longer_than = len(values) - np.cumsum(bit_length_counts)
    overhead_bits = 1 + 1 / _WORDS_PER_RANK
    best: dict[int, tuple[float, list[int]]] = {max_bits: (0, [])}
    for low in reversed(range(max_bits)):
        num_chunks = num_longer_than[low]
        best[low] = min(
            (
                num_chunks * (high - low + overhead_bits * (high < max_bits)) + size,
                [high - low, *rest],
            )
            for high, (size, rest) in best.items()
        )
    return best[0][1]


class _Level(NamedTuple):
    """A level's chunk width and count, and the word offsets of its chunks, bitmap and ranks."""

    width: int
    size: int
    chunks: int
    marks: int
    ranks: int


class Reader:
    """Read encoded values through `read_at(byte_count, offset)`, as provided by a PyArrow file."""

    def __init__(self, read_at: Callable[[int, int], bytes], offset: int = 0) -> None:
        self._read_at, self._offset = read_at, offset
        num_levels = self._bits(0, 0, _WORD_BITS)
        self._levels: list[_Level] = []
        chunks_offset = 1 + 2 * num_levels
        for width, size in self._words(1, 2 * num_levels).reshape(-1, 2).tolist():
            num_blocks = -(-size // _BITS_PER_RANK)
            bitmap_offset = chunks_offset + width * -(-size // _WORD_BITS)
            ranks_offset = bitmap_offset + num_blocks * _WORDS_PER_RANK
            self._levels.append(
                _Level(width, size, chunks_offset, bitmap_offset, ranks_offset)
            )
            chunks_offset = ranks_offset + num_blocks

    def __len__(self) -> int:
        return self._levels[0].size

    def __getitem__(self, place: int) -> int:
        """Read the value at index `place` without decoding any others."""
        if not 0 <= place < len(self):
            raise IndexError(place)
        value = shift = 0
        for level in self._levels:
            value |= self._bits(level.chunks, place * level.width, level.width) << shift
            if level is self._levels[-1]:
                break
            block, bit_offset = divmod(place, _BITS_PER_RANK)
            bitmap_prefix = self._bits(
                level.marks, block * _BITS_PER_RANK, bit_offset + 1
            )
            if not bitmap_prefix >> bit_offset:
                break
            place = (
                self._bits(level.ranks + block, 0, _WORD_BITS)
                + bitmap_prefix.bit_count()
                - 1
            )
            shift += level.width
        return value

    def to_array(self) -> np.ndarray:
        """Decode all values, working from the last level to the first."""
        values = None
        for level in reversed(self._levels):
            packed = self._words(level.chunks, level.marks - level.chunks)
            chunks = _unpack(packed, level.width)[: level.size]
            if values is not None:
                bitmap = self._words(level.marks, level.ranks - level.marks).view(
                    np.uint8
                )
                has_next = np.unpackbits(bitmap, bitorder="little").view(bool)
                chunks[np.flatnonzero(has_next)] |= values << level.width
            values = chunks
        return values

    def _words(self, first_word: int, count: int) -> np.ndarray:
        word_size = _WORD_DTYPE.itemsize
        return np.frombuffer(
            self._read_at(count * word_size, self._offset + first_word * word_size),
            _WORD_DTYPE,
        )

    def _bits(self, first_word: int, first_bit: int, count: int) -> int:
        byte_offset, bit_offset = divmod(first_word * _WORD_BITS + first_bit, 8)
        data = self._read_at(-(-(bit_offset + count) // 8), self._offset + byte_offset)
        return (int.from_bytes(data, "little") >> bit_offset) & (2**count - 1)


def _pad_to_multiple(values: np.ndarray, multiple: int) -> np.ndarray:
    return np.pad(values, (0, -len(values) % multiple))


def _pack(chunks: np.ndarray, width: int) -> np.ndarray:
    """Bit-pack chunks. Each group of 64 fills `width` words, always with the same layout."""
    lanes = _pad_to_multiple(chunks, _WORD_BITS).reshape(-1, _WORD_BITS).T
    words = np.zeros((width, lanes.shape[1]), _WORD_DTYPE)
    for lane_index, lane in enumerate(lanes):
        word, shift = divmod(lane_index * width, _WORD_BITS)
        lane = lane.astype(_WORD_DTYPE)
        words[word] |= lane << shift
        if shift + width > _WORD_BITS:
            words[word + 1] |= lane >> (_WORD_BITS - shift)
    return words.T.ravel()


def _unpack(packed: np.ndarray, width: int) -> np.ndarray:
    words = np.ascontiguousarray(packed.reshape(-1, width).T)
    lanes = np.empty((_WORD_BITS, words.shape[1]), "<u4")
    for lane_index in range(_WORD_BITS):
        word, shift = divmod(lane_index * width, _WORD_BITS)
        lane = words[word] >> shift
        if shift + width > _WORD_BITS:
            lane |= words[word + 1] << (_WORD_BITS - shift)
        lanes[lane_index] = lane & (2**width - 1)
    return lanes.T.ravel()
