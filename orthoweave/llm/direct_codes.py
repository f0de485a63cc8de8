"""Directly addressable codes: a variable-length integer encoding with random access.

Each value is split into chunks, low bits first. Level 0 holds the first chunk of every value, level
1 the second chunk of those that need one, and so on. A level's bitmap holds a continuation bit per
value, and the number of set bits before a value (its rank) is its index in the next level. Based on
Brisaboa, Ladra and Navarro (2013).

The layout is little-endian, with every section padded to 8 bytes::

    u64 level count; per level: u64 chunk width in bits, u64 chunk count
    per level: the bit-packed chunks and 8 padding bytes
               except in the last level: the bitmap, in blocks of 256 bits,
               and the rank directory, a u32 count of the set bits before each block
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np

_BLOCK_BITS = 256
_BLOCK_WORDS = _BLOCK_BITS // 64
_CONTINUATION_COST_BITS = 1 + 32 / _BLOCK_BITS


def find_optimal_widths(values: np.ndarray) -> list[int]:
    """Return the chunk widths that minimize the encoded size, including rank directories."""
    max_bits = max(1, int(values.max(initial=0)).bit_length())
    counts = [
        len(values),
        *(np.count_nonzero(values >= 2**bit) for bit in range(1, max_bits)),
    ]
    best = {}
    for bit in reversed(range(max_bits)):
        candidates = [(counts[bit] * (max_bits - bit), [max_bits - bit])]
        for split_bit, (remaining_cost, widths) in best.items():
            level_cost = counts[bit] * (split_bit - bit + _CONTINUATION_COST_BITS)
            candidates.append((level_cost + remaining_cost, [split_bit - bit, *widths]))
        best[bit] = min(candidates)
    return best[0][1]


def encode(values: np.ndarray, widths: list[int] | None = None) -> bytes:
    """Encode fewer than 2**32 unsigned integers of up to 32 bits each."""
    widths = widths or find_optimal_widths(values)
    if int(values.max(initial=0)) >> sum(widths):
        raise ValueError(f"Chunks of {widths} bits cannot hold the largest value")
    header, sections = [len(widths)], []
    for level, width in enumerate(widths, start=1):
        header += [width, len(values)]
        sections.append(_pack_bits(values, width))
        if level < len(widths):
            values = values >> width
            has_next = np.zeros(_count_blocks(len(values)) * _BLOCK_BITS, bool)
            has_next[: len(values)] = values > 0
            bitmap = np.packbits(has_next, bitorder="little")
            counts = (
                np.bitwise_count(bitmap.view("<u8"))
                .reshape(-1, _BLOCK_WORDS)
                .sum(axis=1)
            )
            sections += [bitmap, (np.cumsum(counts) - counts).astype("<u4")]
            values = values.take(np.flatnonzero(has_next))
    sections = [np.array(header, "<u8"), *sections]
    return b"".join(
        section.tobytes() + bytes(-section.nbytes % 8) for section in sections
    )


class DirectCodes:
    """A view of an encoded buffer, such as a memory-mapped file. Reads only the bytes it needs."""

    def __init__(self, buffer):
        cursor = 0

        def read_section(dtype: str, count: int) -> np.ndarray:
            nonlocal cursor
            values = np.frombuffer(buffer, dtype, count, cursor)
            cursor += values.nbytes + -values.nbytes % 8
            return values

        depth = int(read_section("<u8", 1)[0])
        self.levels = []
        for width, count in read_section("<u8", 2 * depth).reshape(depth, 2).tolist():
            blocks = _count_blocks(count) if len(self.levels) < depth - 1 else 0
            chunks = read_section("u1", -(-count // 8) * width + 8)
            bitmap, ranks = read_section("<u8", blocks * _BLOCK_WORDS), read_section(
                "<u4", blocks
            )
            self.levels.append(_Level(width, count, chunks, bitmap, ranks))

    def __len__(self) -> int:
        return self.levels[0].count

    def take(self, positions: np.ndarray) -> np.ndarray:
        """Decode the values at ``positions``. Each costs a few word reads per level it spans."""
        if ((positions < 0) | (positions >= len(self))).any():
            raise IndexError(f"Positions must lie between 0 and {len(self) - 1}")
        values = np.zeros(len(positions), "<u4")
        pending = np.arange(len(positions))
        shift = 0
        for level in self.levels:
            values[pending] |= level.chunks_at(positions) << shift
            if len(level.bitmap):
                has_next = level.continue_at(positions)
                pending = pending[has_next]
                positions = level.rank(positions[has_next])
                shift += level.width
        return values

    def slice(self, start: int, stop: int) -> np.ndarray:
        """Decode a range of values. Its chunks are contiguous, so it needs one rank per level."""
        if not 0 <= start <= stop <= len(self):
            raise IndexError(f"A range must lie between 0 and {len(self)}")
        return self._slice_from(0, start, stop)

    def _slice_from(self, depth: int, start: int, stop: int) -> np.ndarray:
        level = self.levels[depth]
        values = level.chunks_between(start, stop)
        if len(level.bitmap):
            pending = np.flatnonzero(level.continue_between(start, stop))
            rank = int(level.rank(np.array([start]))[0])
            values[pending] |= (
                self._slice_from(depth + 1, rank, rank + len(pending)) << level.width
            )
        return values


@dataclass(frozen=True)
class _Level:
    width: int
    count: int
    chunks: np.ndarray
    bitmap: np.ndarray
    ranks: np.ndarray

    def chunks_at(self, positions: np.ndarray) -> np.ndarray:
        byte, bit = np.divmod(positions * self.width, 8)
        words = _view_as_uint64(self.chunks, 0, len(self.chunks) - 7, 1)[byte]
        return ((words >> bit.astype(np.uint64)) & (2**self.width - 1)).astype("<u4")

    def chunks_between(self, start: int, stop: int) -> np.ndarray:
        first_group = start // 8
        num_groups = -(-stop // 8) - start // 8
        values = np.empty((num_groups, 8), "<u4")
        for lane in range(8 if num_groups else 0):
            byte, bit = divmod((8 * first_group + lane) * self.width, 8)
            words = _view_as_uint64(self.chunks, byte, num_groups, self.width)
            values[:, lane] = (words >> bit) & (2**self.width - 1)
        return values.ravel()[start - 8 * first_group : stop - 8 * first_group]

    def continue_at(self, positions: np.ndarray) -> np.ndarray:
        return (self.bitmap.view(np.uint8)[positions // 8] >> positions % 8) & 1 == 1

    def continue_between(self, start: int, stop: int) -> np.ndarray:
        packed = self.bitmap.view(np.uint8)[start // 8 : stop // 8 + 1]
        return np.unpackbits(packed, bitorder="little")[start % 8 :][
            : stop - start
        ].view(bool)

    def rank(self, positions: np.ndarray) -> np.ndarray:
        """Count the set bits before each position: a directory entry plus an in-block popcount."""
        block, bit = np.divmod(positions, _BLOCK_BITS)
        num_bits = np.clip(bit[:, None] - np.arange(0, _BLOCK_BITS, 64), 0, 64).astype(
            np.uint64
        )
        words = self.bitmap.reshape(-1, _BLOCK_WORDS)[block] << (64 - num_bits)
        return self.ranks[block] + np.bitwise_count(words).sum(axis=1, dtype=np.int64)


def _count_blocks(count: int) -> int:
    """Return the number of bitmap blocks, allowing a rank query one past the last value."""
    return count // _BLOCK_BITS + 1


def _view_as_uint64(
    data: np.ndarray, byte_offset: int, count: int, stride: int
) -> np.ndarray:
    """View ``data`` as unaligned 64-bit words that start ``stride`` bytes apart."""
    return np.ndarray(count, "<u8", data, byte_offset, (stride,))


def _pack_bits(values: np.ndarray, width: int) -> np.ndarray:
    """Pack the low ``width`` bits of each value; eight values fill exactly ``width`` bytes."""
    lanes = np.pad(values, (0, -len(values) % 8)).reshape(-1, 8)
    packed = np.zeros((len(lanes) + 1, width + 8), np.uint8)
    for lane in range(8):
        byte, bit = divmod(lane * width, 8)
        words = _view_as_uint64(packed, byte, len(lanes), width + 8)
        words |= (lanes[:, lane].astype(np.uint64) & (2**width - 1)) << bit
    return np.append(packed[:-1, :width], np.zeros(8, np.uint8))
