"""Canonical, length-limited Huffman codes, written in blocks that can be decoded independently."""

from __future__ import annotations

from functools import cached_property

import numpy as np

# A code plus its offset of up to seven bits within its first byte must fit in the decoder's 32-bit window.
MAX_CODE_BITS = 25


def code_lengths(counts: np.ndarray, max_bits: int) -> np.ndarray:
    """Compute optimal prefix code lengths of at most ``max_bits``. Unused symbols get length 0.

    Uses package-merge (Larmore and Hirschberg, "A fast algorithm for optimal length-limited Huffman codes", 1990).
    When frequencies tie, the higher-numbered symbol never gets the longer code.
    """
    used_symbols = np.flatnonzero(counts)
    if not 1 <= max_bits <= MAX_CODE_BITS or len(used_symbols) > 1 << max_bits:
        raise ValueError(
            f"{len(used_symbols)} symbols can't have codes of up to {max_bits} bits"
        )
    sorted_symbols = used_symbols[np.argsort(counts[used_symbols], kind="stable")]
    levels, packages = [], np.empty(0, np.int64)
    for _ in range(max_bits):
        weights = np.concatenate([counts[sorted_symbols], packages])
        order = np.argsort(weights, kind="stable")
        levels.append(order < len(used_symbols))
        packages = weights[order][: len(order) // 2 * 2].reshape(-1, 2).sum(axis=1)

    lengths = np.zeros(len(counts), np.uint8)
    num_selected = max(2 * len(used_symbols) - 2, len(used_symbols))
    for is_symbol in reversed(levels):
        num_symbols = np.count_nonzero(is_symbol[:num_selected])
        lengths[sorted_symbols[:num_symbols]] += 1
        num_selected = 2 * (num_selected - num_symbols)
    return lengths


class HuffmanCode:
    """A canonical Huffman code for the given lengths. Codes are assigned by length, then symbol, and are MSB-first."""

    def __init__(self, lengths: np.ndarray, block_size: int):
        self.lengths = np.asarray(lengths, np.uint8)
        self.block_size = block_size
        self._longest = int(self.lengths.max(initial=1))
        used_symbols = np.flatnonzero(self.lengths)
        self._in_order = used_symbols[
            np.argsort(self.lengths[used_symbols], kind="stable")
        ]
        # Lookup table entries per code: the number of maximum-length bit patterns with that code as a prefix.
        self._spans = 1 << (
            self._longest - self.lengths[self._in_order].astype(np.int64)
        )

    @cached_property
    def _codes(self) -> np.ndarray:
        """Each symbol's code, left-aligned in a 64-bit integer."""
        codes = np.zeros(len(self.lengths), np.uint64)
        codes[self._in_order] = np.cumsum(self._spans) - self._spans
        return codes << np.uint64(64 - self._longest)

    @cached_property
    def _table(self) -> np.ndarray:
        """Lookup table from each maximum-length bit pattern to the symbol whose code is its prefix."""
        return np.repeat(self._in_order.astype(np.uint32), self._spans)

    def encode(self, symbols: np.ndarray) -> tuple[bytes, np.ndarray]:
        """Encode one or more symbols, returning the packed bitstream and the checkpoints (each block's bit offset)."""
        lengths = self.lengths.take(symbols)
        if not lengths.all():
            raise ValueError("a symbol has no code")
        ends = np.cumsum(lengths, dtype=np.uint64)
        starts = ends - lengths
        # Sum the codes by the 32-bit word they start in, and carry overflow bits into the next word.
        word_indices = starts >> np.uint64(5)
        group_starts = np.flatnonzero(
            np.concatenate([[True], word_indices[1:] != word_indices[:-1]])
        )
        sums = np.add.reduceat(
            self._codes.take(symbols) >> (starts & np.uint64(31)), group_starts
        )
        words = np.append(sums >> np.uint64(32), np.uint64(0)).astype(np.uint32)
        words[1:] |= sums.astype(np.uint32)
        return words.astype(">u4").tobytes()[: (int(ends[-1]) + 7) // 8], starts[
            :: self.block_size
        ].astype(np.int64)

    def decode(
        self, bitstream: bytes, checkpoints: np.ndarray, count: int
    ) -> np.ndarray:
        """Decode the first ``count`` symbols of the blocks at ``checkpoints``, which may be any subset of the blocks.

        Decoding is vectorized across blocks, with one table lookup per block at each step.
        """
        windows = np.ndarray(
            len(bitstream), ">u4", bitstream + bytes(3), strides=1
        ).astype(np.int64)
        positions = np.array(checkpoints, np.int64)
        symbols = np.empty((min(self.block_size, count), len(positions)), np.uint32)
        for step_symbols in symbols:
            lookahead = windows.take(positions >> 3, mode="clip") >> (
                32 - self._longest - (positions & 7)
            )
            step_symbols[:] = self._table.take(
                lookahead & ((1 << self._longest) - 1), mode="clip"
            )
            positions += self.lengths.take(step_symbols)
        return symbols.T.ravel()[:count]
