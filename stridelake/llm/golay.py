"""Fuzzy keys for 64-bit fingerprints, based on the binary Golay code.

The Golay code is a perfect code: every 23-bit word is within 3 bits of exactly one of its 4,096 codewords. Two words
that differ in at most 2 bits are both within 1 bit of some third word, and so within 4 bits of that word's
codeword. The one or six codewords within 4 bits of a word can therefore serve as keys that nearby words share.

A codeword carries only 12 bits, far too few to keep buckets small in a large corpus, so a key also includes
some fingerprint blocks that must match exactly. By the pigeonhole principle a few such layouts suffice: wherever
the differing bits fall, one layout has none in its exact-match blocks and at most two in its segment.
"""

from itertools import combinations, combinations_with_replacement
from typing import NamedTuple

import numpy as np

# The generator polynomial of the (23, 12) Golay code.
GENERATOR = 0b110001110101
WORD_BITS = 23
INDEX_BITS = 12
TOLERATED_ERRORS = 2
# Bit boundaries of the six fingerprint blocks. Segment s consists of blocks 2s and 2s + 1.
BLOCK_BOUNDS = (0, 11, 22, 33, 43, 54, 64)
MAX_DISTANCE = 8

_CHECK_BITS = WORD_BITS - INDEX_BITS
_BLOCKS = range(len(BLOCK_BOUNDS) - 1)


class KeyLayout(NamedTuple):
    """The segment to decode for a key, and the blocks that must match exactly."""

    segment: int
    exact: tuple[int, ...]

    def finds(self, error_blocks: tuple[int, ...]) -> bool:
        """Return whether two fingerprints are guaranteed to share a key, given the block of each differing bit."""
        segment_errors = sum(block // 2 == self.segment for block in error_blocks)
        return segment_errors <= TOLERATED_ERRORS and not set(error_blocks) & set(
            self.exact
        )


def build_layouts(max_distance: int) -> list[KeyLayout]:
    """Greedily select layouts covering all pairs within ``max_distance``, with as many exact blocks as possible."""
    if not 0 <= max_distance <= MAX_DISTANCE:
        raise ValueError(f"max_distance must be 0 to {MAX_DISTANCE}.")
    for num_exact_blocks in (4, 3, 2, 1, 0):
        candidates = [
            KeyLayout(segment, exact)
            for segment in range(3)
            for exact in combinations(
                [block for block in _BLOCKS if block // 2 != segment], num_exact_blocks
            )
        ]
        uncovered, selected = (
            set(combinations_with_replacement(_BLOCKS, max_distance)),
            [],
        )
        while uncovered and candidates:
            selected.append(
                max(candidates, key=lambda layout: sum(map(layout.finds, uncovered)))
            )
            candidates.remove(selected[-1])
            uncovered = {
                error_blocks
                for error_blocks in uncovered
                if not selected[-1].finds(error_blocks)
            }
        if not uncovered:
            break
    return selected


def compute_syndromes(words: np.ndarray) -> np.ndarray:
    """Return each word's remainder modulo the generator polynomial, which is 0 for codewords."""
    for shift in reversed(range(INDEX_BITS)):
        words = words ^ (words >> (shift + _CHECK_BITS) & 1) * (GENERATOR << shift)
    return words


def _build_error_table() -> np.ndarray:
    """Map each syndrome to its error patterns of at most 4 bits, padded to six entries with -1."""
    patterns = np.array(
        [
            sum(1 << bit for bit in bits)
            for n in range(5)
            for bits in combinations(range(WORD_BITS), n)
        ]
    )
    syndrome = compute_syndromes(patterns)
    order = np.argsort(syndrome, kind="stable")
    syndrome = syndrome[order]
    table = np.full((1 << _CHECK_BITS, 6), -1, np.int32)
    table[syndrome, np.arange(len(order)) - np.searchsorted(syndrome, syndrome)] = (
        patterns[order]
    )
    return table


_ERROR_PATTERNS = _build_error_table()


def find_nearby_codewords(words: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Return the word's position and the 12-bit codeword index for each codeword within 4 bits of an input word."""
    errors = _ERROR_PATTERNS[compute_syndromes(words)]
    position, pattern_index = np.nonzero(errors >= 0)
    return position, (words[position] ^ errors[position, pattern_index]) >> _CHECK_BITS


def compute_fuzzy_keys(
    fingerprints: np.ndarray, layout: KeyLayout, layout_id: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return parallel arrays of fingerprint positions and their keys. ``layout_id`` distinguishes layouts."""
    start_bit = BLOCK_BOUNDS[2 * layout.segment]
    end_bit = BLOCK_BOUNDS[2 * layout.segment + 2]
    position, codeword_index = find_nearby_codewords(
        fingerprints >> start_bit & (1 << end_bit - start_bit) - 1
    )
    exact_mask = sum(
        (1 << BLOCK_BOUNDS[block + 1]) - (1 << BLOCK_BOUNDS[block])
        for block in layout.exact
    )
    exact_bits = fingerprints[position] & np.uint64(exact_mask).view(np.int64)
    return (
        position,
        exact_bits | (layout_id << INDEX_BITS | codeword_index) << start_bit,
    )
