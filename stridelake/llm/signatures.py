"""Bit-sliced Bloom signatures of documents (Goodwin et al., 2017), with one Spark row per segment of documents.

A document's signature is a Bloom filter of its terms. A term is inserted once for each of the :data:`LEVELS`
that its frequency reaches, so the signature also gives an upper bound on the term frequency. Documents whose
signatures have the same width form a *band*. A band is stored transposed: each signature bit has one bitmap over
the band's documents, called a *slice*. The AND of a few slices then gives all documents that may contain a term.
"""

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from stridelake.llm.blocks import (
    Block,
    iter_blocks,
    flatten_bytes,
    mix64,
    lengths_to_offsets,
    expand_ranges,
    iter_slices,
    extract_words,
    find_word_bounds,
    hash_words,
)

LEVELS = np.array([1, 2, 3, 6])
# ``terms`` is the segment's space-separated vocabulary, and ``holders`` is each term's document frequency.
SEGMENT_SCHEMA = (
    "doc_ids array<bigint>, lengths array<bigint>, band_sizes array<bigint>, slices array<binary>, "
    "terms binary, holders array<smallint>"
)

_SEGMENT_BYTES, _SEGMENT_DOCUMENTS = 4 << 20, 4096
_NUM_HASHES = 4
# Terms are runs of ASCII alphanumerics and non-ASCII bytes. This table lower-cases ASCII and maps the rest to spaces.
_TERM_BYTES = np.array(
    [
        byte if byte > 127 or chr(byte).isalnum() else 32
        for byte in bytes(range(256)).lower()
    ],
    "u1",
)


class Postings(NamedTuple):
    """The frequency of each of a block's distinct ``terms`` in each row, sorted by row."""

    terms: pa.Array
    row: np.ndarray
    term: np.ndarray
    count: np.ndarray

    def lengths(self, num_rows: int) -> np.ndarray:
        """Return the number of terms in each row, including duplicates."""
        return np.bincount(self.row, self.count, num_rows).astype(np.int64)


def count_terms(block: Block) -> Postings:
    """Count term frequencies over full texts, processing a very long text in slices."""
    slice_postings = [
        _count_slice(part)
        for _, part in iter_slices(block, _SEGMENT_BYTES, _TERM_BYTES == 32)
    ]
    if len(slice_postings) == 1:
        return slice_postings[0]
    encoded = pa.concat_arrays(
        [postings.terms for postings in slice_postings]
    ).dictionary_encode()
    count = np.bincount(
        encoded.indices.to_numpy(),
        np.concatenate([postings.count for postings in slice_postings]),
    ).astype(np.int64)
    return Postings(
        encoded.dictionary, np.zeros_like(count), np.arange(len(count)), count
    )


def _count_slice(block: Block) -> Postings:
    block = block._replace(data=_TERM_BYTES[block.data])
    starts, ends, offsets = find_word_bounds(block)
    encoded = extract_words(block.data, starts, ends).dictionary_encode()
    row = np.repeat(np.arange(len(offsets) - 1), np.diff(offsets))
    pairs, count = np.unique(row << 32 | encoded.indices.to_numpy(), return_counts=True)
    return Postings(encoded.dictionary, pairs >> 32, pairs & 0xFFFFFFFF, count)


def term_keys(terms: pa.Array) -> np.ndarray:
    """Return the Bloom filter hash keys, indexed by level and term."""
    data, offsets = flatten_bytes(terms)
    return mix64(
        hash_words(data, offsets[:-1], offsets[1:]) + LEVELS.astype(np.uint64)[:, None]
    )


def segments(
    bits_per_key: int, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    """Yield rows of :data:`SEGMENT_SCHEMA` for the documents that contain at least one term."""
    max_docs = _SEGMENT_DOCUMENTS
    bounded_batches = (
        batch.slice(offset, max_docs)
        for batch in batches
        for offset in range(0, len(batch), max_docs)
    )
    for block in iter_blocks(bounded_batches, _SEGMENT_BYTES):
        if len((postings := count_terms(block)).terms):
            yield _build_segment(block.ids, postings, bits_per_key)


def _build_segment(
    doc_ids: np.ndarray, postings: Postings, bits_per_key: int
) -> pa.RecordBatch:
    level_counts = np.searchsorted(LEVELS, postings.count, side="right")
    keys = term_keys(postings.terms)[
        expand_ranges(np.zeros_like(level_counts), level_counts),
        np.repeat(postings.term, level_counts),
    ]
    key_counts = np.bincount(postings.row, level_counts, len(doc_ids)).astype(np.int64)
    key_offsets = lengths_to_offsets(key_counts)
    width_bits = np.frexp(key_counts * bits_per_key)[1]

    bands, slices = [], []
    for bits in np.unique(width_bits[key_counts > 0]).tolist():
        band = np.flatnonzero(width_bits == bits)
        column = np.repeat(np.arange(len(band)), key_counts[band])
        signatures = np.zeros((1 << bits, len(band)), bool)
        for bit in _bit_positions(
            keys[expand_ranges(key_offsets[band], key_counts[band])], 1 << bits
        ):
            signatures[bit, column] = True
        bands.append(band)
        slices.append(np.packbits(signatures, axis=1).tobytes())

    order = np.concatenate(bands)
    return pa.record_batch(
        {
            "doc_ids": [doc_ids[order]],
            "lengths": [postings.lengths(len(doc_ids))[order]],
            "band_sizes": [[len(band) for band in bands]],
            "slices": [slices],
            "terms": pc.binary_join(
                pa.ListArray.from_arrays([0, len(postings.terms)], postings.terms), b" "
            ),
            "holders": [np.bincount(postings.term).astype(np.int16)],
        }
    )


def probe_signatures(
    band_sizes: list[int], slices: list[bytes], keys: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return packed bitmaps by level and term for keys from :func:`term_keys`, and each document's bit position.

    A document's bit is always set if its term frequency reaches the level. A few false positives are possible.
    """
    bitmaps, sizes = [], np.array(band_sizes)
    byte_counts = -(-sizes // 8)
    for byte_count, packed in zip(byte_counts, slices):
        band = np.frombuffer(packed, np.uint8).reshape(-1, byte_count)
        bitmaps.append(
            np.bitwise_and.reduce(
                [band.take(bit, axis=0) for bit in _bit_positions(keys, len(band))]
            )
        )
    matches = np.concatenate(bitmaps, axis=2)
    for level in range(1, len(matches)):
        matches[level] &= matches[level - 1]
    return matches, expand_ranges(8 * lengths_to_offsets(byte_counts)[:-1], sizes)


def _bit_positions(keys: np.ndarray, width: int) -> Iterator[np.ndarray]:
    """Yield the keys' bit positions for each hash function. The signature ``width`` must be a power of two."""
    base_hash = keys.view(np.int64)
    return (
        (base_hash + i * (base_hash >> 32 | 1)) & (width - 1)
        for i in range(_NUM_HASHES)
    )
