"""Language- and topic-independent text style features for a quality model."""

import numpy as np

from stridelake.llm.blocks import (
    BLOCK_BYTES,
    Block,
    mix64,
    mark_run_starts,
    iter_slices,
    find_word_bounds,
    hash_words,
)

# Unlisted ASCII bytes fall into an extra symbol class. Bytes >= 128 are treated as lowercase letters.
_BYTE_CLASSES = (
    b"abcdefghijklmnopqrstuvwxyz" + bytes(range(128, 256)),
    b"ABCDEFGHIJKLMNOPQRSTUVWXYZ",
    b"0123456789",
    b" \t\x0b\x0c\r",
    b"\n",
    b".,;:'\"()-",
    b"!?",
)
_NUM_BYTE_CLASSES = len(_BYTE_CLASSES) + 1
_BYTE_TO_CLASS = np.array(
    [
        next(
            (i for i, byte_class in enumerate(_BYTE_CLASSES) if byte in byte_class),
            len(_BYTE_CLASSES),
        )
        for byte in range(256)
    ]
)
_WORD_LENGTH_BINS = (1, 3, 6, 12, 24)
_NGRAM_SIZES = (2, 5)

NUM_FEATURES = (
    _NUM_BYTE_CLASSES**2 + (len(_WORD_LENGTH_BINS) + 1) + (len(_NGRAM_SIZES) + 1) + 1
)


def style_features(block: Block, slice_bytes: int = BLOCK_BYTES // 4) -> np.ndarray:
    """Return a row of :data:`NUM_FEATURES` features in [0, 1] for each complete document in a block.

    The features cover byte-class bigram frequencies, the word length distribution, the fractions of consecutive
    duplicate words and repeated n-grams, and a term that decreases with word count. Long documents are processed
    in slices, and only the word hashes are retained for the full text.
    """
    n_docs = len(block.offsets) - 1
    bigram_counts = 0
    length_counts = 0
    word_hashes = []
    for start, chunk in iter_slices(block, slice_bytes):
        classes = _BYTE_TO_CLASS[chunk.data]
        lengths = np.diff(chunk.offsets)
        prev_classes = np.roll(classes, 1)
        prev_classes[chunk.offsets[:-1][lengths > 0]] = _BYTE_TO_CLASS[
            block.data[start - 1] if start else ord("\n")
        ]
        bigram_counts += _count_categories(
            lengths, prev_classes * _NUM_BYTE_CLASSES + classes, _NUM_BYTE_CLASSES**2
        )
        starts, ends, offsets = find_word_bounds(chunk)
        length_counts += _count_categories(
            np.diff(offsets),
            np.searchsorted(_WORD_LENGTH_BINS, ends - starts),
            len(_WORD_LENGTH_BINS) + 1,
        )
        word_hashes.append(hash_words(chunk.data, starts, ends))

    word_counts = length_counts.sum(axis=1)
    word_hashes = np.concatenate(word_hashes)
    row_idx = np.repeat(
        np.arange(n_docs, dtype=np.min_scalar_type(n_docs)), word_counts
    )
    repetition_rates = [
        np.bincount(row_idx[~mark_run_starts(row_idx, word_hashes)], minlength=n_docs)
        / np.maximum(word_counts, 1)
    ]
    for width in _NGRAM_SIZES:
        repetition_rates.append(
            _count_repeated_ngrams(word_hashes, row_idx, n_docs, width, slice_bytes)
            / np.maximum(word_counts - width + 1, 1)
        )
    features = [
        np.sqrt(_shares(bigram_counts)),
        _shares(length_counts),
        *repetition_rates,
        1 / np.sqrt(1 + word_counts),
    ]
    return np.column_stack(features).astype(np.float32)


def _count_repeated_ngrams(
    word_hashes: np.ndarray,
    row_idx: np.ndarray,
    n_docs: int,
    width: int,
    chunk_size: int,
) -> np.ndarray:
    """Count, per document, the n-grams of ``width`` words that occurred earlier in the same document."""
    ngram_keys = np.empty(len(word_hashes), np.uint64)
    n_ngrams = 0
    row_bits = np.uint64(n_docs.bit_length())
    for start in range(0, len(word_hashes) - width + 1, chunk_size):
        end = min(start + chunk_size, len(word_hashes) - width + 1)
        ngram_hashes = np.uint64(0)
        for offset in range(width):
            ngram_hashes = mix64(
                ngram_hashes + word_hashes[start + offset : end + offset]
            )
        valid_keys = (ngram_hashes << row_bits | row_idx[start:end])[
            row_idx[start:end] == row_idx[start + width - 1 : end + width - 1]
        ]
        ngram_keys[n_ngrams : n_ngrams + len(valid_keys)] = valid_keys
        n_ngrams += len(valid_keys)
    ngram_keys = ngram_keys[:n_ngrams]
    ngram_keys.sort()
    is_duplicate = ~mark_run_starts(ngram_keys)
    ngram_keys &= (np.uint64(1) << row_bits) - np.uint64(1)
    return np.bincount(ngram_keys.view(np.int64)[is_duplicate], minlength=n_docs)


def _count_categories(
    lengths: np.ndarray, category_ids: np.ndarray, n_categories: int
) -> np.ndarray:
    """Count the occurrences of each category in consecutive segments of the given lengths."""
    flat_idx = np.repeat(np.arange(len(lengths)) * n_categories, lengths) + category_ids
    return np.bincount(flat_idx, minlength=len(lengths) * n_categories).reshape(
        -1, n_categories
    )


def _shares(counts: np.ndarray) -> np.ndarray:
    return counts / np.maximum(counts.sum(axis=1, keepdims=True), 1)
