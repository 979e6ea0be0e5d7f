"""Test token encoding, counting and packing against the tokenizer library's output for full texts."""

import math
import random
import os
import zlib
from collections import Counter, defaultdict
from functools import cache
from pathlib import Path

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from tokenizers import Tokenizer

from stridelake.llm import jobs, packing, token_counts, tokens
from tests.helpers import assert_rows_equal, create_df


@cache
def definition(name=tokens.DEFAULT_TOKENIZER):
    return Path(os.environ["TOKENIZER_DIR"], name).read_text(encoding="utf-8")


@cache
def both_encoders(name):
    return Tokenizer.from_str(definition(name)), tokens.Encoder(definition(name))


def encode_token_ids(text, name=tokens.DEFAULT_TOKENIZER):
    return both_encoders(name)[0].encode(text, add_special_tokens=False).ids


def as_bytes(ids):
    return np.array(ids, "<u4").tobytes()


def validate_and_count_sequences(rows, capacity):
    """Assert that each sequence is contiguous from offset 0 and within capacity, and return the sequence count."""
    sequences = defaultdict(list)
    for row in rows:
        sequences[row.sequence_id].append((row.offset, row.length))
    for spans in sequences.values():
        offsets, lengths = zip(*sorted(spans))
        assert (
            list(offsets) == [0, *np.cumsum(lengths)[:-1]] and sum(lengths) <= capacity
        )
    return len(sequences)


def best_fit_decreasing(lengths, capacity):
    free_space = []
    for length in sorted(lengths, reverse=True):
        if candidates := [space for space in free_space if space >= length]:
            free_space[free_space.index(min(candidates))] -= length
        else:
            free_space.append(capacity - length)
    return len(free_space)


FRAGMENTS = [
    "<|endoftext|>",
    "<|ENDOFTEXT|>",
    "'s",
    "'LL",
    "The",
    "Éa",
    "ß",
    "ÿ",
    "İ",
    "Σ",
    "́",
    " ",
    "\x1c",
]
TEXTS = st.lists(
    st.sampled_from([*FRAGMENTS, *" \n\t.,!?7"]) | st.text(max_size=3), max_size=12
).map("".join)


@pytest.mark.parametrize(
    "name, wordwise", [(tokens.DEFAULT_TOKENIZER, True), ("byte_bpe_50k.json", False)]
)
@settings(deadline=None, max_examples=400)
@given(texts=st.lists(TEXTS, min_size=1, max_size=4))
def test_encoder_matches_tokenizer_library(name, wordwise, texts):
    encoder = both_encoders(name)[1]
    ids, offsets = encoder.encode(
        pa.array([text.encode() for text in texts], pa.binary())
    )
    assert encoder.wordwise == wordwise
    assert [ids[start:end].tolist() for start, end in zip(offsets, offsets[1:])] == [
        encode_token_ids(text, name) for text in texts
    ]


def test_histogram_truncated_totals_and_quantiles_match_reference(corpus):
    lengths = sorted(len(encode_token_ids(text)) for text in corpus.texts.values())
    histogram = token_counts.length_histogram(corpus.docs)

    def get_lengths_above(limit):
        return [length for length in lengths if length > limit]

    def sum_truncated(limit):
        return sum(min(length, limit) for length in lengths)

    count, total = len(lengths), sum(lengths)
    assert_rows_equal(
        histogram,
        [
            (
                n,
                doc_count,
                len(get_lengths_above(n)),
                sum(get_lengths_above(n)),
                sum_truncated(n),
                1 - len(get_lengths_above(n)) / count,
                count,
                total,
            )
            for n, doc_count in Counter(lengths).items()
        ],
    )
    limits = [0, 1, 2, 100, 4096, 10**9]
    quantiles = [0.0, 0.5, 0.9, 1.0]
    expected = [
        (limit, len(get_lengths_above(limit)), sum_truncated(limit))
        for limit in limits
        if lengths
    ]
    assert_rows_equal(token_counts.truncated_totals(histogram, limits), expected)
    expected = [
        (quantile, lengths[max(math.ceil(quantile * count) - 1, 0)])
        for quantile in quantiles
        if lengths
    ]
    assert_rows_equal(token_counts.length_quantiles(histogram, quantiles), expected)


def test_cache_size_does_not_affect_pieces(odd_corpus):
    expected = packing.split_into_pieces(odd_corpus.docs).collect()
    assert_rows_equal(
        packing.split_into_pieces(odd_corpus.docs, cached_words=20), expected
    )


def test_documents_round_trip_through_packed_sequences(corpus):
    pieces_by_doc = defaultdict(dict)
    for sequence in packing.pack_documents(corpus.docs, capacity=512).collect():
        assert (
            len(sequence.ids)
            == 4 * sum(piece.length for piece in sequence.pieces)
            <= 4 * 512
        )
        for piece in sequence.pieces:
            assert piece.start == 512 * piece.piece
            pieces_by_doc[piece.doc_id][piece.piece] = sequence.ids[
                4 * piece.offset : 4 * (piece.offset + piece.length)
            ]
    restored = {
        doc_id: b"".join(pieces[n] for n in range(len(pieces)))
        for doc_id, pieces in pieces_by_doc.items()
    }
    assert restored == {
        doc_id: as_bytes([*encode_token_ids(text), 1])
        for doc_id, text in corpus.texts.items()
    }


@pytest.mark.parametrize(
    "lengths",
    [
        [1] * 950,
        [34] * 301,
        [51] * 40 + [49] * 40 + [100] * 3,
        [60] * 50 + [1] * 5,
        [100],
    ],
    ids=len,
)
def test_packing_tied_lengths_matches_best_fit_decreasing(spark, lengths):
    rows = [(doc_id, 0, length, "old") for doc_id, length in enumerate(lengths)]
    pieces = create_df(
        spark, rows, "doc_id bigint, piece int, length bigint, offset string"
    ).repartition(3)
    packed = packing.pack_pieces(pieces, capacity=100).collect()
    assert sorted(row.doc_id for row in packed) == list(range(len(lengths)))
    assert validate_and_count_sequences(packed, 100) == best_fit_decreasing(
        lengths, 100
    )


def test_packing_mid_sized_pieces_is_close_to_best_fit_decreasing(spark):
    lengths = random.Random(0).choices(range(800, 2201), k=4000)
    rows = [(doc_id, 0, length) for doc_id, length in enumerate(lengths)]
    pieces = create_df(spark, rows, "doc_id bigint, piece int, length bigint")
    assert validate_and_count_sequences(
        packing.pack_pieces(pieces).collect(), 4096
    ) <= 1.01 * best_fit_decreasing(lengths, 4096)


@pytest.mark.parametrize("length", [0, 101, None])
def test_packing_rejects_invalid_piece_length(spark, length):
    with pytest.raises(ValueError):
        packing.pack_pieces(
            create_df(
                spark, [(1, 0, length)], "doc_id bigint, piece int, length bigint"
            ),
            capacity=100,
        )


def test_token_jobs_match_reference_on_sample_documents(spark, sample, sample_texts):
    ids_by_doc = {
        doc_id: [*encode_token_ids(text), 1] for doc_id, text in sample_texts.items()
    }
    histogram = jobs.count_tokens(spark, sample.folder).select("length", "documents")
    assert_rows_equal(
        histogram,
        Counter(len(token_ids) - 1 for token_ids in ids_by_doc.values()).items(),
    )

    packed = jobs.pack_sequences(spark, sample.folder).collect()
    assert sorted(row[:5] for row in packed) == sorted(
        (doc_id, start // 4096, start, len(piece), zlib.crc32(as_bytes(piece)))
        for doc_id, token_ids in ids_by_doc.items()
        for start in range(0, len(token_ids), 4096)
        for piece in [token_ids[start : start + 4096]]
    )
    assert validate_and_count_sequences(packed, 4096) <= 1.005 * best_fit_decreasing(
        [row.length for row in packed], 4096
    )
