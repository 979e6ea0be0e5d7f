"""Test both substring deduplication operators against brute-force reference implementations."""

import inspect
import os
import random
from functools import partial
from hashlib import sha256
from itertools import groupby

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from stridelake.llm import induced_sorting, jobs, repeats, substring_dedup, suffix_dedup
from stridelake.llm.blocks import iter_blocks
from stridelake.llm.disk_queue import DiskQueue, ScratchAllocator
from stridelake.llm.parcels import BucketShuffle
from tests.helpers import assert_rows_equal
from tests.llm.corpora import documents, generate_text, measure_peak_memory, split_words


def remove_repeated_words(texts, width=20):
    seen = set()
    for doc_id, text in sorted(texts.items()):
        words, covered = split_words(text), set()
        for pos in range(len(words) - width + 1):
            if (window := tuple(words[pos : pos + width])) in seen:
                covered.update(range(pos, pos + width))
            seen.add(window)
        yield doc_id, len(words), len(covered), " ".join(
            word for pos, word in enumerate(words) if pos not in covered
        )


def remove_repeated_bytes(texts, width=50):
    seen = set()
    for doc_id, text in sorted(texts.items()):
        data = text.encode()
        windows, covered = [
            data[pos : pos + width] for pos in range(len(data) - width + 1)
        ], np.zeros(len(data), bool)
        for pos, window in enumerate(windows):
            if window in seen:
                covered[pos : pos + width] = True
        seen.update(windows)
        runs = [
            list(run)
            for is_duplicate, run in groupby(range(len(data)), covered.__getitem__)
            if is_duplicate
        ]
        spans = [{"start": run[0], "end": run[-1] + 1} for run in runs]
        yield doc_id, len(data), int(covered.sum()), spans, np.frombuffer(
            data, np.uint8
        )[~covered].tobytes()


def generate_near_duplicates(count):
    """Yield texts where two thirds are edited copies of one original and the rest use a very small vocabulary."""
    rng = random.Random(5)
    original = generate_text("original", 90).split()
    for i in range(count):
        edited = list(original) if i % 3 else rng.choices(["aa", "b", "aa b"], k=60)
        edited[rng.randrange(len(edited))] = str(rng.randrange(40))
        yield " ".join(edited)


def test_word_dedup_handles_edge_cases(corpus):
    assert_rows_equal(
        substring_dedup.remove_repeated_windows(corpus.docs),
        remove_repeated_words(corpus.texts),
    )


def test_byte_dedup_handles_edge_cases(corpus):
    assert_rows_equal(
        suffix_dedup.remove_repeated_bytes(corpus.docs),
        remove_repeated_bytes(corpus.texts),
    )


def test_word_dedup_handles_skewed_anchors_and_oversized_shards(spark):
    texts = dict(enumerate(generate_near_duplicates(150)))
    result = substring_dedup.remove_repeated_windows(
        documents(spark, texts), window_words=12, shard_bytes=300
    )
    assert_rows_equal(result, remove_repeated_words(texts, 12))


def test_byte_dedup_handles_oversized_shards_and_disk_spill(spark):
    texts = dict(enumerate(generate_near_duplicates(150)))
    result = suffix_dedup.remove_repeated_bytes(
        documents(spark, texts), 31, shard_bytes=40, memory_bytes=1000
    )
    assert_rows_equal(result, remove_repeated_bytes(texts, 31))


def test_multi_stage_anchor_shuffle_finds_same_duplicates(spark, monkeypatch):
    monkeypatch.setattr(repeats, "_FAN_OUT", 5)
    texts = dict(enumerate(generate_near_duplicates(60)))
    assert_rows_equal(
        substring_dedup.remove_repeated_windows(documents(spark, texts)),
        remove_repeated_words(texts),
    )
    assert_rows_equal(
        suffix_dedup.remove_repeated_bytes(documents(spark, texts)),
        remove_repeated_bytes(texts),
    )


def test_dedup_jobs_match_reference_on_sample_documents(spark, sample, sample_texts):
    expected = [
        (*row[:3], sha256(row[3].encode()).hexdigest())
        for row in remove_repeated_words(sample_texts)
    ]
    assert_rows_equal(jobs.dedup_word_windows(spark, sample.folder), expected)
    expected = [
        (*row[:3], len(row[3]), sha256(row[4]).hexdigest())
        for row in remove_repeated_bytes(sample_texts)
    ]
    assert_rows_equal(jobs.dedup_byte_strings(spark, sample.folder), expected)


@pytest.mark.parametrize("vocabulary", [1, 2, 3, 1000])
@pytest.mark.parametrize("width", [1, 7, 20])
def test_window_anchor_is_independent_of_context(vocabulary, width):
    rng = random.Random(vocabulary)
    methods = [
        substring_dedup.Recompression(width, 0, 0),
        suffix_dedup.SuffixArrays(2 * width, 0, 0, ScratchAllocator(0)),
    ]

    def generate_words(count):
        words = (chr(0x4E00 + rng.randrange(vocabulary)) for _ in range(count))
        return "".join(f"{word} " * rng.choice([1, 1, 3]) for word in words)

    passage = generate_words(40)
    texts = [
        (
            generate_words(rng.randrange(9))
            + passage
            + generate_words(rng.randrange(9))
        ).encode()
        for _ in range(30)
    ]
    (block,) = iter_blocks([pa.record_batch({"text": texts})])
    for method, step, size in zip(methods, (4, 1), (4 * width - 1, 2 * width)):
        anchor_by_window, window_count = {}, 0
        for key, start, end in zip(*method.anchors(block)):
            windows = [
                block.data[pos : pos + size].tobytes()
                for pos in range(start, end - size + 1, step)
            ]
            assert all(
                anchor_by_window.setdefault(window, key) == key for window in windows
            )
            assert len(set(windows)) == len(windows) or "start" not in method.order
            window_count += len(windows)
        assert window_count == sum(
            len(range(0, len(text) - size + 1, step)) for text in texts
        )


@pytest.mark.parametrize("period", range(1, 19))
def test_periodic_text_has_duplicate_anchor_keys(period):
    texts = [
        " ".join(f"w{seed}.{n % period}" for n in range(20 + period)).encode()
        for seed in range(50)
    ]
    for block in iter_blocks([pa.record_batch({"text": texts})], size=1):
        keys = substring_dedup.Recompression(20, 0, 0).anchors(block).key
        assert len(set(keys)) < len(keys)


def test_recompression_reduces_symbol_count():
    symbol_ids = np.random.default_rng(0).integers(0, 2**64, 5000, np.uint64)
    sizes = [len(symbols.name) for symbols in substring_dedup.recompress(symbol_ids, 5)]
    assert sizes == sorted(sizes, reverse=True) and sizes[-1] < 5000 / 3


@settings(deadline=None, max_examples=150)
@given(
    st.lists(
        st.sampled_from([[0], [1], [2], [0, 1], [0, 0, 0], [0, 1, 0, 2]]),
        min_size=1,
        max_size=14,
    )
)
def test_verify_repeats_matches_direct_comparison(parts):
    symbol_ids = sum(parts, []) * 2
    cases = [
        (a, b, n)
        for a in range(len(symbol_ids))
        for b in range(a + 1)
        for n in range(1, len(symbol_ids) - a + 1)
    ]
    is_repeat = substring_dedup.verify_repeats(np.array(symbol_ids), *np.array(cases).T)
    assert is_repeat.tolist() == [
        symbol_ids[a : a + n] == symbol_ids[b : b + n] for a, b, n in cases
    ]


def test_symbol_verification_rejects_hash_collisions(monkeypatch):
    original_hashes = substring_dedup._window_hashes
    monkeypatch.setattr(
        substring_dedup,
        "_window_hashes",
        lambda *args: original_hashes(*args) % np.uint64(99 ** args[2]),
    )
    texts = [b"a b c d e f", b"x b c d e y", b"a b d c e f"]
    shard = iter_blocks(
        [pa.record_batch({"doc_id": [1, 2, 3], "start": [0, 100, 0], "text": texts})]
    )
    (matches,) = substring_dedup.Recompression(3, 0, 0).match(shard)
    assert matches.to_pylist() == [{"doc_id": 2, "start": 102, "end": 109}]


def test_detects_duplicates_across_slice_boundaries(spark):
    long_text = generate_text("long", 120_000)
    texts = {
        1: long_text,
        2: f"{generate_text(2, 77)} {long_text} {generate_text(3, 9)}",
        3: generate_text(4, 30).replace("\n", " " * 300_000),
    }
    texts |= {
        4: generate_text(4, 30),
        5: long_text[262_000:262_300],
        6: long_text[524_200:524_400],
    }
    assert_rows_equal(
        substring_dedup.remove_repeated_windows(documents(spark, texts)),
        remove_repeated_words(texts),
    )
    assert_rows_equal(
        suffix_dedup.remove_repeated_bytes(documents(spark, texts)),
        remove_repeated_bytes(texts),
    )


@pytest.mark.parametrize("operator", [substring_dedup, suffix_dedup])
def test_peak_memory_is_bounded_for_very_long_text(operator):
    methods = substring_dedup.Recompression(20, 0, 0), suffix_dedup.SuffixArrays(
        50, 0, 0, ScratchAllocator(0)
    )
    text = (
        np.random.default_rng(0)
        .choice(np.frombuffer(b"abcdefghij  ", np.uint8), 32 << 20)
        .tobytes()
    )
    batch = pa.record_batch(
        {"doc_id": [1], "text": [text], "starts": [[9, 900]], "ends": [[500, 2000]]}
    )
    anchors = repeats._partition_anchors(
        methods[operator is suffix_dedup],
        BucketShuffle(repeats._FIELDS, 64, 64),
        [batch],
    )
    for step in (anchors, operator._without_repeats([batch])):
        assert measure_peak_memory(partial(sum, map(len, step)))[1] < 4 * len(text)


def test_default_suffix_sort_recurses_and_spills_queues_to_disk(monkeypatch):
    text = np.frombuffer(
        " ".join(
            [*generate_near_duplicates(300), "la " * 200, generate_text(1, 9000)]
        ).encode(),
        np.uint8,
    )
    original_on_disk = ScratchAllocator.on_disk
    queues = []
    monkeypatch.setattr(
        ScratchAllocator,
        "on_disk",
        lambda *args: queues.append(original_on_disk(*args)) or queues[-1],
    )
    scratch = ScratchAllocator(
        inspect.signature(suffix_dedup.remove_repeated_bytes)
        .parameters["memory_bytes"]
        .default
    )
    order = np.concatenate(
        [
            position
            for position, _ in induced_sorting.iter_sorted_suffixes(text, scratch, 50)
        ]
    )[::-1]
    assert len({len(queue) for queue in queues}) >= 4 and all(
        queue.any() for queue in queues
    )
    rank = np.append(np.argsort(order), -1)
    assert (
        len(set(order)) == len(text)
        and (np.diff(text[order].astype(int) << 32 | rank[order + 1] + 1) > 0).all()
    )


@pytest.mark.parametrize("memory_bytes", [64, 1000, 10**6])
@settings(deadline=None, max_examples=60)
@given(
    st.lists(
        st.sampled_from([b"a", b"b", b"ab", b"abaab", b"\x00", b"\xff"])
        | st.binary(max_size=3),
        max_size=90,
    )
)
def test_suffix_order_and_lcp_match_reference(memory_bytes, parts):
    text = b"".join(parts) * 2
    batches = list(
        induced_sorting.iter_sorted_suffixes(
            np.frombuffer(text, np.uint8), ScratchAllocator(memory_bytes), 20
        )
    )
    order = sorted(range(len(text)), key=lambda pos: text[pos:], reverse=True)
    lcp_lengths = [
        len(os.path.commonprefix([text[a : a + 20], text[b : b + 20]]))
        for a, b in zip(order, order[1:])
    ]
    assert [pair for batch in batches for pair in zip(*batch)] == list(
        zip(order, [0, *lcp_lengths])
    )


@pytest.mark.parametrize("seed", range(6))
def test_suffix_sort_handles_symbol_runs_spanning_chunks(monkeypatch, seed):
    monkeypatch.setattr(induced_sorting, "_CHUNK", 50)
    rng = random.Random(seed)
    patterns = [bytes(rng.choices(b"abcd", k=rng.randint(1, 9))) for _ in range(12)]
    text = b"".join(
        rng.choice(patterns) * rng.choice([1, 1, 2, 5, 40]) for _ in range(150)
    )
    batches = induced_sorting.iter_sorted_suffixes(
        np.frombuffer(text, np.uint8), ScratchAllocator(10**6), 20
    )
    expected = sorted(range(len(text)), key=lambda pos: text[pos:], reverse=True)
    assert np.concatenate([position for position, _ in batches]).tolist() == expected


def test_disk_queue_stays_sorted_when_exceeding_memory_limit():
    keys = np.random.default_rng(1).integers(0, 5000, 200_000)
    queue = DiskQueue(ScratchAllocator(memory_bytes=4096), len(keys))
    popped = []
    for start in range(0, len(keys), 1000):
        queue.push(keys[start : start + 1000], np.arange(start, start + 1000))
    while len(rows := queue.peek(len(keys))):
        assert len(rows) < len(keys) / 5
        popped.append(rows)
        queue.pop(len(rows))
    popped_keys, values = np.concatenate(popped).T
    assert (
        (popped_keys == np.sort(keys)).all()
        and (keys[values] == popped_keys).all()
        and len(set(values)) == len(keys)
    )
