import random
from itertools import combinations

import numpy as np
import pyarrow as pa
import pytest
import xxhash

from stridelake.llm import golay, jobs, simhash_dedup
from tests.helpers import assert_rows_equal, create_df
from tests.llm.corpora import lower_ascii, split_words


def compute_simhash(text):
    words = split_words(lower_ascii(text))
    shingles = (
        [" ".join(words[pos : pos + 3]) for pos in range(max(len(words) - 2, 1))]
        if words
        else []
    )
    hashes = np.array(
        [xxhash.xxh64_intdigest(shingle.encode(), 42) for shingle in shingles],
        np.uint64,
    )
    return sum(
        1 << bit
        for bit in range(64)
        if 2 * (hashes >> np.uint64(bit) & np.uint64(1)).sum() > len(hashes)
    )


def to_signed_int64(bits):
    return bits - (bits >> 63 << 64)


def find_components(fingerprints, distance=3):
    edges = [
        (a, b)
        for a, b in combinations(fingerprints, 2)
        if (fingerprints[a] ^ fingerprints[b]).bit_count() <= distance
    ]
    labels = {doc_id: doc_id for doc_id in fingerprints}
    while unmerged_edges := [(a, b) for a, b in edges if labels[a] != labels[b]]:
        for a, b in unmerged_edges:
            labels[a] = labels[b] = min(labels[a], labels[b])
    return labels


def test_words_within_two_bits_share_a_codeword():
    words = np.random.default_rng(1).integers(0, 1 << 23, 200)

    def get_codeword_sets(values):
        position, index = golay.find_nearby_codewords(values)
        return [set(index[position == i]) for i in range(len(values))]

    original_sets = get_codeword_sets(words)
    assert {len(codewords) for codewords in original_sets} == {1, 6}
    for a, b in combinations(range(23), 2):
        assert all(
            x & y
            for x, y in zip(original_sets, get_codeword_sets(words ^ (1 << a | 1 << b)))
        )


def test_fingerprints_within_three_bits_share_a_key():
    flip_masks = [
        sum(1 << bit for bit in bits)
        for count in range(4)
        for bits in combinations(range(64), count)
    ]
    flip_masks = np.array(flip_masks, np.uint64).view(np.int64)
    for original in np.random.default_rng(2).integers(-(2**63), 2**63, 5):
        shares_key = np.zeros(len(flip_masks), bool)
        for layout_index, layout in enumerate(golay.build_layouts(3)):
            position, keys = golay.compute_fuzzy_keys(
                original ^ flip_masks, layout, layout_index
            )
            shares_key[position[np.isin(keys, keys[position == 0])]] = True
        assert shares_key.all()


def test_builds_at_most_eight_layouts_with_two_exact_blocks_each():
    assert len(golay.build_layouts(3)) <= 8 and all(
        len(layout.exact) == 2 for layout in golay.build_layouts(3)
    )


def test_near_duplicate_grouping_handles_edge_cases(corpus):
    fingerprints = {
        doc_id: compute_simhash(text) for doc_id, text in corpus.texts.items()
    }
    expected = [
        (doc_id, to_signed_int64(fingerprints[doc_id]), label)
        for doc_id, label in find_components(fingerprints).items()
    ]
    assert_rows_equal(simhash_dedup.near_duplicate_groups(corpus.docs), expected)


@pytest.mark.parametrize("distance", [3, 5])
def test_components_match_reference_with_hot_keys_and_long_chains(spark, distance):
    rng = random.Random(3)

    def flip_bits(bits, count, bit_width=64):
        return bits ^ sum(1 << bit for bit in rng.sample(range(bit_width), count))

    values = [
        flip_bits(0xFEDCBA9876543210, rng.randint(2, 7), bit_width=30)
        for _ in range(300)
    ]
    values.append(rng.getrandbits(64))
    for _ in range(200):
        values.append(flip_bits(values[-1], distance + (rng.random() < 0.05)))
    rng.shuffle(values)
    fingerprints = dict(enumerate(values))
    df = create_df(
        spark,
        [(n, to_signed_int64(bits)) for n, bits in fingerprints.items()],
        "doc_id bigint, fingerprint bigint",
    )
    result = simhash_dedup.group_fingerprints(df, distance, tile_size=16)
    assert_rows_equal(
        result.select("doc_id", "component_id"),
        find_components(fingerprints, distance).items(),
    )


def test_tiles_cover_all_pairs_when_key_is_salted_in_only_one_batch(spark):
    layouts = golay.build_layouts(3)[:1]
    non_key_block = next(
        block
        for block in range(6)
        if block // 2 != layouts[0].segment and block not in layouts[0].exact
    )
    nodes = np.arange(60)
    batch = pa.record_batch(
        {"fingerprint": nodes << golay.BLOCK_BOUNDS[non_key_block], "node": nodes}
    )
    keyed = pa.Table.from_batches(
        simhash_dedup._explode_keys(layouts, [batch[:50], batch[50:59], batch[59:]])
    )
    assert len(keyed["key"].unique()) == 1 and keyed["salt"].null_count == 11

    tiles = simhash_dedup._build_tiles(
        spark.createDataFrame(keyed), tile_size=12
    ).collect()
    pairs = {
        frozenset((a.node, b.node))
        for left, right in tiles
        for a in left
        for b in right
    }
    assert (
        pairs >= set(map(frozenset, combinations(range(60), 2)))
        and max(len(tile.left) for tile in tiles) < 30
    )


def test_near_duplicate_job_matches_reference_on_sample_documents(
    spark, sample, sample_texts
):
    fingerprints = {
        doc_id: compute_simhash(text) for doc_id, text in sample_texts.items()
    }
    expected = [
        (doc_id, f"{fingerprints[doc_id]:016x}", label)
        for doc_id, label in find_components(fingerprints).items()
    ]
    assert_rows_equal(jobs.group_near_duplicates(spark, sample.folder), expected)
