"""Near-duplicate detection by SimHash fingerprints and Golay-code fuzzy hashing.

Fingerprints are deduplicated first. Each then gets a few dozen join keys (see :mod:`.golay`), such that any two
within the maximum Hamming distance share one. Fingerprints that share a key are joined and their distance verified.
"""

from collections.abc import Iterator
from functools import partial, reduce

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    ceil,
    col,
    collect_list,
    concat_ws,
    explode,
    explode_outer,
    expr,
    get,
    greatest,
    inline,
    lit,
    pmod,
    sequence,
    shiftleft,
    shiftright,
    shiftrightunsigned,
    size,
    struct,
    when,
    xxhash64,
)

from stridelake.llm import golay
from stridelake.llm.blocks import iter_chunk_ranges, expand_ranges
from stridelake.llm.corpus import (
    lower_ascii,
    select_texts,
    exclude_documents,
    split_words,
)
from stridelake.operators.components import (
    EDGE_SCHEMA,
    EDGES_PER_CHUNK,
    contract_to_stars,
    to_edge_batch,
    with_component,
)
from stridelake.operators.keyed import salted_join, lookup
from stridelake.session import materialize

_PAIRS_PER_CHUNK = 500_000
_HOT_KEY_THRESHOLD = 16
_KEYED_SCHEMA = (
    "key bigint, salt bigint, common boolean, fingerprint bigint, node bigint"
)


def compute_fingerprints(docs: DataFrame, shingle_words: int = 3) -> DataFrame:
    """Return each ``doc_id`` and its ``fingerprint``: the bits set in over half of its shingles' XXH64 hashes.

    Shingles are space-joined word n-grams with A to Z lower-cased, including duplicates. A text with fewer than
    ``shingle_words`` words is a single shingle, and a text without words has the fingerprint 0.
    """
    words, start = col("words"), col("start")
    starts = explode_outer(
        sequence(lit(0), greatest(size(words) - shingle_words, lit(0)))
    )
    shingle = concat_ws(
        " ", *(get(words, start + offset) for offset in range(shingle_words))
    )
    hashes_df = (
        select_texts(docs)
        .select("doc_id", split_words(lower_ascii(col("text"))).alias("words"))
        .select("doc_id", "words", starts.alias("start"))
        .select(
            "doc_id",
            when(size(words) > 0, xxhash64(shingle)).otherwise(0).alias("hash"),
        )
    )
    return hashes_df.groupBy("doc_id").agg(
        simhash_agg(col("hash")).alias("fingerprint")
    )


def near_duplicate_groups(
    docs: DataFrame, shingle_words: int = 3, max_distance: int = 3, tile_size: int = 256
) -> DataFrame:
    """Return ``doc_id``, ``fingerprint`` and ``component_id`` for each document.

    Documents are connected if their fingerprints differ in at most ``max_distance`` bits, and ``component_id`` is
    the smallest id in the connected component. Null and empty texts are matched like any other. Rows with a null id
    are dropped, and duplicate ids keep the maximum text value. Other columns are ignored, and empty input returns
    no rows.
    """
    return group_fingerprints(
        compute_fingerprints(docs, shingle_words), max_distance, tile_size
    )


def drop_near_duplicates(
    docs: DataFrame, shingle_words: int = 3, max_distance: int = 3
) -> DataFrame:
    """Keep the document with the smallest id in each near-duplicate group, preserving all columns."""
    return exclude_documents(
        docs,
        near_duplicate_groups(docs, shingle_words, max_distance).filter(
            "doc_id != component_id"
        ),
    )


def group_fingerprints(
    fingerprints_df: DataFrame, max_distance: int = 3, tile_size: int = 256
) -> DataFrame:
    """Add ``component_id`` to rows with a unique ``doc_id`` and a ``fingerprint``.

    There are no false negatives. A key with more than ``tile_size`` fingerprints is compared in tiles of about that
    width, distributed across all tasks, and each task emits a spanning forest instead of every matching pair.
    """
    layouts = golay.build_layouts(max_distance)
    fingerprints_df = materialize(fingerprints_df)
    # Each row explodes into dozens of keys, which Spark does not account for when it coalesces small partitions.
    num_partitions = int(
        fingerprints_df.sparkSession.conf.get("spark.sql.shuffle.partitions")
    )
    distinct_df = materialize(
        fingerprints_df.groupBy("fingerprint")
        .agg(F.min("doc_id").alias("node"))
        .repartition(num_partitions, "node")
    )
    keyed_df = distinct_df.mapInArrow(partial(_explode_keys, layouts), _KEYED_SCHEMA)
    edges_df = _build_tiles(keyed_df, tile_size).mapInArrow(
        partial(_verify_candidate_pairs, max_distance), EDGE_SCHEMA
    )
    # Two Python steps in one task would each hold a worker process, and its memory, for the executor's lifetime.
    components_df = with_component(
        distinct_df, "node", materialize(edges_df), "component_id"
    )
    grouped_df = salted_join(
        components_df, fingerprints_df, ["fingerprint"], spread_by="doc_id"
    )
    return grouped_df.select("doc_id", "fingerprint", "component_id")


def simhash_agg(hashes: Column) -> Column:
    """Aggregate hashes into a SimHash. Each of the 32 sums packs two bit counters, one in each half of a long."""
    bits = []
    for low_bit in range(32):
        counts = F.sum(shiftrightunsigned(hashes, low_bit).bitwiseAND(1 << 32 | 1))
        for bit, count in (
            (low_bit, counts.bitwiseAND(0xFFFFFFFF)),
            (low_bit + 32, shiftright(counts, 32)),
        ):
            bits.append(shiftleft((2 * count > F.count("*")).cast("long"), bit))
    return reduce(Column.bitwiseOR, bits)


def _explode_keys(
    layouts: list[golay.KeyLayout], batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    """Yield one row per fingerprint and key. Keys that are ``common`` in a batch get a ``salt`` to avoid skew."""
    for batch in batches:
        fingerprints = batch["fingerprint"].to_numpy()
        nodes = batch["node"].to_numpy()
        for layout_index, layout in enumerate(layouts):
            row_indices, keys = golay.compute_fuzzy_keys(
                fingerprints, layout, layout_index
            )
            _, first_indices, group_ids, key_counts = np.unique_all(keys)
            is_common = key_counts[group_ids] > _HOT_KEY_THRESHOLD
            # Leave one row unsalted to propagate the common flag to the key's rows from other batches.
            is_unsalted = ~is_common
            is_unsalted[first_indices] = True
            salt = pa.array(nodes[row_indices], mask=is_unsalted)
            member_columns = {
                "fingerprint": fingerprints[row_indices],
                "node": nodes[row_indices],
            }
            yield pa.record_batch(
                {"key": keys, "salt": salt, "common": is_common, **member_columns}
            )


def _build_tiles(keyed_df: DataFrame, tile_size: int) -> DataFrame:
    """Build bounded ``left`` and ``right`` lists, such that any two fingerprints sharing a key appear in one row.

    A single shuffle counts and collects the fingerprints of each key. Only skewed keys are shuffled again.
    """
    key_window = Window.partitionBy("key", "salt")
    counted_df = keyed_df.withColumns(
        {
            "holders": F.count("*").over(key_window),
            "common": F.max("common").over(key_window),
        }
    )
    candidates_df = counted_df.filter("common OR holders > 1").withColumn(
        "crowded", expr(f"common OR holders > {tile_size}")
    )
    members_df = materialize(
        _split_groups(candidates_df, ["key", "salt", "crowded"], tile_size)
    )
    single_tile_df = members_df.filter("NOT crowded").select(
        col("members").alias("left"), col("members").alias("right")
    )

    skewed_df = members_df.filter("crowded")
    key_counts_df = skewed_df.groupBy("key").agg(
        F.sum(size("members")).alias("holders")
    )
    split_df = _split_groups(
        lookup(skewed_df.select("key", inline("members")), key_counts_df, ["key"]),
        ["key"],
        tile_size,
    )
    part = col("part")
    last_part = col("parts") - 1
    left_df = split_df.select(
        "key", part, explode(sequence(part, last_part)), "members"
    ).toDF("key", "i", "j", "left")
    right_df = split_df.select(
        "key", explode(sequence(lit(0), part)), part, "members"
    ).toDF("key", "i", "j", "right")
    return single_tile_df.unionByName(
        left_df.join(right_df, ["key", "i", "j"]).select("left", "right")
    )


def _split_groups(df: DataFrame, group_cols: list[str], tile_size: int) -> DataFrame:
    """Hash-partition each group of ``holders`` rows into ``parts`` lists of about ``tile_size`` ``members``."""
    df = df.withColumn("parts", ceil(col("holders") / tile_size))
    grouped = df.groupBy(
        *group_cols, "parts", pmod(xxhash64("fingerprint"), "parts").alias("part")
    )
    return grouped.agg(collect_list(struct("fingerprint", "node")).alias("members"))


def _verify_candidate_pairs(
    max_distance: int, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    forest = np.empty((2, 0), np.int64)
    for batch in batches:
        left_fingerprints, left_nodes = (
            field.to_numpy() for field in batch["left"].flatten().flatten()
        )
        right_fingerprints, right_nodes = (
            field.to_numpy() for field in batch["right"].flatten().flatten()
        )
        left_sizes, right_sizes = (
            batch[side].value_lengths().to_numpy() for side in ("left", "right")
        )
        pair_counts = np.repeat(right_sizes, left_sizes)
        right_offsets = np.repeat(np.cumsum(right_sizes) - right_sizes, left_sizes)
        for start, end in iter_chunk_ranges(pair_counts, _PAIRS_PER_CHUNK):
            left = np.repeat(np.arange(start, end), pair_counts[start:end])
            right = expand_ranges(right_offsets[start:end], pair_counts[start:end])
            is_match = (
                np.bitwise_count(
                    (left_fingerprints[left] ^ right_fingerprints[right]).view(
                        np.uint64
                    )
                )
                <= max_distance
            )
            forest = contract_to_stars(
                np.hstack(
                    [
                        forest,
                        np.stack(
                            [left_nodes[left[is_match]], right_nodes[right[is_match]]]
                        ),
                    ]
                )
            )
            if forest.shape[1] > EDGES_PER_CHUNK:
                yield to_edge_batch(forest)
                forest = forest[:, :0]
    yield to_edge_batch(forest)
