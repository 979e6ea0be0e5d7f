"""Pack documents into training sequences using bulk-synchronous best-fit bin packing.

Pieces are processed in three size classes: over half a sequence, over a third, and the rest. If sequences were
allocated for all classes at once, long pieces that could share a sequence would each get their own. Each round
processes all pending pieces in a class and all gaps (the unused capacity of each sequence) together:

1. Allocate new sequences according to a lower bound on the number still needed.
2. Range-partition and sort pieces and gaps together by descending size.
3. Match each piece to the nearest preceding gap, which is the smallest that fits it. Pieces competing for a gap
   are ranked by size, and the rest move on to the next smallest. This is equivalent to parenthesis matching, so a
   prefix sum across the partitions gives each piece the same depth as its gap.
4. Subtract the assigned lengths from the gaps, and repeat.

A gap that could fit the longest pending piece several times is split into several slots, so the number of rounds
depends on the spread of the lengths, not the number of pieces. Only size histograms are collected to the driver.
"""

from collections.abc import Iterator
from functools import partial, reduce
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    coalesce,
    col,
    collect_list,
    concat,
    desc,
    explode,
    floor,
    greatest,
    lead,
    least,
    lit,
    monotonically_increasing_id,
    row_number,
    sequence,
    sort_array,
    struct,
    transform,
    when,
)

from stridelake.llm.blocks import (
    as_bytes,
    to_binary_array,
    lengths_to_offsets,
    expand_ranges,
)
from stridelake.llm.corpus import select_texts
from stridelake.llm.tokens import CACHED_WORDS, encode_blocks, broadcast_tokenizer
from stridelake.operators.ordered import total, with_preceding_aggregates
from stridelake.session import materialize

_PIECE_SCHEMA = "doc_id bigint, piece int, start bigint, length bigint, ids binary"
_MAX_BOUND_CANDIDATES = 256


class _SizeHistogram(NamedTuple):
    """Distinct sizes in ascending order, with their counts."""

    sizes: np.ndarray
    counts: np.ndarray


def split_into_pieces(
    docs: DataFrame,
    capacity: int = 4096,
    end_id: int = 1,
    tokenizer_path: str | None = None,
    cached_words: int = CACHED_WORDS,
) -> DataFrame:
    """Tokenize documents into pieces: ``doc_id``, 0-based ``piece``, ``start``, ``length`` and ``ids``.

    ``ids`` contains little-endian uint32 token ids. Each document is tokenized in full and ends with ``end_id``, so
    a null or empty text has one token. Only documents longer than ``capacity`` are split. Rows with a null id are
    dropped, and duplicate ids keep their lexicographically greatest text. Other columns are ignored. Empty input
    returns no rows. Lowering ``cached_words`` trades speed for memory without changing the token ids.
    """
    tokenizer = broadcast_tokenizer(docs.sparkSession, tokenizer_path)
    return as_bytes(select_texts(docs)).mapInArrow(
        partial(_tokenize_and_split, tokenizer, capacity, end_id, cached_words),
        _PIECE_SCHEMA,
    )


def pack_pieces(pieces: DataFrame, capacity: int = 4096) -> DataFrame:
    """Add ``sequence_id`` and ``offset`` to pieces, which must have a ``length`` and a unique ``(doc_id, piece)``.

    Each sequence has at most ``capacity`` tokens and is filled contiguously from offset 0. Sequence ids are unique
    but not consecutive. Pieces of equal length are placed in id order.
    """
    pieces = materialize(pieces.drop("sequence_id", "offset"))
    null_long = lit(None).cast("long")
    partial_pieces = pieces.filter(~col("length").eqNullSafe(capacity)).select(
        "doc_id",
        "piece",
        coalesce("length", lit(0)).alias("length"),
        null_long.alias("sequence_id"),
        null_long.alias("gap"),
    )
    size_class = (
        when(2 * col("length") > capacity, 1)
        .when(3 * col("length") > capacity, 2)
        .otherwise(3)
    )
    round_placements = []
    n_sequences = 0
    state = partial_pieces.limit(0)
    for class_id in (1, 2, 3):
        state = (
            state.filter("gap > 0")
            .select(partial_pieces.columns)
            .union(partial_pieces.filter(size_class == class_id))
        )
        while (histograms := _count(state, capacity)) is not None:
            lengths, gaps = histograms
            n_new = _min_sequence_count(lengths, gaps, capacity)
            new_sequences = pieces.sparkSession.range(
                n_sequences, n_sequences + n_new
            ).select("id", lit(capacity))
            min_remaining_length = int(lengths.sizes[0]) if class_id == 3 else 1
            usable_gaps = (
                state.filter(col("gap") >= min_remaining_length)
                .select("sequence_id", "gap")
                .union(new_sequences)
            )
            n_sequences += n_new
            gaps = _SizeHistogram(
                np.append(gaps.sizes, capacity), np.append(gaps.counts, n_new)
            )
            slots = _split_gaps_into_slots(
                usable_gaps, int(lengths.sizes[-1]), _slots_per_gap(lengths, gaps)
            )
            state = materialize(
                _update_placements(
                    _match_pieces_to_slots(state.filter("sequence_id IS NULL"), slots),
                    capacity,
                )
            )
            round_placements.append(
                state.filter("doc_id IS NOT NULL AND sequence_id IS NOT NULL")
            )

    full_piece_placement = {
        "sequence_id": n_sequences + monotonically_increasing_id(),
        "offset": lit(0).cast("long"),
    }
    full_pieces = pieces.filter(col("length") == capacity).withColumns(
        full_piece_placement
    )
    if not round_placements:
        return full_pieces
    placements = reduce(DataFrame.union, round_placements).select(
        "doc_id", "piece", "sequence_id", "offset"
    )
    return full_pieces.unionByName(pieces.join(placements, ["doc_id", "piece"]))


def pack_documents(
    docs: DataFrame,
    capacity: int = 4096,
    end_id: int = 1,
    tokenizer_path: str | None = None,
) -> DataFrame:
    """Pack documents into training sequences: ``sequence_id``, token ``ids`` and the constituent ``pieces``."""
    packed = pack_pieces(
        split_into_pieces(docs, capacity, end_id, tokenizer_path), capacity
    )
    pieces = sort_array(
        collect_list(struct("offset", "doc_id", "piece", "start", "length", "ids"))
    )
    return (
        packed.groupBy("sequence_id")
        .agg(pieces.alias("pieces"))
        .select(
            "sequence_id",
            aggregate(
                "pieces", lit(b""), lambda acc, piece: concat(acc, piece["ids"])
            ).alias("ids"),
            transform("pieces", lambda piece: piece.dropFields("ids")).alias("pieces"),
        )
    )


def _tokenize_and_split(
    tokenizer: Broadcast,
    capacity: int,
    end_id: int,
    cached_words: int,
    batches: Iterator[pa.RecordBatch],
) -> Iterator[pa.RecordBatch]:
    for block, token_ids, offsets in encode_blocks(tokenizer, batches, cached_words):
        token_ids = np.insert(token_ids, offsets[1:], end_id)
        doc_lengths = np.diff(offsets) + 1
        piece_counts = -(-doc_lengths // capacity)
        piece_indices = expand_ranges(np.zeros_like(piece_counts), piece_counts)
        piece_lengths = np.minimum(
            np.repeat(doc_lengths, piece_counts) - piece_indices * capacity, capacity
        )
        yield pa.record_batch(
            {
                "doc_id": np.repeat(block.ids, piece_counts),
                "piece": piece_indices.astype(np.int32),
                "start": piece_indices * capacity,
                "length": piece_lengths,
                "ids": to_binary_array(token_ids, lengths_to_offsets(piece_lengths)),
            }
        )


def _count(
    state: DataFrame, capacity: int
) -> tuple[_SizeHistogram, _SizeHistogram] | None:
    """Collect histograms of pending piece lengths and gaps (at most ``capacity`` bins each); None if none is pending."""
    is_pending = col("sequence_id").isNull()
    size = when(is_pending, least("length", lit(capacity + 1))).otherwise(col("gap"))
    rows = (
        state.filter(size.isNotNull())
        .groupBy(is_pending.cast("int"), size)
        .count()
        .collect()
    )
    table = np.array(sorted(map(tuple, rows)), np.int64).reshape(-1, 3)
    lengths, gaps = (
        _SizeHistogram(*table[table[:, 0] == pending_flag, 1:].T)
        for pending_flag in (1, 0)
    )
    if not len(lengths.sizes):
        return None
    if lengths.sizes[0] < 1 or lengths.sizes[-1] > capacity:
        raise ValueError(f"Every piece must have a length of 1 to {capacity}.")
    return lengths, gaps


def _min_sequence_count(
    lengths: _SizeHistogram, gaps: _SizeHistogram, capacity: int
) -> int:
    """Return a lower bound on new sequences: pieces at or above any size must fit by both count and total tokens."""
    lower_bound = 0
    for start in np.unique(
        np.linspace(0, len(lengths.sizes) - 1, _MAX_BOUND_CANDIDATES)
        .round()
        .astype(int)
    ):
        size = lengths.sizes[start]
        counts = lengths.counts[start:]
        excess_pieces = counts.sum() - gaps.sizes // size @ gaps.counts
        excess_tokens = (
            lengths.sizes[start:] @ counts
            - (gaps.sizes * (gaps.sizes >= size)) @ gaps.counts
        )
        lower_bound = max(
            lower_bound,
            -(-excess_pieces // (capacity // size)),
            -(-excess_tokens // capacity),
        )
    return int(lower_bound)


def _slots_per_gap(lengths: _SizeHistogram, gaps: _SizeHistogram) -> int:
    """Choose the slot limit per gap, doubling it until all pending pieces fit or no gap can be split further."""
    slot_capacities = gaps.sizes // lengths.sizes[-1]
    max_slots = 1
    while (
        max_slots < slot_capacities.max()
        and np.minimum(slot_capacities, max_slots) @ gaps.counts < lengths.counts.sum()
    ):
        max_slots *= 2
    return max_slots


def _split_gaps_into_slots(
    gaps: DataFrame, max_length: int, max_slots: int
) -> DataFrame:
    """Split each gap into single-piece slots. Every slot except the first is sized to the longest piece."""
    extra_slots = greatest(
        least(floor(col("gap") / max_length), lit(max_slots)) - 1, lit(0)
    ).cast("int")
    slots = gaps.withColumn("slot", explode(sequence(lit(0), extra_slots)))
    return slots.withColumn(
        "room",
        when(col("slot") == 0, col("gap") - extra_slots * max_length).otherwise(
            max_length
        ),
    )


def _match_pieces_to_slots(pending: DataFrame, slots: DataFrame) -> DataFrame:
    """Return every slot, with its matched piece (if any) in ``takes``, plus all unmatched pieces."""
    sort_cols = ["descending", "is_piece", "id", "part"]
    is_piece = col("is_piece")
    events = slots.select(-col("room"), lit(False), "sequence_id", "slot", "gap").union(
        pending.select(-col("length"), lit(True), "doc_id", "piece", lit(None))
    )
    with_depth = with_preceding_aggregates(
        events.toDF(*sort_cols, "gap"),
        [],
        sort_cols,
        {"depth": total(when(is_piece, -1).otherwise(1))},
    )
    # Slots and pieces alternate at each depth, so a window partition has at most two rows per size.
    depth_window = Window.partitionBy(
        col("depth") + when(is_piece, 0).otherwise(1)
    ).orderBy(*sort_cols)
    piece = struct(
        col("id").alias("doc_id"),
        col("part").alias("piece"),
        (-col("descending")).alias("length"),
    )
    paired = with_depth.withColumns(
        {
            "takes": when(is_piece, piece).otherwise(lead(piece).over(depth_window)),
            "follows_slot": row_number().over(depth_window) > 1,
        }
    )
    return paired.filter(~(is_piece & col("follows_slot")))


def _update_placements(matched: DataFrame, capacity: int) -> DataFrame:
    """Compute each piece's placement, or null if it is still pending. One row per sequence has the updated ``gap``."""
    running_window = (
        Window.partitionBy("is_piece", "id")
        .orderBy(desc("part"))
        .rowsBetween(Window.unboundedPreceding, 0)
    )
    remaining_gap = col("gap") - coalesce(
        F.sum("takes.length").over(running_window), lit(0)
    )
    return matched.withColumn("left", remaining_gap).select(
        "takes.*",
        when(~col("is_piece"), col("id")).alias("sequence_id"),
        (capacity - col("left") - col("takes.length")).alias("offset"),
        when(col("part") == 0, col("left")).alias("gap"),
    )
