"""Shuffle small records as packed arrays, since the overhead of a Spark row would exceed the size of a record.

A *packed row* holds all the records that one map task sends to one bucket. The bucket count grows with the corpus
while map tasks stay the same size, so a large corpus would degrade to one record per packed row. A map task
therefore emits at most ``fan_out`` packed rows, each for a range of buckets, and intermediate *relay* groups
repartition them further. A range has as many relays as buckets, so a relay holds about as much data as a bucket.
"""

from collections.abc import Callable, Mapping
from dataclasses import dataclass
from functools import partial
from itertools import count

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from stridelake.llm.blocks import to_binary_array, flatten_bytes, mix64, mark_run_starts

Records = dict[str, np.ndarray]


@dataclass(frozen=True)
class BucketShuffle:
    """A multi-stage shuffle of records with the given ``fields`` into buckets 0 to ``buckets - 1``."""

    fields: Mapping[str, type]
    buckets: int
    fan_out: int

    @property
    def schema(self) -> str:
        return "address bigint, " + ", ".join(
            f"{name} binary" for name in ("bucket", *self.fields)
        )

    @property
    def widths(self) -> list[int]:
        """The number of buckets that one packed row covers at each shuffle stage."""
        num_stages = next(
            stages for stages in count(1) if self.fan_out**stages >= self.buckets
        )
        branching_factor = next(
            factor for factor in count(1) if factor**num_stages >= self.buckets
        )
        return [
            branching_factor**remaining for remaining in reversed(range(num_stages))
        ]

    def pack(self, bucket_ids: np.ndarray, records: Records) -> pa.RecordBatch:
        """Pack records into rows of :attr:`schema`, addressed according to ``bucket_ids``."""
        return self._pack(bucket_ids.astype(np.uint32), records, self.widths[0])

    def deliver(self, packed_df: DataFrame, func: Callable, schema: str) -> DataFrame:
        """Shuffle the records and apply ``func``, which returns Arrow rows of ``schema``, to each non-empty bucket."""
        for width in self.widths[1:]:
            packed_df = _apply_per_address(
                packed_df, partial(self._relay, width), self.schema
            )
        return _apply_per_address(
            packed_df, lambda packed_rows: func(self._unpack(packed_rows)), schema
        )

    def _relay(self, width: int, packed_rows: pa.Table) -> pa.RecordBatch:
        return self._pack(
            flatten_bytes(packed_rows["bucket"])[0].view(np.uint32),
            self._unpack(packed_rows),
            width,
        )

    def _pack(
        self, bucket_ids: np.ndarray, records: Records, width: int
    ) -> pa.RecordBatch:
        # Choose the relay with an order-independent hash, so a retried task routes its records the same way.
        relay = int(mix64(bucket_ids.astype(np.uint64)).sum()) % width
        range_ids = bucket_ids // width
        order = np.argsort(
            range_ids.astype(np.min_scalar_type(range_ids.max(initial=0))),
            kind="stable",
        )
        run_starts = np.flatnonzero(mark_run_starts(range_ids[order]))
        columns = {"bucket": bucket_ids} | {name: records[name] for name in self.fields}
        packed = {
            name: to_binary_array(values[order], np.append(run_starts, len(order)))
            for name, values in columns.items()
        }
        return pa.record_batch(
            {
                "address": range_ids[order[run_starts]].astype(np.int64) * width
                + relay,
                **packed,
            }
        )

    def _unpack(self, packed_rows: pa.Table) -> Records:
        return {
            name: flatten_bytes(packed_rows[name])[0].view(dtype)
            for name, dtype in self.fields.items()
        }


def _apply_per_address(packed_df: DataFrame, func: Callable, schema: str) -> DataFrame:
    def apply_to_group(group: pa.Table) -> pa.Table:
        return pa.table(func(group))

    return packed_df.groupBy("address").applyInArrow(apply_to_group, schema)
