"""A merge-on-read Parquet table whose upsert cost scales with batch size rather than table size."""

from collections.abc import Iterator, Sequence
from itertools import accumulate
from math import inf
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import col, lit, shiftright, shiftrightunsigned, xxhash64
from pyspark.sql.types import StructType

from stridelake.operators.keyed import last_per_key, lookup
from stridelake.sinks.batches import BATCH, BatchFolder

BUCKET, DELETED = "bucket", "_deleted"
ROWS_PER_BUCKET = 100_000


class _DeltaLayer(NamedTuple):
    """Changes from batch ``since`` onward, in ``2 ** bits`` buckets. The folder suffix encodes the numeric fields."""

    source: BatchFolder
    folder: str
    since: int
    rows: int
    bits: int


class UpsertTable:
    """A table with one row per key that supports batched inserts, updates and deletes.

    Each batch writes its changed rows as a delta layer, and reads return the latest version of each key. Layers are
    split into buckets of about ``rows_per_bucket`` rows by the leading bits of a hash of ``bucket_by`` (all keys by
    default). Larger layers use more bits, so a lookup reads at most one such bucket per key and layer.

    Once there are ``compact_after`` layers, compaction merges from the newest down to the oldest layer that is no
    larger than all newer layers combined. A layer of N rows is therefore rewritten only after N rows have changed.
    """

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        schema: StructType,
        keys: Sequence[str],
        compact_after: int = 20,
        rows_per_bucket: int = ROWS_PER_BUCKET,
        bucket_by: Sequence[str] = (),
    ):
        storage_schema = (
            StructType(list(schema)).add(DELETED, "boolean").add(BUCKET, "long")
        )
        self.keys, self._schema = list(keys), schema
        self._changes = BatchFolder(spark, f"{path}/changes", storage_schema, [BUCKET])
        self._merged = BatchFolder(spark, f"{path}/snapshots", storage_schema, [BUCKET])
        self._compact_after = compact_after
        self._rows_per_bucket = rows_per_bucket
        self._bucket_by = list(bucket_by or keys)

    def last_batch(self) -> int | None:
        return next((batch_id for batch_id, _ in self._changes.newest_first()), None)

    def upsert(self, changes_df: DataFrame, batch_id: int) -> None:
        """Upsert a batch with at most one row per key; a true ``_deleted`` deletes the key. Batch IDs must ascend."""
        if not self._changes.complete(batch_id):
            is_deleted = col(DELETED) if DELETED in changes_df.columns else lit(False)
            self._write(
                self._changes,
                changes_df.withColumn(DELETED, is_deleted),
                batch_id,
                since=batch_id,
            )
        if len(self._changes.started()) >= self._compact_after:
            self._compact()

    def read(self, matching: DataFrame | None = None) -> DataFrame:
        """Return the current rows, optionally semi-joined to ``matching``, which must include the bucketing columns."""
        return (
            self._newest_versions(list(self._layers()), matching)
            .filter(~col(DELETED))
            .select(self._schema.names)
        )

    def _layers(self) -> Iterator[_DeltaLayer]:
        """Yield the table's active layers, newest first."""
        compacted_folders = self._merged.complete()
        min_covered_batch_id = inf
        for batch_id in self._changes.started():
            source = self._merged if batch_id in compacted_folders else self._changes
            if batch_id < min_covered_batch_id and (
                folder := compacted_folders.get(batch_id)
                or source.complete(batch_id).get(batch_id)
            ):
                yield (
                    layer := _DeltaLayer(
                        source, folder, *map(int, folder.split("_")[-3:])
                    )
                )
                min_covered_batch_id = layer.since

    def _compact(self) -> None:
        layers = list(self._layers())
        cumulative_rows = accumulate(layer.rows for layer in layers)
        merge_depths = [
            depth
            for depth, (layer, newer_rows) in enumerate(
                zip(layers[1:], cumulative_rows), 2
            )
            if layer.rows <= newer_rows
        ]
        if len(layers) >= self._compact_after and merge_depths:
            latest_df = self._newest_versions(
                layers_to_merge := layers[: merge_depths[-1]]
            )
            # Retain tombstones while an older layer may still contain the deleted key.
            compacted_df = (
                latest_df.filter(~col(DELETED))
                if len(layers_to_merge) == len(layers)
                else latest_df
            )
            self._write(
                self._merged, compacted_df, self.last_batch(), layers_to_merge[-1].since
            )

    def _bucket(self, bits: int) -> Column:
        bucket_cols = (
            col(name).cast(self._schema[name].dataType) for name in self._bucket_by
        )
        return shiftright(shiftrightunsigned(xxhash64(*bucket_cols), 32), 32 - bits)

    def _write(
        self, target: BatchFolder, df: DataFrame, batch_id: int, since: int
    ) -> None:
        try:
            row_count = df.persist().count()
            bits = (max(row_count - 1, 0) // self._rows_per_bucket).bit_length()
            bucketed_df = df.withColumn(BUCKET, self._bucket(bits)).hint(
                "rebalance", BUCKET
            )
            target.write_once(bucketed_df, batch_id, f"_{since}_{row_count}_{bits}")
        finally:
            df.unpersist()

    def _newest_versions(
        self, layers: list[_DeltaLayer], matching: DataFrame | None = None
    ) -> DataFrame:
        max_bits, matching_buckets = (
            max((layer.bits for layer in layers), default=0),
            None,
        )
        if matching is not None and max_bits:
            # Safe to collect: at most one ID per bucket of the largest layer, so bounded by the table's file count.
            matching_buckets = [
                bucket
                for (bucket,) in matching.select(self._bucket(max_bits))
                .distinct()
                .collect()
            ]

        def get_pruned_paths(layer: _DeltaLayer) -> list[str]:
            if (
                matching_buckets is None
                or len(
                    layer_buckets := {
                        bucket >> max_bits - layer.bits for bucket in matching_buckets
                    }
                )
                >> layer.bits
            ):
                return [layer.folder]
            paths = (f"{layer.folder}/{BUCKET}={bucket}" for bucket in layer_buckets)
            return [
                path
                for path in paths
                if layer.source.files.exists(path.removeprefix(layer.source.path))
            ]

        compacted_df, changes_df = (
            source.read_numbered(
                path
                for layer in layers
                if layer.source is source
                for path in get_pruned_paths(layer)
            )
            for source in (self._merged, self._changes)
        )
        versions_df = compacted_df.unionByName(changes_df)
        if matching is not None:
            versions_df = lookup(versions_df, matching, matching.columns, "left_semi")
        return (
            last_per_key(versions_df, self.keys, [BATCH])
            if len(layers) > 1
            else versions_df
        )
