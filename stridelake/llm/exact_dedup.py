"""Exact deduplication by a tree merge of sorted digest runs.

Every input partition is a node and starts with a sorted run of its digests. In each round a node partitions its
run into ``fan_in`` digest ranges, exchanges them with the nodes whose ids differ from its own in one
digit, and merges the runs it receives. Each digest range is thus reduced along its own binomial tree. There is
no single root: at every level each node holds about as many entries as one input partition. Equal digests are
combined at every level, so even the largest duplicate group takes only one entry per run.
"""

from collections.abc import Iterator
from functools import partial
from typing import Literal, NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    concat,
    lower,
    lpad,
    octet_length,
    sha2,
    spark_partition_id,
    substring,
    unhex,
)

from stridelake.llm.blocks import to_binary_array, flatten_bytes, mark_run_starts
from stridelake.llm.corpus import lower_ascii, select_texts, exclude_documents
from stridelake.operators.keyed import broadcast_if_small, salted_join
from stridelake.session import materialize

# A key is the SHA-256 of a text followed by its length.
_KEY_BYTES = 40
_ENTRY_DTYPE = np.dtype(
    [("key", f"S{_KEY_BYTES}"), ("keep_id", "<i8"), ("group_size", "<i8")]
)
_RUN_SCHEMA = "node bigint, run binary"
_GROUP_SCHEMA = "key binary, keep_id bigint, group_size bigint"


class DigestCollisionError(RuntimeError):
    """Raised when different texts have the same digest and length."""


class _MergeTree(NamedTuple):
    fan_in: int
    rounds: int
    winner: np.ufunc


def mark_duplicates(
    docs: DataFrame,
    keep: Literal["smallest", "largest"] = "smallest",
    fold_case: bool = False,
    fan_in: int = 4,
) -> DataFrame:
    """Return one row per document: ``doc_id``, ``keep_id``, ``group_size``, ``kept`` and ``text_sha256``.

    Each duplicate group keeps the document with the smallest or largest id. ``fold_case`` lowercases ASCII first.
    Null and empty texts are treated as equal. Rows with a null id are ignored, and duplicate ids are deduplicated
    by keeping the maximum text. Other columns are ignored, and empty input returns no rows.

    Entries are merged only if digest and length match, and the texts of every group are then compared byte
    for byte. If they differ, :class:`DigestCollisionError` is raised to avoid dropping a distinct text.
    """
    if keep not in ("smallest", "largest") or fan_in < 2:
        raise ValueError("keep must be 'smallest' or 'largest', and fan_in at least 2.")
    texts = select_texts(docs)
    if fold_case:
        texts = texts.withColumn("text", lower_ascii(col("text")))
    digests = materialize(texts.select("doc_id", _key(col("text")).alias("key")))
    groups = _run_tree_merge(
        digests, fan_in, np.minimum if keep == "smallest" else np.maximum
    )
    marked = materialize(salted_join(groups, digests, ["key"], spread_by="doc_id"))
    _check_digest_collisions(texts, marked)
    return marked.select(
        "doc_id",
        "keep_id",
        "group_size",
        (col("doc_id") == col("keep_id")).alias("kept"),
        lower(F.hex(substring("key", 1, 32))).alias("text_sha256"),
    )


def drop_duplicates(
    docs: DataFrame,
    keep: Literal["smallest", "largest"] = "smallest",
    fold_case: bool = False,
) -> DataFrame:
    """Return the documents that :func:`mark_duplicates` keeps, preserving all columns."""
    return exclude_documents(
        docs, mark_duplicates(docs, keep, fold_case).filter(~col("kept"))
    )


def _key(text: Column) -> Column:
    return unhex(concat(sha2(text, 256), lpad(F.hex(octet_length(text)), 16, "0")))


def _run_tree_merge(digests: DataFrame, fan_in: int, id_reducer: np.ufunc) -> DataFrame:
    num_leaves = digests.rdd.getNumPartitions()
    rounds = 1
    while fan_in**rounds < num_leaves:
        rounds += 1
    tree = _MergeTree(fan_in, rounds, id_reducer)
    runs = digests.withColumn("node", spark_partition_id()).mapInArrow(
        partial(_build_leaf_runs, tree), _RUN_SCHEMA
    )
    for level in range(1, rounds):
        runs = runs.groupBy("node").applyInArrow(
            _make_merge_step(tree, level), _RUN_SCHEMA
        )
    return runs.groupBy("node").applyInArrow(
        _make_merge_step(tree, rounds), _GROUP_SCHEMA
    )


def _build_leaf_runs(
    tree: _MergeTree, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    for batch in filter(len, batches):
        entries = np.empty(len(batch), _ENTRY_DTYPE)
        entries["key"] = flatten_bytes(batch["key"])[0].view(_ENTRY_DTYPE["key"])
        entries["keep_id"], entries["group_size"] = batch["doc_id"].to_numpy(), 1
        yield _partition_run(
            tree, 0, batch["node"][0].as_py(), _merge_runs(tree, entries)
        )


def _make_merge_step(tree: _MergeTree, level: int):
    def merge_node_runs(node_runs: pa.Table) -> pa.Table:
        run = _merge_runs(tree, flatten_bytes(node_runs["run"])[0].view(_ENTRY_DTYPE))
        if level < tree.rounds:
            return pa.table(
                _partition_run(tree, level, node_runs["node"][0].as_py(), run)
            )
        keys = to_binary_array(run["key"], np.arange(len(run) + 1))
        return pa.table(
            {"key": keys, "keep_id": run["keep_id"], "group_size": run["group_size"]}
        )

    return merge_node_runs


def _merge_runs(tree: _MergeTree, entries: np.ndarray) -> np.ndarray:
    """Merge concatenated runs into one entry per key. NumPy's stable sort detects and merges presorted runs."""
    entries = entries[np.argsort(entries["key"], kind="stable")]
    group_starts = np.flatnonzero(mark_run_starts(entries["key"]))
    merged = entries[group_starts]
    merged["keep_id"] = tree.winner.reduceat(entries["keep_id"], group_starts)
    merged["group_size"] = np.add.reduceat(entries["group_size"], group_starts)
    return merged


def _partition_run(
    tree: _MergeTree, level: int, node: int, run: np.ndarray
) -> pa.RecordBatch:
    """Partition a run by this round's digit of the digest, and assign each part to its destination node."""
    digest_prefix = (
        np.ascontiguousarray(run["key"])
        .view(">u4")[:: _KEY_BYTES // 4]
        .astype(np.int64)
    )
    final_node = digest_prefix * tree.fan_in**tree.rounds >> 32
    place_value = tree.fan_in ** (tree.rounds - 1 - level)
    next_node = (
        node
        + (final_node // place_value % tree.fan_in - node // place_value % tree.fan_in)
        * place_value
    )
    part_starts = np.flatnonzero(mark_run_starts(next_node))
    return pa.record_batch(
        {
            "node": next_node[part_starts],
            "run": to_binary_array(run, np.append(part_starts, len(run))),
        }
    )


def _check_digest_collisions(texts: DataFrame, marked: DataFrame) -> None:
    """Raise if a group has differing texts. Comparing min and max shuffles only two texts per group and task."""
    members = broadcast_if_small(
        marked.filter("group_size > 1").select("doc_id", "keep_id")
    )
    groups = (
        texts.join(members, "doc_id")
        .groupBy("keep_id")
        .agg((F.min("text") != F.max("text")).alias("mixed"))
    )
    if (keep_id := groups.filter("mixed").agg(F.min("keep_id")).first()[0]) is not None:
        raise DigestCollisionError(
            f"Document {keep_id} shares its digest with a different text."
        )
