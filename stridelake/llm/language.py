"""Identify document languages with a byte-level convolutional network trained on the corpus's own labels.

A softmax assigns any text to a known language, often with high confidence. To reject out-of-distribution text, the
filter also checks *familiarity*: whether the text's byte trigrams are common in that language's training data.
"""

from collections.abc import Iterator, Sequence
from functools import partial
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    explode,
    floor,
    greatest,
    length,
    lit,
    sequence,
    substring,
    when,
)

from stridelake.llm.blocks import (
    BLOCK_BYTES,
    Block,
    as_bytes,
    iter_blocks,
    flatten_bytes,
    slice_block,
    expand_ranges,
)
from stridelake.llm.byte_network import PADDING, ByteNetwork
from stridelake.llm.corpus import (
    deduplicate_by_doc_id,
    select_texts,
    sample_stratified,
    exclude_documents,
)
from stridelake.operators.keyed import broadcast_if_small
from stridelake.session import materialize

UNDETERMINED = "und"
WINDOW_BYTES = 128

_WINDOWS_PER_BATCH = 32
# A language's common trigrams cover this fraction of its training text. The cutoff excludes mislabelled noise.
_COMMON_SHARE, _TRIPLE_SLOTS = 0.99, 1 << 24
# Pseudocount of common trigrams added to each text, so that one unusual word does not get it rejected.
_FAMILIARITY_SMOOTHING = 8
# With fewer distinct windows, a language's expected share of common trigrams is unreliable and is scaled down.
_RELIABLE_WINDOW_COUNT = 250
_LOWERCASE_TABLE = np.frombuffer(bytes(range(256)).lower(), np.uint8).astype(np.uint16)


class LanguageModel(NamedTuple):
    """A language classifier. ``languages`` is in the network's class order; if empty, the other fields are None."""

    languages: list[str]
    network: ByteNetwork | None = None
    common_triples: np.ndarray | None = (
        None  # Hash slots of each language's common trigrams.
    )
    usual_shares: np.ndarray | None = (
        None  # Expected share of common trigrams in unseen text, per language.
    )


def train_language_model(
    labelled_docs: DataFrame,
    max_examples: int = 40_000,
    widths: Sequence[int] = (2, 3, 5),
    filters: int = 24,
    steps: int = 600,
) -> LanguageModel:
    """Split the labelled texts into windows and train a ``lang`` classifier on at most ``max_examples`` of them.

    Sampling is stratified by language, so rare languages are represented. Documents with a null ``lang`` or no
    letters are ignored, and a table without that column yields an empty model. The same rows produce the same model
    regardless of partitioning.
    """
    if "lang" not in map(str.lower, labelled_docs.columns):
        return LanguageModel([])
    docs = deduplicate_by_doc_id(
        labelled_docs.select("doc_id", "text", col("lang").cast("string"))
    )
    valid_docs = as_bytes(docs.filter(_has_letter(col("text"))))
    last_offset = length("text") - 1
    window_counts = valid_docs.groupBy("lang").agg(
        F.sum(floor(last_offset / WINDOW_BYTES) + 1).alias("windows")
    )
    starts = explode(sequence(lit(0), greatest(last_offset, lit(0)), lit(WINDOW_BYTES)))
    windows = valid_docs.join(
        broadcast_if_small(materialize(window_counts)), "lang"
    ).withColumn("start", starts)
    windows = windows.withColumn(
        "text", substring("text", col("start") + 1, WINDOW_BYTES)
    )
    examples = sample_stratified(
        windows, col("windows"), max_examples, key=["doc_id", "start"]
    )
    if not len(examples):
        return LanguageModel([])
    languages, labels = np.unique(examples["lang"].to_numpy(), return_inverse=True)
    block = Block(examples, *flatten_bytes(examples["text"]))
    network = ByteNetwork.trained(
        _extract_windows(block)[0], labels, widths, filters, steps
    )
    return LanguageModel(
        languages.tolist(), network, *_find_common_trigrams(block, labels)
    )


def identify_languages(
    docs: DataFrame, model: LanguageModel, with_familiarity: bool = False
) -> DataFrame:
    """Return one row per document: ``doc_id``, the predicted language ``lang_pred`` and its probability ``score``.

    The full text is split into windows whose probabilities are averaged, weighted by length, so mixed-language
    text scores low. Ties go to the first language in code point order. Texts that are null or have no letters get
    ``und`` with score 0, as does every text if the model is empty. ``familiarity`` is the text's share of common
    trigrams divided by the expected share for its language, capped at 1.

    Rows with a null id are dropped, and duplicate ids keep their lexicographically greatest text. Other columns
    are ignored. Empty input returns no rows.
    """
    # The model's size depends only on its hyperparameters and the number of languages.
    model_state = tuple(model._replace(network=model.network and vars(model.network)))
    broadcast_model = docs.sparkSession.sparkContext.broadcast(model_state)
    texts = select_texts(docs).withColumn(
        "text", when(_has_letter(col("text")), col("text")).otherwise("")
    )
    schema = (
        "doc_id bigint, lang_pred string, score double"
        + ", familiarity double" * with_familiarity
    )
    return as_bytes(texts).mapInArrow(
        partial(_predict, broadcast_model, with_familiarity), schema
    )


def filter_by_language(
    docs: DataFrame,
    model: LanguageModel,
    languages: Sequence[str] | None = None,
    min_score: float = 0.65,
    min_familiarity: float = 0.5,
) -> DataFrame:
    """Keep the documents that meet both thresholds for one of ``languages``, preserving all columns.

    ``languages`` defaults to all of the model's languages. Texts with no letters are always dropped. An empty
    model keeps all other texts.
    """
    if model.network is None:
        return deduplicate_by_doc_id(docs).filter(_has_letter(col("text")))
    is_target = col("lang_pred").isin(
        list(model.languages if languages is None else languages)
    )
    is_accepted = (
        is_target
        & (col("score") > 0)
        & (col("score") >= min_score)
        & (col("familiarity") >= min_familiarity)
    )
    return exclude_documents(
        docs,
        identify_languages(docs, model, with_familiarity=True).filter(~is_accepted),
    )


def _has_letter(text: Column) -> Column:
    return text.rlike(r"\p{L}")


def _extract_windows(block: Block) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Split a block's texts into consecutive windows and return them with their row indices and byte lengths."""
    lengths = np.diff(block.offsets)
    counts = -(-lengths // WINDOW_BYTES)
    rows = np.repeat(np.arange(len(counts)), counts)
    window_lengths = np.minimum(
        lengths[rows] - expand_ranges(np.zeros_like(counts), counts) * WINDOW_BYTES,
        WINDOW_BYTES,
    )
    windows = np.full((len(rows), WINDOW_BYTES), PADDING, np.uint16)
    windows[np.arange(WINDOW_BYTES) < window_lengths[:, None]] = _LOWERCASE_TABLE[
        block.data
    ]
    return windows, rows, window_lengths


def _hash_trigrams(
    block: Block, language_ids: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return the row index and hash slot of each byte trigram within a text, salted by the row's language."""
    rows = np.repeat(
        np.arange(len(language_ids), dtype=np.int32), np.diff(block.offsets)
    )
    data = _LOWERCASE_TABLE[block.data].astype(np.int32)
    in_same_row = rows[:-2] == rows[2:]
    trigrams = (data[:-2] << 16 | data[1:-1] << 8 | data[2:])[in_same_row]
    rows = rows[2:][in_same_row]
    return (
        rows,
        trigrams ^ (language_ids * 0x9E3779 % _TRIPLE_SLOTS).astype(np.int32)[rows],
    )


def _find_common_trigrams(
    examples: Block, labels: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    rows, slots = _hash_trigrams(examples, labels)
    common_slots, expected_shares = [], []
    for language_id in range(labels.max() + 1):
        unique_slots, counts = np.unique(
            slots[labels[rows] == language_id], return_counts=True
        )
        order = np.argsort(-counts, kind="stable")
        top_indices = order[
            np.cumsum(counts[order]) - counts[order] < _COMMON_SHARE * counts.sum()
        ]
        common_slots.append(unique_slots[top_indices])
        # Leave-one-out estimate: a trigram that occurs once would be unseen if its text were held out.
        share = (counts[top_indices][counts[top_indices] > 1].sum() + 1) / (
            counts.sum() + 1
        )
        n_windows = len(examples.rows["text"].filter(labels == language_id).unique())
        expected_shares.append(share * min(n_windows / _RELIABLE_WINDOW_COUNT, 1))
    return np.concatenate(common_slots), np.array(expected_shares)


def _parts(block: Block, overlap: int) -> list[Block]:
    """Split an oversized text into chunks that start on window boundaries."""
    if len(block.data) <= BLOCK_BYTES:
        return [block]
    return [
        slice_block(block, start, start + BLOCK_BYTES + overlap)
        for start in range(0, len(block.data), BLOCK_BYTES)
    ]


def _predict(
    shared: Broadcast, with_familiarity: bool, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    languages, parameters, common_slots, expected_shares = shared.value
    class_names = np.array([UNDETERMINED, *languages], object)
    is_common = np.zeros(_TRIPLE_SLOTS, bool)
    if parameters:
        is_common[common_slots] = True
    for block in iter_blocks(batches):
        totals = np.zeros((len(block.ids), len(class_names)))
        lengths = np.diff(block.offsets)
        for chunk in _parts(block, overlap=0) if parameters else ():
            network, (windows, rows, window_lengths) = ByteNetwork(
                **parameters
            ), _extract_windows(chunk)
            for start in range(0, len(rows), _WINDOWS_PER_BATCH):
                batch = slice(start, start + _WINDOWS_PER_BATCH)
                np.add.at(
                    totals[:, 1:],
                    rows[batch],
                    network.probabilities(windows[batch]) * window_lengths[batch, None],
                )
        predicted = totals.argmax(axis=1)
        score = np.minimum(totals.max(axis=1) / np.maximum(lengths, 1), 1)
        columns = {
            "doc_id": block.ids,
            "lang_pred": pa.array(class_names[predicted], pa.string()),
            "score": score,
        }
        if with_familiarity:
            familiarity = _compute_common_trigram_shares(
                block, predicted - 1, is_common
            ) / (expected_shares[predicted - 1] if parameters else 1)
            columns["familiarity"] = np.minimum(familiarity, 1) * (predicted > 0)
        yield pa.record_batch(columns)


def _compute_common_trigram_shares(
    block: Block, language_ids: np.ndarray, is_common: np.ndarray
) -> np.ndarray:
    uncommon_counts = np.zeros(len(language_ids))
    for chunk in _parts(block, overlap=2):
        rows, slots = _hash_trigrams(chunk, language_ids)
        uncommon_counts += np.bincount(
            rows[~is_common[slots]], minlength=len(language_ids)
        )
    return 1 - uncommon_counts / (
        np.maximum(np.diff(block.offsets) - 2, 0) + _FAMILIARITY_SMOOTHING
    )
