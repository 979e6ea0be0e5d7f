"""Encode full documents as token ids using a Hugging Face ``tokenizers`` file."""

import json
import os
import re
from collections.abc import Iterable, Iterator
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import Broadcast
from pyspark.sql import SparkSession
from tokenizers import Tokenizer, pre_tokenizers

from stridelake.llm.blocks import (
    Block,
    to_binary_array,
    iter_blocks,
    flatten_bytes,
    lengths_to_offsets,
)

DEFAULT_TOKENIZER = "word_bpe_49k.json"

# Pipeline steps of tokenizers that lowercase text, drop whitespace and encode each word independently.
_WORDWISE_NORMALIZERS = [
    {"type": "NFC"},
    {"type": "Replace", "pattern": {"Regex": r"\s+"}, "content": " "},
    {"type": "Lowercase"},
]
_WORDWISE_PRE_TOKENIZERS = [
    {
        "type": "Split",
        "pattern": {
            "Regex": r"'s|'t|'re|'ve|'m|'ll|'d|[\p{L}]+|[\p{N}]|[^\s\p{L}\p{N}]+"
        },
        "behavior": "Removed",
        "invert": True,
    },
    {
        "type": "ByteLevel",
        "add_prefix_space": False,
        "trim_offsets": True,
        "use_regex": False,
    },
]
# Latin-1 letters plus trailing punctuation: the steps above only lowercase the letters and split off the punctuation.
_PLAIN_WORD = re.compile(r"([A-Za-zÀ-ÖØ-öø-ÿ]+)([.,;:!?]*)")
# Each task caches token ids for this many words (about 200 MB). A smaller cache also reduces the block size.
CACHED_WORDS, _BLOCK_BYTES = 750_000, 4 << 20
_WORDS_PER_CALL = 256


def broadcast_tokenizer(spark: SparkSession, path: str | None = None) -> Broadcast:
    """Broadcast a tokenizer file (a few megabytes) so executors do not need a local copy.

    If no path is given, use the default tokenizer file in the ``TOKENIZER_DIR`` directory.
    """
    tokenizer_file = (
        Path(path) if path else Path(os.environ["TOKENIZER_DIR"], DEFAULT_TOKENIZER)
    )
    return spark.sparkContext.broadcast(tokenizer_file.read_text(encoding="utf-8"))


def encode_blocks(
    tokenizer: Broadcast,
    batches: Iterable[pa.RecordBatch],
    cached_words: int = CACHED_WORDS,
) -> Iterator[tuple[Block, np.ndarray, np.ndarray]]:
    """Yield each block of a task's documents with its token ids and per-document token offsets."""
    encoder = None
    for block in iter_blocks(batches, _BLOCK_BYTES * cached_words // CACHED_WORDS):
        encoder = encoder or Encoder(tokenizer.value, cached_words)
        yield block, *encoder.encode(to_binary_array(block.data, block.offsets))
    pa.default_memory_pool().release_unused()


class Encoder:
    """Produce the same ids as ``Tokenizer.encode(text, add_special_tokens=False)``, without truncation or padding.

    If the tokenizer is known to encode words independently, each task caches token ids per word, which is over
    ten times as fast. Other tokenizers fall back to encoding the full text.
    """

    def __init__(self, tokenizer_json: str, cached_words: int = CACHED_WORDS):
        # Spark already runs one task per core.
        os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")
        self.tokenizer = Tokenizer.from_str(tokenizer_json)
        self.tokenizer.no_truncation()
        self.tokenizer.no_padding()
        self.wordwise = _is_wordwise(json.loads(tokenizer_json))
        self.known: dict[str, bytes] = {}
        self.cached_words = cached_words
        self.for_letters = Tokenizer(self.tokenizer.model)
        self.for_letters.pre_tokenizer = pre_tokenizers.ByteLevel(
            add_prefix_space=False, use_regex=False
        )

    def encode(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Encode binary texts and return the concatenated uint32 token ids and per-text offsets."""
        if not self.wordwise:
            encoded = [self._ids(text) for text in _decode_utf8(texts)]
            return np.concatenate(encoded), lengths_to_offsets(
                np.array([len(ids) for ids in encoded])
            )
        word_lists = pc.ascii_split_whitespace(texts.view(pa.string()))
        words = word_lists.values.view(pa.binary()).dictionary_encode()
        distinct_words = _decode_utf8(words.dictionary)
        self._learn(distinct_words)
        id_bytes, byte_offsets = flatten_bytes(
            pa.array([self.known[word] for word in distinct_words], pa.binary()).take(
                words.indices
            )
        )
        return id_bytes.view("<u4"), byte_offsets[word_lists.offsets.to_numpy()] // 4

    def _ids(self, text: str) -> np.ndarray:
        return np.array(
            self.tokenizer.encode_batch_fast([text], add_special_tokens=False)[0].ids,
            "<u4",
        )

    def _learn(self, words: list[str]) -> None:
        cache = self.known
        if len(cache) > self.cached_words:
            cache.clear()
        plain_words, other_words = {}, set()
        for word in words:
            if word not in cache:
                if word_match := _PLAIN_WORD.fullmatch(word):
                    plain_words[word] = word_match[1].lower(), word_match[2]
                else:
                    other_words.add(word)
        self._encode_new(
            self.for_letters, {letters for letters, _ in plain_words.values()}
        )
        self._encode_new(
            self.tokenizer,
            other_words | {punctuation for _, punctuation in plain_words.values()},
        )
        for word, (letters, punctuation) in plain_words.items():
            cache[word] = cache[letters] + cache[punctuation]

    def _encode_new(self, tokenizer: Tokenizer, words: set[str]) -> None:
        uncached_words = [word for word in words if word not in self.known]
        for batch_start in range(0, len(uncached_words), _WORDS_PER_CALL):
            batch = uncached_words[batch_start : batch_start + _WORDS_PER_CALL]
            encoding = tokenizer.encode(
                batch, is_pretokenized=True, add_special_tokens=False
            )
            id_bytes = np.array(encoding.ids, "<u4").tobytes()
            byte_offsets = (
                4 * np.searchsorted(encoding.word_ids, np.arange(len(batch) + 1))
            ).tolist()
            self.known.update(
                zip(
                    batch,
                    (
                        id_bytes[start:end]
                        for start, end in zip(byte_offsets, byte_offsets[1:])
                    ),
                )
            )


def _decode_utf8(values: pa.Array) -> list[str]:
    return [
        value.decode(errors="replace")
        for value in values.to_numpy(zero_copy_only=False)
    ]


def _is_wordwise(config: dict) -> bool:
    return (
        (config["normalizer"] or {}).get("normalizers") == _WORDWISE_NORMALIZERS
        and (config["pre_tokenizer"] or {}).get("pretokenizers")
        == _WORDWISE_PRE_TOKENIZERS
        and all(
            re.fullmatch(r"<\|\w+\|>", token["content"])
            for token in config["added_tokens"]
        )
    )
