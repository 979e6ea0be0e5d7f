"""Small test corpora. All text is synthetic."""

import random
import re
import tracemalloc
from string import ascii_lowercase, ascii_uppercase
from typing import NamedTuple

from pyspark.sql import DataFrame

from tests.helpers import create_df

CONFLICTING_COLUMNS = "key row words lines hash length score start end node part count removed fingerprint keep_id".split()
EDGE_CASE_SCHEMA = "doc_id bigint, text string, lang string, " + ", ".join(
    f"`{name}` string" for name in CONFLICTING_COLUMNS
)

EDGE_CASE_TEXT = "ÄÖÜ İstanbul ΟΔΟΣ é \u0301 ǅ\xa0x\u2003y\x85z\x1cq\x00 😀 日本語 don't 'LL 3.14 <|endoftext|> Ça, "
UNKNOWN_LANGUAGE_TEXTS = [
    "Сегодня утром мы долго гуляли вдоль реки.",
    "ذهبنا هذا الصباح في نزهة طويلة على ضفاف النهر.",
    "今天早上我们沿着河边散步了很久。",
    "asdfgh jkl qwerty zxcvb poiuy mnbvc lkjhg wqpxz",
]

_LOWER = str.maketrans(ascii_uppercase, ascii_lowercase)


class Corpus(NamedTuple):
    docs: DataFrame
    texts: dict[int, str]


def split_words(text):
    return re.findall(r"[^\x20\x09-\x0D]+", text)


def lower_ascii(text):
    return text.translate(_LOWER)


def generate_text(seed, num_words, per_line=9, letters="abdeghilmnorstu"):
    rng = random.Random(seed)
    words = [
        "".join(rng.choices(letters, k=rng.randint(1, 8))) for _ in range(num_words)
    ]
    return "\n".join(
        " ".join(words[start : start + per_line])
        for start in range(0, num_words, per_line)
    )


def documents(spark, texts, num_partitions=3):
    """Create a documents DataFrame from a dict of texts keyed by ID, or a sequence numbered from 0."""
    rows = list(texts.items() if isinstance(texts, dict) else enumerate(texts))
    return create_df(spark, rows, "doc_id bigint, text string").repartition(
        num_partitions
    )


def measure_peak_memory(func):
    """Call `func` and return its result and the peak traced memory in bytes."""
    tracemalloc.start()
    try:
        return func(), tracemalloc.get_traced_memory()[1]
    finally:
        tracemalloc.stop()


def resolve_document_texts(rows):
    """Map each non-null document ID to its lexicographically greatest text, treating null text as empty."""
    texts = {}
    for row in rows:
        if row["doc_id"] is not None:
            texts[row["doc_id"]] = max(texts.get(row["doc_id"], ""), row["text"] or "")
    return texts


def build_edge_case_rows():
    passage = generate_text("passage", 63)
    long_text = generate_text("long", 30_000)
    texts = [
        (-(2**40), generate_text(1, 40) + "\n" + passage),
        (0, None),
        (1, ""),
        (2, " \t\r\n\x0b\x0c "),
        (3, "word"),
        (4, "Two Words"),
        (5, "two words"),
        (6, passage),
        (7, passage.upper()),
        (
            8,
            generate_text(2, 27)
            + "\n\n"
            + passage.replace("\n", " \r\n\n")
            + "\n"
            + generate_text(3, 30),
        ),
        (9, passage + "\n" + passage),
        (10, EDGE_CASE_TEXT * 4),
        (11, "äöü İstanbul"),
        (12, "ÄÖÜ İstanbul"),
        (13, "la " * 700),
        (14, "la " * 25 + "li"),
        (15, "x" * 5000),
        (16, "y" + "x" * 49 + "y" + "x" * 50),
        (17, "one\ntwo\n" * 40),
        (18, "12345 !!! 678"),
        (19, long_text),
        (20, long_text[:90_000] + " changed " + long_text[90_020:]),
        (23, "again and again and so " * 5),
        (24, "ho " * 21),
        (21, generate_text(4, 80)),
        (21, generate_text(4, 80)),
        (22, generate_text(5, 60)),
        (22, generate_text(6, 30)),
        (22, None),
        (None, passage),
        (None, None),
        (
            2**62,
            generate_text(7, 22) + " " + passage[100:400] + " " + generate_text(8, 25),
        ),
    ]
    texts += [(100 + index, generate_text("copy", 70)) for index in range(15)]
    extra_columns = dict.fromkeys(CONFLICTING_COLUMNS, "extra") | {"score": None}
    return [
        {"doc_id": doc_id, "text": text, "lang": None if index % 5 == 0 else "xx"}
        | extra_columns
        for index, (doc_id, text) in enumerate(texts)
    ]
