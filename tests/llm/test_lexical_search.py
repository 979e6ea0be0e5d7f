"""Test ranked search against a brute-force reference that scores every document for every query."""

import math
import random
import re
from collections import Counter
from importlib.resources import files

import duckdb
import numpy as np
import pyarrow as pa
import pyarrow.parquet as pq
import pytest

from stridelake.llm import jobs, lexical_search, signatures
from stridelake.llm.blocks import iter_blocks
from tests.helpers import assert_rows_equal, create_df
from tests.llm.corpora import (
    EDGE_CASE_TEXT,
    documents,
    lower_ascii,
    generate_text,
    resolve_document_texts,
)

ITEMS_SCHEMA = "item_id bigint, text string, query string"


def terms(text):
    return re.findall(r"[^\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+", lower_ascii(text))


def brute_force(texts, items, top_k=20):
    term_freqs = {
        doc_id: counts
        for doc_id, text in texts.items()
        if (counts := Counter(terms(text)))
    }
    doc_lengths = {doc_id: counts.total() for doc_id, counts in term_freqs.items()}
    doc_freqs = Counter(term for counts in term_freqs.values() for term in counts)
    num_docs = len(term_freqs)
    total_length = sum(doc_lengths.values())
    for item_id, text in resolve_document_texts(
        {"doc_id": item[0], "text": item[1]} for item in items
    ).items():
        idfs = [
            (
                term,
                math.floor(
                    1000 * math.log((2 * num_docs + 2) / (2 * doc_freqs[term] + 1))
                ),
            )
            for term in terms(text)
        ]
        scores = []
        for doc_id, tf in term_freqs.items():
            length_norm = 75 + 25 * doc_lengths[doc_id] * num_docs // total_length
            if score := sum(
                idf * (10**9 * tf[term] // (1000 * tf[term] + 12 * length_norm))
                for term, idf in idfs
            ):
                scores.append((-score, doc_id))
        yield from (
            (item_id, rank, doc_id, -score)
            for rank, (score, doc_id) in enumerate(sorted(scores)[:top_k], 1)
        )


def generate_skewed_texts(num_texts, max_words):
    rng = random.Random(num_texts)
    vocabulary = [f"w{rank}" for rank in range(3000)]
    weights = [1 / (rank + 1) for rank in range(3000)]
    return {
        n: " ".join(rng.choices(vocabulary, weights, k=rng.randint(1, max_words)))
        for n in range(num_texts)
    }


def test_handles_edge_case_documents_and_queries(spark, corpus):
    queries = [
        generate_text("passage", 63),
        None,
        "",
        "?!",
        EDGE_CASE_TEXT,
        "LA la la li",
        "absent",
        generate_text("copy", 70),
        "äöü",
    ]
    items = [
        *enumerate([*queries, generate_text("long", 3000)]),
        (None, "word"),
        (50, "two"),
        (50, "word"),
        (50, "word"),
    ]
    items = [(*item, "extra") for item in items]
    result_df = lexical_search.search(
        corpus.docs, create_df(spark, items, ITEMS_SCHEMA), top=5
    )
    assert result_df.columns == ["item_id", "rank", "doc_id", "score"]
    assert_rows_equal(result_df, brute_force(corpus.texts, items, 5))


@pytest.mark.parametrize("items", [[], [(1, "?", None)]])
def test_queries_without_terms_return_no_results(spark, odd_corpus, items):
    assert_rows_equal(
        lexical_search.search(odd_corpus.docs, create_df(spark, items, ITEMS_SCHEMA)),
        [],
    )


def test_results_are_exact_with_signature_collisions_ties_and_query_batching(spark):
    texts = generate_skewed_texts(600, 200)
    texts |= dict.fromkeys(range(-150, 750, 3), texts[1])
    items = [(n, text, None) for n, text in generate_skewed_texts(6, 30).items()] + [
        (9, texts[1], None)
    ]
    docs_df = documents(spark, texts)
    index = lexical_search.build_index(docs_df, bits_per_key=1)
    result_df = lexical_search.search(
        docs_df, create_df(spark, items, ITEMS_SCHEMA), 7, index, block_bytes=400
    )
    assert_rows_equal(result_df, brute_force(texts, items, 7))


def test_persisted_index_prunes_most_documents_before_scoring(
    spark, tmp_path, monkeypatch
):
    texts = generate_skewed_texts(3000, 300)
    items = [(n, text, None) for n, text in generate_skewed_texts(10, 30).items()]
    docs_df = documents(spark, texts)
    pair_counts = []
    original_rescore = lexical_search._rescored
    for predicate in ("doc_id < 1000", "doc_id >= 1000"):
        lexical_search.build_index(docs_df.filter(predicate)).segments.write.mode(
            "append"
        ).parquet(str(tmp_path))

    def count_and_rescore(pairs_df, *args):
        pair_counts.append(pairs_df.count())
        return original_rescore(pairs_df, *args)

    monkeypatch.setattr(lexical_search, "_rescored", count_and_rescore)
    index = lexical_search.index_from_segments(spark.read.parquet(str(tmp_path)))
    assert_rows_equal(
        lexical_search.search(docs_df, create_df(spark, items, ITEMS_SCHEMA), 5, index),
        brute_force(texts, items, 5),
    )
    assert sum(pair_counts) < 0.05 * len(texts) * len(items)


@pytest.mark.parametrize(("bits_per_key", "false_share"), [(1, 1), (10, 0.02)])
def test_signature_never_underestimates_term_frequency(bits_per_key, false_share):
    texts = generate_skewed_texts(100, 500)
    batch = pa.record_batch(
        {"doc_id": list(texts), "text": [text.encode() for text in texts.values()]}
    )
    (segment,) = next(signatures.segments(bits_per_key, [batch])).to_pylist()
    vocabulary = segment["terms"].split()
    keys = signatures.term_keys(pa.array(vocabulary))
    bitmaps, doc_bit_positions = signatures.probe_signatures(
        segment["band_sizes"], segment["slices"], keys
    )
    predicted = np.unpackbits(bitmaps, axis=2)[:, :, doc_bit_positions]
    term_freqs = [
        Counter(texts[doc_id].encode().split()) for doc_id in segment["doc_ids"]
    ]
    expected = (
        np.array([[tf[term] for tf in term_freqs] for term in vocabulary])
        >= signatures.LEVELS[:, None, None]
    )
    assert (
        predicted[expected].all()
        and 0 < predicted[0][~expected[0]].mean() < false_share
    )
    assert segment["holders"] == expected[0].sum(axis=1).tolist()


def test_counts_terms_of_long_text_in_chunks(monkeypatch):
    monkeypatch.setattr(signatures, "_SEGMENT_BYTES", 100)
    text = (
        f"{generate_text(1, 900)} {'x' * 9000},{'-' * 300}{EDGE_CASE_TEXT * 9}".replace(
            "a ", "A,"
        )
    )
    (block,) = iter_blocks([pa.record_batch({"text": [text.encode()]})])
    postings = signatures.count_terms(block)
    posting_terms = postings.terms.take(postings.term).cast(pa.string()).to_pylist()
    assert dict(zip(posting_terms, postings.count)) == Counter(terms(text))


def test_job_matches_brute_force_and_reference_sql_on_sample_data(
    spark, sample, sample_texts
):
    items = [
        tuple(row.values())
        for row in pq.read_table(f"{sample.folder}/benchmark.parquet").to_pylist()
    ]
    result_df = jobs.rank_documents(spark, sample.folder)
    assert_rows_equal(result_df, brute_force(sample_texts, items))
    with duckdb.connect() as connection:
        for name in ("documents", "benchmark"):
            connection.read_parquet(f"{sample.folder}/{name}.parquet").create_view(name)
        reference_sql = (
            files("stridelake.llm").joinpath("sql/ranked_documents.sql").read_text()
        )
        assert_rows_equal(result_df, connection.sql(reference_sql).fetchall())
