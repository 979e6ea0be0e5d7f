import random
from collections import Counter

import pyarrow.parquet as pq
import pytest
import regex
import xxhash

from stridelake.llm import decontamination, jobs
from tests.helpers import assert_rows_equal, get_executed_plan, create_df
from tests.llm.corpora import documents, generate_text, resolve_document_texts

ITEMS_SCHEMA = "item_id bigint, text string, size string"
UNSPACED_SCRIPTS = r"\p{Han}\p{Hiragana}\p{Katakana}\p{Thai}"
STRICT_OPTIONS = {"shingle_words": 5, "threshold": 0.8}


def tokenize_words(text):
    return regex.findall(
        rf"(?V1)[[\p{{L}}\p{{M}}\p{{N}}]--[{UNSPACED_SCRIPTS}]]+|[{UNSPACED_SCRIPTS}]",
        (text or "").lower(),
    )


def build_shingles(tokens, width):
    return [
        " ".join(tokens[start : start + width])
        for start in range(len(tokens) - width + 1)
    ]


def simhash(shingles):
    hashes = [xxhash.xxh64_intdigest(shingle.encode(), 42) for shingle in shingles]
    return sum(
        1 << bit
        for bit in range(64)
        if 2 * sum(digest >> bit & 1 for digest in hashes) > len(hashes)
    )


def brute_force(texts, items, shingle_words=3, threshold=0.6, radius=15):
    items = [
        (item_id, tokenize_words(text))
        for item_id, text, *_ in items
        if item_id is not None and tokenize_words(text)
    ]
    best_matches = {}
    for doc_id, text in texts.items():
        shingles_by_width = {
            width: build_shingles(tokenize_words(text), width)
            for width in range(1, shingle_words + 1)
        }
        doc_shingles = set().union(*shingles_by_width.values())
        for item_id, item_tokens in items:
            item_shingles = build_shingles(
                item_tokens, width := min(len(item_tokens), shingle_words)
            )
            is_candidate = (
                sum(shingle in doc_shingles for shingle in item_shingles)
                / len(item_shingles)
                >= threshold
            )
            for start in range(len(shingles_by_width[width]) * is_candidate):
                window = shingles_by_width[width][start : start + len(item_shingles)]
                overlap = (Counter(window) & Counter(item_shingles)).total()
                similarity = overlap / (len(window) + len(item_shingles) - overlap)
                if (
                    similarity >= threshold
                    and (
                        distance := (
                            simhash(window) ^ simhash(item_shingles)
                        ).bit_count()
                    )
                    <= radius
                ):
                    match = (
                        -similarity,
                        start,
                        len(item_tokens),
                        distance,
                        len(window) + width - 1,
                    )
                    best_matches[doc_id, item_id] = min(
                        best_matches.get((doc_id, item_id), match), match
                    )
    return [
        (*key, -match[0], match[3], match[1], match[4])
        for key, match in best_matches.items()
    ]


def test_handles_edge_case_documents_and_items(spark, corpus):
    passage = generate_text("passage", 63)
    items = [
        (1, passage),
        (1, passage),
        (1, generate_text(1, 40)),
        (2, None),
        (3, "two words"),
        (None, passage),
    ]
    items = [
        (item_id, text, "extra")
        for item_id, text in [*items, (4, "la " * 9), (5, generate_text("absent", 30))]
    ]
    result_df = decontamination.find_benchmark_items(
        corpus.docs, create_df(spark, items, ITEMS_SCHEMA)
    )
    assert_rows_equal(result_df, brute_force(corpus.texts, items))


def test_finds_all_windows_within_hamming_radius(spark):
    items = [
        (item_id, generate_text(item_id, 45 + item_id), None) for item_id in range(30)
    ]
    texts = {}
    for item_id, item_text, _ in items:
        words = item_text.split()
        words[item_id] = "changed"
        texts[item_id] = (
            f"{generate_text(-item_id - 1, 20)} {' '.join(words)} {generate_text(100 + item_id, 20)}"
        )
        texts[100 + item_id] = " ".join(item_text.upper().split()[:-4]).replace(
            " ", ", "
        )
        texts[200 + item_id] = (
            " ".join(item_text.split()[:20]) + " " + generate_text(200 + item_id, 60)
        )
    docs_df = documents(spark, texts)
    benchmark_df = create_df(spark, items, ITEMS_SCHEMA)
    narrow_matches = brute_force(texts, items, radius=7, **STRICT_OPTIONS)
    wide_matches = brute_force(texts, items, **STRICT_OPTIONS)
    assert (
        0 < len(narrow_matches) < len(wide_matches)
        and len(wide_matches) >= 55
        and all(row[0] < 200 for row in wide_matches)
    )
    assert_rows_equal(
        decontamination.find_benchmark_items(
            docs_df, benchmark_df, radius=7, **STRICT_OPTIONS
        ),
        narrow_matches,
    )
    result_df = decontamination.find_benchmark_items(
        docs_df, benchmark_df, **STRICT_OPTIONS
    )
    assert_rows_equal(result_df, wide_matches)
    plan = get_executed_plan(result_df)
    assert not any(
        name in plan for name in ("Python", "Arrow", "Cartesian", "NestedLoop")
    )


def test_finds_all_items_when_document_contains_entire_benchmark(spark):
    items = [(item_id, generate_text(item_id, 40), None) for item_id in range(400)]
    doc_text = "\n".join(text for _, text, _ in items)
    result_df = decontamination.find_benchmark_items(
        documents(spark, {7: doc_text}), create_df(spark, items, ITEMS_SCHEMA)
    )
    lengths = [len(tokenize_words(text)) for _, text, _ in items]
    assert_rows_equal(
        result_df,
        [
            (7, item_id, 1.0, 0, sum(lengths[:item_id]), lengths[item_id])
            for item_id in range(400)
        ],
    )


def test_finds_short_items_and_items_without_spaces(spark):
    questions = [
        "Serendipity",
        "Moby Dick",
        "Who wrote it?",
        "Who wrote Moby Dick?",
        "中国的首都是哪一座城市请说明理由",
        "ปลาวาฬ",
    ]
    texts = {
        n: f"{generate_text(n, 9)} 问：{question}答 {generate_text(9 + n, n)}"
        for n, question in enumerate(questions)
    }
    texts |= {10: "moby", 11: "Who wrote", 12: "中国的城市", 13: "serendipity"}
    items = [(item_id, question, None) for item_id, question in enumerate(questions)]
    expected = brute_force(texts, items)
    assert {row[:2] for row in expected} == {*zip(range(6), range(6)), (3, 1), (13, 0)}
    assert_rows_equal(
        decontamination.find_benchmark_items(
            documents(spark, texts), create_df(spark, items, ITEMS_SCHEMA)
        ),
        expected,
    )


@pytest.mark.parametrize("settings", [{}, {"shingle_words": 2, "threshold": 0.4}])
def test_prefilters_have_no_false_negatives_on_heavily_edited_items(spark, settings):
    rng, texts = random.Random(3), {}
    items = [
        (item_id, generate_text(item_id, 1 + item_id, letters="ab"), None)
        for item_id in range(1, 60)
    ]
    for doc_id in range(400):
        words = rng.choice(items)[1].split()
        for _ in range(rng.randrange(5)):
            start = rng.randrange(len(words) + 1)
            words[start : start + rng.randrange(3)] = ["x"] * rng.randrange(3)
        texts[doc_id] = " ".join(
            ["y"] * rng.randrange(3) + words + ["z"] * rng.randrange(3)
        )
    result_df = decontamination.find_benchmark_items(
        documents(spark, texts), create_df(spark, items, ITEMS_SCHEMA), **settings
    )
    assert_rows_equal(result_df, brute_force(texts, items, **settings))


def test_finds_sample_items_with_one_word_changed_without_false_positives(
    spark, large_sample
):
    items = pq.read_table(f"{large_sample.folder}/benchmark.parquet").to_pylist()
    texts = resolve_document_texts(
        pq.read_table(f"{large_sample.folder}/documents.parquet").to_pylist()
    )
    exact_match_ids = {
        doc_id
        for doc_id, text in texts.items()
        if any(item["text"] in text for item in items)
    }
    for item in items:
        words = item["text"].split()
        words[len(words) // 2] = "changed"
        texts[-1 - item["item_id"]] = (
            f"{generate_text(1, 30)} {' '.join(words)} {generate_text(2, 30)}"
        )
    benchmark_df = jobs.read_table(spark, large_sample.folder, "benchmark")
    matches = decontamination.find_benchmark_items(
        documents(spark, texts, 8), benchmark_df
    ).collect()
    assert sum(row.doc_id == -1 - row.item_id for row in matches) >= 0.9 * len(items)
    assert exact_match_ids <= {row.doc_id for row in matches}
    for row in (row for row in matches if row.doc_id >= 0):
        assert set(build_shingles(tokenize_words(texts[row.doc_id]), 8)) & set(
            build_shingles(tokenize_words(items[row.item_id]["text"]), 8)
        )


def test_filters_common_phrases_of_large_benchmark_before_join(spark, monkeypatch):
    items = [
        (n, f"{generate_text(n, 15)} one of the most {generate_text(-n, 15)}", None)
        for n in range(1, 2000)
    ]
    texts = {
        n: " ".join(
            f"{generate_text(n + part / 64, 5)} one of the most" for part in range(50)
        )
        for n in range(200)
    }
    benchmark_df = create_df(spark, items, ITEMS_SCHEMA)
    join_inputs = []
    original_lookup = decontamination.lookup
    monkeypatch.setattr(
        decontamination,
        "lookup",
        lambda df, *args: join_inputs.append(df) or original_lookup(df, *args),
    )
    docs_df = documents(spark, texts | {-1: items[7][1]})
    starts_df = decontamination._find_candidate_starts(
        docs_df, decontamination._prepare_benchmark_items(benchmark_df, 3), 3, 0.7
    )
    assert_rows_equal(
        join_inputs[0].select("doc_id").union(starts_df.select("doc_id")).distinct(),
        [(-1,)],
    )


def test_empty_benchmark_drops_no_documents(spark, odd_corpus):
    clean_df = decontamination.drop_contaminated(
        odd_corpus.docs, create_df(spark, [], ITEMS_SCHEMA)
    )
    assert clean_df.columns == odd_corpus.docs.columns
    assert_rows_equal(
        clean_df.select("doc_id"), [(doc_id,) for doc_id in odd_corpus.texts]
    )


def test_job_matches_brute_force_on_sample_data(spark, sample, sample_texts):
    items = [
        tuple(row.values())
        for row in pq.read_table(f"{sample.folder}/benchmark.parquet").to_pylist()
    ]
    match_counts = Counter(row[0] for row in brute_force(sample_texts, items))
    result_df = jobs.find_benchmark_leaks(spark, sample.folder).select(
        "doc_id", "contaminated", "n_items"
    )
    assert match_counts
    assert_rows_equal(
        result_df,
        [
            (doc_id, doc_id in match_counts, match_counts[doc_id])
            for doc_id in sample_texts
        ],
    )
