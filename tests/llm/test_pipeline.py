import pyarrow.parquet as pq
import pytest

import corpus_pipeline
from tests.helpers import create_arrow_table
from tests.llm.corpora import (
    EDGE_CASE_SCHEMA,
    build_edge_case_rows,
    generate_text,
    resolve_document_texts,
)
from tests.llm.test_simhash_dedup import find_components, compute_simhash


def run_pipeline_stages(spark, folder, rows, benchmark_items):
    """Run the pipeline, check that the filters preserve all columns, and return each stage's output document IDs."""
    pq.write_table(
        create_arrow_table(rows, EDGE_CASE_SCHEMA), folder / "documents.parquet"
    )
    pq.write_table(
        create_arrow_table(benchmark_items, "item_id bigint, text string"),
        folder / "benchmark.parquet",
    )
    packed = corpus_pipeline.run(spark, str(folder), str(folder / "out"))
    assert packed.columns == [
        "doc_id",
        "piece",
        "start",
        "length",
        "ids_crc32",
        "sequence_id",
        "offset",
    ]
    results = [
        pq.read_table(folder / "out" / name) for name, _ in corpus_pipeline.STAGES
    ]
    for result in results[:-1]:
        assert (
            result.schema.names == create_arrow_table([], EDGE_CASE_SCHEMA).schema.names
        )
        assert len(result) == len(set(result["doc_id"].to_pylist()))
    return [set(result["doc_id"].to_pylist()) for result in results]


def test_each_stage_drops_only_expected_documents(spark, tmp_path):
    benchmark_text = generate_text("item", 30)
    extra_texts = {
        200: f"{generate_text(200, 40)} {benchmark_text} {generate_text(201, 40)}",
        201: generate_text(202, 90),
        202: generate_text(202, 90, per_line=5),
    }
    rows = build_edge_case_rows() + [
        {"doc_id": doc_id, "text": text, "lang": "xx"}
        for doc_id, text in extra_texts.items()
    ]
    language_filtered, exact_deduped, near_deduped, decontaminated, packed = (
        run_pipeline_stages(spark, tmp_path, rows, [(1, benchmark_text), (2, None)])
    )
    assert set(resolve_document_texts(rows)) - language_filtered == {0, 1, 2, 18}
    assert language_filtered - exact_deduped == {4, 6, *range(100, 114)}
    assert {14, 20, 202} <= exact_deduped - near_deduped <= {9, 14, 20, 202}
    assert near_deduped - decontaminated == {200}
    assert packed == decontaminated


def test_empty_tables_pass_through(spark, tmp_path):
    assert run_pipeline_stages(spark, tmp_path, [], []) == [set()] * 5


@pytest.mark.parametrize(
    ("name", "stage"),
    corpus_pipeline.STAGES[:-1],
    ids=dict(corpus_pipeline.STAGES[:-1]),
)
def test_filter_stage_handles_edge_cases_in_isolation(
    spark, odd_corpus, tmp_path, name, stage
):
    benchmark_items = [
        (1, " ".join(generate_text(4, 80).split()[10:40])),
        (2, None),
        (None, generate_text("copy", 70)),
    ]
    pq.write_table(
        create_arrow_table(benchmark_items, "item_id bigint, text string"),
        tmp_path / "benchmark.parquet",
    )
    filtered_df = stage(spark, odd_corpus.docs, str(tmp_path))
    assert filtered_df.schema.simpleString() == odd_corpus.docs.schema.simpleString()

    rows = filtered_df.collect()
    assert len(rows) == len({row["doc_id"] for row in rows})
    assert all(
        (row["text"] or "") == odd_corpus.texts[row["doc_id"]] and row["key"] == "extra"
        for row in rows
    )
    components = find_components(
        {doc_id: compute_simhash(text) for doc_id, text in odd_corpus.texts.items()}
    )
    expected_dropped = {
        "language_id": {0, 1, 2, 18},
        "exact_dedup": {0, 4, 6, *range(100, 114)},
        "near_dedup": {
            doc_id
            for doc_id, component_id in components.items()
            if doc_id != component_id
        },
        "decontamination": {21},
    }
    assert (
        set(odd_corpus.texts) - {row["doc_id"] for row in rows}
        == expected_dropped[name]
    )


def test_packing_handles_edge_cases_in_isolation(spark, odd_corpus, tmp_path):
    pieces = corpus_pipeline.pack(spark, odd_corpus.docs, str(tmp_path)).collect()
    assert sorted(piece["doc_id"] for piece in pieces if piece["piece"] == 0) == sorted(
        odd_corpus.texts
    )
    assert [piece["length"] for piece in pieces if piece["doc_id"] in (0, 1, 2)] == [
        1,
        1,
        1,
    ]
    assert all(piece["offset"] + piece["length"] <= 4096 for piece in pieces)


def test_language_stage_keeps_requested_languages_and_handles_missing_labels(
    spark, sample
):
    docs = spark.read.parquet(f"{sample.folder}/documents.parquet")
    filtered_df = corpus_pipeline.filter_languages(spark, docs, sample.folder, ["de"])
    assert filtered_df.filter("lang = 'de'").count() > 0.9 * max(
        filtered_df.count(), docs.filter("lang = 'de'").count()
    )
    assert (
        corpus_pipeline.filter_languages(
            spark, docs.drop("lang"), sample.folder
        ).count()
        == docs.count()
    )
