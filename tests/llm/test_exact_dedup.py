from collections import defaultdict
from hashlib import sha256
from importlib.resources import files

import duckdb
import pytest
from pyspark.sql.functions import substring

from stridelake.llm import exact_dedup, jobs
from tests.helpers import assert_rows_equal
from tests.llm.corpora import documents, lower_ascii


def brute_force(texts, select_id, normalize):
    ids_by_text = defaultdict(list)
    for doc_id, text in texts.items():
        ids_by_text[normalize(text)].append(doc_id)
    return [
        (
            doc_id,
            select_id(ids),
            len(ids),
            doc_id == select_id(ids),
            sha256(text.encode()).hexdigest(),
        )
        for text, ids in ids_by_text.items()
        for doc_id in ids
    ]


def test_case_insensitive_dedup_keeps_largest_id(corpus):
    result_df = exact_dedup.mark_duplicates(corpus.docs, keep="largest", fold_case=True)
    assert_rows_equal(result_df, brute_force(corpus.texts, max, lower_ascii))


@pytest.mark.parametrize("fan_in, partitions", [(2, 7), (3, 10)])
def test_finds_duplicates_across_multiple_merge_rounds(spark, fan_in, partitions):
    texts = {
        doc_id: "hot" if doc_id % 3 == 0 else f"text {doc_id % 200}"
        for doc_id in range(900)
    }
    result_df = exact_dedup.mark_duplicates(
        documents(spark, texts, partitions), fan_in=fan_in
    )
    assert_rows_equal(result_df, brute_force(texts, min, str))


def test_drop_duplicates_preserves_all_columns(odd_corpus):
    deduped_df = exact_dedup.drop_duplicates(odd_corpus.docs)
    assert deduped_df.columns == odd_corpus.docs.columns
    assert_rows_equal(
        deduped_df.select("doc_id", "key"),
        {(row[1], "extra") for row in brute_force(odd_corpus.texts, min, str)},
    )


def test_raises_on_digest_collision(spark, monkeypatch):
    original_key = exact_dedup._key
    monkeypatch.setattr(
        exact_dedup, "_key", lambda text: original_key(substring(text, 1, 4))
    )
    with pytest.raises(exact_dedup.DigestCollisionError):
        exact_dedup.mark_duplicates(documents(spark, ["same start", "same beginning"]))


def test_job_matches_reference_sql(spark, sample):
    with duckdb.connect() as connection:
        connection.read_parquet(f"{sample.folder}/documents.parquet").create_view(
            "documents"
        )
        expected = connection.sql(
            files("stridelake.llm").joinpath("sql/exact_copies.sql").read_text()
        ).fetchall()
    assert_rows_equal(jobs.group_exact_copies(spark, sample.folder), expected)
