from itertools import groupby

from stridelake.llm import jobs, line_dedup
from tests.helpers import assert_rows_equal, get_executed_plan
from tests.llm.corpora import documents


def brute_force(texts, window_size=3):
    seen = set()
    for doc_id, text in sorted(texts.items()):
        lines = text.split("\n") if text else []
        nonblank_lines = [
            (i, stripped)
            for i, line in enumerate(lines)
            if (stripped := line.strip(" \t\x0b\x0c\r"))
        ]
        removed_indices = set()
        for start in range(len(nonblank_lines) - window_size + 1):
            indices, window = zip(*nonblank_lines[start : start + window_size])
            if window in seen:
                removed_indices.update(range(indices[0], indices[-1] + 1))
            seen.add(window)
        runs = [
            list(run)
            for is_removed, run in groupby(
                range(len(lines)), removed_indices.__contains__
            )
            if is_removed
        ]
        spans = [{"start": run[0], "end": run[-1] + 1} for run in runs]
        deduped_text = "\n".join(
            line for i, line in enumerate(lines) if i not in removed_indices
        )
        yield doc_id, len(lines), len(removed_indices), spans, deduped_text


def test_handles_edge_case_documents(corpus):
    assert_rows_equal(
        line_dedup.remove_repeated_lines(corpus.docs), brute_force(corpus.texts)
    )


def test_merges_overlapping_windows_and_keeps_short_repeats(spark):
    docs_df = documents(spark, ["a\nb\nc\nd", "x\na\nb\n\nc\nd\ny", "a\nb\nz\nc\nd"])
    result_df = line_dedup.remove_repeated_lines(docs_df)
    assert_rows_equal(
        result_df.select("doc_id", "text"),
        [(0, "a\nb\nc\nd"), (1, "x\ny"), (2, "a\nb\nz\nc\nd")],
    )
    plan = get_executed_plan(result_df)
    assert "Python" not in plan and "Arrow" not in plan


def test_deduplicates_passage_in_more_documents_than_salt_buckets(spark):
    texts = {doc_id: f"{doc_id}\nall\nrights\nreserved" for doc_id in range(1500)}
    assert_rows_equal(
        line_dedup.remove_repeated_lines(documents(spark, texts), 2),
        brute_force(texts, 2),
    )


def test_job_matches_brute_force_on_sample_data(spark, sample, sample_texts):
    assert_rows_equal(jobs.dedup_lines(spark, sample.folder), brute_force(sample_texts))
