from pathlib import Path

import pyarrow.parquet as pq
import pytest

from tests.helpers import create_arrow_table
from tests.llm.corpora import (
    EDGE_CASE_SCHEMA,
    Corpus,
    build_edge_case_rows,
    resolve_document_texts,
)


@pytest.fixture(scope="session")
def odd_corpus(spark, tmp_path_factory):
    """Edge-case documents in three files, with extra columns that collide with the operators' column names."""
    data_dir = tmp_path_factory.mktemp("odd")
    rows = build_edge_case_rows()
    for part in range(3):
        pq.write_table(
            create_arrow_table(rows[part::3], EDGE_CASE_SCHEMA),
            data_dir / f"{part}.parquet",
        )
    return Corpus(spark.read.parquet(str(data_dir)), resolve_document_texts(rows))


@pytest.fixture(scope="session")
def empty_corpus(odd_corpus):
    return Corpus(odd_corpus.docs.filter("doc_id = -1"), {})


@pytest.fixture(params=["odd_corpus", "empty_corpus"])
def corpus(request):
    return request.getfixturevalue(request.param)


@pytest.fixture(scope="session")
def sample_texts(sample):
    return resolve_document_texts(
        pq.read_table(Path(sample.folder, "documents.parquet")).to_pylist()
    )
