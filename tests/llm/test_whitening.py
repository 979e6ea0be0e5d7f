"""Test whitening against exact rational arithmetic and a directly computed covariance matrix."""

import math
from fractions import Fraction

import numpy as np
import pyarrow.parquet as pq
import pytest

from stridelake.llm import jobs, whitening
from tests.helpers import create_arrow_table, assert_rows_equal, create_df

EMBEDDINGS_SCHEMA = "vec_id bigint, embedding array<double>, vector string, pos string"


def table(spark, vectors, num_partitions=3):
    rows = [(vec_id, vector, "extra", None) for vec_id, vector in enumerate(vectors)]
    return create_df(spark, rows, EMBEDDINGS_SCHEMA).repartition(num_partitions)


def brute_force(rows):
    valid_rows = [
        (n, v)
        for n, v, *_ in rows
        if v is not None and all(c is not None and math.isfinite(c) for c in v)
    ]
    dim = max(len(vector) for _, vector in valid_rows)
    quantised = [
        (n, (*(math.floor(256 * c) for c in v), *[0] * (dim - len(v))))
        for n, v in valid_rows
    ]
    distinct_vectors = np.array(sorted({x for _, x in quantised}))
    n = len(distinct_vectors)
    sums = distinct_vectors.sum(axis=0)
    covariance = np.cov(distinct_vectors.T, bias=True)
    variances, axes = np.linalg.eigh(covariance)
    for vec_id, x in quantised:
        deviation = sum((n * entry - int(total)) ** 2 for entry, total in zip(x, sums))
        for component in range(1, 5):
            variance = variances[-component]
            axis = axes[:, -component]
            value = (
                (x - sums / n)
                @ axis
                * np.sign(axis[np.abs(axis).argmax()])
                / math.sqrt(variance)
            )
            yield vec_id, component, n, deviation, float(value), float(
                variance / covariance.trace()
            ), 0.0


def test_job_matches_reference_on_sample_vectors(spark, sample):
    rows = [
        tuple(row.values())
        for row in pq.read_table(f"{sample.folder}/embeddings.parquet").to_pylist()
    ]
    assert_rows_equal(jobs.whiten_embeddings(spark, sample.folder), brute_force(rows))


def test_job_handles_edge_case_rows_and_heavily_duplicated_vector(spark, tmp_path):
    vectors = (
        np.random.default_rng(0).normal(size=(1200, 6)).tolist() + [[0.5] * 6] * 600
    )
    vectors += [
        None,
        [],
        [1.0, 2.0],
        [-0.0] * 6,
        [0.0] * 6,
        [1.0, None],
        [math.nan],
        [0.1, math.inf],
        [-math.inf],
    ]
    rows = [(vec_id, vector, "extra", None) for vec_id, vector in enumerate(vectors)]
    rows += [rows[0], (None, [0.25] * 6, None, None), (1, [0.75] * 6, None, None)]
    pq.write_table(
        create_arrow_table(rows, EMBEDDINGS_SCHEMA), tmp_path / "embeddings.parquet"
    )
    assert_rows_equal(jobs.whiten_embeddings(spark, str(tmp_path)), brute_force(rows))


@pytest.mark.parametrize(
    ("offset", "spread"), [(0, 9), (2**52, 9), (-(2**30), 2**40), (0, 2**62)]
)
def test_covariance_is_correctly_rounded_at_any_magnitude(spark, offset, spread):
    vectors = (
        np.random.default_rng(1).integers(-spread, spread, (40, 3)) + offset
    ).tolist()
    sums = np.array(vectors, object).sum(axis=0)
    centred = np.array(vectors, object) - [Fraction(total, 40) for total in sums]
    vectors_df = create_df(
        spark, [(vector,) for vector in vectors], "vector array<bigint>"
    ).repartition(4)
    assert (
        whitening.polarised_covariance(vectors_df, 40, sums)
        == (centred.T @ centred / 40).astype(float)
    ).all()


def test_correlated_vectors_whiten_to_identity_covariance_regardless_of_partitioning(
    spark,
):
    rng = np.random.default_rng(2)
    vectors = (rng.normal(size=(300, 12)) @ rng.normal(size=(12, 12)) + 1e6).tolist()
    model, refit_model = (
        whitening.fit_whitening(table(spark, vectors, num_partitions))
        for num_partitions in (1, 7)
    )
    assert (
        model.axes == refit_model.axes
    ).all() and model.explained.sum() == pytest.approx(1)
    whitened = np.array(
        [
            row.whitened
            for row in whitening.whiten(table(spark, vectors), model).collect()
        ]
    )
    assert (
        np.abs(np.cov(whitened.T, bias=True) - np.eye(12)).max() < 1e-9
        and model.identity_error < 1e-9
    )


def test_whitens_tied_components_and_drops_zero_variance_components(spark):
    corners_df = table(spark, [[x, y, 3.0] for x in (-1.0, 1.0) for y in (-1.0, 1.0)])
    model = whitening.fit_whitening(corners_df, components=4)
    assert model.explained.tolist() == [0.5, 0.5] and model.identity_error < 1e-12


@pytest.mark.parametrize("vectors", [[], [None], [[]], [[1.0, 2.0]] * 3])
def test_fewer_than_two_distinct_vectors_yield_no_components(spark, vectors):
    embeddings_df = table(spark, vectors)
    result_df = whitening.whiten(embeddings_df, whitening.fit_whitening(embeddings_df))
    assert_rows_equal(
        result_df,
        [
            (vec_id, [], 0)
            for vec_id, vector in enumerate(vectors)
            if vector is not None
        ],
    )


def test_deviation_is_null_on_int64_overflow(spark):
    embeddings_df = table(spark, [[-1e300], [0.0], [1e300], [2.0**21]])
    result_df = whitening.whiten(
        embeddings_df, whitening.fit_whitening(embeddings_df)
    ).select("vec_id", "deviation")
    assert_rows_equal(
        result_df,
        [(0, None), (1, (2**29 - 1) ** 2), (2, None), (3, (3 * 2**29 + 1) ** 2)],
    )


def test_job_returns_no_rows_for_empty_table(spark, tmp_path):
    pq.write_table(
        create_arrow_table([], EMBEDDINGS_SCHEMA), tmp_path / "embeddings.parquet"
    )
    assert_rows_equal(jobs.whiten_embeddings(spark, str(tmp_path)), [])
