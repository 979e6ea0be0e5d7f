"""Tests for the language and quality models: numerical correctness, held-out accuracy and edge cases."""

import random
import zlib
from dataclasses import replace
from functools import partial

import numpy as np
import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from pyspark.sql.functions import col, lit

from stridelake.llm import jobs, language, quality
from stridelake.llm.blocks import iter_blocks
from stridelake.llm.byte_network import ByteNetwork
from stridelake.llm.text_style import style_features
from tests.helpers import assert_rows_equal, create_df
from tests.llm.corpora import (
    UNKNOWN_LANGUAGE_TEXTS,
    EDGE_CASE_TEXT,
    documents,
    generate_text,
    measure_peak_memory,
)

ALPHABETS = {"aa": "abdeghi", "bb": "klmnopu", "rare": "äöüßrst"}


@pytest.fixture(scope="module")
def labelled(spark):
    langs = ["aa"] * 200 + ["bb"] * 30 + ["rare"] * 2
    rows = [
        (doc_id, generate_text(doc_id, 50, letters=ALPHABETS[lang]), lang)
        for doc_id, lang in enumerate(langs)
    ]
    rows += [
        (300, "no label", None),
        (301, None, "silent"),
        (302, "1 2 3", "digits"),
        (None, "no id", "lost"),
    ]
    return create_df(spark, rows, "doc_id bigint, text string, lang string")


@pytest.fixture(scope="module")
def model(labelled):
    return language.train_language_model(labelled, max_examples=30, steps=60)


def read_labels(sample, table, column):
    return {
        row["doc_id"]: row[column]
        for row in pq.read_table(f"{sample.folder}/{table}.parquet").to_pylist()
    }


def test_network_gradients_match_finite_differences():
    rng = np.random.default_rng(0)
    banks = [rng.normal(size=(width, 257, 3)) for width in (2, 3)]
    network = ByteNetwork(banks, rng.normal(size=(6, 2)), rng.normal(size=2))
    windows = rng.integers(0, 5, (4, 9))
    labels = np.array([0, 1, 1, 0])

    def compute_loss():
        return -np.log(network.probabilities(windows)[np.arange(4), labels]).mean()

    for params, gradient in zip(
        [*banks, network.weights, network.bias], network.gradients(windows, labels)
    ):
        step = 1e-7 * rng.normal(size=params.shape)
        initial_loss = compute_loss()
        params += step
        assert compute_loss() - initial_loss == pytest.approx(
            (gradient * step).sum(), rel=1e-3
        )


def test_small_sample_covers_all_languages_regardless_of_partitioning(labelled, model):
    retrained = language.train_language_model(
        labelled.repartition(5), max_examples=30, steps=60
    )
    assert model.languages == retrained.languages == sorted(ALPHABETS)
    assert (model.network.weights == retrained.network.weights).all()


def test_language_prediction_and_filter_use_full_text(spark, model):
    aa, bb, rare = (
        generate_text(lang, 400, letters=letters) for lang, letters in ALPHABETS.items()
    )
    docs = documents(
        spark, [aa.upper(), rare, aa + " " + bb * 30, aa + " " + bb, None, "", "12 + 3"]
    )
    predictions = {
        row.doc_id: row for row in language.identify_languages(docs, model).collect()
    }
    assert [predictions[doc_id].lang_pred for doc_id in (0, 1, 2, 4, 5, 6)] == [
        "aa",
        "rare",
        "bb",
        "und",
        "und",
        "und",
    ]
    assert (
        predictions[3].score < 0.6 < 0.9 < predictions[2].score
        and predictions[4].score == 0
    )
    assert_rows_equal(
        language.filter_by_language(docs, model).select("doc_id"), [(0,), (1,), (2,)]
    )
    assert_rows_equal(
        language.filter_by_language(docs, model, ["rare"]).select("doc_id"), [(1,)]
    )


def test_scores_match_reference_forward_pass(spark, model):
    texts = [
        generate_text(1, 70, letters=ALPHABETS["aa"] + ALPHABETS["rare"]).title(),
        "k",
        "kl ab " * 43,
        "x" * 128,
    ]

    def predict_probabilities(window):
        symbols = [*window.lower(), *[256] * (128 - len(window))]
        pooled = [
            max(
                sum(bank[n, symbols[pos + n], channel] for n in range(len(bank)))
                for pos in range(129 - len(bank))
            )
            for bank in model.network.banks
            for channel in range(bank.shape[2])
        ]
        exp_logits = np.exp(
            np.float64(pooled) @ model.network.weights + model.network.bias
        )
        return exp_logits / exp_logits.sum()

    for doc_id, predicted, score in language.identify_languages(
        documents(spark, texts), model
    ).collect():
        data = texts[doc_id].encode()
        windows = [data[pos : pos + 128] for pos in range(0, len(data), 128)]
        mean = sum(
            len(window) * predict_probabilities(window) for window in windows
        ) / len(data)
        assert (predicted, score) == (
            model.languages[mean.argmax()],
            pytest.approx(mean.max(), abs=1e-4),
        )


def test_tie_resolves_to_first_language(spark, model):
    tied_network = replace(
        model.network, weights=0 * model.network.weights, bias=np.float32([-99, 0, 0])
    )
    result = language.identify_languages(
        documents(spark, ["any text"]), model._replace(network=tied_network)
    )
    assert_rows_equal(result, [(0, "bb", 0.5)])


def test_multi_block_text_is_scored_in_full(spark, model):
    aa, bb = (
        generate_text(lang, 300, letters=ALPHABETS[lang]) + " " for lang in ("aa", "bb")
    )
    docs = documents(spark, [aa * 700 + bb * 1400, bb * 700 + "xyz " * 600_000])
    unit_baseline_model = model._replace(usual_shares=np.ones(3))
    mixed, noisy = (
        language.identify_languages(docs, unit_baseline_model, with_familiarity=True)
        .orderBy("doc_id")
        .collect()
    )
    assert (mixed.lang_pred, mixed.score) == (
        "bb",
        pytest.approx(2 / 3, abs=0.03),
    ) and 0.2 < noisy.familiarity < 0.4


def test_filter_drops_unknown_scripts_and_noise_but_keeps_good_documents(spark, sample):
    docs = jobs.read_table(spark, sample.folder)
    labels = read_labels(sample, "labels", "quality")
    unknown_docs = documents(
        spark, {-1 - i: text for i, text in enumerate(UNKNOWN_LANGUAGE_TEXTS)}
    )
    retained = language.filter_by_language(
        docs.select("doc_id", "text").union(unknown_docs),
        jobs.fit_language_model(docs),
        None,
        0.5,
    )
    retained = {row.doc_id for row in retained.select("doc_id").collect()}
    assert (
        min(retained) >= 0
        and np.mean([doc_id in retained for doc_id in labels if labels[doc_id]]) > 0.99
    )


def test_language_identification_handles_edge_cases(corpus):
    model = language.train_language_model(corpus.docs, steps=5)
    expected = [
        (n, "xx", 1.0) if any(map(str.isalpha, text)) else (n, "und", 0.0)
        for n, text in corpus.texts.items()
    ]
    assert_rows_equal(language.identify_languages(corpus.docs, model), expected)


@pytest.mark.parametrize("columns", [["lang"], []])
def test_filter_without_labels_drops_only_texts_without_letters(spark, columns):
    docs = documents(spark, ["some words", "123", None]).withColumns(
        {name: lit(None) for name in columns}
    )
    model = language.train_language_model(docs)
    assert_rows_equal(
        language.identify_languages(docs, model),
        [(doc_id, "und", 0.0) for doc_id in range(3)],
    )
    assert_rows_equal(language.filter_by_language(docs, model).select("doc_id"), [(0,)])


def test_language_accuracy_on_held_out_documents(spark, sample):
    labels = read_labels(sample, "documents", "lang")
    rows = jobs.identify_languages(spark, sample.folder).collect()
    assert {row.doc_id: row.held_out for row in rows} == {
        n: zlib.crc32(str(n).encode()) % 4 == 2 for n in labels
    }
    assert (
        np.mean([row.lang_pred == labels[row.doc_id] for row in rows if row.held_out])
        > 0.98
    )


def non_negative_risk(weights, positives, unlabelled, prior):
    """Return the non-negative PU risk with weight decay, and the negative-class risk before clamping at zero."""
    negative_risk = (
        np.logaddexp(0, unlabelled @ weights).mean()
        - prior * np.logaddexp(0, positives @ weights).mean()
    )
    positive_risk = prior * np.logaddexp(0, -positives @ weights).mean()
    return (
        positive_risk
        + max(negative_risk, 0)
        + quality.WEIGHT_DECAY * weights @ weights / 2,
        negative_risk,
    )


@pytest.mark.parametrize(
    ("prior", "sign_of_loss_on_bad"), [(0.3, 1), (0.5, 0), (0.8, -1)]
)
def test_fitted_weights_minimise_non_negative_risk(prior, sign_of_loss_on_bad):
    rng = np.random.default_rng(0)
    positives, good, bad = (
        np.column_stack([rng.normal(mean, 1, (200, 2)), np.ones(200)])
        for mean in (2, 2, -2)
    )
    unlabelled = np.vstack([good, bad])
    initial_model = quality.QualityModel(np.zeros(3), prior)
    weights = quality.minimise_risk(
        initial_model, positives, partial(quality.logistic_loss, unlabelled), 1e-12
    )
    min_risk, negative_risk = non_negative_risk(weights, positives, unlabelled, prior)
    assert np.sign(round(negative_risk, 6)) == sign_of_loss_on_bad
    for perturbation in rng.normal(size=(2000, 3)) * np.logspace(-4, 1, 2000)[:, None]:
        assert (
            non_negative_risk(weights + perturbation, positives, unlabelled, prior)[0]
            > min_risk - 1e-10
        )


def test_training_on_non_iid_partitions_matches_local_fit(spark, large_sample):
    docs = jobs.read_table(spark, large_sample.folder)
    labels = read_labels(large_sample, "labels", "quality")
    styles = quality.build_style_table(docs)
    trusted = jobs.read_table(spark, large_sample.folder, "labels").filter(
        "quality = 1"
    )
    rows = {
        doc_id: np.append(np.frombuffer(packed, np.float32), 1.0)
        for doc_id, packed in styles.collect()
    }
    positives = np.array([rows[n] for n in rows if labels.get(n) == 1])
    unlabelled = np.array(list(rows.values()))

    joined_df = styles.join(docs.drop("text"), "doc_id").checkpoint()
    partitioned_dfs = [
        joined_df.repartitionByRange(num_partitions, key)
        for num_partitions, key in ((1, "doc_id"), (4, "lang"), (7, "n_chars"))
    ]
    models = [
        quality.train_quality_model(df.checkpoint(), trusted) for df in partitioned_dfs
    ]
    initial_model = quality.QualityModel(
        np.zeros(unlabelled.shape[1]),
        quality.conservative_prior(models[0].prior, len(positives)),
    )
    local_weights = quality.minimise_risk(
        initial_model, positives, partial(quality.logistic_loss, unlabelled), 1e-13
    )
    for model in models:
        assert model.weights == pytest.approx(models[0].weights, abs=1e-8)
        assert unlabelled @ model.weights == pytest.approx(
            unlabelled @ local_weights, abs=0.01
        )


def test_sliced_style_features_match_unsliced_with_bounded_memory():
    (block,) = iter_blocks(
        [
            pa.record_batch(
                {
                    "text": [
                        (
                            generate_text("long", 200_000) * 8
                            + EDGE_CASE_TEXT
                            + "la " * 99
                        ).encode()
                    ]
                }
            )
        ]
    )
    sliced, peak_bytes = measure_peak_memory(lambda: style_features(block))
    assert (
        sliced == style_features(block, slice_bytes=len(block.data))
    ).all() and peak_bytes < 6 * len(block.data)


@pytest.mark.parametrize("share", [0.3, 0.8])
def test_estimates_prior_and_detects_bad_documents_without_negative_labels(
    spark, share
):
    rng = random.Random(1)
    labels = {doc_id: rng.random() < share for doc_id in range(1200)}
    texts = {
        n: (
            generate_text(n, 60)
            if is_good
            else generate_text(n, 60).replace(" ", " ### ")
        )
        for n, is_good in labels.items()
    }
    styles = quality.build_style_table(documents(spark, texts))
    trusted = create_df(
        spark,
        [(n,) for n in labels if labels[n] and n % 2] + [(None,), (-5,)],
        "doc_id bigint",
    )
    model = quality.train_quality_model(styles, trusted.union(trusted), max_trusted=300)
    assert model.prior == pytest.approx(share, abs=0.1)
    scores = quality.score_quality(styles, model).collect()
    assert np.mean([(row.score >= 0.3) == labels[row.doc_id] for row in scores]) > 0.99


def test_quality_scoring_handles_edge_cases(corpus):
    styles = quality.build_style_table(corpus.docs)
    scores = quality.score_quality(
        styles, quality.train_quality_model(styles, corpus.docs.filter("doc_id > 20"))
    )
    assert_rows_equal(
        scores.select("doc_id", col("score").between(0, 1)),
        [(doc_id, True) for doc_id in corpus.texts],
    )
    untrained = quality.train_quality_model(styles, corpus.docs.limit(0))
    assert_rows_equal(
        quality.score_quality(styles, untrained),
        [(doc_id, 0.5) for doc_id in corpus.texts],
    )


def test_quality_recall_on_held_out_documents(spark, large_sample):
    labels = read_labels(large_sample, "labels", "quality")
    rows = jobs.score_quality(spark, large_sample.folder).collect()
    assert all(
        row.held_out == (zlib.crc32(str(row.doc_id).encode()) % 5 == 0) for row in rows
    )
    for label in (0, 1):
        predictions = [
            row.predicted
            for row in rows
            if row.held_out and labels.get(row.doc_id) == label
        ]
        assert predictions.count(label) > 0.93 * len(predictions)
