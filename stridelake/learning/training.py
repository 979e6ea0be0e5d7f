"""Shared training utilities: holdout split, deterministic partitioning and random forest classification."""

from collections.abc import Mapping
from typing import NamedTuple

from pyspark.ml.classification import RandomForestClassifier
from pyspark.ml.evaluation import BinaryClassificationEvaluator
from pyspark.ml.functions import array_to_vector, vector_to_array
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import array, coalesce, col, lit, transform

from stridelake.functions import values
from stridelake.session import materialize

SEED = 7
HOLDOUT_MODULUS = 5

_MISSING_SENTINEL = -1e9
_MIN_PARTITIONS = 8
_ROWS_PER_PARTITION = 500_000


class TrainingResult(NamedTuple):
    result: DataFrame
    report: DataFrame


def with_holdout_flag(activities: DataFrame) -> DataFrame:
    """Flag the activities excluded from training. The split depends only on the ID, so it is stable across runs."""
    return activities.withColumn("held_out", col("activity_id") % HOLDOUT_MODULUS == 0)


def repartition_deterministically(df: DataFrame, key: str) -> DataFrame:
    """Partition and sort based only on row count and ``key``, so seeded training is reproducible on any cluster."""
    num_partitions = max(_MIN_PARTITIONS, df.count() // _ROWS_PER_PARTITION)
    return materialize(df.repartition(num_partitions, key).sortWithinPartitions(key))


def with_features(
    df: DataFrame, features: Mapping[str, Column], *keep_columns: str
) -> DataFrame:
    """Select ``keep_columns`` and the feature array ``inputs``. Missing values get a sentinel trees can split on."""
    inputs = transform(
        array(*(feature.cast("double") for feature in features.values())),
        lambda value: coalesce(values.finite_or_null(value), lit(_MISSING_SENTINEL)),
    )
    return materialize(df.select(*keep_columns, inputs.alias("inputs")))


def fit_predict_random_forest(
    df: DataFrame, label: Column, depth: int, classes: int = 2
) -> DataFrame:
    """Fit a random forest on the training split and add a ``probabilities`` array, indexed by class, to all rows.

    ``label`` is null for unlabelled rows.
    """
    labelled_df = (
        df.filter("NOT held_out")
        .select("activity_id", "inputs", label.cast("double").alias("label"))
        .dropna()
    )
    classifier = RandomForestClassifier(
        numTrees=16, maxDepth=depth, maxBins=32, featureSubsetStrategy="0.5", seed=SEED
    )
    features = array_to_vector("inputs")
    # The classifier rejects more than 100 classes unless the label metadata specifies the class count.
    label_metadata = {"ml_attr": {"type": "nominal", "num_vals": classes}}
    train_df = repartition_deterministically(labelled_df, "activity_id").withMetadata(
        "label", label_metadata
    )
    model = classifier.fit(train_df.withColumn("features", features))
    scored_df = (
        model.setRawPredictionCol("")
        .setPredictionCol("")
        .transform(df.withColumn("features", features))
    )
    return scored_df.select(
        *df.columns, vector_to_array("probability").alias("probabilities")
    )


def score_binary_label(df: DataFrame, label_column: str, depth: int) -> TrainingResult:
    """Score each row with the probability that ``label_column`` is true, and report holdout ROC AUC."""
    if df.filter(col(label_column) & ~col("held_out")).isEmpty():
        scored_df = df.withColumn("score", lit(0.0))
    else:
        scored_df = fit_predict_random_forest(df, col(label_column), depth).withColumn(
            "score", col("probabilities")[1]
        )
    result = materialize(
        scored_df.select("activity_id", "held_out", label_column, "score")
    )

    holdout_df = (
        result.filter("held_out")
        .select(col(label_column).cast("double").alias("label"), "score")
        .dropna()
    )
    positives, negatives = holdout_df.selectExpr(
        "count_if(label = 1)", "count_if(label = 0)"
    ).first()
    auc = (
        BinaryClassificationEvaluator(rawPredictionCol="score").evaluate(holdout_df)
        if positives and negatives
        else None
    )
    report = df.sparkSession.sql(
        "SELECT bigint(?) AS positives, bigint(?) AS negatives, double(?) AS area_under_roc",
        [positives, negatives, auc],
    )
    return TrainingResult(result, report)
