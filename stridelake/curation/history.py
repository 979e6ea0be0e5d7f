"""Change history derived from successive snapshots of each activity."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count_if,
    expr,
    max_by,
    min_by,
    sha2,
    struct,
    to_json,
    unhex,
    when,
)

from stridelake.curation.activities import get_current_activities, snapshots, typed
from stridelake.functions import times
from stridelake.operators.keyed import lookup
from stridelake.operators.ordered import total, with_preceding_aggregates, with_previous
from stridelake.schema import BRONZE_COLUMNS, DOCUMENT_KEYS, LOAD_TIME

TRACKED_COLUMNS = ("name", "sport_type", "distance", "gear_id", "visibility")
KUDOS_AGES_DAYS = (1, 7, 30)

_SNAPSHOT_KEY = ["activity_id", LOAD_TIME]


def _mark_changes(df: DataFrame) -> DataFrame:
    """Deduplicate snapshots and set ``is_change`` on each activity's first snapshot and whenever ``state`` changes."""
    lagged_df = with_previous(df.distinct(), ["activity_id"], [LOAD_TIME], ["state"])
    return lagged_df.withColumn(
        "is_change", expr("NOT (state <=> previous.state)")
    ).drop("previous")


def build_version_history(
    bronze: DataFrame, tracked_columns: Sequence[str] = TRACKED_COLUMNS
) -> DataFrame:
    """Build an SCD Type 2 history, with one row per run of consecutive snapshots with equal ``tracked_columns``."""
    numbered_df = with_preceding_aggregates(
        _mark_changes(snapshots(bronze, struct(*tracked_columns).alias("state"))),
        keys=["activity_id"],
        order=[LOAD_TIME],
        folds={"ended": total(col("is_change").cast("int"))},
    )
    # Each snapshot belongs to one version. A snapshot that opens a version also closes the previous one.
    versioned_df = numbered_df.selectExpr(
        "*",
        "stack(2, ended + int(is_change), true, if(is_change, ended, 0), false) AS (version, belongs)",
    )
    in_version = col("belongs")
    return (
        versioned_df.filter("version > 0")
        .groupBy("activity_id", col("version").cast("int").alias("version"))
        .agg(
            F.min(LOAD_TIME).alias("valid_from"),
            F.min(when(~in_version, col(LOAD_TIME))).alias("valid_to"),
            min_by("state", LOAD_TIME).alias("state"),
            count_if(in_version).alias("snapshots"),
        )
        .select(
            "activity_id", "version", "valid_from", "valid_to", "state.*", "snapshots"
        )
    )


def drop_unchanged_snapshots(bronze: DataFrame) -> DataFrame:
    """Keep each activity's first bronze row and every row that differs from the previous snapshot.

    Snapshots are compared by a SHA-256 digest of their content, so full rows are shuffled only once.
    """
    content = to_json(
        expr(f"struct({', '.join(f'`{name}`' for name in DOCUMENT_KEYS)})")
    )
    digests_df = snapshots(bronze, unhex(sha2(content, 256)).alias("state"))
    changed_keys_df = (
        _mark_changes(digests_df).filter("is_change").select(_SNAPSHOT_KEY)
    )
    df = bronze.withColumn("activity_id", typed("activity_id")).filter(
        "activity_id IS NOT NULL"
    )
    return (
        df.dropDuplicates(_SNAPSHOT_KEY)
        .join(changed_keys_df, _SNAPSHOT_KEY, "left_semi")
        .select(BRONZE_COLUMNS)
    )


def compute_kudos_by_age(
    bronze: DataFrame, ages_days: Sequence[int] = KUDOS_AGES_DAYS
) -> DataFrame:
    """Return each activity's last known kudos count as of each age in ``ages_days``, and its latest count overall."""
    starts_df = (
        get_current_activities(bronze, "start_date")
        .drop(LOAD_TIME)
        .filter("start_date IS NOT NULL")
    )
    observations_df = lookup(
        snapshots(bronze, "kudos_count"), starts_df, ["activity_id"]
    )
    observed_at = when(col("kudos_count").isNotNull(), col(LOAD_TIME))
    metrics = [max_by("kudos_count", observed_at).alias("final_kudos")]
    for age in ages_days:
        eligible_ts = when(
            col(LOAD_TIME) <= times.add_seconds("start_date", age * times.DAY),
            observed_at,
        )
        metrics += [
            F.max(eligible_ts).alias(f"at_{age}"),
            max_by("kudos_count", eligible_ts).alias(f"kudos_{age}"),
        ]
    stack_args = ", ".join(f"{age}, at_{age}, kudos_{age}" for age in ages_days)
    return (
        observations_df.groupBy("activity_id")
        .agg(*metrics)
        .selectExpr(
            "activity_id",
            f"stack({len(ages_days)}, {stack_args}) AS (age_days, observed_at, kudos)",
            "final_kudos",
        )
    )
