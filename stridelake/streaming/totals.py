"""Streaming weekly totals over the bronze table, recomputed when an activity is edited."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, collect_set, count, explode, struct
from pyspark.sql.types import StructType

from stridelake.analysis.athletes import sum_or_zero
from stridelake.curation.activities import snapshots
from stridelake.functions import times
from stridelake.schema import LOAD_TIME
from stridelake.sinks.upserts import DELETED, ROWS_PER_BUCKET, UpsertTable
from stridelake.streaming.live_table import KeyedLiveTable

_GROUP_KEYS = ["athlete_id", "week_start", "type"]
_MEASURES = ["distance", "moving_time", "kudos"]
_CONTRIBUTIONS_SCHEMA = (
    "activity_id bigint, athlete_id bigint, week_start date, type string, distance double, "
    "moving_time bigint, kudos bigint"
)


class WeeklyTotals(KeyedLiveTable):
    """Totals per athlete, local week and type, based on each activity's latest snapshot.

    Streaming state tracks each activity's latest snapshot and the few groups it has ever belonged to. A second
    table, ``shares``, stores each activity's contribution to its group. Each batch upserts the changed contributions
    and re-aggregates the affected groups, reading only those groups' buckets. Subtracting old values instead would
    accumulate floating-point error.
    """

    columns = (
        "athlete_id bigint, week_start date, type string, activities bigint, distance double, "
        "moving_time bigint, kudos bigint"
    )
    keys = _GROUP_KEYS

    def __init__(
        self, spark: SparkSession, folder: str, rows_per_bucket: int = ROWS_PER_BUCKET
    ):
        super().__init__(spark, folder, rows_per_bucket)
        schema = StructType.fromDDL(_CONTRIBUTIONS_SCHEMA)
        keys = ["activity_id", *_GROUP_KEYS]
        self.shares = UpsertTable(
            spark,
            f"{folder}/shares",
            schema,
            keys,
            rows_per_bucket=rows_per_bucket,
            bucket_by=_GROUP_KEYS,
        )

    def changes(self, bronze_df: DataFrame) -> DataFrame:
        snapshots_df = snapshots(
            bronze_df,
            "athlete_id",
            "local_date",
            "type",
            "distance",
            "moving_time",
            "kudos_count",
        )
        snapshots_df = snapshots_df.withColumns(
            {"week_start": times.week_start("local_date"), "kudos": col("kudos_count")}
        )
        return snapshots_df.groupBy("activity_id").agg(
            F.max(
                struct(LOAD_TIME, struct(*_GROUP_KEYS).alias("group"), *_MEASURES)
            ).alias("latest"),
            collect_set(struct(*_GROUP_KEYS)).alias("groups"),
        )

    def apply(self, changes_df: DataFrame, batch_id: int) -> None:
        group_history_df = changes_df.select(
            "activity_id", "latest", explode("groups").alias("group")
        )
        is_stale_group = (col("group") != col("latest.group")).alias(DELETED)
        contributions_df = group_history_df.select(
            "activity_id",
            "group.*",
            *(f"latest.{name}" for name in _MEASURES),
            is_stale_group,
        )
        contributions_df = contributions_df.dropna(subset=["athlete_id", "week_start"])
        self.shares.upsert(contributions_df, batch_id)

        affected_groups_df = contributions_df.select(_GROUP_KEYS).distinct()
        totals_df = (
            self.shares.read(matching=affected_groups_df)
            .unionByName(affected_groups_df, allowMissingColumns=True)
            .groupBy(_GROUP_KEYS)
            .agg(
                count("activity_id").alias("activities"),
                *(sum_or_zero(name).alias(name) for name in _MEASURES),
            )
        )
        super().apply(totals_df.withColumn(DELETED, col("activities") == 0), batch_id)
