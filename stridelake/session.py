"""Spark session setup and shared storage for data that must survive executor loss."""

import logging
import tempfile
import uuid
import warnings

from pyspark.sql import DataFrame, SparkSession

log = logging.getLogger(__name__)

SHARED_FOLDER_SETTING = "spark.checkpoint.dir"
_SHUFFLE_CLEANUP_SETTING = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"

# These can only be set before the session starts.
STARTUP_SETTINGS = {
    "spark.cleaner.referenceTracking.cleanCheckpoints": "true",
    "spark.python.sql.dataFrameDebugging.enabled": "false",
    "spark.ui.enabled": "false",
}

# These apply unless the cluster or the caller has set them.
DEFAULT_SETTINGS = {
    "spark.sql.session.timeZone": "UTC",
    # Split skewed join partitions even if it requires an extra shuffle.
    "spark.sql.adaptive.forceOptimizeSkewedJoin": "true",
    # Broadcast based on runtime statistics only: size estimates are far too low for data parsed from JSON.
    "spark.sql.autoBroadcastJoinThreshold": "-1",
    "spark.sql.adaptive.autoBroadcastJoinThreshold": "10m",
    # The default timestamp type (INT96) has no statistics, which prevents data skipping on time filters.
    "spark.sql.parquet.outputTimestampType": "TIMESTAMP_MICROS",
    # JSON bodies compress more than 10x in Parquet, so even small files are worth splitting across tasks.
    "spark.sql.files.openCostInBytes": "512k",
}

_SKEW_SETTINGS = (
    "spark.sql.adaptive.enabled",
    "spark.sql.adaptive.skewJoin.enabled",
    "spark.sql.adaptive.forceOptimizeSkewedJoin",
)

# Use RocksDB: the streams retain per-key state indefinitely, which exceeds the heap at cluster scale.
CLUSTER_SETTINGS = {
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
}


def build_session(
    master: str | None = None, settings: dict[str, str] | None = None
) -> SparkSession:
    """Return the active session or create one with ``settings``, calling :func:`apply_defaults` in both cases."""
    if not (spark := SparkSession.getActiveSession()):
        builder = SparkSession.builder.appName("stridelake").config(
            map=STARTUP_SETTINGS | (settings or {})
        )
        spark = (builder.master(master) if master else builder).getOrCreate()
    return apply_defaults(spark)


def apply_defaults(spark: SparkSession) -> SparkSession:
    """Apply the default settings without overriding values set by the cluster or the caller."""
    for key, value in (
        DEFAULT_SETTINGS | ({} if runs_in_one_process(spark) else CLUSTER_SETTINGS)
    ).items():
        if spark.conf.get(key, None) is None:
            spark.conf.set(key, value)
    return spark


def warn_if_skew_join_disabled(spark: SparkSession) -> None:
    """Warn if the settings could leave a skewed join key in one task. Jobs do not reconfigure a caller's session."""
    if disabled := [
        key for key in _SKEW_SETTINGS if spark.conf.get(key).lower() != "true"
    ]:
        message = f"Hot join keys may not be split without {', '.join(disabled)}; see stridelake.session.apply_defaults."
        warnings.warn(message, stacklevel=1)


def runs_in_one_process(spark: SparkSession) -> bool:
    master = spark.sparkContext.master
    return master == "local" or master.startswith("local[")


def shared_folder(spark: SparkSession) -> str:
    """Return the folder accessible to all executors. It must be configured unless running in local mode."""
    folder = (
        spark.conf.get(SHARED_FOLDER_SETTING, None)
        or spark.sparkContext.getCheckpointDir()
    )
    if folder:
        return folder.rstrip("/")
    if not runs_in_one_process(spark):
        raise RuntimeError(
            f"Set {SHARED_FOLDER_SETTING} to a folder that all executors can reach."
        )
    spark.sparkContext.setCheckpointDir(tempfile.mkdtemp(prefix="stridelake-"))
    return spark.sparkContext.getCheckpointDir()


def output_folder(spark: SparkSession, output_dir: str | None) -> str:
    """Return ``output_dir`` if given, otherwise a unique path under the shared folder."""
    if output_dir:
        return output_dir.rstrip("/")
    folder = f"{shared_folder(spark)}/stridelake-{uuid.uuid4().hex}"
    log.info("Writing to %s", folder)
    return folder


def materialize(df: DataFrame, release_shuffles: bool = False) -> DataFrame:
    """Eagerly checkpoint ``df`` to the shared folder so the result survives executor loss.

    Shuffle files normally remain until a later garbage collection. With ``release_shuffles``,
    Spark removes this computation's shuffle files as soon as it finishes.
    """
    spark = df.sparkSession
    checkpoint_dir = shared_folder(spark)
    if spark.sparkContext.getCheckpointDir() is None:
        spark.sparkContext.setCheckpointDir(checkpoint_dir)
    if release_shuffles:
        # The setting is read when a DataFrame is created, so create a new one while it is enabled.
        previous_value = spark.conf.get(_SHUFFLE_CLEANUP_SETTING)
        spark.conf.set(_SHUFFLE_CLEANUP_SETTING, "true")
        try:
            df = df.select("*")
        finally:
            spark.conf.set(_SHUFFLE_CLEANUP_SETTING, previous_value)
    return df.checkpoint()
