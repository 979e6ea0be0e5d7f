"""Reader for folders of JSON Lines files, with one document per line."""

from pyspark.sql import DataFrame, SparkSession


def read_lines(spark: SparkSession, folder: str) -> DataFrame:
    """Read each line into ``body``, with its source path in ``file``. An empty folder returns no rows.

    Lines are read as text because Spark's JSON reader would skip blank lines and accept malformed ones.
    """
    return spark.read.text(folder).selectExpr(
        "_metadata.file_path AS file", "value AS body"
    )
