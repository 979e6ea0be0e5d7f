"""A batched load that can be interrupted at any point and resumed."""

from typing import NamedTuple

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit
from pyspark.sql.types import StructType

from stridelake.loading import listing, pipeline
from stridelake.schema import BRONZE_SCHEMA, table_schema
from stridelake.sinks.batches import BatchFolder
from stridelake.sources.tables import ApiTraffic

_ROW_KEY_SCHEMA = table_schema(run_id="long", pos="integer")


class Batch(NamedTuple):
    number: int
    first_run_id: int
    last_run_id: int


class ResumableLoad:
    """Loads runs into ``folder`` in batches, each run exactly once.

    Three tables provide this guarantee. ``plan`` assigns each run to a batch before loading, so a batch contains
    the same runs after a restart, even if new ones have arrived. ``rows`` stores each batch at most
    once. ``finished`` lists the batches that can be skipped on restart.
    """

    def __init__(
        self,
        traffic: ApiTraffic,
        folder: str,
        count: int = listing.DEFAULT_COUNT,
        batches: int = 2,
    ):
        spark = traffic.runs.sparkSession
        self._traffic = traffic
        self._count = count
        self._batches = batches
        self._plan = BatchFolder(
            spark, f"{folder}/plan", table_schema(run_id="long", batch_no="long")
        )
        self._rows = BatchFolder(
            spark, f"{folder}/rows", StructType([*_ROW_KEY_SCHEMA, *BRONZE_SCHEMA])
        )
        self._rejects = BatchFolder(spark, f"{folder}/rejects", pipeline.REJECTS_SCHEMA)
        self._finished = BatchFolder(
            spark, f"{folder}/finished", table_schema(finished_at="timestamp")
        )

    def run(self) -> None:
        for batch in self.pending():
            self.write(batch)
            self.record(batch)

    def pending(self) -> list[Batch]:
        """Assign new runs to batches, and return the batches not recorded as finished."""
        planned = self._planned()
        new_runs = self._traffic.runs.select("run_id").join(
            self._plan.read(), "run_id", "left_anti"
        )
        # Batches are run id ranges, so each batch can skip the files outside its range.
        probabilities = [step / self._batches for step in range(1, self._batches + 1)]
        if bounds := new_runs.approxQuantile("run_id", probabilities, 0.001):
            first_batch_no = planned[-1].number + 1 if planned else 0
            batch_no = sum(
                ((col("run_id") > bound).cast("long") for bound in bounds[:-1]),
                lit(first_batch_no),
            )
            self._plan.write_once(
                new_runs.withColumn("batch_no", batch_no), first_batch_no
            )
            planned = self._planned()
        finished = self._finished.complete()
        return [batch for batch in planned if batch.number not in finished]

    def write(self, batch: Batch) -> None:
        """Load one batch, unless a previous attempt already wrote it in full."""
        if self._rows.complete(batch.number):
            return
        in_range = col("run_id").between(batch.first_run_id, batch.last_run_id)
        runs, lists, details = (table.filter(in_range) for table in self._traffic)
        runs = runs.join(
            self._plan.read().filter(col("batch_no") == batch.number),
            "run_id",
            "left_semi",
        )
        result = pipeline.load_latest_activities(
            ApiTraffic(runs, lists, details), self._count
        )
        self._rejects.write_once(result.rejects, batch.number)
        self._rows.write_once(result.rows(_ROW_KEY_SCHEMA.fieldNames()), batch.number)

    def record(self, batch: Batch) -> None:
        completion_marker = self._finished.spark.sql(
            "SELECT current_timestamp() AS finished_at"
        )
        self._finished.write_once(completion_marker, batch.number)

    def read(self) -> DataFrame:
        """Return the loaded rows, each with its ``run_id`` and its position ``pos`` on the run's page."""
        return self._rows.read()

    def _planned(self) -> list[Batch]:
        ranges = (
            self._plan.read().groupBy("batch_no").agg(F.min("run_id"), F.max("run_id"))
        )
        return sorted(Batch(*row) for row in ranges.collect())
