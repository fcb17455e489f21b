"""An isolated environment for running write jobs against a lake without modifying it."""

import uuid
from collections.abc import Iterator, Sequence
from functools import cached_property

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, lit

from orderlake.sources.catalog import CatalogTable, create_database
from orderlake.sources.lake import Lake, Location
from orderlake.sources.raw_zone import RawZone
from orderlake.sources.scratch import new_scratch_path
from orderlake.sources.table import PartitionedTable


class Sandbox:
    """A new raw zone, curated table and database under ``spark.checkpoint.dir``.

    Results are read lazily from its files, so they stay until that folder is cleaned.
    """

    def __init__(self, spark: SparkSession, lake: Location):
        self.spark = spark
        self.lake = Lake.at(lake)
        self.root = new_scratch_path(spark, "sandbox")
        self.zone = RawZone(spark, self.path("raw"))
        self.curated = PartitionedTable(spark, self.path("orders"))

    @cached_property
    def database(self) -> str:
        name = f"orderlake_{uuid.uuid4().hex}"
        create_database(self.spark, name, self.path("database"))
        return name

    def path(self, name: str) -> str:
        return f"{self.root}/{name}"

    def load(self, name: str) -> DataFrame:
        return self.lake.read(self.spark, name)

    def attach_raw(self) -> CatalogTable:
        """Register the lake's uploads as external table ``raw`` in the sandbox database."""
        return self.lake.attach_raw(self.spark, self.database)

    def attach_curated(self) -> CatalogTable:
        """Register the lake's curated data as external table ``orders`` in the sandbox database."""
        return self.lake.attach_curated(self.spark, self.database)

    def restore_curated(self) -> PartitionedTable:
        """Copy the curated data into the sandbox table, partitioned by region, year and month."""
        self.curated.append(self.load("curated_orders"))
        return self.curated

    def restore_lines(self) -> RawZone:
        """Copy the unparsed uploads into the sandbox's raw zone."""
        self.zone.write_lines(self.load("raw_lines"))
        return self.zone

    def replay_uploads(self, run_times: Sequence[str]) -> Iterator[int]:
        """Replay the uploads into the raw zone in arrival order, one batch per run.

        Yields the run number at each of the ascending ``run_times``, and again after the final batch.
        """
        batches = split_by_arrival_time(
            self.load("raw_orders"), "uploaded_at", run_times
        )
        for run_number, batch_df in enumerate(batches, start=1):
            self.zone.write_scan(batch_df)
            yield run_number

    def replay_lines(self, run_dates: Sequence[str]) -> Iterator[int]:
        """Replay the unparsed uploads like :meth:`replay_uploads`, batched by partition date."""
        for run_number, batch_df in enumerate(
            split_by_arrival_time(self.load("raw_lines"), "date", run_dates), 1
        ):
            self.zone.write_lines(batch_df)
            yield run_number


def split_by_arrival_time(
    df: DataFrame, arrival_column: str, run_times: Sequence[str]
) -> Iterator[DataFrame]:
    """Yield the new rows at each run time, then the remainder. Arrival times must be non-null."""
    for run_time in run_times:
        has_arrived = col(arrival_column) < lit(run_time).cast(
            df.schema[arrival_column].dataType
        )
        yield df.filter(has_arrived)
        df = df.filter(~has_arrived)
    yield df
