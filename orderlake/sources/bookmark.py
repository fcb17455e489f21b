"""Job bookmarks: a durable record of the file versions that a job has processed."""

from dataclasses import dataclass
from typing import Protocol
from urllib.parse import quote

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import current_timestamp, lit

from orderlake.functions.dates import to_utc_ntz
from orderlake.schemas import FILE_LEDGER
from orderlake.sources.file_versions import VERSION_COLUMNS
from orderlake.sources.table import PartitionedTable

DAILY_JOB = "daily-load"


class FileSource(Protocol):
    """An input source that supports bookmarks: the raw zone or a catalog table."""

    @property
    def name(self) -> str:
        """The source's display name, used in messages."""

    def list_files(self) -> DataFrame:
        """List the current file versions."""

    def read(self, versions_df: DataFrame | None = None) -> DataFrame:
        """Read all files, or only the previously listed versions in ``versions_df``."""


@dataclass(frozen=True)
class Bookmark:
    """An append-only Parquet ledger of file versions.

    Unlike a timestamp high-water mark, comparing full versions also detects files that were
    overwritten in place or that arrived with an old modification time.
    """

    spark: SparkSession
    path: str
    withdrawn: "Bookmark | None" = None

    @classmethod
    def of_job(cls, spark: SparkSession, target_path: str, job_name: str) -> "Bookmark":
        """Return a job's bookmark, stored in a hidden folder of the target so both restore together."""
        path = f"{target_path}/_bookmarks/job-{quote(job_name, safe='')}"
        return cls(spark, path, cls.of_withdrawals(spark, target_path))

    @classmethod
    def of_withdrawals(cls, spark: SparkSession, target_path: str) -> "Bookmark":
        """Return the bookmark of withdrawn versions, which no job may load into the target."""
        return cls(spark, f"{target_path}/_bookmarks/withdrawn")

    @property
    def ledger(self) -> PartitionedTable:
        return PartitionedTable(
            self.spark, self.path, FILE_LEDGER, partition_columns=()
        )

    def pending(self, listing_df: DataFrame) -> DataFrame:
        """Return the listed versions that are neither committed nor withdrawn."""
        if self.withdrawn and self.withdrawn.ledger.has_files():
            listing_df = self.withdrawn.pending(listing_df)
        committed_df = self.ledger.read().select(*VERSION_COLUMNS).distinct()
        return listing_df.join(committed_df, list(VERSION_COLUMNS), "left_anti")

    def explain_pending(self, listing_df: DataFrame) -> DataFrame:
        """Return pending versions with a ``reason``: ``changed`` for a known path, otherwise ``new``."""
        known_paths_df = (
            self.ledger.read()
            .select("file_path", lit("changed").alias("reason"))
            .distinct()
        )
        return (
            self.pending(listing_df)
            .join(known_paths_df, "file_path", "left")
            .fillna({"reason": "new"})
        )

    def commit(self, versions_df: DataFrame) -> None:
        """Mark file versions as processed. Call only after their rows are durably written."""
        committed_at = to_utc_ntz(current_timestamp()).alias("committed_at")
        self.ledger.append(versions_df.select(*VERSION_COLUMNS, committed_at))
