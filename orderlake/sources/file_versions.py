"""List and filter file versions, each identified by path, modification time and size."""

from datetime import datetime
from urllib.parse import unquote

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    desc,
    left,
    length,
    lit,
    substring_index,
    xxhash64,
)

from orderlake.functions.dates import to_utc_ntz
from orderlake.functions.sql_text import string_literal
from orderlake.operators.joins import lookup
from orderlake.operators.ranking import first_per_group
from orderlake.schemas import FILE_VERSION, RAW_COLUMNS

VERSION_COLUMNS = tuple(FILE_VERSION.names)
MAX_LISTED_VERSIONS = 50_000


def source_version() -> list[Column]:
    """Return the version columns of each row's source file in a file scan."""
    return [
        col("_metadata.file_path").alias("file_path"),
        to_utc_ntz(col("_metadata.file_modification_time")).alias("modified_at"),
        col("_metadata.file_size").alias("size_bytes"),
    ]


def source_id() -> Column:
    """Return a hash identifying each row's source file version in a file scan."""
    return xxhash64(*source_version())


def version_id() -> Column:
    """Return the :func:`source_id` of each version in a file listing."""
    return xxhash64(*VERSION_COLUMNS)


def list_versions(spark: SparkSession, folder: str, pattern: str = "*") -> DataFrame:
    """List the current version of each non-empty file under ``folder`` without opening it."""
    return select_versions(read_whole_files(spark, folder, pattern))


def read_whole_files(spark: SparkSession, folder: str, pattern: str = "*") -> DataFrame:
    """Read each non-empty file under ``folder`` as one row with its ``content``.

    All uses of the returned DataFrame share a single file listing.
    """
    return spark.read.load(
        folder, "binaryFile", recursiveFileLookup=True, pathGlobFilter=pattern
    )


def select_versions(files: DataFrame) -> DataFrame:
    """Select the file versions from a :func:`read_whole_files` scan without opening the files."""
    # Spark sizes tasks by file length, although no content is read here.
    num_partitions = files.sparkSession.sparkContext.defaultParallelism
    return files.select(*source_version()).coalesce(num_partitions)


class FileSelection:
    """A set of file versions to read and the ``folders`` that contain them.

    Up to ``max_listed`` versions are pushed down as a file metadata filter, so no other file is
    opened. A larger backlog uses a semi join instead, after pruning folders with no selected
    files and files older than the oldest selected version.
    """

    def __init__(self, versions: DataFrame, max_listed: int = MAX_LISTED_VERSIONS):
        folder = _folder(col("file_path")).alias("folder")
        self._versions = versions.select(version_id().alias("id"), folder, "*")
        # Sorting makes take() a single job; otherwise Spark scans partitions in growing batches.
        rows = self._versions.select("id", "folder").orderBy("id").take(max_listed + 1)
        self._ids = [row.id for row in rows] if len(rows) <= max_listed else None
        if self._ids is None:
            rows = self._versions.select("folder").distinct().collect()
        self._spelled_folders = sorted({row.folder for row in rows})
        self.folders = list(map(unquote, self._spelled_folders))

    def restrict(self, scan: DataFrame) -> DataFrame:
        """Filter a file scan to rows from the selected versions."""
        if not self.folders:
            return scan.filter(lit(False))
        path, modified_at, _ = source_version()
        df = scan.withColumns({"_version": source_id(), "_folder": _folder(path)})
        if self._ids is not None:
            df = df.filter(
                f"_version IN ({', '.join(f'{version_hash}L' for version_hash in self._ids)})"
            )
        else:
            min_modified_at = self._versions.agg(
                F.min("modified_at").cast("string")
            ).first()[0]
            df = (
                df.filter(
                    f"_folder IN ({', '.join(map(string_literal, self._spelled_folders))})"
                )
                .filter(modified_at >= lit(min_modified_at).cast("timestamp_ntz"))
                .filter(col("_version").isin(self._versions.select("id")))
            )
        return df.drop("_version", "_folder")


def filter_by_versions(
    scan: DataFrame, versions: DataFrame, max_listed: int = MAX_LISTED_VERSIONS
) -> DataFrame:
    """Filter a file scan to the given versions using a :class:`FileSelection`."""
    return FileSelection(versions, max_listed).restrict(scan)


def _folder(path: Column) -> Column:
    return left(path, length(path) - length(substring_index(path, "/", -1)) - 1)


def current_uploads(history: DataFrame, as_of: datetime | None = None) -> DataFrame:
    """Return the latest version of each upload in ``history``, optionally as of a given time."""
    uploads = history.filter(col("file_path").rlike(r"\.jsonl?\z"))
    if as_of is not None:
        cutoff = lit(as_of.isoformat()).cast("timestamp_ntz")
        uploads = uploads.filter(col("modified_at") <= cutoff)
    return first_per_group(
        uploads, ["file_path"], [desc("modified_at"), desc("upload_id")]
    )


def records_as_of(raw: DataFrame, history: DataFrame, as_of: datetime) -> DataFrame:
    """Return the raw records visible at ``as_of``, with their upload ID and file path."""
    visible_uploads = current_uploads(history, as_of).select("upload_id", "file_path")
    return lookup(
        raw.select(*RAW_COLUMNS, "upload_id"), visible_uploads, ["upload_id"], "inner"
    )
