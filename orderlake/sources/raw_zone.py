"""The raw zone: JSON Lines uploads partitioned as ``region=<region>/date=<upload date>``."""

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import coalesce, col, lit, when
from pyspark.sql.types import DataType, FractionalType, IntegralType

from orderlake.errors import RawDataEmpty
from orderlake.functions import json_lines
from orderlake.functions.dates import to_utc_ntz
from orderlake.schemas import (
    ORDER_FIELDS,
    RAW,
    RAW_PARTITIONS,
    STRING,
    TIMESTAMP_NTZ,
    UNDECLARED,
    UPLOAD_FOLDER,
    struct_of,
)
from orderlake.sources.file_versions import (
    FileSelection,
    list_versions,
    source_id,
    version_id,
)
from orderlake.sources.filesystem import FileSystem, glob_escaped
from orderlake.sources.writing import (
    create_append_writer,
    repartition_for_write,
    concurrent_writers,
)

# Other extensions, such as ``.jsonl.tmp``, indicate an upload still in progress.
UPLOAD_FILES = "*.{json,jsonl}"
READ_OPTIONS = {"pathGlobFilter": UPLOAD_FILES, "lineSep": "\n"}

LINE_ORIGIN = struct_of(struct_of(file_path=STRING), UPLOAD_FOLDER)
STORED_LINE = struct_of(struct_of(line_text=STRING), UPLOAD_FOLDER)

# Spark reads empty partition values back as null, but region and date are never null.
PARTITION_VALUE_EXPRS = [f"coalesce({name}, '') AS {name}" for name in RAW_PARTITIONS]

# Two projections that parse non-blank lines into records. Only columns a query uses are parsed.
PARSED_LINE_EXPRS = [
    f"{json_lines.order_record('line_text')} AS record",
    f"{json_lines.undeclared_fields('line_text')} AS others",
]
RECORD_COLUMNS = [
    *json_lines.order_fields("record"),
    json_lines.parse_upload_time("record"),
    f"to_variant_object(others) AS {UNDECLARED}",
]

# By default a file stream skips files that are a week older than the newest one it has seen.
UNLIMITED_FILE_AGE = "36500d"

# Minimum records a task must hold for a partition to justify a separate output file.
MIN_FILE_RECORDS = 1000

_MAX_CONCURRENT_WRITERS = 128


@dataclass(frozen=True)
class RawZone:
    """The landing folder for store uploads. ``known_as`` optionally names it in messages."""

    spark: SparkSession
    folder: str
    known_as: str | None = None

    @property
    def name(self) -> str:
        return self.known_as or self.folder

    def require_folder(self) -> str:
        """Return the folder, or raise :class:`RawDataEmpty` if it doesn't exist."""
        if not FileSystem(self.spark, self.folder).exists(self.folder):
            raise RawDataEmpty(f"{self.folder} does not exist")
        return self.folder

    def list_files(self) -> DataFrame:
        """List the current version of every completed upload."""
        return list_versions(self.spark, self.require_folder(), UPLOAD_FILES)

    def read(self, versions: DataFrame | None = None) -> DataFrame:
        """Parse all files, or only the given ``versions``, into one row per non-blank line.

        Rows include region and date. Missing and mistyped fields are null, and fields outside the
        schema go into the ``undeclared`` variant. A malformed line produces a row of nulls, which
        key validation later rejects.
        """
        return _records(self.read_lines(versions))

    def read_lines(self, versions: DataFrame | None = None) -> DataFrame:
        """Read the lines of all files, or only the given ``versions``, as ``line_text``."""
        if versions is not None:
            return self.read_selected_lines(FileSelection(versions))
        scan = self.spark.read.schema(STORED_LINE).text(
            self.require_folder(), **READ_OPTIONS
        )
        return scan.selectExpr("line_text", *PARTITION_VALUE_EXPRS)

    def read_selected_lines(self, selection: FileSelection) -> DataFrame:
        """Like :meth:`read_lines`, but list only the folders containing the selected files."""
        reader = self.spark.read.schema(STORED_LINE).options(
            **READ_OPTIONS, basePath=self.folder
        )
        scan = reader.text(list(map(glob_escaped, selection.folders)))
        return selection.restrict(scan).selectExpr("line_text", *PARTITION_VALUE_EXPRS)

    def stream(self, max_files_per_batch: int | None = None) -> DataFrame:
        """Stream uploads in modification time order, projected by :func:`select_upload_columns`."""
        return select_upload_columns(_records(self._line_stream(max_files_per_batch)))

    def stream_without(self, versions: DataFrame) -> DataFrame:
        """Like :meth:`stream`, but exclude records from the given file versions."""
        uploads = select_upload_columns(
            _records(self._line_stream(None)), source_id().alias("_version")
        )
        excluded_versions = versions.select(version_id().alias("_version"))
        return uploads.join(excluded_versions, "_version", "left_anti").drop("_version")

    def stream_lines(self, max_files_per_batch: int | None = None) -> DataFrame:
        """Stream uploads as ``line_text`` with region, date and ``file_path``."""
        lines = self._line_stream(max_files_per_batch)
        return lines.select("_metadata.file_path", *RAW_PARTITIONS, "line_text")

    def write(self, orders: DataFrame) -> None:
        """Append orders as JSON Lines with values unchanged. ``uploaded_at`` is optional."""
        self._write_records(
            _select_source_columns(orders).hint("rebalance", *RAW_PARTITIONS)
        )

    def write_scan(self, orders: DataFrame) -> None:
        """Like :meth:`write` for a file scan, but avoid shuffling large partitions."""
        records = repartition_for_write(
            _select_source_columns(orders), RAW_PARTITIONS, MIN_FILE_RECORDS
        )
        with concurrent_writers(records.sparkSession, _MAX_CONCURRENT_WRITERS):
            self._write_records(records)

    def write_lines(self, lines: DataFrame) -> None:
        """Append ``line_text`` values verbatim as ``.jsonl`` files."""
        rebalanced = lines.select("line_text", *RAW_PARTITIONS).hint(
            "rebalance", *RAW_PARTITIONS
        )
        create_append_writer(rebalanced).partitionBy(*RAW_PARTITIONS).text(self.folder)
        # Spark's text writer cannot set the file extension, so rename the output files.
        fs = FileSystem(self.spark, self.folder)
        part_files = fs.glob(f"{self.folder}/region=*/date=*/part-*.txt")
        fs.rename_all(
            [(path, path.removesuffix(".txt") + ".jsonl") for path in part_files]
        )

    def _write_records(self, records: DataFrame) -> None:
        create_append_writer(records).partitionBy(*RAW_PARTITIONS).options(
            ignoreNullFields=False, timestampNTZFormat="yyyy-MM-dd'T'HH:mm:ss.SSSSSS"
        ).json(self.folder)

    def _line_stream(self, max_files: int | None) -> DataFrame:
        rate_limit_options = {"maxFilesPerTrigger": max_files} if max_files else {}
        reader = self.spark.readStream.schema(STORED_LINE)
        reader = reader.options(
            **READ_OPTIONS, **rate_limit_options, maxFileAge=UNLIMITED_FILE_AGE
        )
        return reader.text(self.require_folder()).selectExpr(
            "line_text", *PARTITION_VALUE_EXPRS
        )


def select_upload_columns(
    records: DataFrame, *extra_columns: Column | str
) -> DataFrame:
    """Select the raw columns cast to their declared types, ``uploaded_at`` and ``extra_columns``.

    ``records`` must be a file scan, since a missing upload time defaults to the file's
    modification time. A user-defined table may omit a declared column or store it as a wider type.
    Missing columns and values that do not fit the declared type become null.
    """
    source_types = {column.name.lower(): column.dataType for column in records.schema}

    def cast_column(name: str, data_type: DataType) -> Column:
        value = col(name) if name in source_types else lit(None)
        if isinstance(data_type, IntegralType) and isinstance(
            source_types.get(name), FractionalType
        ):
            value = when(value % 1 == 0, value)
        return (
            value if source_types.get(name) == data_type else value.try_cast(data_type)
        ).alias(name)

    modified_at = to_utc_ntz(col("_metadata.file_modification_time"))
    return records.select(
        *(cast_column(column.name, column.dataType) for column in RAW),
        coalesce(cast_column("uploaded_at", TIMESTAMP_NTZ), modified_at).alias(
            "uploaded_at"
        ),
        *extra_columns,
    )


def _select_source_columns(orders: DataFrame) -> DataFrame:
    optional_columns = ["uploaded_at"] if "uploaded_at" in orders.columns else []
    return orders.select(*ORDER_FIELDS, *optional_columns, *RAW_PARTITIONS)


def _records(lines: DataFrame) -> DataFrame:
    json_lines.allow_repeated_keys(lines.sparkSession)
    non_blank_lines = lines.filter(json_lines.is_non_blank("line_text"))
    parsed = non_blank_lines.selectExpr(*PARSED_LINE_EXPRS, *RAW_PARTITIONS)
    return parsed.selectExpr(*RECORD_COLUMNS, *RAW_PARTITIONS)
