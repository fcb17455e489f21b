"""Resolve query input tables to the live folders maintained by the jobs, or to a snapshot."""

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import monotonically_increasing_id, xxhash64

from orderlake import schemas
from orderlake.errors import TableNotLocated
from orderlake.sources import catalog, crawler
from orderlake.sources.bookmark import DAILY_JOB, Bookmark
from orderlake.sources.file_versions import VERSION_COLUMNS, source_id
from orderlake.sources.raw_zone import RawZone, select_upload_columns
from orderlake.sources.reports import read_reports
from orderlake.sources.table import PartitionedTable

TABLES = {
    "raw_orders": schemas.UPLOADED_ORDERS,
    "raw_lines": schemas.UPLOADED_LINES,
    "raw_files": schemas.FILE_LISTING,
    "file_ledger": schemas.FILE_LEDGER,
    "curated_orders": schemas.CURATED,
    "quality_reports": schemas.QUALITY_REPORT,
    "quality_rules": schemas.QUALITY_RULES,
    "stores": schemas.STORES,
    "products": schemas.PRODUCTS,
}


@dataclass(frozen=True)
class Lake:
    """Storage locations of the :data:`TABLES`, which queries treat as read-only.

    ``raw_orders`` holds every uploaded record and ``raw_lines`` the unparsed uploads. ``raw_files``
    lists the upload file versions and ``file_ledger`` those that a job has processed.
    ``curated_orders`` is the published table and ``quality_reports`` the data quality run history.

    Each table is read from its live folder if one is configured, and otherwise from
    ``<snapshot>/<table>.parquet``. Stores, products and rules are always read from the snapshot.
    """

    snapshot: str | None = None
    raw_folder: str | None = None
    target_path: str | None = None
    report_folder: str | None = None
    job_name: str = DAILY_JOB

    @classmethod
    def at(cls, location: "Location") -> "Lake":
        return location if isinstance(location, cls) else cls(snapshot=str(location))

    def read(self, spark: SparkSession, name: str) -> DataFrame:
        """Read the named table with its declared schema."""
        if self.raw_folder and name in _RAW_ZONE_VIEWS:
            view = _RAW_ZONE_VIEWS[name](RawZone(spark, self.raw_folder))
            return view.select(*TABLES[name].names)
        if self.target_path and name == "curated_orders":
            return self._curated(spark).read()
        if self.target_path and name == "file_ledger":
            return Bookmark.of_job(spark, self.target_path, self.job_name).ledger.read()
        if self.report_folder and name == "quality_reports":
            return read_reports(spark, self.report_folder)
        return spark.read.schema(TABLES[name]).parquet(self.snapshot_path(name))

    def attach_raw(self, spark: SparkSession, database: str) -> catalog.CatalogTable:
        """Register the uploads as the ``raw`` catalog table without copying data."""
        if self.raw_folder:
            return crawler.catalog_raw_folders(
                RawZone(spark, self.raw_folder), database
            )
        return self._attach(
            "raw_orders", catalog.CatalogTable(spark, database, catalog.RAW_TABLE)
        )

    def attach_curated(
        self, spark: SparkSession, database: str
    ) -> catalog.CatalogTable:
        """Register the curated orders as the ``orders`` catalog table without copying data."""
        if self.target_path:
            return catalog.register_curated_table(self._curated(spark), database)
        table = catalog.CatalogTable(spark, database, catalog.CURATED_TABLE)
        return self._attach("curated_orders", table)

    def snapshot_path(self, name: str) -> str:
        if self.snapshot is None:
            raise TableNotLocated(
                f"neither a snapshot nor a live folder is given for {name}"
            )
        return f"{self.snapshot}/{name}.parquet"

    def _curated(self, spark: SparkSession) -> PartitionedTable:
        return PartitionedTable(spark, self.target_path).require_files()

    def _attach(self, name: str, table: catalog.CatalogTable) -> catalog.CatalogTable:
        return table.register(self.snapshot_path(name), "parquet", TABLES[name])


# Every query accepts either a Lake or the path to a snapshot folder.
Location = Lake | str


def load_table(spark: SparkSession, lake: Location, name: str) -> DataFrame:
    return Lake.at(lake).read(spark, name)


def load_tables(spark: SparkSession, lake: Location, *names: str) -> list[DataFrame]:
    return [load_table(spark, lake, name) for name in names]


def _read_uploaded_orders(zone: RawZone) -> DataFrame:
    return select_upload_columns(zone.read(), source_id().alias("upload_id"))


def _read_uploaded_lines(zone: RawZone) -> DataFrame:
    # Files are read as parallel splits, so line_no is a unique ID, not a position in the file.
    return zone.read_lines().withColumns(
        {"file_id": source_id(), "line_no": monotonically_increasing_id()}
    )


def _list_uploaded_files(zone: RawZone) -> DataFrame:
    return zone.list_files().withColumn("upload_id", xxhash64(*VERSION_COLUMNS))


# In a live raw zone, the upload ID is the hash of the file version.
_RAW_ZONE_VIEWS = {
    "raw_orders": _read_uploaded_orders,
    "raw_lines": _read_uploaded_lines,
    "raw_files": _list_uploaded_files,
}
