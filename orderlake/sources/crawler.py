"""Crawler for the ``raw`` table, which exposes the uploads with one column per discovered field.

Spark's JSON tables accept non-JSON lines and return partial results for malformed ones. The files
are therefore registered as the partitioned text table ``raw_text``, and ``raw`` is a view that
uses the same parsing logic as every load. A field can change type without any file rewrites.

Crawl results are stored per file version under ``<raw folder>/_crawled``. That table holds both
the merged schema and the crawl's progress, so an interruption cannot leave them inconsistent.
"""

from collections.abc import Mapping

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, lit, zeroifnull

from orderlake.functions import json_lines
from orderlake.functions.sql_text import quoted, string_literal
from orderlake.schemas import BIGINT, FILE_VERSION, RAW_PARTITIONS, STRING, struct_of
from orderlake.sources import schema_discovery
from orderlake.sources.bookmark import FileSource
from orderlake.sources.catalog import RAW_TABLE, CatalogTable
from orderlake.sources.file_versions import (
    VERSION_COLUMNS,
    FileSelection,
    source_version,
)
from orderlake.sources.filesystem import FileSystem, glob_escaped
from orderlake.sources.raw_zone import (
    PARTITION_VALUE_EXPRS,
    PARSED_LINE_EXPRS,
    READ_OPTIONS,
    RECORD_COLUMNS,
    STORED_LINE,
    RawZone,
)
from orderlake.sources.table import PartitionedTable

TEXT_TABLE = "raw_text"

_FOLDER_PROPERTY = "orderlake.raw_folder"
_FIELDS_BY_FILE = struct_of(
    FILE_VERSION,
    field_name=STRING,
    **dict.fromkeys(schema_discovery.KIND_COUNTS, BIGINT),
)


def crawl_raw_zone(
    zone: RawZone, database: str, listing: DataFrame | None = None
) -> CatalogTable:
    """Discover the fields in files not yet crawled and update the ``raw`` table.

    Pass a fresh ``listing`` to avoid listing the zone again.
    """
    listing = zone.list_files() if listing is None else listing
    fields_table = _get_crawled_fields_table(zone)
    fields_table.recover()
    pending = FileSelection(
        listing.join(fields_table.read(), list(VERSION_COLUMNS), "left_anti")
    )
    if pending.folders:
        lines = zone.read_selected_lines(pending).select("line_text", *source_version())
        fields_table.rewrite(
            schema_discovery.kind_counts(lines, VERSION_COLUMNS), replacing=()
        )
    return _register_raw_view(zone, database, get_crawled_fields(zone, listing))


def catalog_raw_folders(zone: RawZone, database: str) -> CatalogTable:
    """Register all ``raw`` partitions using the fields crawled so far, without reading uploads."""
    fields = (
        get_crawled_fields(zone, zone.list_files())
        if _get_crawled_fields_table(zone).has_files()
        else None
    )
    return _register_raw_view(zone, database, fields)


def get_crawled_fields(zone: RawZone, listing: DataFrame) -> DataFrame:
    """Return every crawled field with its ``merged_type`` and ``non_null_count`` in ``listing``."""
    current_versions = listing.withColumn("weight", lit(1))
    type_counts = (
        _get_crawled_fields_table(zone)
        .read()
        .join(current_versions, list(VERSION_COLUMNS), "left")
    )
    weight = zeroifnull("weight")
    return schema_discovery.merge_field_types(
        type_counts.withColumns(
            {name: col(name) * weight for name in schema_discovery.KIND_COUNTS}
        )
    )


def get_file_source(table: CatalogTable) -> FileSource:
    """Return the file source that a bookmarked job reads for a catalog table.

    Views do not expose file metadata, so the raw view resolves to its underlying raw zone.
    """
    folder = table.properties().get(_FOLDER_PROPERTY)
    return RawZone(table.spark, folder, known_as=table.name) if folder else table


def _get_crawled_fields_table(zone: RawZone) -> PartitionedTable:
    return PartitionedTable(zone.spark, f"{zone.folder}/_crawled", _FIELDS_BY_FILE, ())


def _register_raw_view(
    zone: RawZone, database: str, fields: DataFrame | None
) -> CatalogTable:
    fs = FileSystem(zone.spark, zone.require_folder())
    root = fs.qualify(zone.folder)
    folders = fs.glob(
        glob_escaped(root) + "".join(f"/{name}=*" for name in RAW_PARTITIONS)
    )
    text_table = CatalogTable(zone.spark, database, TEXT_TABLE)
    text_table.register(
        root, "text", STORED_LINE, RAW_PARTITIONS, READ_OPTIONS, folders
    )

    json_lines.allow_repeated_keys(zone.spark)
    column_types = (
        {} if fields is None else schema_discovery.choose_table_columns(fields)
    )
    view = CatalogTable(zone.spark, database, RAW_TABLE)
    return view.define_view(
        _build_view_sql(text_table, column_types), {_FOLDER_PROPERTY: root}
    )


def _build_view_sql(text_table: CatalogTable, column_types: Mapping[str, str]) -> str:
    crawled_exprs = [
        f"try_cast(try_element_at(others, {string_literal(name)}) AS {data_type}) AS {quoted(name)}"
        for name, data_type in column_types.items()
    ]
    return (
        f"SELECT {', '.join([*RECORD_COLUMNS, *crawled_exprs, *RAW_PARTITIONS])} "
        f"FROM (SELECT {', '.join([*PARSED_LINE_EXPRS, *PARTITION_VALUE_EXPRS])} FROM {text_table.identifier} "
        f"WHERE {json_lines.is_non_blank('line_text')})"
    )
