"""Helpers for small test tables and uploads. All orders, IDs and malformed lines are synthetic."""

import json
from datetime import datetime, timedelta
from pathlib import Path

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from orderlake.schemas import CURATED, ORDER_FIELDS, UPLOADED_ORDERS
from orderlake.sources.raw_zone import RawZone

START = datetime(2026, 9, 22)


class Stop(Exception):
    """Raised to simulate a job crash."""


def stop(*_):
    raise Stop


def hours(offset: float) -> datetime:
    return START + timedelta(hours=offset)


def order(order_id: str | None, **changes) -> dict:
    """Return a valid raw order with optional field overrides."""
    return {
        "order_id": order_id,
        "customer_id": "C1",
        "product_id": "P1",
        "product_name": "Kettle",
        "quantity": 2,
        "unit_price": "4.5",
        "currency": "USD",
        "order_date": "2026-09-21 08:15:00",
        "store_id": "S1",
        "payment_method": "wallet",
        "status": "completed",
        "region": "US",
        "date": "2026-09-22",
        "upload_id": 1,
        "uploaded_at": START,
    } | changes


def stored_order(order_id: str | None, month: int | None = 9, **changes) -> dict:
    """Return a valid curated order for `month` of 2026 (null timestamp if None), with optional field overrides."""
    derived_fields = {
        "unit_price": 4.5,
        "order_date_parsed": month and datetime(2026, month, 21, 8, 15),
        "date_parse_failed": month is None,
        "currency_clean": "USD",
        "currency_invalid": False,
        "price_missing": False,
        "line_total": 9.0,
        "year": month and 2026,
        "month": month,
    }
    return order(order_id) | derived_fields | changes


def create_dataframe(spark: SparkSession, schema: StructType | str, rows) -> DataFrame:
    """Create a DataFrame from dicts or tuples via Arrow, so no Python worker is needed."""
    if isinstance(schema, str):
        schema = StructType.fromDDL(schema)
    records = [
        row if isinstance(row, dict) else dict(zip(schema.names, row)) for row in rows
    ]
    return spark.createDataFrame(
        pa.Table.from_pylist(records, to_arrow_schema(schema)), schema
    )


def raw(spark: SparkSession, *orders: dict) -> DataFrame:
    return create_dataframe(spark, UPLOADED_ORDERS, orders)


def curated(spark: SparkSession, *orders: dict) -> DataFrame:
    return create_dataframe(spark, CURATED, orders)


def write_raw_file(
    zone: RawZone, file_name: str, *lines: dict | str, region="US", date="2026-09-22"
) -> Path:
    """Simulate a store upload by writing orders and verbatim lines to a file in the raw zone."""

    def serialize_line(line: dict | str) -> str:
        if isinstance(line, str):
            return line
        payload = {field: line[field] for field in (*ORDER_FIELDS, "uploaded_at")}
        return json.dumps(payload, default=datetime.isoformat)

    path = Path(zone.folder, f"region={region}", f"date={date}", file_name)
    path.parent.mkdir(parents=True, exist_ok=True)
    path.write_text(
        "".join(serialize_line(line) + "\n" for line in lines), encoding="utf-8"
    )
    return path


def values(df: DataFrame, *columns: str) -> list:
    """Collect rows sorted with nulls first, as scalars if one column is given or tuples otherwise."""
    rows = [tuple(row) for row in df.select(*(columns or df.columns)).collect()]
    rows.sort(key=lambda row: [(value is not None, value) for value in row])
    return [row[0] for row in rows] if len(columns) == 1 else rows


def data_files(directory: str, pattern: str = "region=*/**/*.parquet") -> set[Path]:
    return set(Path(directory).glob(pattern))
