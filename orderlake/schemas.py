"""Schemas and partition columns for the raw zone, the curated table and their auxiliary tables."""

from pyspark.sql.types import (
    ArrayType,
    BooleanType,
    DataType,
    DateType,
    DoubleType,
    IntegerType,
    LongType,
    StringType,
    StructField,
    StructType,
    TimestampNTZType,
    VariantType,
)

STRING = StringType()
INT = IntegerType()
BIGINT = LongType()
DOUBLE = DoubleType()
BOOLEAN = BooleanType()
DATE = DateType()
TIMESTAMP_NTZ = TimestampNTZType()
VARIANT = VariantType()


def struct_of(*base_schemas: StructType, **columns: DataType) -> StructType:
    """Merge ``base_schemas`` and append ``columns``; a duplicate name overrides the type in place."""
    field_types = {
        field.name: field.dataType for schema in base_schemas for field in schema
    } | columns
    return StructType(
        [StructField(name, data_type) for name, data_type in field_types.items()]
    )


# The price is a string because stores send it as either a JSON number or a JSON string.
ORDER_RECORD = struct_of(
    order_id=STRING,
    customer_id=STRING,
    product_id=STRING,
    product_name=STRING,
    quantity=BIGINT,
    unit_price=STRING,
    currency=STRING,
    order_date=STRING,
    store_id=STRING,
    payment_method=STRING,
    status=STRING,
)
UPLOAD_FOLDER = struct_of(region=STRING, date=STRING)
RAW = struct_of(ORDER_RECORD, UPLOAD_FOLDER)
CURATED = struct_of(
    RAW,
    unit_price=DOUBLE,
    order_date_parsed=TIMESTAMP_NTZ,
    date_parse_failed=BOOLEAN,
    currency_clean=STRING,
    currency_invalid=BOOLEAN,
    price_missing=BOOLEAN,
    line_total=DOUBLE,
    year=INT,
    month=INT,
)

ORDER_KEY = ("order_id",)
ORDER_FIELDS = tuple(ORDER_RECORD.names)
RAW_COLUMNS = tuple(RAW.names)
CURATED_COLUMNS = tuple(CURATED.names)
RAW_PARTITIONS = ("region", "date")
CURATED_PARTITIONS = ("region", "year", "month")

# Variant column that holds a record's top-level fields that are not in the declared schema.
UNDECLARED = "undeclared"

UPLOADED_ORDERS = struct_of(RAW, upload_id=BIGINT, uploaded_at=TIMESTAMP_NTZ)
UPLOADED_LINES = struct_of(
    file_id=BIGINT, line_no=BIGINT, region=STRING, date=STRING, line_text=STRING
)
FILE_VERSION = struct_of(file_path=STRING, modified_at=TIMESTAMP_NTZ, size_bytes=BIGINT)
FILE_LISTING = struct_of(struct_of(upload_id=BIGINT), FILE_VERSION)
FILE_LEDGER = struct_of(FILE_VERSION, committed_at=TIMESTAMP_NTZ)

CHECK_METRICS = struct_of(
    element_count=BIGINT,
    missing_count=BIGINT,
    unexpected_count=BIGINT,
    unexpected_percent=DOUBLE,
    observed_value=BIGINT,
)
CHECK_RESULT = struct_of(
    expectation_type=STRING,
    column_name=STRING,
    severity=STRING,
    success=BOOLEAN,
    result=CHECK_METRICS,
)
QUALITY_REPORT = struct_of(
    timestamp_utc=STRING,
    target_path=STRING,
    row_count=BIGINT,
    overall_success=BOOLEAN,
    results=ArrayType(CHECK_RESULT),
)
QUALITY_RULES = struct_of(
    rule_id=BIGINT,
    kind=STRING,
    column_name=STRING,
    min_value=DOUBLE,
    max_value=DOUBLE,
    regex_text=STRING,
    mostly=DOUBLE,
    severity=STRING,
)

STORES = struct_of(store_id=STRING, region=STRING, currency=STRING)
PRODUCTS = struct_of(product_id=STRING, product_name=STRING, list_price=DOUBLE)
