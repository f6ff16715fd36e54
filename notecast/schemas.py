"""Schemas of the tables that jobs read and write. Timestamps are timezone-naive and in UTC."""

from pyspark.sql import DataFrame
from pyspark.sql.types import (
    ArrayType,
    BinaryType,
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
)

from notecast.errors import DataFault

STRING = StringType()
BINARY = BinaryType()
BOOLEAN = BooleanType()
INT = IntegerType()
LONG = LongType()
DOUBLE = DoubleType()
DOUBLE_ARRAY = ArrayType(DOUBLE)
DATE = DateType()
TIMESTAMP = TimestampNTZType()


def struct(*bases: StructType, **columns: DataType) -> StructType:
    """Build a schema from the fields of ``bases`` followed by the nullable ``columns``."""
    base_fields = [field for base in bases for field in base]
    return StructType(
        base_fields + [StructField(name, dtype) for name, dtype in columns.items()]
    )


SOURCES = struct(source_id=LONG, product=STRING, url=STRING)
PAGES = struct(page_id=LONG, product=STRING, url=STRING, html=STRING)
RAW_PAGES = struct(page_id=LONG, product=STRING, url=STRING, body=BINARY)
WEB_PAGES = struct(page_id=LONG, url=STRING, html=STRING)
MANIFEST = struct(file=STRING, page_id=LONG, product=STRING, url=STRING)
SNAPSHOTS = struct(
    snapshot_id=LONG,
    product=STRING,
    url=STRING,
    html=STRING,
    fetched_at=TIMESTAMP,
    received_at=TIMESTAMP,
    http_status=INT,
)
NOTES = struct(
    date=DATE, release_type=STRING, description=STRING, hyperlink=STRING, product=STRING
)
CATALOG = struct(product=STRING, productname=STRING, colors=STRING)
CADENCE = struct(date=DATE, product=STRING, releases=LONG, days_until_next_release=LONG)
FORECAST_STEPS = struct(
    product=STRING,
    run_date=DATE,
    time_series_timestamp=TIMESTAMP,
    time_series_type=STRING,
    time_series_data=DOUBLE,
    prediction_interval_lower_bound=DOUBLE,
    prediction_interval_upper_bound=DOUBLE,
)
MODELS = struct(
    product=STRING,
    status=STRING,
    frequency=STRING,
    origin=DATE,
    horizon=INT,
    n=INT,
    p=INT,
    d=INT,
    q=INT,
    ar=DOUBLE_ARRAY,
    ma=DOUBLE_ARRAY,
    constant=DOUBLE,
    sigma2=DOUBLE,
    aicc=DOUBLE,
    seasonal=DOUBLE_ARRAY,
    tail_values=DOUBLE_ARRAY,
    tail_residuals=DOUBLE_ARRAY,
)
TRIGGERS = struct(message_id=LONG, topic=STRING, published_at=TIMESTAMP, payload=STRING)


def enforce_schema(df: DataFrame, schema: StructType) -> DataFrame:
    """Select columns in ``schema`` order; raise DataFault if names or types differ."""
    expected = {(field.name, field.dataType.simpleString()) for field in schema}
    actual = set(df.dtypes)
    if actual != expected:
        raise DataFault(
            f"schema mismatch: missing {sorted(expected - actual)}, "
            f"unexpected {sorted(actual - expected)}"
        )
    return df.select(*schema.names)
