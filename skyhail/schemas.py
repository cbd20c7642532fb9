"""Schemas for all inputs and stored tables, and schema validation helpers."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql.types import (
    BinaryType,
    BooleanType,
    DataType,
    DoubleType,
    IntegerType,
    LongType,
    StringType,
    StructField,
    StructType,
    TimestampType,
)

STRING = StringType()
BINARY = BinaryType()
TIMESTAMP = TimestampType()
INT = IntegerType()
BIGINT = LongType()
DOUBLE = DoubleType()
BOOLEAN = BooleanType()


class SchemaMismatchError(ValueError):
    """Raised when a table's columns or types do not match its declared schema."""


def build_schema(base: StructType | None = None, /, **columns: DataType) -> StructType:
    """Build a schema of nullable columns, optionally extending ``base``."""
    new_fields = [StructField(name, data_type) for name, data_type in columns.items()]
    return StructType([*(base or []), *new_fields])


def select_fields(schema: StructType, *names: str) -> StructType:
    """Return a schema with only the named fields, in the order given."""
    return StructType([schema[name] for name in names])


# Flight history and flight messages. Scheduled times are HHMM, delays minutes, distances miles.
FLIGHT = build_schema(
    _id=STRING,
    dofw=INT,
    carrier=STRING,
    origin=STRING,
    dest=STRING,
    crsdephour=INT,
    crsdeptime=DOUBLE,
    depdelay=DOUBLE,
    crsarrtime=DOUBLE,
    arrdelay=DOUBLE,
    crselapsedtime=DOUBLE,
    dist=DOUBLE,
)

# Flights in JSON input files. These include the flight date, and HHMM times are integers.
DATED_FLIGHT = build_schema(
    _id=STRING,
    fldate=STRING,
    month=INT,
    dofw=INT,
    carrier=STRING,
    origin=STRING,
    dest=STRING,
    crsdephour=INT,
    crsdeptime=INT,
    depdelay=DOUBLE,
    crsarrtime=INT,
    arrdelay=DOUBLE,
    crselapsedtime=DOUBLE,
    dist=DOUBLE,
)

# Maps column names to JSON field names where they differ.
FLIGHT_JSON_NAMES = {"dofw": "dofW"}

# Maps flight column names to route graph edge column names.
EDGE_COLUMN_MAPPING = {"_id": "id", "origin": "src", "dest": "dst"}

# A row of the keyed flight table.
LEG = build_schema(
    **{
        EDGE_COLUMN_MAPPING.get(field.name, field.name): field.dataType
        for field in DATED_FLIGHT
    }
)

FORECAST = build_schema(FLIGHT, pred_rf=DOUBLE)
FORECAST_WITH_PROBABILITY = build_schema(FORECAST, prob_rf=DOUBLE)
SCORED_FLIGHT = build_schema(FLIGHT, label=DOUBLE, pred_rf=DOUBLE)

AIRPORT = build_schema(id=STRING, city=STRING, state=STRING, country=STRING)

PICKUP = build_schema(dt=TIMESTAMP, lat=DOUBLE, lon=DOUBLE, base=STRING)
CENTER = build_schema(cid=BIGINT, clat=DOUBLE, clon=DOUBLE)
CLUSTERED_PICKUP = StructType([*build_schema(_id=STRING), *PICKUP, *CENTER])

# One line of an input text file; line_no is its global line number across all input files.
LINE = build_schema(line_no=BIGINT, file_name=STRING, line_text=STRING)
REJECTED_LINE = build_schema(
    line_no=BIGINT, file_name=STRING, reason=STRING, line_text=STRING
)

# One message from a topic.
MESSAGE = build_schema(
    msg_offset=BIGINT,
    msg_partition=BIGINT,
    topic=STRING,
    msg_key=BINARY,
    msg_value=BINARY,
    msg_time=TIMESTAMP,
    msg_time_type=INT,
)

REJECTED_MESSAGE = build_schema(
    msg_partition=BIGINT,
    msg_offset=BIGINT,
    reason=STRING,
    value_text=STRING,
    msg_time=TIMESTAMP,
    msg_value=BINARY,
)

# Sort key that orders messages from oldest to newest.
MESSAGE_ORDER = select_fields(MESSAGE, "msg_time", "msg_partition", "msg_offset")


def conform_to_schema(df: DataFrame, schema: StructType) -> DataFrame:
    """Select and cast the columns of ``df`` to match ``schema``.

    Columns are matched by name, case-insensitively, and extra columns are dropped. A missing
    column raises an error instead of being filled with nulls. A type that Spark cannot safely
    cast to the declared type also raises an error.
    """
    existing_columns = {name.lower() for name in df.columns}
    missing = [name for name in schema.names if name.lower() not in existing_columns]
    if missing:
        raise SchemaMismatchError(f"missing columns {missing}; found {df.columns}")
    return df.to(schema)


def validate_columns(
    actual: StructType, expected: StructType, description: str
) -> None:
    """Raise ``SchemaMismatchError`` unless column names and types match exactly, ignoring order."""
    actual_cols, expected_cols = (
        {f"{field.name} {field.dataType.simpleString()}" for field in schema}
        for schema in (actual, expected)
    )
    if actual_cols != expected_cols:
        raise SchemaMismatchError(
            f"{description} lacks {sorted(expected_cols - actual_cols)} and has undeclared {sorted(actual_cols - expected_cols)}"
        )
