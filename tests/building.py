"""Builders for small test inputs. All values are synthetic."""

import json
from datetime import UTC, datetime, timedelta
from pathlib import Path

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from skyhail.schemas import CENTER, DATED_FLIGHT, FLIGHT_JSON_NAMES, LINE, MESSAGE
from skyhail.sources.tables import create_local_df

NOON = datetime(2031, 3, 1, 12, tzinfo=UTC)

CENTERS = [(0, 10.0, 20.0), (1, 10.0, 22.0), (9, 14.0, 21.0)]

DEFAULT_FLIGHT = {
    "_id": "QALD_QBRE_2031-03-01_ZA1_7",
    "fldate": "2031-03-01",
    "month": 3,
    "dofw": 6,
    "carrier": "ZA1",
    "origin": "QALD",
    "dest": "QBRE",
    "crsdephour": 9,
    "crsdeptime": 905,
    "depdelay": 0.0,
    "crsarrtime": 1110,
    "arrdelay": 0.0,
    "crselapsedtime": 125.0,
    "dist": 700.0,
}


def make_df(spark: SparkSession, schema: StructType | str, rows) -> DataFrame:
    """Create a DataFrame from tuples or dicts. Columns missing from a dict are null."""
    schema = StructType.fromDDL(schema) if isinstance(schema, str) else schema
    row_values = [
        list(map(row.get, schema.names)) if isinstance(row, dict) else row
        for row in rows
    ]
    return create_local_df(spark, row_values, schema)


def make_flight(**overrides) -> dict:
    """Return the default flight record with the given column overrides."""
    return {**DEFAULT_FLIGHT, **overrides}


def make_flights_df(spark: SparkSession, rows) -> DataFrame:
    return make_df(spark, DATED_FLIGHT, rows)


def make_flight_json(**overrides) -> str:
    """Return the record from ``make_flight`` as a JSON line."""
    fields = {
        FLIGHT_JSON_NAMES.get(name, name): value
        for name, value in make_flight(**overrides).items()
    }
    return json.dumps(fields, ensure_ascii=False)


def make_lines_df(spark: SparkSession, lines) -> DataFrame:
    """Create a DataFrame of the lines of one input file, numbered from 1."""
    return make_df(
        spark,
        LINE,
        [(line_number, "file", line) for line_number, line in enumerate(lines, 1)],
    )


def make_message(
    offset: int, value: str | bytes | None, minute: int = 0, partition: int = 0
) -> dict:
    """Return a message timestamped ``minute`` minutes after ``NOON``."""
    return {
        "msg_offset": offset,
        "msg_partition": partition,
        "topic": "feed",
        "msg_value": value.encode() if isinstance(value, str) else value,
        "msg_time": NOON + timedelta(minutes=minute),
        "msg_time_type": 0,
    }


def make_messages_df(spark: SparkSession, rows) -> DataFrame:
    return make_df(spark, MESSAGE, rows)


def write_text(path: Path, lines) -> str:
    """Write a text file and return its path."""
    path.parent.mkdir(parents=True, exist_ok=True)
    path.write_text("".join(f"{line}\n" for line in lines), encoding="utf-8")
    return str(path)


def write_table(df: DataFrame, path: Path) -> str:
    """Append one Parquet file to a directory and return the directory path."""
    df.coalesce(1).write.mode("append").parquet(str(path))
    return str(path)


def write_centers(spark: SparkSession, base_dir: Path) -> str:
    return write_table(make_df(spark, CENTER, CENTERS), base_dir / "centers")
