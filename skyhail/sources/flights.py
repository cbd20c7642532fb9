"""Parsing and validation of JSON flight records from files and messages."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import col, try_validate_utf8, when
from pyspark.sql.types import StructType

from skyhail.operators.json_objects import validate_fields, parse_json_objects
from skyhail.schemas import (
    DATED_FLIGHT,
    EDGE_COLUMN_MAPPING,
    FLIGHT,
    FLIGHT_JSON_NAMES,
    REJECTED_LINE,
    select_fields,
)
from skyhail.sources.lines import read_unordered_lines

BLANK_TEXT_PATTERN = r"\A[ \t\r\n]*\z"


def parse_lines(
    lines: DataFrame, schema: StructType = DATED_FLIGHT, strict_text: bool = False
) -> DataFrame:
    """Add ``readable`` and the flight columns to lines. Only the fields in ``schema`` are parsed."""
    return parse_json_objects(
        lines, col("line_text"), schema, FLIGHT_JSON_NAMES, strict_text
    )


def parse_messages(messages: DataFrame, schema: StructType = FLIGHT) -> DataFrame:
    """Add ``readable`` and the flight columns to a batch or streaming DataFrame of messages."""
    text = try_validate_utf8(col("msg_value").cast("string"))
    return parse_json_objects(messages, text, schema, FLIGHT_JSON_NAMES)


def read_flights(
    spark: SparkSession, path: str, schema: StructType = DATED_FLIGHT
) -> DataFrame:
    """Read one flight per input line, skipping lines that are not JSON objects."""
    return (
        parse_lines(read_unordered_lines(spark, path), schema)
        .where("readable")
        .select(*schema.names)
    )


def rejection_reason(text: Column, require_id: bool = True) -> Column:
    """Return the rejection reason for the record parsed from ``text``, or null if it is valid."""
    parse_error = (
        when(text.isNull(), "no_value")
        .when(text.rlike(BLANK_TEXT_PATTERN), "blank")
        .otherwise("not_object")
    )
    reason = when(~col("readable"), parse_error)
    return reason.when(~has_id(), "no_id") if require_id else reason


def has_id() -> Column:
    """Return a condition that is true if the parsed flight has a non-null, non-empty id."""
    return col("_id").isNotNull() & (col("_id") != "")


def validate_lines(lines: DataFrame, schema: StructType = DATED_FLIGHT) -> DataFrame:
    """Parse lines into keyed flight table rows, setting a rejection ``reason`` on invalid ones.

    ``line_text`` is retained only for rejected lines.
    """
    parsed_df = parse_lines(lines, schema).withColumn(
        "reason", rejection_reason(col("line_text"))
    )
    rejected_text = when(~has_id(), col("line_text")).alias("line_text")
    validated_df = parsed_df.select(
        "line_no", "file_name", "reason", rejected_text, *schema.names
    )
    return validated_df.withColumnsRenamed(EDGE_COLUMN_MAPPING)


def filter_rejected(validated_df: DataFrame) -> DataFrame:
    """Return the rejected lines from the output of ``validate_lines``."""
    return validated_df.where("reason IS NOT NULL").select(*REJECTED_LINE.names)


def get_rejected_lines(lines: DataFrame) -> DataFrame:
    """Return the lines that cannot be loaded into the keyed flight table, with rejection reasons."""
    return filter_rejected(validate_lines(lines, select_fields(DATED_FLIGHT, "_id")))


def profile_field_validity(lines: DataFrame) -> DataFrame:
    """Count the valid, missing and invalid input values for each JSON field."""
    expected_types = {
        FLIGHT_JSON_NAMES.get(field.name, field.name): field.dataType.simpleString()
        for field in DATED_FLIGHT
    }
    return validate_fields(lines, col("line_text"), expected_types)
