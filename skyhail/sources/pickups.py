"""Parsing of CSV ride pickup records from files and messages."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    col,
    concat,
    get,
    lit,
    nullif,
    regexp_extract,
    regexp_extract_all,
    replace,
    split,
    when,
)

from skyhail.functions.numbers import parse_number
from skyhail.functions.times import parse_utc
from skyhail.operators.lineage import prevent_filter_pushdown
from skyhail.schemas import PICKUP

# A quoted field may contain commas and doubled quotes; if unterminated, it runs to the end of the
# line. Any other field ends at the next comma. Possessive quantifiers prevent backtracking.
QUOTED_FIELD_PATTERN = r'"((?:[^"]++|"")*+)(?:"(?=,|\z)|\z)'
FIELD_AFTER_COMMA_PATTERN = rf",({QUOTED_FIELD_PATTERN}|[^,]*+)"


def parse_lines(lines: DataFrame) -> DataFrame:
    """Add dt, lat, lon and base to CSV lines; empty, missing and malformed values become null.

    ``from_csv`` would fail the whole job on a line with too many fields, such as a file that lost
    its line breaks. Fields are split as strings first, so a bad value cannot affect other fields.
    """
    fields = regexp_extract_all(
        concat(lit(","), "line_text"), lit(FIELD_AFTER_COMMA_PATTERN)
    )
    dt, lat, lon, base = (
        _unquote(get("_fields", index)) for index in range(len(PICKUP))
    )
    parsed_df = prevent_filter_pushdown(
        lines.withColumn("_fields", fields), "_fields"
    ).select(
        *lines.columns,
        parse_utc(dt).alias("dt"),
        parse_number(lat).alias("lat"),
        parse_number(lon).alias("lon"),
        nullif(base, lit("")).alias("base"),
    )
    return prevent_filter_pushdown(parsed_df, "lat", "lon")


def _unquote(field: Column) -> Column:
    anchored_pattern = rf"\A{QUOTED_FIELD_PATTERN}\z"
    unquoted = replace(regexp_extract(field, anchored_pattern, 1), lit('""'), lit('"'))
    return when(
        field.startswith('"') & field.rlike(anchored_pattern), unquoted
    ).otherwise(field)


def parse_messages(messages: DataFrame) -> DataFrame:
    """Add dt, lat, lon, base, rdt and ``reason`` to messages, batch or streaming.

    A value is split at every comma; quotes mean nothing. ``reason`` says why a message is
    unusable and is null for a good one. A bad dt is null and rejects nothing.
    """
    split_df = messages.withColumn(
        "_fields", split(col("msg_value").cast("string"), ",", 6)
    )
    dt, lat, lon, base, rdt = (get("_fields", index) for index in range(5))
    parsed_df = split_df.select(
        *messages.columns,
        parse_utc(dt).alias("dt"),
        parse_number(lat).alias("lat"),
        parse_number(lon).alias("lon"),
        base.alias("base"),
        rdt.alias("rdt"),
    )
    return prevent_filter_pushdown(parsed_df, "lat", "lon", "rdt").selectExpr(
        "*",
        """CASE WHEN msg_value IS NULL THEN 'no_value'
                WHEN rdt IS NULL THEN 'too_few_fields'
                WHEN lat IS NULL OR lon IS NULL THEN 'bad_position'
                WHEN rdt = '' THEN 'no_rdt'
           END AS reason""",
    )


def parse_valid_pickups(messages: DataFrame) -> DataFrame:
    """Parse messages and return only the valid pickups."""
    return parse_messages(messages).where("reason IS NULL").drop("reason")
