"""Column expressions and small tables shared by the text operators. None needs Python workers."""

from __future__ import annotations

import json
import string
import struct
from collections.abc import Callable, Iterable, Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_remove,
    coalesce,
    col,
    from_json,
    inline,
    lit,
    replace,
    sequence,
    split,
    transform,
    translate,
    when,
)
from pyspark.sql.types import StructType

# Word delimiters other than space and newline.
RARE_WHITESPACE = "\t\x0b\x0c\r"


def text_or_empty(col_name: str = "text") -> Column:
    """Cast a column to string, replacing nulls with the empty string."""
    return coalesce(col(col_name).cast("string"), lit(""))


def select_id_and_text(docs_df: DataFrame) -> DataFrame:
    """Select only ``doc_id`` as a bigint and non-null ``text``, to avoid column name collisions."""
    return docs_df.select(
        col("doc_id").cast("long").alias("doc_id"), text_or_empty().alias("text")
    )


def row_struct() -> Column:
    """Pack all columns into a ``row`` struct, to avoid name collisions with temporary columns."""
    return F.struct("*").alias("row")


def words_of(text: Column) -> Column:
    """Split text into words on ASCII whitespace.

    Literal replacements and a single-character split avoid the regex engine. A ``contains`` check
    is several times faster than a replacement that finds no match.
    """
    normalized = text
    has_rare_whitespace = lit(False)
    for character in RARE_WHITESPACE:
        normalized = replace(normalized, lit(character), lit(" "))
        has_rare_whitespace |= text.contains(character)
    normalized = replace(
        when(has_rare_whitespace, normalized).otherwise(text), lit("\n"), lit(" ")
    )
    return array_remove(split(normalized, " "), "")


def lower_ascii(text: Column) -> Column:
    """Lowercase ASCII letters, leaving all other characters unchanged."""
    return translate(text, string.ascii_uppercase, string.ascii_lowercase)


def let(value: Column, body: Callable[[Column], Column]) -> Column:
    """Return ``body(value)``, evaluating ``value`` once even if it is read per array element."""
    return transform(array(value), lambda x: body(x))[0]


def index_range(count: Column) -> Column:
    """Return the array 0 to ``count`` - 1, or an empty array if ``count`` is not positive."""
    return when(count > 0, sequence(lit(0), count - 1)).otherwise(array())


def bigint_array_literal(values: Sequence[int]) -> Column:
    """Build one literal from a large bigint array, sent to the JVM in bulk rather than per element.

    An expression that builds the array is not suitable: on an in-memory table, Spark evaluates it
    for every lookup before constant folding runs.
    """
    gateway = SparkSession.active().sparkContext._gateway
    java_array = gateway.new_array(gateway.jvm.long, len(values))
    byte_buffer = gateway.jvm.java.nio.ByteBuffer.wrap(
        struct.pack(f">{len(values)}q", *values)
    )
    byte_buffer.asLongBuffer().get(java_array)
    return lit(java_array)


def create_literal_table(
    spark: SparkSession, rows: Iterable[Sequence], schema: str
) -> DataFrame:
    """Create a DataFrame of config values, such as rules or weights, using only SQL functions."""
    field_names = StructType.fromDDL(schema).names
    records_json = json.dumps(
        [dict(zip(field_names, row, strict=True)) for row in rows]
    )
    exploded_records = inline(from_json(lit(records_json), f"array<struct<{schema}>>"))
    return spark.range(1, numPartitions=1).select(exploded_records)
