"""Readers for airport reference data, which has no declared schema."""

from __future__ import annotations

from itertools import count

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import array, col, inline, lit, struct, to_json

from skyhail.operators.json_objects import (
    MAX_INFERRED_FIELDS,
    parse_with_inferred_schema,
)
from skyhail.operators.lineage import checkpoint
from skyhail.operators.ordering import get_latest_per_key
from skyhail.schemas import BIGINT, STRING, build_schema
from skyhail.sources.lines import is_parquet, read_unordered_lines


def read_airports(
    spark: SparkSession, path: str, max_fields: int = MAX_INFERRED_FIELDS
) -> DataFrame:
    """Read airports from JSON lines, inferring the schema, or from an already parsed table."""
    raw_df = (
        spark.read.parquet(path)
        if is_parquet(spark, path)
        else read_unordered_lines(spark, path)
    )
    if "line_text" not in raw_df.columns:
        return raw_df
    return parse_with_inferred_schema(
        raw_df.select("line_text"), col("line_text"), max_fields
    )


def read_vertices(spark: SparkSession, path: str) -> DataFrame:
    """Read airports, cast id to string and deduplicate on it deterministically.

    Every field becomes a column. Spark column names are case-insensitive, so a field that differs
    from another only in case gets a numeric suffix, as in ``City`` and ``city_2``.
    """
    airports = read_airports(spark, path)
    names = airports.columns
    renamed_df = _numbered(airports)
    if "id" not in names:
        names = [*names, "id"]
        renamed_df = renamed_df.withColumn("id", lit(None))
    id_col = renamed_df.columns[names.index("id")]
    valid_df = renamed_df.where(col(id_col).isNotNull()).withColumn(
        id_col, col(id_col).cast("string")
    )
    deduplicated_df = get_latest_per_key(valid_df, [id_col], [to_json(struct("*"))])
    return checkpoint(deduplicated_df.toDF(*_deduplicate_names(names)))


def describe_fields(df: DataFrame) -> DataFrame:
    """Return the name, top-level data type and non-null count of each column."""
    renamed_df = _numbered(df)
    column_stats = [
        struct(
            lit(field.name),
            lit(field.dataType.simpleString().split("<")[0]),
            F.count(column),
        )
        for field, column in zip(df.schema, renamed_df.columns, strict=True)
    ]
    stats_schema = build_schema(field_name=STRING, inferred_type=STRING, filled=BIGINT)
    stats_array = array(*column_stats).cast(f"array<{stats_schema.simpleString()}>")
    return renamed_df.agg(stats_array.alias("fields")).select(inline("fields"))


def _deduplicate_names(names: list[str]) -> list[str]:
    """Add a numeric suffix to names that collide case-insensitively."""
    reserved = {name.lower() for name in names}
    seen = {"id"}
    unique_names = []
    for name in names:
        if name != "id" and name.lower() in seen:
            candidates = (f"{name}_{suffix}" for suffix in count(2))
            name = next(
                candidate
                for candidate in candidates
                if candidate.lower() not in reserved | seen
            )
        seen.add(name.lower())
        unique_names.append(name)
    return unique_names


def _numbered(df: DataFrame) -> DataFrame:
    """Rename columns by position, since JSON field names may contain dots or differ only in case."""
    return df.toDF(*(f"field_{index}" for index in range(len(df.columns))))
