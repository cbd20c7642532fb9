"""Parsing, field validation and schema inference for JSON Lines text."""

from __future__ import annotations

import re
import secrets
from collections.abc import Mapping

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    collect_set,
    concat,
    create_map,
    explode,
    from_json,
    get,
    lit,
    map_keys,
    schema_of_variant,
    schema_of_variant_agg,
    size,
    struct,
    try_element_at,
    when,
)
from pyspark.sql.types import (
    ArrayType,
    DataType,
    LongType,
    MapType,
    StructField,
    StructType,
    VariantType,
)

from skyhail.functions.numbers import finite_or_null, zero_if_null
from skyhail.operators.lineage import checkpoint, prevent_filter_pushdown
from skyhail.schemas import BOOLEAN, DOUBLE, STRING, SchemaMismatchError, build_schema

PARSER_OPTIONS = {"allowSingleQuotes": "false", "columnNameOfCorruptRecord": "fault"}

# Randomized so that input data cannot forge or collide with this field name.
SENTINEL_FIELD = f"seal_{secrets.token_hex(8)}"

# More top-level fields than this suggests the keys are data values and cannot be used as columns.
MAX_INFERRED_FIELDS = 10_000

# The kinds of JSON value that each column type can hold, narrowest type first.
KINDS_BY_TYPE = {
    "int": ("int",),
    "bigint": ("int", "bigint"),
    "double": ("int", "bigint", "double"),
    "boolean": ("boolean",),
    "array": ("array",),
    "struct": ("struct",),
    "string": ("string",),
}


def with_json_object(
    df: DataFrame, json_col: Column, schema: DataType, output_col: str
) -> DataFrame:
    """Add a struct or map column that is null unless ``json_col`` is exactly one JSON object.

    A value that does not match its field's type becomes null without affecting other fields.

    ``from_json`` ignores trailing content after the first object and reports a type mismatch the
    same way as a truncated line. The text is therefore parsed as the first element of an array
    whose only other element must be a sentinel, which the input cannot forge by closing the array
    itself. The few lines flagged as corrupt are parsed again to check only their syntax.
    """
    wrapped_json = concat(
        lit(f'{{"{SENTINEL_FIELD}":['),
        json_col,
        lit(f',{{"{SENTINEL_FIELD}":true}}]}}'),
    )

    def parse(**fields: DataType) -> Column:
        return from_json(
            wrapped_json, build_schema(**fields, fault=STRING), PARSER_OPTIONS
        )

    parsed = col(output_col)
    payload, sentinel = (get(parsed[SENTINEL_FIELD], index) for index in (0, 1))
    if isinstance(schema, StructType):
        payload = payload.dropFields(SENTINEL_FIELD) if len(schema) else struct()
        schema = build_schema(schema, **{SENTINEL_FIELD: BOOLEAN})
    has_sentinel = (size(parsed[SENTINEL_FIELD]) == 2) & sentinel[
        SENTINEL_FIELD
    ].isNotNull()
    is_object = get(parsed[SENTINEL_FIELD], 0).isNotNull()
    is_well_formed = parsed["fault"].isNull() | parse(unused=BOOLEAN)["fault"].isNull()
    df = prevent_filter_pushdown(
        df.withColumn(output_col, parse(**{SENTINEL_FIELD: ArrayType(schema)})),
        output_col,
    )
    return prevent_filter_pushdown(
        df.withColumn(
            output_col, when(has_sentinel & is_object & is_well_formed, payload)
        ),
        output_col,
    )


def parse_json_objects(
    df: DataFrame,
    json_col: Column,
    schema: StructType,
    json_names: Mapping[str, str] | None = None,
    strict_strings: bool = False,
) -> DataFrame:
    """Add a ``readable`` flag and the columns of ``schema``, which are null if parsing fails.

    Field names are case-sensitive; ``json_names`` maps column names to JSON field names where
    they differ. Non-finite doubles become null. String columns accept any value as its JSON text,
    or only JSON strings if ``strict_strings`` is set.
    """
    source_names = {name: (json_names or {}).get(name, name) for name in schema.names}
    type_overrides = {STRING: VariantType()} if strict_strings else {}
    fields = {
        source_names[field.name]: type_overrides.get(field.dataType, field.dataType)
        for field in schema
    }
    parsed = col("_object")

    def extract_field(field: StructField) -> Column:
        value = parsed[source_names[field.name]]
        if field.dataType in type_overrides:
            value = when(schema_of_variant(value) == "STRING", value.cast("string"))
        return (finite_or_null(value) if field.dataType == DOUBLE else value).alias(
            field.name
        )

    return with_json_object(df, json_col, build_schema(**fields), "_object").select(
        *df.columns, parsed.isNotNull().alias("readable"), *map(extract_field, schema)
    )


def explode_json_fields(df: DataFrame, json_col: Column) -> DataFrame:
    """Return ``field_name``, ``kind`` and ``value`` for each top-level field of every object.

    ``kind`` is null for a JSON null. Each object also emits one row with a null field name, so
    objects can be counted in the same pass. For duplicate keys, the last value is kept.
    """
    variant_map_type = MapType(STRING, VariantType())
    objects_df = with_json_object(df, json_col, variant_map_type, "fields").where(
        "fields IS NOT NULL"
    )
    entries_df = objects_df.selectExpr(
        "map_keys(fields) AS names", "map_entries(fields) AS entries"
    )
    values_df = entries_df.selectExpr("""inline(array_append(
             IF(size(array_distinct(names)) = size(names), entries,
                filter(entries, (entry, i) ->
                       NOT array_contains(slice(names, i + 2, size(names)), entry.key))),
             NULL)) AS (field_name, value)""")
    typed_df = prevent_filter_pushdown(
        values_df.withColumn("type", schema_of_variant("value")), "type"
    )
    return typed_df.selectExpr(
        "field_name",
        """CASE
             WHEN type = 'STRING' THEN 'string'
             WHEN type = 'BIGINT' THEN IF(try_cast(value AS int) IS NULL, 'bigint', 'int')
             WHEN type LIKE 'DECIMAL%' THEN 'double'
             WHEN type = 'DOUBLE'
               THEN IF(abs(cast(value AS double)) < double('inf'), 'double', 'not_finite')
             WHEN type = 'BOOLEAN' THEN 'boolean'
             WHEN type LIKE 'ARRAY%' THEN 'array'
             WHEN type LIKE 'OBJECT%' THEN 'struct'
           END AS kind""",
        "value",
    )


def validate_fields(
    df: DataFrame, json_col: Column, declared_types: Mapping[str, str]
) -> DataFrame:
    """Count valid, missing and invalid values for every declared or observed top-level field.

    ``declared_types`` maps field names to type names. All values of undeclared fields are invalid.
    """
    counts_df = checkpoint(
        explode_json_fields(df, json_col).groupBy("field_name", "kind").count()
    )
    object_count = (
        counts_df.where("field_name IS NULL").agg(zero_if_null(F.sum("count"))).scalar()
    )

    type_map = create_map(
        *(lit(part) for pair in declared_types.items() for part in pair)
    )
    compatible_pairs = [
        f"{type_name}:{kind}"
        for type_name, kinds in KINDS_BY_TYPE.items()
        for kind in kinds
    ]
    is_compatible = concat("declared_type", lit(":"), "kind").isin(compatible_pairs)
    declared_fields_df = df.sparkSession.range(1).select(
        explode(map_keys(type_map)).alias("field_name")
    )
    field_stats_df = (
        counts_df.where("field_name IS NOT NULL")
        .unionByName(declared_fields_df, allowMissingColumns=True)
        .withColumn("declared_type", try_element_at(type_map, "field_name"))
        .groupBy("field_name", "declared_type")
        .agg(
            zero_if_null(F.sum(when(is_compatible, col("count")))).alias("valid"),
            zero_if_null(F.sum(when(col("kind").isNotNull(), col("count")))).alias(
                "filled"
            ),
        )
    )
    return field_stats_df.select(
        "field_name",
        "declared_type",
        "valid",
        (object_count - col("filled")).alias("missing"),
        (col("filled") - col("valid")).alias("invalid"),
    )


def infer_schema(
    df: DataFrame, json_col: Column, max_fields: int = MAX_INFERRED_FIELDS
) -> StructType:
    """Infer the narrowest schema that fits every object, with fields sorted by name.

    Integers become bigint and other numbers double. Mixed-type and always-null fields become
    strings. Scans all lines, and raises ``SchemaMismatchError`` above ``max_fields`` fields.
    """
    nested_value = when(col("kind").isin("array", "struct"), col("value"))
    fields = (
        explode_json_fields(df, json_col)
        .where("field_name IS NOT NULL")
        .groupBy("field_name")
        .agg(collect_set("kind"), schema_of_variant_agg(nested_value))
        .orderBy("field_name")
        .take(max_fields + 1)
    )
    if len(fields) > max_fields:
        raise SchemaMismatchError(f"more than {max_fields} different top-level fields")
    return build_schema(
        **{
            name: _infer_field_type(set(kinds), variant_schema)
            for name, kinds, variant_schema in fields
        }
    )


def _infer_field_type(kinds: set[str], variant_schema: str) -> DataType:
    if kinds in ({"array"}, {"struct"}):
        # Variant schemas are valid DDL except for two keywords. Quoted field names are skipped.
        replacements = {"OBJECT<": "STRUCT<", "VOID": "STRING"}
        pattern = r"`(?:[^`]|``)*`|\bOBJECT<|\bVOID\b(?!:)"
        ddl = re.sub(
            pattern, lambda match: replacements.get(match[0], match[0]), variant_schema
        )
        return DataType.fromDDL(ddl)
    if kinds == {"boolean"}:
        return BOOLEAN
    if kinds and kinds <= set(KINDS_BY_TYPE["bigint"]):
        return LongType()
    if kinds and kinds <= {*KINDS_BY_TYPE["double"], "not_finite"}:
        return DOUBLE
    return STRING


def parse_with_inferred_schema(
    df: DataFrame, json_col: Column, max_fields: int = MAX_INFERRED_FIELDS
) -> DataFrame:
    """Return one row per valid JSON object, using a schema inferred from all of them."""
    objects_df = with_json_object(
        df, json_col, infer_schema(df, json_col, max_fields), "_object"
    )
    return objects_df.where("_object IS NOT NULL").select("_object.*")
