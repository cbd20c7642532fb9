"""Readers for line-oriented text input.

The input is either raw text files or a Parquet table of lines landed by an ingestion service,
with the columns line_no, file_name and line_text.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, monotonically_increasing_id

from skyhail import folders
from skyhail.operators.joins import lookup_join
from skyhail.operators.lineage import checkpoint, pin_partitioning
from skyhail.operators.ordering import add_running_total
from skyhail.schemas import LINE, conform_to_schema


def is_parquet(spark: SparkSession, path: str) -> bool:
    """Return whether ``path`` points to Parquet data rather than text."""
    if path.rstrip("/").endswith(".parquet"):
        return True
    return folders.has_glob_match(spark, folders.join_path(path, "*.parquet"))


def read_unordered_lines(spark: SparkSession, path: str) -> DataFrame:
    """Read only ``line_text`` with a plain scan, for jobs that do not depend on line order."""
    if is_parquet(spark, path):
        return read_lines(spark, path).select("line_text")
    return spark.read.text(path).select(col("value").alias("line_text"))


def read_lines(spark: SparkSession, path: str) -> DataFrame:
    """Read lines with their file name and global line number, ordering files by path."""
    if is_parquet(spark, path):
        return conform_to_schema(spark.read.parquet(path), LINE)
    return _assign_line_numbers(spark.read.text(path))


def drop_headers(lines: DataFrame) -> DataFrame:
    """Drop the first line of every file, regardless of its content.

    The join key is the unique line number, so one very large file does not cause skew.
    """
    headers = (
        lines.groupBy("file_name")
        .agg(F.min("line_no").alias("line_no"))
        .select("line_no")
    )
    return lookup_join(lines, checkpoint(headers), ["line_no"], "left_anti")


def _assign_line_numbers(text_df: DataFrame) -> DataFrame:
    """Assign consecutive 1-based line numbers without shuffling or copying the lines.

    A task reads each file block in order, so a line's number is its position within its block plus
    the line count of all preceding blocks. A first pass computes those counts.
    """
    block_lines = pin_partitioning(
        text_df.select(
            col("_metadata.file_path").alias("file_name"),
            col("_metadata.file_block_start").alias("block"),
            monotonically_increasing_id().alias("row"),
            col("value").cast("binary"),
        )
    )
    block_keys = ["file_name", "block"]
    block_stats = block_lines.groupBy(*block_keys).agg(
        count("*").alias("lines"), F.min("row").alias("first_row")
    )
    block_offsets = add_running_total(
        block_stats, block_keys, "lines", "before"
    ).selectExpr(*block_keys, "before + 1 - first_row AS shift")
    return lookup_join(block_lines, checkpoint(block_offsets), block_keys).selectExpr(
        "row + shift AS line_no", "file_name", "string(value) AS line_text"
    )
