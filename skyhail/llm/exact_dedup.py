"""Exact deduplication that resolves the largest duplicate groups before any shuffle.

A Misra-Gries summary finds every digest that may account for more than ``support`` of the rows. An
exact count verifies these heavy hitters and picks the doc_id to keep for each. There are at most
1 / ``support`` of them, so they are broadcast and their duplicates are resolved map-side. All other
digests are shuffled as usual, and none can send more than ``support`` of the rows to one task.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import broadcast, col, count, desc, explode, row_number, sha2

from skyhail.llm.columns import text_or_empty, row_struct
from skyhail.operators.lineage import checkpoint, stage
from skyhail.session import get_shuffle_parallelism

# The minimum support (fraction of rows) that Spark's Misra-Gries summary can track.
HEAVY_HITTER_SUPPORT = 1e-4


def find_exact_duplicates(
    docs: DataFrame, support: float = HEAVY_HITTER_SUPPORT
) -> DataFrame:
    """Return doc_id, keep_id, group_size, kept and text_sha256 for each row.

    Texts are compared by the SHA-256 of the full, unnormalized text, with null treated as empty.
    The largest doc_id in each duplicate group is kept, and null ids rank last. Rows with the same
    id and text all count toward ``group_size`` and get the same ``kept`` value. Other columns are
    ignored, and empty input gives empty output.
    """
    digests = _stage_digests(docs)
    joined = digests.join(
        broadcast(find_heavy_hitters(digests, support)), "text_sha256", "left"
    )
    is_heavy_hitter = col("group_size").isNotNull()
    digest_window = Window.partitionBy("text_sha256")
    non_skewed = joined.where(~is_heavy_hitter).withColumns(
        {
            "keep_id": F.max("doc_id").over(digest_window),
            "group_size": count("*").over(digest_window),
        }
    )
    is_kept = col("doc_id").eqNullSafe(col("keep_id")).alias("kept")
    combined = joined.where(is_heavy_hitter).unionByName(non_skewed)
    return combined.select("doc_id", "keep_id", "group_size", is_kept, "text_sha256")


def drop_exact_duplicates(
    docs: DataFrame, support: float = HEAVY_HITTER_SUPPORT
) -> DataFrame:
    """Return the one row per text that ``find_exact_duplicates`` keeps, with all its columns.

    Ties between rows with the same id and text are broken arbitrarily.
    """
    heavy_hitters = broadcast(find_heavy_hitters(_stage_digests(docs), support))
    is_candidate = col("group_size").isNull() | col("doc_id").eqNullSafe(col("keep_id"))
    row_num = row_number().over(
        Window.partitionBy("text_sha256").orderBy(desc("doc_id"))
    )
    return (
        docs.select(row_struct(), "doc_id", _text_digest())
        .join(heavy_hitters, "text_sha256", "left")
        .where(is_candidate)
        .select("row", row_num.alias("place"))
        .where(col("place") == 1)
        .select("row.*")
    )


def find_heavy_hitters(
    digests: DataFrame, support: float = HEAVY_HITTER_SUPPORT
) -> DataFrame:
    """Return duplicated digests above ``support`` of the rows, with keep_id and group_size."""
    # A single task merges the summaries, so coalesce to scale their number with the cluster size
    # rather than the input size.
    summary = digests.coalesce(get_shuffle_parallelism(digests.sparkSession)).freqItems(
        ["text_sha256"], support
    )
    candidates = summary.select(explode(summary.columns[0]).alias("text_sha256"))
    return checkpoint(
        digests.join(broadcast(candidates), "text_sha256", "semi")
        .groupBy("text_sha256")
        .agg(F.max("doc_id").alias("keep_id"), count("*").alias("group_size"))
        .where(col("group_size") > max(1, support * digests.count()))
    )


def _text_digest() -> Column:
    return sha2(text_or_empty(), 256).alias("text_sha256")


def _stage_digests(docs: DataFrame) -> DataFrame:
    return stage(docs.select("doc_id", _text_digest()))
