"""Queries that run each corpus operator with production settings, given ``(spark, data_dir)``.

Where an operator returns texts or tokens, its query returns their counts and digests instead, which
are small enough to store and compare between runs.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import (
    array_join,
    col,
    concat_ws,
    length,
    lit,
    sha2,
    size,
    transform,
)

from skyhail import folders
from skyhail.llm import (
    bpe,
    chat,
    exact_dedup,
    mixing,
    quality,
    sharding,
    simhash,
    substring_dedup,
    url_filters,
)
from skyhail.llm.vocabulary import Vocabulary

URL_RULES = (
    ("allow", "com/"),
    ("block", "example.com/en/"),
    ("allow", "www.example.com/en/"),
    ("block", "net/es/"),
    ("block", "net/fr/"),
)

# Relative weight of each source in the training mix.
SOURCE_WEIGHTS = (
    {"src0": 6}
    | {f"src{i}": 5 for i in range(1, 10)}
    | {f"src{i}": 4 for i in range(10, 20)}
)


def table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read the table ``<name>.parquet`` from a dataset directory."""
    return spark.read.parquet(folders.join_path(data_dir, f"{name}.parquet"))


def get_quality_model(
    spark: SparkSession, docs: DataFrame, data_dir: str
) -> quality.LikelihoodRatioModel:
    """Fit a likelihood ratio model on ``docs``, trusting those labelled good and not toxic."""
    labels = table(spark, data_dir, "labels")
    return quality.LikelihoodRatioModel.fit(
        docs, labels.where("quality = 1 AND NOT toxic <=> 1")
    )


def compute_token_digests(tokenized: DataFrame, *extra_cols: str) -> DataFrame:
    """Return the token count, digests of the ids and decoded bytes, and any ``extra_cols``."""
    return tokenized.select(
        "doc_id",
        size("ids").cast("long").alias("n_tokens"),
        sha2("packed_ids", 256).alias("ids_sha256"),
        sha2("decoded", 256).alias("decoded_sha256"),
        *extra_cols,
    )


def compute_conversation_digests(turns: DataFrame) -> DataFrame:
    """Format and decode conversations, then hash their turns and the text used for the loss."""
    vocabulary = Vocabulary.read()
    decoded = chat.decode_conversations(
        chat.format_conversations(turns, vocabulary), vocabulary
    )
    lines = transform(
        "turns", lambda turn: concat_ws("\n", turn.role, turn.text, lit(""))
    )
    return decoded.select(
        "conv_id",
        size("turns").cast("long").alias("n_turns"),
        sha2(array_join(lines, ""), 256).alias("turns_sha256"),
        length("learned").cast("long").alias("loss_chars"),
        sha2("learned", 256).alias("loss_sha256"),
        length("formatted").cast("long").alias("formatted_chars"),
    )


def url_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return whether each page is allowed or blocked, and the matching URL rule."""
    rules = url_filters.create_rule_table(spark, URL_RULES)
    return url_filters.evaluate_urls(table(spark, data_dir, "pages"), rules)


def repeated_passages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's count of removed duplicate words and a digest of the text left."""
    cleaned = substring_dedup.remove_repeated_passages(
        table(spark, data_dir, "documents")
    )
    text_digest = sha2("text", 256).alias("kept_sha256")
    return cleaned.select("doc_id", "n_words", "n_removed", text_digest)


def exact_copies(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return, for each document, the doc_id kept from its group of exact duplicates."""
    return exact_dedup.find_exact_duplicates(table(spark, data_dir, "documents"))


def source_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's position in the training mix and whether it is selected."""
    docs = table(spark, data_dir, "documents")
    return mixing.schedule_sources(docs, SOURCE_WEIGHTS, with_unnamed=True)


def near_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's SimHash and its connected component of near-duplicates."""
    return simhash.find_near_duplicates(table(spark, data_dir, "documents"))


def token_round_trip(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's token count and digests of its token ids and decoded bytes."""
    docs = table(spark, data_dir, "documents")
    return compute_token_digests(bpe.encode_and_decode(docs, Vocabulary.read()))


def quality_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's quality metrics and whether it is kept."""
    docs = table(spark, data_dir, "documents")
    return quality.evaluate_quality(docs, get_quality_model(spark, docs, data_dir))


def shard_assignments(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign each document to one of 24 byte-balanced shards, with its position as ``slot``.

    With this sharding strategy (``law``), a document's shard depends on the other documents, so
    ``grown_shard`` is null.
    """
    records = sharding.measure_records(table(spark, data_dir, "documents"))
    slot_map = sharding.rebalance(
        records, folders.create_scratch_dir(spark, "slot-map"), sharding.NUM_SHARDS
    )
    return sharding.assign_shards(records, slot_map).select(
        "doc_id",
        "size",
        "text_crc32",
        lit("bytes").alias("law"),
        "shard",
        col("position").alias("slot"),
        lit(None).cast("int").alias("grown_shard"),
        "virtual_slot",
    )
