"""Jobs that run the corpus operators on Parquet directories, each exposed as a CLI command."""

from __future__ import annotations

from pyspark.sql import SparkSession

from skyhail import folders
from skyhail.jobs.results import Reports
from skyhail.llm import (
    bpe,
    chat,
    exact_dedup,
    language_model,
    mixing,
    quality,
    sharding,
    simhash,
    substring_dedup,
    url_filters,
)
from skyhail.llm.vocabulary import Vocabulary
from skyhail.sources.tables import open_table


def filter_urls(
    spark: SparkSession,
    pages_path: str,
    rules_path: str,
    default: str = url_filters.ALLOW,
) -> Reports:
    """Judge pages by a CSV file of URL rules, with lines such as "block,example.com/ads/"."""
    pages = open_table(spark, pages_path)
    rules = spark.read.csv(rules_path, "verdict string, rule string", comment="#")
    return Reports(
        allowed=lambda: url_filters.filter_allowed_pages(pages, rules, default),
        verdicts=lambda: url_filters.evaluate_urls(pages, rules, default),
    )


def filter_quality(
    spark: SparkSession,
    docs_path: str,
    trusted_path: str,
    threshold: float | None = None,
) -> Reports:
    """Keep documents that resemble the trusted documents listed by doc_id in a second table."""
    docs = open_table(spark, docs_path)
    model = quality.LikelihoodRatioModel.fit(docs, open_table(spark, trusted_path))
    return Reports(
        kept=lambda: quality.drop_low_quality(docs, model, threshold),
        verdicts=lambda: quality.evaluate_quality(docs, model, threshold),
    )


def drop_exact_copies(spark: SparkSession, docs_path: str) -> Reports:
    """Remove exact duplicates, keeping one document per distinct text."""
    return Reports(
        kept=lambda: exact_dedup.drop_exact_duplicates(open_table(spark, docs_path))
    )


def drop_near_copies(
    spark: SparkSession,
    docs_path: str,
    max_distance: int = simhash.MAX_HAMMING_DISTANCE,
) -> Reports:
    """Keep one document per connected component of SimHash near-duplicates."""
    docs = open_table(spark, docs_path)
    return Reports(
        kept=lambda: simhash.drop_near_copies(docs, max_distance=max_distance)
    )


def remove_passages(
    spark: SparkSession,
    docs_path: str,
    window_words: int = substring_dedup.WINDOW_WORDS,
) -> Reports:
    """Remove from each document any passages that occur earlier in the corpus."""
    docs = open_table(spark, docs_path)
    return Reports(
        cleaned=lambda: substring_dedup.remove_repeated_passages(docs, window_words)
    )


def score_documents(spark: SparkSession, docs_path: str) -> Reports:
    """Compute each document's perplexity under a language model trained on the corpus."""
    return Reports(
        scores=lambda: language_model.score_documents(open_table(spark, docs_path))
    )


def mix_sources(
    spark: SparkSession,
    docs_path: str,
    weight: dict[str, str] | None = None,
    block_rows: int = mixing.BLOCK_ROWS,
    seed: int = mixing.SEED,
    with_unnamed: bool = False,
    scarcity: float = mixing.SCARCITY_THRESHOLD,
) -> Reports:
    """Interleave sources in proportion to the ``weight`` given for each."""
    if not weight:
        raise ValueError("give at least one source a weight")
    weights = {source: float(value) for source, value in weight.items()}
    mix_args = weights, block_rows, seed, with_unnamed, scarcity
    docs = open_table(spark, docs_path)
    return Reports(
        mix=lambda: mixing.mix_sources(docs, *mix_args),
        schedule=lambda: mixing.schedule_sources(docs, *mix_args),
    )


def encode(
    spark: SparkSession, docs_path: str, vocabulary: str | None = None
) -> Reports:
    """Encode texts as token ids using a byte-level BPE vocabulary."""
    docs = open_table(spark, docs_path)
    return Reports(
        encoded=lambda: bpe.encode_documents(docs, Vocabulary.read(vocabulary))
    )


def decode(
    spark: SparkSession, encoded_path: str, vocabulary: str | None = None
) -> Reports:
    """Decode token ids back into bytes."""
    encoded = open_table(spark, encoded_path)
    return Reports(
        decoded=lambda: bpe.decode_documents(encoded, Vocabulary.read(vocabulary))
    )


def format_conversations(
    spark: SparkSession,
    turns_path: str,
    vocabulary: str | None = None,
    sequence_tokens: int = chat.MAX_SEQUENCE_TOKENS,
) -> Reports:
    """Pack conversations into training sequences, storing shared prefix turns only once."""
    turns = open_table(spark, turns_path)
    vocab = Vocabulary.read(vocabulary)
    return Reports(
        sequences=lambda: chat.format_conversations(turns, vocab, sequence_tokens)
    )


def write_shards(
    spark: SparkSession,
    docs_path: str,
    output_path: str,
    shards: int = sharding.NUM_SHARDS,
) -> Reports:
    """Write documents to shards of nearly equal byte size, limiting data movement between runs."""
    docs = open_table(spark, docs_path)
    records = sharding.measure_records(docs)
    slot_map = sharding.rebalance(
        records, folders.join_path(output_path, "slot_map"), shards
    )
    sharding.write_shards(docs, slot_map, folders.join_path(output_path, "shards"))
    return Reports(assignments=lambda: sharding.assign_shards(records, slot_map))


COMMANDS = {
    "filter-urls": filter_urls,
    "filter-quality": filter_quality,
    "drop-exact-copies": drop_exact_copies,
    "drop-near-copies": drop_near_copies,
    "remove-passages": remove_passages,
    "score-documents": score_documents,
    "mix-sources": mix_sources,
    "encode": encode,
    "decode": decode,
    "format-conversations": format_conversations,
    "write-shards": write_shards,
}
