"""Build a filtered, deduplicated, mixed and tokenized training corpus from raw documents.

Usage: spark-submit corpus_pipeline.py DATA_DIR OUTPUT

Each stage is materialized as Parquet in the cluster's shared directory and read back by the next,
so losing an executor recomputes at most one stage.
"""

from __future__ import annotations

import argparse

from pyspark.sql import DataFrame, SparkSession

from skyhail.llm import bpe, exact_dedup, mixing, quality, queries, simhash
from skyhail.llm.vocabulary import Vocabulary
from skyhail.operators.lineage import stage
from skyhail.session import build_session


def keep_good_documents(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that are short, repetitive or dissimilar to the trusted documents."""
    return quality.drop_low_quality(
        docs, queries.get_quality_model(spark, docs, sf_dir)
    )


def keep_one_exact_copy(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Deduplicate identical texts, keeping the document with the largest id."""
    return exact_dedup.drop_exact_duplicates(docs)


def keep_one_near_copy(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Remove near-duplicates by SimHash fingerprint, keeping the smallest id in each cluster."""
    return simhash.drop_near_copies(docs)


def mix_to_weights(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Interleave the sources in their target proportions and drop excess documents."""
    return mixing.mix_sources(docs, queries.SOURCE_WEIGHTS, with_unnamed=True)


def tokenize(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Return each document's token ids, token count and encode/decode round-trip digests."""
    return queries.compute_token_digests(
        bpe.encode_and_decode(docs, Vocabulary.read()), "ids"
    )


STAGES = [
    ("quality_rules", keep_good_documents),
    ("exact_dedup", keep_one_exact_copy),
    ("simhash_near_dedup", keep_one_near_copy),
    ("mix_sources", mix_to_weights),
    ("byte_bpe", tokenize),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply all stages to the ``documents`` table in a dataset directory."""
    docs = queries.table(spark, sf_dir, "documents")
    for _, transform in STAGES:
        docs = stage(transform(spark, docs, sf_dir))
    return docs


def main() -> None:
    """Run the pipeline and write the result to a new directory."""
    parser = argparse.ArgumentParser(description=__doc__.splitlines()[0])
    parser.add_argument(
        "data_dir", help="folder with documents.parquet and labels.parquet"
    )
    parser.add_argument(
        "output", help="folder for the tokenized corpus; it must not exist"
    )
    args = parser.parse_args()
    run(build_session("corpus pipeline"), args.data_dir).write.parquet(args.output)


if __name__ == "__main__":
    main()
