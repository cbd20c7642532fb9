"""Test that word pairs are plain rows Spark can aggregate, with each pair in a single partition (cell)."""

from collections import Counter
from itertools import pairwise

import pytest
import xxhash
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count_distinct, lit

from skyhail.llm.word_pairs import END_TOKEN_HASH, PairPartitioner
from tests.comparing import collect_rows
from tests.llm.corpora import (
    EDGE_CASE_TEXTS,
    make_documents_df,
    tokenize_lowercase,
    random_text,
    words,
)


@pytest.mark.parametrize("per_document", [False, True])
def test_pairs_are_counted_in_flat_columns_and_hot_pairs_are_preaggregated(
    spark, per_document
):
    rows = [(n, random_text(n, 40, vocabulary=9)) for n in range(20)] + [
        (None, "hot hot hot")
    ] * 300
    docs_df = make_documents_df(spark, rows).withColumn(
        "held_out", col("doc_id").isNull()
    )
    pairs_df = PairPartitioner.of(docs_df, cell_tokens=100).deal(per_document)
    agg_exprs = F.sum("count"), count_distinct("cell"), F.count("*")
    actual = sorted(
        row[2:]
        for row in collect_rows(pairs_df.groupBy("context", "word").agg(*agg_exprs))
    )

    expected = Counter(
        pair for _, text in rows for pair in pairwise(["", *words(text), ""])
    )
    assert [row[:2] for row in actual] == [
        (count, 1) for count in sorted(expected.values())
    ]
    assert actual[-1] == (600, 1, 3)


@pytest.mark.parametrize("per_document", [False, True])
def test_input_batch_emits_one_row_per_cell(spark, per_document):
    rows = [(n, random_text(n, 500)) for n in range(20)]
    partitioner = PairPartitioner.of(
        make_documents_df(spark, rows, 1).withColumn("held_out", lit(False))
    )
    bundles = collect_rows(partitioner.bundles(per_document).select("cell", "count"))
    assert sorted(cell for cell, _ in bundles) == list(range(partitioner.cells))
    assert sum(sum(counts) for _, counts in bundles) == 20 * 501


def test_document_metadata_is_emitted_once_per_cell(spark):
    rows = [(n, random_text(n, 500)) for n in range(20)]
    docs_df = make_documents_df(spark, rows, 1).withColumn(
        "held_out", col("doc_id") < 2
    )
    partitioner = PairPartitioner.of(docs_df)
    bundles = collect_rows(
        partitioner.bundles(per_document=True).select("doc_id", "held_out")
    )
    docs_per_cell = [sorted(zip(*row, strict=True)) for row in bundles]
    assert docs_per_cell == [[(n, n < 2) for n in range(20)]] * partitioner.cells


def test_unranked_words_of_any_length_are_hash_encoded(spark):
    # Synthetic words that differ only in length or in leading or trailing null bytes.
    similar_texts = [
        f"{'a' * n} {'\0' * n} a{'\0' * n} {'\0' * n}a" for n in [*range(40), 128, 256]
    ]
    rows = list(enumerate([*similar_texts, *EDGE_CASE_TEXTS]))
    docs_df = (
        make_documents_df(spark, rows).fillna("").withColumn("held_out", lit(False))
    )
    pairs_df = PairPartitioner.of(docs_df, ranked_words=0).deal(per_document=True)

    expected = Counter()
    for n, text in rows:
        word_hashes = [
            xxhash.xxh64_intdigest(word.encode(), 42) >> 1
            for word in tokenize_lowercase(text)
        ]
        expected.update(
            (n, *pair)
            for pair in pairwise([END_TOKEN_HASH, *word_hashes, END_TOKEN_HASH])
        )
    actual = collect_rows(pairs_df.select("doc_id", "context", "word", "count"))
    assert sorted(actual) == sorted((*pair, count) for pair, count in expected.items())
