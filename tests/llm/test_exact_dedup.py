"""Tests for exact deduplication against a pure-Python reference implementation."""

from hashlib import sha256

import pytest
from pyspark.sql.functions import col

from skyhail.llm.exact_dedup import (
    drop_exact_duplicates,
    find_exact_duplicates,
    find_heavy_hitters,
)
from tests.comparing import assert_same_rows, get_physical_plan, collect_rows
from tests.llm.corpora import (
    EDGE_CASE_TEXTS,
    make_documents_df,
    random_text,
    has_python_operator,
    with_conflicting_columns,
)

LONG_TEXT = random_text(1, 100_000)
TEXTS = ["hot"] * 100 + [f"pair {n // 2}" for n in range(160)]
TEXTS += [*EDGE_CASE_TEXTS, LONG_TEXT, LONG_TEXT, LONG_TEXT + "."]
ROWS = [
    *enumerate(TEXTS),
    (99, "hot"),
    (101, "pair 0"),
    (None, "hot"),
    (None, "alone"),
    (3, "x"),
]


def expected_dedup_rows(rows):
    for doc_id, text in rows:
        group_ids = [
            other_id
            for other_id, other_text in rows
            if (other_text or "") == (text or "")
        ]
        keep_id = max(
            (member_id for member_id in group_ids if member_id is not None),
            default=None,
        )
        digest = sha256((text or "").encode()).hexdigest()
        yield doc_id, keep_id, len(group_ids), doc_id == keep_id, digest


@pytest.mark.parametrize("support", [1e-4, 0.1, 0.9])
def test_keeps_max_id_at_any_heavy_hitter_threshold(spark, support):
    result_df = find_exact_duplicates(
        with_conflicting_columns(make_documents_df(spark, ROWS)), support
    )
    assert_same_rows(result_df, list(expected_dedup_rows(ROWS)))
    assert not has_python_operator(get_physical_plan(result_df))


@pytest.mark.parametrize("support", [1e-4, 0.1])
def test_keeps_exactly_one_full_row_per_text(spark, support):
    docs_df = with_conflicting_columns(make_documents_df(spark, ROWS))
    deduplicated_df = drop_exact_duplicates(docs_df, support)
    expected = {
        (keep_id, digest) for _, keep_id, _, _, digest in expected_dedup_rows(ROWS)
    }
    assert deduplicated_df.columns == docs_df.columns
    assert_same_rows(
        deduplicated_df.selectExpr("doc_id", "sha2(coalesce(text, ''), 256)"),
        list(expected),
    )


def test_only_verified_heavy_hitters_are_broadcast(spark):
    digests_df = make_documents_df(spark, ROWS).select(
        "doc_id", col("text").alias("text_sha256")
    )
    assert collect_rows(find_heavy_hitters(digests_df, 0.1)) == [("hot", 99, 102)]


def test_empty_input_returns_no_rows(spark):
    empty_df = make_documents_df(spark, [])
    assert not collect_rows(find_exact_duplicates(empty_df)) and not collect_rows(
        drop_exact_duplicates(empty_df)
    )
