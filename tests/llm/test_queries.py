"""Test the corpus queries against their reference SQL and check each pipeline stage."""

from collections import Counter

import pytest

import corpus_pipeline
from skyhail.llm import queries, queries_sql
from skyhail.operators.lineage import stage
from tests.building import make_df, write_table
from tests.comparing import assert_matches_sql, assert_same_rows, collect_rows
from tests.llm.corpora import EDGE_CASE_TEXTS, random_text, with_conflicting_columns
from tests.llm.test_mixing import earliest_deadline_first
from tests.llm.test_simhash import reference_simhash

DOCUMENTS_SCHEMA = "doc_id long, text string, lang string, source string, n_chars long"
LABELS_SCHEMA = "doc_id long, quality int, toxic int"


@pytest.mark.parametrize(
    ("query", "sql"),
    [
        (queries.url_verdicts, queries_sql.URL_VERDICTS_SQL),
        (queries.repeated_passages, queries_sql.SUBSTRING_DEDUP_SQL),
        (queries.exact_copies, queries_sql.EXACT_DUPLICATES_SQL),
    ],
    ids=lambda value: getattr(value, "__name__", "sql"),
)
def test_query_matches_reference_sql(spark, data_dir, query, sql):
    assert_matches_sql(query(spark, data_dir), sql, data_dir)


def test_conversation_digests_match_reference_sql(spark, data_dir):
    digests_df = queries.compute_conversation_digests(
        queries.table(spark, data_dir, "conversations")
    )
    assert_matches_sql(digests_df, queries_sql.CONVERSATION_DIGESTS_SQL, data_dir)


def test_sample_corpus_is_balanced_across_all_shards(spark, data_dir):
    shard_sizes = dict(
        collect_rows(
            queries.shard_assignments(spark, data_dir).groupBy("shard").sum("size")
        )
    )
    assert sorted(shard_sizes) == list(range(24)) and max(
        shard_sizes.values()
    ) < 1.05 * min(shard_sizes.values())


def test_each_pipeline_stage_produces_expected_output(
    spark, tmp_path, library_tokenizer
):
    clean_rows = [
        (n, random_text(n, 80), "en", f"src{n % 2}", None) for n in range(120)
    ]
    original = random_text(500, 20_000)
    injected_texts = [
        original,
        original,
        original + " more",
        "spam " * 80,
        *EDGE_CASE_TEXTS,
    ]
    assert (
        reference_simhash(original) ^ reference_simhash(injected_texts[2])
    ).bit_count() <= 2
    rows = clean_rows + [
        (200 + n, text, None, "src0", 0) for n, text in enumerate(injected_texts)
    ]
    rows += [clean_rows[0], (None, random_text(600, 80), None, None, None)]
    labels = [(n, 1, 0) for n in range(0, 120, 2)] + [
        (200, 1, None),
        (None, None, None),
    ]
    write_table(make_df(spark, LABELS_SCHEMA, labels), tmp_path / "labels.parquet")

    stage_dfs = [with_conflicting_columns(make_df(spark, DOCUMENTS_SCHEMA, rows))]
    for _, step in corpus_pipeline.STAGES:
        stage_dfs.append(stage(step(spark, stage_dfs[-1], str(tmp_path))))
    docs_df, filtered_df, exact_deduped_df, near_deduped_df, mixed_df, tokenized_df = (
        stage_dfs
    )
    assert all(
        df.columns == docs_df.columns
        for df in (filtered_df, exact_deduped_df, near_deduped_df, mixed_df)
    )

    def count_doc_ids(df) -> Counter:
        return Counter(doc_id for (doc_id,) in collect_rows(df.select("doc_id")))

    assert count_doc_ids(filtered_df) == Counter([*range(120), 0, None, 200, 201, 202])
    assert count_doc_ids(exact_deduped_df) == Counter([*range(120), None, 201, 202])
    assert count_doc_ids(near_deduped_df) == Counter([*range(120), None, 201])
    source_counts = dict(collect_rows(mixed_df.groupBy("source").count()))
    # The 16 blocks of src0 and the null source's single block span the same range of slots.
    schedule = earliest_deadline_first([48, 40, 3], 91)
    end_slot = [slot for slot, source_idx in enumerate(schedule) if source_idx == 0][16]
    assert source_counts == {
        "src0": 61,
        "src1": 4 * schedule[:end_slot].count(1),
        None: 1,
    }
    texts = collect_rows(mixed_df.select("doc_id", "text"))
    expected = [
        (doc_id, library_tokenizer.encode_ordinary(text)) for doc_id, text in texts
    ]
    assert_same_rows(tokenized_df.select("doc_id", "ids"), expected)


def test_pipeline_handles_empty_tables(spark, tmp_path):
    write_table(make_df(spark, DOCUMENTS_SCHEMA, []), tmp_path / "documents.parquet")
    write_table(make_df(spark, LABELS_SCHEMA, []), tmp_path / "labels.parquet")
    assert not collect_rows(corpus_pipeline.run(spark, str(tmp_path)))
