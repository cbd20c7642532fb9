"""Test quality metrics against a Python reference and the quality model on held-out documents."""

import math
from collections import Counter
from statistics import fmean, median, quantiles

import pytest
from pyspark.sql.functions import col, udf, xxhash64

from skyhail.llm import queries
from skyhail.llm.columns import words_of
from skyhail.llm.quality import (
    SCORE_UNIT,
    LikelihoodRatioModel,
    drop_low_quality,
    evaluate_quality,
)
from tests.building import make_df
from tests.comparing import assert_same_rows, get_physical_plan, collect_rows
from tests.llm.corpora import (
    EDGE_CASE_TEXTS,
    make_documents_df,
    random_text,
    has_python_operator,
    with_conflicting_columns,
    words,
)

NEUTRAL_MODEL = LikelihoodRatioModel((0,))


def expected_quality_metrics(doc_id, text):
    tokens = words(text)
    lines = [line for line in (text or "").split("\n") if words(line)]
    trigrams = [tuple(tokens[i : i + 3]) for i in range(len(tokens) - 2)]
    counts = Counter(trigrams)
    repeated_positions = {
        i + offset
        for i, trigram in enumerate(trigrams)
        if counts[trigram] > 1
        for offset in range(3)
    }
    failed = len(tokens) < 50 or 100 * len(repeated_positions) > 50 * len(tokens)
    symbol_count = sum(character in "#*$%&|<>" for character in text or "")
    metrics = (
        len(tokens),
        sum(map(len, tokens)),
        symbol_count,
        len(lines) - len(set(lines)),
    )
    return doc_id, *metrics, len(repeated_positions), failed, not failed


def test_base_metrics_match_reference(spark):
    half_repeated = " ".join(
        [random_text(1, 15), random_text(2, 30), random_text(1, 15)]
    )
    texts = [
        *EDGE_CASE_TEXTS,
        "a a a a",
        "#*$%&|<>!",
        random_text(3, 49),
        random_text(3, 50),
    ]
    texts += [half_repeated, half_repeated + " w w w w"]
    # Use enough trigrams to cause collisions in the 32 hash bits used for the initial sort.
    texts += [random_text(4, 300_000), random_text(5, 3000, vocabulary=12)]
    rows = [
        *enumerate(texts),
        (None, half_repeated),
        (0, half_repeated),
        (0, half_repeated),
    ]
    scored_df = evaluate_quality(
        with_conflicting_columns(make_documents_df(spark, rows)), NEUTRAL_MODEL
    )
    assert_same_rows(
        scored_df.drop("score"), [expected_quality_metrics(*row) for row in rows]
    )
    assert not has_python_operator(get_physical_plan(scored_df))


def test_score_is_mean_log_ratio_of_unigrams_and_bigrams(spark):
    rows = [(1, "a b a c"), (2, "a b b"), (3, "x a x"), (None, "c"), (5, None)]
    ngrams = {
        n: words(text) + list(zip(words(text), words(text)[1:])) for n, text in rows
    }
    corpus_counts = Counter(sum(ngrams.values(), []))
    target_counts = Counter(ngrams[1] + ngrams[2])
    share = target_counts.total() / corpus_counts.total()
    log_ratios = {
        ngram: math.log((target_counts[ngram] / share + 1) / (corpus_counts[ngram] + 1))
        for ngram in corpus_counts
    }

    docs_df = with_conflicting_columns(make_documents_df(spark, rows))
    trusted_df = make_df(spark, "doc_id long", [(1,), (2,), (2,), (None,), (9,)])
    scored_df = evaluate_quality(
        docs_df, LikelihoodRatioModel.fit(docs_df, trusted_df, smoothing=1)
    )
    expected = {
        n: fmean(map(log_ratios.get, doc_ngrams)) if doc_ngrams else None
        for n, doc_ngrams in ngrams.items()
    }
    assert dict(collect_rows(scored_df.select("doc_id", "score"))) == pytest.approx(
        expected, abs=1e-4
    )


def test_predicts_held_out_labels(spark, data_dir):
    docs_df, labels_df = (
        queries.table(spark, data_dir, name) for name in ("documents", "labels")
    )
    is_held_out = col("doc_id") % 3 == 0
    model = LikelihoodRatioModel.fit(
        docs_df, labels_df.where(~is_held_out).where("quality = 1")
    )
    held_out_df = evaluate_quality(docs_df, model).join(
        labels_df.where(is_held_out), "doc_id"
    )
    confusion_matrix = Counter(
        collect_rows(held_out_df.where("NOT base_failed").select("quality", "kept"))
    )
    assert confusion_matrix[1, False] <= 0.01 * confusion_matrix[1, True]
    assert confusion_matrix[0, False] > confusion_matrix[0, True]


def test_max_trusted_limits_trusted_documents(spark):
    docs_df = make_df(
        spark, "doc_id long, text string", [(n, f"own{n} " * 2000) for n in range(30)]
    )
    scored_df = evaluate_quality(
        docs_df, LikelihoodRatioModel.fit(docs_df, docs_df, max_trusted=10)
    )
    assert scored_df.where("score > 0").count() == 10


def test_drop_low_quality_preserves_all_columns(spark):
    docs_df = with_conflicting_columns(
        make_documents_df(spark, [(1, random_text(1, 60)), (2, "short"), (3, None)])
    )
    assert_same_rows(
        drop_low_quality(docs_df, NEUTRAL_MODEL), docs_df.where("doc_id = 1")
    )
    assert not collect_rows(drop_low_quality(docs_df, NEUTRAL_MODEL, threshold=0.001))


def test_empty_corpus_or_trusted_set_gives_neutral_model(spark):
    empty_df = make_documents_df(spark, [])
    docs_df = make_documents_df(spark, [(1, "a b")])
    assert (
        LikelihoodRatioModel.fit(docs_df, empty_df, buckets=1)
        == LikelihoodRatioModel.fit(empty_df, docs_df, 1)
        == NEUTRAL_MODEL
    )
    assert not collect_rows(evaluate_quality(empty_df, NEUTRAL_MODEL))


def random_junk_text(seed: int, length: int) -> str:
    """Generate synthetic junk text whose vocabulary does not overlap with clean text."""
    return random_text(seed, length, vocabulary=40).replace("w", "j")


@pytest.mark.parametrize("trusted_copies", [0, 48])
def test_large_duplicate_groups_do_not_affect_filtering(spark, trusted_copies):
    clean_rows = [(n, random_text(n, 200, vocabulary=40)) for n in range(100)]
    junk_rows = [
        (n, f"{random_text(n, 120, vocabulary=40)} {random_junk_text(n, 80)}")
        for n in range(100, 120)
    ]
    clean_rows += [(n, random_text(200, 400, vocabulary=40)) for n in range(200, 320)]
    junk_rows += [(n, random_junk_text(400, 400).upper()) for n in range(400, 520)]
    docs_df = make_documents_df(spark, clean_rows + junk_rows)
    trusted_df = docs_df.where(
        col("doc_id").isin(*range(60), *range(200, 200 + trusted_copies))
    )
    assert_same_rows(
        drop_low_quality(docs_df, LikelihoodRatioModel.fit(docs_df, trusted_df)),
        clean_rows,
    )


def test_fit_deduplicates_texts_regardless_of_which_duplicate_is_trusted(
    spark, at_any_size
):
    rows = [(n, random_text(n, 60, vocabulary=40)) for n in range(12)]
    duplicates = [(100 + n, rows[n % 2][1]) for n in range(30)] + [
        rows[2],
        (None, rows[11][1]),
    ]
    unique_df = make_documents_df(spark, rows)
    duplicated_df = make_documents_df(spark, rows + duplicates)
    expected = LikelihoodRatioModel.fit(
        unique_df, unique_df.where("doc_id < 8"), 256, max_trusted=6
    )
    trusted_df = duplicated_df.where("doc_id BETWEEN 1 AND 7 OR doc_id >= 100")
    assert (
        LikelihoodRatioModel.fit(duplicated_df, trusted_df, 256, max_trusted=6)
        == expected
    )


def test_threshold_is_derived_from_leave_one_out_scores(spark):
    rows = [(n, random_text(n, 60 + n, vocabulary=12)) for n in range(12)] + [
        (-1, "too short")
    ]
    ngrams = {
        n: words(text) + list(zip(words(text), words(text)[1:])) for n, text in rows
    }
    corpus_counts = Counter(sum(ngrams.values(), []))
    target_counts = Counter(sum((ngrams[n] for n in range(-1, 9)), []))
    scores = []
    for n in range(9):
        other_counts = target_counts - Counter(ngrams[n])
        share = other_counts.total() / corpus_counts.total()
        scores.append(
            fmean(
                math.log((other_counts[g] / share + 1) / (corpus_counts[g] + 1))
                for g in ngrams[n]
            )
        )
    p01 = quantiles(scores, n=100, method="inclusive")[0]

    docs_df = make_documents_df(spark, rows)
    model = LikelihoodRatioModel.fit(docs_df, docs_df.where("doc_id < 9"), smoothing=1)
    assert model.threshold == pytest.approx(
        p01 - (median(scores) - p01) * 10 / 8, abs=1e-3
    )
    assert (
        LikelihoodRatioModel.fit(docs_df, docs_df.where("doc_id = 0")).threshold
        == -math.inf
    )


def test_fit_uses_all_trusted_texts_by_default(spark):
    long_docs_df = make_documents_df(
        spark, [(-n, random_text(n, 60 + n, vocabulary=40)) for n in range(1, 41)]
    )
    docs_df = long_docs_df.union(
        spark.range(250_000).selectExpr("id", "concat('t', id)")
    )
    model = LikelihoodRatioModel.fit(docs_df, docs_df, 256)
    assert set(model.log_ratios) == {0}
    assert (
        model.threshold
        == LikelihoodRatioModel.fit(docs_df, docs_df, 256, docs_df.count()).threshold
        > -math.inf
    )


def test_model_is_unchanged_when_trusted_set_is_too_large_to_broadcast(spark, request):
    docs_df = make_documents_df(
        spark, [(n, random_text(n % 12, 60, vocabulary=40)) for n in range(16)]
    )
    expected = LikelihoodRatioModel.fit(docs_df, docs_df.where("doc_id > 5"), 256)
    request.getfixturevalue("as_if_huge")
    assert (
        LikelihoodRatioModel.fit(docs_df, docs_df.where("doc_id > 5"), 256) == expected
    )


def test_ngram_counting_avoids_interpreted_higher_order_functions(spark, monkeypatch):
    docs_df = make_documents_df(spark, [(1, "a b"), (2, None)])
    plans = []
    original_collect = type(docs_df).collect

    def collect_spy(df):
        if "bucket" in df.columns:
            plans.append(get_physical_plan(df))
        return original_collect(df)

    monkeypatch.setattr(type(docs_df), "collect", collect_spy)
    LikelihoodRatioModel.fit(docs_df, docs_df, 256)
    assert ["lambdafunction" in plan for plan in plans] == [False]


@pytest.mark.parametrize("buckets", [1, 2, 1000, 1024])
def test_word_bucket_is_scaled_from_upper_32_hash_bits(spark, buckets):
    docs_df = make_documents_df(spark, [(n, f"w{n}") for n in range(50)])
    hashes = dict(collect_rows(docs_df.select("doc_id", xxhash64("text"))))
    expected = [
        (n, ((value % 2**64 >> 32) * buckets >> 32) * SCORE_UNIT)
        for n, value in hashes.items()
    ]
    scored_df = evaluate_quality(docs_df, LikelihoodRatioModel(tuple(range(buckets))))
    assert_same_rows(scored_df.select("doc_id", "score"), expected)


def test_duplicate_texts_are_tokenized_once(spark, monkeypatch):
    tokenize_calls = spark.sparkContext.accumulator(0)

    @udf("string")
    def count_calls(text):
        tokenize_calls.add(1)
        return text

    monkeypatch.setattr(
        "skyhail.llm.quality.words_of", lambda text: words_of(count_calls(text))
    )
    docs_df = make_documents_df(spark, [(n, random_text(n % 3, 20)) for n in range(60)])
    LikelihoodRatioModel.fit(docs_df, make_documents_df(spark, []), 256)
    assert tokenize_calls.value == 3


def test_fit_deduplicates_texts_with_identical_or_null_ids(spark, at_any_size):
    rows = [
        (doc_id, random_text(n, 60, vocabulary=40))
        for n, doc_id in enumerate([1, 1, 2, 3, None])
    ]
    unique_df = make_documents_df(spark, rows)
    duplicated_df = make_documents_df(spark, rows * 3)
    trusted_df = unique_df.where("doc_id < 3")
    assert LikelihoodRatioModel.fit(
        duplicated_df, trusted_df, 256
    ) == LikelihoodRatioModel.fit(unique_df, trusted_df, 256)
