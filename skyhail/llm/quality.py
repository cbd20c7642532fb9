"""Text quality filtering with a hashed n-gram likelihood ratio and two base rules.

Unigrams and bigrams are hashed into a fixed number of buckets. One multinomial over the buckets is
fitted on trusted documents and another on the whole corpus. A document's score is the mean of
log(trusted probability / corpus probability) over its n-grams: near zero for text that resembles
the trusted set, and well below zero for text that is common only outside it. Both multinomials
count each distinct text once, so exact duplicates affect neither the scores nor the threshold,
which is derived from the trusted texts.

Texts are shuffled only if the digests of trusted or duplicated texts are too large to broadcast.
"""

from __future__ import annotations

import math
from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_compact,
    array_distinct,
    array_prepend,
    arrays_zip,
    coalesce,
    col,
    concat,
    concat_ws,
    explode,
    expr,
    flatten,
    floor,
    get,
    greatest,
    inline_outer,
    length,
    lit,
    log,
    monotonically_increasing_id,
    percentile,
    posexplode_outer,
    regexp_count,
    sequence,
    sha2,
    shiftleft,
    shiftright,
    shiftrightunsigned,
    sort_array,
    split,
    struct,
    transform,
    unhex,
    when,
    xxhash64,
    zip_with,
)

from skyhail.llm.columns import (
    bigint_array_literal,
    let,
    text_or_empty,
    row_struct,
    words_of,
)
from skyhail.operators.joins import lookup_join
from skyhail.operators.lineage import prevent_filter_pushdown, stage
from skyhail.operators.sampling import hash_uniform

MIN_WORDS = 50
MAX_REPEAT_PERCENT = 50
REPEAT_WINDOW = 3
SYMBOL_PATTERN = r"[#*$%&|<>]"
WORD_CHAR_PATTERN = r"[^\x20\x09-\x0D]"

NUM_BUCKETS = 1 << 16
SAMPLE_SEED = 7
SMOOTHING = 50.0
LOW_QUANTILE = 0.01

# Log ratios are stored as integer multiples of this unit, so sums are exact in any order.
SCORE_UNIT = 1e-4


@dataclass(frozen=True)
class LikelihoodRatioModel:
    """Per-bucket log ratios of trusted to corpus probability, in multiples of ``SCORE_UNIT``.

    A text that scores below ``threshold`` is considered dissimilar to the trusted set.
    """

    log_ratios: tuple[int, ...]
    threshold: float = -math.inf

    @classmethod
    def fit(
        cls,
        docs: DataFrame,
        trusted_ids: DataFrame,
        buckets: int = NUM_BUCKETS,
        max_trusted: int | None = None,
        smoothing: float = SMOOTHING,
    ) -> LikelihoodRatioModel:
        """Fit both multinomials on the distinct texts in ``docs`` and derive the threshold.

        ``trusted_ids`` holds the doc_id of known-good documents; a text is trusted if any of its
        duplicates is. All trusted texts form the target distribution and set the threshold, unless
        ``max_trusted`` limits them to a sample. Each bucket gets a pseudocount of ``smoothing``
        n-grams, scaled for the target by its share of the corpus. Low-count buckets therefore have
        log ratios near zero, and all log ratios are zero if there are no trusted documents.
        """
        texts = docs.select(
            "doc_id", "text", unhex(sha2(text_or_empty(), 256)).alias("digest")
        )
        digests = stage(texts.drop("text"))
        target_digests = _get_trusted_texts(digests, trusted_ids)
        target_digests = stage(
            target_digests
            if max_trusted is None
            else _sample_texts(target_digests, max_trusted)
        )
        corpus_counts, target_counts = _count_ngrams(
            texts, digests, target_digests, buckets
        )
        if not any(target_counts):
            return cls((0,) * buckets)
        target_share = sum(target_counts) / sum(corpus_counts)
        log_ratios = tuple(
            round(
                math.log(
                    (target_count / target_share + smoothing)
                    / (corpus_count + smoothing)
                )
                / SCORE_UNIT
            )
            for corpus_count, target_count in zip(
                corpus_counts, target_counts, strict=True
            )
        )
        target_texts = lookup_join(texts, target_digests, ["doc_id", "digest"], "semi")
        return cls(
            log_ratios,
            _estimate_threshold(
                _compute_leave_one_out_scores(
                    target_texts, corpus_counts, target_counts, smoothing
                )
            ),
        )

    def score(self, hashes: Column, bigrams: Column | None = None) -> Column:
        """Return the mean n-gram log ratio for an array of word hashes, or null if it is empty.

        Pass ``bigrams`` to reuse precomputed bigram hashes.
        """
        ratios = bigint_array_literal(self.log_ratios)
        buckets = len(self.log_ratios)

        def add_log_ratio(acc: Column, ngram: Column) -> Column:
            return acc + ratios[_hash_bucket(ngram, buckets)]

        unigram_total = aggregate(hashes, lit(0).cast("long"), add_log_ratio)
        total = aggregate(
            _bigram_hashes(hashes) if bigrams is None else bigrams,
            unigram_total,
            add_log_ratio,
        )
        return when(F.size(hashes) > 0, total * SCORE_UNIT / (2 * F.size(hashes) - 1))


def evaluate_quality(
    docs: DataFrame, model: LikelihoodRatioModel, threshold: float | None = None
) -> DataFrame:
    """Return doc_id, five counts, base_failed, kept and the model score for each row.

    The counts are n_words, word_chars, n_symbols, n_dup_lines (non-blank lines that duplicate an
    earlier line) and n_repeat_words (words in three-word windows that occur more than once). A text
    fails the base rules if it has fewer than 50 words or more than half of them are repeated. It is
    kept if it passes these rules and scores at least ``threshold``, which defaults to the model's.

    Each row is evaluated independently on its full text, so null ids and duplicate rows are
    preserved. A null or empty text has zero counts and a null score, and fails. Other columns are
    ignored, and empty input gives empty output.
    """
    evaluated = _apply_quality_rules(
        docs.select("doc_id", "text"), model, threshold, col("doc_id")
    )
    return evaluated.withColumnRenamed("row", "doc_id")


def drop_low_quality(
    docs: DataFrame, model: LikelihoodRatioModel, threshold: float | None = None
) -> DataFrame:
    """Return the rows that ``evaluate_quality`` keeps, with all columns unchanged."""
    return (
        _apply_quality_rules(docs, model, threshold, row_struct())
        .where("kept")
        .select("row.*")
    )


def _get_trusted_texts(digests: DataFrame, trusted_ids: DataFrame) -> DataFrame:
    """Return the digest and smallest trusted doc_id of each distinct trusted text."""
    matched = digests.join(trusted_ids.select("doc_id"), "doc_id", "semi")
    return matched.groupBy("digest").agg(F.min("doc_id").alias("doc_id"))


def _sample_texts(texts: DataFrame, size: int) -> DataFrame:
    """Sample the ``size`` texts with the lowest hashes; about twice that reach the final task."""
    sample_key = hash_uniform(["digest"], SAMPLE_SEED)
    return (
        texts.where(sample_key * texts.count() < 2 * size)
        .orderBy(sample_key, "digest")
        .limit(size)
    )


def _count_ngrams(
    texts: DataFrame, digests: DataFrame, target_digests: DataFrame, buckets: int
) -> tuple[list[int], list[int]]:
    """Return per-bucket n-gram counts for all distinct texts and for those in ``target_digests``.

    Only one doc_id is read from each duplicate group. If n rows share that id, all are counted
    map-side, and the total over all such texts is then divided by n.
    """
    digest_lookup = stage(
        digests.groupBy("digest", "doc_id")
        .agg(F.count("*").alias("copies"))
        .groupBy("digest")
        .agg(
            F.min(struct("copies", "doc_id")).alias("read"),
            F.sum("copies").alias("rows"),
        )
        .join(
            target_digests.select("digest", lit(True).alias("trusted")),
            "digest",
            "left",
        )
        .where("rows > 1 OR trusted")
        .select("digest", "read.copies", col("read.doc_id").alias("read_id"), "trusted")
    )
    word_hash = col("hash")
    next_word = get("words", col("at") + 1)
    ngram = when(col("is_pair"), xxhash64(word_hash, xxhash64(next_word))).otherwise(
        word_hash
    )
    # Expressions on exploded rows use codegen, whereas higher-order array functions are interpreted.
    counts = (
        lookup_join(texts, digest_lookup, ["digest"], "left")
        .where("copies IS NULL OR doc_id <=> read_id")
        .withColumn("copies", coalesce("copies", lit(1)))
        .withColumn("words", words_of(text_or_empty()))
        # With a non-outer explode, Spark would split every text again to filter out empty arrays.
        .select("*", posexplode_outer("words").alias("at", "word"))
        .where(col("word").isNotNull())
        .withColumn("hash", xxhash64("word"))
        .withColumn("is_pair", explode(lit([False, True])))
        .where("NOT is_pair OR at + 1 < size(words)")
        .withColumn("bucket", _hash_bucket(ngram, buckets))
        .groupBy("bucket", "copies")
        .agg(F.count("*").alias("corpus"), F.count("trusted").alias("target"))
        .groupBy("bucket")
        .agg(expr("sum(corpus DIV copies)"), expr("sum(target DIV copies)"))
    )
    corpus_counts = [0] * buckets
    target_counts = [0] * buckets
    for bucket, corpus_count, target_count in counts.collect():
        corpus_counts[bucket], target_counts[bucket] = corpus_count, target_count
    return corpus_counts, target_counts


def _compute_leave_one_out_scores(
    target_texts: DataFrame,
    corpus_counts: list[int],
    target_counts: list[int],
    smoothing: float,
) -> DataFrame:
    """Return each target text's ``score`` as if it were untrusted, in multiples of ``SCORE_UNIT``.

    A text's own n-grams would otherwise inflate its score relative to equally good unlabelled
    texts. Texts too short to be kept are skipped because their scores have high variance.
    """
    corpus_array = bigint_array_literal(corpus_counts)
    target_array = bigint_array_literal(target_counts)
    words = col("words")
    ngrams = col("grams")
    run_ends = col("stops")
    hashes = let(
        _word_hashes(words), lambda unigrams: concat(unigrams, _bigram_hashes(unigrams))
    )
    buckets = transform(
        hashes, lambda ngram: _as_non_nullable(_hash_bucket(ngram, len(corpus_counts)))
    )
    positions = sequence(lit(1), F.size(ngrams))
    run_ends_expr = F.filter(
        positions, lambda end, i: ~ngrams[i].eqNullSafe(get(ngrams, end))
    )
    runs = arrays_zip(
        array_distinct(ngrams).alias("bucket"),
        run_ends.alias("stop"),
        _drop_last(array_prepend(run_ends, 0)).alias("start"),
    )

    bucket = col("bucket")
    doc_ngram_count = col("stop") - col("start")
    target_share = greatest(lit(sum(target_counts)) - col("size"), lit(1)) / sum(
        corpus_counts
    )
    scaled_target_count = (target_array[bucket] - doc_ngram_count) / target_share
    log_ratio = log(
        (scaled_target_count + smoothing) / (corpus_array[bucket] + smoothing)
    )
    row_id = monotonically_increasing_id().alias("row")
    return (
        prevent_filter_pushdown(
            target_texts.select("digest", words_of(text_or_empty()).alias("words")),
            "words",
        )
        .where(F.size(words) >= MIN_WORDS)
        .select("digest", sort_array(buckets).alias("grams"))
        .withColumn("stops", run_ends_expr)
        .select("*", row_id, F.size(ngrams).alias("size"))
        .select("digest", "row", "size", inline_outer(runs))
        .groupBy("digest", "row", "size")
        .agg(
            floor(F.sum(doc_ngram_count * log_ratio) / col("size") / SCORE_UNIT).alias(
                "score"
            )
        )
        .select("digest", "score")
        .distinct()
    )


def _estimate_threshold(scores: DataFrame) -> float:
    """Return the ``LOW_QUANTILE`` of the scores minus a margin: its distance from the median.

    Small samples underestimate the spread, so the margin is widened for them, and fewer than two
    scores give no lower bound. The quantiles are exact. Scores are integers, so their range bounds
    the size of the aggregation buffer.
    """
    count, quantiles = scores.agg(
        F.count("score"), percentile("score", [LOW_QUANTILE, 0.5])
    ).first()
    if count < 2:
        return -math.inf
    low, median = quantiles
    return (low - (median - low) * (count + 1) / (count - 1)) * SCORE_UNIT


def _apply_quality_rules(
    docs: DataFrame,
    model: LikelihoodRatioModel,
    threshold: float | None,
    passthrough_col: Column,
) -> DataFrame:
    threshold = model.threshold if threshold is None else threshold
    text = text_or_empty()
    lines = F.filter(split(text, "\n"), lambda line: line.rlike(WORD_CHAR_PATTERN))
    words = col("words")
    hashes = col("hashes")
    bigrams = col("pairs")
    hashed = (
        docs.select(
            passthrough_col.alias("row"),
            text.alias("text"),
            words_of(text).alias("words"),
        )
        .withColumn("hashes", _word_hashes(words))
        .withColumn("pairs", _bigram_hashes(hashes))
        .withColumn(
            "windows",
            _zip_with_next(
                hashes, bigrams, lambda word, bigram: word.bitwiseXOR(bigram)
            ),
        )
        .withColumn("keys", _window_keys(col("windows")))
    )
    counts = {
        "n_words": F.size(words),
        "word_chars": length(concat_ws("", words)),
        "n_symbols": regexp_count(text, lit(SYMBOL_PATTERN)),
        "n_dup_lines": let(
            lines, lambda arr: F.size(arr) - F.size(array_distinct(arr))
        ),
        "n_repeat_words": _count_repeated_words(words, col("keys")),
    }
    count_cols = [count.cast("long").alias(name) for name, count in counts.items()]
    metrics = struct(
        struct(*count_cols).alias("counts"), model.score(hashes, bigrams).alias("score")
    )
    with_metrics = prevent_filter_pushdown(
        hashed.select("row", metrics.alias("of")), "of"
    )
    n_words = col("of.counts.n_words")
    n_repeat_words = col("of.counts.n_repeat_words")
    base_failed = (n_words < MIN_WORDS) | (
        100 * n_repeat_words > MAX_REPEAT_PERCENT * n_words
    )
    is_kept = ~base_failed & (col("of.score") >= threshold)
    return with_metrics.select(
        "row",
        "of.counts.*",
        base_failed.alias("base_failed"),
        is_kept.alias("kept"),
        "of.score",
    )


def _word_hashes(words: Column) -> Column:
    return transform(words, lambda word: xxhash64(word))


def _prepend_null(values: Column) -> Column:
    """Prepend a null to an array. Inside an array function this is much cheaper than a slice."""
    return concat(array(lit(None).cast("long")), values)


def _drop_last(items: Column) -> Column:
    return F.slice(items, 1, greatest(F.size(items) - 1, lit(0)))


def _zip_with_next(
    left: Column, right: Column, combine: Callable[[Column, Column], Column]
) -> Column:
    """Return ``combine(left[i], right[i + 1])`` for every element of ``right`` but the first."""
    combined = zip_with(_prepend_null(left), right, combine)
    return F.slice(combined, 2, greatest(F.size(right) - 1, lit(0)))


def _bigram_hashes(hashes: Column) -> Column:
    """Return the hash of each pair of adjacent words."""
    return _zip_with_next(hashes, hashes, lambda a, b: xxhash64(a, b))


def _hash_bucket(ngram_hash: Column, buckets: int) -> Column:
    """Map a hash's upper 32 bits to a bucket, with one shift if ``buckets`` is a power of two."""
    if buckets > 1 and buckets.bit_count() == 1:
        return shiftrightunsigned(ngram_hash, 64 - (buckets - 1).bit_length())
    return shiftrightunsigned(shiftrightunsigned(ngram_hash, 32) * buckets, 32)


def _as_non_nullable(value: Column) -> Column:
    """Coalesce nulls to 0 so that Spark can sort an array of these values unboxed.

    This only applies if the sort is not nested inside an array function.
    """
    return coalesce(value, lit(0))


def _window_keys(window_hashes: Column) -> Column:
    """Return sorted keys that pack each window's hash (high bits) and start index (low bits).

    The array is empty if all hashes are distinct.
    """

    def pack_key(window_hash: Column, start: Column) -> Column:
        return _as_non_nullable(shiftleft(window_hash, 32).bitwiseOR(start))

    has_duplicates = F.size(array_distinct(window_hashes)) < F.size(window_hashes)
    return when(
        has_duplicates, sort_array(transform(window_hashes, pack_key))
    ).otherwise(array())


def _count_repeated_words(words: Column, keys: Column) -> Column:
    """Count the words covered by a window that occurs more than once.

    The sorted window ``keys`` identify the few candidate duplicates. Only those are then sorted by
    text, which rules out hash collisions and makes the count exact.
    """

    def pair_if_same_hash(key: Column, next_key: Column) -> Column:
        return when(shiftright(key.bitwiseXOR(next_key), 32) == 0, array(key, next_key))

    def decode_window(key: Column) -> Column:
        start = key.bitwiseAND(0xFFFFFFFF).cast("int")
        window = (words[start + offset] for offset in range(REPEAT_WINDOW))
        return struct(concat_ws(" ", *window).alias("text"), start.alias("start"))

    matching_pairs = array_compact(
        zip_with(_prepend_null(keys), keys, pair_if_same_hash)
    )
    candidates = array_distinct(flatten(matching_pairs))
    duplicates = _filter_duplicates_by_key(
        transform(candidates, decode_window), lambda item: item.text
    )
    covered_positions = transform(
        duplicates,
        lambda item: array(*(item.start + offset for offset in range(REPEAT_WINDOW))),
    )
    return F.size(array_distinct(flatten(covered_positions)))


def _filter_duplicates_by_key(
    items: Column, key_fn: Callable[[Column], Column]
) -> Column:
    """Return the items whose key is not unique. ``key_fn`` must return the leading sort field."""

    def filter_duplicates(sorted_items: Column) -> Column:
        def has_same_key(item: Column, i: Column) -> Column:
            return key_fn(item) == key_fn(get(sorted_items, i))

        return F.filter(
            sorted_items,
            lambda item, i: has_same_key(item, i - 1) | has_same_key(item, i + 1),
        )

    return let(sort_array(items), filter_duplicates)
