"""Allow or block URLs with pattern rules, using an inverted index on each rule's rarest token.

Evaluating every rule against every URL costs O(rules * URLs). Instead, each rule is indexed by one
literal token that every matching URL must contain, choosing the least frequent among the URLs. An
equi-join on URL tokens then yields a few candidate rules, and only their regexes are evaluated.
"""

from __future__ import annotations

from collections.abc import Iterable

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_union,
    broadcast,
    coalesce,
    col,
    concat,
    explode,
    length,
    lit,
    min_by,
    regexp_extract,
    regexp_extract_all,
    regexp_like,
    regexp_replace,
    replace,
    size,
    struct,
    substr,
    substring_index,
    when,
)

from skyhail.llm.columns import (
    create_literal_table,
    lower_ascii,
    text_or_empty,
    row_struct,
)
from skyhail.operators.joins import fits_broadcast, lookup_join, salted_join
from skyhail.operators.lineage import checkpoint, stage

ALLOW, BLOCK = "allow", "block"

HOST_AND_PATH_PATTERN = r"://([^/?#]*)([^?#]*)"
TOKEN_PATTERN = r"[A-Za-z0-9]+"
# Rule tokens that appear as complete tokens in every matching URL: those not adjacent to a wildcard
# and not at the end of the rule, which is a prefix match.
WHOLE_TOKEN_PATTERN = r"(?<![A-Za-z0-9*])[A-Za-z0-9]++(?=[^*])"
# Added to every URL's tokens. Rules without a complete token are indexed under it.
CATCH_ALL_TOKEN = ""


def create_rule_table(
    spark: SparkSession, rules: Iterable[tuple[str, str]]
) -> DataFrame:
    """Pairs of a verdict and a rule, such as ``("block", "example.com/ads/")``, as a table."""
    return create_literal_table(spark, rules, "verdict string, rule string")


def evaluate_urls(
    pages: DataFrame, rules: DataFrame, default: str = ALLOW
) -> DataFrame:
    """Return page_id, host, path, the best matching rule (or null) and the verdict for each page.

    ``rules`` has a ``verdict`` column and a ``rule`` column, which is a host followed by a path. A
    rule matches that host and its subdomains when its path is a prefix of the URL's path; ``*``
    matches any text within the host or the path. The longest rule takes precedence, and ties resolve
    to block. Null rules and rules with any other verdict are ignored. Unmatched URLs get ``default``.

    The host is the part after the first ``://``, ASCII-lowercased. A URL that is null or has no
    ``://`` has an empty host and path. The verdict depends only on the URL, which is never
    truncated, so null ids and duplicate rows are preserved. Other columns are ignored. Empty input
    returns no rows.
    """
    return _apply_url_rules(pages.select("page_id", "url"), rules, default).select(
        "row.page_id", "host", "path", "rule", "verdict"
    )


def filter_allowed_pages(
    pages: DataFrame, rules: DataFrame, default: str = ALLOW
) -> DataFrame:
    """Return the rows of ``pages`` that ``evaluate_urls`` allows, with all columns unchanged."""
    return (
        _apply_url_rules(pages, rules, default)
        .where(col("verdict") == ALLOW)
        .select("row.*")
    )


def index_rules(rules: DataFrame, pages: DataFrame) -> DataFrame:
    """Return each rule with its ``regex`` and whichever of its tokens occurs in the fewest ``pages``."""
    rule_tokens = (
        _compile_rules(rules).withColumn("token", explode("tokens")).drop("tokens")
    )
    distinct_tokens = rule_tokens.select("token").distinct()
    occurrences = lookup_join(
        _explode_url_tokens(pages).select("token"), distinct_tokens, ["token"], "semi"
    )
    sort_key = struct(coalesce("count", lit(0)), -length("token"), "token")
    return (
        lookup_join(
            rule_tokens,
            checkpoint(occurrences.groupBy("token").count()),
            ["token"],
            "left",
        )
        .groupBy("rule", "verdict", "regex")
        .agg(min_by("token", sort_key).alias("token"))
    )


def find_candidate_rules(pages: DataFrame, rule_index: DataFrame) -> DataFrame:
    """Join each page's host and path to the rules indexed under any of its tokens."""
    if fits_broadcast(rule_index):
        return _explode_url_tokens(pages).join(broadcast(rule_index), "token")
    return salted_join(_explode_url_tokens(pages), rule_index, ["token"])


def _apply_url_rules(pages: DataFrame, rules: DataFrame, default: str) -> DataFrame:
    if default not in (ALLOW, BLOCK):
        raise ValueError(
            f"the default verdict must be {ALLOW} or {BLOCK}, not {default!r}"
        )
    precedence = struct(length("rule"), "verdict", "rule")
    best_matches = (
        find_candidate_rules(pages, checkpoint(index_rules(rules, pages)))
        .where(regexp_like(concat("host", "path"), col("regex")))
        .groupBy("host", "path")
        .agg(F.max(precedence).alias("winner"))
    )
    parsed_pages = pages.select(row_struct(), *_extract_host_and_path())
    verdict = coalesce("winner.verdict", lit(default)).alias("verdict")
    joined = salted_join(parsed_pages, stage(best_matches), ["host", "path"], "left")
    return joined.select("row", "host", "path", "winner.rule", verdict)


def _extract_host_and_path() -> tuple[Column, Column]:
    host, path = (
        regexp_extract(text_or_empty("url"), HOST_AND_PATH_PATTERN, group)
        for group in (1, 2)
    )
    return lower_ascii(host).alias("host"), path.alias("path")


def _explode_url_tokens(pages: DataFrame) -> DataFrame:
    tokens = regexp_extract_all(concat("host", "path"), lit(TOKEN_PATTERN), 0)
    distinct_tokens = array_union(tokens, array(lit(CATCH_ALL_TOKEN)))
    return pages.select(*_extract_host_and_path()).withColumn(
        "token", explode(distinct_tokens)
    )


def _compile_rules(rules: DataFrame) -> DataFrame:
    """Compile each rule into a regex over host and path, and extract its candidate index tokens."""
    host = lower_ascii(substring_index("rule", "/", 1))
    path = substr(col("rule"), length(host) + 1)
    regex = concat(
        lit(r"(?s)\A(?:[^/]*\.)?"),
        _wildcard_to_regex(host, "[^/]*"),
        lit("(?![^/])"),
        _wildcard_to_regex(path, ".*"),
    )
    tokens = regexp_extract_all(
        concat(host, lit("/"), path), lit(WHOLE_TOKEN_PATTERN), 0
    )
    is_valid = col("rule").isNotNull() & col("verdict").isin(ALLOW, BLOCK)
    return rules.where(is_valid).select(
        "rule",
        "verdict",
        regex.alias("regex"),
        when(size(tokens) > 0, tokens)
        .otherwise(array(lit(CATCH_ALL_TOKEN)))
        .alias("tokens"),
    )


def _wildcard_to_regex(pattern: Column, wildcard_regex: str) -> Column:
    escaped = regexp_replace(pattern, r"[\p{Punct}&&[^*]]", r"\\$0")
    return replace(escaped, lit("*"), lit(wildcard_regex))
