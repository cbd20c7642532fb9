"""Test URL filtering against brute-force matching of every rule and URL. All URLs are synthetic."""

import re
from itertools import product

import pytest

from skyhail.llm import url_filters
from skyhail.llm.url_filters import (
    filter_allowed_pages,
    evaluate_urls,
    create_rule_table,
)
from tests.building import make_df
from tests.comparing import assert_same_rows, get_physical_plan, collect_rows
from tests.llm.corpora import TO_LOWER, has_python_operator, with_conflicting_columns

RULES = [
    ("allow", "com/"),
    ("block", "example.com/en/"),
    ("allow", "www.example.com/en/"),
    ("block", "net/es"),
    ("allow", "net/fr/"),
    ("block", "net/fr/"),
    ("block", "Ads*.org"),
    ("block", "*/*.exe"),
    ("block", "org/a+b(c)/"),
]
HOSTS = [
    "com",
    "example.com",
    "WWW.Example.COM",
    "badexample.com",
    "example.com.test",
    "examplexcom",
    "example.com:80",
    "a.net",
    "ads7.org",
    "my.ads.x.org",
    "noads.org",
    "É.com",
    "",
]
PATHS = [
    "",
    "/",
    "/en",
    "/en/x",
    "/EN/",
    "/esp",
    "/fr/?a=/en/",
    "#/en/",
    "/x/y.exe2",
    "/a+b(c)/\n",
]
URLS = [f"http://{host}{path}" for host, path in product(HOSTS, PATHS)] + [
    None,
    "",
    "example.com/en/",
    "x?u=ftp://a.net/fr/ http://com/",
    "http://example.com/en/" + "long/" * 50_000,
]


def make_pages_df(spark, rows):
    return make_df(spark, "page_id long, url string", rows)


def classify_url_reference(page_id, url, default="allow"):
    url_match = re.search(r"://([^/?#]*)([^?#]*)", url or "")
    host, path = (
        (url_match[1].translate(TO_LOWER), url_match[2]) if url_match else ("", "")
    )

    def matches_rule(rule: str) -> bool:
        host_pattern, slash, path_pattern = (
            ".*".join(map(re.escape, part.split("*"))) for part in rule.partition("/")
        )
        return bool(re.fullmatch(rf"(.*\.)?{host_pattern.lower()}", host)) and bool(
            re.match(slash + path_pattern, path, re.DOTALL)
        )

    matching_rules = [
        (len(rule), verdict, rule) for verdict, rule in RULES if matches_rule(rule)
    ]
    _, verdict, rule = max(matching_rules, default=(0, default, None))
    return page_id, host, path, rule, verdict


def test_longest_matching_rule_takes_precedence(spark, at_any_size):
    rows = [*enumerate(URLS), (None, URLS[13]), (0, URLS[0]), *[(7, URLS[13])] * 60]
    rules_df = create_rule_table(
        spark, [*RULES, ("block", None), (None, "com/"), ("maybe", "example.com/")]
    )
    result_df = evaluate_urls(
        with_conflicting_columns(make_pages_df(spark, rows)), rules_df
    )
    assert_same_rows(result_df, [classify_url_reference(*row) for row in rows])
    assert not has_python_operator(get_physical_plan(result_df))


def test_rules_are_indexed_by_rarest_token(spark):
    urls = [f"http://site{number}.com/en/" for number in range(50)] + [
        "http://rare.com/de/"
    ]
    pages_df = make_pages_df(spark, list(enumerate(urls)))
    rules_df = create_rule_table(
        spark, [("block", "rare.com/en/"), ("block", "com/de/x")]
    )
    index_df = url_filters.index_rules(rules_df, pages_df)
    assert_same_rows(
        index_df.select("rule", "token"), [("rare.com/en/", "rare"), ("com/de/x", "de")]
    )
    assert (
        collect_rows(
            url_filters.find_candidate_rules(pages_df, index_df).select("host")
        )
        == [("rare.com",)] * 2
    )


def test_filter_allowed_pages_preserves_all_columns(spark):
    pages_df = with_conflicting_columns(
        make_pages_df(spark, [(1, "http://a.com/"), (2, "http://a.org/")])
    )
    allowed_df = filter_allowed_pages(
        pages_df, create_rule_table(spark, RULES), default="block"
    )
    assert allowed_df.columns == pages_df.columns
    assert_same_rows(allowed_df, pages_df.where("page_id = 1"))


def test_handles_empty_pages_or_rules(spark):
    assert not collect_rows(
        evaluate_urls(make_pages_df(spark, []), create_rule_table(spark, RULES))
    )
    result_df = evaluate_urls(
        make_pages_df(spark, [(1, "http://a.com/")]), create_rule_table(spark, [])
    )
    assert collect_rows(result_df) == [(1, "a.com", "/", None, "allow")]


def test_rejects_unknown_default_verdict(spark):
    with pytest.raises(ValueError, match="default verdict"):
        evaluate_urls(
            make_pages_df(spark, []), create_rule_table(spark, RULES), default="deny"
        )
