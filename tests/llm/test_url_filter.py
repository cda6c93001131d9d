import re

import pytest
from hypothesis import given
from hypothesis import strategies as st

from offerloom.llm import queries
from offerloom.llm.url_filter import (
    ALLOW,
    BLOCK,
    UrlRule,
    apply_url_rules,
    build_site_rules,
)
from offerloom.llm.wildcards import NO_MATCH, WildcardAutomaton
from offerloom.runtime import create_small_df
from tests.llm.corpus import with_clashing_columns
from tests.support import assert_rows_equal, query

GLOB_TO_REGEX = {"**": "(?s:.*)", "*": "[^/]*", "?": "[^/]"}
TOKENS = st.sampled_from(["a", "é", "/", "*", "**", "?", "\\*"])
PATTERNS = st.lists(st.lists(TOKENS, max_size=7).map("".join), max_size=30)


def matches_glob(pattern: str, text: str) -> bool:
    tokens = re.findall(r"\*\*|\\.|.", pattern)
    return bool(
        re.fullmatch(
            "".join(GLOB_TO_REGEX.get(t) or re.escape(t[-1]) for t in tokens), text
        )
    )


def judged(spark, urls, rules):
    pages_df = with_clashing_columns(
        create_small_df(spark, [(url,) for url in urls], "url string")
    )
    return apply_url_rules(pages_df, rules).select(
        "url", "host", "path", "rule", "verdict"
    )


@given(PATTERNS, st.lists(st.text("aé/*z\n", max_size=6)), st.integers(0, 70))
def test_automaton_matches_regex_reference(patterns, texts, shift):
    patterns = ["x" * shift + "y", *patterns]
    expected = [
        next(
            (n for n, pattern in enumerate(patterns) if matches_glob(pattern, text)),
            NO_MATCH,
        )
        for text in texts
    ]
    assert WildcardAutomaton(patterns).first_match(texts).tolist() == expected


def test_pattern_can_span_multiple_bitset_words():
    automaton = WildcardAutomaton(["ab" * 50 + "*" + "c" * 90])
    assert automaton.n_words == 3
    texts = ["ab" * 50 + "c" * length for length in (89, 90, 200)]
    assert automaton.first_match(texts).tolist() == [NO_MATCH, 0, 0]
    assert WildcardAutomaton([]).first_match(texts).tolist() == [NO_MATCH] * 3


def test_longest_matching_site_rule_takes_precedence(spark):
    long_path = "/en/" + "x" * 20_000
    expected = [
        (
            "https://A.Example.NET/en/1?q#f",
            "a.example.net",
            "/en/1",
            "example.net/en/",
            ALLOW,
        ),
        ("https://example.net/EN/1", "example.net", "/EN/1", "net/", BLOCK),
        ("https://myexample.net/en/", "myexample.net", "/en/", "net/", BLOCK),
        ("ftp://net/", "net", "/", "net/", BLOCK),
        ("ftp://net/", "net", "/", "net/", BLOCK),
        ("http://É.org/fr/é\n", "É.org", "/fr/é\n", "org/fr/", ALLOW),
        (
            f"http://example.net{long_path}",
            "example.net",
            long_path,
            "example.net/en/",
            ALLOW,
        ),
        ("http://example.net?to=/en/", "example.net", "", None, ALLOW),
        ("http://example.net:80/", "example.net:80", "/", None, ALLOW),
        ("http://a.com/b.net/c://d.net/", "a.com", "/b.net/c://d.net/", None, ALLOW),
        ("example.net/", "", "", None, ALLOW),
        ("", "", "", None, ALLOW),
        (None, "", "", None, ALLOW),
    ]
    assert_rows_equal(
        judged(spark, [row[0] for row in expected], queries.SITE_RULES), expected
    )


def test_earlier_rule_breaks_priority_ties(spark):
    rules = [
        *build_site_rules(BLOCK, "Shop.example"),
        *build_site_rules(ALLOW, "shop.example"),
    ]
    urls = [
        "http://shop.example",
        "http://m.shop.example/x",
        "http://shop.example.org/",
    ]
    verdicts_df = judged(spark, urls, rules).select("url", "verdict")
    assert_rows_equal(verdicts_df, list(zip(urls, [BLOCK, BLOCK, ALLOW])))


def test_empty_input_returns_no_rows(spark):
    assert judged(spark, [], queries.SITE_RULES).collect() == []


def test_rejects_invalid_rules():
    with pytest.raises(ValueError, match="verdict"):
        UrlRule("x", "maybe", "*")
    with pytest.raises(ValueError, match="slash"):
        build_site_rules(BLOCK, "example.org", "en/")


def test_url_verdicts_matches_reference_sql_without_shuffle(spark, medium_data):
    columns, expected = query(queries.URL_VERDICTS_SQL, medium_data)
    result_df = queries.url_verdicts(spark, medium_data)
    assert result_df.columns == columns
    assert_rows_equal(result_df, expected)
    assert "Exchange" not in result_df._jdf.queryExecution().executedPlan().toString()
