"""Test URL segmentation against brute force, rules against SQL, and the classifier on held-out synthetic URLs."""

import math
import re
from collections import Counter
from itertools import combinations, pairwise
from urllib.parse import unquote

import numpy as np
import pytest
from hypothesis import given
from hypothesis import strategies as st

from tests.compare import assert_matches_sql, assert_rows_match, collect_rows
from tests.llm import made_up
from yearfit.llm import queries, queries_sql, url_filter
from yearfit.operators.small import table_from_columns


@pytest.fixture(scope="module")
def classifier(spark):
    labelled_df = url_filter.generate_synthetic_urls(spark)
    return url_filter.train_url_classifier(
        labelled_df, url_filter.train_segmenter(labelled_df, "url")
    )


@given(st.text("abz", max_size=9))
def test_viterbi_finds_minimum_cost_segmentation(text):
    costs = {"a": 3.0, "ab": 4.0, "ba": 2.5, "bab": 5.0, "abab": 9.0, "b": 11.0}

    def total_cost(words):
        return sum(
            min(costs.get(word, math.inf), math.log(1000 * 26 ** len(word)))
            for word in words
        )

    splits = (
        [0, *inner, len(text)]
        for n in range(len(text))
        for inner in combinations(range(1, len(text)), n)
    )
    min_cost = min(
        (total_cost(text[a:b] for a, b in pairwise(offsets)) for offsets in splits),
        default=0,
    )
    words = url_filter.segment_name(text, costs)
    assert "".join(words) == text and total_cost(words) == pytest.approx(min_cost)


@pytest.mark.parametrize("broadcast", [url_filter.MAX_BROADCAST_ROWS, 0])
def test_scores_match_reference_naive_bayes(spark, monkeypatch, settings, broadcast):
    monkeypatch.setattr(url_filter, "MAX_BROADCAST_ROWS", broadcast)
    settings({"spark.sql.autoBroadcastJoinThreshold": -1})
    labelled_df = url_filter.generate_synthetic_urls(spark, 120)
    examples = collect_rows(labelled_df)
    urls = [url.replace("-", "").replace(".", "") for url, _ in examples] * 2
    urls += ["x://%70oker%/poker%zz+%C3%A9Poker%ff%4", "x://7/8", "x://qqq"]

    def tokenize(url):
        return re.findall("[a-z]+", unquote(url.partition("://")[2]).lower())

    def segment(url):
        return [
            word
            for token in tokenize(url)
            for word in url_filter.segment_name(token, costs)
        ]

    word_counts = Counter(
        word for url, _ in examples for word in re.findall("[a-z]+", url)
    )
    costs = {word: math.log(word_counts.total() / n) for word, n in word_counts.items()}
    neg, pos = (
        Counter(
            w for url, blocked in examples if blocked == label for w in segment(url)
        )
        for label in (0, 1)
    )
    neg, pos = (counts + Counter(set(neg | pos)) for counts in (neg, pos))
    log_ratios = {
        word: math.log(pos[word] / pos.total() * neg.total() / neg[word])
        for word in pos
    }
    expected = {
        url: math.log(31 / 91) + sum(log_ratios.get(word, 0) for word in segment(url))
        for url in urls
    }

    classifier = url_filter.train_url_classifier(
        labelled_df, url_filter.train_segmenter(labelled_df, "url")
    )
    classified_df = url_filter.classify_urls(
        table_from_columns(spark, "url string", urls), classifier
    )
    actual = collect_rows(classified_df.select("url", "judgement.log_odds"))
    assert len(actual) == len(urls) and dict(actual) == pytest.approx(
        expected, abs=1e-6
    )


def test_rules_take_precedence_over_classifier(spark, classifier):
    expected = {
        None: ("", "", None, "allow"),
        "example.net/en/": ("", "", None, "allow"),
        "HTTP://WWW.Example.NET/en/Casino?x=/de/#y": (
            "www.example.net",
            "/en/Casino",
            "example.net/en/",
            "allow",
        ),
        "http://example.net/EN/": ("example.net", "/EN/", "net/", "block"),
        "http://notexample.net/en/": ("notexample.net", "/en/", "net/", "block"),
        "http://library.net?/": ("library.net", "", None, "allow"),
        "http://É.example.com:80/de/a://b\nc": (
            "É.example.com:80",
            "/de/a://b\nc",
            None,
            "allow",
        ),
        "x://poker.org/fr/": ("poker.org", "/fr/", "org/fr/", "allow"),
        "http://bestcasinobonus.example": (
            "bestcasinobonus.example",
            "",
            None,
            "block",
        ),
        "http://qq.example/buy%76iagraqq": (
            "qq.example",
            "/buy%76iagraqq",
            None,
            "block",
        ),
        "http://essexwinterroads.example": (
            "essexwinterroads.example",
            "",
            None,
            "allow",
        ),
        "http://a/"
        + "q" * 20_000
        + "poker": ("a", "/" + "q" * 20_000 + "poker", None, "block"),
    }
    pages = spark.createDataFrame([(url,) for url in expected], "url string")
    actual = (
        url_filter.classify_urls(pages, classifier, queries.URL_RULES)
        .select("url", "judgement.*")
        .drop("log_odds")
    )
    assert_rows_match(actual, [(url, *fields) for url, fields in expected.items()])


def test_holdout_accuracy_without_separators(spark, classifier):
    holdout_df = url_filter.generate_synthetic_urls(spark, 600, seed=1).selectExpr(
        "translate(url, '.-', '') AS url", "blocked"
    )
    rows = collect_rows(
        url_filter.classify_urls(holdout_df, classifier).select(
            "blocked", "judgement.verdict"
        )
    )
    assert (
        np.mean([blocked == (verdict == "block") for blocked, verdict in rows]) >= 0.96
    )


def test_word_seen_only_in_page_body_is_not_split(spark, tmp_path):
    html = "<title>Hearth</title><p>On <b>pokerwork</b>.</p>"
    pages = [
        (1, "http://pokerwork.example/", html),
        (2, "http://pokerqq.example/", '<p class="pokerqq">'),
    ]
    result = queries.url_verdicts(spark, made_up.write_tables(tmp_path, pages=pages))
    assert_rows_match(result.select("page_id", "verdict"), [(1, "allow"), (2, "block")])


def test_extract_page_text_strips_only_markup(spark):
    html = "<title>a</title><STYLE>p {}</style><!-- <b>x</b> -->b&amp;c < d<br/>e<script>\nif (x<y) z"
    [(text,)] = collect_rows(
        table_from_columns(spark, "html string", [html]).select(
            url_filter.extract_page_text("html")
        )
    )
    assert text.split() == ["a", "b", "c", "<", "d", "e"]


def test_url_verdicts_on_sample_pages(spark, sample_dir):
    result = queries.url_verdicts(spark, sample_dir)
    assert_matches_sql(
        result.drop("verdict", "log_odds"), queries_sql.URL_RULE_MATCHES, sample_dir
    )
    # In the sample tables, the sites that should be blocked are those with a hyphen in the hostname.
    verdicts = collect_rows(
        result.filter("rule IS NULL")
        .selectExpr("contains(host, '-')", "verdict")
        .distinct()
    )
    assert sorted(verdicts) == [(False, "allow"), (True, "block")]
