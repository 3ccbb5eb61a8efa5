"""Tests for hostname segmentation, naive Bayes classification and URL rules. All hostnames are synthetic."""

from itertools import product
from math import log

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from shelfscope.llm import queries
from shelfscope.llm.segmentation import Segmenter, fit_segmenter
from shelfscope.llm.url_filter import (
    UNWANTED_WORDS,
    UrlRule,
    fit_url_model,
    classify_urls,
    label_by_words,
)
from tests.helpers import assert_same_rows, index_by_key
from tests.llm.corpora import (
    read_column_by_id,
    make_file_backed_df,
    with_conflicting_columns,
)

LABELLED_URLS_SCHEMA = "url string, unwanted boolean"
BAD = ["casino", "lucky", "spin", "bonus", "win"]
GOOD = ["garden", "school", "river", "roads", "news"]


def expected_rule_match(url):
    host_and_path = (url or "").partition("://")[2].split("#")[0].split("?")[0]
    host, slash, path = host_and_path.partition("/")
    host, path = host.encode().lower().decode(), slash + path
    matching_rules = [
        r
        for r in queries.URL_RULES
        if f".{host}".endswith(f".{r.host}") and path.startswith(r.path)
    ]
    best_match = max(
        matching_rules, key=lambda rule: len(rule.host + rule.path), default=None
    )
    return (
        host,
        path,
        best_match and best_match.host + best_match.path,
        best_match and best_match.verdict,
    )


@settings(max_examples=100, deadline=None, database=None)
@given(
    st.text("abc", min_size=1, max_size=8),
    st.dictionaries(st.text("abc", min_size=1), st.integers(1, 99)),
)
def test_segmenter_returns_maximum_likelihood_split(host, word_counts):
    segmenter = Segmenter(word_counts)
    splits = [
        "".join(map(str.__add__, host, separators)).split()
        for separators in product(["", " "], repeat=len(host))
    ]
    actual = segmenter.split(host)
    assert actual in splits
    assert sum(map(segmenter._cost, actual)) == pytest.approx(
        min(sum(map(segmenter._cost, split)) for split in splits)
    )


def test_segmenter_learns_lexicon_from_corpus(spark):
    texts_df = make_file_backed_df(
        spark,
        "text string",
        [("Best roads, best NEWS: the free roads",), (None,), ("",)],
    )
    segmenter = fit_segmenter(texts_df, UNWANTED_WORDS)
    assert segmenter.split("theBestFreeCasino24-roadsnews") == [
        "the",
        "best",
        "free",
        "casino",
        "roads",
        "news",
    ]
    assert set(fit_segmenter(texts_df, max_words=3)._costs) == {"best", "roads"}
    pages_df = make_file_backed_df(
        spark,
        "url string",
        [("http://bestads.test/",), ("http://bestroads.test/ads",), (None,)],
    )
    labels = index_by_key(label_by_words(pages_df, segmenter), "url", "unwanted")
    assert labels == {
        "http://bestads.test/": True,
        "http://bestroads.test/ads": False,
        None: False,
    }


def test_unseen_hosts_are_classified_by_their_words(spark):
    rows = [
        (f"https://{a}{b}.test/{b}/1", words is BAD)
        for words in (BAD, GOOD)
        for a, b in product(words, words)
    ]
    model = fit_url_model(
        make_file_backed_df(spark, LABELLED_URLS_SCHEMA, rows[::2]),
        Segmenter(dict.fromkeys([*BAD, *GOOD, "test"], 5)),
    )
    verdicts = index_by_key(
        classify_urls(
            make_file_backed_df(spark, LABELLED_URLS_SCHEMA, rows[1::2]), model
        ),
        "url",
        "verdict",
    )
    assert verdicts == {
        url: "block" if unwanted else "allow" for url, unwanted in rows[1::2]
    }


def test_scores_match_multinomial_naive_bayes(spark):
    rows = [
        ("x://winwin/news", True),
        ("x://news/", False),
        ("x://river/news", False),
        ("x://win/", None),
    ]
    model = fit_url_model(
        make_file_backed_df(spark, LABELLED_URLS_SCHEMA, rows),
        Segmenter({"win": 3, "news": 3, "river": 3}),
    )
    score = (
        classify_urls(
            make_file_backed_df(
                spark, LABELLED_URLS_SCHEMA, [("x://winriver/win/unseen", None)]
            ),
            model,
        )
        .first()
        .block_score
    )
    assert log(score / (1 - score)) == pytest.approx(
        log(2 / 3) + 2 * log(3 / 1) + log(1 / 2)
    )


def test_rules_handle_edge_case_urls_and_conflicting_columns(spark):
    urls = [
        None,
        "",
        "example.org/es/",
        "://",
        "http://example.org",
        "HTTP://A.Example.ORG/en/12?x#y",
        "a://É.org/",
    ]
    urls += [
        "a://notexample.org/es/",
        "a://example.org:80/es/",
        "a://x.com?/de/",
        "a://x.com/DE/",
        "a://com/de/\nb",
    ]
    urls += [
        "a://x.net/?to=b://y.com/de/",
        f"a://{'abc' * 3000}.com/fr/{'x' * 100_000}",
    ]
    pages_df = make_file_backed_df(spark, "url string", [(url,) for url in 2 * urls])
    untrained_model = fit_url_model(
        make_file_backed_df(spark, LABELLED_URLS_SCHEMA, []),
        fit_segmenter(make_file_backed_df(spark, "text string", [])),
    )
    classified_df = classify_urls(
        with_conflicting_columns(pages_df, "host", "path", "rule", "verdict"),
        untrained_model,
        queries.URL_RULES,
    )
    expected = [
        (url, *match[:3], match[3] or "allow")
        for url in 2 * urls
        for match in [expected_rule_match(url)]
    ]
    assert_same_rows(
        classified_df.select("url", "host", "path", "rule", "verdict"), expected
    )
    tied_rules = [UrlRule("allow", "org", "/"), UrlRule("block", "org", "/")]
    assert (
        index_by_key(
            classify_urls(pages_df, untrained_model, tied_rules), "url", "verdict"
        )["a://É.org/"]
        == "block"
    )
    assert (
        classify_urls(
            make_file_backed_df(spark, "url string", []), untrained_model
        ).collect()
        == []
    )


def test_sample_verdicts_use_rules_with_model_fallback(spark, sample_dir):
    expected = []
    for page_id, url in read_column_by_id(sample_dir, "pages", "url").items():
        host, path, rule, verdict = expected_rule_match(url)
        unwanted = not set(UNWANTED_WORDS).isdisjoint(host.replace("-", ".").split("."))
        expected.append(
            (page_id, host, path, rule, verdict or ("block" if unwanted else "allow"))
        )
    classified_df = queries.url_verdicts(spark, sample_dir).select(
        "page_id", "host", "path", "rule", "verdict"
    )
    assert_same_rows(classified_df, expected)
