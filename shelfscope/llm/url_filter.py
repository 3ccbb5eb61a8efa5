"""URL classification using explicit rules, with a naive Bayes fallback on host and path tokens."""

from collections.abc import Iterable, Sequence
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_append,
    arrays_overlap,
    arrow_udf,
    coalesce,
    col,
    concat,
    explode,
    get,
    lit,
    lower,
    pmod,
    regexp_extract,
    regexp_extract_all,
    struct,
    transform,
    translate,
    when,
    xxhash64,
)

from shelfscope.llm.segmentation import Segmenter

UPPER_CASE = "ABCDEFGHIJKLMNOPQRSTUVWXYZ"
HOST_AND_PATH = r"://([^/?#]*)([^?#]*)"
# Feature hashing keeps the model size fixed without dropping any tokens.
NUM_HASH_FEATURES = 2**18
# Keywords that indicate gambling, adult, drug-selling, advertising and spam hosts.
UNWANTED_WORDS = (
    *("casino", "casinos", "bets", "betting", "poker", "jackpot", "gambling"),
    *("adult", "porn", "xxx", "escort"),
    *("pills", "viagra", "cialis"),
    *("ads", "adserver", "spam", "phishing", "malware", "warez"),
)


class UrlRule(NamedTuple):
    """An ``allow`` or ``block`` rule that matches a ``path`` prefix on a host and all its subdomains."""

    verdict: str
    host: str
    path: str


class UrlModel(NamedTuple):
    """Multinomial naive Bayes: the log odds of an unwanted URL are ``prior`` plus the ``weights`` of its tokens."""

    segmenter: Segmenter
    prior: float
    weights: np.ndarray


def _host() -> Column:
    host = regexp_extract(coalesce("url", lit("")), HOST_AND_PATH, 1)
    return translate(host, UPPER_CASE, UPPER_CASE.lower())


def _path() -> Column:
    return regexp_extract(coalesce("url", lit("")), HOST_AND_PATH, 2)


def _host_words(segmenter: Segmenter) -> Column:
    @arrow_udf("array<string>")
    def tokenize_hosts(hosts: pa.Array) -> pa.Array:
        encoded = hosts.dictionary_encode()
        words = [segmenter.split(host) for host in encoded.dictionary.to_pylist()]
        return pa.array(words, pa.list_(pa.string())).take(encoded.indices)

    return tokenize_hosts(_host())


def _hash_features(host_words: Column) -> Column:
    path_words = regexp_extract_all(lower(_path()), lit(r"\p{L}+"), 0)
    return transform(
        concat(host_words, path_words),
        lambda word: pmod(xxhash64(word), lit(NUM_HASH_FEATURES)),
    )


def label_by_words(
    pages: DataFrame, segmenter: Segmenter, words: Iterable[str] = UNWANTED_WORDS
) -> DataFrame:
    """Generate weak training labels: mark each ``url`` as ``unwanted`` if its host contains any of ``words``."""
    return pages.select(
        "url",
        arrays_overlap(_host_words(segmenter), lit(list(words))).alias("unwanted"),
    )


def fit_url_model(
    labelled_urls: DataFrame, segmenter: Segmenter, smoothing: float = 1.0
) -> UrlModel:
    """Fit a naive Bayes model on ``url`` tokens and the ``unwanted`` label, skipping rows with a null label.

    Unseen tokens get zero weight. If either class is missing, all weights are zero and only the prior is used.
    """
    training_df = labelled_urls.where(col("unwanted").isNotNull())
    # Append a sentinel feature to every URL so the same aggregation also counts URLs.
    features = explode(
        array_append(
            _hash_features(_host_words(segmenter)),
            lit(NUM_HASH_FEATURES).cast("bigint"),
        )
    )
    counts_df = (
        training_df.select(col("unwanted").cast("int"), features.alias("slot"))
        .groupBy("unwanted", "slot")
        .count()
    )
    label, feature_index, count = (
        column.to_numpy() for column in counts_df.toArrow().columns
    )
    counts = np.zeros((2, NUM_HASH_FEATURES + 1))
    counts[label, feature_index] = count
    url_counts = counts[:, -1]
    token_counts = counts[:, :-1]
    weights = np.zeros(NUM_HASH_FEATURES, np.float32)
    if url_counts.all():
        seen_mask = token_counts.any(axis=0)
        smoothed = token_counts[:, seen_mask] + smoothing
        log_prob_wanted, log_prob_unwanted = np.log(
            smoothed / smoothed.sum(axis=1, keepdims=True)
        )
        weights[seen_mask] = log_prob_unwanted - log_prob_wanted
    return UrlModel(
        segmenter, float(np.log((url_counts[1] + 1) / (url_counts[0] + 1))), weights
    )


def _matching_rule(rules: Sequence[UrlRule]) -> Column:
    sorted_rules = sorted(
        rules,
        key=lambda rule: (-len(rule.host + rule.path), rule.verdict != "block", rule),
    )
    rule_array = array(*(struct(*map(lit, rule)) for rule in sorted_rules))

    def matches_url(rule: Column) -> Column:
        host_matches = concat(lit("."), "host").endswith(concat(lit("."), rule.host))
        return host_matches & col("path").startswith(rule.path)

    return get(
        F.filter(
            rule_array.cast(
                "array<struct<verdict: string, host: string, path: string>>"
            ),
            matches_url,
        ),
        0,
    )


def classify_urls(
    pages: DataFrame, model: UrlModel, rules: Sequence[UrlRule] = ()
) -> DataFrame:
    """Add ``host``, ``path``, ``host_words``, ``block_score``, ``rule`` and ``verdict`` to each row, without a shuffle.

    The host follows the first ``://`` of ``url``, with A to Z lower-cased, and the path ends at the query or
    fragment; both are empty if the URL is null or has no scheme. The longest matching rule sets the verdict, and
    ``block`` wins ties. If no rule matches, ``rule`` is null and the URL is blocked if its score is above 0.5.
    Duplicate rows are preserved, and existing columns with these names are overwritten.
    """
    prior, weights = model.prior, model.weights

    @arrow_udf("double")
    def score_urls(features: pa.Array) -> pa.Array:
        token_weights = weights[features.flatten().to_numpy()]
        log_odds = prior + np.bincount(
            pc.list_parent_indices(features).to_numpy(), token_weights, len(features)
        )
        return pa.array(0.5 + 0.5 * np.tanh(0.5 * log_odds))

    parsed = pages.withColumns(
        {"host": _host(), "path": _path(), "host_words": _host_words(model.segmenter)}
    )
    scored = parsed.withColumns(
        {
            "block_score": score_urls(_hash_features(col("host_words"))),
            "rule": _matching_rule(rules),
        }
    )
    model_verdict = when(col("block_score") > 0.5, "block").otherwise("allow")
    verdict = coalesce("rule.verdict", model_verdict)
    return scored.withColumns(
        {"rule": concat("rule.host", "rule.path"), "verdict": verdict}
    )
