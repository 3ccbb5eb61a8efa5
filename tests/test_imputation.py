"""Tests for predictors, failover, the prediction cache and learned labels. Model responses and API keys are fake."""

import json
import urllib.error
from collections import Counter
from dataclasses import replace
from functools import partial

import pyarrow.parquet as pq
import pytest
from pyspark.sql.functions import col

from shelfscope.operators.cleaning.chain import clean_listings
from shelfscope.operators.imputation import gaps, learning
from shelfscope.operators.imputation.predictors import (
    ChatModel,
    predict_in_batches,
    parse_reply,
    unavailable_predictor,
    word_predictor,
)
from shelfscope.plans import imputation
from shelfscope.plans.imputation import impute_with_predictors
from shelfscope.queries import imputation as queries
from shelfscope.queries.inputs import RUN_TIME, cleaning_rules, staged_star
from shelfscope.sources import prediction_cache
from shelfscope.sources.prediction_cache import PredictionCache
from shelfscope.sources.tables import read_table
from tests.brute_force import payloads
from tests.helpers import assert_same_rows, index_by_key, make_dataframe, to_tuples

API_KEY_ENV_VAR = "SHELFSCOPE_TEST_KEY"
MODEL_URL = "https://model.example/v1/chat/completions"


@pytest.fixture
def cache(spark, tmp_path):
    return PredictionCache(spark, str(tmp_path / "cache"))


@pytest.fixture
def listings(spark):
    titles = ["Acme Cola 330ml", "acme cola 1 L", "حليب", None]
    common_fields = {
        "seller": "shop",
        "datetimezone": RUN_TIME,
        "product_category": "n/a",
        "product_subcategory": "Stated",
    }
    rows = [
        {"listing_id": i, "product_url": str(i), "title": title, **common_fields}
        for i, title in enumerate(titles)
    ]
    return make_dataframe(spark, "raw_listings", rows)


def test_prediction_batches_by_target_and_continues_after_failed_batch():
    calls = []

    def flaky_predictor(target, names):
        calls.append((target, len(names)))
        if len(calls) == 2:
            raise TimeoutError
        return {**dict.fromkeys(names, "answer"), "never asked": "ignored"}

    inputs = [
        (target, str(key), "name")
        for target, count in {"a": 120, "b": 3}.items()
        for key in range(count)
    ]
    predictions = list(
        predict_in_batches(inputs, [unavailable_predictor, flaky_predictor], 50)
    )
    assert calls == [("a", 50), ("a", 50), ("a", 20), ("b", 3)]
    assert predictions == [(*row, "answer") for row in inputs[:50] + inputs[100:]]


def test_second_run_reuses_cached_predictions(listings, cache):
    first_run = impute_with_predictors(
        listings, cache, [word_predictor], batch_size=1, max_callers=2
    )
    defaults = ("unknown", "Stated", "unbranded")
    expected = {
        0: ("acme", "Stated", "acme"),
        1: ("acme", "Stated", "acme"),
        2: defaults,
        3: defaults,
    }
    assert index_by_key(first_run, "listing_id", *gaps.TARGETS) == expected
    assert cache.entries().count() == 3

    second_run = impute_with_predictors(
        listings, cache, [lambda target, names: dict.fromkeys(names, "late")]
    )
    assert index_by_key(second_run, "listing_id", *gaps.TARGETS) == expected | {
        2: ("late", "Stated", "late")
    }


def test_defaults_are_applied_but_not_cached_when_all_predictors_fail(listings, cache):
    imputed = impute_with_predictors(listings, cache, [unavailable_predictor])
    assert set(to_tuples(imputed.select(*gaps.TARGETS))) == {
        ("unknown", "Stated", "unbranded")
    }
    assert cache.entries().isEmpty()


def test_skip_model_applies_only_defaults(listings, cache):
    impute_with_predictors(listings, cache, [word_predictor])
    imputed = impute_with_predictors(listings, cache, [word_predictor], skip_model=True)
    assert set(to_tuples(imputed.select(*gaps.TARGETS))) == {
        ("unknown", "Stated", "unbranded")
    }


def test_cleaning_imputes_only_labels_unresolved_by_rules(
    spark, awkward_dir, listings, cache
):
    impute = partial(impute_with_predictors, cache=cache, predictors=[word_predictor])
    cleaned = clean_listings(
        listings, replace(cleaning_rules(spark, awkward_dir), impute=impute)
    )
    labels = index_by_key(cleaned, "listing_id", *gaps.TARGETS)
    assert (labels[0], labels[2]) == (
        ("drinks", "cola", "acme"),
        (None, None, "unbranded"),
    )


def test_compaction_preserves_predictions_and_is_idempotent(spark, awkward_dir, cache):
    raw, entries = (
        read_table(spark, awkward_dir, name)
        for name in ("raw_listings", "prediction_cache")
    )
    cache.seed(entries)
    original = cache.entries()
    compacted = cache.compact()
    assert compacted.count() < original.count() == entries.count()
    assert_same_rows(cache.compact(), compacted)
    assert_same_rows(
        gaps.impute_from_cache(raw, cache.entries()),
        gaps.impute_from_cache(raw, entries),
    )


def test_compaction_limits_rows_per_file(spark, tmp_path):
    entries = spark.range(prediction_cache.ROWS_PER_FILE + 5).selectExpr(
        "id AS entry_id",
        "'product_brand' AS target_field",
        "string(id) AS input_key",
        "'x' AS predicted_value",
    )
    spark = spark.newSession()
    spark.conf.set("spark.sql.shuffle.partitions", "1")
    large_cache = PredictionCache(spark, str(tmp_path))
    large_cache.seed(entries)
    large_cache.compact()
    assert sorted(
        pq.read_metadata(file).num_rows
        for file in tmp_path.glob("*replace/*/*.parquet")
    ) == [5, 100_000]


def test_cache_keeps_latest_prediction_per_key(spark, cache):
    cache.seed(
        make_dataframe(
            spark, "prediction_cache", [(2**40, "product_brand", "cola", "seeded")]
        )
    )
    responses = [
        (fetch_id, "product_brand", "cola", f"reply {fetch_id}")
        for fetch_id in (3, 9, 1)
    ]
    schema = (
        "fetch_id bigint, target_field string, input_key string, predicted_value string"
    )
    cache.append(make_dataframe(spark, schema, responses), order=["fetch_id"])
    assert to_tuples(cache.compact().select("predicted_value")) == [("reply 9",)]


def make_mock_model(monkeypatch, *outcomes):
    """Return a model and its request log. Each request returns or raises the next outcome, with no network access."""
    monkeypatch.setenv(API_KEY_ENV_VAR, "made-up-key")
    requests, remaining = [], list(outcomes)

    def mock_post(url, api_key, request, timeout):
        requests.append((url, api_key, request))
        outcome = remaining.pop(0)
        if isinstance(outcome, Exception):
            raise outcome
        return {"choices": [{"message": {"content": outcome}}]}

    return (
        ChatModel(
            MODEL_URL, "small", API_KEY_ENV_VAR, first_pause=0.0001, post=mock_post
        ),
        requests,
    )


def make_rate_limit_error(retry_after):
    return urllib.error.HTTPError(
        MODEL_URL, 429, "slow down", {"Retry-After": retry_after}, None
    )


def test_hosted_model_retries_after_short_rate_limit(monkeypatch):
    response = '```json\n{"predictions": [{"input_key": "k", "predicted_value": " Dairy "}, {"input_key": "x"}]}\n```'
    model, requests = make_mock_model(monkeypatch, make_rate_limit_error("0"), response)
    assert model("product_category", {"k": "حليب"}) == {"k": "dairy", "x": None}
    url, api_key, request = requests[-1]
    assert (url, api_key, request["model"]) == (MODEL_URL, "made-up-key", "small")
    assert json.loads(request["messages"][-1]["content"]) == [
        {"input_key": "k", "product_name": "حليب"}
    ]


@pytest.mark.parametrize("retry_after", ["3600", "Fri, 01 Jan 2100 00:00:00 GMT"])
def test_exhausted_quota_triggers_cooldown_and_failover(monkeypatch, retry_after):
    model, requests = make_mock_model(monkeypatch, make_rate_limit_error(retry_after))
    inputs = [("product_brand", f"acme {i}", "name") for i in range(10)]
    assert [
        prediction[-1]
        for prediction in predict_in_batches(inputs, [model, word_predictor], 1)
    ] == ["acme"] * 10
    assert len(requests) == 1


def test_failing_model_gets_one_attempt_per_batch_until_it_recovers(monkeypatch):
    failures = [
        "sorry, no",
        TimeoutError(),
        urllib.error.HTTPError(MODEL_URL, 503, "down", {}, None),
        "",
        "[{",
        "",
    ]
    model, requests = make_mock_model(
        monkeypatch, *failures, '[{"input_key": "d", "predicted_value": "back"}]'
    )
    predictions = predict_in_batches(
        [("product_brand", key, "name") for key in "abcd"], [model], 1
    )
    assert (list(predictions), len(requests)) == (
        [("product_brand", "d", "name", "back")],
        7,
    )


def test_all_saved_responses_can_be_parsed(data_root):
    data_dir = str(data_root / "sf0.1")
    bodies = {
        fetch["fetch_id"]: fetch["body"]
        for fetch in payloads.fetches(data_dir, "model_reply")
    }
    predictions = list(payloads.store_model_replies(data_dir))
    assert predictions and all(
        key in parse_reply(bodies[fetch_id]) for fetch_id, _, _, key, _ in predictions
    )


def test_rate_limit_burst_drops_no_keys_and_omitted_keys_are_logged(
    spark, sample_dir, caplog
):
    calls = []

    def mock_post(url, api_key, request, timeout):
        calls.append(url)
        if len(calls) <= 8:
            raise urllib.error.HTTPError(
                url, 429, "slow down", {"Retry-After": "0"}, None
            )
        keys = [
            product["input_key"]
            for product in json.loads(request["messages"][-1]["content"])
        ]
        predictions = json.dumps(
            [
                {"input_key": key, "predicted_value": "Hosted"}
                for key in keys
                if key.isascii()
            ]
        )
        response_variants = (
            predictions,
            f'{{"results": {predictions}}}',
            f"```json\n{predictions}\n```",
        )
        return {
            "choices": [{"message": {"content": response_variants[len(calls) % 3]}}]
        }

    model = ChatModel(MODEL_URL, "small", "PATH", first_pause=0.0001, post=mock_post)
    imputed = to_tuples(queries.impute_with_hosted_model(spark, sample_dir, [model]))
    misses = queries.prediction_cache_misses(spark, sample_dir).collect()
    omitted = [miss for miss in misses if not miss.cache_key.isascii()]
    assert sum(row.count("hosted") for row in imputed) == sum(
        miss.listings for miss in misses if miss not in omitted
    )
    assert (
        omitted
        and f"{len(omitted)} of {len(misses)} keys stayed unanswered" in caplog.text
    )


def test_hosted_models_are_called_from_spark_tasks(listings, cache):
    def mock_post(url, api_key, request, timeout):
        products = json.loads(request["messages"][-1]["content"])
        predictions = [
            {"input_key": product["input_key"], "predicted_value": "Hosted"}
            for product in products
        ]
        return {
            "choices": [
                {"message": {"content": json.dumps({"predictions": predictions})}}
            ]
        }

    imputed = impute_with_predictors(
        listings, cache, [ChatModel(MODEL_URL, "small", "PATH", post=mock_post)]
    )
    origins = index_by_key(
        imputed,
        "listing_id",
        "product_brand",
        "product_brand_origin",
        "product_subcategory_origin",
    )
    assert (origins[2], origins[3]) == (
        ("hosted", "prediction", "listing"),
        ("unbranded", "default", "listing"),
    )


def test_each_model_is_configured_with_every_api_key(spark, settings):
    settings(
        {
            imputation.MODEL_URL_SETTING: MODEL_URL,
            imputation.MODEL_NAMES_SETTING: "large, small",
            imputation.MODEL_KEYS_SETTING: "FIRST,SECOND",
        }
    )
    failover_order = [
        (model.model, model.key_variable)
        for model in imputation.configured_models(spark)
    ]
    assert failover_order == [
        ("large", "FIRST"),
        ("large", "SECOND"),
        ("small", "FIRST"),
        ("small", "SECOND"),
    ]


def test_uses_only_cache_when_no_model_is_configured(spark, data_dir):
    imputed = queries.impute_with_hosted_model(spark, data_dir).select(
        "listing_id", *gaps.TARGETS
    )
    assert_same_rows(imputed, queries.impute_from_cache(spark, data_dir))


@pytest.mark.parametrize(
    ("learn", "least"),
    [(queries.learn_category_from_name, 0.85), (queries.learn_brand_from_name, 0.7)],
)
def test_held_out_accuracy(spark, data_root, learn, least):
    held_out = [
        row[2:]
        for row in to_tuples(learn(spark, str(data_root / "sf0.1")))
        if row[1] == "test"
    ]
    correct_count = sum(actual == predicted for actual, predicted in held_out)
    assert (
        correct_count
        >= least * len(held_out)
        > max(Counter(actual for actual, _ in held_out).values())
    )


@pytest.mark.parametrize("learn", [learning.learn_categories, learning.learn_brands])
def test_every_unlabelled_product_gets_one_prediction(spark, data_dir, learn):
    rows = to_tuples(learn(staged_star(spark, data_dir).dim_product))
    assert len({row[0] for row in rows}) == len(rows)
    assert all(
        (split == "missing") == (actual is None) and predicted
        for _, split, actual, predicted in rows
    )


def test_learned_model_imputes_missing_labels_from_known_terms(spark, listings, cache):
    training_rows = [
        ("Zed cola", "drinks", "soda", "ZED"),
        ("حليب طازج", "dairy", None, "unbranded"),
        (None, "x", "x", "x"),
    ]
    products = make_dataframe(
        spark,
        ", ".join(f"{name} string" for name in ("product_name", *gaps.TARGETS)),
        training_rows,
    )
    imputed = index_by_key(
        imputation.impute_with_learned_model(listings, cache, products),
        "listing_id",
        *gaps.TARGETS,
    )
    cola_labels = ("drinks", "Stated", "zed")
    assert imputed == {
        0: cola_labels,
        1: cola_labels,
        2: ("dairy", "Stated", "unbranded"),
        3: ("unknown", "Stated", "unbranded"),
    }


def test_learned_model_replaces_only_defaults(spark, data_dir):
    learned = index_by_key(
        queries.impute_with_learned_model(spark, data_dir), "listing_id", *gaps.TARGETS
    )
    cached = index_by_key(
        queries.impute_from_cache(spark, data_dir), "listing_id", *gaps.TARGETS
    )
    assert learned.keys() == cached.keys()
    for listing_id, labels in cached.items():
        for before, after, default in zip(
            labels, learned[listing_id], gaps.DEFAULTS.values(), strict=True
        ):
            assert before in (after, default)


def test_predict_aggregates_votes_per_key_and_keeps_unmatched_rows(spark):
    term_weights = [("milk", "dairy", 2), ("drill", "tools", 3), ("cola", "drinks", 3)]
    model = make_dataframe(
        spark, "term string, predicted string, weight bigint", term_weights
    )
    names_by_key = {
        "repeated": ["milk", "milk", "drill"],
        None: ["milk", None],
        "tie": ["cola drill"],
    }
    names_by_key |= {"new": ["kettle"], "nameless": [None, ""]}
    df = make_dataframe(
        spark,
        "key string, name string",
        [(key, name) for key, names in names_by_key.items() for name in names],
    )
    expected = [
        ("repeated", "dairy"),
        (None, "dairy"),
        ("tie", "tools"),
        ("new", None),
        ("nameless", None),
    ]
    assert_same_rows(learning.predict(df, model), expected)


def test_predictions_ignore_case_and_held_out_labels(spark):
    products = [
        ("a1", "Acme milk", "dairy", " Acme"),
        ("a2", "Acme حليب", "dairy", "ACME"),
        ("a3", "Zed drill", "tools", "Zed"),
        ("01", "ZED DRILL", "only in test", "only in test"),
        ("f1", "zed drill", "n/a", "Unbranded"),
        ("f2", "حليب", None, "N A"),
        ("f3", None, "", None),
    ]
    schema = "product_sk string, product_name string, product_category string, product_brand string"
    df = make_dataframe(spark, schema, products)
    categories = index_by_key(
        learning.learn_categories(df), "product_sk", "predicted_category"
    )
    assert categories == {"01": "tools", "f1": "tools", "f2": "dairy", "f3": "dairy"}
    brands = index_by_key(learning.learn_brands(df), "product_sk", "predicted_brand")
    assert brands == {"01": "zed", "f1": "zed", "f2": "acme", "f3": "unbranded"}
    untrained = learning.learn_categories(df.where(~col("product_sk").startswith("a")))
    assert set(
        index_by_key(untrained, "product_sk", "predicted_category").values()
    ) == {None}
