"""Queries that impute missing categories and brands and maintain the prediction cache."""

import logging
from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession

from shelfscope.operators.imputation import answers, gaps, learning
from shelfscope.operators.imputation.predictors import (
    Predictor,
    unavailable_predictor,
    word_predictor,
)
from shelfscope.plans import imputation
from shelfscope.queries.inputs import read_table_parallel, staged_star
from shelfscope.sources.prediction_cache import PredictionCache
from shelfscope.sources.rejects import quarantine_invalid_rows
from shelfscope.sources.tables import read_table
from shelfscope.sources.workspace import new_folder

log = logging.getLogger(__name__)

_ORIGIN_COLUMNS = tuple(f"{target}_origin" for target in gaps.TARGETS)


def _listings(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table_parallel(spark, data_dir, "raw_listings")


def _read_cache_entries(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "prediction_cache")


def _copy_cache(spark: SparkSession, data_dir: str) -> PredictionCache:
    cache = PredictionCache(spark, new_folder(spark, "prediction-cache"))
    cache.seed(_read_cache_entries(spark, data_dir))
    return cache


def prediction_keys(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each listing's cache keys, normalized across spellings and pack sizes of the same product."""
    return gaps.prediction_keys(_listings(spark, data_dir)).select(
        "listing_id", "name_key", "classification_key"
    )


def prediction_cache_misses(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the cache misses that need a model call, with the number of affected listings per key."""
    return gaps.cache_misses(
        _listings(spark, data_dir), _read_cache_entries(spark, data_dir)
    )


def impute_from_cache(spark: SparkSession, data_dir: str) -> DataFrame:
    """Impute missing category, subcategory and brand values from the cache, falling back to defaults."""
    imputed = gaps.impute_from_cache(
        _listings(spark, data_dir), _read_cache_entries(spark, data_dir)
    )
    return imputed.select("listing_id", *gaps.TARGETS)


def impute_with_predictors(spark: SparkSession, data_dir: str) -> DataFrame:
    """Dry-run the full imputation job, failing over from an unavailable model to an offline heuristic."""
    predictors = [unavailable_predictor, word_predictor]
    imputed = imputation.impute_with_predictors(
        _listings(spark, data_dir), _copy_cache(spark, data_dir), predictors
    )
    return imputed.select("listing_id", *gaps.TARGETS)


def impute_with_hosted_model(
    spark: SparkSession, data_dir: str, models: Sequence[Predictor] = ()
) -> DataFrame:
    """Return each listing's imputed labels and their origin, using the given models or those in the session config.

    If no models are given and ``spark.shelfscope.model.url`` is unset, no requests are sent and only cached
    predictions and defaults are used.
    """
    models = models or imputation.configured_models(spark)
    if not models:
        log.warning("%s is not set, so no model is asked", imputation.MODEL_URL_SETTING)
    imputed = imputation.impute_with_predictors(
        _listings(spark, data_dir), _copy_cache(spark, data_dir), models
    )
    return imputed.select("listing_id", *gaps.TARGETS, *_ORIGIN_COLUMNS)


def impute_with_learned_model(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return imputed labels and their origin, resolving cache misses with a model trained on warehouse products."""
    cache = _copy_cache(spark, data_dir)
    products = staged_star(spark, data_dir).dim_product
    imputed = imputation.impute_with_learned_model(
        _listings(spark, data_dir), cache, products
    )
    return imputed.select("listing_id", *gaps.TARGETS, *_ORIGIN_COLUMNS)


def store_model_replies(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parse landed model responses and append their predictions to a cache. Malformed responses are quarantined."""
    folder = new_folder(spark, "model-replies")
    parsed = answers.parse_model_replies(
        read_table_parallel(spark, data_dir, "landed_payloads")
    )
    predictions = quarantine_invalid_rows(
        parsed, f"{folder}/parsed", "unreadable replies"
    ).accepted
    appended = PredictionCache(spark, f"{folder}/cache").append(
        predictions, order=["fetch_id", "answer_index"]
    )
    return appended.select(*predictions.columns)


def compact_prediction_cache(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compact a copy of the cache, keeping only the latest entry per key."""
    return (
        _copy_cache(spark, data_dir)
        .compact()
        .select("target_field", "input_key", "entry_id", "predicted_value")
    )


def learn_category_from_name(spark: SparkSession, data_dir: str) -> DataFrame:
    """Train on labelled product names and predict categories for unlabelled products and a held-out test set."""
    return learning.learn_categories(staged_star(spark, data_dir).dim_product)


def learn_brand_from_name(spark: SparkSession, data_dir: str) -> DataFrame:
    """Train on labelled product names and predict brands for unbranded products and a held-out test set."""
    return learning.learn_brands(staged_star(spark, data_dir).dim_product)
