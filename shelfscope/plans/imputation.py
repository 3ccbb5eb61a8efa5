"""The imputation job: find cache misses, call the predictors, cache the predictions and fill missing values."""

import logging
from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession

from shelfscope.operators.imputation.answers import (
    BATCH_SIZE,
    MAX_CALLERS,
    predict_missing,
)
from shelfscope.operators.imputation.gaps import (
    as_cache_entries,
    cache_misses,
    impute_defaults,
    impute_from_cache,
)
from shelfscope.operators.imputation.learning import predict_from_products
from shelfscope.operators.imputation.predictors import ChatModel, Predictor
from shelfscope.sources.prediction_cache import PredictionCache
from shelfscope.sources.workspace import materialize

log = logging.getLogger(__name__)

MODEL_URL_SETTING = "spark.shelfscope.model.url"
MODEL_NAMES_SETTING = "spark.shelfscope.model.names"
MODEL_KEYS_SETTING = "spark.shelfscope.model.keyVariables"
MODEL_CALLERS_SETTING = "spark.shelfscope.model.maxCallers"


def impute_with_predictors(
    listings: DataFrame,
    cache: PredictionCache,
    predictors: Sequence[Predictor],
    *,
    skip_model: bool = False,
    batch_size: int = BATCH_SIZE,
    max_callers: int | None = None,
) -> DataFrame:
    """Impute missing categories and brands, trying the predictors in order for each uncached key.

    Predictions are cached before use, so neither evaluating the result nor the next run requests them again. Keys
    without a prediction are counted in the log, get the default value and are retried on the next run. With
    ``skip_model``, every missing value gets its default. ``max_callers`` limits concurrent calls and defaults to the
    value in the session config.
    """
    if skip_model:
        return impute_defaults(listings)
    if predictors:
        concurrency = max_callers or int(
            listings.sparkSession.conf.get(MODEL_CALLERS_SETTING, str(MAX_CALLERS))
        )
        misses = materialize(cache_misses(listings, cache.entries()), "cache-misses")
        predictions = cache.append(
            as_cache_entries(
                predict_missing(misses, predictors, batch_size, concurrency)
            )
        )
        unresolved_count = (miss_count := misses.count()) - predictions.count()
        log.log(
            logging.WARNING if unresolved_count else logging.INFO,
            "%d of %d keys stayed unanswered",
            unresolved_count,
            miss_count,
        )
    return impute_from_cache(listings, cache.entries())


def impute_with_learned_model(
    listings: DataFrame, cache: PredictionCache, products: DataFrame
) -> DataFrame:
    """Like :func:`impute_with_predictors`, but predict from labelled products, so no data leaves the cluster."""
    misses = materialize(cache_misses(listings, cache.entries()), "cache-misses")
    cache.append(as_cache_entries(predict_from_products(misses, products)))
    return impute_from_cache(listings, cache.entries())


def configured_models(spark: SparkSession) -> list[ChatModel]:
    """Return one hosted model per model name and API key in the session config, or an empty list if no URL is set.

    Model names and API key environment variables are configured as comma-separated lists.
    """
    url = spark.conf.get(MODEL_URL_SETTING, None)
    if not url:
        return []
    models, key_env_vars = (
        spark.conf.get(setting).split(",")
        for setting in (MODEL_NAMES_SETTING, MODEL_KEYS_SETTING)
    )
    return [
        ChatModel(url, model.strip(), env_var.strip())
        for model in models
        for env_var in key_env_vars
    ]
