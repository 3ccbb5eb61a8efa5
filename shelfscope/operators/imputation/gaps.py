"""Find listings with a missing category, subcategory or brand, and impute those values from cached predictions."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    count,
    inline,
    isnotnull,
    isnull,
    lit,
    max_by,
    when,
)

from shelfscope.functions.binding import ColumnOrName, bind, make_struct
from shelfscope.functions.text import replace_placeholder, null_to_empty
from shelfscope.functions.title_keys import classification_key, name_key
from shelfscope.operators.joins import detect_hot_keys, lookup_join
from shelfscope.operators.relational import union_all

BRAND = "product_brand"
CATEGORY_LEVELS = ("product_category", "product_subcategory")
TARGETS = (*CATEGORY_LEVELS, BRAND)
DEFAULTS = {**dict.fromkeys(CATEGORY_LEVELS, "unknown"), BRAND: "unbranded"}

_TARGETS_BY_KEY = {"_category_key": CATEGORY_LEVELS, "_brand_key": (BRAND,)}


def prediction_keys(listings: DataFrame) -> DataFrame:
    """Add the cache keys derived from the title: ``name_key`` for brands and ``classification_key`` for categories."""
    with_name_key = listings.withColumn("name_key", name_key("title"))
    return with_name_key.withColumn(
        "classification_key", classification_key("name_key")
    )


def cache_key(text: ColumnOrName) -> Column:
    """Build the cache key for the row's ``target_field`` from a title or a previously stored key.

    The result is non-nullable, so joins on it do not evaluate it a second time for a null check.
    """
    is_brand = col("target_field") == BRAND
    return null_to_empty(
        bind(
            name_key(text),
            lambda key: when(is_brand, key).otherwise(classification_key(key)),
        )
    )


def impute_defaults(listings: DataFrame) -> DataFrame:
    """Fill missing values with their defaults, for runs that skip the model."""
    return listings.withColumns(
        {
            target: replace_placeholder(target, default)
            for target, default in DEFAULTS.items()
        }
    )


def _with_cache_keys(listings: DataFrame) -> DataFrame:
    """Replace placeholders with nulls and add the cache keys, computing them only for listings that need them."""
    is_category_missing = isnull(CATEGORY_LEVELS[0]) | isnull(CATEGORY_LEVELS[1])
    is_brand_missing = isnull(BRAND)
    name = col("_name")
    keys = {
        "_category_key": when(
            is_category_missing & (name != ""), classification_key(name)
        ),
        "_brand_key": when(is_brand_missing & (name != ""), name),
    }
    return (
        listings.withColumns(
            {target: replace_placeholder(target) for target in TARGETS}
        )
        .withColumn(
            "_name", when(is_category_missing | is_brand_missing, name_key("title"))
        )
        .withColumns(keys)
        .drop("_name")
    )


def _explode_missing_values(listings: DataFrame) -> DataFrame:
    """Return one ``(target_field, cache_key, title)`` row per missing value that has a cache key."""
    key_structs = [
        make_struct(target_field=lit(target), cache_key=when(isnull(target), col(key)))
        for key, targets in _TARGETS_BY_KEY.items()
        for target in targets
    ]
    return (
        _with_cache_keys(listings)
        .select(inline(array(*key_structs)), "title")
        .where(isnotnull("cache_key"))
    )


def cache_misses(listings: DataFrame, cache: DataFrame) -> DataFrame:
    """Return the keys with no cached prediction, each with its ``listings`` count and a sample ``product_name``."""
    cached = cache.select(
        "target_field", cache_key("input_key").alias("cache_key"), "entry_id"
    )
    return (
        union_all([_explode_missing_values(listings), cached])
        .groupBy("cache_key", "target_field")
        .agg(
            count("title").alias("listings"),
            F.min("title").alias("product_name"),
            F.max("entry_id").alias("entry"),
        )
        .where(isnull("entry"))
        .select("target_field", "cache_key", "listings", "product_name")
    )


def as_cache_entries(predictions: DataFrame) -> DataFrame:
    """Convert :func:`cache_misses` rows that have a ``predicted_value`` to the cache schema.

    Cached keys are normalized again on read. In the rare case where that would change a key, its title is stored instead.
    """
    key = col("cache_key")
    input_key = when(cache_key(key) == key, key).otherwise(col("product_name"))
    return predictions.select(
        "target_field", input_key.alias("input_key"), "predicted_value"
    )


def _get_latest_predictions(cache: DataFrame, key_column: str) -> DataFrame:
    """Return one row per cache key with the latest prediction for each target that uses ``key_column``."""
    targets = _TARGETS_BY_KEY[key_column]
    target_field = col("target_field")
    entries = cache.where(target_field.isin(*targets)).withColumn(
        key_column, cache_key("input_key")
    )
    latest_values = [
        max_by("predicted_value", when(target_field == target, col("entry_id"))).alias(
            f"_cached_{target}"
        )
        for target in targets
    ]
    return entries.groupBy(key_column).agg(*latest_values)


def impute_from_cache(listings: DataFrame, cache: DataFrame) -> DataFrame:
    """Fill each missing value with the latest cached prediction, falling back to the default.

    ``<target>_origin`` records the source of each value: ``listing``, ``prediction`` or ``default``.
    """
    df = _with_cache_keys(listings)
    hot_keys = detect_hot_keys(listings, ["cache_key"], derive=_explode_missing_values)
    for key in _TARGETS_BY_KEY:
        df = lookup_join(
            df,
            _get_latest_predictions(cache, key),
            [key],
            salt_by=["listing_id"],
            hot=hot_keys,
        )
    imputed_columns = {}
    for target, default in DEFAULTS.items():
        cached = f"_cached_{target}"
        origin = (
            when(isnotnull(target), "listing")
            .when(isnotnull(cached), "prediction")
            .otherwise("default")
        )
        imputed_columns |= {
            target: coalesce(target, cached, lit(default)),
            f"{target}_origin": origin,
        }
    return df.withColumns(imputed_columns).drop(
        *_TARGETS_BY_KEY, *(f"_cached_{target}" for target in TARGETS)
    )
