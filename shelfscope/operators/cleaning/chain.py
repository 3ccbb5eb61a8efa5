"""End-to-end cleaning pipeline from raw listings to staging rows, built as a single query plan for all sellers."""

from collections.abc import Callable
from dataclasses import dataclass, replace
from datetime import datetime
from typing import Self

from pyspark.sql import DataFrame

from shelfscope.functions.text import replace_placeholder
from shelfscope.market import DEFAULT_MARKET, Market
from shelfscope.operators.cleaning import calendar, defaults, prices, taxonomy
from shelfscope.operators.cleaning.dedup import (
    BATCH_DEDUP_KEYS,
    RECENCY_ORDER,
    dedup_listings,
    filter_known_feeds,
)
from shelfscope.operators.cleaning.measures import extract_measure
from shelfscope.operators.cleaning.profiles import apply_seller_profiles
from shelfscope.operators.cleaning.taxonomy import (
    Taxonomy,
    normalize_labels,
    resolve_brand,
    resolve_taxonomy,
)
from shelfscope.operators.imputation.gaps import TARGETS, impute_defaults
from shelfscope.schemas import STAGING_COLUMNS

_DEDUP_SETTINGS_COLUMN = "`feed|dedup_key|source_zone`"


@dataclass(frozen=True)
class CleaningRules:
    """Configuration and reference data for the cleaning pipeline.

    Attributes:
        profiles: Settings per feed.
        taxonomy: Aliases and rules for categories and brands.
        holidays: The holiday calendar.
        as_of: The run timestamp, which replaces invalid and future event times. Long-running streams must pass None
            to use the time of each micro-batch.
        impute: Fills categories and brands that no rule resolved. The default does not call a model.
        market: The local time zone and delivery platform.
        normalize: Adds the normalized labels used for matching; see ``normalize_labels`` for options.
    """

    profiles: DataFrame
    taxonomy: Taxonomy
    holidays: DataFrame
    as_of: datetime | None
    impute: Callable[[DataFrame], DataFrame] = impute_defaults
    market: Market = DEFAULT_MARKET
    normalize: Callable[[DataFrame], DataFrame] = normalize_labels

    def without_model(self) -> Self:
        """Return a copy that imputes unresolved values with defaults only."""
        return replace(self, impute=impute_defaults)


def clean_listings(raw_listings: DataFrame, rules: CleaningRules) -> DataFrame:
    """Clean raw listings, returning the deduplication key and ordering columns followed by the staging columns.

    Deduplication is the pipeline's only shuffle. It runs first so that only narrow raw rows are shuffled and no text
    is parsed for rows that would be dropped.
    """
    deduplicated = (
        filter_known_feeds(raw_listings)
        .transform(
            apply_seller_profiles,
            rules.profiles.select(rules.profiles.colRegex(_DEDUP_SETTINGS_COLUMN)),
        )
        .transform(calendar.with_event_time, rules.as_of)
        .drop("name", "product_unit", "scraping_time", "source_zone")
        .transform(dedup_listings)
    )
    labelled = (
        deduplicated.transform(rules.normalize)
        .transform(resolve_taxonomy, rules.taxonomy)
        .transform(apply_seller_profiles, rules.profiles)
        .transform(resolve_brand, rules.taxonomy)
        .transform(rules.impute)
        .withColumns({target: replace_placeholder(target) for target in TARGETS})
    )
    return (
        labelled.transform(prices.repair_prices)
        .transform(prices.derive_discount)
        .transform(prices.derive_availability)
        .transform(extract_measure)
        .transform(defaults.name_sellers, rules.market)
        .transform(defaults.fill_defaults)
        .transform(defaults.flag_attribute_presence)
        .transform(calendar.with_local_time, rules.market)
        .transform(calendar.calendar_features)
        .transform(calendar.holiday_features, rules.holidays)
        .transform(calendar.clock_features)
        .selectExpr(*BATCH_DEDUP_KEYS, *RECENCY_ORDER, *STAGING_COLUMNS)
    )
