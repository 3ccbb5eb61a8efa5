"""Entity resolution for listings: deduplication and grouping of variants into product families."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    concat_ws,
    count,
    count_distinct,
    isnotnull,
    isnull,
    lit,
    nullif,
    sha1,
    substring,
    to_json,
    when,
)

from shelfscope.functions.text import (
    replace_placeholder,
    null_to_empty,
    slug,
    trim_whitespace,
)
from shelfscope.functions.urls import query_parameter
from shelfscope.operators.catalog.attributes import (
    extract_memory_storage,
    match_known_brands,
)
from shelfscope.operators.catalog.titles import split_titles
from shelfscope.operators.cleaning.taxonomy import (
    Taxonomy,
    normalize_labels,
    resolve_taxonomy,
)
from shelfscope.operators.joins import detect_hot_keys, lookup_join
from shelfscope.sources.workspace import materialize

FAMILY_ID_LENGTH = 12

_IDENTITY_KEYS = ("_seller", "identity_kind", "_identity")


def _with_identity(listings: DataFrame) -> DataFrame:
    content_cols = [
        null_to_empty(name)
        for name in ("title", "product_current_price", "product_image_url")
    ]
    url_id = when(
        col("product_url").contains("id="), query_parameter("product_url", "id")
    )
    kind = (
        when(isnotnull("_id"), "id").when(isnotnull("_url"), "url").otherwise("content")
    )
    identity = coalesce("_id", "_url", to_json(array(*content_cols)), lit(""))
    parsed = listings.withColumns(
        {"_id": url_id, "_url": trim_whitespace(replace_placeholder("product_url"))}
    )
    return parsed.withColumns(
        {
            "_seller": null_to_empty("seller"),
            "identity_kind": kind,
            "_identity": identity,
        }
    )


def _swap_keys_with_nulls(keyed_listings: DataFrame) -> DataFrame:
    """Set the seller and URL to null where they equal their join key, and to the key where they are null.

    They nearly always equal the key, so this avoids shuffling the same value twice. Keys are never null, so applying
    the swap again restores the original rows exactly.
    """
    keys = {"seller": "_seller", "product_url": "_identity"}
    swapped = {
        name: when(isnull(name), col(key)).otherwise(nullif(name, key))
        for name, key in keys.items()
    }
    return keyed_listings.withColumns(swapped)


def dedup_by_identity(listings: DataFrame) -> DataFrame:
    """Flag the first listing per seller and product with ``is_kept``, and link every row to it via ``kept_listing_id``.

    ``identity_kind`` records the deduplication key used: the URL's ``id`` parameter, else the URL, else the content.
    """
    keyed_listings = _with_identity(listings)
    duplicate_groups = (
        keyed_listings.groupBy(*_IDENTITY_KEYS)
        .agg(F.min("listing_id").alias("_first"), count("*").alias("_listings"))
        .where(col("_listings") > 1)
    )
    first_id = coalesce("_first", "listing_id")
    dedup_cols = [
        first_id.alias("kept_listing_id"),
        (first_id == col("listing_id")).alias("is_kept"),
    ]
    hot_keys = detect_hot_keys(listings, _IDENTITY_KEYS, _with_identity)
    joined = lookup_join(
        _swap_keys_with_nulls(keyed_listings),
        duplicate_groups,
        _IDENTITY_KEYS,
        salt_by=["listing_id"],
        hot=hot_keys,
    )
    return _swap_keys_with_nulls(joined).select(
        *listings.columns, "identity_kind", *dedup_cols
    )


def product_families(listings: DataFrame, taxonomy: Taxonomy) -> DataFrame:
    """Assign each listing to a product family spanning colours and sellers, with its listing and seller counts.

    A family is keyed by brand, category, base name, RAM and storage. The slugs are materialized before they are
    aggregated and joined back, because they cost far more to recompute than to read.
    """
    enriched = (
        listings.transform(normalize_labels)
        .transform(resolve_taxonomy, taxonomy)
        .transform(match_known_brands, taxonomy)
        .transform(split_titles)
        .transform(extract_memory_storage)
    )
    family_key = concat_ws(
        " ",
        "brand",
        "product_category",
        "base_name",
        "ram_gb",
        F.round("storage_gb").cast("int"),
    )
    family_slug = coalesce(slug(family_key), lit("unknown")).alias("family_slug")
    members = materialize(
        enriched.select("listing_id", "seller", family_slug), "family-members"
    )
    family_counts = members.groupBy("family_slug").agg(
        count("*").alias("family_listings"),
        count_distinct("seller").alias("family_sellers"),
    )
    family_id = substring(sha1("family_slug"), 1, FAMILY_ID_LENGTH).alias("family_id")
    return lookup_join(
        members, family_counts, ["family_slug"], salt_by=["listing_id"]
    ).select(
        "listing_id", "family_slug", family_id, "family_listings", "family_sellers"
    )
