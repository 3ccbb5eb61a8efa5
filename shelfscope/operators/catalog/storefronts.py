"""Flatten and categorize nested storefront feeds, where a product has multiple snapshots, collections and variants."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_join,
    coalesce,
    col,
    collect_list,
    concat,
    concat_ws,
    count,
    exists,
    get,
    isnotnull,
    isnull,
    length,
    lit,
    lower,
    max_by,
    min_by,
    posexplode,
    sort_array,
    struct,
    transform,
    when,
)

from shelfscope.functions.binding import make_struct
from shelfscope.functions.matching import first_matching_rule
from shelfscope.functions.numbers import amount, percent_off, format_plain_number
from shelfscope.functions.stock import IN_STOCK, OUT_OF_STOCK
from shelfscope.functions.text import (
    clean_or_null,
    clean_text,
    is_blank,
    matching_form,
    null_if_blank,
    replace,
)
from shelfscope.functions.urls import with_scheme
from shelfscope.operators.catalog.attributes import extract_memory_storage, gigabytes
from shelfscope.operators.cleaning.profiles import apply_seller_profiles, has_setting
from shelfscope.operators.cleaning.raw_listings import fetches_to_raw_listings
from shelfscope.operators.cleaning.taxonomy import Taxonomy
from shelfscope.operators.joins import lookup_join
from shelfscope.operators.phrases import label_by_phrase
from shelfscope.operators.relational import latest_per_key, union_all
from shelfscope.sources.workspace import materialize

PRODUCT_KEYS = ("feed", "handle")
RECENCY_COLUMNS = ("snapshot_id",)

# Collections that promote products rather than classify them.
MARKETING_HANDLES = (
    "all",
    "best-sellers",
    "new-releases",
    "newly-restocked",
    "featured",
    "top-deals",
    "deal-of-the-day",
    "under-500",
    "under-1000",
    "under-5000",
    "last-piece",
    "exclusive-products",
    "pre-order",
)


def _memberships(snapshots: DataFrame) -> DataFrame:
    """Return the latest row per product and collection, with null ``membership`` and ``title`` for no collection."""
    is_member = ~is_blank("collection.handle") & ~is_blank("collection.title")
    observations = snapshots.select(
        *PRODUCT_KEYS,
        when(is_member, col("collection.handle")).alias("membership"),
        when(is_member, col("collection.title")).alias("title"),
        "collection.products_count",
        "product_type",
        "snapshot_id",
    )
    return latest_per_key(observations, [*PRODUCT_KEYS, "membership"], RECENCY_COLUMNS)


def collection_memberships(snapshots: DataFrame) -> DataFrame:
    """Return one row per product and collection. Join to variants to list each variant under all its collections."""
    return (
        _memberships(snapshots)
        .where(isnotnull("membership"))
        .select(*PRODUCT_KEYS, col("title").alias("collection"))
    )


def _specificity() -> Column:
    """Build a sort key that ranks non-marketing collections first, then by ascending product count."""
    is_marketing = col("membership").isin(*MARKETING_HANDLES)
    return struct(
        is_marketing,
        isnull("products_count"),
        "products_count",
        length("title"),
        "title",
    )


def primary_collection(snapshots: DataFrame) -> DataFrame:
    """Aggregate each product's collections and select the most specific one as its ``category``.

    The smallest non-marketing collection is preferred; a product with no collection falls back to its product type.
    Snapshots are deduplicated per collection first, so the list of titles does not grow with the number of snapshots.
    """
    membership = col("membership")
    most_specific = min_by("title", when(membership.isNotNull(), _specificity()))
    return (
        _memberships(snapshots)
        .groupBy(*PRODUCT_KEYS)
        .agg(
            count(membership).cast("int").alias("collection_count"),
            array_join(sort_array(collect_list("title")), " | ").alias("collections"),
            coalesce(
                most_specific, null_if_blank(max_by("product_type", "snapshot_id"))
            ).alias("category"),
        )
    )


def _subcategories(
    products: DataFrame, snapshots: DataFrame, taxonomy: Taxonomy
) -> DataFrame:
    """Return each product's first matching label and its ``source``, checking tags, then collections, then text."""
    full_text = concat_ws(
        " ", clean_text("title"), transform("tags", clean_text), clean_text("body_html")
    )
    memberships = _memberships(snapshots).where(isnotnull("membership"))
    candidates_by_source = {
        "tag": products.select(
            *PRODUCT_KEYS, posexplode("tags").alias("place", "text")
        ),
        "collection": memberships.select(
            *PRODUCT_KEYS,
            _specificity().alias("specificity"),
            col("title").alias("text"),
        ),
        "text": products.select(*PRODUCT_KEYS, full_text.alias("text")),
    }
    candidates = union_all(
        df.withColumns(
            {
                "source": lit(source),
                "turn": lit(priority),
                "form": matching_form("text"),
            }
        )
        for priority, (source, df) in enumerate(candidates_by_source.items())
    )
    label = coalesce(
        "entry.subcategory", first_matching_rule("form", taxonomy.rules("subcategory"))
    )
    with_entries = taxonomy.look_up(candidates, "form", "entry", salt_by=PRODUCT_KEYS)
    labelled = with_entries.withColumn(
        "label", when(col("entry.is_brand"), None).otherwise(label)
    )
    sort_key = when(isnotnull("label"), struct("turn", "place", "specificity"))
    return labelled.groupBy(*PRODUCT_KEYS).agg(
        min_by(struct("label", "source"), sort_key).alias("found")
    )


def categories_from_tags(snapshots: DataFrame, taxonomy: Taxonomy) -> DataFrame:
    """Resolve each product's ``subcategory`` and its ``source``, and derive the canonical ``category`` from keywords.

    Shops classify primarily by tag, so tags take precedence, followed by collections (most specific first) and then
    text. If none match the taxonomy, the shop's primary collection is used, with ``fallback`` as the source.
    """
    products = latest_per_key(
        snapshots.select(*PRODUCT_KEYS, "snapshot_id", "title", "tags", "body_html"),
        PRODUCT_KEYS,
        RECENCY_COLUMNS,
    )
    shop_categories = primary_collection(snapshots).select(
        *PRODUCT_KEYS, col("category").alias("own")
    )
    fallback = make_struct(
        label=col("own"), source=when(isnull("own"), "none").otherwise("fallback")
    )
    resolved = coalesce("found", fallback)
    matches = _subcategories(products, snapshots, taxonomy)
    joined = products.join(shop_categories, list(PRODUCT_KEYS)).join(
        matches, list(PRODUCT_KEYS), "left"
    )
    materialized = materialize(
        joined.select(
            *PRODUCT_KEYS,
            resolved.label.alias("subcategory"),
            resolved.source.alias("source"),
            "tags",
        ),
        "labels",
    )
    search_text = replace(lower(concat_ws(" ", "subcategory", "tags")), " ", "-")
    return label_by_phrase(
        materialized,
        PRODUCT_KEYS,
        [search_text],
        taxonomy.phrases("category_keyword"),
        "category",
    ).drop("tags")


def _with_product_attributes(products: DataFrame, profiles: DataFrame) -> DataFrame:
    has_out_of_stock_tag = exists(
        "tags", lambda tag: tag.rlike("(?i)out-of-stock|out of stock")
    )
    return apply_seller_profiles(products, profiles, "feed").withColumns(
        {
            "product_title": clean_or_null("title"),
            "brand": clean_or_null("vendor"),
            "product_url": concat("shop_url", lit("/products/"), "handle"),
            "product_image": get(F.filter("images", lambda image: ~is_blank(image)), 0),
            "tagged_out": coalesce(has_out_of_stock_tag, lit(False)),
            "price_divisor": when(has_setting("minor_units"), 100).otherwise(1),
        }
    )


def _variants(
    products: DataFrame,
    profiles: DataFrame,
    *extra_columns: str,
    first_only: bool = False,
) -> DataFrame:
    variants = F.slice("variants", 1, 1) if first_only else col("variants")
    current_price = col("current_price")
    compare_at_price = col("compare_at")
    old_price = when(compare_at_price > current_price, compare_at_price)
    variant_suffix = when(
        lower("variant_title") != "default title", col("variant_title")
    )
    rejection_reason = (
        when(isnull("product_title"), "no title")
        .when(current_price.isNull() | (current_price <= 0), "no price")
        .when(isnull("image_url"), "no image")
    )
    return (
        _with_product_attributes(products, profiles)
        .select("*", posexplode(variants).alias("variant_index", "variant"))
        .withColumns(
            {
                "variant_title": clean_or_null("variant.title"),
                "current_price": amount("variant.price") / col("price_divisor"),
                "compare_at": amount("variant.compare_at_price") / col("price_divisor"),
                "image_url": with_scheme(
                    coalesce(null_if_blank("variant.featured_image"), "product_image")
                ),
            }
        )
        .select(
            *PRODUCT_KEYS,
            "variant_index",
            concat_ws(" - ", "product_title", variant_suffix).alias("title"),
            "brand",
            current_price,
            old_price.alias("old_price"),
            percent_off(current_price, old_price).alias("discount_percent"),
            concat_ws("?variant=", "product_url", "variant.id").alias("url"),
            "image_url",
            when(col("variant.available") & ~col("tagged_out"), IN_STOCK)
            .otherwise(OUT_OF_STOCK)
            .alias("availability"),
            *extra_columns,
            rejection_reason.alias("problem"),
        )
    )


def explode_variants(
    snapshots: DataFrame, profiles: DataFrame, *, first_only: bool = False
) -> DataFrame:
    """Explode each product's latest snapshot into one listing per variant, or just the first if ``first_only``.

    Variants inherit the product's title, image and brand. ``problem`` holds the rejection reason for invalid variants.
    """
    projected = snapshots.select(
        *PRODUCT_KEYS,
        "snapshot_id",
        "shop_url",
        "title",
        "vendor",
        "tags",
        "images",
        "variants",
    )
    products = lookup_join(
        latest_per_key(projected, PRODUCT_KEYS, RECENCY_COLUMNS),
        primary_collection(snapshots),
        PRODUCT_KEYS,
    )
    return _variants(products, profiles, "category", first_only=first_only)


def observed_variants(snapshots: DataFrame, profiles: DataFrame) -> DataFrame:
    """Like :func:`explode_variants`, but for every snapshot and with ``snapshot_id``, ``fetched_at`` and ``grams``."""
    return _variants(snapshots, profiles, "snapshot_id", "fetched_at", "variant.grams")


def variants_as_raw_listings(variants: DataFrame, categories: DataFrame) -> DataFrame:
    """Join :func:`observed_variants` to :func:`categories_from_tags` and convert to raw listings for cleaning.

    ``variants`` must have a ``listing_id`` column.
    """
    fields = {
        "title": col("title"),
        "product_seller": col("feed"),
        **{
            f"product_{name}": format_plain_number(name)
            for name in ("current_price", "old_price")
        },
        **{
            f"product_{name}": col(name)
            for name in ("url", "image_url", "availability", "brand")
        },
        **{f"product_{name}": col(name) for name in ("category", "subcategory")},
        **{f"product_{name}": gigabytes(f"{name}_gb") for name in ("ram", "storage")},
        "product_weight": when(col("grams") > 0, concat("grams", lit(" g"))),
    }
    labelled = lookup_join(variants, categories, PRODUCT_KEYS, salt_by=["listing_id"])
    return fetches_to_raw_listings(extract_memory_storage(labelled), fields)
