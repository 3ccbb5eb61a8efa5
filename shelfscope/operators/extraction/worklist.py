"""Track discovered, completed and pending URLs in the crawl worklist."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_size,
    bool_or,
    coalesce,
    col,
    concat_ws,
    count,
    count_if,
    isnotnull,
    lit,
    max_by,
    min_by,
    struct,
    substring_index,
    when,
)

from shelfscope.functions.text import null_if_blank, null_to_empty
from shelfscope.functions.urls import canonical_url
from shelfscope.operators.extraction.fetches import (
    filter_successful_fetches,
    is_successful_fetch,
)
from shelfscope.operators.extraction.links import page_links
from shelfscope.operators.extraction.sitemaps import sitemap_entries
from shelfscope.operators.joins import lookup_join
from shelfscope.operators.relational import (
    filter_without_pushdown,
    latest_per_key,
    union_all,
)

URL_KEY = ["feed", "url"]


def discover_product_urls(payloads: DataFrame, log: DataFrame) -> DataFrame:
    """Return each feed's canonical product URLs, without query strings, from sitemaps, category pages and the log."""
    sitemap_urls = sitemap_entries(payloads).where(col("entry_type") == "product")
    product_links = page_links(
        filter_successful_fetches(payloads, "category_page")
    ).where(col("link_type") == "product")
    logged_urls = log.where(col("url").contains("/products/"))
    sources = {
        "category_page": product_links.select("feed", col("link_url").alias("url")),
        "sitemap": sitemap_urls.select("feed", col("entry_url").alias("url")),
        "worklist": logged_urls.select(
            "feed", "url", "entry_id", null_if_blank("category").alias("category")
        ),
    }
    all_urls = union_all(
        df.withColumn("source", lit(name)) for name, df in sources.items()
    )
    normalized_urls = all_urls.withColumn(
        "url", substring_index(canonical_url("url"), "?", 1)
    )
    source_labels = [
        when(bool_or(col("source") == name), name) for name in sorted(sources)
    ]
    return (
        filter_without_pushdown(normalized_urls, isnotnull("url"))
        .groupBy(*URL_KEY)
        .agg(
            concat_ws("+", *source_labels).alias("sources"),
            count("*").alias("sightings"),
            min_by("category", when(isnotnull("category"), col("entry_id"))).alias(
                "category"
            ),
        )
    )


def merge_worklist(log: DataFrame, existing: DataFrame | None = None) -> DataFrame:
    """Merge log entries chronologically into one row per URL, upserting into the existing worklist if given.

    Each field takes its latest non-null value, except that ``pending`` never overwrites ``done``. A URL is therefore
    done exactly when its latest non-pending status is ``done``, so the merge can be an aggregation that hot URLs
    cannot skew.
    """
    entries = log.withColumns({"is_new": lit(True), "writes": lit(1).cast("long")})
    if existing is not None:
        existing_entries = existing.withColumnRenamed(
            "last_logged_at", "logged_at"
        ).withColumn("is_new", lit(False))
        entries = union_all([entries, existing_entries])

    def latest_value(name: str, condition: Column | None = None) -> Column:
        is_eligible = isnotnull(name) if condition is None else condition
        return max_by(
            name, when(is_eligible, struct("is_new", "logged_at", "entry_id"))
        )

    is_done = latest_value("status", col("status") != "pending") == "done"
    return entries.groupBy(*URL_KEY).agg(
        latest_value("category").alias("category"),
        when(is_done, "done")
        .otherwise(coalesce(latest_value("status"), lit("pending")))
        .alias("status"),
        latest_value("error").alias("error"),
        latest_value("source").alias("source"),
        F.sum("writes").alias("writes"),
        F.max("logged_at").alias("last_logged_at"),
    )


def pending_urls(log: DataFrame, payloads: DataFrame) -> DataFrame:
    """Return the logged URLs with no successful fetch, per planned category, regardless of their logged status."""
    planned = log.groupBy(*URL_KEY, null_to_empty("category").alias("category")).agg(
        F.min("logged_at").alias("first_logged_at")
    )
    fetch_stats = payloads.groupBy(*URL_KEY).agg(
        count("*").alias("fetches"), bool_or(is_successful_fetch()).alias("landed")
    )
    return (
        lookup_join(planned, fetch_stats, URL_KEY)
        .where(~col("landed").eqNullSafe(True))
        .select(*planned.columns, coalesce("fetches", lit(0)).alias("failed_fetches"))
    )


def collection_audit(
    log: DataFrame, payloads: DataFrame, snapshots: DataFrame
) -> DataFrame:
    """Summarize URL, fetch, snapshot, product and variant counts per feed."""
    status = col("status")
    variant_counts = snapshots.select(
        "feed", "handle", "snapshot_id", array_size("variants").alias("variants")
    )
    products = latest_per_key(
        variant_counts,
        ["feed", "handle"],
        ["snapshot_id"],
        count("*").alias("snapshots"),
    )
    urls_by_feed = merge_worklist(log).groupBy("feed")
    counts = union_all(
        [
            urls_by_feed.agg(
                count("*").alias("discovered_urls"),
                count_if(status == "done").alias("done_urls"),
                count_if(status == "error").alias("failed_urls"),
            ),
            payloads.groupBy("feed").agg(
                count("*").alias("fetches"),
                count_if(is_successful_fetch()).alias("good_fetches"),
            ),
            products.groupBy("feed").agg(
                F.sum("snapshots").alias("snapshots"),
                count("*").alias("products"),
                F.sum("variants").alias("variants"),
                count_if(col("variants") > 1).alias("multi_variant_products"),
            ),
        ]
    )
    totals = [
        coalesce(F.sum(name), lit(0)).alias(name)
        for name in counts.columns
        if name != "feed"
    ]
    return counts.groupBy("feed").agg(*totals)
