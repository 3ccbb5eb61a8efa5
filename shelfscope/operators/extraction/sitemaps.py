"""Extract URLs from robots.txt files and sitemaps, and resolve the sitemaps reachable from them."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count_distinct,
    inline,
    inline_outer,
    isnotnull,
    lit,
    transform,
    when,
)

from shelfscope.functions.binding import bind, first_per_key, make_struct
from shelfscope.functions.markup import Selector
from shelfscope.functions.text import (
    extract_all,
    null_if_empty,
    replace,
    trim_whitespace,
)
from shelfscope.operators.extraction.fetches import filter_successful_fetches
from shelfscope.operators.graphs import shortest_depths
from shelfscope.operators.joins import lookup_join
from shelfscope.sources.workspace import materialize


def _name(text: Column) -> Column:
    return null_if_empty(replace(trim_whitespace(text), "&amp;", "&"))


def _parse_robots_entry(line: Column, position: Column) -> Column:
    return make_struct(
        entry_url=_name(line),
        position=position,
        entry_type=lit("sitemap"),
        image_url=lit(None),
    )


def _parse_sitemap_entry(element: Column, position: Column) -> Column:
    def build_entry(url: Column) -> Column:
        entry_type = (
            when(element.startswith("<sitemap"), "sitemap")
            .when(url.contains("/products/"), "product")
            .when(url.contains("/collections/"), "collection")
            .otherwise("other")
        )
        image_url = _name(Selector("image:loc").content(element))
        return make_struct(
            entry_url=url, position=position, entry_type=entry_type, image_url=image_url
        )

    return bind(_name(Selector("loc").content(element)), build_entry)


def _distinct_entries() -> Column:
    robots_entries = transform(
        extract_all("body", "(?imd)^sitemap:(.*)", 1), _parse_robots_entry
    )
    xml_entries = transform(
        Selector(("sitemap", "url")).elements("body"), _parse_sitemap_entry
    )
    entries = when(col("kind") == "robots", robots_entries).otherwise(xml_entries)
    return first_per_key(
        F.filter(entries, lambda entry: entry["entry_url"].isNotNull()), "entry_url"
    )


def sitemap_entries(payloads: DataFrame) -> DataFrame:
    """Return one row per distinct URL in each fetched robots.txt file or sitemap."""
    entries = filter_successful_fetches(payloads, "robots", "sitemap").select(
        "fetch_id", "feed", inline(_distinct_entries())
    )
    return entries.select("fetch_id", "entry_url", "feed", "entry_type", "image_url")


def sitemap_closure(payloads: DataFrame) -> DataFrame:
    """Return every sitemap reachable from a feed's robots.txt files, with its depth, fetch status and product count."""
    files = filter_successful_fetches(payloads, "robots", "sitemap")
    entries = files.select(
        "feed", "kind", col("url").alias("node"), inline_outer(_distinct_entries())
    )
    entries = materialize(entries.drop("position", "image_url"), "sitemap-entries")
    is_robots = col("kind") == "robots"
    entry_type = col("entry_type")
    entry_url = col("entry_url")
    root_sitemaps = entries.where(is_robots & entry_url.isNotNull()).select(
        "feed", entry_url.alias("node")
    )
    edges = entries.where(~is_robots & (entry_type == "sitemap")).select(
        "feed", "node", entry_url.alias("target")
    )
    product_count = count_distinct(when(entry_type == "product", entry_url)).alias(
        "product_urls"
    )
    fetched_sitemaps = (
        entries.where(~is_robots).groupBy("feed", "node").agg(product_count)
    )
    return lookup_join(
        shortest_depths(root_sitemaps, edges), fetched_sitemaps, ["feed", "node"]
    ).select(
        "feed",
        col("node").alias("sitemap_url"),
        (col("depth") + 1).alias("depth"),
        isnotnull("product_urls").alias("landed"),
        coalesce("product_urls", lit(0)).alias("product_urls"),
    )
