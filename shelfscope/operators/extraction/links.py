"""Extract links from saved pages and compute each page's crawl depth from its site's home page."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_distinct,
    array_max,
    col,
    explode,
    explode_outer,
    isnotnull,
    lit,
    transform,
    when,
)

from shelfscope.functions.binding import ColumnOrName, as_column, bind
from shelfscope.functions.markup import Selector
from shelfscope.functions.urls import (
    normalized_host,
    canonical_url,
    url_path,
    query_parameter,
    resolve_link,
)
from shelfscope.operators.extraction.fetches import filter_successful_fetches
from shelfscope.operators.graphs import shortest_depths
from shelfscope.operators.joins import lookup_join
from shelfscope.sources.workspace import materialize


def page_number(url: ColumnOrName) -> Column:
    """Return the URL's ``page`` query parameter as an integer, or null."""
    return when(
        as_column(url).contains("page="),
        query_parameter(url, "page", "[0-9]{1,9}").cast("int"),
    )


def link_type(url: ColumnOrName) -> Column:
    """Classify a URL as ``pagination``, ``product``, ``category`` or ``other``."""
    return (
        when(page_number(url).isNotNull(), "pagination")
        .when(url_path(url).contains("/products/"), "product")
        .when(url_path(url).contains("/collections/"), "category")
        .otherwise("other")
    )


def same_site_links(body: ColumnOrName, page_url: ColumnOrName) -> Column:
    """Extract a page's same-host links as distinct canonical URLs."""
    hrefs = array_distinct(Selector("a").attributes(body, "href"))
    links = array_distinct(transform(hrefs, lambda href: resolve_link(href, page_url)))
    return bind(
        normalized_host(page_url),
        lambda host: F.filter(links, lambda link: normalized_host(link) == host),
    )


def page_links(pages: DataFrame) -> DataFrame:
    """Return one row per page and distinct same-site link, with the highest page number that the page links to."""
    highest_page = array_max(transform("_links", page_number))
    return (
        pages.withColumn("_links", same_site_links("body", "url"))
        .withColumn("highest_page", highest_page)
        .select(
            "fetch_id",
            "feed",
            "highest_page",
            explode_outer("_links").alias("link_url"),
        )
        .where(isnotnull("link_url"))
        .select(
            "fetch_id",
            "feed",
            "link_url",
            link_type("link_url").alias("link_type"),
            page_number("link_url").alias("page_number"),
            "highest_page",
        )
    )


def crawl_depths(payloads: DataFrame) -> DataFrame:
    """Compute the minimum depth of each category, pagination and product URL reachable from its feed's home page.

    ``landed`` indicates whether the URL was fetched successfully.
    """
    crawlable_links = F.filter(
        same_site_links("body", "url"), lambda link: link_type(link) != "other"
    )
    links = when(col("kind") == "category_page", crawlable_links).alias("links")
    pages = materialize(
        filter_successful_fetches(payloads).select(
            "feed", canonical_url("url").alias("node"), links
        ),
        "links",
    )
    home_pages = pages.where(
        isnotnull("links") & col("node").rlike(r"\Ahttps://[^/]+/\z")
    )
    edges = pages.select("feed", "node", explode("links").alias("target"))
    fetched_urls = (
        pages.select("feed", "node").distinct().withColumn("landed", lit(True))
    )
    return lookup_join(
        shortest_depths(home_pages, edges), fetched_urls, ["feed", "node"]
    ).select(
        "feed",
        col("node").alias("url"),
        "depth",
        when(col("depth") == 0, "home").otherwise(link_type("node")).alias("link_type"),
        isnotnull("landed").alias("landed"),
    )
