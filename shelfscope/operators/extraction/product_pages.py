"""Extract product details from saved product pages.

The ``with_`` functions add columns to a DataFrame with ``body`` and ``url`` columns. They are narrow transformations,
so any combination scans each page once and only the small extracted values are shuffled downstream.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_join,
    array_max,
    array_min,
    btrim,
    coalesce,
    col,
    get,
    inline,
    isnull,
    lit,
    lower,
    size,
    transform,
    try_element_at,
    when,
)

from shelfscope.functions.binding import ColumnOrName, bind, first_per_key, make_struct
from shelfscope.functions.markup import Selector, meta_content, meta_tags
from shelfscope.functions.numbers import amount, percent_off
from shelfscope.functions.stock import OUT_OF_STOCK, stock_status
from shelfscope.functions.text import (
    any_of,
    clean_or_null,
    clean_text,
    extract,
    null_if_blank,
    null_if_empty,
    replace,
)
from shelfscope.functions.urls import absolute_url, url_path, url_origin
from shelfscope.operators.cleaning.taxonomy import Taxonomy
from shelfscope.operators.extraction.fetches import filter_successful_fetches
from shelfscope.operators.extraction.linked_data import linked_products
from shelfscope.operators.joins import lookup_join
from shelfscope.operators.phrases import label_by_phrase
from shelfscope.operators.relational import latest_per_key

# Maps each metadata column to its source meta tag.
PRODUCT_META_TAGS = {
    "brand": "product:brand",
    "price_text": "product:price:amount",
    "sale_price_text": "product:sale_price:amount",
    "availability_text": "product:availability",
}
METADATA_COLUMNS = ("title", "heading", *PRODUCT_META_TAGS, "image_url")

# Breadcrumbs containing these words refer to promotions, not categories.
PROMOTION_WORDS = (
    "offer",
    "sale",
    "save",
    "less than",
    "end of year",
    "mother",
    "eid",
    "summer",
    "ramadan",
    "school",
)


def filter_product_pages(payloads: DataFrame) -> DataFrame:
    """Return successful product page fetches."""
    return filter_successful_fetches(payloads, "product_page")


def with_metadata(pages: DataFrame) -> DataFrame:
    """Add title, heading, brand, price, availability and image columns, ignoring an ``og:image`` that is a logo."""
    titles = [meta_content("_meta", "og:title"), meta_content("_meta", "title")]
    og_image = extract(meta_content("_meta", "og:image"), r"(?is)\A(?!.*logo).*")
    first_image_tag = get(Selector("img", "product-image").opening_tags("body"), 0)
    image_src = clean_or_null(Selector("img").attribute(first_image_tag, "src"))
    columns = {
        "title": coalesce(*titles, "heading", Selector("title").text("body")),
        **{
            column: meta_content("_meta", tag_name)
            for column, tag_name in PRODUCT_META_TAGS.items()
        },
        "image_url": absolute_url(coalesce(og_image, image_src), url_origin("url")),
    }
    parsed_pages = pages.withColumns(
        {"_meta": meta_tags("body"), "heading": Selector("h1").text("body")}
    )
    return parsed_pages.withColumns(columns).drop("_meta")


def _parse_amounts(texts: Column) -> Column:
    return transform(texts, lambda text: amount(clean_text(text)))


def lowest_amount(body: ColumnOrName) -> Column:
    """The lowest of a page's ``data-price-amount`` attributes."""
    return array_min(_parse_amounts(Selector().attributes(body, "data-price-amount")))


def highest_strikethrough_price(body: ColumnOrName) -> Column:
    """Return the highest strikethrough (``<del>``) price on a page."""
    return array_max(_parse_amounts(Selector("del").contents(body)))


def with_prices(pages: DataFrame) -> DataFrame:
    """Add metadata columns, the first JSON-LD ``product``, ``current_price``, ``old_price`` and ``price_source``.

    Price sources are tried from most to least reliable; a fallback is evaluated only if all earlier sources are null.
    The old price is the highest strikethrough price, falling back to the current price plus the advertised saving.
    """
    price_sources = {
        "jsonld": col("product.price"),
        "meta": amount("price_text"),
        "sale_markup": amount(Selector(css_class="special-price").text("body")),
        "lowest_amount": lowest_amount("body"),
    }

    def get_price_candidate(source: str) -> Column:
        return bind(
            price_sources[source],
            lambda x: when(x.isNotNull(), make_struct(price=x, source=lit(source))),
        )

    current_price = col("_found.price")
    old_prices = [
        highest_strikethrough_price("body"),
        current_price + amount(Selector(css_class="saving").text("body")),
    ]
    columns = {
        "current_price": current_price,
        "old_price": coalesce(
            *(bind(price, lambda x: when(x > current_price, x)) for price in old_prices)
        ),
        "price_source": col("_found.source"),
    }
    return (
        with_metadata(pages)
        .withColumn("product", get(linked_products("body"), 0))
        .withColumn("_found", coalesce(*map(get_price_candidate, price_sources)))
        .withColumns(columns)
        .drop("_found")
    )


def breadcrumbs(body: ColumnOrName) -> Column:
    """Extract a page's breadcrumb labels, excluding empty, home and promotional entries."""
    links = Selector("a").contents(Selector(css_class="breadcrumbs").content(body))
    exclude_pattern = rf"(?i)\A(?:home)?\z|{any_of(PROMOTION_WORDS)}"
    return F.filter(
        transform(links, clean_text), lambda label: ~label.rlike(exclude_pattern)
    )


def with_breadcrumbs(pages: DataFrame) -> DataFrame:
    """Add ``category_path``, ``root`` and ``leaf`` columns derived from the breadcrumbs."""
    columns = {
        "category_path": null_if_empty(array_join("_crumbs", " > ")),
        "root": get("_crumbs", 0),
        "leaf": try_element_at("_crumbs", lit(-1)),
    }
    return (
        pages.withColumn("_crumbs", breadcrumbs("body"))
        .withColumns(columns)
        .drop("_crumbs")
    )


def map_category_keywords(pages: DataFrame, taxonomy: Taxonomy) -> DataFrame:
    """Add ``mapped_category`` from the longest keyword match in ``category_path``, falling back to the URL path.

    ``pages`` is scanned twice, so materialize the extracted paths first.
    """
    paths = [
        lower(path) for path in (replace("category_path", " ", "-"), url_path("url"))
    ]
    return label_by_phrase(
        pages,
        ["fetch_id"],
        paths,
        taxonomy.phrases("category_keyword"),
        "mapped_category",
    )


def specification_label(markup: ColumnOrName) -> Column:
    """Normalize a specification label by lowercasing it and trimming colons and spaces."""
    return btrim(lower(clean_text(markup)), lit(": "))


def spec_attributes(pages: DataFrame) -> DataFrame:
    """Return one row per page and specification label, keeping the last table row for duplicate labels."""

    def parse_attribute(cells: Column, position: Column) -> Column:
        return make_struct(
            spec_label=specification_label(cells[0]),
            last_first=-position,
            value=cells[1],
        )

    table_rows = transform(
        Selector("tr").contents("body"), Selector(("th", "td")).contents
    )
    spec_rows = F.filter(table_rows, lambda cells: size(cells) >= 2)
    return (
        pages.select(
            "fetch_id",
            inline(first_per_key(transform(spec_rows, parse_attribute), "spec_label")),
        )
        .where(col("spec_label") != "")
        .select("fetch_id", "spec_label", clean_text("value").alias("spec_value"))
    )


def page_listings(pages: DataFrame) -> DataFrame:
    """Extract one listing per page from its JSON-LD product, falling back to the HTML markup.

    ``problem`` holds the reason when a page has no valid product.
    """
    price = col("current_price")
    listings = with_breadcrumbs(with_prices(pages)).select(
        "feed",
        "url",
        "fetch_id",
        coalesce(clean_or_null("product.name"), "title").alias("title"),
        coalesce(clean_or_null("product.brand"), "brand").alias("brand"),
        coalesce(null_if_blank("product.image_url"), "image_url").alias("image_url"),
        price,
        "old_price",
        percent_off(price, "old_price").alias("discount_percent"),
        stock_status(coalesce("product.availability", "availability_text")).alias(
            "stock_status"
        ),
        "category_path",
    )
    problem = when(isnull("title"), "no title").when(
        price.isNull() | (price <= 0), "no price"
    )
    return listings.withColumn("problem", problem)


def enrich_from_pages(listings: DataFrame, pages: DataFrame) -> DataFrame:
    """Enrich each listing with the latest fetch of its product page.

    The page's image and brand take precedence. Its price is used only if the listing's is null or zero, and it can
    mark a listing out of stock but never in stock.
    """
    page_metadata = with_metadata(pages).select(
        col("url").alias("product_url"),
        "fetch_id",
        "image_url",
        "brand",
        amount("price_text").alias("page_price"),
        amount("sale_price_text").alias("page_old_price"),
        lower("availability_text").contains("out").alias("sold_out"),
    )
    latest_metadata = latest_per_key(page_metadata, ["product_url"], ["fetch_id"])
    listing_price = col("own_price")
    page_old_price = col("page_old_price")
    valid_old_price = when(
        page_old_price > coalesce(listing_price, lit(0.0)), page_old_price
    )
    priced_listings = listings.withColumn("own_price", amount("product_current_price"))
    return lookup_join(
        priced_listings, latest_metadata, ["product_url"], salt_by=["listing_id"]
    ).select(
        "listing_id",
        "fetch_id",
        coalesce("image_url", "product_image_url").alias("image_url"),
        coalesce("brand", "product_brand").alias("brand"),
        coalesce(
            when(listing_price != 0, listing_price), "page_price", listing_price
        ).alias("current_price"),
        coalesce(valid_old_price, amount("product_old_price")).alias("old_price"),
        when(col("sold_out"), OUT_OF_STOCK)
        .otherwise(col("product_availability"))
        .alias("availability"),
    )
