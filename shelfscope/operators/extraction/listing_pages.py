"""Extract product cards from saved category pages."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import coalesce, col, inline, isnotnull, lit, size, transform

from shelfscope.functions.binding import make_struct
from shelfscope.functions.markup import Selector
from shelfscope.functions.numbers import amount
from shelfscope.functions.text import clean_or_null, is_blank
from shelfscope.functions.urls import resolve_link
from shelfscope.operators.joins import detect_hot_keys, lookup_join
from shelfscope.operators.relational import earliest_per_key

CARD_SELECTOR = Selector("article")
CARD_KEY = ("feed", "product_id")


def listing_cards(pages: DataFrame) -> DataFrame:
    """Return one row per card with its ``page_url`` and ``card_index``, skipping cards with no product ID (ads)."""
    cards = transform(
        CARD_SELECTOR.elements("body"),
        lambda card, index: make_struct(
            product_id=CARD_SELECTOR.attribute(card, "data-id"),
            card_index=index,
            card=card,
        ),
    )
    alt_text = clean_or_null(Selector("img").attribute("card", "alt"))
    return (
        pages.select("feed", "fetch_id", col("url").alias("page_url"), inline(cards))
        .where(isnotnull("product_id"))
        .select(
            *CARD_KEY,
            "fetch_id",
            coalesce(Selector("h2").text("card"), alt_text).alias("title"),
            amount(Selector(css_class="amount").text("card")).alias("current_price"),
            amount(Selector(css_class="old-price").text("card")).alias("old_price"),
            Selector(css_class="discount").text("card").alias("discount_text"),
            (size(Selector(css_class="sold-out").opening_tags("card")) == 0).alias(
                "in_stock"
            ),
            resolve_link(Selector("a").attribute("card", "href"), "page_url").alias(
                "url"
            ),
            "page_url",
            "card_index",
        )
    )


def extract_card_products(pages: DataFrame, worklist: DataFrame) -> DataFrame:
    """Return each product's first card, joined to the earliest non-blank worklist category for its page."""
    first_cards = earliest_per_key(
        listing_cards(pages), CARD_KEY, ["fetch_id", "card_index"]
    )
    join_keys = ["feed", "page_url"]
    entries = worklist.where(~is_blank("category")).select(
        "feed", col("url").alias("page_url"), "category", "entry_id"
    )
    category = coalesce("category", lit("unknown")).alias("category")
    first_entries = earliest_per_key(entries, join_keys, ["entry_id"])
    joined = lookup_join(
        first_cards,
        first_entries,
        join_keys,
        salt_by=["product_id"],
        hot=detect_hot_keys(pages, ["feed", "url"]),
    )
    return joined.select(*first_cards.columns, category).drop("page_url", "card_index")
