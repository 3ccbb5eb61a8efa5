"""Example-based tests for catalog standardization operators and their options."""

import pytest

from shelfscope.operators.catalog import (
    attributes,
    identity,
    offers,
    storefronts,
    titles,
)
from shelfscope.operators.quality.catalog_rows import validate_catalog_rows
from shelfscope.sources.tables import read_table
from tests.helpers import assert_same_rows, index_by_key, make_dataframe, to_tuples

EXAMPLES = {
    (attributes.extract_memory_storage, "ram_gb", "storage_gb", "storage_type"): {
        "PC 2 x 16GB DDR4 256 GB SSD + 1TB HDD": (32, 1024, "HDD"),
        "PC 12GB GDDR6 8GB RAM 0.5TB": (8, 512, "unknown"),
        "Phone 8/256 5G": (8, 256, "unknown"),
        "Phone 64GB 1GB RAM 16GB Storage": (None, None, None),
    },
    (
        attributes.extract_pack_size,
        "pack_count",
        "unit_size",
        "unit",
        "display_size",
        "display_unit",
    ): {
        "Flour 50 g free, 4X250 gm": (4, 250, "g", 1, "kg"),
        "Milk 1,5 L": (1, 1.5, "l", 1.5, "l"),
        "Lamp 2 large": (None, None, None, None, None),
    },
    (titles.split_titles, "base_name", "specifications", "color_suffix"): {
        "Phone X1, Dual SIM 128GB - Navy": ("Phone X1", "Dual SIM 128GB", "Navy"),
        "Kettle 1.5 L": ("Kettle 1.", "5 L", None),
        "Sofa, Large, Red": ("Sofa", "Large, Red", None),
    },
    (titles.shorten_names, "short_name"): {
        "ACME Goldenrod Soap 330 ml, Blue - Large": "Goldenrod Soap",
        "Acme Black": "Acme Black",
        "word " * 40: "word " * 23 + "word",
    },
}


@pytest.mark.parametrize("case", EXAMPLES, ids=lambda case: case[0].__name__)
def test_operators_parse_example_titles(spark, case):
    operator, *columns = case
    listings_df = make_dataframe(
        spark,
        "raw_listings",
        [{"title": title, "product_brand": "Acme"} for title in EXAMPLES[case]],
    )
    assert index_by_key(operator(listings_df), "title", *columns) == EXAMPLES[case]


def test_fold_accents_strips_diacritics(spark):
    texts_df = make_dataframe(spark, "text string", [("Crème <b>Élan</b> حليب",)])
    cleaned_df = titles.clean_catalog_text(texts_df, "text", fold_accents=True)
    assert to_tuples(cleaned_df.drop("text")) == [("Creme Elan حليب", "Creme Elan")]


def test_converts_minor_unit_prices_and_rounds_discount(spark):
    listings_df = make_dataframe(
        spark,
        "raw_listings",
        [{"product_current_price": "20,000", "product_old_price": "30000"}],
    )
    prices_df = offers.standardize_prices(listings_df, minor_units=True, decimals=0)
    assert to_tuples(
        prices_df.select("current_price", "old_price", "discount_percent")
    ) == [(200, 300, 33)]


def test_blocking_issues_are_configurable(spark):
    listings_df = make_dataframe(
        spark, "raw_listings", [{"title": "Lamp", "timestamp_timezone": "Africa/Cairo"}]
    )
    validated_df = validate_catalog_rows(listings_df, blocking=["bad_title", "bad_url"])
    assert to_tuples(validated_df.select("issues", "problem")) == [
        ("bad_price,bad_url,bad_image", "bad_url")
    ]


def test_deduplication_is_idempotent(spark, awkward_dir):
    listings_df = read_table(spark, awkward_dir, "raw_listings")
    deduped_df = (
        identity.dedup_by_identity(listings_df)
        .where("is_kept")
        .select(*listings_df.columns)
    )
    assert (
        identity.dedup_by_identity(deduped_df).where("is_kept").count()
        == deduped_df.count()
        < listings_df.count()
    )


def test_first_only_returns_first_variant_per_product(spark, sample_dir):
    snapshots_df, profiles_df = (
        read_table(spark, sample_dir, name)
        for name in ("storefront_products", "seller_profiles")
    )
    expected_df = storefronts.explode_variants(snapshots_df, profiles_df).where(
        "variant_index = 0"
    )
    assert_same_rows(
        storefronts.explode_variants(snapshots_df, profiles_df, first_only=True),
        expected_df,
    )


def test_membership_counts_match_collection_counts(spark, awkward_dir):
    snapshots_df = read_table(spark, awkward_dir, "storefront_products")
    collection_counts_df = storefronts.primary_collection(snapshots_df).select(
        "feed", "handle", "collection_count"
    )
    membership_counts_df = (
        storefronts.collection_memberships(snapshots_df)
        .groupBy("feed", "handle")
        .count()
    )
    assert_same_rows(
        membership_counts_df, collection_counts_df.where("collection_count > 0")
    )
