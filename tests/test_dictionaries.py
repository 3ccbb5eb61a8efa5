"""Tests for lookups against small and large dictionaries. All entries are synthetic."""

import pytest
from pyspark.sql.functions import col, spark_partition_id

from shelfscope.operators import joins
from shelfscope.operators.phrases import label_by_phrase
from shelfscope.queries import catalog, cleaning
from tests.helpers import assert_same_rows, index_by_key, make_dataframe, write_tables


def test_phrase_matches_despite_earlier_overlapping_phrase(spark):
    entries = [
        (1, "acme", "short"),
        (2, "acme pro", "middle"),
        (3, "pro kettle", "long"),
        (4, "c++", "plus"),
    ]
    phrases = make_dataframe(
        spark,
        "rule_id int, pattern string, label string",
        [*entries, (5, "acme", "repeated")],
    )
    cases = {
        "acme pro kettle": "long",
        "acme pro": "middle",
        "acme prof": "short",
        "acmeس": None,
        None: None,
    }
    cases |= {"(c++)": "plus", "c++x": None, "acme  pro": "short"}
    df = make_dataframe(spark, "id int, title string", enumerate(cases))
    labelled = label_by_phrase(df, ["id"], [col("title")], phrases, "found", whole=True)
    assert index_by_key(labelled, "title", "found") == cases


@pytest.mark.parametrize("small_bytes", [joins.SMALL_INPUT_BYTES, 0])
def test_lookups_scale_to_100k_aliases_and_brands(
    spark, tmp_path, monkeypatch, small_bytes
):
    monkeypatch.setattr(joins, "SMALL_INPUT_BYTES", small_bytes)
    rules = [
        (n, "category_alias", f" Aisle {n}", f"category {n}") for n in range(100_000)
    ]
    rules += [
        (100_000 + n, "brand_name", f"Maker {n}", f"MAKER-{n}") for n in range(100_000)
    ]
    listings = [
        {
            "listing_id": 1,
            "title": "Tea by maker 9, MAKER 99999 and maker 1000000",
            "product_category": "aisle/99999",
        },
        {"listing_id": 2, "title": "maker 5", "product_brand": " maker 77 "},
    ]
    data_dir = write_tables(
        tmp_path, {"raw_listings": listings, "taxonomy_rules": rules}
    )
    assert_same_rows(
        cleaning.resolve_taxonomy(spark, data_dir),
        [(1, "category 99999", None), (2, None, None)],
    )
    expected_brands = [
        (1, "MAKER-99999", "title", None),
        (2, "MAKER-77", "stated", None),
    ]
    assert_same_rows(catalog.match_brand_and_color(spark, data_dir), expected_brands)


def test_null_labels_do_not_skew_alias_join(spark, tmp_path, monkeypatch, settings):
    monkeypatch.setattr(joins, "SMALL_INPUT_BYTES", 0)
    settings(
        {
            "spark.sql.autoBroadcastJoinThreshold": "-1",
            "spark.sql.adaptive.enabled": "false",
        }
    )
    data_dir = write_tables(
        tmp_path,
        {"raw_listings": [{"listing_id": listing_id} for listing_id in range(4000)]},
    )
    partition_counts = (
        cleaning.lookup_aliases(spark, data_dir)
        .groupBy(spark_partition_id(), "category")
        .count()
        .collect()
    )
    assert max(row["count"] for row in partition_counts) < 1000
