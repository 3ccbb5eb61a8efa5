"""Tests for extracting listings with site rules."""

import json

import pytest

from shelfscope.functions.json_values import ALLOW_DUPLICATE_KEYS
from shelfscope.operators.extraction.site_rules import (
    extract_by_site_rules,
    load_site_rules,
)
from shelfscope.queries import extraction
from shelfscope.queries.directory import all_queries
from tests.brute_force import payloads
from tests.brute_force.text import canonicalize_url, clean
from tests.helpers import (
    assert_same_rows,
    index_by_key,
    make_dataframe,
    to_tuples,
    write_tables,
)

RULES = [
    {
        "name": "tiles",
        "kind": "category_page",
        "records": {"tag": "li", "css_class": "tile"},
        "fields": {
            "title": [{"tag": "h3"}, {"tag": "img", "attribute": "alt"}],
            "price": [{"having": ["itemprop", "price"]}],
            "old_price": [{"tag": "s"}],
            "url": [{"tag": "a", "attribute": "href"}],
            "availability": [{"pattern": "(Sold)", "value": "no"}, {"value": "yes"}],
        },
    },
    {
        "name": "tiles_in_cents",
        "extends": "tiles",
        "feeds": ["cents"],
        "price_divisor": 100,
        "fields": {"seller": [{"page": True, "tag": "title"}]},
        "repairs": {"title": [["^Buy ", ""]]},
        "categories": [["(?i)kettle", "Kitchen"]],
    },
    {
        "name": "api",
        "kind": "catalog_api",
        "feeds": ["plain"],
        "records": {"json": "$.hits"},
        "required": ["sku"],
        "fields": {
            "sku": [{"json": "$.id"}],
            "title": [{"json": "$.names[0]"}],
            "price": [{"json": "$.cost"}],
        },
    },
]
PAGE = (
    "<title>Cents &amp; Co</title><li>Menu</li>"
    "<li class='tile'><a href='/p/1?utm_x=1'><h3>Buy Kettle</h3></a><b itemprop='price'>1,500</b><s>2000</s></li>"
    "<li class='tile'><h3> <i></i></h3><img alt='Lamp'><b itemprop='price'>900</b><s>5</s>Sold out</li>"
    "<li class='tile'><h3>Advert</h3></li>"
)


@pytest.fixture(scope="module")
def extracted(spark):
    hits = json.dumps(
        {
            "hits": [
                None,
                {"id": 7, "names": ["Villa"], "cost": 1.5e22},
                {"names": ["No id"], "cost": 1},
            ]
        }
    )
    fetches = [
        ("plain", "category_page", PAGE),
        ("cents", "category_page", PAGE),
        ("plain", "catalog_api", hits),
        ("plain", "catalog_api", hits[:-5]),
        ("cents", "catalog_api", hits),
    ]
    common_fields = {"url": "https://shop.example/c", "http_status": 200}
    columns = ("fetch_id", "feed", "kind", "body")
    rows = [
        dict(zip(columns, (fetch_id, *fetch), strict=True)) | common_fields
        for fetch_id, fetch in enumerate(fetches)
    ]
    return extract_by_site_rules(
        make_dataframe(spark, "landed_payloads", rows),
        load_site_rules(json.dumps(RULES)),
    )


def test_site_specific_rule_extends_base_rule(extracted):
    columns = (
        "rule",
        "title",
        "seller",
        "category",
        "current_price",
        "old_price",
        "stock_status",
        "url",
    )
    expected = [
        (
            "tiles",
            "Buy Kettle",
            "plain",
            None,
            1500.0,
            2000.0,
            "in_stock",
            "https://shop.example/p/1",
        ),
        ("tiles", "Lamp", "plain", None, 900.0, None, "out_of_stock", None),
        (
            "tiles_in_cents",
            "Kettle",
            "Cents & Co",
            "Kitchen",
            15.0,
            20.0,
            "in_stock",
            "https://shop.example/p/1",
        ),
        ("tiles_in_cents", "Lamp", "Cents & Co", None, 9.0, None, "out_of_stock", None),
        ("api", "Villa", "plain", None, 1.5e22, None, "unknown", None),
    ]
    assert_same_rows(extracted.where("problem IS NULL").select(*columns), expected)


def test_invalid_records_include_rejection_reason(extracted):
    rejected_df = extracted.where("problem IS NOT NULL").select("fetch_id", "problem")
    assert_same_rows(
        rejected_df, [(0, "no price"), (1, "no price"), (2, "no sku"), (3, "no title")]
    )


def test_load_site_rules_rejects_unknown_field():
    with pytest.raises(ValueError, match="unknown fields: prize"):
        load_site_rules('[{"name": "a", "kind": "b", "fields": {"prize": []}}]')


def test_bundled_rules_extract_all_products_found_by_dedicated_parsers(spark, data_dir):
    actual = set(
        to_tuples(
            extraction.extract_by_site_rules(spark, data_dir).select(
                "fetch_id", "title", "current_price"
            )
        )
    )
    column_indices = {
        payloads.product_page_catalog: (2, 3, 6),
        payloads.listing_page_harvest: (2, 3, 4),
        payloads.catalog_api_listings: (0, 4, 5),
        payloads.embedded_state_products: (0, 3, 7),
        payloads.vendor_menu_listings: (0, 6, 7),
    }
    for parser, (fetch_idx, title_idx, price_idx) in column_indices.items():
        products = {
            (row[fetch_idx], clean(row[title_idx]), row[price_idx])
            for row in parser(data_dir)
        }
        assert {
            product for product in products if product[1] and (product[2] or 0) > 0
        } <= actual


def test_prices_categories_urls_and_attributes_match_dedicated_parsers(
    spark, sample_dir
):
    def build_expected_offers(rows):
        valid_rows = [row[1:] for row in rows if clean(row[0]) and (row[1] or 0) > 0]
        return [
            (*rest, price, old_price if (old_price or 0) > price else None)
            for price, old_price, *rest in valid_rows
        ]

    def select_by_rule(rule, *columns):
        return extracted_df.where(extracted_df.rule == rule).select(
            "fetch_id", *columns, "current_price", "old_price"
        )

    extracted_df = extraction.extract_by_site_rules(spark, sample_dir)
    titles = {row[0]: row[1] for row in payloads.page_metadata(sample_dir)}
    jsonld_fetch_ids = {row[0] for row in payloads.jsonld_products(sample_dir)}
    prices = [
        row
        for row in payloads.page_prices(sample_dir)
        if titles[row[0]] or row[0] in jsonld_fetch_ids
    ]
    pages = [
        ("titled", price, old_price, fetch_id)
        for fetch_id, price, old_price, _ in prices
    ]
    items = payloads.catalog_api_listings(sample_dir)
    items = [
        (*row[4:7], row[0], clean(row[12]), row[8] and canonicalize_url(row[8]))
        for row in items
    ]
    menus = [
        (*row[6:9], row[0], canonicalize_url(row[10]))
        for row in payloads.vendor_menu_listings(sample_dir)
    ]
    assert_same_rows(select_by_rule("product_page"), build_expected_offers(pages))
    assert_same_rows(
        select_by_rule("catalog_api", "category", "url"), build_expected_offers(items)
    )
    assert_same_rows(select_by_rule("vendor_menu", "url"), build_expected_offers(menus))

    attributes_by_fetch_id = {
        row[0]: row[4:] for row in payloads.harvest_listing_attributes(sample_dir)
    }
    matched_rows = [
        row for row in extracted_df.collect() if row.title == titles.get(row.fetch_id)
    ]
    assert any(row.ram for row in matched_rows)
    for row in matched_rows:
        size, *memory, discount = attributes_by_fetch_id[row.fetch_id]
        assert (row.weight, row.stated_discount) == (size, discount)
        assert [row.ram, row.storage] == [gb and f"{gb:.0f}GB" for gb in memory]


def write_landed_payloads(output_dir, bodies, **tables):
    common_fields = {
        "feed": "shop",
        "url": "https://shop.example/product_brand",
        "http_status": 200,
    }
    fetches = [
        {"fetch_id": n, "kind": kind, "body": body, **common_fields}
        for n, (kind, body) in enumerate(bodies.items())
    ]
    return write_tables(output_dir, {"landed_payloads": fetches, **tables})


def test_handles_all_spec_layouts_deep_categories_and_lazy_loaded_images(
    spark, tmp_path
):
    def render_spec_row(label, value):
        return f"<div class='x spec-row'><b class='spec-label'>{label}</b><span class='spec-value'>{value}</span></div>"

    page = (
        "<h1>Laptop</h1><img class='product-image' data-src='/lazy'><img class='product-image' src='/second'>"
        "<i class='special-price'>90</i><p class='saving'>Save 10</p><p class='discount'>10%</p>"
        f"{render_spec_row('Brand', 'Old')}"
        "<table><tr><th>Brand:</th><td>Acme</td></tr><tr><th>Memory</th><td>4GB RAM</td></tr><tr><td>Alone</td></tr>"
        f"</table>{render_spec_row('memory', '16GB DDR5')}{render_spec_row('Weight', '1.5 kg')}{render_spec_row('Manufacturer', '')}"
    )
    attributes = [
        {"attribute_code": code, "value": value}
        for code, value in (("Disk", "1TB"), ("brand", "B"), ("n", 5))
    ]
    item = {"name": "Drive", "categories": [{"name": f"L{n}"} for n in range(1, 6)]}
    item |= {
        "price_range": {"minimum_price": {"final_price": {"value": 5}}},
        "custom_attributes": [*attributes, None],
    }
    response = json.dumps({"data": {"products": {"items": [item]}}})
    data_dir = write_landed_payloads(
        tmp_path, {"product_page": page, "catalog_api": response}
    )
    expected = [
        (0, 0, 4, "Acme", "1.5 kg", 16, None, "Save 10"),
        (1, 0, 2, "B", None, None, 1024.0, None),
    ]
    assert_same_rows(extraction.harvest_listing_attributes(spark, data_dir), expected)
    listings_df = extraction.extract_by_site_rules(spark, data_dir)
    listings_df = listings_df.select("brand", "category", "old_price", "ram", "storage")
    assert_same_rows(
        listings_df,
        [("Acme", None, 100.0, "16GB", None), ("B", "L5", None, None, "1024GB")],
    )
    assert index_by_key(
        extraction.page_metadata(spark, data_dir), "fetch_id", "image_url"
    ) == {0: None}


@pytest.mark.parametrize(
    "name",
    [
        "jsonld_products",
        "catalog_api_listings",
        "vendor_menu_listings",
        "embedded_state_products",
        "store_model_replies",
        "conform_feed_records",
    ],
)
def test_json_with_duplicate_keys_is_parsed_regardless_of_session_config(
    spark, tmp_path, settings, name
):
    json_fields = '"x": 1, "x": 2, "name": "Tea"'
    bodies = {
        "product_page": f'<script type="application/ld+json">{{"@type": "Product", {json_fields}}}</script>',
        "catalog_api": f'{{"data": {{"products": {{"items": [{{{json_fields}}}]}}}}}}',
        "vendor_menu": f'{{"categories": [{{"items": [{{{json_fields}}}]}}]}}',
        "state_page": f'<script id="page-state">[{{"id": "i", "price": 9.5, {json_fields}}}]</script>',
        "model_reply": f'[{{"input_key": "tea", {json_fields}}}]',
    }
    data_dir = write_landed_payloads(
        tmp_path,
        bodies,
        feed_files=[
            {"file_id": 1, "file_format": "json", "content": f"[{{{json_fields}}}]"}
        ],
    )
    settings({ALLOW_DUPLICATE_KEYS: "false"})
    assert len(all_queries()[name](spark, data_dir).collect()) == 1
