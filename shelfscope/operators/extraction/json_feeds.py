"""Extract listings from JSON sources: catalog APIs, vendor menus and embedded page state.

Each extractor returns one row per product, plus one row with ``problem`` set for each unparseable response.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    concat,
    concat_ws,
    count,
    flatten,
    is_variant_null,
    lit,
    lower,
    schema_of_variant,
    size,
    struct,
    transform,
    try_element_at,
    when,
)

from shelfscope.functions.binding import ColumnOrName, bind, make_struct
from shelfscope.functions.json_values import (
    amount_at,
    as_text,
    elements,
    is_object,
    is_scalar,
    variant_at,
    number_at,
    parse_json,
    string_at,
)
from shelfscope.functions.markup import Selector
from shelfscope.functions.text import null_if_empty
from shelfscope.functions.urls import url_origin
from shelfscope.operators.extraction.fetches import (
    filter_successful_fetches,
    explode_records,
)
from shelfscope.operators.joins import lookup_join

CATALOG_ITEMS_PATH = "$.data.products.items"
PAGE_STATE_SELECTOR = Selector("script", having=("id", "page-state"))


def _null_if_zero(value: Column) -> Column:
    return bind(value, lambda x: when(x != 0, x))


def _get_array_or_empty(value: Column, field_name: str) -> Column:
    return coalesce(elements(value, f"$.{field_name}"), array())


def flatten_catalog_feed(payloads: DataFrame) -> DataFrame:
    """Flatten saved catalog API responses into one row per item, with its most specific category."""
    items = elements(parse_json("body"), CATALOG_ITEMS_PATH)
    price_path = "$.price_range.minimum_price"
    regular_price = col("regular_price")
    final_price = col("final_price")
    return (
        explode_records(
            filter_successful_fetches(payloads, "catalog_api"), items, "no product list"
        )
        .where(~is_variant_null("record"))
        .withColumns(
            {
                "regular_price": number_at(
                    "record", f"{price_path}.regular_price.value"
                ),
                "final_price": number_at("record", f"{price_path}.final_price.value"),
                "leaf": try_element_at(elements("record", "$.categories"), lit(-1)),
            }
        )
        .select(
            "fetch_id",
            col("record_index").alias("item_index"),
            "feed",
            string_at("record", "$.sku").alias("sku"),
            string_at("record", "$.name").alias("title"),
            coalesce(final_price, regular_price).alias("current_price"),
            when(regular_price != final_price, regular_price).alias("old_price"),
            _null_if_zero(
                number_at("record", f"{price_path}.discount.percent_off")
            ).alias("discount_percent"),
            concat(
                url_origin("url"),
                lit("/products/"),
                null_if_empty(string_at("record", "$.url_key")),
            ).alias("url"),
            string_at("record", "$.image.url").alias("image_url"),
            string_at("record", "$.stock_status").alias("stock_status"),
            string_at("leaf", "$.id").alias("category_id"),
            string_at("leaf", "$.name").alias("category"),
            "problem",
        )
    )


def mark_repeated_skus(items: DataFrame) -> DataFrame:
    """Add ``is_repeat`` to flag items whose SKU duplicates an earlier one in the same feed, ignoring case."""
    keyed_items = items.withColumn("_sku", lower(null_if_empty("sku")))
    position = struct("fetch_id", "item_index")
    duplicate_skus = (
        keyed_items.groupBy("_sku", "feed")
        .agg(F.min(position).alias("_first"), count("*").alias("_items"))
        .where(col("_items") > 1)
    )
    is_repeat = coalesce(position > col("_first"), lit(False)).alias("is_repeat")
    joined = lookup_join(
        keyed_items,
        duplicate_skus,
        ["feed", "_sku"],
        salt_by=["fetch_id", "item_index"],
    )
    return joined.select(*items.columns, is_repeat)


def _section_items(section: Column, path: Column, vendor: Column) -> Column:
    items = F.filter(_get_array_or_empty(section, "items"), is_object)
    return transform(
        items, lambda item: make_struct(item=item, category_path=path, vendor=vendor)
    )


def _category_items(category: Column, vendor: Column) -> Column:
    def extract_items(category_name: Column) -> Column:
        def extract_subcategory(section: Column) -> Column:
            path = concat_ws(
                " > ",
                category_name,
                coalesce(string_at(section, "$.name"), category_name),
            )
            return _section_items(section, path, vendor)

        nested_items = flatten(
            transform(
                _get_array_or_empty(category, "subCategories"), extract_subcategory
            )
        )
        return concat(_section_items(category, category_name, vendor), nested_items)

    return bind(coalesce(string_at(category, "$.name"), lit("Unknown")), extract_items)


def menu_items(body: ColumnOrName) -> Column:
    """Parse a menu into an array of (``item``, ``category_path``, ``vendor``) structs, or null for invalid JSON."""

    def parse_menu(menu: Column) -> Column:
        def flatten_categories(vendor: Column) -> Column:
            return flatten(
                transform(
                    _get_array_or_empty(menu, "categories"),
                    lambda x: _category_items(x, vendor),
                )
            )

        vendor_fields = {
            name: string_at(menu, f"$.vendor.{name}")
            for name in ("name", "area", "country")
        }
        return when(
            menu.isNotNull(), bind(make_struct(**vendor_fields), flatten_categories)
        )

    return bind(parse_json(body), parse_menu)


def flatten_vendor_menus(payloads: DataFrame) -> DataFrame:
    """Flatten delivery platform menus into items, giving each its own URL so deduplication does not merge them."""
    item = col("record.item")
    price = col("current_price")
    original_price = col("original_price")
    discount_candidates = [
        _null_if_zero(number_at(item, path))
        for path in ("$.discount", "$.discountPercentage")
    ]
    return (
        explode_records(
            filter_successful_fetches(payloads, "vendor_menu"),
            menu_items("body"),
            "unreadable menu",
        )
        .withColumns(
            {
                "item_id": string_at(item, "$.id"),
                "current_price": number_at(item, "$.price"),
                "original_price": number_at(item, "$.originalPrice"),
            }
        )
        .select(
            "fetch_id",
            coalesce("record.vendor.name", lit("Unknown")).alias("market"),
            "record.vendor.area",
            "record.vendor.country",
            "record.category_path",
            "item_id",
            coalesce(
                null_if_empty(string_at(item, "$.title")), string_at(item, "$.name")
            ).alias("title"),
            price,
            when(original_price != price, original_price).alias("old_price"),
            coalesce(*discount_candidates).alias("discount_percent"),
            concat_ws("/items/", "url", "item_id").alias("url"),
            "problem",
        )
    )


def _resolve_state_reference(value: Column, state: Column) -> Column:
    """Dereference ``value`` if it is an index into ``state``; return null unless the result is a non-empty scalar."""
    index = value.cast("long")
    is_index = when(
        schema_of_variant(value) == "BIGINT", index.between(0, size(state) - 1)
    )
    resolved = when(is_index, state[index]).otherwise(value)
    return bind(resolved, lambda x: when(is_scalar(x) & (as_text(x) != ""), x))


def _parse_state_product(entry: Column, index: Column, state: Column) -> Column:
    def coalesce_fields(*names: str) -> Column:
        return coalesce(
            *(
                bind(
                    variant_at(entry, f"$.{name}"),
                    lambda x: _resolve_state_reference(x, state),
                )
                for name in names
            )
        )

    product = make_struct(
        state_index=index,
        product_id=as_text(coalesce_fields("id", "sku")),
        title=as_text(coalesce_fields("name")),
        brand=as_text(coalesce_fields("brand", "manufacturer")),
        url_key=as_text(coalesce_fields("url_key")),
        stock_status=as_text(coalesce_fields("stock_status")),
        current_price=amount_at(coalesce_fields("price")),
        old_price=amount_at(coalesce_fields("old_price", "original_price")),
    )
    return when(variant_at(entry, "$.price").isNotNull(), product)


def state_products(body: ColumnOrName) -> Column:
    """Extract products from page state, a flat array whose objects reference their values by array index.

    References are resolved within the row, which avoids a self-join or a copy of the array per product.
    """

    def parse_products(state: Column) -> Column:
        candidates = transform(
            state, lambda entry, index: _parse_state_product(entry, index, state)
        )
        return F.filter(candidates, lambda product: product["product_id"].isNotNull())

    return bind(elements(parse_json(PAGE_STATE_SELECTOR.content(body))), parse_products)


def embedded_state_products(payloads: DataFrame) -> DataFrame:
    """Return one row per product in the embedded JSON state of saved pages."""
    records = explode_records(
        filter_successful_fetches(payloads, "state_page"),
        state_products("body"),
        "unreadable state",
    )
    return records.select("fetch_id", "record.*", "problem")
