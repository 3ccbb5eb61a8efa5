"""Extract product specifications from HTML and JSON, and derive listing attributes from them and the title."""

import json
from collections.abc import Callable, Sequence
from dataclasses import dataclass
from importlib import resources

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    call_function,
    coalesce,
    col,
    concat,
    concat_ws,
    get,
    is_variant_null,
    lit,
    map_from_arrays,
    octet_length,
    posexplode,
    size,
    transform,
    when,
)

from shelfscope.functions.binding import ColumnOrName, bind, first_per_key, make_struct
from shelfscope.functions.json_values import elements, parse_json, string_at
from shelfscope.functions.markup import Selector
from shelfscope.functions.text import clean_text, null_if_empty
from shelfscope.operators.catalog.attributes import extract_memory_storage
from shelfscope.operators.cleaning.measures import extract_first_size
from shelfscope.operators.extraction.fetches import filter_successful_fetches
from shelfscope.operators.extraction.json_feeds import CATALOG_ITEMS_PATH
from shelfscope.operators.extraction.product_pages import (
    filter_product_pages,
    specification_label,
    with_metadata,
)

EXTRACTED_ATTRIBUTES = (
    "spec_count",
    "brand",
    "size_text",
    "ram_gb",
    "storage_gb",
    "stated_discount",
)


@dataclass(frozen=True)
class AttributeRule:
    """Attribute extraction settings for the given ``feeds``. A rule with no feeds is the default.

    Attributes:
        search_specifications: Whether to search the specifications for sizes in addition to the title.
        brand_labels: Specification labels that hold the brand, in priority order.
        discount_classes: CSS classes of the elements that contain discount text.
    """

    feeds: Sequence[str] = ()
    search_specifications: bool = True
    brand_labels: Sequence[str] = ("manufacturer", "brand")
    discount_classes: Sequence[str] = ("discount", "saving")


def load_attribute_rules(text: str | None = None) -> list[AttributeRule]:
    """Load rules from a JSON array, defaulting to the bundled rules file."""
    text = text or resources.files(__package__).joinpath(
        "attribute_rules.json"
    ).read_text("utf-8")
    return [AttributeRule(**settings) for settings in json.loads(text)]


def _rule_value_by_feed(
    rules: Sequence[AttributeRule], build_expr: Callable[[AttributeRule], Column]
) -> Column:
    expr = build_expr(next((rule for rule in rules if not rule.feeds), AttributeRule()))
    for rule in reversed([rule for rule in rules if rule.feeds]):
        expr = when(col("feed").isin(*rule.feeds), build_expr(rule)).otherwise(expr)
    return expr


def _build_spec_pair(label: Column, value: Column, offset_from_end: Column) -> Column:
    return make_struct(
        label=specification_label(label), from_end=offset_from_end, value=value
    )


def _deduplicate_specs(pairs: Column) -> Column:
    """Keep the last complete pair per label, returning cleaned ``(label, value)`` structs sorted by label."""
    valid_pairs = F.filter(
        coalesce(pairs, array()),
        lambda pair: (pair.label != "") & pair.value.isNotNull(),
    )
    return transform(
        first_per_key(valid_pairs, "label"),
        lambda x: make_struct(label=x.label, value=clean_text(x.value)),
    )


def extract_page_specifications(body: ColumnOrName) -> Column:
    """Extract specifications from a page's table rows and ``spec-row`` elements."""

    def offset_from_end(element: Column) -> Column:
        return octet_length(call_function("substring_index", body, element, lit(-1)))

    def parse_row(row: Column) -> Column:
        cells = Selector(("th", "td")).contents(row)
        return bind(
            cells,
            lambda values: _build_spec_pair(
                get(values, 0), get(values, 1), offset_from_end(row)
            ),
        )

    def parse_block(block: Column) -> Column:
        label, value = (
            get(Selector(css_class=name).contents(block), 0)
            for name in ("spec-label", "spec-value")
        )
        return _build_spec_pair(label, value, offset_from_end(block))

    rows = Selector("tr").elements(body)
    blocks = Selector(css_class="spec-row").elements(body)
    return _deduplicate_specs(
        concat(transform(rows, parse_row), transform(blocks, parse_block))
    )


def extract_json_specifications(
    item: ColumnOrName, path: str = "$.custom_attributes"
) -> Column:
    """Extract specifications from a JSON item's array of ``attribute_code``/``value`` objects."""

    def parse_entry(entry: Column, position: Column) -> Column:
        return _build_spec_pair(
            string_at(entry, "$.attribute_code"), string_at(entry, "$.value"), -position
        )

    return _deduplicate_specs(transform(elements(item, path), parse_entry))


def stated_discount(markup: ColumnOrName, rules: Sequence[AttributeRule]) -> Column:
    """Return the text of the first element that matches the discount classes for the row's feed."""

    def extract_discount_text(rule: AttributeRule) -> Column:
        classes = tuple(rule.discount_classes)
        return (
            Selector(css_class=classes).text(markup)
            if classes
            else lit(None).cast("string")
        )

    return _rule_value_by_feed(rules, extract_discount_text)


def with_attributes(products: DataFrame, rules: Sequence[AttributeRule]) -> DataFrame:
    """Add the ``spec_count``, ``size_text``, ``ram_gb`` and ``storage_gb`` columns.

    They are derived from ``feed``, ``title`` and ``specifications``. A brand in the specifications overrides ``brand``.
    """
    spec_values = col("specifications.value")

    def resolve_brand(rule: AttributeRule) -> Column:
        specs_by_label = map_from_arrays("specifications.label", spec_values)
        return coalesce(
            *(null_if_empty(specs_by_label[label]) for label in rule.brand_labels),
            "brand"
        )

    should_search_specs = _rule_value_by_feed(
        rules, lambda rule: lit(rule.search_specifications)
    )
    columns = {
        "_searched": concat_ws(" | ", "title", when(should_search_specs, spec_values)),
        "spec_count": size("specifications"),
        "brand": _rule_value_by_feed(rules, resolve_brand),
    }
    enriched = extract_memory_storage(products.withColumns(columns), "_searched")
    return enriched.withColumn("size_text", extract_first_size("_searched")).drop(
        "_searched", "storage_type"
    )


def extract_attributes(
    payloads: DataFrame, rules: Sequence[AttributeRule]
) -> DataFrame:
    """Return the :data:`EXTRACTED_ATTRIBUTES` for each product page (as ``item_index`` 0) and catalog API item."""
    pages = with_metadata(filter_product_pages(payloads)).select(
        "fetch_id",
        lit(0).alias("item_index"),
        "feed",
        "title",
        "brand",
        extract_page_specifications("body").alias("specifications"),
        stated_discount("body", rules).alias("stated_discount"),
    )
    exploded = posexplode(elements(parse_json("body"), CATALOG_ITEMS_PATH)).alias(
        "item_index", "item"
    )
    items = (
        filter_successful_fetches(payloads, "catalog_api")
        .select("fetch_id", "feed", exploded)
        .where(~is_variant_null("item"))
    )
    items = items.withColumns(
        {
            "title": string_at("item", "$.name"),
            "specifications": extract_json_specifications("item"),
        }
    )
    products = pages.unionByName(items.drop("item"), allowMissingColumns=True)
    return with_attributes(products, rules).select(
        "fetch_id", "item_index", *EXTRACTED_ATTRIBUTES
    )
