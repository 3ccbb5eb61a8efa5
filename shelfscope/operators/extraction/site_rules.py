"""Extract listings from any seller's saved responses using declarative site rules.

A rule defines how to locate a response's records, which sources to try for each listing field, and how to clean and
categorize the values. All rules compile into one query plan that scans each response once. ``site_rules.json``
contains the rules for common shop templates and serves as a format reference.
"""

import json
from collections.abc import Callable, Mapping, Sequence
from dataclasses import dataclass, field
from importlib import resources
from typing import Self

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array,
    array_compact,
    array_join,
    coalesce,
    col,
    concat,
    get,
    lit,
    posexplode,
    regexp_replace,
    split,
    to_json,
    transform,
    try_element_at,
    try_parse_json,
    try_variant_get,
    when,
)

from shelfscope.functions.binding import bind, make_struct
from shelfscope.functions.json_values import as_text, elements, parse_json
from shelfscope.functions.markup import Selector, meta_content, meta_tags
from shelfscope.functions.matching import first_matching_rule, map_lookup
from shelfscope.functions.numbers import NUMERAL, amount, number, percent_off
from shelfscope.functions.stock import IN_STOCK, OUT_OF_STOCK, stock_status
from shelfscope.functions.text import clean_or_null, extract
from shelfscope.functions.urls import absolute_url, resolve_link, url_origin
from shelfscope.operators.catalog.attributes import gigabytes
from shelfscope.operators.cleaning.raw_listings import fetches_to_raw_listings
from shelfscope.operators.extraction import specifications
from shelfscope.operators.extraction.fetches import filter_successful_fetches
from shelfscope.operators.extraction.json_feeds import menu_items, state_products
from shelfscope.operators.extraction.linked_data import linked_products
from shelfscope.operators.extraction.product_pages import (
    breadcrumbs,
    highest_strikethrough_price,
    lowest_amount,
)
from shelfscope.operators.extraction.specifications import AttributeRule

PRICE_FIELDS = ("price", "old_price", "saving")
FIELDS = (
    *(
        "sku",
        "title",
        "brand",
        "seller",
        "category",
        "availability",
        "url",
        "image_url",
    ),
    *(*PRICE_FIELDS, "discount", "weight", "ram", "storage"),
)

_HAS_TEXT_CONTENT_PATTERN = r"(?s)\A(?=(?:\s|<[^>]++>)*+.)(.*)"
_DECODERS = {
    "menu": menu_items,
    "page_state": state_products,
    "linked_data": linked_products,
}
_PAGE_VALUES = {
    "url": lambda: col("url"),
    "breadcrumbs": lambda: array_join(breadcrumbs("body"), " > "),
    "lowest_amount": lambda: lowest_amount("body").cast("string"),
    "highest_struck_out": lambda: highest_strikethrough_price("body").cast("string"),
}


@dataclass(frozen=True)
class Source:
    """The location of a field value or a list of records within a response.

    Attributes:
        json: JSON path into a record, such as ``$.image.url``; ``[-1]`` selects the last array element.
        tag, css_class, having: :class:`Selector` arguments for the element whose content is extracted.
        attribute: Element attribute to extract instead of the content.
        page: Whether to search the whole response instead of the record.
        meta: Name of the page meta tag to read.
        builtin: Name of a built-in extractor. For values: ``url``, ``breadcrumbs``, ``lowest_amount`` or
            ``highest_struck_out``. For records: ``menu``, ``page_state`` or ``linked_data``, which return JSON records.
        pattern: Regex whose first capture group is extracted. If used alone, it is applied to the whole record.
        value: Literal to return instead of the extracted value. If used alone, it acts as a default.
        below_page: Separator used to build a URL as response URL + ``below_page`` + extracted value.
    """

    json: str | None = None
    tag: str | Sequence[str] = ()
    css_class: str | Sequence[str] | None = None
    having: Sequence[str] | None = None
    attribute: str | None = None
    page: bool = False
    meta: str | None = None
    builtin: str | None = None
    pattern: str | None = None
    value: str | None = None
    below_page: str | None = None

    def _selector(self) -> Selector:
        return Selector(self.tag, self.css_class, self.having)

    def records(self) -> Column:
        """Extract the response's records as an array of strings."""
        if self.builtin:
            return transform(
                _DECODERS[self.builtin]("body"), lambda record: to_json(record)
            )
        if self.json:
            return array_compact(
                try_variant_get(parse_json("body"), self.json, "array<string>")
            )
        return self._selector().elements("body")

    def read(self, record_text: Column, record_json: Column) -> Column:
        """Extract the value from a record's raw text or parsed JSON; return null if it is missing or has no text."""
        extracted = col("body") if self.page else record_text
        if self.builtin:
            extracted = _PAGE_VALUES[self.builtin]()
        elif self.meta:
            extracted = meta_content("meta", self.meta)
        elif self.json:
            *array_paths, value_path = self.json.replace("[-1]", "[-1]$").split("[-1]")
            for path in array_paths:
                record_json = try_element_at(elements(record_json, path), lit(-1))
            extracted = as_text(record_json, value_path)
        elif self.attribute:
            extracted = self._selector().attribute(extracted, self.attribute)
        elif self.tag or self.css_class or self.having:
            extracted = self._selector().content(extracted)
        elif not self.pattern:
            return lit(self.value)
        extracted = extract(extracted, self.pattern or _HAS_TEXT_CONTENT_PATTERN, 1)
        if self.below_page:
            extracted = concat("url", lit(self.below_page), extracted)
        return (
            extracted if self.value is None else when(extracted.isNotNull(), self.value)
        )


@dataclass(frozen=True)
class SiteRule:
    """Extraction rule for one ``kind`` of response, optionally restricted to specific ``feeds``.

    Attributes:
        records: Source of the records. If omitted, the whole response is treated as one record.
        single: Whether to use only the first record. A response with none is still parsed using ``page`` sources.
        fields: Sources for each of :data:`FIELDS`, in priority order. ``saving`` is used to derive a missing old
            price. ``weight``, ``ram`` and ``storage`` override values parsed from the title and specifications.
        specifications: ``page`` to extract them from the whole response, or the JSON path of a record's attribute list.
        required: Fields that a valid record must have in addition to title and price.
        repairs: Regex ``(pattern, replacement)`` pairs for each field, applied in order.
        categories: Title regexes and their category labels, used for records that have no category.
        price_divisor: Divisor applied to prices, such as 100 for a site that lists prices in cents.
    """

    name: str
    kind: str
    fields: Mapping[str, Sequence[Source]]
    feeds: Sequence[str] = ()
    records: Source | None = None
    single: bool = False
    specifications: str | None = None
    required: Sequence[str] = ()
    repairs: Mapping[str, Sequence[tuple[str, str]]] = field(default_factory=dict)
    categories: Sequence[tuple[str, str]] = ()
    price_divisor: float = 1

    def __post_init__(self) -> None:
        if unknown_fields := sorted(
            {*self.fields, *self.required, *self.repairs} - set(FIELDS)
        ):
            raise ValueError(
                f"rule {self.name} names unknown fields: {', '.join(unknown_fields)}"
            )

    @classmethod
    def parse(cls, config: Mapping) -> Self:
        """Build a rule from its JSON config."""
        fields = {
            name: [Source(**source) for source in sources]
            for name, sources in config["fields"].items()
        }
        records = Source(**config["records"]) if "records" in config else None
        return cls(**{**config, "fields": fields, "records": records})

    def applies(self) -> Column:
        """Return whether the rule matches the response's kind and feed."""
        matches_kind = col("kind") == self.kind
        return (
            matches_kind & col("feed").isin(*self.feeds) if self.feeds else matches_kind
        )

    def reads_meta_tags(self) -> bool:
        """Return whether any source needs the page's meta tags."""
        return any(
            source.meta for sources in self.fields.values() for source in sources
        )

    def listings(self) -> Column:
        """Extract the response's listings, or a single placeholder listing if its records cannot be parsed."""

        def parse_record(record_text: Column) -> Column:
            def build_listing(record_json: Column) -> Column:
                return bind(
                    self._values(record_text, record_json),
                    lambda values: self._listing(values, record_json),
                )

            return bind(
                when(record_text.startswith("{"), try_parse_json(record_text)),
                build_listing,
            )

        records = self.records.records() if self.records else array("body")
        selected_records = (
            array(get(records, 0))
            if self.single
            else coalesce(records, array(lit(None)))
        )
        return transform(selected_records, parse_record)

    def _values(self, record_text: Column, record_json: Column) -> Column:
        """Extract a record's values in :data:`FIELDS` order, applying ``repairs`` and text cleaning."""
        values = []
        for name in FIELDS:
            candidates = [
                source.read(record_text, record_json)
                for source in self.fields.get(name, ())
            ]
            value = coalesce(*candidates, lit(None).cast("string"))
            for pattern, replacement in self.repairs.get(name, ()):
                value = regexp_replace(value, pattern, replacement)
            values.append(value)
        return transform(array(*values), clean_or_null)

    def _specifications(self, record_json: Column) -> Column:
        if self.specifications == "page":
            return specifications.extract_page_specifications("body")
        if self.specifications:
            return specifications.extract_json_specifications(
                record_json, self.specifications
            )
        return array().cast("array<struct<label: string, value: string>>")

    def _listing(self, values: Column, record_json: Column) -> Column:
        fields = {name: values[index] for index, name in enumerate(FIELDS)}
        errors = [
            when(fields[name].isNull(), f"no {name}")
            for name in ("title", *self.required)
        ]
        fields["category"] = coalesce(
            fields["category"], first_matching_rule(fields["title"], self.categories)
        )
        fields |= {
            name: _parse_price(fields[name]) / self.price_divisor
            for name in PRICE_FIELDS
        }
        return make_struct(
            **fields,
            specifications=self._specifications(record_json),
            problem=coalesce(*errors),
        )


def _parse_price(text: Column) -> Column:
    """Parse a price, including the scientific notation Spark uses for large JSON numbers, such as ``1.2E7``."""
    return coalesce(number(text, rf"\A{NUMERAL}E[0-9]+\z"), amount(text))


def load_site_rules(rules_json: str | None = None) -> list[SiteRule]:
    """Load rules from a JSON array, defaulting to the bundled ``site_rules.json``.

    A rule that ``extends`` an earlier one inherits any settings and field sources that it does not override.
    """
    configs = {}
    for config in json.loads(
        rules_json
        or resources.files(__package__).joinpath("site_rules.json").read_text("utf-8")
    ):
        base = configs[config.pop("extends")] if "extends" in config else {}
        configs[config["name"]] = (
            base
            | config
            | {"fields": base.get("fields", {}) | config.get("fields", {})}
        )
    return [SiteRule.parse(config) for config in configs.values()]


def extract_by_site_rules(
    payloads: DataFrame,
    rules: Sequence[SiteRule],
    attribute_rules: Sequence[AttributeRule] = (),
) -> DataFrame:
    """Extract one listing per record from successful responses that match a rule, preferring feed-specific rules.

    Text is cleaned, prices are parsed, URLs are made absolute and stock status is normalized. ``problem`` is set on
    records missing a title or price, and on the single row emitted for an unparseable response. Brand, size, RAM and
    storage are also extracted from titles and specifications using ``attribute_rules``.
    """
    rules = sorted(rules, key=lambda rule: not rule.feeds)

    def dispatch_by_rule(build_expr: Callable[[SiteRule], Column | bool]) -> Column:
        return coalesce(
            *(when(col("rule") == rule.name, build_expr(rule)) for rule in rules)
        )

    price = col("found.price")
    old_prices = (col("found.old_price"), price + col("found.saving"))
    old_price = coalesce(
        *(when(candidate > price, candidate) for candidate in old_prices)
    )
    return (
        filter_successful_fetches(payloads, *sorted({rule.kind for rule in rules}))
        .withColumn(
            "rule", coalesce(*(when(rule.applies(), rule.name) for rule in rules))
        )
        .withColumn(
            "meta", when(dispatch_by_rule(SiteRule.reads_meta_tags), meta_tags("body"))
        )
        .select(
            "*",
            posexplode(dispatch_by_rule(SiteRule.listings)).alias(
                "record_index", "found"
            ),
        )
        .withColumns(
            {
                name: col(f"found.{name}")
                for name in ("title", "brand", "specifications")
            }
        )
        .transform(specifications.with_attributes, attribute_rules)
        .select(
            "fetch_id",
            "record_index",
            "feed",
            "fetched_at",
            "rule",
            "found.sku",
            "title",
            "brand",
            coalesce("found.seller", "feed").alias("seller"),
            "found.category",
            price.alias("current_price"),
            old_price.alias("old_price"),
            percent_off(price, old_price).alias("discount_percent"),
            stock_status("found.availability").alias("stock_status"),
            resolve_link("found.url", "url").alias("url"),
            absolute_url("found.image_url", url_origin("url")).alias("image_url"),
            col("found.discount").alias("stated_discount"),
            coalesce("found.weight", "size_text").alias("weight"),
            *(
                coalesce(f"found.{name}", gigabytes(f"{name}_gb")).alias(name)
                for name in ("ram", "storage")
            ),
            coalesce(
                "found.problem", when(price.isNull() | (price <= 0), "no price")
            ).alias("problem"),
        )
    )


def as_raw_listings(listings: DataFrame) -> DataFrame:
    """Convert extracted listings to the raw listing schema, using the fetch time as the observation time.

    The input must have a ``listing_id``. Prices and availability use formats that every cleaning strategy can parse.
    """
    category_levels = split("category", " > ")
    prices = {
        f"product_{name}": col(name).try_cast("decimal(38, 4)")
        for name in ("current_price", "old_price")
    }
    fields = {
        "title": col("title"),
        **prices,
        **{
            f"product_{name}": col(name)
            for name in ("url", "image_url", "seller", "brand")
        },
        **{f"product_{name}": col(name) for name in ("weight", "ram", "storage")},
        "product_discount": col("stated_discount"),
        "product_availability": map_lookup(
            "stock_status", {IN_STOCK: "true", OUT_OF_STOCK: "false"}
        ),
        "product_category": get(category_levels, 0),
        "product_subcategory": get(category_levels, 1),
        "timestamp_timezone": lit("UTC"),
    }
    return fetches_to_raw_listings(listings, fields)
