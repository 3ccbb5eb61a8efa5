"""Brute-force reference implementations for parsing fetched pages, sitemaps and JSON responses."""

import re
from collections import defaultdict, deque
from dataclasses import dataclass
from html.parser import HTMLParser

from shelfscope.queries import sql
from tests.brute_force.text import (
    INVALID_JSON,
    WHITESPACE,
    to_absolute_url,
    parse_amount,
    canonicalize_url,
    clean,
    get_nested_value,
    first,
    load_json,
    non_blank,
    resolve_href,
    get_origin,
    split_url,
    stock_status,
)
from tests.helpers import make_arrow_table, read_rows, run_sql, to_tuples

CAMPAIGN_KEYWORDS = (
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


@dataclass
class Element:
    tag: str
    attributes: dict
    start: int
    inner: str | None = None


class HtmlDocument(HTMLParser):
    """Parse HTML into elements in document order. Ampersands are masked so the parser does not decode entities."""

    CDATA_CONTENT_ELEMENTS = ("script", "style")
    RCDATA_CONTENT_ELEMENTS = ()

    def __init__(self, text):
        super().__init__()
        self.text, self.elements = text or "", []
        self.line_starts = [
            0,
            *(newline.end() for newline in re.finditer("\n", self.text)),
        ]
        self.feed(self.text.replace("&", "\1"))

    def position(self):
        line, column = self.getpos()
        return self.line_starts[line - 1] + column

    def handle_starttag(self, tag, attrs):
        attributes = {
            name: value.replace("\1", "&") for name, value in attrs if value is not None
        }
        self.elements.append(
            Element(tag, attributes, self.position() + len(self.get_starttag_text()))
        )

    def handle_endtag(self, tag):
        last_element = next(
            (element for element in reversed(self.elements) if element.tag == tag), None
        )
        if last_element and last_element.inner is None:
            last_element.inner = self.text[last_element.start : self.position()]

    def find(self, *tags, css_class=None):
        matches = [
            element for element in self.elements if not tags or element.tag in tags
        ]
        return [
            el
            for el in matches
            if not css_class or css_class in el.attributes.get("class", "").split()
        ]

    def inners(self, *tags, css_class=None):
        return [
            element.inner
            for element in self.find(*tags, css_class=css_class)
            if element.inner is not None
        ]

    def first_text(self, *tags, css_class=None):
        return clean(first(*self.inners(*tags, css_class=css_class)))

    def values(self, attribute, *tags, css_class=None):
        return [
            el.attributes[attribute]
            for el in self.find(*tags, css_class=css_class)
            if attribute in el.attributes
        ]

    def scripts(self, attribute, value):
        return [
            el.inner
            for el in self.find("script")
            if el.attributes.get(attribute) == value and el.inner
        ]


def fetches(data_dir, *kinds):
    rows = read_rows(data_dir, "landed_payloads")
    successful = [
        row for row in rows if row["http_status"] == 200 and row["body"] is not None
    ]
    return [row for row in successful if not kinds or row["kind"] in kinds]


def parse_page_metadata(fetch):
    page = HtmlDocument(fetch["body"])

    def get_meta(name):
        tags = [el.attributes for el in page.find("meta")]
        return first(
            *(
                clean(tag.get("content"))
                for tag in tags
                if name in (tag.get("property"), tag.get("name"))
            )
        )

    og_image = get_meta("og:image")
    product_image = clean(
        next(
            (
                image.attributes.get("src")
                for image in page.find("img", css_class="product-image")
            ),
            None,
        )
    )
    image = og_image if og_image and "logo" not in og_image.lower() else product_image
    return {
        "title": get_meta("og:title")
        or get_meta("title")
        or page.first_text("h1")
        or page.first_text("title"),
        "heading": page.first_text("h1"),
        "brand": get_meta("product:brand"),
        "price_text": get_meta("product:price:amount"),
        "sale_price_text": get_meta("product:sale_price:amount"),
        "availability_text": get_meta("product:availability"),
        "image_url": image and to_absolute_url(image, get_origin(fetch["url"])),
    }


def page_metadata(data_dir):
    return [
        (fetch["fetch_id"], *parse_page_metadata(fetch).values())
        for fetch in fetches(data_dir, "product_page")
    ]


def walk(value):
    if isinstance(value, list):
        for element in value:
            yield from walk(element)
    elif isinstance(value, dict):
        yield value
        yield from walk(value.get("@graph"))


def as_list(value):
    return value if isinstance(value, list) else [value]


def iter_json_ld_products(fetch):
    for script in HtmlDocument(fetch["body"]).scripts("type", "application/ld+json"):
        document = load_json(script)
        for node in walk(
            load_json(re.sub(r",\s*([\]}])", r"\1", script))
            if document is INVALID_JSON
            else document
        ):
            if any(
                isinstance(name, str) and "product" in name.lower()
                for name in as_list(node.get("@type"))
            ):
                image, offer = (
                    (as_list(node.get(name)) or [None])[0]
                    for name in ("image", "offers")
                )
                yield {
                    "name": get_nested_value(node, "name", str),
                    "sku": get_nested_value(node, "sku", str),
                    "brand": first(
                        get_nested_value(node, "brand", str),
                        get_nested_value(node, "brand.name", str),
                    ),
                    "image_url": image if isinstance(image, str) else None,
                    "price": first(
                        *(
                            parse_amount(get_nested_value(offer, name))
                            for name in ("price", "lowPrice", "highPrice")
                        )
                    ),
                    "availability": get_nested_value(offer, "availability", str),
                }


def jsonld_products(data_dir):
    for fetch in fetches(data_dir, "product_page"):
        for index, product in enumerate(iter_json_ld_products(fetch)):
            yield fetch["fetch_id"], index, *product.values()


def parse_amounts(texts):
    return [
        value
        for value in (parse_amount(clean(text)) for text in texts)
        if value is not None
    ]


def prices(fetch):
    page = HtmlDocument(fetch["body"])
    price_by_source = {
        "jsonld": next(iter_json_ld_products(fetch), {}).get("price"),
        "meta": parse_amount(parse_page_metadata(fetch)["price_text"]),
        "sale_markup": parse_amount(page.first_text(css_class="special-price")),
        "lowest_amount": min(
            parse_amounts(page.values("data-price-amount")), default=None
        ),
    }
    for source, current_price in price_by_source.items():
        if current_price is not None:
            strikethrough_price = max(
                (
                    price
                    for price in parse_amounts(page.inners("del"))
                    if price > current_price
                ),
                default=None,
            )
            saving = parse_amount(page.first_text(css_class="saving"))
            return (
                current_price,
                first(strikethrough_price, current_price + saving if saving else None),
                source,
            )
    return None, None, None


def page_prices(data_dir):
    return [
        (fetch["fetch_id"], *prices(fetch))
        for fetch in fetches(data_dir, "product_page")
    ]


def spec_attributes(data_dir):
    for fetch in fetches(data_dir, "product_page"):
        rows = [
            HtmlDocument(row).inners("th", "td")
            for row in HtmlDocument(fetch["body"]).inners("tr")
        ]
        cleaned_rows = [
            [clean(cell) or "" for cell in cells] for cells in rows if len(cells) > 1
        ]
        specs = {cells[0].lower().strip(": "): cells[1] for cells in cleaned_rows}
        yield from (
            (fetch["fetch_id"], label, value) for label, value in specs.items() if label
        )


def parse_breadcrumbs(fetch):
    labels = map(
        clean,
        HtmlDocument(
            first(*HtmlDocument(fetch["body"]).inners(css_class="breadcrumbs"))
        ).inners("a"),
    )
    return [
        label
        for label in labels
        if label
        and label.lower() != "home"
        and not any(keyword in label.lower() for keyword in CAMPAIGN_KEYWORDS)
    ]


def breadcrumb_categories(data_dir):
    keyword_rules = [
        rule
        for rule in read_rows(data_dir, "taxonomy_rules")
        if rule["kind"] == "category_keyword"
    ]
    keyword_rules.sort(key=lambda rule: -len(rule["pattern"]))
    for fetch in fetches(data_dir, "product_page"):
        breadcrumbs = parse_breadcrumbs(fetch)
        search_texts = (
            " > ".join(breadcrumbs).replace(" ", "-").lower(),
            split_url(fetch["url"])[2].lower(),
        )
        category = first(
            *(
                rule["label"]
                for text in search_texts
                for rule in keyword_rules
                if rule["pattern"] in text
            )
        )
        yield fetch["fetch_id"], " > ".join(breadcrumbs) or None, first(
            *breadcrumbs
        ), first(*reversed(breadcrumbs)), category


def product_page_catalog(data_dir):
    for key, fetch in {
        (row["feed"], row["url"]): row for row in fetches(data_dir, "product_page")
    }.items():
        product, metadata, (current_price, old_price, _) = (
            next(iter_json_ld_products(fetch), {}),
            parse_page_metadata(fetch),
            prices(fetch),
        )
        if (title := clean(product.get("name")) or metadata["title"]) and (
            current_price or 0
        ) > 0:
            yield (
                *key,
                fetch["fetch_id"],
                title,
                clean(product.get("brand")) or metadata["brand"],
                non_blank(product.get("image_url")) or metadata["image_url"],
                current_price,
                old_price,
                old_price and (old_price - current_price) / old_price * 100,
                stock_status(
                    first(product.get("availability"), metadata["availability_text"])
                ),
                " > ".join(parse_breadcrumbs(fetch)) or None,
            )


def enrich_from_pages(data_dir):
    pages_by_url = {
        row["url"]: parse_page_metadata(row) | {"fetch_id": row["fetch_id"]}
        for row in fetches(data_dir, "product_page")
    }
    for listing in read_rows(data_dir, "raw_listings"):
        page = pages_by_url.get(listing["product_url"], {})
        listing_price = parse_amount(listing["product_current_price"])
        sale_price = parse_amount(page.get("sale_price_text"))
        sold_out = "out" in (page.get("availability_text") or "").lower()
        yield (
            listing["listing_id"],
            page.get("fetch_id"),
            first(page.get("image_url"), listing["product_image_url"]),
            first(page.get("brand"), listing["product_brand"]),
            listing_price or first(parse_amount(page.get("price_text")), listing_price),
            (
                sale_price
                if (sale_price or 0) > (listing_price or 0)
                else parse_amount(listing["product_old_price"])
            ),
            "out_of_stock" if sold_out else listing["product_availability"],
        )


def listing_page_harvest(data_dir):
    worklist = reversed(read_rows(data_dir, "url_worklist"))
    category_by_page = {
        (entry["feed"], entry["url"]): entry["category"]
        for entry in worklist
        if non_blank(entry["category"])
    }
    products = {}
    for fetch in fetches(data_dir, "category_page"):
        for article in HtmlDocument(fetch["body"]).find("article"):
            if article.inner is not None and article.attributes.get("data-id"):
                card = HtmlDocument(article.inner)
                values = (
                    fetch["fetch_id"],
                    card.first_text("h2") or clean(first(*card.values("alt", "img"))),
                    parse_amount(card.first_text(css_class="amount")),
                    parse_amount(card.first_text(css_class="old-price")),
                    card.first_text(css_class="discount"),
                    not card.find(css_class="sold-out"),
                    resolve_href(first(*card.values("href", "a"), ""), fetch["url"]),
                    category_by_page.get((fetch["feed"], fetch["url"]), "unknown"),
                )
                products.setdefault(
                    (fetch["feed"], article.attributes["data-id"]), values
                )
    return [(*key, *values) for key, values in products.items()]


def page_number(url):
    matches = (
        re.fullmatch("page=([0-9]{1,9})", parameter)
        for parameter in split_url(url)[3].split("&")
    )
    return first(*(int(match[1]) for match in matches if match))


def link_type(url):
    if page_number(url) is not None:
        return "pagination"
    path = split_url(url)[2]
    return (
        "product"
        if "/products/" in path
        else "category" if "/collections/" in path else "other"
    )


def links(fetch):
    def get_host(url):
        return (split_url(url)[1] or "").lower().removeprefix("www.")

    urls = {
        resolve_href(href, fetch["url"])
        for href in HtmlDocument(fetch["body"]).values("href", "a")
    }
    return [url for url in urls if url and get_host(url) == get_host(fetch["url"])]


def page_links(data_dir):
    for fetch in fetches(data_dir, "category_page", "product_page"):
        page_numbers = {url: page_number(url) for url in links(fetch)}
        max_page = max(
            (number for number in page_numbers.values() if number is not None),
            default=None,
        )
        yield from (
            (fetch["fetch_id"], url, link_type(url), number, max_page)
            for url, number in page_numbers.items()
        )


def compute_node_depths(roots, edges):
    depths = dict.fromkeys(roots, 0)
    queue = deque(depths)
    while queue:
        node = queue.popleft()
        for target in edges.get(node, ()):
            if target not in depths:
                depths[target] = depths[node] + 1
                queue.append(target)
    return depths


def crawl_depths(data_dir):
    edges = defaultdict(list)
    for fetch in fetches(data_dir, "category_page"):
        targets = [
            (fetch["feed"], url) for url in links(fetch) if link_type(url) != "other"
        ]
        edges[fetch["feed"], canonicalize_url(fetch["url"])] += targets
    fetched_pages = {
        (fetch["feed"], canonicalize_url(fetch["url"])) for fetch in fetches(data_dir)
    }
    home_pages = [
        page for page in edges if page[1] and split_url(page[1])[2:] == ("/", "")
    ]
    for node, depth in compute_node_depths(home_pages, edges).items():
        yield *node, depth, (
            link_type(node[1]) if depth else "home"
        ), node in fetched_pages


def entries(fetch):
    def clean_url(text):
        return (text or "").strip(WHITESPACE).replace("&amp;", "&") or None

    entries_by_url = {}
    if fetch["kind"] == "robots":
        lines = fetch["body"].split("\n")
        entries_by_url = {
            clean_url(line[8:]): ("sitemap", None)
            for line in lines
            if line[:8].lower() == "sitemap:"
        }
    for element in (
        HtmlDocument(fetch["body"]).find("sitemap", "url")
        if fetch["kind"] == "sitemap"
        else []
    ):
        url, image = (
            clean_url(first(*HtmlDocument(element.inner).inners(tag)))
            for tag in ("loc", "image:loc")
        )
        kind = (
            "product"
            if "/products/" in str(url)
            else "collection" if "/collections/" in str(url) else "other"
        )
        entries_by_url.setdefault(
            url, ("sitemap" if element.tag == "sitemap" else kind, image)
        )
    return [(url, *fields) for url, fields in entries_by_url.items() if url]


def sitemap_entries(data_dir):
    for fetch in fetches(data_dir, "robots", "sitemap"):
        yield from (
            (fetch["fetch_id"], url, fetch["feed"], kind, image)
            for url, kind, image in entries(fetch)
        )


def sitemap_closure(data_dir):
    child_sitemaps = {}
    product_urls = defaultdict(set)
    for fetch in fetches(data_dir, "sitemap"):
        node, node_entries = (fetch["feed"], fetch["url"]), entries(fetch)
        child_sitemaps.setdefault(node, []).extend(
            (fetch["feed"], url) for url, kind, _ in node_entries if kind == "sitemap"
        )
        product_urls[node] |= {
            url for url, kind, _ in node_entries if kind == "product"
        }
    roots = [
        (fetch["feed"], url)
        for fetch in fetches(data_dir, "robots")
        for url, _, _ in entries(fetch)
    ]
    return [
        (*node, depth + 1, node in child_sitemaps, len(product_urls[node]))
        for node, depth in compute_node_depths(roots, child_sitemaps).items()
    ]


def discover_product_urls(data_dir):
    candidates = [
        (row[2], row[1], "sitemap", None)
        for row in sitemap_entries(data_dir)
        if row[3] == "product"
    ]
    for fetch in fetches(data_dir, "category_page"):
        candidates += [
            (fetch["feed"], link, "category_page", None)
            for link in links(fetch)
            if link_type(link) == "product"
        ]
    for entry in read_rows(data_dir, "url_worklist"):
        if "/products/" in entry["url"]:
            candidates.append(
                (entry["feed"], entry["url"], "worklist", non_blank(entry["category"]))
            )
    occurrences_by_key = defaultdict(list)
    for feed, url, *occurrence in candidates:
        if canonicalize_url(url):
            occurrences_by_key[feed, canonicalize_url(url).partition("?")[0]].append(
                occurrence
            )
    for key, occurrences in occurrences_by_key.items():
        sources, categories = zip(*occurrences, strict=True)
        yield *key, "+".join(sorted(set(sources))), len(occurrences), first(*categories)


def catalog_api_listings(data_dir):
    seen_skus = set()
    for fetch in fetches(data_dir, "catalog_api"):
        for index, item in enumerate(
            get_nested_value(load_json(fetch["body"]), "data.products.items", list)
            or []
        ):
            if item is None:
                continue
            min_price = get_nested_value(item, "price_range.minimum_price")
            sku = get_nested_value(item, "sku", str)
            url_key = get_nested_value(item, "url_key", str)
            regular_price = get_nested_value(min_price, "regular_price.value", float)
            final_price = get_nested_value(min_price, "final_price.value", float)
            category = (get_nested_value(item, "categories", list) or [None])[-1]
            origin = get_origin(fetch["url"])
            yield (
                fetch["fetch_id"],
                index,
                fetch["feed"],
                sku,
                get_nested_value(item, "name", str),
                first(final_price, regular_price),
                regular_price if final_price not in (None, regular_price) else None,
                get_nested_value(min_price, "discount.percent_off", float) or None,
                f"{origin}/products/{url_key}" if origin and url_key else None,
                get_nested_value(item, "image.url", str),
                get_nested_value(item, "stock_status", str),
                get_nested_value(category, "id", str),
                get_nested_value(category, "name", str),
                bool(sku) and (fetch["feed"], sku.lower()) in seen_skus,
            )
            seen_skus.add((fetch["feed"], (sku or "").lower()))


def category_tree_rollup(data_dir):
    nodes = [
        node
        for node in run_sql(
            sql.build_statement("category_hierarchy"), data_dir
        ).to_pylist()
        if node["root_id"]
    ]
    parents = {
        (node["feed"], node["category_id"]): (node["feed"], node["parent_id"])
        for node in nodes
    }
    products = {
        (item[2], item[8]): item for item in catalog_api_listings(data_dir) if item[8]
    }
    direct_counts = defaultdict(int)
    subtree_prices = defaultdict(list)
    for item in products.values():
        node = item[2], item[11]
        direct_counts[node] += 1
        while node in parents:
            subtree_prices[node].append(item[5])
            node = parents[node]
    for node in parents:
        non_null_prices = [price for price in subtree_prices[node] if price is not None]
        yield *node, direct_counts[node], len(subtree_prices[node]), min(
            non_null_prices, default=None
        ), max(non_null_prices, default=None)


def iter_menu_sections(menu):
    for category in get_nested_value(menu, "categories", list) or []:
        name = first(get_nested_value(category, "name", str), "Unknown")
        yield name, category
        for section in get_nested_value(category, "subCategories", list) or []:
            yield f"{name} > {first(get_nested_value(section, 'name', str), name)}", section


def vendor_menu_listings(data_dir):
    for fetch in fetches(data_dir, "vendor_menu"):
        menu = load_json(fetch["body"])
        for path, section in iter_menu_sections(menu):
            for item in (
                item
                for item in get_nested_value(section, "items", list) or []
                if isinstance(item, dict)
            ):
                item_id = get_nested_value(item, "id", str)
                price = get_nested_value(item, "price", float)
                original_price = get_nested_value(item, "originalPrice", float)
                yield (
                    fetch["fetch_id"],
                    first(get_nested_value(menu, "vendor.name", str), "Unknown"),
                    get_nested_value(menu, "vendor.area", str),
                    get_nested_value(menu, "vendor.country", str),
                    path,
                    item_id,
                    get_nested_value(item, "title", str)
                    or get_nested_value(item, "name", str),
                    price,
                    original_price if price not in (None, original_price) else None,
                    get_nested_value(item, "discount", float)
                    or get_nested_value(item, "discountPercentage", float)
                    or None,
                    fetch["url"] + ("" if item_id is None else f"/items/{item_id}"),
                )


def resolve_state_value(state, entry, *names):
    values = [entry.get(name) for name in names]
    values = [
        state[value] if type(value) is int and 0 <= value < len(state) else value
        for value in values
    ]
    return first(
        *(
            value
            for value in values
            if value != "" and not isinstance(value, dict | list)
        )
    )


def embedded_state_products(data_dir):
    text_field_aliases = (
        ["id", "sku"],
        ["name"],
        ["brand", "manufacturer"],
        ["url_key"],
        ["stock_status"],
    )
    for fetch in fetches(data_dir, "state_page"):
        state = load_json(
            first(*HtmlDocument(fetch["body"]).scripts("id", "page-state"), "")
        )
        for index, entry in enumerate(state if isinstance(state, list) else []):
            if (
                isinstance(entry, dict)
                and "price" in entry
                and resolve_state_value(state, entry, "id", "sku") is not None
            ):
                texts = [
                    resolve_state_value(state, entry, *names)
                    for names in text_field_aliases
                ]
                yield (
                    fetch["fetch_id"],
                    index,
                    *(None if text is None else str(text) for text in texts),
                    parse_amount(resolve_state_value(state, entry, "price")),
                    parse_amount(
                        resolve_state_value(state, entry, "old_price", "original_price")
                    ),
                )


def store_model_replies(data_dir):
    for fetch in fetches(data_dir, "model_reply"):
        reply = load_json(
            fetch["body"].strip(WHITESPACE).strip("`").removeprefix("json")
        )
        predictions = (
            next(iter(reply.values()), None) if isinstance(reply, dict) else reply
        )
        for index, prediction in enumerate(
            predictions if isinstance(predictions, list) else []
        ):
            if (key := get_nested_value(prediction, "input_key", str)) is not None:
                yield fetch["fetch_id"], index, fetch["url"].split("/")[
                    -1
                ], key, get_nested_value(prediction, "predicted_value", str)


def iter_attribute_pairs(page):
    for element in (el for el in page.elements if el.inner is not None):
        fragment = HtmlDocument(element.inner)
        if element.tag == "tr" and len(cells := fragment.inners("th", "td")) > 1:
            yield cells[:2]
        if "spec-row" in element.attributes.get("class", "").split():
            yield [
                first(*fragment.inners(css_class=name))
                for name in ("spec-label", "spec-value")
            ]


def iter_product_attributes(data_dir):
    for fetch in fetches(data_dir, "product_page"):
        page, metadata = HtmlDocument(fetch["body"]), parse_page_metadata(fetch)
        discount_elements = page.find(css_class="discount") + page.find(
            css_class="saving"
        )
        badges = [
            element.inner for element in page.elements if element in discount_elements
        ]
        yield fetch, 0, metadata["title"], metadata["brand"], iter_attribute_pairs(
            page
        ), clean(first(*badges))
    for fetch in fetches(data_dir, "catalog_api"):
        for index, item in enumerate(
            get_nested_value(load_json(fetch["body"]), "data.products.items", list)
            or []
        ):
            custom_attributes = get_nested_value(item, "custom_attributes", list) or []
            pairs = [
                (
                    get_nested_value(entry, "attribute_code", str),
                    get_nested_value(entry, "value", str),
                )
                for entry in custom_attributes
            ]
            if item is not None:
                yield fetch, index, get_nested_value(
                    item, "name", str
                ), None, pairs, None


def harvest_listing_attributes(data_dir):
    units = "kg|kilograms?|g|gm|grams?|m|ml|milliliter|l|liters?|pcs?|piece"
    rows, search_rows = [], []
    for fetch, index, title, brand, pairs, discount in iter_product_attributes(
        data_dir
    ):
        specs = {
            (clean(label) or "").lower().strip(": "): clean(value)
            for label, value in pairs
            if value is not None
        }
        specs.pop("", None)
        values = (
            []
            if fetch["feed"] == "dukkanix"
            else [specs[label] or "" for label in sorted(specs)]
        )
        search_rows.append(
            {"listing_id": len(rows), "title": " | ".join([title or "", *values])}
        )
        size_match = re.search(
            rf"(?i)[0-9]+(\.[0-9]+)?[{WHITESPACE}]*({units})(?!\w)",
            search_rows[-1]["title"],
        )
        brand = specs.get("manufacturer") or specs.get("brand") or brand
        rows.append(
            (
                fetch["fetch_id"],
                index,
                len(specs),
                brand,
                size_match and size_match[0],
                discount,
            )
        )
    titles = make_arrow_table("raw_listings", search_rows)
    memory_specs = run_sql(
        sql.build_statement("extract_memory_storage"), data_dir, raw_listings=titles
    )
    return [
        (*rows[row_index][:-1], ram, storage, rows[row_index][-1])
        for row_index, ram, storage, _ in to_tuples(memory_specs)
    ]
