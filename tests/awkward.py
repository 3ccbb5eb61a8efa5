"""Small input tables covering edge cases. All data is synthetic, including the corrupted text and bytes."""

import json
import random
from datetime import date, datetime, timedelta

from shelfscope.schemas import LISTING_FIELDS, STAGING_COLUMNS
from tests.brute_force.feeds import encode

BASE_TIMESTAMP = datetime(2026, 11, 14, 23, 30)
SHOP_URL = "https://shop.example"
CSV_HEADER = ",".join(LISTING_FIELDS)

TITLES = [
    None,
    "",
    " N/A ",
    "\tunknown",
    "500",
    "Cola 330ml Pack of 6",
    "COLA 1 L",
    "pack set2 of3 tea",
    "5 2 kg g rice",
    "Milk 1.5 L",
    "Milk 1,5 kg, 2,5,7 g",
    "Eggs 12 pcs",
    "Juice 200 ml 6 x 1.5L",
    "Flour 4X250 gm",
    "Tissues 3 x 40 Pieces_",
    "Cable 2mالأصلي",
    "Phone 64GB 4G",
    "Phone 8/256 - Black - Blue",
    "Phone 4/8/256 and 1/64",
    "Phone 8/256 256GB SSD",
    "PC 2x8GB RAM 0.5 TB NVMe 8GB GDDR6",
    "PC 12x4GB DDR4 1.5GB RAM 512GB ROM 512 GB HDD 128TB",
    "Acme Pro Kettle, 1.7 L, Goldenrod",
    "ACME PRO's kettle - ",
    "TV 43.5 inch Smart TV,- 4K",
    "Wi-Fi - - White",
    "غلاية Acme أسود كبيرة جدا",
    "حليب ٢ لتر",
    "Black",
    "O' Gold red ring, 5 g,",
    "Test item",
    "Latest contest lorem  ipsum",
    "<b>Tom &amp;amp; Jerry</b>&nbsp;&amp;lt;3 <SCRIPT a>x<y</script > <> done",
    "Menâ€™s â€“ Â\N{ZERO WIDTH SPACE}shirt\N{NO-BREAK SPACE}\r\nXL + cap",
    "Élan " + "very long words " * 700 + "2 kg",
    "x" * 130,
]
PRICES = [
    None,
    "",
    "0",
    "80",
    "100",
    " 120.50 ",
    "-5",
    "+7",
    "1,299",
    "EGP 1,299.50",
    "1e3",
    "NaN",
    "٨٠",
    "9.",
    "88\n",
]
URLS = [
    None,
    "unknown",
    " - ",
    f"{SHOP_URL}/products/a",
    f"{SHOP_URL}/products/a ",
    f"{SHOP_URL}/products/b",
    "HTTP://WWW.Shop.Example",
    "//shop.example/en/products/a?UTM_source=x&amp;id=7&&gclid=1#id=9",
    "/ar/ar/products/a b?id=&id=7",
    "https://shop.example?fbclid=1",
    "https://shop.example/en?xid=7",
    "https:///products/a",
    "ftp://shop.example/a",
    "products/a",
]
LABELS = [None, "", "-", "N/A", "Unknown", "unknown!", "ACME", "acme pro"]
LABELS += ["Health&amp;Beauty", "TV/Audio+", "ألعاب", "Dairy"]
AVAILABILITY_VALUES = [
    None,
    "",
    " Y ",
    "\tf",
    "In Stock",
    "IN_STOCK",
    "unavailable",
    "غير متوفر",
    "000",
    "1" * 10,
]
LISTING_VALUES = {
    "seller": [
        None,
        "",
        " ",
        "n/a",
        "shop",
        "Shop",
        "texts",
        "zajelo",
        "titles",
        "blank",
    ],
    "title": TITLES,
    "product_current_price": PRICES,
    "product_old_price": [*PRICES, *[None] * 10],
    "product_discount": [
        None,
        "",
        "20",
        " 12.5 ",
        "12.5%",
        "100%",
        "150%",
        "Save 20 EGP (5%)",
        "وفر 9 جنيه",
        "%",
    ],
    "product_url": URLS,
    "product_image_url": [
        None,
        "",
        "N/A",
        "unknown",
        "https://cdn.example/PlaceHolder.png",
        " http://cdn.example/a",
    ],
    "product_seller": [None, "zajelo", "Zajelo Mart", "none"],
    "product_availability": AVAILABILITY_VALUES,
    "product_category": LABELS,
    "product_subcategory": LABELS,
    "product_brand": [*LABELS, " acme ", "\t"],
    "product_weight": [
        None,
        None,
        None,
        "nan",
        "8 OZ",
        "Set of 6",
        "12",
        "pcs",
        "٥ كجم",
    ],
    "scraping_time": [
        None,
        "yesterday",
        "2026-06-13",
        "2026-06-13 13:40:38",
        "2026-06-13T13:40:38.25Z",
        "2026-06-13T13:40:38.5",
        "2026-06-13T12:00:00+03:00",
        "2026-12-31T21:30:00-00:30",
        "2026-04-23 22:00:00",
        "2026-10-29 21:00:05",
        "2026-03-08 02:30:00",
        "2024-02-29 10:00:00",
        "2026-02-29 10:00:00",
        "2026-06-13 24:00:00",
        "2026-06-13 13:40:38 ",
        "2031-01-01 00:00:00",
    ],
    "timestamp_timezone": [None, "Africa/Cairo", "UTC", "nan"],
    "product_ram": [None, "UNKNOWN", "", "8GB"],
    "product_storage": [None, "unknown", "n/a"],
}
STAGED_VALUES = {
    "product_url": [
        "unknown",
        "",
        " ",
        *(f"{SHOP_URL}/products/{number}" for number in range(8)),
    ],
    "product_seller": [
        "",
        " ",
        "Unknown Seller",
        "dukkanix",
        "voltessar",
        "ZAJELO Go",
        "زاجيلو",
        *"abcdef",
    ],
    "product_name": [None, "", "  ", "Cola 1 L", "COLA, 1 l!", "حليب"],
    "product_category": [
        None,
        "",
        "\t",
        "Unknown",
        "electronics",
        "Electronics",
        "toys",
    ],
    "product_brand": [None, " ", "unbranded", "Acme", "N A"],
    "product_image_url": [None, "missing_url", "MISSING_URL", "N/A"],
    "product_availability": [None, 0, 0, 1, 1, 7],
    "product_is_platform_seller": [None, False] * 40 + [True],
    "date_id": [
        0,
        20260229,
        20260301,
        20260309,
        20260310,
        20260331,
        20260401,
        20261231,
        20270101,
        120260301,
    ],
    "date": [
        None,
        date(2026, 3, 1),
        date(2026, 4, 3),
        date(2026, 5, 31),
        date(2026, 9, 24),
        date(2026, 9, 28),
    ],
    "time_id": [0, 5, 120000, 999999],
    "season": [None, "Winter", "Spring", "winter"],
    "day_name": [None, "Friday", "Monday", "friday"],
    "meridiem": [None, "AM", "PM"],
}
VALUES_BY_TYPE = {
    "string": [None, "", "x"],
    "double": [None, -5.0, -0.001, 0.0, 0.0, 10.0, 50.0, 50.01, 1000.0],
    "int": [None, -1, 0, 1, 1, 4, 13, 2026],
    "boolean": [None, True, False],
}


def _generate_random_rows(choices: dict[str, list], count: int) -> list[dict]:
    rng = random.Random(count)
    return [
        {name: rng.choice(values) for name, values in choices.items()}
        for _ in range(count)
    ]


def _assign_ids(id_column: str, rows: list[dict], **defaults) -> list[dict]:
    return [
        {id_column: 2**40 + 3 * index, **defaults, **row}
        for index, row in enumerate(rows)
    ]


def _to_csv_record(**fields: str) -> str:
    fields = {
        "product_url": f"{SHOP_URL}/products/a",
        "product_current_price": "5",
        **fields,
    }
    return ",".join(fields.get(name, "") for name in LISTING_FIELDS)


def _build_feed_files() -> list[dict]:
    quoted_row = _to_csv_record(
        title='" 43"" TV,\r\nحليب\\"',
        name='""""',
        product_seller=" zajelo",
        product_brand='12" x',
    )
    later_row = _to_csv_record(
        scraping_time="2026-11-01 10:00:00", product_current_price="7"
    )
    reordered_header = ",".join(
        ["extra", *(f'"{name}"' for name in reversed(LISTING_FIELDS))]
    )
    contents = {
        "csv": [
            "",
            "\N{BOM}",
            "\n\r\n",
            CSV_HEADER,
            f"\N{BOM}{CSV_HEADER}\r\n{quoted_row}\r\n\r\n{quoted_row},surplus\r\n",
            f"{CSV_HEADER}\n{_to_csv_record(title='y' * 70000)}\n{later_row}\n{later_row.replace(',7,', ',8,')}\n,,n/a,,,/short",
            f'{CSV_HEADER}\n{_to_csv_record()}\n \n""\n{_to_csv_record(product_url=chr(9))}\n',
            f"{reordered_header}\n{','.join(map(str, range(19)))}",
            f"{CSV_HEADER.upper()}\n{_to_csv_record()}",
            "name,price,url,seller\nKettle, 12.50 ,/a,\n,,,\n",
            f'{CSV_HEADER}\n{_to_csv_record()}"cut off\nin the middle',
        ],
        "jsonl": [
            "",
            '{"title": " ", "name": "A \\"1\\", 2]", "price": 12.50, "old_price": 12345678.0, "discount": 1E2}\r\n\n'
            '[{"title": "list"}]\n7\nnull\n{"title": "junk"} x\n{"price": 01}\n{1: 2}\n{}\n'
            '{"Title": "case", "availability": true, "link": null, "store": -0.0}\n{"title": "cut',
        ],
        "json": [
            "",
            "[]",
            '{"title": "no list"}',
            '[{"title": "cut"}',
            '[{"sale_price": 1.10}, null, 3, [], {}]',
        ],
        "xml": ["<products/>"],
    }
    files = [
        {"file_format": fmt, "content": content}
        for fmt, texts in contents.items()
        for content in texts
    ]
    return _assign_ids(
        "file_id", files, feed="shop", file_path="shop/file", landed_at=BASE_TIMESTAMP
    )


def _build_messages(listings: list[dict]) -> list[dict]:
    valid = encode(["é" * 9000, "", *[None] * 15, "x" * 64])
    values = [
        None,
        b"",
        valid,
        valid[:-1],
        valid + b"\0",
        b"\0" * 17,
        b"\0" * 18,
        b'{"title": 1}',
        b"\xff" * 40,
    ]
    first_fields = (
        b"\2\2\xff",
        b"\2\3a",
        b"\4\2a",
        b"\2\x82\0a",
        b"\2\xfe\xff\xff\xff\x7f",
    )
    values += [field + b"\0" * 17 for field in first_fields]
    keys = [None, b"", "زاجيلو".encode(), b"sh\xffop"]
    rows = [
        {"message_key": key, "message_value": value, "broker_time": BASE_TIMESTAMP}
        for key in keys
        for value in values
    ]
    for listing in listings:
        key = None if listing["seller"] is None else listing["seller"].encode()
        value = encode(listing.get(name) for name in LISTING_FIELDS)
        rows.append(
            {
                "message_key": key,
                "message_value": value,
                "broker_time": listing["datetimezone"],
            }
        )
    return _assign_ids("message_id", rows)


def _build_json_ld_script(document: object) -> str:
    text = document if isinstance(document, str) else json.dumps(document)
    return f"<script data-x='type=1' type='application/ld+json'>{text}</script>"


def _build_product_pages() -> list[tuple[str, str]]:
    nested = {
        "@type": "Product",
        "name": "Deep",
        "offers": {"price": "ask", "lowPrice": None, "highPrice": "1,200"},
    }
    for _ in range(12):
        nested = [{"@graph": [nested]}]
    wrong_types = {
        "@type": [3, "x/PRODUCTGroup"],
        "name": 5,
        "brand": {"name": 1},
        "image": {"url": "x"},
        "offers": [],
    }
    product_with_graph = {
        "@type": "Product",
        "name": " <b>Outer</b>",
        "image": " ",
        "@graph": {"@type": "product", "sku": ""},
    }
    json_prefix = '{"@type": "Product", "name": "a,]"'
    spec_table = (
        "<table><tr><th> : Size: </th><td>S</td></tr><tr><th>One</th></tr><tr><td>SIZE</td><td><b>L</b></td><td>3</td>"
        "</tr><tr><th>:</th><td>none</td></tr><tr class='x'><th>اللون</th><td></td></tr></table>"
    )
    breadcrumbs = (
        "<ol class='top breadcrumbs'><li><a href='/'>HOME</a><a> </a><a>Eid Gifts</a><a href='?page=3'>Pet <i>Food</i>"
        "</a><a>Homeware</a></ol><nav class='breadcrumbs'><a>Other</a></nav>"
    )
    tags = (
        '<meta property="og:title" content=" "><meta content=\'5 > 4 "pack"\' name="og:title"/>'
        '<meta property="og:image" content="/LOGO.png"><meta name="product:availability" content="Sold OUT">'
        '<meta property="product:sale_price:amount" content="90"><meta name=product:brand content=Acme>'
        '<img class="product-image-x" src="/no.jpg">'
        '<img data-src="/no.jpg" alt="src=no" src="/a.jpg" class="a product-image">'
    )
    return [
        (
            "/products/a",
            _build_json_ld_script(nested)
            + "<del>1,100</del><del>1,500</del><del>1,300</del>",
        ),
        (
            "/products/a",
            tags
            + '<h1></h1><h1>Second</h1><p class="special-price">ask</p><i data-price-amount="0"></i>',
        ),
        (
            "/products/b",
            tags
            + breadcrumbs
            + spec_table
            + "<b class='special-price'>EGP 40</b><del>9</del><u class=saving>5</u>",
        ),
        (
            "/Pets/c",
            _build_json_ld_script([wrong_types, None, 3])
            + _build_json_ld_script(product_with_graph)
            + '<i data-price-amount="7"><title>T</title>',
        ),
        (
            "/products/d",
            _build_json_ld_script(
                json_prefix + ', "offers": [{"price": 3, "availability": ""},\n],}'
            ),
        ),
        (
            "/products/e",
            _build_json_ld_script(json_prefix + "} x")
            + _build_json_ld_script(json_prefix + "}")
            + _build_json_ld_script(""),
        ),
        (
            "/products/f",
            _build_json_ld_script(product_with_graph)
            + tags
            + '<meta name="product:price:amount" content="12">',
        ),
        (
            "/products/g",
            "<p "
            + "long text " * 20000
            + "></p><h1>Last</h1><span class='special-price'>1</span>",
        ),
        ("/products/h", ""),
    ]


def _build_category_pages() -> list[tuple[str, str]]:
    def build_links(*hrefs: str) -> str:
        return "".join(f'<a class="x" href="{href}">go</a>' for href in hrefs)

    cards = (
        '<article data-id=""><h2>Advert</h2></article><article class="data-id=1"><h2>Advert</h2></article>'
        "<article data-id='P1'><a>no link</a><a href='//cdn.example/products/1#x'>"
        "<img alt='From &amp; alt'></a><h2> </h2>"
        "<s class='old-price'>1,200</s><b class='x amount'>EGP <i>999.5</i></b><hr class='sold-out'></article>"
        "<article data-id='P1'><h2>Repeat</h2></article><article data-id='P2'></article>"
        "<article data-id='P3'><h2>Cut off</h2><span class='amount'>12"
    )
    edge_case_links = build_links(
        "#top",
        "mailto:a@shop.example",
        "",
        "b",
        "//other.example/products/x",
        "/x?y=/products/",
    )
    return [
        (
            "",
            edge_case_links
            + build_links(
                "/collections/a", " HTTP://WWW.shop.example/products/w ", "/en/"
            )
            + cards,
        ),
        (
            "/en/collections/a?utm_x=1",
            build_links("?page=x&amp;page=02", "?page=1234567890", "/products/a")
            + cards,
        ),
        (
            "/collections/a",
            build_links("/collections/b", "/collections/a") + '<a href="/products/cut',
        ),
        (
            "/collections/b",
            build_links("/collections/a", "/collections/c", "/products/z"),
        ),
        ("/collections/unlinked", build_links("/products/unreached")),
        ("/?page=2", ""),
    ]


def _build_sitemaps() -> list[tuple[str, str]]:
    def build_sitemap_index(*names: str) -> str:
        return "<sitemapindex>" + "".join(
            f"<sitemap><loc>{SHOP_URL}/{name}</loc></sitemap>" for name in names
        )

    product_sitemap = (
        f"<urlset><url><image:image><image:loc> /i.jpg?a&amp;b </image:loc></image:image>"
        f"<loc>\n{SHOP_URL}/products/a\n</loc>"
        f"<loc>second</loc></url><url><loc>{SHOP_URL}/products/a</loc></url><url><loc> </loc></url><url></url>"
        f"<sitemap><loc>{SHOP_URL}/products/a</loc></sitemap><url><loc>/products/relative</loc></url><url><loc>{SHOP_URL}/cut"
    )
    return [
        ("/1.xml", build_sitemap_index("2.xml?a&amp;b", "1.xml")),
        ("/1.xml", build_sitemap_index("lost.xml", "empty.xml")),
        ("/2.xml?a&b", build_sitemap_index("1.xml") + product_sitemap),
        ("/2.xml?a&b", product_sitemap),
        ("/empty.xml", ""),
        ("/unlinked.xml", product_sitemap),
    ]


def _build_json_bodies() -> dict[str, list]:
    def build_price_range(
        regular: object, final: object, percent_off: object = 0
    ) -> dict:
        minimum_price = {
            "regular_price": {"value": regular},
            "final_price": {"value": final},
        }
        return {
            "price_range": {
                "minimum_price": {
                    **minimum_price,
                    "discount": {"percent_off": percent_off},
                }
            }
        }

    items = [
        None,
        "text",
        {
            "sku": "a1",
            "url_key": "a",
            "categories": [{"id": "1"}, {"id": "3", "name": "Leaf"}],
            **build_price_range(10, 7.5, 25),
        },
        {
            "sku": "A1",
            "url_key": "b",
            "categories": [{"id": "2"}],
            **build_price_range(10, "7.5"),
        },
        {
            "sku": "",
            "url_key": "",
            "name": 5,
            "categories": [{"id": "2"}],
            "image": "flat",
            **build_price_range(None, 1e3),
        },
        {"sku": "", "url_key": "c", "categories": [{"id": "1"}, None]},
        {
            "sku": 7,
            "url_key": "d",
            "categories": [{"id": "loop"}],
            **build_price_range(4, 4),
        },
        {"url_key": "b", "categories": [{"id": "chain40"}]},
    ]
    menu_items = [None, 3, {}]
    menu_items += [
        {
            "id": "",
            "title": "",
            "name": "N",
            "price": 5,
            "originalPrice": 9,
            "discountPercentage": 44,
        }
    ]
    menu_items += [
        {
            "id": 7,
            "price": "5",
            "originalPrice": 9,
            "discount": 0.0,
            "discountPercentage": 0,
        }
    ] * 2
    sections = [
        None,
        {
            "items": menu_items,
            "subCategories": [
                None,
                {"items": menu_items},
                {"name": "", "items": menu_items},
            ],
        },
    ]
    page_state = [
        {
            "id": 1,
            "sku": 2,
            "price": 3,
            "name": 0,
            "brand": 4,
            "manufacturer": 5,
            "old_price": 6,
            "original_price": 99,
        },
        "",
        "SK",
        2,
        None,
        "Maker",
        [1],
        {
            "id": -1,
            "price": None,
            "name": "Inline",
            "original_price": 3.0,
            "url_key": 2**40,
        },
        {"id": 2, "name": "No price"},
        {"id": 4, "price": 1},
        {"sku": "x", "price": "EGP 1,200", "old_price": "ask", "original_price": "9"},
    ]
    predictions = json.dumps(
        [
            None,
            {"input_key": "", "predicted_value": 5},
            {"input_key": 1},
            {"input_key": "k", "x": []},
        ]
    )
    return {
        "catalog_api": [
            {"data": {"products": {"items": page}}}
            for page in (items, items[:3], [], None)
        ]
        + ["", '{"data"'],
        "vendor_menu": [
            {"vendor": {"name": 1}, "categories": sections},
            {"categories": {}},
            [],
            "null",
            "{} {}",
        ],
        "state_page": [
            f"<script id='page-state'>{text}</script>"
            for text in (json.dumps(page_state), "[1,", "{}")
        ]
        + ["<p>"],
        "model_reply": [
            f" ```json\n{predictions}\n``` ",
            f'{{"z": {predictions}, "a": []}}',
            f'{{"z": "note", "a": {predictions}}}',
            f"{predictions} as you asked",
            "{}",
        ],
    }


def _build_payloads() -> list[dict]:
    robots = f"# Sitemap: {SHOP_URL}/no.xml\r\nSITEMAP:{SHOP_URL}/1.xml\r\n Sitemap: indented\nSitemap:\nsitemap: {SHOP_URL}/1.xml"
    bodies = {
        "product_page": _build_product_pages(),
        "category_page": _build_category_pages(),
        "sitemap": _build_sitemaps(),
        "robots": [("/robots.txt", robots)],
    }
    for kind, documents in _build_json_bodies().items():
        texts = [
            document if isinstance(document, str) else json.dumps(document)
            for document in documents
        ]
        bodies[kind] = [
            (path, text) for path in ("/v1/product_brand", "/v1/") for text in texts
        ]
    successful = [
        {"kind": kind, "url": SHOP_URL + path, "body": body}
        for kind, pages in bodies.items()
        for path, body in pages
    ]
    failed = [
        row | failure
        for row in successful[::3]
        for failure in ({"http_status": 404}, {"body": None})
    ]
    other_feed = [row | {"feed": "mirror"} for row in successful[::2]]
    return _assign_ids(
        "fetch_id",
        other_feed + successful + failed,
        feed="shop",
        http_status=200,
        fetched_at=BASE_TIMESTAMP,
    )


def _build_storefront_products() -> list[dict]:
    variants = _generate_random_rows(
        {
            "id": [None, 7],
            "title": [None, "<b></b>", "Default Title", "أحمر"],
            "price": [None, "0", "ask", "1,200"],
            "compare_at_price": [None, "900", "1500"],
            "available": [None, True, False],
            "featured_image": [None, " ", "//cdn.example/v.jpg"],
        },
        9,
    )
    handles = [None, " ", "all", "a", "b", "c"]
    titles = ["", "Zed", "ب", "Alphabet"]
    collections = _generate_random_rows(
        {"handle": handles, "title": titles, "products_count": [None, 3, 9]}, 20
    )
    choices = {
        "feed": ["shop", "texts", "nobody"],
        "handle": [f"product-{number}" for number in range(20)],
        "collection": [None, *collections],
        "title": [None, "<p> </p>", 'Lamp, "big"\n', "مصباح"],
        "vendor": [None, "", "A &amp; B"],
        "product_type": [None, " ", "Lamps"],
        "body_html": TITLES,
        "tags": [None, [], [None, "Is Out Of Stock"], ["new"]],
        "images": [None, [], [None, "", "https://cdn.example/p.jpg"]],
        "variants": [None, [], [None, *variants], variants[:1]],
    }
    return _assign_ids(
        "snapshot_id",
        _generate_random_rows(choices, 200),
        shop_url=SHOP_URL,
        fetched_at=BASE_TIMESTAMP,
    )


def _build_category_nodes() -> list[dict]:
    edges = [
        ("2", "gone"),
        ("1", ""),
        ("2", "1"),
        ("3", "2"),
        ("orphan", "gone"),
        ("below orphan", "orphan"),
    ]
    edges += [
        ("loop", "loop"),
        ("x", "y"),
        ("y", "z"),
        ("z", "x"),
        ("below loop", "x"),
        ("chain0", None),
    ]
    edges += [(f"chain{depth}", f"chain{depth - 1}") for depth in range(1, 41)]
    names = [None, "Food", "", " ألعاب "]
    nodes = [
        {
            "feed": feed,
            "category_id": node,
            "parent_category": parent,
            "category_name": names[index % 4],
        }
        for feed, feed_edges in {"shop": edges, "mirror": edges[2:8]}.items()
        for index, (node, parent) in enumerate(feed_edges)
    ]
    return _assign_ids("entry_id", nodes, scraped_at=BASE_TIMESTAMP)


def _build_taxonomy_rules() -> list[dict]:
    rules = {
        "category_alias": {
            " Health & Beauty ": "beauty",
            "health & beauty": "health",
            "acme": "never",
        },
        "subcategory_alias": {"tv audio plus": "audio"},
        "category_rule": {
            "(broken": "never",
            r"\b(cola|milk)\b": "drinks",
            r"\bphones?\b": "tech",
            "(pro|l)$": "tools",
        },
        "subcategory_rule": {r"\bdairy\b": "dairy", r"\b(milk|tv)\b": "mixed"},
        "brand_noise": {"Acme": "Acme", "ACME!": "Acme", "ماركة": "Arabic"},
        "brand_name": {
            "ACME": "Acme",
            "acme": "Again",
            "Acme Pro": "Acme Pro",
            "Pro Kettle": "Pro",
            "élan": "Élan",
        },
        "color": {
            "red": "Red",
            "gold": "Gold",
            "أسود": "Black",
            "blue": "Blue",
            "black": "Black",
            "(x+": "Odd",
        },
        "category_keyword": {
            "pets": "pets",
            "pet-food": "pet food",
            "homeware": "home",
            "s/b": "slash",
        },
    }
    rows = [
        {"kind": kind, "pattern": pattern, "label": label}
        for kind, mapping in rules.items()
        for pattern, label in mapping.items()
    ]
    return _assign_ids("rule_id", rows)


def tables() -> dict[str, list[dict]]:
    """Build the rows for every input table, keyed by table name."""
    timestamps = [BASE_TIMESTAMP, BASE_TIMESTAMP + timedelta(minutes=30)]
    listings = _assign_ids(
        "listing_id",
        _generate_random_rows({**LISTING_VALUES, "datetimezone": timestamps}, 700),
    )
    staged_choices = {
        name: STAGED_VALUES.get(name) or VALUES_BY_TYPE[dtype]
        for name, dtype in STAGING_COLUMNS.items()
    }
    load_times = [
        datetime(2026, 6, 30),
        datetime(2026, 7, 1),
        *[datetime(2026, 9, 1)] * 60,
    ]
    staged = _assign_ids(
        "row_id",
        _generate_random_rows({**staged_choices, "loaded_at": load_times}, 800),
    )
    paths = ["", "/products/a", "/products/h", "/en/collections/a?utm_x=1"]
    paths += ["/collections/all/pet_--food/products/x-Y.html"]
    worklist_choices = {
        "feed": ["shop", "quiet"],
        "url": [
            *(SHOP_URL + path for path in paths),
            "/collections/products/.html",
            "//a.example/collections//b/#c",
            "?",
        ],
        "category": [None, "", " ", "Pets", "Toys"],
        "status": [None, "pending", "pending", "done", "error", ""],
        "error": [None, None, "", "timeout"],
        "source": [None, "sitemap"],
        "logged_at": timestamps,
    }
    cache_choices = {
        "target_field": [
            "product_category",
            "product_subcategory",
            "product_brand",
            "other",
        ],
        "input_key": ["", "!", "cola", "Cola 2 L", "milk 1 5 l", "500", "حليب ٢ لتر"],
        "predicted_value": [None, "", "n/a", "answer", "other answer"],
    }
    holidays = [
        (date(2026, 6, 13), "First"),
        (date(2026, 6, 13), "Second"),
        *[(date(2026, 3, 1), "Twice")] * 2,
    ]
    return {
        "raw_listings": listings,
        "listing_messages": _build_messages(listings[:200]),
        "feed_files": _build_feed_files(),
        "staged_listings": staged + staged[::7],
        "landed_payloads": _build_payloads(),
        "storefront_products": _build_storefront_products(),
        "category_nodes": _build_category_nodes(),
        "url_worklist": _assign_ids(
            "entry_id", _generate_random_rows(worklist_choices, 70)
        ),
        "prediction_cache": _assign_ids(
            "entry_id", _generate_random_rows(cache_choices, 40)
        ),
        "seller_profiles": [
            {
                "feed": "shop",
                "site_url": SHOP_URL,
                "availability_strategy": "stock_string",
                "image_handling": "placeholder",
            },
            {
                "feed": "texts",
                "price_strategy": "discount_text",
                "image_handling": "unknown",
                "minor_units": True,
            },
            {"feed": "zajelo", "price_strategy": "percent", "keep_row_seller": True},
            {
                "feed": "titles",
                "brand_strategy": "title_only",
                "dedup_key": "product_name",
                "price_strategy": "new",
            },
            {"feed": "blank", "availability_strategy": "price_positive"},
        ],
        "taxonomy_rules": _build_taxonomy_rules(),
        "holiday_calendar": _assign_ids(
            "holiday_id",
            [{"holiday_date": day, "holiday_name": name} for day, name in holidays],
        ),
    }
