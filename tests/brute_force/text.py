"""Scalar helpers for cleaning text and parsing amounts, URLs and JSON."""

import json
import re

WHITESPACE = " \t\n\x0b\f\r"
HTML_ENTITIES = {"amp": "&", "lt": "<", "gt": ">", "quot": '"', "#39": "'", "nbsp": " "}
INVISIBLE_CHARS = dict.fromkeys(
    [0xC2, 0xFFFD, *range(0x200B, 0x2010), *range(0x202A, 0x202F)]
)
INVALID_JSON = object()


def clean(text):
    text = re.sub(
        r"<(script|style)\b.*?</\1\s*>",
        " ",
        text or "",
        flags=re.IGNORECASE | re.DOTALL,
    )
    text = re.sub(
        r"&(amp|lt|gt|quot|#39|nbsp);",
        lambda entity: HTML_ENTITIES[entity[1]],
        re.sub("<[^>]+>", " ", text),
    )
    text = text.replace("â€“", "-").replace("â€™", "'").translate(INVISIBLE_CHARS)
    return re.sub(f"[{WHITESPACE}\xa0]+", " ", text).strip(" ") or None


def non_blank(text):
    return text if text and text.strip(WHITESPACE) else None


def first(*values):
    return next((value for value in values if value is not None), None)


def is_number(value):
    return isinstance(value, int | float) and not isinstance(value, bool)


def parse_amount(value):
    if is_number(value):
        return float(value)
    match = isinstance(value, str) and re.search(
        r"[0-9]+(\.[0-9]+)?", value.replace(",", "")
    )
    return float(match[0]) if match else None


def stock_status(availability_text):
    normalized = re.sub(f"[{WHITESPACE}_-]", "", (availability_text or "").lower())
    quantity = (
        int(normalized) if normalized.isascii() and normalized.isdigit() else None
    )
    out_of_stock_keywords = ("outofstock", "unavailable", "notavailable", "غيرمتوفر")
    if (
        any(keyword in normalized for keyword in out_of_stock_keywords)
        or normalized in ("false", "no")
        or quantity == 0
    ):
        return "out_of_stock"
    if (
        any(keyword in normalized for keyword in ("instock", "available", "متوفر"))
        or normalized in ("true", "yes")
        or quantity
    ):
        return "in_stock"
    return "unknown"


def split_url(url):
    """Split a URL into its scheme, host, path and query."""
    base_url, _, query = url.partition("#")[0].partition("?")
    scheme, separator, rest = base_url.partition("://")
    if not separator or scheme.lower() not in ("http", "https"):
        return None, None, base_url, query
    host, slash, path = rest.partition("/")
    return scheme, host, slash + path, query


def get_origin(url):
    scheme, host, _, _ = split_url(url)
    return f"{scheme}://{host}" if host else None


def to_absolute_url(url, origin):
    if url.startswith("//"):
        return "https:" + url
    return (origin and origin + url) if url.startswith("/") else url


def canonicalize_url(url, origin=None):
    _, host, path, query = split_url(
        to_absolute_url(url.strip(WHITESPACE).replace("&amp;", "&"), origin) or ""
    )
    if not host:
        return None
    tracking_prefixes = ("utm_", "fbclid", "gclid", "___store", "___from_store")
    query_params = [
        parameter
        for parameter in query.split("&")
        if parameter and not parameter.lower().startswith(tracking_prefixes)
    ]
    path = path[3:] if path.startswith(("/ar/", "/en/")) else path or "/"
    return f"https://{host.lower()}{path}" + (
        "?" + "&".join(query_params) if query_params else ""
    )


def resolve_href(href, page_url):
    href = href.strip(WHITESPACE)
    return canonicalize_url(
        re.split("[?#]", page_url)[0] + href if href.startswith("?") else href,
        get_origin(page_url),
    )


def load_json(text, **options):
    def reject_constant(constant):
        raise ValueError(constant)

    try:
        return json.loads(text, parse_constant=reject_constant, **options)
    except ValueError:
        return INVALID_JSON


def get_nested_value(value, path, expected_type=object):
    """Return the value at a dotted path if it has the expected type, else None; ``float`` accepts any number."""
    for key in path.split("."):
        value = value.get(key) if isinstance(value, dict) else None
    if expected_type is float:
        return float(value) if is_number(value) else None
    return value if isinstance(value, expected_type) else None
