"""URL parsing and normalization. No percent-encoding or decoding is applied.

Uses regular expressions because ``parse_url`` rejects some shop URLs, such as those containing spaces.
"""

from pyspark.sql import Column
from pyspark.sql.functions import (
    array_join,
    concat,
    concat_ws,
    lit,
    lower,
    regexp_extract,
    regexp_replace,
    when,
)

from shelfscope.functions.binding import ColumnOrName, bind
from shelfscope.functions.text import (
    any_of,
    extract,
    extract_all,
    null_if_empty,
    replace,
    trim_whitespace,
)

# Query parameters with these prefixes do not affect which page a URL identifies.
TRACKING_PREFIXES = ("utm_", "fbclid", "gclid", "___store", "___from_store")
LOCALES = ("ar", "en")

_SCHEME_AND_HOST = r"(?:[A-Za-z][A-Za-z0-9+.-]*+:)?//[^/?#]*+"


def url_origin(url: ColumnOrName) -> Column:
    """Return the scheme and host of an HTTP(S) URL, or null."""
    return extract(url, r"(?i)\Ahttps?://[^/?#]+")


def normalized_host(url: ColumnOrName) -> Column:
    """Return the lowercase host of an HTTP(S) URL without a leading ``www.``, or null."""
    return lower(extract(url, r"(?i)\Ahttps?://(?:www\.)?([^/?#]+)", 1))


def url_path(url: ColumnOrName) -> Column:
    """Return the path of an absolute or relative URL, excluding the query string and fragment."""
    return regexp_extract(url, rf"\A(?:{_SCHEME_AND_HOST})?([^?#]*)", 1)


def url_query(url: ColumnOrName) -> Column:
    """Return the query string without the leading ``?``, or an empty string if there is none."""
    return regexp_extract(url, r"\A[^?#]*+\?([^#]*)", 1)


def query_parameter(
    url: ColumnOrName, name: str, value_pattern: str = "[^&]+"
) -> Column:
    """Return the first value of the named query parameter that matches ``value_pattern``, or null."""
    return extract(
        url_query(url), rf"(?:\A|&){any_of([name])}=({value_pattern})(?:&|\z)", 1
    )


def web_url(url: ColumnOrName) -> Column:
    """Return the trimmed URL if it starts with ``http://`` or ``https://``, otherwise null."""
    return extract(trim_whitespace(url), r"(?s)\Ahttps?://.*")


def with_scheme(url: ColumnOrName) -> Column:
    """Prepend ``https:`` to a protocol-relative URL (one starting with ``//``)."""
    return regexp_replace(url, r"\A//", "https://")


def absolute_url(url: ColumnOrName, site: ColumnOrName) -> Column:
    """Apply :func:`with_scheme` and prepend ``site`` to root-relative URLs, which become null if ``site`` is null."""
    return bind(
        with_scheme(url),
        lambda col: when(col.startswith("/"), concat(site, col)).otherwise(col),
    )


def canonical_url(url: ColumnOrName, site: ColumnOrName | None = None) -> Column:
    """Return the canonical ``https`` form of a URL, or null if it does not resolve to an HTTP(S) URL.

    Lowercases the host and drops the fragment, any leading locale segment, and empty or tracking parameters.
    """

    def canonicalize(absolute: Column) -> Column:
        host = lower(extract(absolute, r"(?i)\Ahttps?://([^/?#]+)", 1))
        path = regexp_extract(
            absolute, rf"\A{_SCHEME_AND_HOST}(?:/{any_of(LOCALES)}(?=/))?/?([^?#]*)", 1
        )
        parameters = extract_all(
            url_query(absolute),
            rf"(?i)(?:\A|&)(?!{any_of(TRACKING_PREFIXES)})([^&]+)",
            1,
        )
        query = when(absolute.contains("?"), null_if_empty(array_join(parameters, "&")))
        return concat(lit("https://"), host, lit("/"), concat_ws("?", path, query))

    site = lit(None) if site is None else site
    return bind(
        absolute_url(replace(trim_whitespace(url), "&amp;", "&"), site), canonicalize
    )


def resolve_link(href: ColumnOrName, page_url: ColumnOrName) -> Column:
    """Resolve a link on ``page_url`` to a canonical URL. A query-only link resolves against the page itself."""
    base_url = regexp_extract(page_url, r"\A[^?#]*", 0)
    target = bind(
        trim_whitespace(href),
        lambda col: when(col.startswith("?"), concat(base_url, col)).otherwise(col),
    )
    return canonical_url(target, url_origin(page_url))
