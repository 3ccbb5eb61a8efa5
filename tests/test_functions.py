"""Tests for column expressions, using fixed examples and, where a reference implementation exists, random input."""

import csv
import io
import random
import re
from datetime import UTC, date, datetime, timedelta, timezone

import pytest
from pyspark.sql.functions import array, col, lit, transform

from shelfscope.functions import (
    avro,
    csv_text,
    json_values,
    matching,
    numbers,
    stock,
    temporal,
    text,
    title_keys,
    urls,
)
from shelfscope.functions.markup import Selector
from tests.brute_force import feeds, text as plain
from tests.helpers import evaluate_expression

# The corrupted text in these examples is synthetic.
EXAMPLES = {
    text.matching_form: {
        "Health&amp;Beauty": "health & beauty",
        "TV/Audio+": "tv audio plus",
        "N/A": "n a",
        "Unknown": None,
        "Unknown!": "unknown",
        "-": None,
        "ألعاب": None,
    },
    text.is_placeholder: {
        None: True,
        " N\\A ": True,
        "--": True,
        "\tnull": False,
        "nana": False,
    },
    text.clean_text: {
        None: "",
        "<STYLE>p{}</style>A<br>B &amp;lt; Câ€™s": "A B &lt; C's",
        "1 < 2": "1 < 2",
    },
    text.without_arabic: {"خلاط Acme من 650": "Acme 650", "خلاط -": ""},
    text.is_mostly_arabic: {
        "خلاط كبير": True,
        "خلاط": False,
        "خلاط كبير for the family kitchen table": False,
    },
    text.slug: {" Pets > Cat-Food! ": "pets_cat_food", "ألعاب": None},
    numbers.amount: {
        "EGP 1,299.50": 1299.5,
        "-5": 5.0,
        "10 - 20": 10.0,
        "٨٠": None,
        None: None,
    },
    numbers.signed_number: {" -5.5 ": -5.5, "1,299": None, "1e3": None, "NaN": None},
    stock.stock_status: {
        "Not Available": "out_of_stock",
        "x/InStock": "in_stock",
        "00": "out_of_stock",
        "": "unknown",
    },
    stock.parse_flag: {
        " YES": 1,
        "عندنا": 1,
        "24": 24,
        "1234567890": 0,
        "in_stock": 0,
        None: 0,
    },
    title_keys.name_key: {
        "Tom &amp; Jerry's A+ (حليب)": "tom & jerry's a plus حليب",
        None: "",
    },
    title_keys.classification_key: {
        "cola 330ml pack of 6": "cola",
        "500": "500",
        "ka467 2x": "ka467 2x",
    },
    temporal.parse_utc: {
        "2026-06-13 13:40:38": datetime(2026, 6, 13, 13, 40, 38),
        "2026-06-13T01:00:00.5+03:30": datetime(2026, 6, 12, 21, 30, 0, 500000),
        "2026-02-30 00:00:00": None,
        "2026-06-13": None,
    },
    temporal.date_of_id: {"20240229": date(2024, 2, 29), "20260229": None, "5": None},
    urls.canonical_url: {
        " HTTP://Shop.Example/ar/a B?UTM_x=1&amp;id=7&#top": "https://shop.example/a B?id=7",
        "//shop.example?gclid=1": "https://shop.example/",
        "/relative": None,
        "mailto:a@shop.example": None,
    },
    json_values.quote_numbers: {
        '{"a 1,": [1.50, -2e3], "b": "\\"3]"}': '{"a 1,": ["1.50", "-2e3"], "b": "\\"3]"}'
    },
}


def random_texts(fragments, count=400, longest=8):
    rng = random.Random(len(fragments))
    return [
        "".join(rng.choices(fragments, k=rng.randint(0, longest))) for _ in range(count)
    ]


@pytest.mark.parametrize("ansi", ["true", "false"])
@pytest.mark.parametrize("function", EXAMPLES, ids=lambda function: function.__name__)
def test_expressions_return_expected_values(spark, settings, function, ansi):
    settings({"spark.sql.ansi.enabled": ansi})
    assert evaluate_expression(spark, function("value"), EXAMPLES[function]) == list(
        EXAMPLES[function].values()
    )


def test_cleaning_matches_single_pass_decoder(spark):
    texts = random_texts(
        ["&", "amp;", "&lt;", "&gt;", "<", ">", "b", " ", "\n", "&nbsp;", "Â", "&#39;"],
        longest=12,
    )
    assert evaluate_expression(spark, text.clean_or_null("value"), texts) == [
        plain.clean(value) for value in texts
    ]


def test_clean_text_handles_each_artifact_in_isolation(spark):
    artifacts = [
        *plain.WHITESPACE,
        "  ",
        "\xa0",
        "<i>",
        "â€“",
        *map(chr, plain.INVISIBLE_CHARS),
        *(f"&{entity};" for entity in plain.HTML_ENTITIES),
    ]
    texts = [f"a{artifact}b" for artifact in artifacts]
    assert evaluate_expression(spark, text.clean_text("value"), texts) == [
        plain.clean(value) for value in texts
    ]


def test_resolve_link_matches_reference_implementation(spark):
    base_url = "HTTP://Shop.example/a?page=1"
    links = random_texts(
        [
            "https://",
            "/",
            "/ar",
            "/en/",
            "Host",
            "?",
            "&",
            "&amp;",
            "utm_a=1",
            "id=2",
            "#",
            " ",
        ]
    )
    assert evaluate_expression(
        spark, urls.resolve_link("value", lit(base_url)), links
    ) == [plain.resolve_href(link, base_url) for link in links]


def test_combined_regex_rules_preserve_precedence(spark):
    patterns = [
        r"\b(cat food|leash)\b",
        r"\bcats?\b",
        "(tek|pro)$",
        r"\b(food|cat food bowls?)\b",
        r"\bbowl|s\b",
    ]
    rules = [(pattern, str(index)) for index, pattern in enumerate(patterns)]
    texts = random_texts(
        ["cat", "cat ", "food", "food ", "bowl", "s", " ", "'", "pro", "leash"],
        longest=5,
    )
    expected = [
        plain.first(*(label for pattern, label in rules if re.search(pattern, value)))
        for value in texts
    ]
    assert set(expected) == {None, *"01234"}
    assert (
        evaluate_expression(spark, matching.first_matching_rule("value", rules), texts)
        == expected
    )


def test_parse_json_rejects_trailing_content_and_empty_input(spark):
    cases = {
        "[1]": True,
        " null ": True,
        "[1]]": False,
        "{} x": False,
        "1, 2": False,
        "": False,
        None: False,
    }
    assert evaluate_expression(
        spark, json_values.parse_json("value").isNotNull(), cases
    ) == list(cases.values())


def test_selector_ignores_matches_inside_other_attributes(spark):
    cases = {
        '<img data-src="a" alt="x src=b >" src=\'c\'>': "c",
        "<img src=d>": "d",
        '<image src="e">': None,
    }
    assert evaluate_expression(
        spark, Selector("img").attribute("value", "src"), cases
    ) == list(cases.values())


@pytest.mark.parametrize("markup", [str, col])
@pytest.mark.parametrize(
    "selector",
    [Selector("del"), Selector(("del", "s")), Selector(css_class=("old", "w.s"))],
)
def test_selector_distinguishes_null_markup_from_no_match(spark, selector, markup):
    # Synthetic edge cases, including truncated markup.
    cases = {
        None: None,
        "": [],
        "<p>new</p>": [],
        "<delta class='older was'>old del</delta>": [],
        "<del class=old>cut off": [],
        "<del title='a < b > c' class='x old'>9</del >": ["9"],
        '<del class="w.s">٩<b>8</b></del><del class=w.s></del>': ["٩<b>8</b>", ""],
    }
    assert evaluate_expression(
        spark, selector.contents(markup("value")), cases
    ) == list(cases.values())


def test_csv_parser_reads_stdlib_writer_output(spark):
    cells = random_texts(
        ['"', ",", "\n", "\r\n", "\\", "a", "ب", " "], count=900, longest=4
    )
    rows = [cells[start : start + 3] for start in range(0, len(cells), 3)]
    buffer = io.StringIO()
    csv.writer(buffer).writerows(rows)

    def parse_record(record):
        return array(
            *(
                csv_text.cell_value(csv_text.csv_cells(record), lit(position))
                for position in range(3)
            )
        )

    expected = [[cell.strip() or None for cell in row] for row in rows]
    assert evaluate_expression(
        spark,
        transform(csv_text.csv_records("value"), parse_record),
        [buffer.getvalue()],
    ) == [expected]


def test_avro_records_round_trip_at_length_prefix_boundaries(spark):
    records = [
        [None, "", "حليب\n"],
        *(["x" * size, None, "y"] for size in (63, 64, 8191, 8192, 2**20)),
    ]
    encoded = avro.encode_record("value")
    assert evaluate_expression(spark, encoded, records, "array<string>") == [
        feeds.encode(record) for record in records
    ]
    assert (
        evaluate_expression(
            spark, avro.decode_record(encoded, 3), records, "array<string>"
        )
        == records
    )


@pytest.mark.parametrize("batch_size", ["1", "7", "10000"])
def test_batched_avro_decoding_matches_reference_on_random_bytes(
    spark, settings, batch_size
):
    settings({"spark.sql.execution.arrow.maxRecordsPerBatch": batch_size})
    fragments = [
        "\0",
        "\2",
        "\2\2a",
        "\2\4\xd8\xa8",
        "\2\2\xd8",
        "\2\x82\0",
        "\3",
        "\xff",
    ]
    values = [
        None,
        *(
            value.encode("latin-1")
            for value in random_texts(fragments, count=1500, longest=4)
        ),
    ]
    expected = [feeds.decode(value, 2) for value in values]
    assert sum(fields is not None for fields in expected) > 30
    assert (
        evaluate_expression(spark, avro.decode_record("value", 2), values, "binary")
        == expected
    )


def test_time_zone_aware_timestamps_are_converted_to_utc(spark):
    timestamp = datetime(2026, 11, 1, 8, 30, tzinfo=timezone(timedelta(hours=2)))
    expected = timestamp.astimezone(UTC).replace(tzinfo=None)
    assert evaluate_expression(spark, temporal.utc_literal(timestamp), [None]) == [
        expected
    ]
    assert evaluate_expression(
        spark, temporal.to_utc("value"), [timestamp], "timestamp"
    ) == [expected]
