"""Parse and validate seller exports stored one file per row, as in the ``feed_files`` table.

Each file is parsed using its own header, so one query plan handles every layout and a bad file cannot affect others.
"""

from collections.abc import Mapping, Sequence
from functools import reduce
from operator import or_

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_join,
    array_size,
    coalesce,
    col,
    get,
    isnotnull,
    isnull,
    lit,
    posexplode,
    posexplode_outer,
    size,
    sort_array,
    to_json,
    transform,
    when,
)

from shelfscope.functions.binding import bind
from shelfscope.functions.csv_text import (
    cell_value,
    column_positions,
    csv_cells,
    csv_records,
)
from shelfscope.functions.json_values import elements, parse_json, quote_numbers
from shelfscope.functions.matching import constant
from shelfscope.functions.text import extract_all, null_if_empty, trim_whitespace
from shelfscope.schemas import LISTING_FIELDS

REQUIRED_FIELDS = ("product_url", "product_current_price")

# Alternative source column names for each field, in order of preference.
FIELD_ALIASES = {
    "title": ("name", "product_name"),
    "name": ("title", "product_name"),
    "product_current_price": ("price", "current_price", "sale_price"),
    "product_old_price": ("old_price", "original_price", "regular_price"),
    "product_discount": ("discount",),
    "product_url": ("url", "link"),
    "product_image_url": ("image_url", "image", "thumbnail"),
    "product_seller": ("seller", "store", "vendor"),
    "product_availability": ("availability",),
    "product_category": ("category",),
    "product_subcategory": ("subcategory",),
    "product_brand": ("brand",),
}

Aliases = Mapping[str, Sequence[str]]


def _is_csv() -> Column:
    return col("file_format") == "csv"


def _split_csv_records(files_df: DataFrame, names: Sequence[str]) -> DataFrame:
    """Add ``_records`` (each CSV file's data rows) and ``_positions`` (the indexes of ``names`` in its header)."""
    lines = col("_lines")
    csv_cols = {
        "_positions": column_positions(get(lines, 0), names),
        "_records": F.slice(lines, 2, array_size(lines)),
    }
    return (
        files_df.withColumn("_lines", when(_is_csv(), csv_records("content")))
        .withColumns(csv_cols)
        .drop("_lines")
    )


def _extract_csv_values(record_col: str) -> Column:
    """Extract the record's values at the column indexes in ``_positions``."""
    return bind(
        csv_cells(record_col),
        lambda cells: transform("_positions", lambda pos: cell_value(cells, pos)),
    )


def _with_validation_status(files_df: DataFrame) -> DataFrame:
    positions = {
        name: col("_positions")[index] for index, name in enumerate(LISTING_FIELDS)
    }

    def is_missing_required_field(cells: Column) -> Column:
        return reduce(
            or_,
            (cell_value(cells, positions[name]).isNull() for name in REQUIRED_FIELDS),
        )

    missing_cols = F.filter(
        constant(LISTING_FIELDS, "array<string>"),
        lambda _, index: col("_positions")[index] < 0,
    )
    validation_cols = {
        "missing_columns": array_join(sort_array(missing_cols), ", "),
        "row_count": size("_records").cast("long"),
        "invalid_rows": size(
            F.filter(
                "_records",
                lambda record: bind(csv_cells(record), is_missing_required_field),
            )
        ).cast("long"),
    }
    status = (
        when(col("missing_columns") != "", "missing_columns")
        .when(col("row_count") == 0, "empty")
        .when(col("invalid_rows") > 0, "invalid_rows")
        .otherwise("valid")
    )
    return (
        _split_csv_records(files_df.where(_is_csv()), LISTING_FIELDS)
        .withColumns(validation_cols)
        .withColumn("status", status)
    )


def validate_feed_files(files_df: DataFrame) -> DataFrame:
    """Validate CSV files for publishing: all listing fields, at least one record, and a URL and price per record."""
    return _with_validation_status(files_df).select(
        "file_id", "feed", "status", "missing_columns", "row_count", "invalid_rows"
    )


def explode_listing_records(files_df: DataFrame) -> DataFrame:
    """Explode each CSV file into one row per record, with ``record_index`` and an array of trimmed listing ``fields``.

    Input columns other than ``content`` are preserved, and each file's records stay contiguous and in order.
    """
    exploded_df = _split_csv_records(files_df, LISTING_FIELDS).select(
        "*", posexplode_outer("_records").alias("_index", "_record")
    )
    columns = [*files_df.drop("content").columns, col("_index").alias("record_index")]
    return exploded_df.where(isnotnull("_index")).select(
        *columns, _extract_csv_values("_record").alias("fields")
    )


def resolve_field_aliases(
    aliases: Aliases = FIELD_ALIASES,
) -> dict[str, tuple[str, ...]]:
    """Map each listing field to its accepted source column names, canonical name first."""
    return {field: (field, *aliases.get(field, ())) for field in LISTING_FIELDS}


def _split_json_array(content_col: str) -> Column:
    return transform(
        elements(parse_json(quote_numbers(content_col))),
        lambda element: to_json(element),
    )


def _extract_json_values(record_col: str, names: Sequence[str]) -> Column:
    """Extract the trimmed values of the given keys, or null if the record is not a JSON object."""

    def extract_values(json_map: Column) -> Column:
        values = transform(
            constant(names, "array<string>"),
            lambda name: null_if_empty(trim_whitespace(json_map[name])),
        )
        return when(json_map.isNotNull(), values)

    return bind(
        parse_json(quote_numbers(record_col)).try_cast("map<string, string>"),
        extract_values,
    )


def conform_feed_records(
    files_df: DataFrame, aliases: Aliases = FIELD_ALIASES
) -> DataFrame:
    """Parse CSV, JSON Lines and JSON files into one row per record, with the listing fields as trimmed strings.

    An unparseable record or file produces one row with ``problem`` set.
    """
    field_aliases = resolve_field_aliases(aliases)
    names = list(
        dict.fromkeys(
            name for candidates in field_aliases.values() for name in candidates
        )
    )
    file_format = col("file_format")
    records = (
        when(_is_csv(), col("_records"))
        .when(file_format == "jsonl", extract_all("content", r"\S[^\n]*"))
        .when(file_format == "json", _split_json_array("content"))
    )
    fields = [
        coalesce(*(col("_values")[names.index(name)] for name in candidates)).alias(
            field
        )
        for field, candidates in field_aliases.items()
    ]
    problem = when(isnull("_record"), "unreadable file").when(
        isnull("_values"), "unreadable record"
    )
    return (
        _split_csv_records(files_df, names)
        .select(
            "*",
            posexplode(coalesce(records, array(lit(None)))).alias(
                "record_index", "_record"
            ),
        )
        .withColumn(
            "_values",
            when(_is_csv(), _extract_csv_values("_record")).otherwise(
                _extract_json_values("_record", names)
            ),
        )
        .select(
            "file_id",
            "feed",
            "landed_at",
            "record_index",
            *fields,
            problem.alias("problem")
        )
    )
