"""Read seller exports and saved pages from a landing folder laid out as ``<folder>/<feed>/.../<file>``."""

from collections.abc import Iterable, Mapping

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    lit,
    make_valid_utf8,
    monotonically_increasing_id,
    pmod,
    regexp_extract,
    substr,
    substring_index,
    unix_seconds,
    xxhash64,
)

from shelfscope.functions.temporal import to_utc
from shelfscope.functions.text import null_if_empty, trim_whitespace
from shelfscope.jvm import Folder
from shelfscope.operators.extraction.fetches import HTTP_OK
from shelfscope.operators.joins import lookup_join
from shelfscope.operators.relational import union_all
from shelfscope.schemas import LISTING_FIELDS, to_ddl
from shelfscope.sources.feeds import FIELD_ALIASES, Aliases, resolve_field_aliases

CSV_OPTIONS = {
    "header": "true",
    "multiLine": "true",
    "escape": '"',
    "enforceSchema": "false",
}

_IDS_PER_SECOND = 2**31


def _read_whole_files(
    spark: SparkSession, folder: str, extensions: Iterable[str]
) -> DataFrame:
    """Read one row per file. IDs derive from mtime and path, so they increase with arrival time and are stable."""
    reader = spark.read.format("binaryFile").option("recursiveFileLookup", True)
    files_df = reader.load(folder, pathGlobFilter=f"*.{{{','.join(extensions)}}}")
    relative_path = substr(
        "path", lit(len(Folder(spark, folder).full_name()) + len("/") + 1)
    )
    file_id = unix_seconds("modificationTime") * _IDS_PER_SECOND + pmod(
        xxhash64(relative_path), _IDS_PER_SECOND
    )
    return files_df.select(
        file_id.alias("file_id"),
        regexp_extract(relative_path, r"\A([^/]+)(?:/|\.[^./]+\z)", 1).alias("feed"),
        relative_path.alias("file_path"),
        substring_index("path", ".", -1).alias("file_format"),
        to_utc("modificationTime").alias("landed_at"),
        make_valid_utf8(F.col("content").cast("string")).alias("content"),
    )


def read_feed_files(spark: SparkSession, folder: str) -> DataFrame:
    """Read a landing folder's CSV, JSON Lines and JSON files into the ``feed_files`` schema.

    A top-level file uses its own name as the feed name, and zero-byte files are skipped. Each file is loaded as a
    single value, so prefer :func:`read_seller_files` for exports of hundreds of megabytes.
    """
    return _read_whole_files(spark, folder, ("csv", "jsonl", "json"))


def read_landed_pages(
    spark: SparkSession, folder: str, plan_df: DataFrame
) -> DataFrame:
    """Read saved HTML files into the ``landed_payloads`` schema.

    ``plan_df`` maps each ``file_path`` to its ``url``, ``kind`` and any extra columns, such as a planned category.
    Pages missing from the plan default to category pages, with the file path as their URL.
    """
    pages_df = lookup_join(
        _read_whole_files(spark, folder, ("html", "htm")), plan_df, ["file_path"]
    )
    return pages_df.select(
        F.col("file_id").alias("fetch_id"),
        "feed",
        coalesce("url", "file_path").alias("url"),
        coalesce("kind", lit("category_page")).alias("kind"),
        lit(HTTP_OK).alias("http_status"),
        F.col("landed_at").alias("fetched_at"),
        F.col("content").alias("body"),
        *plan_df.drop("file_path", "url", "kind").columns,
    )


def conform_listings(
    df: DataFrame, aliases: Aliases = FIELD_ALIASES, *also: Column
) -> DataFrame:
    """Map any input schema to the listing fields, taking the first non-blank value among each field's source names."""
    null_string = lit(None).cast("string")

    def coalesce_non_blank(names: Iterable[str]) -> Column:
        source_cols = (
            F.col(name).cast("string") for name in names if name in df.columns
        )
        return coalesce(
            *(null_if_empty(trim_whitespace(col)) for col in source_cols), null_string
        )

    return df.select(
        *(
            coalesce_non_blank(names).alias(field)
            for field, names in resolve_field_aliases(aliases).items()
        ),
        *also,
    )


def read_seller_csv(spark: SparkSession, path: str | list[str]) -> DataFrame:
    """Read CSV files of any size with all columns as strings. Fails if the files' headers differ."""
    return spark.read.options(**CSV_OPTIONS).csv(path)


def read_listing_csv(spark: SparkSession, path: str | list[str]) -> DataFrame:
    """Read only the listing fields from CSV files with canonical column names, trimming values and nulling blanks."""
    return conform_listings(read_seller_csv(spark, path), aliases={})


def read_json_records(
    spark: SparkSession,
    path: str | list[str],
    aliases: Aliases = FIELD_ALIASES,
    also: Iterable[str] = (),
) -> DataFrame:
    """Read known fields as strings from JSON Lines files, or from whole-file arrays if the path ends in ``.json``.

    Fails on malformed JSON. To tolerate it, use ``conform_feed_records`` on the output of :func:`read_feed_files`.
    """
    field_types = {
        name: "string"
        for candidates in (*resolve_field_aliases(aliases).values(), also)
        for name in candidates
    }
    is_multiline = (path if isinstance(path, str) else path[0]).endswith(".json")
    return spark.read.schema(to_ddl(field_types)).json(
        path, multiLine=is_multiline, mode="FAILFAST"
    )


def read_seller_files(
    spark: SparkSession, path: str | list[str], id_column: str | None = None
) -> DataFrame:
    """Read one seller's CSV or JSON files of any size into the listing fields plus a ``position`` column.

    ``position`` comes from ``id_column`` if given and otherwise increases in read order. CSV files that have all the
    listing fields keep their values, except that empty strings become null. Any other schema is conformed.
    """
    is_json = (path if isinstance(path, str) else path[0]).endswith((".json", ".jsonl"))
    id_cols = [id_column] if id_column else []
    df = (
        read_json_records(spark, path, also=id_cols)
        if is_json
        else read_seller_csv(spark, path)
    )
    position = (
        F.col(id_column).cast("bigint") if id_column else monotonically_increasing_id()
    ).alias("position")
    if is_json or not set(LISTING_FIELDS) <= set(df.columns):
        return conform_listings(df, FIELD_ALIASES, position)
    return df.select(
        *(null_if_empty(field).alias(field) for field in LISTING_FIELDS), position
    )


def union_seller_feeds(
    feeds: Mapping[str, DataFrame], aliases: Aliases = FIELD_ALIASES
) -> DataFrame:
    """Conform seller feeds of any schema to the listing fields and union them, adding a ``seller`` column."""
    return union_all(
        conform_listings(df, aliases).select(lit(seller).alias("seller"), "*")
        for seller, df in feeds.items()
    )
