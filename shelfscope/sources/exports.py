"""CSV and JSON exports of catalogs and reports for external consumers. Output paths must not already exist."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import concat_ws, md5, substring

from shelfscope.functions.text import slug
from shelfscope.sources.workspace import run_concurrently

# Escape quotes by doubling them and preserve whitespace, for spreadsheet compatibility.
CSV_OPTIONS = {
    "header": "true",
    "escape": '"',
    "encoding": "UTF-8",
    "ignoreLeadingWhiteSpace": "false",
    "ignoreTrailingWhiteSpace": "false",
}


def export_json(df: DataFrame, path: str, compression: str = "none") -> None:
    """Write JSON Lines files, including null fields."""
    df.write.json(path, compression=compression, ignoreNullFields=False)


def export_csv(df: DataFrame, path: str, compression: str = "none") -> None:
    """Write CSV files, each with a header row."""
    df.write.options(**CSV_OPTIONS).csv(path, compression=compression)


def export_catalog(df: DataFrame, folder: str, compression: str = "none") -> None:
    """Write ``df`` to the ``csv`` and ``json`` subfolders. It is evaluated twice, so materialize it first."""
    run_concurrently(
        df.sparkSession,
        [
            lambda: export_csv(df, f"{folder}/csv", compression),
            lambda: export_json(df, f"{folder}/json", compression),
        ],
    )


def export_csv_per_seller(df: DataFrame, folder: str) -> None:
    """Write CSV files partitioned by seller, using a slug and hash as a filesystem-safe partition value."""
    partition_value = concat_ws(
        "-", substring(slug("seller"), 1, 64), substring(md5("seller"), 1, 12)
    )
    df.withColumn("of", partition_value).write.options(**CSV_OPTIONS).partitionBy(
        "of"
    ).csv(folder)
