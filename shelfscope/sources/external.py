"""Read and write tables in a Spark catalog, or in an external warehouse through an installed connector."""

import logging
import re
from collections.abc import Mapping
from datetime import datetime
from typing import Literal
from urllib.parse import unquote

from pyspark.sql import DataFrame, SparkSession

from shelfscope.functions.matching import sql_text
from shelfscope.operators.cleaning.calendar import clamp_temporal
from shelfscope.sources.stored import BatchTable

log = logging.getLogger(__name__)

Mode = Literal["append", "replace"]


def _lowercase_column_names(df: DataFrame) -> DataFrame:
    return df.toDF(*(name.lower() for name in df.columns))


def _prepare_for_warehouse(df: DataFrame, as_of: datetime) -> DataFrame:
    """Uppercase the column names and replace dates outside the warehouse's supported range with ``as_of``."""
    return clamp_temporal(df, as_of).toDF(*(name.upper() for name in df.columns))


class CatalogTable:
    """A Parquet table partitioned by ``load_number`` and registered in the session catalog for SQL access.

    A load's files are committed before its partition is registered. Replace mode only drops earlier partitions from
    the catalog and never deletes files. A new namespace is created in ``folder``, by default in Spark's warehouse dir.
    """

    def __init__(
        self, spark: SparkSession, namespace: str, name: str, folder: str | None = None
    ):
        if not re.fullmatch(r"\w+\.\w+", f"{namespace}.{name}", re.ASCII):
            raise ValueError(
                "namespace and name may hold only letters, digits and underscores"
            )
        self._spark = spark
        self._namespace = namespace
        self._table = name
        self._folder = folder
        self.name = f"`{namespace}`.`{name}`"

    def _files(self) -> BatchTable:
        location_clause = f"LOCATION {sql_text(self._folder)}" if self._folder else ""
        self._spark.sql(
            f"CREATE NAMESPACE IF NOT EXISTS `{self._namespace}` {location_clause}"
        )
        root = unquote(self._spark.catalog.getDatabase(self._namespace).locationUri)
        return BatchTable(self._spark, f"{root}/{self._table.lower()}")

    def deliver(self, df: DataFrame, load_number: int, mode: Mode = "append") -> int:
        """Write a load and return the number of rows written (0 on a retry). Creates the namespace and table if needed."""
        if mode not in ("append", "replace"):
            raise ValueError(f"unknown mode {mode!r}")
        table = self._files()
        is_retry = any(batch.number == load_number for batch in table.batches())
        stored_df = (table.append if mode == "append" else table.replace)(
            df, load_number
        )
        load_col = "LOAD_NUMBER" if "".join(df.columns).isupper() else "load_number"
        self._spark.sql(
            f"CREATE TABLE IF NOT EXISTS {self.name} ({stored_df.schema.toDDL()}, {load_col} int) USING parquet "
            f"PARTITIONED BY ({load_col}) LOCATION {sql_text(table.path)}"
        )
        live_batches = table.live_batches()
        if drop_specs := [
            f"PARTITION ({load_col} = {batch.number})"
            for batch in table.batches()
            if batch not in live_batches
        ]:
            self._spark.sql(
                f"ALTER TABLE {self.name} DROP IF EXISTS {', '.join(drop_specs)}"
            )
        locations = {
            batch.number: sql_text(f"{table.path}/{batch.folder}")
            for batch in live_batches
        }
        add_specs = " ".join(
            f"PARTITION ({load_col} = {load}) LOCATION {path}"
            for load, path in locations.items()
        )
        self._spark.sql(f"ALTER TABLE {self.name} ADD IF NOT EXISTS {add_specs}")
        self._spark.catalog.refreshTable(self.name)
        rows_written = 0 if is_retry else stored_df.count()
        log.info("Load %d wrote %d rows to %s", load_number, rows_written, self.name)
        return rows_written

    def read(self) -> DataFrame:
        """Read the table from the catalog with lowercase column names."""
        return _lowercase_column_names(self._spark.table(self.name))


def load_warehouse(
    df: DataFrame,
    table: CatalogTable,
    load_number: int,
    as_of: datetime,
    mode: Mode = "append",
) -> int:
    """Write a load using warehouse conventions: uppercase column names and ``as_of`` for out-of-range dates."""
    return table.deliver(_prepare_for_warehouse(df, as_of), load_number, mode)


def write_via_connector(
    df: DataFrame,
    connector: str,
    options: Mapping[str, str],
    as_of: datetime,
    *,
    truncate: bool = False,
) -> None:
    """Append from the executors through a connector such as ``jdbc``, creating the table if needed.

    Column names are uppercased and out-of-range dates are replaced with ``as_of``. ``truncate`` empties the table
    first, preserving its grants and types. It is rejected for file paths because this library never deletes files.
    """
    if truncate and "path" in map(str.lower, options):
        raise ValueError("only a database table can be truncated, not a path")
    writer = (
        _prepare_for_warehouse(df, as_of).write.format(connector).options(**options)
    )
    writer.option("truncate", truncate).mode(
        "overwrite" if truncate else "append"
    ).save()


def read_via_connector(
    spark: SparkSession, connector: str, options: Mapping[str, str]
) -> DataFrame:
    """Read a table through a connector and lowercase its column names. Large ``jdbc`` tables need partition options."""
    return _lowercase_column_names(
        spark.read.format(connector).options(**options).load()
    )
