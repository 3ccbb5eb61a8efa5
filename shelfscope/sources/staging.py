"""The warehouse staging table, which holds all cleaned observations in load order."""

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from shelfscope.functions.temporal import run_time
from shelfscope.operators.relational import next_id, union_all
from shelfscope.schemas import STAGING_COLUMNS, TABLE_SCHEMAS
from shelfscope.sources.stored import BatchTable


class Staging:
    """Staged loads appended after an optional ``history``, which is read in place and never modified.

    Streaming loads are numbered by micro-batch ID, so they are stored separately from direct loads.
    """

    def __init__(
        self, spark: SparkSession, folder: str, history: DataFrame | None = None
    ):
        self._streamed = BatchTable(
            spark, f"{folder}/streamed", TABLE_SCHEMAS["staged_listings"]
        )
        self._direct = BatchTable(
            spark, f"{folder}/direct", TABLE_SCHEMAS["staged_listings"]
        )
        self._history = [] if history is None else [history]

    def read(self) -> DataFrame:
        """Return all staged rows."""
        return union_all([*self._history, self._streamed.read(), self._direct.read()])

    def last_stream_batch(self) -> int:
        """Return the ID of the last staged micro-batch, or -1 if there is none."""
        return max((load.number for load in self._streamed.batches()), default=-1)

    def _append(
        self,
        table: BatchTable,
        df: DataFrame,
        loaded_at: datetime | None,
        number: int | None,
    ) -> DataFrame:
        audit_cols = {
            "row_id": next_id(self.read(), "row_id") + col("listing_id"),
            "loaded_at": run_time(loaded_at),
        }
        return table.append(
            df.withColumns(audit_cols).select(*audit_cols, *STAGING_COLUMNS), number
        )

    def append(
        self,
        cleaned_df: DataFrame,
        loaded_at: datetime | None,
        load_number: int | None = None,
    ) -> DataFrame:
        """Stage cleaned listings in ID order, with ``row_id`` values above all existing ones, and return the load.

        Listing IDs must be non-negative and should start near 0. Retries with the same ``load_number`` are idempotent.
        If it is omitted, the next number is used.
        """
        return self._append(self._direct, cleaned_df, loaded_at, load_number)

    def append_streamed(
        self, cleaned_df: DataFrame, loaded_at: datetime | None, last_batch_id: int
    ) -> DataFrame:
        """Stage a streaming load as in :meth:`append`, using the ID of its last micro-batch as the load number."""
        return self._append(self._streamed, cleaned_df, loaded_at, last_batch_id)
