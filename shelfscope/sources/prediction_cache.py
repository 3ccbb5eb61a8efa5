"""Persistent cache of model predictions, which avoids paying for inference on the same key twice."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, when

from shelfscope.operators.imputation.gaps import TARGETS
from shelfscope.operators.relational import latest_per_key, next_id, with_ids
from shelfscope.schemas import TABLE_SCHEMAS
from shelfscope.sources.stored import BatchTable

ROWS_PER_FILE = 100_000


class PredictionCache:
    """An append-only prediction log partitioned by target. The highest ``entry_id`` per key takes precedence.

    Entries parsed from a saved model response reference it by ``fetch_id`` and ``answer_index``.
    """

    def __init__(self, spark: SparkSession, path: str):
        schema = f"{TABLE_SCHEMAS['prediction_cache']}, fetch_id bigint, answer_index int, target string"
        self._table = BatchTable(
            spark, path, schema, ["target"], {"maxRecordsPerFile": str(ROWS_PER_FILE)}
        )

    @staticmethod
    def _partitioned(entries_df: DataFrame) -> DataFrame:
        target = col("target_field")
        return entries_df.withColumn(
            "target", when(target.isin(*TARGETS), target).otherwise("other")
        )

    def entries(self) -> DataFrame:
        """Return all cache entries."""
        return self._table.read().drop("target")

    def seed(self, entries_df: DataFrame) -> None:
        """Initialize the cache with entries that already have IDs. No-op if the cache has already been written."""
        self._table.append(self._partitioned(entries_df), number=0)

    def append(self, predictions_df: DataFrame, order: Sequence[str] = ()) -> DataFrame:
        """Append predictions with IDs above all existing ones and return the stored rows. The last in ``order`` wins."""
        entries_df = with_ids(
            predictions_df, "entry_id", order, next_id(self.entries(), "entry_id")
        )
        return self._table.append(self._partitioned(entries_df)).drop("target")

    def compact(self) -> DataFrame:
        """Rewrite the cache with only the latest entry per key. Readers see the previous version until it commits."""
        latest_df = latest_per_key(
            self.entries(), ["target_field", "input_key"], ["entry_id"]
        )
        return self._table.replace(self._partitioned(latest_df)).drop("target")
