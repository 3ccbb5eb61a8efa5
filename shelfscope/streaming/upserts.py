"""A stored table that supports micro-batch upserts and returns one row per key."""

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame

from shelfscope.operators.relational import latest_per_key
from shelfscope.sources.stored import BatchTable


@dataclass
class UpsertTable:
    """A merge-on-read table that keeps the row with the highest ``order`` for each key.

    Rewriting the table for every micro-batch would have a cost proportional to its size, so batches are appended and
    deduplicated on read. Once ``max_batches`` have accumulated, the next merge compacts them into a single batch.
    """

    table: BatchTable
    keys: Sequence[str]
    order: Sequence[str]
    max_batches: int = 32

    def merge(self, batch_df: DataFrame, batch_id: int) -> None:
        """Upsert a micro-batch whose keys are unique. Replaying an already merged batch is a no-op."""
        if len(self.table.live_batches()) < self.max_batches:
            self.table.append(batch_df, batch_id)
        else:
            self.table.replace(
                latest_per_key(
                    self.table.read().unionByName(batch_df), self.keys, self.order
                ),
                batch_id,
            )

    def read(self) -> DataFrame:
        """Return the latest row for each key."""
        batches = self.table.live_batches()
        df = self.table.read(batches)
        return (
            latest_per_key(df, self.keys, self.order).select(*df.columns)
            if len(batches) > 1
            else df
        )
