"""Parquet tables with atomic writes."""

import re
import uuid
from collections.abc import Container, Mapping, Sequence
from dataclasses import dataclass, field
from typing import NamedTuple

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from shelfscope.jvm import Folder
from shelfscope.operators.relational import conform_to_schema

_ATTEMPT_PREFIX = "_attempt-"
_BATCH_DIR_PATTERN = re.compile(r"batch=(\d+)-(append|replace)")


class Batch(NamedTuple):
    """A committed write."""

    number: int
    mode: str

    @property
    def folder(self) -> str:
        """The name of the folder containing the batch's files."""
        return f"batch={self.number:012d}-{self.mode}"


@dataclass
class BatchTable:
    """A single-writer table stored as a folder of numbered batches.

    Each batch is written to a hidden folder and committed by a rename, which must be atomic, as for streaming
    checkpoints. Nothing is overwritten or deleted, so an interrupted write leaves the table unchanged and concurrent
    reads are safe. Rewriting a batch number is a no-op, which makes retries and replayed micro-batches idempotent.

    If ``schema`` is set, a table that has never been written reads as empty.
    """

    spark: SparkSession
    path: str
    schema: StructType | str | None = None
    partition_by: Sequence[str] = ()
    write_options: Mapping[str, str] = field(default_factory=dict)

    def batches(self) -> list[Batch]:
        """List all committed batches, oldest first."""
        matches = (
            _BATCH_DIR_PATTERN.fullmatch(name)
            for name in Folder(self.spark, self.path).names()
        )
        return sorted(Batch(int(match[1]), match[2]) for match in matches if match)

    def live_batches(self, batch_numbers: Container[int] | None = None) -> list[Batch]:
        """List the latest replace batch and all later appends, considering only ``batch_numbers`` if given."""
        batches = [
            batch
            for batch in self.batches()
            if batch_numbers is None or batch.number in batch_numbers
        ]
        start = max(
            (index for index, batch in enumerate(batches) if batch.mode == "replace"),
            default=0,
        )
        return batches[start:]

    def obsolete_folders(self) -> list[str]:
        """List the paths of replaced batches and failed writes. A retention job may delete them after a successful run."""
        live_folders = {batch.folder for batch in self.live_batches()}
        names = Folder(self.spark, self.path).names()
        return [
            f"{self.path}/{name}"
            for name in names
            if name.startswith(("batch=", _ATTEMPT_PREFIX)) and name not in live_folders
        ]

    def read(self, batches: Sequence[Batch] | None = None) -> DataFrame:
        """Read the current snapshot of the table, or only the given batches."""
        return self._read(
            [
                batch.folder
                for batch in (self.live_batches() if batches is None else batches)
            ]
        )

    def latest_partitions(
        self, batches: Sequence[Batch] | None = None
    ) -> dict[str, Batch]:
        """Map each partition, such as ``day=2026-01-31``, to the latest live or given batch that wrote to it."""
        batches = self.live_batches() if batches is None else batches
        batch_contents = (
            (batch, Folder(self.spark, f"{self.path}/{batch.folder}").names())
            for batch in batches
        )
        return {
            name: batch
            for batch, names in batch_contents
            for name in names
            if "=" in name
        }

    def read_partitions(self, partitions: Mapping[str, Batch]) -> DataFrame:
        """Read each partition from the batch it maps to."""
        return self._read(
            [f"{batch.folder}/{name}" for name, batch in partitions.items()]
        )

    def _read(self, folders: Sequence[str]) -> DataFrame:
        if not folders:
            if self.schema is None:
                raise FileNotFoundError(f"nothing is stored in {self.path}")
            return conform_to_schema(self.spark.range(0).select(), self.schema)
        reader = (
            self.spark.read
            if self.schema is None
            else self.spark.read.schema(self.schema)
        )
        return (
            reader.option("basePath", self.path)
            .parquet(*(f"{self.path}/{name}" for name in folders))
            .drop("batch")
        )

    def append(self, df: DataFrame, number: int | None = None) -> DataFrame:
        """Append ``df`` as batch ``number`` (by default the next one) and return the stored batch."""
        return self._write(df, number, "append")

    def replace(self, df: DataFrame, number: int | None = None) -> DataFrame:
        """Replace the table's contents with ``df``, which may derive from this table, and return the stored rows."""
        return self._write(df, number, "replace")

    def _write(self, df: DataFrame, number: int | None, mode: str) -> DataFrame:
        self.schema = self.schema or df.schema
        committed = {batch.number: batch for batch in self.batches()}
        if number in committed:
            return self.read([committed[number]])
        next_number = max(committed, default=-1) + 1
        if number is not None and number < next_number:
            raise ValueError(
                f"batch {number} comes too late: {self.path} already has batch {next_number - 1}"
            )
        batch = Batch(next_number if number is None else number, mode)
        temp_dir = _ATTEMPT_PREFIX + uuid.uuid4().hex
        df.write.options(**self.write_options).parquet(
            f"{self.path}/{temp_dir}", partitionBy=list(self.partition_by)
        )
        Folder(self.spark, self.path).rename(temp_dir, batch.folder)
        return self.read([batch])
