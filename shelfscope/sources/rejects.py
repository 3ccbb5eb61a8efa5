"""Quarantine invalid rows for inspection without failing the job."""

import logging
from typing import NamedTuple

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, isnull, when

log = logging.getLogger(__name__)


class QuarantineResult(NamedTuple):
    """Stored rows, split by whether ``problem`` is set."""

    accepted: DataFrame
    rejected: DataFrame
    rejected_count: int


def quarantine_invalid_rows(
    df: DataFrame, path: str, description: str
) -> QuarantineResult:
    """Write valid rows (null ``problem``) and invalid rows to separate partitions in one pass and log the reject count.

    The partitions are ``outcome=accepted`` and ``outcome=rejected`` under ``path``, which must not exist yet.
    """
    labelled_df = df.withColumn(
        "outcome", when(isnull("problem"), "accepted").otherwise("rejected")
    )
    labelled_df.write.parquet(path, partitionBy="outcome")
    stored_df = df.sparkSession.read.schema(labelled_df.schema).parquet(path)
    accepted_df, rejected_df = (
        stored_df.where(col("outcome") == outcome).drop("outcome")
        for outcome in ("accepted", "rejected")
    )
    rejected_count = rejected_df.count()
    log.log(
        logging.WARNING if rejected_count else logging.INFO,
        "Set aside %d %s in %s",
        rejected_count,
        description,
        path,
    )
    return QuarantineResult(accepted_df.drop("problem"), rejected_df, rejected_count)
