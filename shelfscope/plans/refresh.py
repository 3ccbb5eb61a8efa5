"""The nightly pipeline: validate, publish, stream into bronze, silver and staging, then update and test the marts."""

import logging
from typing import NamedTuple

from pyspark.sql import DataFrame
from pyspark.sql.functions import col

from shelfscope.operators.cleaning.chain import CleaningRules
from shelfscope.operators.warehouse.star import StarSchema
from shelfscope.plans.marts import Marts
from shelfscope.sources.feeds import validate_feed_files
from shelfscope.sources.staging import Staging
from shelfscope.sources.stored import BatchTable
from shelfscope.sources.topic import FileTopic, KafkaTopic
from shelfscope.streaming.bronze import BronzeTable
from shelfscope.streaming.silver import SilverTable

log = logging.getLogger(__name__)


class RefreshResult(NamedTuple):
    """The persisted outputs of a run. ``star`` and ``test_results`` are None for a validation-only run."""

    validation: DataFrame
    star: StarSchema | None = None
    test_results: DataFrame | None = None


def daily_refresh(
    files: DataFrame,
    rules: CleaningRules,
    folder: str,
    *,
    history: DataFrame | None = None,
    topic: FileTopic | KafkaTopic | None = None,
    validate_only: bool = False,
    skip_model: bool = False,
) -> RefreshResult:
    """Process seller files through every layer of the warehouse in ``folder``.

    Each step incrementally consumes the previous step's persisted output, so the run can be retried after a failure at
    any point without losing or duplicating rows.

    Args:
        files: Seller exports, one per row. Invalid files are reported and excluded; already published ones are skipped.
        rules: The cleaning rules to apply to listings.
        history: Staged rows that predate this warehouse's first run.
        topic: The topic to publish to. Defaults to a file-based topic in ``folder``.
        validate_only: Stop after the validation report.
        skip_model: Fill missing categories and brands with defaults, regardless of ``rules.impute``.
    """
    spark = files.sparkSession
    topic = topic or FileTopic(spark, f"{folder}/topic")
    report = BatchTable(spark, f"{folder}/validation")
    validation = report.replace(validate_feed_files(topic.unpublished(files)))
    if invalid_count := validation.where(col("status") != "valid").count():
        log.warning("%d files are held back; see %s", invalid_count, report.path)
    if validate_only:
        return RefreshResult(validation)

    topic.publish(files, validation)
    bronze = BronzeTable(spark, f"{folder}/bronze")
    bronze.ingest(topic.subscribe(), run_number=len(report.batches()))
    silver = SilverTable(spark, f"{folder}/silver")
    silver.load(bronze.subscribe(), rules.without_model() if skip_model else rules)
    staging = Staging(spark, f"{folder}/staging", history)
    silver.stage(staging, rules.as_of)

    marts = Marts(spark, f"{folder}/marts")
    staged = staging.read()
    marts.update(staged)
    return RefreshResult(validation, marts.read(), marts.run_tests(staged))
