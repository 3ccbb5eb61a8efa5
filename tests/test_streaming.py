"""Tests that streaming output is independent of micro-batch boundaries, restarts and replays."""

from datetime import UTC, datetime

import pyarrow.parquet as pq
import pytest
from pyspark.sql.functions import col

from shelfscope.queries import ingestion, sql
from shelfscope.queries.inputs import RUN_TIME, cleaning_rules
from shelfscope.schemas import STAGING_COLUMNS
from shelfscope.sources.staging import Staging
from shelfscope.sources.stored import BatchTable
from shelfscope.sources.tables import read_table, stream_table
from shelfscope.streaming import live_tables
from shelfscope.streaming.bronze import BronzeTable
from shelfscope.streaming.silver import SilverTable
from shelfscope.streaming.upserts import UpsertTable
from tests.brute_force import feeds
from tests.helpers import (
    assert_same_rows,
    assert_same_table,
    index_by_key,
    make_dataframe,
    read_rows,
    run_sql,
    write_tables,
)


def write_stream_input_files(data_dir, table_name, stream_dir, split_ids):
    """Write a subset of a table's four round-robin splits as Parquet files to simulate out-of-order arrival."""
    table = pq.read_table(f"{data_dir}/{table_name}.parquet")
    (stream_dir / f"{table_name}.parquet").mkdir(exist_ok=True)
    for i in split_ids:
        pq.write_table(
            table.take(list(range(i, len(table), 4))),
            stream_dir / f"{table_name}.parquet" / f"{i}.parquet",
        )


def delete_last_commit(checkpoint_dir):
    """Delete the latest checkpoint commit to simulate a crash between writing a batch and committing it."""
    last_batch_id = max(
        int(path.name) for path in (checkpoint_dir / "commits").glob("[0-9]*")
    )
    for filename in (str(last_batch_id), f".{last_batch_id}.crc"):
        (checkpoint_dir / "commits" / filename).unlink(missing_ok=True)


def test_bronze_resumes_and_replays_without_data_loss_or_duplicates(
    spark, awkward_dir, tmp_path
):
    bronze = BronzeTable(spark, str(tmp_path / "bronze"))
    for run_number, split_ids in enumerate([(3, 1), (0, 2), ()], start=1):
        write_stream_input_files(awkward_dir, "listing_messages", tmp_path, split_ids)
        bronze.ingest(
            stream_table(spark, str(tmp_path), "listing_messages", max_bytes=1),
            run_number,
        )
        delete_last_commit(tmp_path / "bronze" / "progress")
    messages = {
        row["message_id"]: row["message_value"]
        for row in read_rows(awkward_dir, "listing_messages")
    }
    undecodable = {
        message_id: value
        for message_id, value in messages.items()
        if not feeds.decode(value)
    }
    assert_same_rows(bronze.listings(), feeds.stream_bronze_ingest(awkward_dir))
    assert index_by_key(bronze.rejects(), "message_id", "raw_value") == undecodable
    report = bronze.run_report().collect()
    assert {row.run_number for row in report} == {1, 2}
    assert sum(row.bronze_rows + row.rejected_rows for row in report) == len(messages)


def test_stream_with_trigger_interval_stays_active(spark, awkward_dir, tmp_path):
    bronze = BronzeTable(spark, str(tmp_path / "bronze"))
    write_stream_input_files(awkward_dir, "listing_messages", tmp_path, range(4))
    query = bronze.ingest(
        stream_table(spark, str(tmp_path), "listing_messages"), every="100 milliseconds"
    )
    try:
        query.processAllAvailable()
        assert query.isActive
    finally:
        query.stop()
    assert_same_rows(
        bronze.listings(), ingestion.stream_bronze_ingest(spark, awkward_dir)
    )


def test_silver_is_independent_of_micro_batch_boundaries(spark, awkward_dir, tmp_path):
    silver = SilverTable(spark, str(tmp_path / "silver"))
    for split_ids in [(3, 1), (0, 2)]:
        write_stream_input_files(awkward_dir, "raw_listings", tmp_path, split_ids)
        silver.load(
            stream_table(spark, str(tmp_path), "raw_listings"),
            cleaning_rules(spark, awkward_dir),
        )
        delete_last_commit(tmp_path / "silver" / "progress")
    assert len(silver.table.batches()) == 2
    expected = run_sql(sql.build_statement("clean_listings"), awkward_dir)
    assert_same_table(
        silver.listings().select("listing_id", *STAGING_COLUMNS), expected
    )


def test_silver_rewrites_only_affected_partitions_and_stages_incrementally(
    spark, awkward_dir, tmp_path
):
    def make_row(listing_id, day, hour, seller="shop"):
        listing = {
            "listing_id": listing_id,
            "seller": seller,
            "datetimezone": datetime(2026, 11, day),
        }
        offer = {"product_url": "u", "product_current_price": str(listing_id)}
        return listing | offer | {"scraping_time": f"2026-11-0{day} {hour}:00:00"}

    silver = SilverTable(spark, str(tmp_path / "silver"))
    staging = Staging(spark, str(tmp_path / "staging"))
    for rows in (
        [
            make_row(1, 1, 10),
            make_row(2, 2, 10),
            make_row(3, 3, 12),
            make_row(4, 3, 13, ""),
        ],
        [make_row(5, 2, 11), make_row(6, 3, 11)],
    ):
        make_dataframe(spark, "raw_listings", rows).write.parquet(
            str(tmp_path / "raw_listings.parquet"), mode="append"
        )
        silver.load(
            stream_table(spark, str(tmp_path), "raw_listings"),
            cleaning_rules(spark, awkward_dir),
        )
        silver.stage(staging, RUN_TIME)
    assert [batch.number for batch in silver.table.latest_partitions().values()] == [
        0,
        1,
        1,
    ]
    assert (
        "Exchange"
        not in silver.listings()._jdf.queryExecution().executedPlan().toString()
    )
    assert_same_rows(silver.listings().select("listing_id"), [(1,), (3,), (5,)])
    assert_same_rows(
        staging.read().select("product_current_price"), [(1.0,), (2.0,), (3.0,), (5.0,)]
    )
    assert_same_rows(silver.rejected.read().select("listing_id"), [(4,)])


@pytest.mark.parametrize(
    ("track", "name"),
    [
        (live_tables.track_daily_seller_metrics, "stream_daily_seller_metrics"),
        (live_tables.track_latest_offers, "stream_latest_offers"),
    ],
)
def test_live_tables_handle_out_of_order_data_restarts_and_replays(
    spark, awkward_dir, tmp_path, track, name
):
    profiles_df = read_table(spark, awkward_dir, "seller_profiles")
    for split_ids in [(3, 1), (0, 2), ()]:
        write_stream_input_files(awkward_dir, "raw_listings", tmp_path, split_ids)
        raw_stream = stream_table(spark, str(tmp_path), "raw_listings", max_bytes=1)
        table = track(
            live_tables.enrich_listings(raw_stream, profiles_df, RUN_TIME),
            str(tmp_path / "live"),
        )
        delete_last_commit(tmp_path / "live" / "progress")
    assert_same_table(
        table.read().drop("batch_id"), run_sql(sql.build_statement(name), awkward_dir)
    )


def test_stream_run_time_defaults_to_current_timestamp(spark, awkward_dir, tmp_path):
    listing = {
        "listing_id": 1,
        "seller": "shop",
        "product_url": "/a",
        "scraping_time": "2999-01-01 00:00:00",
    }
    raw_stream = stream_table(
        spark, write_tables(tmp_path, {"raw_listings": [listing]}), "raw_listings"
    )
    start_time = datetime.now(UTC).replace(microsecond=0)
    enriched_stream = live_tables.enrich_listings(
        raw_stream, read_table(spark, awkward_dir, "seller_profiles")
    )
    offer = (
        live_tables.track_latest_offers(enriched_stream, str(tmp_path / "live"))
        .read()
        .first()
    )
    assert start_time <= offer.event_time.replace(tzinfo=UTC) <= datetime.now(UTC)


def test_upsert_table_compacts_to_stay_within_max_batches(spark, tmp_path):
    table = UpsertTable(
        BatchTable(spark, str(tmp_path / "table")), ["key"], ["version"], max_batches=2
    )
    for batch_id, version in enumerate([5, 1, 2, 7, 3]):
        table.merge(
            make_dataframe(
                spark,
                "key string, version int",
                [("shared", version), (str(batch_id), 0)],
            ),
            batch_id,
        )
        assert len(table.table.live_batches()) <= 2
    assert index_by_key(
        table.read().where(col("key") == "shared"), "key", "version"
    ) == {"shared": 7}
    assert table.read().count() == 6
