"""Tests for batch tables, file readers, exports and connectors."""

from datetime import datetime
from types import SimpleNamespace

import pytest
from pyspark.errors import PySparkException
from pyspark.sql.functions import assert_true, col, lit

from shelfscope.operators.joins import is_small
from shelfscope.queries.inputs import RUN_TIME
from shelfscope.schemas import LISTING_FIELDS, TABLE_SCHEMAS
from shelfscope.sources import exports, external, files, topic, workspace
from shelfscope.sources.feeds import conform_feed_records
from shelfscope.sources.rejects import quarantine_invalid_rows
from shelfscope.sources.stored import BatchTable
from shelfscope.sources.tables import read_table
from tests.brute_force import feeds
from tests.helpers import (
    assert_same_rows,
    index_by_key,
    make_dataframe,
    read_csv_files,
    read_json_files,
    to_tuples,
)

SPECIAL_CHARS_ROWS = [(1, ' 43" TV,\nback\\slash '), (2, "حليب"), (3, None)]


@pytest.fixture
def table(spark, tmp_path):
    return BatchTable(spark, str(tmp_path / "a table"), "id bigint")


def ids(df):
    return sorted(row.id for row in df.collect())


def test_batch_table_reads_latest_replace_and_later_appends(spark, table):
    assert ids(table.read()) == []
    table.append(spark.range(2))
    snapshot_df = table.read()
    table.replace(table.read().where("id = 1"))
    table.append(spark.range(5, 6))
    assert ids(BatchTable(spark, table.path).read()) == [1, 5]
    assert ids(snapshot_df) == [0, 1]
    assert table.obsolete_folders() == [f"{table.path}/{table.batches()[0].folder}"]


def test_unwritten_table_is_small_and_has_declared_schema(table):
    assert is_small(table.read())
    assert table.read().dtypes == [("id", "bigint")]


def test_append_is_idempotent_and_rejects_out_of_order_batches(spark, table):
    table.append(spark.range(1), 4)
    assert ids(table.append(spark.range(9), 4)) == ids(table.read()) == [0]
    with pytest.raises(ValueError, match="too late"):
        table.append(spark.range(1), 3)


def test_failed_write_leaves_table_unchanged(spark, table):
    table.append(spark.range(2))
    with pytest.raises(PySparkException, match="stopped midway"):
        table.replace(
            spark.range(100).where(
                assert_true(col("id") < 99, "stopped midway").isNull()
            )
        )
    assert ids(table.read()) == [0, 1]


def test_cluster_requires_checkpoint_dir():
    def make_mock_session(checkpoint_dir):
        context = SimpleNamespace(master="yarn", getCheckpointDir=lambda: None)
        return SimpleNamespace(
            conf={"spark.checkpoint.dir": checkpoint_dir}, sparkContext=context
        )

    assert workspace.new_folder(make_mock_session("hdfs:///shared/"), "job").startswith(
        "hdfs:///shared/job-"
    )
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        workspace.get_checkpoint_root(make_mock_session(None))


def test_invalid_rows_are_quarantined_and_logged(spark, tmp_path, caplog):
    df = make_dataframe(
        spark, "id int, problem string", [(1, None), (2, "cut off"), (3, None)]
    )
    valid_df, rejected_df, rejected_count = quarantine_invalid_rows(
        df, str(tmp_path / "rows"), "cut rows"
    )
    assert (ids(valid_df), to_tuples(rejected_df), rejected_count) == (
        [1, 3],
        [(2, "cut off")],
        1,
    )
    assert "Set aside 1 cut rows" in caplog.text


def test_json_and_csv_exports_preserve_special_characters(spark, tmp_path):
    exports.export_catalog(
        make_dataframe(spark, "id int, title string", SPECIAL_CHARS_ROWS), str(tmp_path)
    )
    assert (
        sorted(tuple(row.values()) for row in read_json_files(tmp_path / "json"))
        == SPECIAL_CHARS_ROWS
    )
    assert (
        sorted(
            (int(row["id"]), row["title"] or None)
            for row in read_csv_files(tmp_path / "csv")
        )
        == SPECIAL_CHARS_ROWS
    )
    assert_same_rows(
        files.read_seller_csv(spark, str(tmp_path / "csv")),
        [(str(key), title) for key, title in SPECIAL_CHARS_ROWS],
    )


def test_export_writes_one_partition_per_seller_for_any_name(spark, tmp_path):
    sellers = ["a/b", "A B", "زاجيلو", "x" * 400]
    exports.export_csv_per_seller(
        make_dataframe(spark, "seller string", zip(sellers)), str(tmp_path / "samples")
    )
    partitions = [
        read_csv_files(partition_dir)
        for partition_dir in (tmp_path / "samples").glob("of=*")
    ]
    assert sorted(row["seller"] for (row,) in partitions) == sorted(sellers)


@pytest.fixture
def landing(tmp_path):
    contents = {
        "north shop.csv": "\N{BOM}name,price,url\n Kettle ,12.50,/a\n",
        "south/2026/more.jsonl": '{"title": "Lamp", "sale_price": "7", "link": "/b"}\n',
        "south/all.json": '[\n{"product_name": "حليب", "name": " "}\n]',
        "south/page_1.html": "<article data-id='1'></article>",
        "south/page_2.html": "<p>",
    }
    for relative_path, content in contents.items():
        path = tmp_path / "landing zone" / relative_path
        path.parent.mkdir(parents=True, exist_ok=True)
        path.write_text(content, "utf-8")
    return tmp_path / "landing zone"


LANDED_LISTINGS = [
    ("north shop", "Kettle", "12.50"),
    ("south", "Lamp", "7"),
    ("south", "حليب", None),
]


def test_reads_landing_zone_with_feed_files_schema(spark, landing):
    feed_files_df = files.read_feed_files(spark, str(landing))
    assert (
        feed_files_df.dtypes
        == make_dataframe(spark, TABLE_SCHEMAS["feed_files"], []).dtypes
    )
    assert_same_rows(
        conform_feed_records(feed_files_df).select(
            "feed", "title", "product_current_price"
        ),
        LANDED_LISTINGS,
    )
    assert_same_rows(files.read_feed_files(spark, f"{landing}/"), feed_files_df)


def test_unions_seller_feeds_with_different_schemas(spark, landing):
    jsonl_df = files.read_json_records(spark, f"{landing}/south/2026/more.jsonl")
    json_df = files.read_json_records(spark, f"{landing}/south/all.json")
    seller_feeds = {
        "north shop": files.read_seller_csv(spark, f"{landing}/north shop.csv"),
        "south": jsonl_df.union(json_df),
    }
    assert_same_rows(
        files.union_seller_feeds(seller_feeds).select(
            "seller", "title", "product_current_price"
        ),
        LANDED_LISTINGS,
    )


def test_read_listing_csv_ignores_column_aliases(spark, landing):
    listing = (
        files.read_listing_csv(spark, f"{landing}/north shop.csv").first().asDict()
    )
    assert listing == dict.fromkeys(LISTING_FIELDS) | {"name": "Kettle"}


def test_landed_pages_are_enriched_with_plan_metadata(spark, landing):
    plan_rows = [("south/page_1.html", "https://south.example/c", "state_page", "Toys")]
    plan_df = make_dataframe(
        spark, "file_path string, url string, kind string, category string", plan_rows
    )
    assert index_by_key(
        files.read_landed_pages(spark, str(landing), plan_df),
        "url",
        "feed",
        "kind",
        "category",
    ) == {
        "https://south.example/c": ("south", "state_page", "Toys"),
        "south/page_2.html": ("south", "category_page", None),
    }


def test_published_messages_decode_to_source_records_in_order(
    spark, awkward_dir, tmp_path
):
    feed_files_df = read_table(spark, awkward_dir, "feed_files")
    expected = feeds.get_published_listings(awkward_dir)
    file_topic = topic.FileTopic(spark, str(tmp_path / "topic"))
    first_file_df = feed_files_df.where(col("file_id") == expected[0][0])
    published_counts = [
        file_topic.publish(batch_df)
        for batch_df in (first_file_df, feed_files_df, feed_files_df)
    ]
    assert published_counts == [2, len(expected) - 2, 0]
    decoded_df = (
        topic.decode_messages(file_topic.read())
        .orderBy("message_id")
        .drop("message_id", "raw_value", "decoded")
    )
    assert to_tuples(decoded_df) == [
        tuple(listing.values())[1:] for _, listing in expected
    ]


def test_messages_round_trip_through_kafka_records(spark, awkward_dir):
    messages_df = topic.listing_messages(read_table(spark, awkward_dir, "feed_files"))
    kafka_metadata = {
        "partition": lit(3),
        "offset": lit(2),
        "timestamp": lit("2026-11-14 23:30:00Z").cast("timestamp"),
    }
    received_df = topic.from_kafka_records(
        topic.to_kafka_records(messages_df).withColumns(kafka_metadata)
    )
    assert_same_rows(
        received_df.drop("message_id"), messages_df.drop("message_id", "file_id")
    )


def test_warehouse_load_uppercases_column_names_and_clamps_dates(spark, tmp_path):
    options = {"path": str(tmp_path / "warehouse")}
    df = spark.sql("SELECT 1 AS id, TIMESTAMP_NTZ '+20000-01-01 00:00:00' AS seen_at")
    for _ in range(2):
        external.write_via_connector(df, "parquet", options, RUN_TIME)
    with pytest.raises(ValueError, match="not a path"):
        external.write_via_connector(df, "parquet", options, RUN_TIME, truncate=True)
    assert spark.read.parquet(options["path"]).columns == ["ID", "SEEN_AT"]
    loaded_df = external.read_via_connector(spark, "parquet", options)
    assert [row.asDict() for row in loaded_df.collect()] == [
        {"id": 1, "seen_at": datetime(2027, 1, 5)}
    ] * 2
