"""Tests for persistent jobs: their outputs and recovery after an interruption."""

from dataclasses import replace

import pytest
from pyspark.errors import PySparkException, StreamingQueryException
from pyspark.sql.functions import col, raise_error

from shelfscope import cli
from shelfscope.operators.analytics.filters import ListingFilter
from shelfscope.operators.warehouse.star import (
    build_star,
    dim_product,
    merge_dim_product,
)
from shelfscope.plans import collection
from shelfscope.plans.dashboard import refresh_dashboard
from shelfscope.plans.marts import Marts, upsert_dim_product
from shelfscope.plans.refresh import daily_refresh
from shelfscope.queries import catalog as catalog_queries
from shelfscope.queries import extraction, ingestion, sql
from shelfscope.queries.inputs import cleaning_rules
from shelfscope.sources.staging import Staging
from shelfscope.sources.stored import BatchTable
from shelfscope.sources.tables import read_table
from tests import awkward
from tests.brute_force import payloads
from tests.helpers import (
    assert_same_rows,
    assert_same_table,
    index_by_key,
    make_dataframe,
    read_csv_files,
    read_json_files,
    run_sql,
    to_tuples,
)


@pytest.fixture
def tables(spark, awkward_dir):
    return lambda name: read_table(spark, awkward_dir, name)


@pytest.fixture
def stored(spark, tmp_path):
    """Return a factory that reopens a stored table on each call to simulate a job restart."""
    return lambda name: BatchTable(spark, str(tmp_path / name))


def test_validate_only_skips_publish_and_load(spark, awkward_dir, tables, tmp_path):
    result = daily_refresh(
        tables("feed_files"),
        cleaning_rules(spark, awkward_dir),
        str(tmp_path),
        validate_only=True,
    )
    assert_same_rows(
        result.validation, ingestion.validate_feed_files(spark, awkward_dir)
    )
    assert [path.name for path in tmp_path.iterdir()] == ["validation"]


def test_refresh_recovers_from_failure_and_is_idempotent(
    spark, awkward_dir, tables, tmp_path
):
    def failing_model(listings_df):
        raise ConnectionError("the model is down")

    rules = replace(cleaning_rules(spark, awkward_dir), impute=failing_model)
    history_df = tables("staged_listings")
    with pytest.raises(StreamingQueryException, match="the model is down"):
        daily_refresh(tables("feed_files"), rules, str(tmp_path), history=history_df)
    expected = to_tuples(ingestion.daily_refresh_run(spark, awkward_dir))
    staged_counts = []
    for _ in range(2):
        result = daily_refresh(
            tables("feed_files"),
            rules,
            str(tmp_path),
            history=history_df,
            skip_model=True,
        )
        assert_same_rows(result.star.fact_product, expected)
        staged_counts.append(Staging(spark, str(tmp_path / "staging")).read().count())
    assert staged_counts[0] == staged_counts[1] > 0
    assert result.test_results.count() == 276


def test_rebuild_overwrites_marts(spark, tables, tmp_path):
    staged_df = tables("staged_listings")
    subset_df = staged_df.where(col("product_seller") == "a")
    for source_df in (staged_df, subset_df):
        Marts(spark, str(tmp_path)).rebuild(source_df)
    rebuilt_tables = Marts(spark, str(tmp_path)).read().tables()
    for name, expected_df in build_star(subset_df, prunable=True).tables().items():
        assert_same_rows(rebuilt_tables[name], expected_df)
    assert any(tmp_path.glob("fact_product/*/month_id=*"))


def test_interrupted_rebuild_is_not_visible_to_readers(spark, tables, tmp_path):
    marts = Marts(spark, str(tmp_path))
    staged_df = tables("staged_listings")
    with pytest.raises(FileNotFoundError, match="no marts"):
        marts.read()
    marts.rebuild(staged_df)
    failing_col = raise_error("stopped midway").cast("string")
    with pytest.raises(PySparkException, match="stopped midway"):
        marts.rebuild(
            staged_df.where(col("product_seller") == "a").withColumn(
                "meridiem", failing_col
            )
        )
    assert len(marts.tables["fact_product"].batches()) == 2
    assert_same_rows(marts.read().fact_product, build_star(staged_df).fact_product)


def test_incremental_updates_match_full_rebuild(spark, tables, tmp_path):
    marts = Marts(spark, str(tmp_path))
    staged_df = tables("staged_listings")
    row_ids = sorted(row_id for (row_id,) in to_tuples(staged_df.select("row_id")))
    for max_row_id in (
        row_ids[len(row_ids) // 3],
        row_ids[2 * len(row_ids) // 3],
        row_ids[-1],
        row_ids[-1],
    ):
        marts.update(staged_df.where(col("row_id") <= max_row_id))
    assert [batch.mode for batch in marts.tables["fact_product"].batches()] == [
        "replace",
        "append",
        "append",
    ]
    updated_tables = marts.read().tables()
    for name, expected_df in build_star(staged_df).tables().items():
        assert_same_rows(updated_tables[name], expected_df)


def test_update_rewrites_only_affected_partitions_and_recovers_from_failure(
    spark, tmp_path
):
    observations = [
        (20260105, 1.0),
        (20260205, 2.0),
        (None, 3.0),
        (20260105, 4.0),
        (None, 5.0),
        (20260106, 6.0),
    ]
    offer = {
        "product_url": "https://shop.example/a",
        "product_seller": "shop",
        "time_id": 0,
    }
    rows = [
        offer
        | {
            "row_id": row_id,
            "date_id": day,
            "product_current_price": price,
            "product_name": f"name {row_id}",
        }
        for row_id, (day, price) in enumerate(observations)
    ]
    marts = Marts(spark, str(tmp_path))
    staged_df = make_dataframe(spark, "staged_listings", rows)

    def read_prices():
        return sorted(
            row.product_current_price for row in marts.read().fact_product.collect()
        )

    marts.update(staged_df.where("row_id < 3"))
    with pytest.raises(PySparkException, match="stopped midway"):
        marts.update(
            staged_df.withColumn(
                "meridiem", raise_error("stopped midway").cast("string")
            )
        )
    assert read_prices() == [1, 2, 3]
    marts.update(staged_df)
    assert read_prices() == [2, 4, 5, 6]
    assert to_tuples(marts.read().dim_product.select("product_name")) == [("name 1",)]
    assert len(list(tmp_path.glob("fact_product/*/month_id=202602"))) == 1
    marts.update(staged_df.where("row_id != 3"))
    assert read_prices() == [1, 2, 5, 6]


def test_dim_product_upserts_match_rebuild_and_are_idempotent(tables, stored):
    staged_df = tables("staged_listings")
    batches = [
        staged_df.where(col("row_id") % 4 == remainder) for remainder in (2, 0, 3, 1)
    ]
    for batch_id, batch_df in enumerate(batches):
        merged_df = upsert_dim_product(stored("products"), batch_df, batch_id)
    expected_df = dim_product(staged_df)
    assert_same_rows(merged_df.select(*expected_df.columns), expected_df)
    assert_same_rows(upsert_dim_product(stored("products"), batches[3], 3), merged_df)
    assert_same_rows(merge_dim_product(merged_df, batches[1], 9), merged_df)


def test_worklist_upsert_is_independent_of_batch_boundaries(
    awkward_dir, tables, stored
):
    log_df = tables("url_worklist")
    ordered_ids = [
        row.entry_id for row in log_df.orderBy("logged_at", "entry_id").collect()
    ]
    for start in range(0, len(ordered_ids), 16):
        batch_df = log_df.where(col("entry_id").isin(ordered_ids[start : start + 16]))
        merged_df = collection.upsert_worklist(stored("worklist"), batch_df, start)
    assert_same_table(
        merged_df, run_sql(sql.build_statement("upsert_url_worklist"), awkward_dir)
    )


def test_incremental_listing_page_ingestion_matches_single_run(
    spark, sample_dir, stored
):
    fetches_df, log_df = (
        read_table(spark, sample_dir, name)
        for name in ("landed_payloads", "url_worklist")
    )
    pages = payloads.fetches(sample_dir, "category_page")
    earlier_df = fetches_df.where(col("fetch_id") < pages[len(pages) // 2]["fetch_id"])
    collection.ingest_listing_pages(
        earlier_df, log_df, stored("catalog"), stored("marks lost in a stop")
    )
    for input_df in (earlier_df, fetches_df, fetches_df):
        catalog_df = collection.ingest_listing_pages(
            input_df, log_df, stored("catalog"), stored("done")
        )
    assert_same_rows(catalog_df, payloads.listing_page_harvest(sample_dir))
    assert_same_rows(stored("done").read(), [(page["fetch_id"],) for page in pages])


def test_product_pages_are_parsed_once_and_rejected_rows_keep_url(
    awkward_dir, tables, stored, tmp_path
):
    fetches_df = tables("landed_payloads")
    for run, input_df in enumerate(
        [fetches_df.where(col("fetch_id") % 2 == 0), fetches_df, fetches_df]
    ):
        catalog = collection.export_product_pages(
            input_df, stored("parsed"), str(tmp_path / f"export-{run}")
        )
    expected = list(payloads.product_page_catalog(awkward_dir))
    assert_same_rows(catalog.accepted, expected)
    assert_same_rows(
        (
            tuple(row.values())
            for row in read_json_files(tmp_path / "export-2" / "json")
        ),
        expected,
    )
    assert stored("parsed").read().count() == len(
        payloads.fetches(awkward_dir, "product_page")
    )
    problems = index_by_key(
        catalog.rejected.where(col("feed") == "shop"), "url", "problem"
    )
    assert problems[f"{awkward.SHOP_URL}/products/a"] == "no price"
    assert problems[f"{awkward.SHOP_URL}/products/h"] == "no title"


def test_storefront_json_and_csv_exports_match(tables, tmp_path):
    variants = collection.export_storefronts(
        tables("storefront_products"), tables("seller_profiles"), str(tmp_path)
    )
    assert variants.rejected_count == variants.rejected.count() > 0
    json_rows = read_json_files(tmp_path / "json")
    csv_rows = read_csv_files(tmp_path / "csv")
    assert_same_rows((tuple(row.values()) for row in json_rows), variants.accepted)
    string_rows = (
        tuple("" if value is None else str(value) for value in row.values())
        for row in json_rows
    )
    assert_same_rows((tuple(row.values()) for row in csv_rows), string_rows)
    assert list(csv_rows[0]) == list(json_rows[0]) == variants.accepted.columns


def test_collection_audit_writes_json_report(spark, awkward_dir, tmp_path, monkeypatch):
    monkeypatch.setattr(
        extraction, "new_folder", lambda _, label: str(tmp_path / label)
    )
    audit_rows = to_tuples(extraction.collection_audit(spark, awkward_dir))
    assert audit_rows
    assert_same_rows(
        (tuple(row.values()) for row in read_json_files(tmp_path / "audit-report")),
        audit_rows,
    )


def test_samples_are_partitioned_by_seller_and_have_ten_columns(
    spark, sample_dir, tmp_path, monkeypatch
):
    monkeypatch.setattr(
        catalog_queries, "new_folder", lambda _, label: str(tmp_path / label)
    )
    samples_df = catalog_queries.curate_samples(spark, sample_dir)
    partitions = [
        read_csv_files(folder) for folder in (tmp_path / "sample-files").glob("of=*")
    ]
    assert {len(row) for rows in partitions for row in rows} == {10}
    assert all(len({row["seller"] for row in rows}) == 1 for rows in partitions)
    assert_same_rows(
        ((row["seller"], row["name"]) for rows in partitions for row in rows),
        samples_df.select("seller", "name"),
    )


def test_catalog_validation_summarizes_every_issue(awkward_dir, tables, tmp_path):
    collection.validate_and_export_catalog(tables("raw_listings"), str(tmp_path))
    counts_sql = """
        SELECT issue, count(*) FROM (SELECT unnest(string_split(issues, ',')) AS issue FROM {{ validate_catalog_rows }})
        WHERE issue <> '' GROUP BY ALL
    """
    summary = {
        row["issue"]: row["rows"] for row in read_json_files(tmp_path / "summary")
    }
    assert summary == dict(to_tuples(run_sql(sql.render_sql(counts_sql), awkward_dir)))


def test_cli_maintains_warehouse_across_runs(spark, awkward_dir, tmp_path):
    landing_dir = tmp_path / "landing"
    warehouse_dir = str(tmp_path / "warehouse")
    landing_dir.mkdir()

    def run_cli(command, *flags):
        return cli.main(
            [
                command,
                awkward_dir,
                warehouse_dir,
                f"--landing={landing_dir}",
                "--as-of=2027-01-05",
                *flags,
            ]
        )

    def write_feed_file(name, price):
        record = f"Cola,,{price},,,{awkward.SHOP_URL}/a,,shop,,,,,,2026-11-01 10:00:00"
        (landing_dir / name).write_text(f"{awkward.CSV_HEADER}\n{record}\n")

    def read_prices():
        return to_tuples(
            Marts(spark, f"{warehouse_dir}/marts")
            .read()
            .fact_product.select("product_current_price")
        )

    write_feed_file("shop.csv", 10)
    assert run_cli("load", "--skip-model") == 0
    assert (run_cli("refresh"), read_prices()) == (0, [(10.0,)])
    write_feed_file("corrected.csv", 12)
    assert (run_cli("refresh", "--skip-model"), read_prices()) == (0, [(12.0,)])
    write_feed_file("unpriced.csv", "")
    assert run_cli("refresh", "--validate-only") == 1


def test_unfiltered_dashboard_matches_reports(awkward_dir, tables, tmp_path):
    dashboard = refresh_dashboard(
        build_star(tables("staged_listings")), ListingFilter(), str(tmp_path)
    )
    reports = {
        "market": "market_summary",
        "categories": "category_summary",
        "sellers": "seller_summary",
        "bands": "band_distributions",
        "rankings": "dashboard_rankings",
        "sources": "seller_source_split",
    }
    for name, report in reports.items():
        assert_same_table(
            dashboard[name], run_sql(sql.build_statement(report), awkward_dir)
        )


def test_cli_builds_reports_from_stored_marts(
    spark, awkward_dir, tables, stored, tmp_path
):
    Marts(spark, str(tmp_path / "marts")).rebuild(tables("staged_listings"))
    view_sql = sql.render_sql(
        "SELECT * EXCLUDE (view_name) FROM {{ dashboard_refresh }} WHERE view_name = 'platform_gaps'"
    )
    assert cli.main(["dashboard", str(tmp_path), "--platform", "--no-in-stock"]) == 0
    assert_same_table(stored("dashboard/market").read(), run_sql(view_sql, awkward_dir))
    assert (
        index_by_key(
            stored("dashboard/options").read().where("facet = 'source'"),
            "label",
            "listings",
        )["other"]
        > 0
    )

    metric_args = [
        "--metrics",
        "total_product_listings",
        "--by",
        "seller_name",
        "--where",
        '{"seller_name": ["a"]}',
    ]
    assert (
        cli.main(
            ["metrics", str(tmp_path), *metric_args, "--output", str(tmp_path / "out")]
        )
        == 0
    )
    facts_sql = sql.render_sql(
        "SELECT product_seller, fact_rows FROM {{ grain_reconciliation }} WHERE product_seller = 'a'"
    )
    assert_same_rows(
        spark.read.parquet(str(tmp_path / "out")),
        to_tuples(run_sql(facts_sql, awkward_dir)),
    )


def test_cli_lists_and_runs_queries(spark, awkward_dir, tmp_path, capsys):
    assert (
        cli.main(["list"])
        == cli.main(
            ["query", "dim_seller", awkward_dir, "--output", str(tmp_path / "out")]
        )
        == 0
    )
    assert "dim_seller: Each seller with its platform flag." in capsys.readouterr().out
    assert_same_table(
        spark.read.parquet(str(tmp_path / "out")),
        run_sql(sql.build_statement("dim_seller"), awkward_dir),
    )
