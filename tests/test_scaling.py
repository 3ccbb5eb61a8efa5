"""Tests for query plan scalability and for code paths used only on large or skewed data."""

import contextlib
import hashlib
import io
import random
import re

import pytest
from pyspark.sql import Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    count,
    expr,
    floor,
    lit,
    md5,
    sha2,
    spark_partition_id,
    when,
    xxhash64,
)

from shelfscope.operators import graphs, joins, relational, series
from shelfscope.operators.analytics import history
from shelfscope.operators.catalog.identity import dedup_by_identity
from shelfscope.operators.extraction.product_pages import page_listings
from shelfscope.operators.graphs import lineages, shortest_depths
from shelfscope.operators.imputation import gaps, learning
from shelfscope.operators.series import with_running_aggregates
from shelfscope.queries.directory import all_queries
from shelfscope.sources.tables import read_table
from shelfscope.sources.topic import listing_messages
from tests.brute_force.payloads import compute_node_depths
from tests.helpers import assert_same_rows, index_by_key, make_dataframe, to_tuples

QUERIES = all_queries()
JIT_HUGE_METHOD_LIMIT = 8000


def get_query_plan(df, mode="simple"):
    with contextlib.redirect_stdout(io.StringIO()) as stdout:
        df.explain(mode=mode)
    return stdout.getvalue()


@pytest.fixture
def lopsided(spark):
    """Return a skewed DataFrame in which a third of the rows share one key."""
    key = when(F.col("id") % 3 == 0, "hot").otherwise(md5(F.col("id").cast("string")))
    return spark.range(0, 90_000, numPartitions=8).withColumns(
        {"key": key, "text": sha2(F.hex("id"), 512)}
    )


@pytest.mark.usefixtures("nothing_is_small")
def test_lookup_join_handles_skew_between_aggregations_on_join_key(lopsided, settings):
    settings(
        {
            "spark.sql.shuffle.partitions": "64",
            "spark.sql.autoBroadcastJoinThreshold": "-1",
            "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "100k",
            "spark.sql.adaptive.advisoryPartitionSizeInBytes": "100k",
        }
    )
    joined_df = joins.lookup_join(lopsided, lopsided.groupBy("key").count(), ["key"])
    regrouped_df = (
        joined_df.groupBy("key")
        .agg(F.max("count").alias("count"), F.max("text"))
        .where(F.col("count") > 1)
    )
    assert [row[:2] for row in regrouped_df.collect()] == [("hot", 30_000)]
    assert "skew=true" in get_query_plan(regrouped_df)


@pytest.fixture
def nothing_is_small(monkeypatch):
    """Treat every input as large, so it is checked for hot keys and not broadcast up front."""
    monkeypatch.setattr(joins, "SMALL_INPUT_BYTES", 0)


@pytest.mark.parametrize("hot_key", ["hot", None])
@pytest.mark.usefixtures("nothing_is_small")
def test_salting_balances_partitions(lopsided, settings, hot_key):
    settings(
        {
            "spark.sql.autoBroadcastJoinThreshold": "-1",
            "spark.sql.adaptive.enabled": "false",
        }
    )
    df = lopsided.replace("hot", hot_key, "key")
    joined_df = joins.lookup_join(
        df, df.groupBy("key").count(), ["key"], salt_by=["id"]
    )
    partitions = (
        joined_df.groupBy(spark_partition_id())
        .agg(count("*").alias("rows"), count("count"))
        .collect()
    )
    assert max(partition.rows for partition in partitions) < 1.5 * 90_000 / len(
        partitions
    )
    assert_same_rows(
        joined_df.drop("text"),
        df.join(df.groupBy("key").count(), "key", "left").drop("text"),
    )


@pytest.mark.parametrize(
    "name",
    [
        "wide_listings",
        "semantic_metrics",
        "orphan_facts",
        "impute_from_cache",
        "learn_brand_from_name",
        "enrich_from_pages",
        "dedup_by_identity",
        "product_families",
        "catalog_api_listings",
        "listing_page_harvest",
        "category_hierarchy",
        "crawl_depths",
    ],
)
def test_salting_preserves_query_results(spark, awkward_dir, request, name):
    unsalted_rows = to_tuples(QUERIES[name](spark, awkward_dir))
    request.getfixturevalue("nothing_is_small")
    assert_same_rows(QUERIES[name](spark, awkward_dir), unsalted_rows)


def test_lookup_table_is_broadcast_only_when_small(
    spark, sample_dir, settings, monkeypatch
):
    settings({"spark.sql.autoBroadcastJoinThreshold": "-1"})
    worklist_df, profiles_df = (
        read_table(spark, sample_dir, name)
        for name in ("url_worklist", "seller_profiles")
    )
    broadcast_join_df = joins.lookup_join(worklist_df, profiles_df, ["feed"])
    monkeypatch.setattr(joins, "SMALL_INPUT_BYTES", 10)
    shuffle_join_df = joins.lookup_join(worklist_df, profiles_df, ["feed"])
    assert "Broadcast" in get_query_plan(broadcast_join_df)
    assert "Broadcast" not in get_query_plan(shuffle_join_df)
    assert_same_rows(shuffle_join_df, broadcast_join_df)


def test_latest_and_top_per_key_reduce_rows_before_shuffle(lopsided):
    assert re.search(
        "(?s)Exchange.*partial_max_by",
        get_query_plan(relational.latest_per_key(lopsided, ["key"], ["id"])),
    )
    top_df = relational.top_per_key(lopsided, ["key"], ["id"], 120)
    assert re.search("(?s)Exchange.*WindowGroupLimit.*Partial", get_query_plan(top_df))


def get_shuffle_write_bytes(spark):
    """Return the total shuffle bytes written by the session's tasks so far."""
    context = spark.sparkContext._jsc.sc()
    context.listenerBus().waitUntilEmpty()
    executors = context.statusStore().executorList(False)
    return sum(
        executors.apply(index).totalShuffleWrite() for index in range(executors.size())
    )


@pytest.mark.usefixtures("nothing_is_small")
def test_prediction_shuffle_size_scales_linearly_with_title_length(spark, settings):
    settings({"spark.sql.autoBroadcastJoinThreshold": "-1"})
    labeled_rows = [("Zed cola", "drinks", "soda", "Zed")]
    products_df = make_dataframe(
        spark,
        ", ".join(f"{name} string" for name in ("product_name", *gaps.TARGETS)),
        labeled_rows,
    )

    def measure_shuffle_bytes(word_count):
        # Generate synthetic titles from random words.
        rng = random.Random(word_count)
        titles = [
            " ".join(["cola", *(rng.randbytes(4).hex() for _ in range(word_count))])
            for _ in range(5)
        ]
        cache_misses = [(gaps.BRAND, title, title.upper()) for title in titles]
        misses_df = make_dataframe(
            spark,
            "target_field string, cache_key string, product_name string",
            cache_misses,
        )
        bytes_before = get_shuffle_write_bytes(spark)
        assert_same_rows(
            learning.predict_from_products(misses_df, products_df),
            [(*miss, "zed") for miss in cache_misses],
        )
        return get_shuffle_write_bytes(spark) - bytes_before

    assert 0 < measure_shuffle_bytes(800) < 5 * measure_shuffle_bytes(200)


@pytest.mark.usefixtures("nothing_is_small")
def test_dedup_detects_hot_keys_without_parsing_every_url(lopsided, monkeypatch):
    sampled_dfs = []
    original_sample = type(lopsided).sample
    monkeypatch.setattr(
        type(lopsided),
        "sample",
        lambda df, *args, **kwargs: sampled_dfs.append(df)
        or original_sample(df, *args, **kwargs),
    )
    blank_cols = [
        lit("").alias(name)
        for name in ("seller", "title", "product_current_price", "product_image_url")
    ]
    listings_df = lopsided.select(
        F.col("id").alias("listing_id"), F.col("key").alias("product_url"), *blank_cols
    )
    assert "_salt" in get_query_plan(dedup_by_identity(listings_df))
    assert ["regexp_extract" in get_query_plan(df) for df in sampled_dfs] == [False]


@pytest.mark.usefixtures("nothing_is_small")
def test_dedup_shuffles_each_url_at_most_twice(spark, settings):
    settings(
        {
            "spark.sql.autoBroadcastJoinThreshold": "-1",
            "spark.sql.adaptive.enabled": "false",
        }
    )
    # Each URL is shuffled once for counting and once with its listing. The synthetic URLs are
    # random and long enough that compression cannot hide an extra copy.
    urls = [f"/{random.Random(seed).randbytes(50_000).hex()}" for seed in range(10)]
    rows = [
        {"listing_id": listing_id, "product_url": url}
        for listing_id, url in enumerate(urls)
    ]
    bytes_before = get_shuffle_write_bytes(spark)
    assert len(
        to_tuples(dedup_by_identity(make_dataframe(spark, "raw_listings", rows)))
    ) == len(urls)
    assert 0 < get_shuffle_write_bytes(spark) - bytes_before < 2.5 * sum(map(len, urls))


@pytest.mark.parametrize("small_bytes", [0, joins.SMALL_INPUT_BYTES])
def test_dedup_flags_edge_cases_and_preserves_rows_at_any_input_size(
    spark, monkeypatch, small_bytes
):
    monkeypatch.setattr(joins, "SMALL_INPUT_BYTES", small_bytes)
    # Synthetic listings, each paired with (identity type, product's first listing ID, is first listing).
    cases = [
        ((1, None, "/a", None), ("url", 1, True)),
        ((2, "", " /a\t", None), ("url", 1, False)),
        ((None, "", "/a", None), ("url", 1, None)),
        ((3, "shop", "/a", None), ("url", 3, True)),
        ((3, "shop", "/a", None), ("url", 3, True)),
        ((4, "shop", "/b?id=&id=/a", None), ("id", 3, False)),
        ((3, "shop", "/c?id=/a#id=9", None), ("id", 3, True)),
        ((5, "shop", "/c?grid=1#id=9", None), ("url", 5, True)),
        ((6, "shop", None, None), ("content", 6, True)),
        ((7, "shop", "", ""), ("content", 6, False)),
        ((8, "shop", "N/A", "Lamp"), ("content", 8, True)),
        ((9, "shop", '["","",""]', None), ("url", 9, True)),
        ((10, "shop", "\t", None), ("url", 10, True)),
    ]
    columns = ("listing_id", "seller", "product_url", "title")
    listings_df = make_dataframe(
        spark,
        "raw_listings",
        [dict(zip(columns, values, strict=True)) for values, _ in cases],
    )
    expected = [
        (*row, *dedup_fields)
        for row, (_, dedup_fields) in zip(to_tuples(listings_df), cases, strict=True)
    ]
    assert_same_rows(dedup_by_identity(listings_df), expected)


def test_filter_without_pushdown_evaluates_column_once(lopsided):
    assert (
        get_query_plan(
            relational.filter_without_pushdown(lopsided, F.col("text") > "8")
        ).count("sha2")
        == 1
    )


def test_ensure_parallelism_repartitions_only_underpartitioned_inputs(spark):
    cores = spark.sparkContext.defaultParallelism
    assert "Exchange" not in get_query_plan(
        relational.ensure_parallelism(spark.range(0, 100, numPartitions=cores))
    )
    assert (
        relational.ensure_parallelism(
            spark.range(0, 100, numPartitions=1)
        ).rdd.getNumPartitions()
        == cores
    )


def test_running_aggregates_by_period_match_single_window(lopsided):
    value = xxhash64("id") % 1000
    aggregates = {"lowest": (F.min, when(value > 900, value)), "total": (F.sum, value)}
    window = (
        Window.partitionBy("key")
        .orderBy("id")
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    df = lopsided.where(F.col("id") < 3000)
    expected_df = df.withColumns(
        {name: agg_fn(col).over(window) for name, (agg_fn, col) in aggregates.items()}
    )
    assert_same_rows(
        with_running_aggregates(
            df, ["key"], ["id"], floor(F.col("id") / 20), aggregates
        ),
        expected_df,
    )


@pytest.mark.usefixtures("nothing_is_small")
def test_only_long_series_are_split_unless_key_limit_is_exceeded(lopsided, monkeypatch):
    def filter_long_series():
        return lopsided.where(
            series.in_long_series(lopsided, ["key"], lambda sample_df: sample_df)
        )

    assert to_tuples(filter_long_series().groupBy("key").count()) == [("hot", 30_000)]
    monkeypatch.setattr(series, "MAX_LISTED_SERIES", 0)
    assert filter_long_series().count() == 90_000


@pytest.mark.usefixtures("nothing_is_small")
def test_short_stock_histories_skip_period_totals_shuffle(spark, sample_dir):
    plan = get_query_plan(QUERIES["stockout_spells"](spark, sample_dir))
    assert plan.count("Window [") == 1
    assert plan.count("Exchange") <= 3


@pytest.mark.parametrize("cut", ["false", "product_sk = md5('/a')", "true"])
def test_stockout_edge_cases_are_unaffected_by_series_splitting(
    spark, monkeypatch, cut
):
    monkeypatch.setattr(history, "in_long_series", lambda *_: expr(cut))
    # Synthetic observations covering a duplicate, corrections, null keys and placeholder URLs.
    observations = [
        (1, "/a", "shop", 20260101, 1, 1),
        (2, "/a", "shop", 20260101, 2, 0),
        (2, "/a", "shop", 20260101, 2, 0),
        (3, "/a", "shop", 20260101, 3, 24),
        (4, "/a", "shop", 20260102, 1, 1),
        (5, "/a", "shop", 20260109, None, 0),
        (6, "/a", "shop", 20260215, 1, 1),
        (7, "/a", "shop", 20260215, 1, None),
        (8, "/a", "shop", 20260320, 1, 1),
        (9, "/a", "shop", 20260320, 1, 0),
        (10, "/a", "shop", 20260501, 1, 1),
        (11, "/a", "shop", 20260601, 1, 0),
        (12, "/a", None, None, 1, 1),
        (13, "/a", None, 20260101, 1, 0),
        (14, "/a", None, 20260301, 1, 1),
        (15, "/b", "", None, 1, 0),
        (16, "/b", "", 20260105, 1, 0),
        (17, "/b", "", 20260125, 1, 1),
        (18, "/c", "shop", 20260101, 1, 1),
        (19, None, "shop", 20260101, 1, 0),
        (20, "unknown", "shop", 20260101, 1, 0),
    ]
    stockouts = [
        ("/a", "shop", 20260101, 2, 20260101, 1, 20260101),
        ("/a", "shop", 20260109, None, 20260320, 2, 20260501),
        ("/a", "shop", 20260601, 1, 20260601, 1, None),
        ("/a", None, 20260101, 1, 20260101, 1, 20260301),
        ("/b", "", 20260105, 1, 20260105, 1, 20260125),
    ]
    columns = (
        "row_id",
        "product_url",
        "product_seller",
        "date_id",
        "time_id",
        "product_availability",
    )
    staged_df = make_dataframe(
        spark,
        "staged_listings",
        [dict(zip(columns, values, strict=True)) for values in observations],
    )
    surrogate_keys = {
        text: hashlib.md5(text.encode()).hexdigest()
        for text in ("/a", "/b", "shop", "")
    }
    expected = [
        (surrogate_keys[url], surrogate_keys.get(seller), *stockout)
        for url, seller, *stockout in stockouts
    ]
    assert_same_rows(history.stockout_spells(staged_df), expected)


def test_shortest_depths_match_breadth_first_search(spark):
    rng = random.Random(1)
    edges = [
        ("large", str(rng.randrange(40)), str(rng.randrange(60))) for _ in range(150)
    ]
    edges += [
        ("small", "0", "1"),
        ("small", "1", "1"),
        ("small", "1", "0"),
        ("small", "1", "end"),
        ("small", "x", "y"),
    ]
    edges += [("small", None, "y"), ("small", None, "x"), ("no start", "0", "0")]
    start_nodes = [
        ("large", "0"),
        ("large", "1"),
        ("small", "0"),
        ("small", "0"),
        ("no edges", "0"),
    ]
    adjacency = {}
    for feed, node, target in edges:
        adjacency.setdefault((feed, node), []).append((feed, target))
    depths_df = shortest_depths(
        make_dataframe(spark, "feed string, node string", start_nodes),
        make_dataframe(spark, "feed string, node string, target string", edges),
    )
    assert_same_rows(
        depths_df,
        [
            (*node, depth)
            for node, depth in compute_node_depths(start_nodes, adjacency).items()
        ],
    )


def test_shortest_depths_converge_in_few_iterations_on_long_chains(spark, monkeypatch):
    iterations, original_relaxed = [], graphs._relaxed
    monkeypatch.setattr(
        graphs,
        "_relaxed",
        lambda *tables: iterations.append(1) or original_relaxed(*tables),
    )
    pages = [f"?page={n}" for n in range(1000)]
    files = random.Random(0).sample([str(n) for n in range(1000)], 1000)
    adjacency = {
        "home": [pages[0], files[0]],
        **{source: [target] for source, target in zip(files, files[1:])},
    }
    adjacency |= {
        page: ["home", *pages[max(0, n - 1) : n + 2], f"product {n}"]
        for n, page in enumerate(pages)
    }
    edges = [
        ("shop", node, target)
        for node, neighbors in adjacency.items()
        for target in neighbors
    ]
    start_nodes_df = make_dataframe(
        spark, "feed string, node string", [("shop", "home")]
    )
    depths_df = shortest_depths(
        start_nodes_df,
        make_dataframe(spark, "feed string, node string, target string", edges),
    )
    assert index_by_key(depths_df, "node", "depth") == compute_node_depths(
        ["home"], adjacency
    )
    assert len(iterations) <= 15


def test_publishing_does_not_shuffle_feed_files(spark, sample_dir):
    assert "partitioning" not in get_query_plan(
        listing_messages(read_table(spark, sample_dir, "feed_files"))
    )


def test_lineages_handle_deep_chain_and_long_cycle(spark):
    chain = [("a", str(node), str(node - 1), node) for node in range(300)]
    cycle = [("b", str(node), str((node + 1) % 50), node) for node in range(50)]
    lineages_df = lineages(
        make_dataframe(
            spark, "feed string, node string, parent string, payload int", chain + cycle
        )
    )
    assert index_by_key(lineages_df.where("is_rooted"), "node", "lineage") == {
        str(n): list(range(n + 1)) for n in range(300)
    }
    assert lineages_df.where("NOT is_rooted AND feed = 'b'").count() == 50


@pytest.mark.parametrize(
    "name",
    [
        "repair_prices",
        "validate_feed_files",
        "page_links",
        "page_prices",
        "sitemap_entries",
        "spec_attributes",
    ],
)
def test_row_level_transforms_avoid_python_udfs_and_hash_shuffles(
    spark, sample_dir, name
):
    assert not re.search(
        "Python|hashpartitioning|NestedLoop",
        get_query_plan(QUERIES[name](spark, sample_dir)),
    )


@pytest.mark.parametrize(
    ("name", "keys"),
    [
        ("resolve_taxonomy", "_form"),
        ("resolve_brand", "_form"),
        ("match_brand_and_color", "pattern listing_id"),
    ],
)
def test_small_dictionaries_are_broadcast(spark, sample_dir, name, keys):
    plan = get_query_plan(QUERIES[name](spark, sample_dir))
    assert set(re.findall(r"hashpartitioning\((\w+)", plan)) == set(keys.split())
    assert not re.search("Python|NestedLoop", plan)


def test_reports_prune_unused_columns(spark, sample_dir):
    plan = get_query_plan(QUERIES["category_summary"](spark, sample_dir), "formatted")
    read_schemas = " ".join(re.findall("ReadSchema: (.*)", plan))
    assert "product_category" in read_schemas
    assert not re.search("product_name|product_old_price|month_name", read_schemas)


def test_fetch_kind_filter_is_pushed_down(spark, sample_dir):
    assert "EqualTo(kind,product_page)" in get_query_plan(
        QUERIES["page_metadata"](spark, sample_dir), "formatted"
    )


def test_pages_are_checked_for_substrings_before_tag_parsing(spark, sample_dir):
    plan = get_query_plan(
        page_listings(read_table(spark, sample_dir, "landed_payloads"))
    )
    assert set(re.findall(r"Contains\(body#\d+, ([\w-]+)\)", plan)) >= {
        "breadcrumbs",
        "saving",
        "special-price",
    }
    assert set(re.findall(r"\(body#\d+, <(\w+)", plan)) >= {"meta", "script", "del"}


def test_cleaning_codegen_stays_within_jit_method_size_limit(
    spark, sample_dir, settings
):
    settings({"spark.sql.adaptive.enabled": "false"})
    sizes = re.findall(
        r"maxMethodCodeSize:(\d+)",
        get_query_plan(QUERIES["clean_listings"](spark, sample_dir), "codegen"),
    )
    assert 0 < max(map(int, sizes)) <= JIT_HUGE_METHOD_LIMIT
