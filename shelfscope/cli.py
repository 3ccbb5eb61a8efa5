"""Keep a price warehouse up to date, report from it, or run any ready-made query."""

import argparse
import inspect
import json
import logging
from collections.abc import Sequence
from dataclasses import fields, replace
from datetime import UTC, date, datetime
from pathlib import Path

from pyspark.sql import DataFrame, SparkSession

from shelfscope.operators.analytics.filters import ListingFilter
from shelfscope.operators.analytics.metrics import (
    DIMENSIONS,
    METRICS,
    TIME_DIMENSION,
    query_metrics,
)
from shelfscope.operators.cleaning.chain import CleaningRules
from shelfscope.operators.extraction.site_rules import load_site_rules
from shelfscope.operators.extraction.specifications import load_attribute_rules
from shelfscope.plans.batch_load import (
    batch_load,
    bulk_load,
    load_saved_pages,
    load_storefronts,
)
from shelfscope.plans.dashboard import refresh_dashboard
from shelfscope.plans.imputation import configured_models, impute_with_predictors
from shelfscope.plans.marts import Marts
from shelfscope.plans.refresh import daily_refresh
from shelfscope.queries.directory import all_queries
from shelfscope.queries.inputs import cleaning_rules
from shelfscope.session import build_session
from shelfscope.sources.files import read_feed_files
from shelfscope.sources.prediction_cache import PredictionCache
from shelfscope.sources.staging import Staging
from shelfscope.sources.tables import read_table
from shelfscope.sources.workspace import materialize, new_folder

Options = argparse.Namespace


def _get_session() -> SparkSession:
    return SparkSession.getActiveSession() or build_session()


def _files(options: Options) -> DataFrame:
    if options.landing:
        return read_feed_files(_get_session(), options.landing)
    return read_table(_get_session(), options.data_dir, "feed_files")


def _history(options: Options) -> DataFrame | None:
    return (
        read_table(_get_session(), options.data_dir, "staged_listings")
        if options.with_history
        else None
    )


def _build_cleaning_rules(options: Options) -> CleaningRules:
    spark = _get_session()
    cache = PredictionCache(spark, f"{options.warehouse}/prediction_cache")

    def impute(listings: DataFrame) -> DataFrame:
        return impute_with_predictors(
            materialize(listings, "labelled"), cache, configured_models(spark)
        )

    rules = cleaning_rules(spark, options.data_dir, options.as_of)
    return rules if options.skip_model else replace(rules, impute=impute)


def _get_marts(options: Options) -> Marts:
    return Marts(_get_session(), f"{options.warehouse}/marts")


def _output_result(result: DataFrame, options: Options) -> None:
    if options.output:
        result.write.parquet(options.output)
    else:
        result.show()


def _report_failures(*reports: DataFrame | None) -> int:
    filtered_reports = (
        report.where("status NOT IN ('valid', 'pass')")
        for report in reports
        if report is not None
    )
    failure_dfs = [df for df in filtered_reports if not df.isEmpty()]
    for df in failure_dfs:
        df.show(truncate=60)
    return 1 if failure_dfs else 0


def _list(options: Options) -> None:
    """List the ready-made queries."""
    for name, query in all_queries().items():
        print(f"{name}: {inspect.getdoc(query).splitlines()[0]}")


def _query(options: Options) -> None:
    """Run a ready-made query over the input tables."""
    _output_result(
        all_queries()[options.name](_get_session(), options.data_dir), options
    )


def _refresh(options: Options) -> int:
    """Take new CSV files through the topic into the warehouse; exits with 1 if a file or a test failed."""
    files = _files(options)
    rules = _build_cleaning_rules(options)
    history = _history(options)
    result = daily_refresh(
        files,
        rules,
        options.warehouse,
        history=history,
        validate_only=options.validate_only,
    )
    return _report_failures(result.validation, result.test_results)


def _load(options: Options) -> int:
    """Load files, shop feeds or saved pages straight into the warehouse; exits with 1 if a seller or a test failed."""
    spark, marts = _get_session(), _get_marts(options)
    staging = Staging(spark, f"{options.warehouse}/staging", _history(options))
    load_args = (
        _build_cleaning_rules(options),
        staging,
        new_folder(spark, "records"),
        options.number,
    )
    failed_sellers = {}
    if options.sellers is not None:
        failed_sellers = bulk_load(spark, options.sellers, *load_args).failed
    elif options.storefronts:
        load_storefronts(
            read_table(spark, options.data_dir, "storefront_products"), *load_args
        )
    elif options.pages:
        payloads = read_table(spark, options.data_dir, "landed_payloads")
        site_rules = load_site_rules(
            options.site_rules and options.site_rules.read_text("utf-8")
        )
        load_saved_pages(
            payloads, site_rules, *load_args, attribute_rules=load_attribute_rules()
        )
    else:
        batch_load(_files(options), *load_args)
    marts.update(staging.read())
    return _report_failures(marts.run_tests(staging.read())) or int(
        bool(failed_sellers)
    )


def _metrics(options: Options) -> None:
    """Ask the warehouse for governed metrics by name."""
    _output_result(
        query_metrics(
            _get_marts(options).read(), options.metrics, options.by, options.where
        ),
        options,
    )


def _dashboard(options: Options) -> None:
    """Store the dashboard's tables under a filter and show the headline figures."""
    listing_filter = ListingFilter(
        **{field.name: getattr(options, field.name) for field in fields(ListingFilter)}
    )
    refresh_dashboard(
        _get_marts(options).read(), listing_filter, f"{options.warehouse}/dashboard"
    )["market"].show(vertical=True)


def _build_parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(prog="shelfscope", description=__doc__)
    subparsers = parser.add_subparsers(required=True)
    commands = []
    for handler in (_list, _query, _refresh, _load, _metrics, _dashboard):
        commands.append(
            subparsers.add_parser(
                handler.__name__.lstrip("_"),
                help=handler.__doc__,
                description=handler.__doc__,
            )
        )
        commands[-1].set_defaults(run=handler)
    _, query, refresh, load, metrics, dashboard = commands

    query.add_argument(
        "name",
        choices=all_queries(),
        metavar="name",
        help="one of those that 'list' shows",
    )
    for command in (query, refresh, load):
        command.add_argument("data_dir", help="folder of the input tables")
    for command in (refresh, load, metrics, dashboard):
        command.add_argument(
            "warehouse", help="folder in which the layers are kept from run to run"
        )
    for command in (query, metrics):
        command.add_argument(
            "--output",
            help="new folder for the whole result as Parquet; else a few rows are shown",
        )
    for command in (refresh, load):
        command.add_argument(
            "--landing",
            help="folder of sellers' files, in place of the feed_files table",
        )
        command.add_argument(
            "--with-history",
            action="store_true",
            help="start staging from the staged_listings table",
        )
        command.add_argument(
            "--skip-model",
            action="store_true",
            help="fill missing labels with defaults only",
        )
        command.add_argument(
            "--as-of",
            type=datetime.fromisoformat,
            default=datetime.now(UTC),
            help="time of the run",
        )
    source_group = load.add_mutually_exclusive_group()
    source_group.add_argument(
        "--sellers",
        type=json.loads,
        help='large files by seller, as in {"shop": "/in/shop.csv"}',
    )
    source_group.add_argument(
        "--storefronts", action="store_true", help="load the shops' product feeds"
    )
    source_group.add_argument(
        "--pages", action="store_true", help="load the saved pages and API responses"
    )
    load.add_argument(
        "--site-rules",
        type=Path,
        help="JSON file of rules for --pages, in place of the bundled ones",
    )
    load.add_argument(
        "--number",
        type=int,
        help="number of the load; a retry under the same one adds nothing",
    )
    refresh.add_argument(
        "--validate-only", action="store_true", help="check the files and stop"
    )

    metrics.add_argument("--metrics", nargs="+", choices=METRICS, default=list(METRICS))
    metrics.add_argument(
        "--by", nargs="+", choices=[*DIMENSIONS, TIME_DIMENSION], default=[]
    )
    metrics.add_argument(
        "--where",
        type=json.loads,
        help='allowed values, as in {"product_category": ["toys"]}',
    )
    for date_option in ("--start", "--end"):
        dashboard.add_argument(date_option, type=date.fromisoformat)
    for list_option in ("--categories", "--brands", "--sellers"):
        dashboard.add_argument(list_option, nargs="+", default=[])
    for flag in ("--platform", "--in-stock", "--discounted"):
        dashboard.add_argument(flag, action=argparse.BooleanOptionalAction)
    return parser


def main(argv: Sequence[str] | None = None) -> int:
    """Run one command and return its exit status."""
    logging.basicConfig(format="%(levelname)s %(message)s")
    logging.getLogger(__package__).setLevel(logging.INFO)
    options = _build_parser().parse_args(argv)
    return options.run(options) or 0
