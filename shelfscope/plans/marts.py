"""Jobs that build, persist and test the star schema."""

import logging
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    count_distinct,
    expr,
    isnull,
    lit,
)

from shelfscope.operators.quality.checks import quality_report
from shelfscope.operators.quality.suites import (
    FACT_TABLE,
    STAGING_TABLE,
    warehouse_checks,
)
from shelfscope.operators.relational import union_all
from shelfscope.operators.warehouse.star import (
    MART_COLUMNS,
    OBSERVATION_ORDER,
    TABLE_KEYS,
    StarSchema,
    dim_date,
    dim_seller,
    dim_time,
    fact_product,
    last_observations,
    merge_dim_product,
    merge_facts,
    time_spine,
)
from shelfscope.schemas import STAGING_COLUMNS, to_ddl
from shelfscope.sources.stored import BatchTable
from shelfscope.sources.workspace import run_concurrently

log = logging.getLogger(__name__)

_COLUMNS = {**MART_COLUMNS, "time_spine": ("date_day",)}
# dim_product also stores the observation time, to distinguish late-arriving rows from newer ones.
_STORED_COLUMNS = {
    **_COLUMNS,
    "dim_product": (*MART_COLUMNS["dim_product"], *OBSERVATION_ORDER),
}
_KEY_TYPES = {
    "fact_id": "string",
    "product_sk": "string",
    "seller_sk": "string",
    "row_id": "bigint",
}
_TYPES = {**STAGING_COLUMNS, **_KEY_TYPES, "date_day": "date"}
_DIMENSION_BUILDERS = {
    "dim_product": last_observations,
    "dim_seller": dim_seller,
    "dim_date": dim_date,
    "dim_time": dim_time,
}
_MONTH_SQL = "date_id div 100"
_NULL_PARTITION = "__HIVE_DEFAULT_PARTITION__"


def _build_mart_plans(staged: DataFrame) -> dict[str, DataFrame]:
    return {
        FACT_TABLE: fact_product(staged),
        **{name: builder(staged) for name, builder in _DIMENSION_BUILDERS.items()},
    }


class Marts:
    """The fact table, its four dimensions and the time spine, stored under one folder.

    The six tables of a build share a build number, and readers only use builds present in all six. A partial build is
    therefore never visible, and facts are never joined to stale dimensions. Facts are partitioned by month and sorted
    by date, and each partition is read from the latest build that wrote it.
    """

    def __init__(self, spark: SparkSession, folder: str):
        self._spark, self._folder = spark, folder
        self.tables = {
            name: BatchTable(
                spark,
                f"{folder}/{name}",
                to_ddl({column: _TYPES[column] for column in columns}),
            )
            for name, columns in _STORED_COLUMNS.items()
        }
        self.tables[FACT_TABLE].partition_by = ["month_id"]
        self.test_results = BatchTable(spark, f"{folder}/test_results")
        self._coverage = BatchTable(
            spark, f"{folder}/coverage", "n_rows bigint, last_row_id bigint"
        )

    def rebuild(self, staged: DataFrame) -> None:
        """Fully rebuild all six tables from staging."""
        self._store(_build_mart_plans(staged), self._next_build(), all_months=True)

    def update(self, staged: DataFrame) -> None:
        """Incrementally merge the rows staged since the last update, with the same result as :meth:`rebuild`.

        Staging must be append-only, with ``row_id`` increasing across loads. Fact partitions without new rows are
        neither read nor written. Falls back to a full rebuild if the last build did not come from this method, or if
        the staging row count up to that build's last ``row_id`` has changed.
        """
        high_water_mark = self._covered(staged)
        build_number = self._next_build()
        new_rows = staged.where(col("row_id") > lit(high_water_mark))
        if high_water_mark is not None and new_rows.isEmpty():
            return
        self._coverage.append(
            staged.agg(
                count("*").alias("n_rows"), F.max("row_id").alias("last_row_id")
            ),
            build_number,
        )
        plans = (
            _build_mart_plans(staged)
            if high_water_mark is None
            else self._merged(new_rows, high_water_mark)
        )
        self._store(plans, build_number, all_months=high_water_mark is None)

    def _complete_builds(self) -> set[int]:
        return set.intersection(
            *(
                {batch.number for batch in table.batches()}
                for table in self.tables.values()
            )
        )

    def _next_build(self) -> int:
        tables = [*self.tables.values(), self._coverage]
        return (
            max(
                (batch.number for table in tables for batch in table.batches()),
                default=-1,
            )
            + 1
        )

    def _covered(self, staged: DataFrame) -> int | None:
        """Return the last build's ``row_id`` high-water mark, or None if a full rebuild is required."""
        builds = self._complete_builds()
        coverage_batches = [
            batch
            for batch in self._coverage.batches()
            if batch.number == max(builds, default=None)
        ]
        # After an interrupted rebuild, earlier fact partitions are obsolete and must not be used as a merge base.
        if (
            not coverage_batches
            or self.tables[FACT_TABLE].live_batches()[0].number not in builds
        ):
            return None
        n_rows, last_row_id = self._coverage.read(coverage_batches).first()
        processed_rows = staged.where(
            isnull("row_id") | (col("row_id") <= lit(last_row_id))
        )
        return last_row_id if processed_rows.count() == n_rows else None

    def _merged(
        self, new_rows: DataFrame, high_water_mark: int
    ) -> dict[str, DataFrame]:
        """Return the dimensions and the affected fact partitions with ``new_rows`` merged in."""
        builds = self._complete_builds()
        facts = self.tables[FACT_TABLE]
        months = (
            new_rows.select(
                coalesce(expr(_MONTH_SQL).cast("string"), lit(_NULL_PARTITION))
            )
            .distinct()
            .collect()
        )
        affected_partitions = {f"month_id={row[0]}" for row in months}
        latest_partitions = facts.latest_partitions(facts.live_batches(builds))
        existing = facts.read_partitions(
            {
                month: batch
                for month, batch in latest_partitions.items()
                if month in affected_partitions
            }
        )
        plans = {
            FACT_TABLE: merge_facts(
                existing.select(*MART_COLUMNS[FACT_TABLE]), new_rows
            )
        }
        for name, builder in _DIMENSION_BUILDERS.items():
            plans[name] = builder(
                union_all(
                    [
                        self._read(name, builds).withColumn(
                            "row_id", lit(high_water_mark)
                        ),
                        new_rows,
                    ]
                )
            )
        return plans

    def _store(
        self, plans: dict[str, DataFrame], build_number: int, *, all_months: bool
    ) -> None:
        def write_facts() -> None:
            by_month = (
                plans[FACT_TABLE]
                .withColumn("month_id", expr(_MONTH_SQL))
                .hint("rebalance", "month_id")
            )
            write = (
                self.tables[FACT_TABLE].replace
                if all_months
                else self.tables[FACT_TABLE].append
            )
            write(by_month.sortWithinPartitions("month_id", "date_id"), build_number)

        def write_dimension(name: str) -> None:
            dimension = self.tables[name].replace(plans[name], build_number)
            if name == "dim_date":
                self.tables["time_spine"].replace(time_spine(dimension), build_number)

        run_concurrently(
            self._spark,
            [
                write_facts,
                *(partial(write_dimension, name) for name in _DIMENSION_BUILDERS),
            ],
        )

    def _read(self, name: str, builds: set[int]) -> DataFrame:
        table = self.tables[name]
        batches = table.live_batches(builds)
        return (
            table.read_partitions(table.latest_partitions(batches))
            if name == FACT_TABLE
            else table.read(batches)
        )

    def _last_build(self) -> dict[str, DataFrame]:
        if not (builds := self._complete_builds()):
            raise FileNotFoundError(f"no marts have been built in {self._folder}")
        return {
            name: self._read(name, builds).selectExpr(*columns)
            for name, columns in _COLUMNS.items()
        }

    def read(self) -> StarSchema:
        """Return the star schema from the latest complete build."""
        tables = self._last_build()
        return StarSchema(*(tables[name] for name in MART_COLUMNS))

    def inventory(self) -> DataFrame:
        """Return the row count, distinct key count and key range of each stored table."""
        tables = self._last_build()
        return union_all(
            tables[name].agg(
                lit(name).alias("table_name"),
                count("*").alias("row_count"),
                count_distinct(key).alias("distinct_keys"),
                F.min(key).cast("string").alias("min_key"),
                F.max(key).cast("string").alias("max_key"),
            )
            for name, key in TABLE_KEYS.items()
        )

    def run_tests(self, staged: DataFrame) -> DataFrame:
        """Run all data quality checks on staging and the marts, and store the results. Failing rows are not removed."""
        report = quality_report(
            {STAGING_TABLE: staged, **self.read().tables()}, warehouse_checks()
        )
        results = self.test_results.replace(report)
        if failed_count := results.where(col("status") == "fail").count():
            log.warning(
                "%d warehouse tests failed; see %s",
                failed_count,
                self.test_results.path,
            )
        return results


def upsert_dim_product(
    table: BatchTable, new_rows: DataFrame, load_number: int
) -> DataFrame:
    """Idempotently upsert a numbered load into the product dimension and return the table as of that load."""
    existing = table.read() if table.batches() else None
    return table.replace(
        merge_dim_product(existing, new_rows, load_number), load_number
    )
