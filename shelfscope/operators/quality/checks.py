"""Data quality check types, and a runner that evaluates any number of checks in a few passes.

Every check can list its ``violations``, and :func:`quality_report` counts them. To support this, a multi-row check
defines ``tallies``, the keys to count in its own table and optionally one other, and ``failures``, a SQL aggregate over
the per-key row counts ``own`` and ``other``.
"""

from collections import defaultdict
from collections.abc import Iterable, Iterator, Mapping, Sequence
from dataclasses import dataclass, replace
from typing import ClassVar, Literal

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_compact,
    coalesce,
    col,
    count,
    count_if,
    explode,
    expr,
    inline,
    isnotnull,
    isnull,
    lit,
    when,
)

from shelfscope.functions.matching import constant, sql_list
from shelfscope.operators.joins import lookup_join
from shelfscope.operators.relational import union_all

Tables = Mapping[str, DataFrame]
KeyCountSpecs = dict[Literal["own", "other"], tuple[str, str]]

_NAME_FIELDS = "table_name: string, column_name: string, check_name: string"


def _composite_key_sql(columns: Sequence[str], *, keep_nulls: bool = False) -> str:
    """Build SQL for a collision-free composite string key; null if any column is null, unless ``keep_nulls`` is set."""
    parts = [
        f"octet_length(string(`{column}`)) || ':' || string(`{column}`)"
        for column in columns
    ]
    return " || ".join(
        f"coalesce({part}, '-')" if keep_nulls else part for part in parts
    )


@dataclass(frozen=True)
class RowCheck:
    """Fails for each row on which the SQL condition ``failing`` is true."""

    table: str
    column: str
    name: str
    failing: str

    def violations(self, tables: Tables) -> DataFrame:
        """Return the failing rows."""
        return tables[self.table].where(self.failing)


@dataclass(frozen=True)
class UniqueCheck:
    """Fails for each duplicate value of ``key``, ignoring keys that contain a null."""

    table: str
    column: str
    name: str
    key: tuple[str, ...]
    failures: ClassVar[str] = "count_if(own > 1 AND key IS NOT NULL)"

    def tallies(self) -> KeyCountSpecs:
        """Return the key expression to count in the checked table."""
        return {"own": (self.table, _composite_key_sql(self.key))}

    def violations(self, tables: Tables) -> DataFrame:
        """Return the duplicate keys with their ``count``."""
        return (
            tables[self.table]
            .dropna(subset=self.key)
            .groupBy(*self.key)
            .count()
            .where("count > 1")
        )


@dataclass(frozen=True)
class ForeignKeyCheck:
    """Fails for each row whose non-null ``key`` is missing from the ``parent`` table."""

    table: str
    column: str
    name: str
    key: str
    parent: str
    failures: ClassVar[str] = "sum(if(other = 0 AND key IS NOT NULL, own, 0))"

    def tallies(self) -> KeyCountSpecs:
        """Return the key expressions to count in the child and parent tables."""
        return {
            "own": (self.table, _composite_key_sql([self.key])),
            "other": (self.parent, _composite_key_sql([self.key])),
        }

    def violations(self, tables: Tables) -> DataFrame:
        """Return the orphaned rows."""
        child_df = tables[self.table].where(isnotnull(self.key))
        parent_counts = (
            tables[self.parent].groupBy(self.key).agg(count("*").alias("_parents"))
        )
        joined = lookup_join(
            child_df, parent_counts, [self.key], salt_by=child_df.columns
        )
        return joined.where(isnull("_parents")).select(*child_df.columns)


@dataclass(frozen=True)
class RowCountCheck:
    """Fails once if the table's row count differs from the number of distinct ``grain`` values in ``source``."""

    table: str
    column: str
    name: str
    source: str
    grain: tuple[str, ...]
    failures: ClassVar[str] = "int(sum(own) != count_if(other > 0))"

    def tallies(self) -> KeyCountSpecs:
        """Return the key expressions to count: a constant in the checked table and the grain in the source."""
        return {
            "own": (self.table, "NULL"),
            "other": (self.source, _composite_key_sql(self.grain, keep_nulls=True)),
        }

    def violations(self, tables: Tables) -> DataFrame:
        """Return one row with the ``actual`` and ``expected`` counts if they differ."""
        expected = (
            tables[self.source].select(*self.grain).distinct().agg(count("*")).scalar()
        )
        counts = (
            tables[self.table]
            .agg(count("*").alias("actual"))
            .withColumn("expected", expected)
        )
        return counts.where("actual != expected")


Check = RowCheck | UniqueCheck | ForeignKeyCheck | RowCountCheck


def not_null(table: str, column: str) -> RowCheck:
    """Require values to be non-null."""
    return RowCheck(table, column, "not_null", f"`{column}` IS NULL")


def not_blank(table: str, column: str) -> RowCheck:
    """Require values to be non-null and non-empty after trimming spaces."""
    return RowCheck(
        table, column, "not_blank", f"`{column}` IS NULL OR trim(`{column}`) = ''"
    )


def non_negative(table: str, column: str) -> RowCheck:
    """Require non-null values to be at least 0."""
    return RowCheck(table, column, "non_negative", f"`{column}` < 0")


def in_range(table: str, column: str, min_value: float, max_value: float) -> RowCheck:
    """Require non-null values to be between ``min_value`` and ``max_value``, inclusive."""
    return RowCheck(
        table, column, "range", f"`{column}` < {min_value} OR `{column}` > {max_value}"
    )


def accepted_values(table: str, column: str, values: Iterable[str]) -> RowCheck:
    """Require non-null values to be in ``values``."""
    return RowCheck(
        table, column, "accepted_values", f"`{column}` NOT IN {sql_list(values)}"
    )


def boolean(table: str, column: str) -> RowCheck:
    """Require non-null values to be 0, 1, true or false when cast to a string."""
    boolean_literals = sql_list(("false", "true", "0", "1", "FALSE", "TRUE"))
    failure_condition = f"typeof(`{column}`) != 'boolean' AND string(`{column}`) NOT IN {boolean_literals}"
    return RowCheck(table, column, "boolean", failure_condition)


def valid_url(table: str, column: str) -> RowCheck:
    """Require non-null values to start with ``http://`` or ``https://``."""
    return RowCheck(table, column, "valid_url", f"`{column}` NOT RLIKE '^https?://'")


def unique(table: str, column: str) -> UniqueCheck:
    """Require non-null values to be unique."""
    return UniqueCheck(table, column, "unique", (column,))


def relationship(table: str, column: str, parent: str) -> ForeignKeyCheck:
    """Require non-null values to exist in the same column of the parent table."""
    return ForeignKeyCheck(table, column, "relationship", column, parent)


def find_rule_violations(df: DataFrame, checks: Iterable[RowCheck]) -> DataFrame:
    """Return each row once per failed check, tagged with its ``check_name``, in a single pass."""
    failed_checks = array_compact(
        array(*(when(expr(check.failing), check.name) for check in checks))
    )
    return df.select(explode(failed_checks).alias("check_name"), "*")


def _count_row_failures(
    tables: Tables, checks: Mapping[int, RowCheck]
) -> Iterator[DataFrame]:
    exprs_by_table = defaultdict(list)
    for position, check in checks.items():
        exprs_by_table[check.table].append(
            f"struct({position} AS position, count_if({check.failing}) AS failures)"
        )
    for table, exprs in exprs_by_table.items():
        yield tables[table].selectExpr(f"array({', '.join(exprs)}) AS counts").select(
            inline("counts")
        )


def _count_key_failures(
    tables: Tables, checks: Mapping[int, Check]
) -> Iterator[DataFrame]:
    exprs_by_table = defaultdict(list)
    for position, check in checks.items():
        for side, (table, key) in check.tallies().items():
            exprs_by_table[table].append(
                f"struct({position} AS position, {key} AS key, {side == 'own'} AS is_own)"
            )
    if checks:
        cases = " ".join(
            f"WHEN {position} THEN {check.failures}"
            for position, check in checks.items()
        )
        yield (
            union_all(
                tables[name].selectExpr(f"inline(array({', '.join(exprs)}))")
                for name, exprs in exprs_by_table.items()
            )
            .groupBy("key", "position")
            .agg(
                count_if("is_own").alias("own"), count_if(~col("is_own")).alias("other")
            )
            .groupBy("position")
            .agg(expr(f"CASE position {cases} END").alias("failures"))
        )


def quality_report(tables: Tables, checks: Sequence[Check]) -> DataFrame:
    """Return one row per check with its number of ``failures`` and its ``status``.

    Row checks on the same table share one scan. All other checks share one aggregation, which needs no join and so
    avoids skew from hot keys. Checks that differ only in name are evaluated once.
    """
    labels_by_check = defaultdict(list)
    for check in checks:
        label = {
            "table_name": check.table,
            "column_name": check.column,
            "check_name": check.name,
        }
        labels_by_check[replace(check, column="", name="")].append(label)
    row_checks = {
        position: check
        for position, check in enumerate(labels_by_check)
        if isinstance(check, RowCheck)
    }
    key_checks = {
        position: check
        for position, check in enumerate(labels_by_check)
        if position not in row_checks
    }
    positions_df = (
        next(iter(tables.values()))
        .sparkSession.range(0, len(labels_by_check), numPartitions=1)
        .toDF("position")
    )
    labels_by_position = constant(
        list(labels_by_check.values()), f"array<array<struct<{_NAME_FIELDS}>>>"
    )
    return (
        union_all(
            [
                positions_df,
                *_count_row_failures(tables, row_checks),
                *_count_key_failures(tables, key_checks),
            ]
        )
        .groupBy("position")
        .agg(coalesce(F.sum("failures"), lit(0)).alias("failures"))
        .select(inline(labels_by_position[col("position")]), "failures")
        .withColumn("status", when(col("failures") == 0, "pass").otherwise("fail"))
    )
