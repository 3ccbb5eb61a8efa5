"""Map seller-specific labels to canonical categories and brands."""

import logging
from collections.abc import Sequence
from functools import cached_property

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bool_or,
    coalesce,
    col,
    count,
    count_if,
    initcap,
    isnotnull,
    isnull,
    length,
    lit,
    lower,
    min_by,
    rtrim,
    substring_index,
    when,
)

from shelfscope.functions.binding import make_struct
from shelfscope.functions.matching import first_matching_rule
from shelfscope.functions.text import (
    is_placeholder,
    matching_form,
    replace_placeholder,
    trim_whitespace,
)
from shelfscope.jvm import is_valid_regex
from shelfscope.operators.cleaning.profiles import has_setting
from shelfscope.operators.joins import lookup_join
from shelfscope.operators.relational import earliest_per_key

log = logging.getLogger(__name__)

LEVELS = ("category", "subcategory")
NORMALIZED_LABEL_COLUMNS = {
    "category_form": "product_category",
    "subcategory_form": "product_subcategory",
    "brand_form": "product_brand",
    "name_form": "title",
}


class Taxonomy:
    """Lookup tables and ordered regex rules, backed by a table of ``rule_id``, ``kind``, ``pattern`` and ``label``.

    Lookup tables are joined and may be of any size. Only the regex rules are collected to the driver, on first use,
    because they are compiled into the query plan.
    """

    def __init__(self, table: DataFrame):
        self.table = table

    @cached_property
    def _expressions(self) -> dict[str, list[tuple[str, str]]]:
        rules_by_kind = {f"{level}_rule": [] for level in LEVELS}
        rows = self.table.where(
            col("kind").isin(*rules_by_kind) & isnotnull("pattern")
        ).collect()
        for row in sorted(rows, key=lambda row: row.rule_id):
            if is_valid_regex(self.table.sparkSession, row.pattern):
                rules_by_kind[row.kind].append((row.pattern, row.label))
            else:
                log.warning(
                    "Skipping rule %d: %r is no regular expression",
                    row.rule_id,
                    row.pattern,
                )
        return rules_by_kind

    def rules(self, level: str) -> list[tuple[str, str]]:
        """Return the valid ``(regex, label)`` pairs for a level, ordered by ``rule_id``."""
        return self._expressions[f"{level}_rule"]

    def phrases(self, kind: str, *, any_case: bool = False) -> DataFrame:
        """Return ``rule_id``, ``pattern`` and ``label`` for the given kind, lowercasing patterns if ``any_case``."""
        pattern = lower("pattern") if any_case else col("pattern")
        return self.table.where(col("kind") == kind).select(
            "rule_id", pattern.alias("pattern"), "label"
        )

    @cached_property
    def _forms(self) -> DataFrame:
        kind = col("kind")
        is_brand = kind == "brand_noise"
        lookup_key = when(is_brand, matching_form("pattern")).otherwise(
            lower(trim_whitespace("pattern"))
        )
        aliases = {
            level: min_by("label", when(kind == f"{level}_alias", col("rule_id")))
            for level in LEVELS
        }
        grouped = (
            self.table.where(is_brand | kind.endswith("_alias"))
            .withColumn("_form", lookup_key)
            .groupBy("_form")
        )
        return grouped.agg(make_struct(**aliases, is_brand=bool_or(is_brand)))

    def look_up(
        self,
        rows: DataFrame,
        key_column: str,
        output_column: str,
        salt_by: Sequence[str] = ("listing_id",),
    ) -> DataFrame:
        """Look up a normalized label and add a struct of its ``category``, ``subcategory`` and ``is_brand`` flag.

        The struct is null for unmatched labels. For duplicate aliases, the lowest ``rule_id`` takes precedence.
        """
        return lookup_join(
            rows,
            self._forms.toDF(key_column, output_column),
            [key_column],
            salt_by=salt_by,
        )


def normalize_labels(
    listings: DataFrame, *, keep_arabic: bool = False, drop_placeholders: bool = False
) -> DataFrame:
    """Add normalized category, subcategory, brand and title columns for matching.

    Args:
        keep_arabic: Keep Arabic words, for a taxonomy that has Arabic aliases or rules.
        drop_placeholders: Treat placeholders such as ``N/A`` as missing; otherwise it is normalized to ``n a``.
    """
    labels = {
        name: replace_placeholder(label) if drop_placeholders else label
        for name, label in NORMALIZED_LABEL_COLUMNS.items()
    }
    return listings.withColumns(
        {
            name: matching_form(label, keep_arabic=keep_arabic)
            for name, label in labels.items()
        }
    )


def lookup_aliases(
    listings: DataFrame, aliases: DataFrame, key_column: str, output_column: str
) -> DataFrame:
    """Add the label of the alias matching ``key_column``, ignoring case and surrounding whitespace; null if unmatched.

    ``aliases`` must have ``rule_id``, ``pattern`` and ``label`` columns and may be of any size.
    """
    keyed_aliases = aliases.select(
        lower(trim_whitespace("pattern")).alias("_alias"),
        "rule_id",
        col("label").alias(output_column),
    )
    unique_aliases = earliest_per_key(keyed_aliases, ["_alias"], ["rule_id"]).drop(
        "rule_id"
    )
    keyed_listings = listings.withColumn("_alias", lower(trim_whitespace(key_column)))
    return lookup_join(
        keyed_listings, unique_aliases, ["_alias"], salt_by=["listing_id"]
    ).drop("_alias")


def _with_taxonomy_entries(listings: DataFrame, taxonomy: Taxonomy) -> DataFrame:
    """Add ``category_entry`` and ``subcategory_entry``, unless an earlier step has looked them up."""
    if "category_entry" not in listings.columns:
        for level in LEVELS:
            listings = taxonomy.look_up(listings, f"{level}_form", f"{level}_entry")
    return listings


def resolve_taxonomy(
    listings: DataFrame, taxonomy: Taxonomy, default: str | None = None
) -> DataFrame:
    """Replace category and subcategory with canonical labels. Requires :func:`normalize_labels`.

    Each level tries the seller's label for that level, then the other level's label (each by alias, then by rule), and
    finally the title by rule. Labels that are brand names are ignored. Fallbacks are evaluated only for unmatched rows.
    """
    resolved = {}
    for level, other_level in (LEVELS, LEVELS[::-1]):
        rules, candidates = taxonomy.rules(level), []
        for source_level in (level, other_level):
            label = coalesce(
                f"{source_level}_entry.{level}",
                first_matching_rule(f"{source_level}_form", rules),
            )
            candidates.append(
                when(col(f"{source_level}_entry.is_brand"), None).otherwise(label)
            )
        resolved[f"product_{level}"] = coalesce(
            *candidates, first_matching_rule("name_form", rules), lit(default)
        )
    return _with_taxonomy_entries(listings, taxonomy).withColumns(resolved)


def resolve_brand(listings: DataFrame, taxonomy: Taxonomy) -> DataFrame:
    """Set ``product_brand`` from the highest-priority source and record that source in ``product_brand_source``.

    Requires :func:`normalize_labels` and the seller profile. The title's first word is used only for sellers whose
    ``brand_strategy`` is ``title_only``.
    """
    word = col("_first_word")
    word_is_usable = (
        has_setting("brand_strategy", "title_only")
        & (length(word) >= 2)
        & ~is_placeholder(word)
    )
    candidates = {
        "brand_column": col("brand_form"),
        "category_brand_noise": when(
            col("category_entry.is_brand"), col("category_form")
        ),
        "subcategory_brand_noise": when(
            col("subcategory_entry.is_brand"), col("subcategory_form")
        ),
        "product_name_first_token": when(word_is_usable, word),
    }
    sources = [
        when(candidate.isNotNull(), source) for source, candidate in candidates.items()
    ]
    brand_columns = {
        "product_brand": initcap(coalesce(*candidates.values())),
        "product_brand_source": coalesce(*sources, lit("llm_pending")),
    }
    first_word = rtrim(substring_index("name_form", " ", 1), lit("'"))
    enriched = _with_taxonomy_entries(listings, taxonomy).withColumn(
        "_first_word", first_word
    )
    return enriched.withColumns(brand_columns).drop("_first_word")


def unresolved_labels(listings: DataFrame, taxonomy: Taxonomy) -> DataFrame:
    """Count listings with no resolved category per raw category label, to show where new aliases would help most."""
    labelled = listings.withColumn(
        "raw_label", lower(trim_whitespace(replace_placeholder("product_category", "")))
    )
    is_unresolved = isnull("product_category")
    per_seller = (
        resolve_taxonomy(normalize_labels(labelled), taxonomy)
        .groupBy("raw_label", "seller")
        .agg(
            count("*").alias("listings"),
            count_if(is_unresolved).alias("unresolved"),
            F.min(when(is_unresolved, col("listing_id"))).alias("example"),
        )
    )
    per_label = per_seller.groupBy("raw_label").agg(
        F.sum("listings").alias("listings"),
        F.sum("unresolved").alias("unresolved_listings"),
        count_if((col("unresolved") > 0) & isnotnull("seller")).alias("sellers"),
        F.min("example").alias("example_listing_id"),
    )
    return per_label.where(col("unresolved_listings") > 0)
