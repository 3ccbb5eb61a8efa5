"""Top-N dashboard rankings over the wide listings table. Ties are always broken by label in ascending order."""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_compact,
    array_position,
    col,
    count,
    count_if,
    grouping,
    inline,
    lit,
    when,
)

from shelfscope.functions.binding import make_struct
from shelfscope.market import DEFAULT_MARKET, Market
from shelfscope.operators.analytics.filters import ListingFilter
from shelfscope.operators.analytics.summaries import POSITIONING_MEASURES, measures
from shelfscope.operators.relational import top_per_key
from shelfscope.operators.warehouse.wide import PLATFORM_SOURCE

LABELS = {
    "category": "product_category",
    "brand": "product_brand",
    "seller": "product_seller",
}
SOURCES = ("all", "platform", "other")

# Top-N limit for each ranking, by entity and measure.
RANKINGS = {
    "category": {
        "total_listings": 12,
        **dict.fromkeys(POSITIONING_MEASURES, 14),
        "cheapest": 5,
    },
    "seller": dict.fromkeys(
        ("total_listings", "unique_products", *POSITIONING_MEASURES), 12
    ),
    "brand": {"total_listings": 10},
}
SCORE_DECIMALS = 6


def _entity_summaries(wide_df: DataFrame) -> DataFrame:
    """Aggregate measures per category, brand and seller in one pass. Distinct products are counted for sellers only."""

    def build_entity_struct(entity: str, label_col: str) -> Column:
        seller_fields = {
            name: when(lit(entity == "seller"), col(name))
            for name in (PLATFORM_SOURCE, "product_sk")
        }
        return make_struct(entity=lit(entity), label=col(label_col), **seller_fields)

    entities = inline(
        array(
            *(
                build_entity_struct(entity, label_col)
                for entity, label_col in LABELS.items()
            )
        )
    )
    return (
        wide_df.select(
            entities,
            "product_current_price",
            "product_discount_percentage",
            "product_availability",
        )
        .groupBy("entity", "label", PLATFORM_SOURCE)
        .agg(*measures("total_listings", "unique_products", *POSITIONING_MEASURES))
    )


def dashboard_rankings(
    wide_df: DataFrame, rankings: dict[str, dict[str, int]] = RANKINGS
) -> DataFrame:
    """Return the top-N categories, sellers and brands. ``cheapest`` ranks positive mean prices in ascending order.

    Scores are compared at six decimal places so floating-point summation order cannot affect the rank.
    """

    def build_candidate(entity: str, ranking: str, limit: int) -> Column:
        ascending = ranking == "cheapest"
        score = col("avg_price" if ascending else ranking).cast("double")
        sort_key = F.round(score if ascending else -score, SCORE_DECIMALS)
        is_eligible = (col("entity") == entity) & (
            score > 0 if ascending else lit(True)
        )
        return when(
            is_eligible,
            make_struct(
                ranking=lit(ranking), length=lit(limit), score=score, order=sort_key
            ),
        )

    ranking_specs = [
        (entity, ranking, limit)
        for entity, limits in rankings.items()
        for ranking, limit in limits.items()
    ]
    entries = inline(
        array_compact(array(*(build_candidate(*spec) for spec in ranking_specs)))
    )
    candidates = _entity_summaries(wide_df).select("*", entries)
    max_limit = max(limit for *_, limit in ranking_specs)
    return (
        top_per_key(
            candidates,
            ["entity", "ranking"],
            ["order", "label", PLATFORM_SOURCE],
            max_limit,
        )
        .where(col("place") <= col("length"))
        .select("entity", "ranking", "place", "label", "score", "avg_price")
    )


def seller_source_split(
    wide_df: DataFrame, top_n: int = 6, market: Market = DEFAULT_MARKET
) -> DataFrame:
    """Count listings for the delivery platform, each of the ``top_n`` other sellers, and the remainder combined.

    The remainder is the non-platform subtotal minus the top sellers, so listings are counted only once.
    """
    is_platform = col(PLATFORM_SOURCE)
    is_subtotal = col("is_subtotal")
    listing_count = col("listings")
    grouping_sets = [[PLATFORM_SOURCE], [PLATFORM_SOURCE, "product_seller"]]
    counts = wide_df.groupingSets(grouping_sets, *grouping_sets[-1]).agg(
        grouping("product_seller").cast("boolean").alias("is_subtotal"),
        count("*").alias("listings"),
    )
    sort_keys = [listing_count.desc(), "product_seller"]
    top_counts = top_per_key(
        counts.where(is_subtotal | ~is_platform),
        [PLATFORM_SOURCE, "is_subtotal"],
        sort_keys,
        top_n,
    )
    top_sellers_total = F.sum(when(is_subtotal, 0).otherwise(listing_count)).over(
        Window.partitionBy(PLATFORM_SOURCE)
    )
    return top_counts.select(
        when(is_platform, "platform")
        .when(is_subtotal, "rest")
        .otherwise("seller")
        .alias("segment"),
        when(is_platform, market.platform_label)
        .when(is_subtotal, "Other Sellers")
        .otherwise(col("product_seller"))
        .alias("source"),
        when(is_subtotal, listing_count - top_sellers_total)
        .otherwise(listing_count)
        .alias("total_listings"),
    ).where(col("total_listings") > 0)


def filter_options(
    wide_df: DataFrame, other_filters: ListingFilter, limit: int = 120
) -> DataFrame:
    """Count the most frequent categories, brands and sellers, plus each source option under ``other_filters``."""

    def build_option(facet: str, label: Column, count_condition: Column) -> Column:
        return make_struct(facet=lit(facet), label=label, counts=count_condition)

    matches_filters = other_filters.condition()
    listing_source = when(col(PLATFORM_SOURCE), "platform").otherwise("other")
    options = [
        build_option(facet, col(label_col), lit(True))
        for facet, label_col in LABELS.items()
    ]
    options += [
        build_option("source", label, matches_filters)
        for label in (lit("all"), listing_source)
    ]
    default_options = [
        build_option("source", lit(source), lit(False)) for source in SOURCES
    ]
    counts = (
        wide_df.select(inline(array(*options)))
        .unionByName(wide_df.sparkSession.tvf.inline(array(*default_options)))
        .groupBy("facet", "label")
        .agg(count_if("counts").alias("listings"))
    )
    is_source = col("facet") == "source"
    sort_key = when(
        is_source, array_position(lit(list(SOURCES)), col("label"))
    ).otherwise(-col("listings"))
    ranked = top_per_key(
        counts, ["facet"], [sort_key, "label"], max(limit, len(SOURCES))
    )
    return ranked.where(is_source | (col("place") <= limit)).select(
        "facet", "label", "place", "listings"
    )
