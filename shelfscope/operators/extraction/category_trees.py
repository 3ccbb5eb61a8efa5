"""Build each site's category hierarchy and roll up product metrics over it."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_join,
    col,
    count_if,
    explode,
    get,
    isnotnull,
    isnull,
    lit,
    size,
    try_element_at,
    when,
)

from shelfscope.functions.binding import make_struct
from shelfscope.functions.text import null_if_empty
from shelfscope.operators.graphs import lineages
from shelfscope.operators.joins import lookup_join
from shelfscope.operators.relational import latest_per_key

CATEGORY_KEY = ["feed", "category_id"]


def _category_lineages(observations: DataFrame, payload: Column) -> DataFrame:
    categories = observations.select(
        *CATEGORY_KEY, "entry_id", "category_name", "parent_category"
    )
    nodes = latest_per_key(categories, CATEGORY_KEY, ["entry_id"]).select(
        "feed",
        col("category_id").alias("node"),
        null_if_empty("parent_category").alias("parent"),
        payload.alias("payload"),
    )
    return lineages(nodes).withColumnRenamed("node", "category_id")


def category_hierarchy(observations: DataFrame) -> DataFrame:
    """Return each category's latest parent, depth, root and path; the last three are null in or below a cycle."""
    is_rooted = col("is_rooted")
    id_and_name = make_struct(
        id=col("category_id"), name=null_if_empty("category_name")
    )
    nodes = _category_lineages(observations, id_and_name).select(
        *CATEGORY_KEY,
        try_element_at("lineage.id", lit(-2)).alias("parent_id"),
        when(is_rooted, size("lineage") - 1).alias("depth"),
        when(is_rooted, get("lineage.id", 0)).alias("root_id"),
        when(is_rooted, array_join("lineage.name", " > ")).alias("category_path"),
    )
    child_counts = nodes.groupBy("feed", col("parent_id").alias("category_id")).count()
    return lookup_join(nodes, child_counts, CATEGORY_KEY).select(
        *nodes.columns, isnull("count").alias("is_leaf")
    )


def category_tree_rollup(observations: DataFrame, items: DataFrame) -> DataFrame:
    """Aggregate product counts and price ranges for each category, including its descendants.

    Each product is assigned to the category of its latest catalog item. Products are pre-aggregated by category, so
    only the aggregates are exploded across ancestors.
    """
    products = latest_per_key(
        items, ["feed", "url"], ["fetch_id", "item_index"], prunable=True
    )
    is_product = isnotnull("url")
    price = when(is_product, col("current_price"))
    direct_stats = products.groupBy(*CATEGORY_KEY).agg(
        count_if(is_product).alias("products"),
        F.min(price).alias("min_price"),
        F.max(price).alias("max_price"),
    )
    rooted_categories = _category_lineages(observations, col("category_id")).where(
        "is_rooted"
    )
    nodes = lookup_join(rooted_categories, direct_stats, CATEGORY_KEY).fillna(
        {"products": 0}
    )
    return (
        nodes.withColumn("ancestor", explode("lineage"))
        .groupBy("feed", "ancestor")
        .agg(
            F.sum(when(col("ancestor") == col("category_id"), col("products"))).alias(
                "direct_products"
            ),
            F.sum("products").alias("total_products"),
            F.min("min_price").alias("min_price"),
            F.max("max_price").alias("max_price"),
        )
        .withColumnRenamed("ancestor", "category_id")
    )
