"""A weighted-voting classifier trained on the labelled products, for use when no hosted model is available.

Each unigram and bigram votes for its most frequent label, weighted by confidence. The model is a table with one row per
term, so inference takes one join regardless of the number of labels, whereas the cost of a classifier that scores every
label would grow with the number of brands.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_prepend,
    array_union,
    ceil,
    coalesce,
    col,
    collect_list,
    concat_ws,
    explode,
    inline,
    isnotnull,
    lit,
    lower,
    max_by,
    monotonically_increasing_id,
    size,
    struct,
    upper,
    when,
    zip_with,
)

from shelfscope.functions.binding import ColumnOrName, bind, make_struct
from shelfscope.functions.text import (
    extract_all,
    is_placeholder,
    replace_placeholder,
    trim_whitespace,
)
from shelfscope.functions.title_keys import name_key
from shelfscope.operators.imputation.gaps import BRAND, DEFAULTS, TARGETS
from shelfscope.operators.joins import detect_hot_keys, lookup_join
from shelfscope.operators.relational import latest_per_key
from shelfscope.sources.workspace import materialize

# Pseudocount added to each term's total, so that a term seen only once does not get full confidence.
SMOOTHING_PRIOR = 0.25
# Confidence is raised to this power, so that one high-confidence term outweighs many low-confidence ones.
WEIGHT_EXPONENT = 8
# Weights are scaled to integers, so that their sum does not depend on row order.
WEIGHT_SCALE = 10**12
HOLDOUT_KEY_PATTERN = "^[012]"
MISSING_BRAND_VALUES = (DEFAULTS[BRAND], "n a")


def extract_terms(name: ColumnOrName) -> Column:
    """Return a name's distinct, case-normalized unigrams and bigrams. The first bigram begins with a start token."""

    def add_bigrams(words: Column) -> Column:
        previous_words = F.slice(array_prepend(words, "^"), 1, size(words))
        return array_union(
            words,
            zip_with(
                previous_words, words, lambda left, right: concat_ws(" ", left, right)
            ),
        )

    return bind(extract_all(name_key(upper(name)), "[^ ]+"), add_bigrams)


def known_label(target: str) -> Column:
    """Return a product's label for the target, or null if it is missing. Brands are lowercased for comparison."""
    if target != BRAND:
        return replace_placeholder(target)
    brand = lower(trim_whitespace(BRAND))
    return when(~is_placeholder(brand) & ~brand.isin(*MISSING_BRAND_VALUES), brand)


def train(examples: DataFrame, group_by: Sequence[str] = ()) -> DataFrame:
    """Train on ``name`` and ``label``, returning each ``term`` with its ``predicted`` label and vote ``weight``.

    A separate model is trained for each combination of values in the ``group_by`` columns.
    """
    keys = ["term", *group_by]
    counts = (
        examples.select(
            explode(extract_terms("name")).alias("term"), *group_by, "label"
        )
        .groupBy(*keys, "label")
        .count()
    )
    top_labels = latest_per_key(
        counts, keys, ["count", "label"], F.sum("count").alias("seen")
    )
    confidence = col("count") / (col("seen") + SMOOTHING_PRIOR)
    weight = ceil(F.pow(confidence, WEIGHT_EXPONENT) * WEIGHT_SCALE)
    return top_labels.select(
        *keys, col("label").alias("predicted"), weight.alias("weight")
    )


def predict(df: DataFrame, model: DataFrame, group_by: Sequence[str] = ()) -> DataFrame:
    """Replace ``name`` with the ``predicted`` label for each distinct row, or null if none of its terms is in the model.

    Exploded terms carry only a row ID. The other columns may be as long as the name, so copying them for each term
    would be quadratic in that length. The IDs are materialized so that a task retry cannot reassign them.
    """
    id_columns = df.drop("name").columns
    join_keys = [*group_by, "term"]
    deduplicated = df.groupBy(*id_columns).agg(collect_list("name").alias("_names"))
    indexed = materialize(
        deduplicated.withColumn("_number", monotonically_increasing_id()), "questions"
    )

    def explode_terms(inputs: DataFrame) -> DataFrame:
        names = inputs.select("_number", *group_by, explode("_names").alias("name"))
        return names.select(
            "_number", *group_by, explode(extract_terms("name")).alias("term")
        )

    hot_keys = detect_hot_keys(indexed, join_keys, derive=explode_terms)
    votes = lookup_join(
        explode_terms(indexed), model, join_keys, salt_by=["_number"], hot=hot_keys
    )
    label_scores = votes.groupBy("_number", "predicted").agg(
        F.sum("weight").alias("votes")
    )
    top_labels = latest_per_key(label_scores, ["_number"], ["votes", "predicted"])
    return indexed.join(top_labels, "_number", "left").select(*id_columns, "predicted")


def predict_from_products(misses: DataFrame, products: DataFrame) -> DataFrame:
    """Train on the product dimension and return a ``predicted_value`` for each ``cache_misses`` key it can classify."""
    labels = inline(
        array(
            *(
                make_struct(target_field=lit(target), label=known_label(target))
                for target in TARGETS
            )
        )
    )
    examples = products.select(col("product_name").alias("name"), labels).where(
        isnotnull("label")
    )
    inputs = misses.select(
        "target_field", "cache_key", "product_name", col("cache_key").alias("name")
    )
    predictions = predict(inputs, train(examples, ["target_field"]), ["target_field"])
    return predictions.where(isnotnull("predicted")).withColumnRenamed(
        "predicted", "predicted_value"
    )


def _train_and_predict(products: DataFrame, target: str) -> tuple[DataFrame, DataFrame]:
    """Return the training set, and the remaining products with their ``split``, ``label`` and ``predicted`` label.

    Three sixteenths of the labelled products, selected by hashed key, are held out so that accuracy can be measured
    from the result.
    """
    label = known_label(target)
    split = (
        when(label.isNull(), "missing")
        .when(col("product_sk").rlike(HOLDOUT_KEY_PATTERN), "test")
        .otherwise("train")
    )
    examples = products.select(
        "product_sk", split.alias("split"), label.alias("label"), "product_name"
    )
    examples = materialize(
        examples.withColumnRenamed("product_name", "name"), "examples"
    )
    train_df = examples.where("split = 'train'")
    inference_df = examples.where("split != 'train'")
    return train_df, predict(inference_df, train(train_df))


def learn_categories(products: DataFrame) -> DataFrame:
    """Predict categories for unlabelled and held-out products, falling back to the most frequent category."""
    train_df, predictions = _train_and_predict(products, "product_category")
    majority_label = (
        train_df.groupBy("label")
        .count()
        .agg(max_by("label", struct("count", "label")))
        .scalar()
    )
    return predictions.select(
        "product_sk",
        "split",
        col("label").alias("actual_category"),
        coalesce("predicted", majority_label).alias("predicted_category"),
    )


def learn_brands(products: DataFrame) -> DataFrame:
    """Predict lowercase brands for unbranded and held-out products, falling back to ``unbranded``."""
    _, predictions = _train_and_predict(products, BRAND)
    return predictions.select(
        "product_sk",
        "split",
        col("label").alias("actual_brand"),
        coalesce("predicted", lit(DEFAULTS[BRAND])).alias("predicted_brand"),
    )
