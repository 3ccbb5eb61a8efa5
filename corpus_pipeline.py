"""Pipeline from raw documents to packed training sequences: filter, deduplicate, decontaminate and pack.

Each stage takes the Spark session, the previous stage's output and the corpus table directory. Every stage except the
last returns the ``documents`` schema.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, length, size, when

from shelfscope.llm.corpus import (
    repartition_small_input,
    read_corpus_table,
    tokenizer_file,
)
from shelfscope.llm.decontamination import flag_contamination
from shelfscope.llm.jaccard_join import drop_near_duplicates
from shelfscope.llm.packing import pack_texts
from shelfscope.llm.quality_classifier import fit_quality_model, score_quality
from shelfscope.llm.queries import PIECE_MODEL
from shelfscope.llm.scratch import Scratch, store_result
from shelfscope.llm.suffix_dedup import mark_repeats
from shelfscope.operators.relational import filter_without_pushdown

COLUMNS = ("doc_id", "text", "lang", "source", "n_chars")


def keep_good_documents(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Filter documents with a quality classifier trained on the labelled corpus. Null text is scored as empty."""
    training_tables = (
        read_corpus_table(spark, sf_dir, name) for name in ("documents", "labels")
    )
    scored_df = score_quality(
        repartition_small_input(docs.select(*COLUMNS)),
        fit_quality_model(*training_tables),
    )
    return scored_df.where(col("predicted") == 1).select(*COLUMNS)


def keep_one_of_each_class(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Deduplicate documents, keeping the lowest ID in each near-duplicate cluster and all documents with no words.

    After this stage, ``doc_id`` is unique and non-null.
    """
    return drop_near_duplicates(docs.select(*COLUMNS))


def cut_repeated_passages(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Remove all occurrences of duplicate substrings of 200 bytes or more, and drop documents that become blank.

    Documents with no duplicate substrings pass through unchanged, even if null or empty. ``n_chars`` is recomputed for
    the rest.
    """
    is_unchanged = size("removed") == 0
    marked_df = mark_repeats(docs.select(*COLUMNS))
    n_chars = when(is_unchanged, col("n_chars")).otherwise(length("kept_text"))
    filtered_df = filter_without_pushdown(
        marked_df, is_unchanged | col("kept_text").rlike(r"\S")
    )
    return filtered_df.withColumns(
        {"text": col("kept_text"), "n_chars": n_chars}
    ).select(*COLUMNS)


def drop_contaminated(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that overlap with a benchmark item. Documents with null or empty text are kept."""
    flagged_df = flag_contamination(
        docs.select(*COLUMNS), read_corpus_table(spark, sf_dir, "benchmark")
    )
    return flagged_df.where(~col("contaminated")).select(*COLUMNS)


def pack_sequences(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Pack all tokens into training sequences, one row per chunk. An empty document gets a row but no sequence."""
    return pack_texts(repartition_small_input(docs), tokenizer_file(PIECE_MODEL))


STAGES = [
    ("quality_classifier", keep_good_documents),
    ("ngram_jaccard_join", keep_one_of_each_class),
    ("suffix_array_dedup", cut_repeated_passages),
    ("benchmark_decontamination", drop_contaminated),
    ("best_fit_packing", pack_sequences),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on ``documents``, materializing each stage's output as Parquet for the next stage to read."""
    docs = read_corpus_table(spark, sf_dir, "documents")
    *filter_stages, (final_stage_name, final_stage) = STAGES
    with Scratch(spark) as scratch:
        for _, stage in filter_stages:
            docs = scratch.store(stage(spark, docs, sf_dir))
        return store_result(final_stage(spark, docs, sf_dir), final_stage_name)
