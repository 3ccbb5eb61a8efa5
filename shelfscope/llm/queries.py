"""Corpus queries that run each operator with production settings. All have the signature ``query(spark, data_dir)``."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import (
    aggregate,
    coalesce,
    col,
    crc32,
    lit,
    octet_length,
    regexp_replace,
    sha2,
    size,
)

from shelfscope.llm.corpus import (
    repartition_small_input,
    read_corpus_table,
    tokenizer_file,
)
from shelfscope.llm.decontamination import flag_contamination
from shelfscope.llm.jaccard_join import cluster_near_duplicates
from shelfscope.llm.packing import pack_texts
from shelfscope.llm.quality_classifier import fit_quality_model, score_quality
from shelfscope.llm.quality_rules import apply_quality_rules
from shelfscope.llm.segmentation import fit_segmenter
from shelfscope.llm.suffix_dedup import mark_repeats
from shelfscope.llm.token_counts import count_tokens
from shelfscope.llm.token_files import read_token_files, write_token_files
from shelfscope.llm.url_filter import (
    UNWANTED_WORDS,
    UrlRule,
    fit_url_model,
    classify_urls,
    label_by_words,
)
from shelfscope.sources.workspace import new_folder

PIECE_MODEL = "piece_bpe_32k.model"
BYTE_TOKENIZER = "byte_bpe_50k.json"
MARKUP = r"(?s)<(script|style)\b.*?(?:</\1>|$)|<[^<>]*>|&#?\w+;"
URL_RULES = (
    UrlRule("allow", "org", "/"),
    UrlRule("block", "example.org", "/es/"),
    UrlRule("block", "example.org", "/en/1"),
    UrlRule("allow", "com", "/fr/"),
    UrlRule("block", "com", "/de/"),
)


def _read_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_corpus_table(spark, data_dir, "documents")


def quality_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Train the quality classifier and score each document. A third of the ids are held out to measure accuracy."""
    is_held_out = crc32(col("doc_id").cast("string")) % 3 == 1
    docs = _read_documents(spark, data_dir)
    model = fit_quality_model(
        docs, read_corpus_table(spark, data_dir, "labels").where(~is_held_out)
    )
    return score_quality(repartition_small_input(docs), model).select(
        "doc_id", is_held_out.alias("held_out"), "score", "predicted"
    )


def packed_sequences(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the position of each document chunk in the packed training sequences."""
    return pack_texts(
        repartition_small_input(_read_documents(spark, data_dir)),
        tokenizer_file(PIECE_MODEL),
    )


def token_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's byte and token counts, and whether it exceeds 4,096 tokens."""
    counts_df = count_tokens(
        repartition_small_input(_read_documents(spark, data_dir)),
        tokenizer_file(PIECE_MODEL),
    )
    return counts_df.select("doc_id", "n_bytes", "n_tokens", "over_limit")


def token_file_index(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the corpus as Huffman-coded token ids and read back each document's offset, length and checksum."""
    path = new_folder(spark, "token-files")
    write_token_files(
        _read_documents(spark, data_dir), path, tokenizer_file(BYTE_TOKENIZER)
    )
    return read_token_files(spark, path).select(
        "doc_id", "start", "n_tokens", crc32("ids").alias("ids_crc32")
    )


def benchmark_contamination(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's contamination flag, matching benchmark item ids and similarity."""
    flagged_df = flag_contamination(
        _read_documents(spark, data_dir),
        read_corpus_table(spark, data_dir, "benchmark"),
    )
    return flagged_df.select("doc_id", "contaminated", "item_ids", "similarity")


def repeated_passages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return per-document statistics on duplicate spans of 200 bytes or more, and a hash of the retained bytes."""
    n_removed = aggregate(
        "removed", lit(0).cast("bigint"), lambda acc, span: acc + span.end - span.start
    )
    return mark_repeats(_read_documents(spark, data_dir)).select(
        "doc_id",
        coalesce(octet_length("text"), lit(0)).cast("bigint").alias("n_bytes"),
        n_removed.alias("n_removed"),
        size("removed").cast("bigint").alias("n_spans"),
        sha2("kept_bytes", 256).alias("kept_sha256"),
    )


def near_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign each document to a near-duplicate cluster, identified by its smallest document id."""
    return cluster_near_duplicates(_read_documents(spark, data_dir))


def quality_rule_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's counts, distances from the nearest language and whether it passes the quality rules."""
    return apply_quality_rules(
        repartition_small_input(_read_documents(spark, data_dir))
    )


def url_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Allow or block each page by its URL. Hostnames are segmented with a vocabulary built from the page text."""
    pages = read_corpus_table(spark, data_dir, "pages")
    visible_text_df = repartition_small_input(pages).select(
        regexp_replace("html", MARKUP, " ").alias("text")
    )
    segmenter = fit_segmenter(visible_text_df, UNWANTED_WORDS)
    classified_df = classify_urls(
        pages, fit_url_model(label_by_words(pages, segmenter), segmenter), URL_RULES
    )
    return classified_df.select(
        "page_id", "host", "path", "rule", "verdict", "host_words", "block_score"
    )
