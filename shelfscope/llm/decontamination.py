"""Finding benchmark items in documents by SimHash, with built-in functions only.

Every run of a document's words that is as long as some item is a window. Windows and items are sets of word shingles,
each weighted by its length, since long words say more than short ones.

1. Windows that hold too little of any benchmark text to reach the threshold are skipped, which loses no match.
2. The others get a 64-bit SimHash fingerprint.
3. Fingerprints are cut into blocks. Two within the radius have a block that differs in at most ``radius // blocks``
   bits, and the index lists all such variants of each item's blocks, so an equi-join finds every item within the
   radius (multi-index hashing; Norouzi, Punjani and Fleet, 2012).
4. Candidates are verified by the exact weighted Jaccard similarity of their shingles.
"""

from dataclasses import dataclass
from itertools import combinations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_distinct,
    array_intersect,
    array_join,
    array_union,
    bit_count,
    coalesce,
    col,
    collect_list,
    collect_set,
    concat,
    concat_ws,
    explode,
    expr,
    getbit,
    greatest,
    inline,
    least,
    length,
    lit,
    lower,
    regexp_extract_all,
    sequence,
    shiftleft,
    shiftrightunsigned,
    size,
    sort_array,
    struct,
    transform,
    when,
    xxhash64,
)

from shelfscope.functions.binding import bind, make_struct
from shelfscope.llm.corpus import Corpus, repartition_small_input
from shelfscope.llm.scratch import Scratch, store_result
from shelfscope.operators.joins import broadcast_if_small
from shelfscope.operators.relational import union_all

FINGERPRINT_BITS = 64
# Letters and digits of any script, the commonest first because the ranges are tried in turn.
WORD = r"[a-z\p{L}\p{N}]+"


@dataclass(frozen=True)
class MatchSettings:
    """What counts as a benchmark passage.

    At a similarity of 0.8 fingerprints differ in about 10 bits, and in no more than 17 in over 99 of 100 cases. An
    item quoted with other case, spacing or punctuation has the same fingerprint and is always found.
    """

    shingle_words: int = 5
    threshold: float = 0.8
    radius: int = 17
    blocks: int = 6

    def __post_init__(self):
        if (
            self.shingle_words < 1
            or not 0 < self.threshold <= 1
            or not 2 <= self.blocks <= FINGERPRINT_BITS
        ):
            raise ValueError(
                "shingle_words must be positive, threshold in (0, 1] and blocks between 2 and 64"
            )


def _words(text: Column) -> Column:
    return regexp_extract_all(lower(text), lit(WORD), 0)


def _shingles(words: Column, width: int) -> Column:
    """The distinct runs of ``width`` words, or one of all the words if there are fewer."""

    def of(bound: Column) -> Column:
        starts = sequence(lit(1), greatest(size(bound) - width + 1, lit(1)))
        return array_distinct(
            transform(
                starts, lambda start: array_join(F.slice(bound, start, width), " ")
            )
        )

    return bind(words, of)


def _shingle_weight(shingles: Column) -> Column:
    return length(array_join(shingles, ""))


def simhash(shingles: Column) -> Column:
    """A fingerprint whose every bit is the weighted vote of that bit in the shingles' hashes."""

    def of(features: Column) -> Column:
        def vote(bit: Column) -> Column:
            def add(total: Column, feature: Column) -> Column:
                return total + feature.weight * (2 * getbit(feature.hash, bit) - 1)

            return (aggregate(features, lit(0).cast("bigint"), add) > 0).cast("bigint")

        bits = sequence(lit(FINGERPRINT_BITS - 1), lit(0))
        return aggregate(
            bits,
            lit(0).cast("bigint"),
            lambda high, bit: shiftleft(high, 1).bitwiseOR(vote(bit)),
        )

    return bind(
        transform(
            shingles, lambda one: make_struct(hash=xxhash64(one), weight=length(one))
        ),
        of,
    )


def block_keys(fingerprint: Column, blocks: int, flips: int = 0) -> Column:
    """The fingerprint's blocks, each tagged with its number, and all their variants with up to ``flips`` other bits."""
    edges = [FINGERPRINT_BITS * block // blocks for block in range(blocks + 1)]

    def variants(bound: Column, block: int) -> Column:
        bits = edges[block + 1] - edges[block]
        masks = [
            sum(1 << bit for bit in some)
            for n in range(flips + 1)
            for some in combinations(range(bits), n)
        ]
        tagged = expr(f"array({', '.join(f'{block << 32 | mask}L' for mask in masks)})")
        value = shiftrightunsigned(bound, edges[block]).bitwiseAND((1 << bits) - 1)
        return transform(tagged, lambda mask: mask.bitwiseXOR(value))

    return bind(
        fingerprint,
        lambda bound: concat(*(variants(bound, block) for block in range(blocks))),
    )


def _with_fingerprint(rows: DataFrame, width: int) -> DataFrame:
    shingled = rows.withColumn("shingles", _shingles(col("words"), width))
    return shingled.withColumn("fingerprint", simhash(col("shingles")))


def _explode_shingles(rows: DataFrame, width: int) -> DataFrame:
    """A row for each run of ``width`` of the ``words``: where it is ``at``, its hash as ``key`` and its ``weight``."""
    starts = when(size("words") >= width, sequence(lit(0), size("words") - width))
    run = [col("words")[col("at") + step] for step in range(width)]
    values = {"key": xxhash64(*run), "weight": length(concat_ws(" ", *run))}
    return rows.withColumn("at", explode(starts)).withColumns(values).drop("words")


def _candidate_windows(
    texts: DataFrame, items: DataFrame, settings: MatchSettings, scratch: Scratch
) -> DataFrame:
    """The item-sized windows whose benchmark shingles weigh enough for a match: ``size``, ``start`` and ``words``."""
    width = least("size", lit(settings.shingle_words))
    widths = [row[0] for row in items.select(width).distinct().collect()] or [
        settings.shingle_words
    ]
    weighed = items.select(
        "size", "words", _shingle_weight(col("shingles")).alias("whole")
    )
    item_runs = union_all(
        _explode_shingles(weighed.where(width == one), one) for one in widths
    )
    known = scratch.store(
        item_runs.groupBy("key", "size").agg(F.min("whole").alias("whole"))
    )

    split = texts.select("doc_id", _words(col("text")).alias("words"))
    hits = union_all(_explode_shingles(split, one) for one in widths).join(
        broadcast_if_small(known), "key"
    )
    starts = sequence(greatest(col("at") + width - col("size"), lit(0)), "at")
    by_window = hits.withColumn("start", explode(starts)).groupBy(
        "doc_id", "size", "start"
    )
    heavy = by_window.agg(
        (F.sum("weight") / F.min("whole") >= settings.threshold).alias("enough")
    ).where("enough")
    places = scratch.store(
        heavy.groupBy("doc_id").agg(
            collect_list(struct("size", "start")).alias("places")
        )
    )

    found = texts.join(broadcast_if_small(places), "doc_id").withColumn(
        "words", _words(col("text"))
    )
    windows = found.select("doc_id", "words", inline("places"))
    windows = windows.where(
        (col("start") == 0) | (col("start") + col("size") <= size("words"))
    )
    return windows.withColumn("words", F.slice("words", col("start") + 1, col("size")))


def _find_matches(
    texts: DataFrame, benchmark: DataFrame, settings: MatchSettings
) -> DataFrame:
    with Scratch(texts.sparkSession) as scratch:
        split = benchmark.select(
            "item_id", _words(col("text").cast("string")).alias("words")
        ).distinct()
        sized = split.withColumn("size", size("words")).where(col("size") > 0)
        items = scratch.store(_with_fingerprint(sized, settings.shingle_words))
        windows = _candidate_windows(
            repartition_small_input(texts), items, settings, scratch
        )
        windows = scratch.store(
            _with_fingerprint(windows, settings.shingle_words).drop("shingles")
        )

        variants = explode(
            block_keys(
                col("target"), settings.blocks, settings.radius // settings.blocks
            )
        )
        targets = items.select("size", col("fingerprint").alias("target")).distinct()
        index = scratch.store(targets.withColumn("block", variants))
        probes = windows.drop("words").withColumn(
            "block", explode(block_keys(col("fingerprint"), settings.blocks))
        )
        distance = bit_count(col("fingerprint").bitwiseXOR(col("target")))
        near = probes.join(broadcast_if_small(index), ["size", "block"]).where(
            distance <= settings.radius
        )
        near = near.select(
            "doc_id", "size", "start", "target", distance.alias("distance")
        ).distinct()

        wanted = items.select(
            "item_id",
            "size",
            col("fingerprint").alias("target"),
            col("shingles").alias("item"),
        )
        pairs = near.join(windows, ["doc_id", "size", "start"]).join(
            broadcast_if_small(wanted), ["size", "target"]
        )
        similarity = bind(
            _shingles(col("words"), settings.shingle_words),
            lambda own: _shingle_weight(array_intersect(own, "item"))
            / _shingle_weight(array_union(own, "item")),
        )
        scored = pairs.select(
            "doc_id",
            "item_id",
            "start",
            "size",
            "distance",
            similarity.alias("similarity"),
        )
        return store_result(
            scored.where(col("similarity") >= settings.threshold), "benchmark-matches"
        )


def benchmark_matches(
    docs: DataFrame, benchmark: DataFrame, settings: MatchSettings = MatchSettings()
) -> DataFrame:
    """Every window that matches an item.

    Returns ``doc_id``, ``item_id``, the window's ``start`` and ``size`` in words, the fingerprints' ``distance`` and
    the ``similarity``. Words are runs of letters and digits, lower-cased. Texts and items without words, or null,
    match nothing. A document with fewer words than the item is one window. Repeated items count once. Null and
    repeated document ids are settled by :meth:`Corpus.of`, and other columns are ignored.
    """
    return _find_matches(Corpus.of(docs).texts, benchmark, settings)


def flag_contamination(
    docs: DataFrame, benchmark: DataFrame, settings: MatchSettings = MatchSettings()
) -> DataFrame:
    """Add to each document what its :func:`benchmark_matches` come to.

    These are ``contaminated``, the sorted ``item_ids`` and the highest ``similarity``, which is 0 without a match.
    Columns that already have these names are replaced.
    """
    corpus = Corpus.of(docs)
    by_document = _find_matches(corpus.texts, benchmark, settings).groupBy("doc_id")
    item_ids = sort_array(collect_set("item_id"))
    found = by_document.agg(
        item_ids.alias("item_ids"), F.max("similarity").alias("similarity")
    )
    joined = corpus.rows.drop("item_ids", "similarity").join(
        broadcast_if_small(found), "doc_id", "left"
    )
    return joined.withColumns(
        {
            "contaminated": col("similarity").isNotNull(),
            "item_ids": coalesce("item_ids", array()),
            "similarity": coalesce("similarity", lit(0.0)),
        }
    )
