"""Exact near-duplicate clustering using a grouped prefix-filter join on word shingles.

With each set sorted by ascending shingle frequency, two sets can meet the Jaccard threshold only if their prefixes
share a shingle. Documents with the same prefix and size are grouped, so candidates are filtered at the group level and
only the remaining pairs are expanded to documents and verified (Bouros, Ge and Mamoulis, 2012).

Clustering only needs enough edges to connect each component. Each group is therefore first verified against one pivot
per prefix shingle, which connects a cluster of near-duplicates with linear work. All remaining candidate pairs across
different components are then verified, so no edge that would change the clusters is missed.
"""

from collections.abc import Iterator
from functools import partial
from itertools import count

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_intersect,
    coalesce,
    col,
    collect_list,
    explode,
    expr,
    first,
    greatest,
    least,
    lit,
    max_by,
    md5,
    min_by,
    pmod,
    posexplode,
    reverse,
    sequence,
    shiftright,
    sort_array,
    struct,
    unhex,
    when,
    xxhash64,
)

from shelfscope.llm.arrays import (
    list_column,
    lengths_to_offsets,
    segment_ids,
    split_batches,
)
from shelfscope.llm.census import find_singleton_keys
from shelfscope.llm.components import connected_components
from shelfscope.llm.corpus import Corpus, repartition_small_input
from shelfscope.llm.scratch import Scratch, store_result
from shelfscope.llm.shingles import shingle_sets
from shelfscope.operators.joins import broadcast_if_small, detect_hot_keys, lookup_join

BUCKET_BYTES = 16 * 1024**2
# Pivot rounds continue while candidate pairs per posting exceed this limit and each round halves the candidate count.
MAX_CANDIDATES_PER_POSTING = 16
POSTINGS_PER_SLICE = 256
BITMAP_WORDS = 8
SHINGLE_SET_SCHEMA = "doc_id bigint, size bigint, digest binary, shingles array<bigint>, bitmap array<bigint>"


def _parity_bitmaps(keys: np.ndarray, sizes: np.ndarray) -> pa.Array:
    """Build a bitmap per set, flipping one bit per shingle. Hamming distance lower-bounds the symmetric difference."""
    n_bits = 64 * BITMAP_WORDS
    nonzero_sizes = sizes[sizes > 0]
    parity = (
        np.bincount(
            segment_ids(nonzero_sizes) * n_bits + keys % n_bits,
            minlength=len(nonzero_sizes) * n_bits,
        )
        % 2
        == 1
    )
    return list_column(
        np.packbits(parity).view(np.int64),
        lengths_to_offsets(BITMAP_WORDS * (sizes > 0)),
    )


def _build_shingle_sets(
    corpus: Corpus, width: int, percent: int, scratch: Scratch
) -> DataFrame:
    """Return each document's shingle set and ``size``, omitting sets with too many singleton shingles to match."""
    texts = repartition_small_input(corpus.texts)
    n_buckets = corpus.shares(BUCKET_BYTES)
    singleton_counts = scratch.store(
        find_singleton_keys(texts, partial(shingle_sets, width=width), n_buckets).drop(
            "places"
        )
    )

    def shingle_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in split_batches(batches):
            shingles = shingle_sets(batch["text"], width)
            sizes = np.bincount(shingles.rows, minlength=len(batch))
            can_match = (
                100 * (sizes - batch["n_sole"].fill_null(0).to_numpy())
                >= percent * sizes
            )
            keys, offsets = shingles.keys[can_match[shingles.rows]].view(
                np.int64
            ), lengths_to_offsets(sizes * can_match)
            digests = [
                xxhash.xxh3_128_digest(doc_keys) if len(doc_keys) else None
                for doc_keys in np.split(keys, offsets[1:-1])
            ]
            columns = [
                batch["doc_id"],
                sizes,
                pa.array(digests, pa.binary()),
                list_column(keys, offsets),
            ]
            bitmaps = _parity_bitmaps(keys, sizes * can_match)
            yield pa.record_batch(
                [*columns, bitmaps],
                names=["doc_id", "size", "digest", "shingles", "bitmap"],
            )

    texts_with_counts = texts.join(
        broadcast_if_small(singleton_counts), "doc_id", "left"
    )
    return texts_with_counts.mapInArrow(shingle_batches, SHINGLE_SET_SCHEMA)


class _GroupedPrefixJoin:
    """Similarity self-join over distinct sets with columns ``doc_id``, ``size``, ``shingles`` and ``bitmap``."""

    def __init__(self, sets: DataFrame, percent: int, scratch: Scratch):
        self._sets = sets
        self._percent = percent
        self._scratch = scratch
        self._least_overlap = expr(f"(size * {percent} + 99) div 100")

    def _reaches(self, overlap: Column, size: Column, other_size: Column) -> Column:
        return 100 * overlap >= self._percent * (size + other_size - overlap)

    def _members(self) -> DataFrame:
        """Compute each set's ``prefix``, excluding singleton shingles, and its group ``signature``."""
        exploded = self._sets.select(
            "doc_id", "size", explode("shingles").alias("shingle")
        )
        shared_counts = exploded.groupBy("shingle").count().where(col("count") > 1)
        with_counts = lookup_join(
            exploded, shared_counts, ["shingle"], salt_by=["doc_id"]
        ).where(col("count").isNotNull())
        rarest_first = sort_array(collect_list(struct("count", "shingle")))["shingle"]
        prefix_length = greatest(F.count("*") - self._least_overlap + 1, lit(0)).cast(
            "int"
        )
        prefixes = with_counts.groupBy("doc_id", "size").agg(
            F.slice(rarest_first, 1, prefix_length).alias("prefix")
        )
        signature = unhex(md5(struct("size", "prefix").cast("string")))
        return prefixes.where(F.size("prefix") > 0).withColumns(
            {"signature": signature, "component": col("doc_id")}
        )

    def _postings(self, members: DataFrame) -> DataFrame:
        """Return one posting per prefix shingle and group; ``room`` is the maximum overlap from that shingle onward."""
        groups = members.groupBy("signature", "component", "size").agg(
            F.min("doc_id").alias("leader"),
            F.count("*").alias("members"),
            first("prefix").alias("prefix"),
        )
        postings = groups.select(
            "*", posexplode(reverse("prefix")).alias("later", "shingle")
        ).drop("prefix")
        return postings.withColumn("room", self._least_overlap + col("later"))

    def _may_link(self) -> Column:
        """Build the positional and length filter for a posting and the ``other`` posting of the same shingle."""
        return self._reaches(
            least("room", "other.room"), col("size"), col("other.size")
        )

    def _pivot_pairs(self, members: DataFrame, iteration: int) -> DataFrame:
        """Pair each member with its group leader, and each leader with the pivots of its prefix shingles.

        The first iteration picks the groups with the most overlap slack as pivots; later ones pick pseudo-randomly.
        """
        postings = self._scratch.store(
            self._postings(members.withColumn("component", lit(0)))
        )
        slack = (100 + self._percent) * col("room") - self._percent * col("size")
        priority = struct(
            xxhash64("leader", lit(iteration)) if iteration else slack, -col("leader")
        )
        pivots = postings.groupBy("shingle").agg(
            max_by(struct("leader", "size", "room"), priority).alias("other")
        )
        inter_group = lookup_join(
            postings, pivots, ["shingle"], salt_by=["leader"]
        ).where(self._may_link())
        leader_order = (
            xxhash64("doc_id", lit(iteration)) if iteration else col("doc_id")
        )
        leaders = members.groupBy("signature").agg(
            min_by("doc_id", leader_order).alias("leader")
        )
        intra_group = lookup_join(members, leaders, ["signature"], salt_by=["doc_id"])
        return inter_group.select("leader", "other.leader").union(
            intra_group.select("doc_id", "leader")
        )

    def _contested(self, members: DataFrame) -> DataFrame:
        """Return postings of shingles that span components; ``outsider`` flags those outside the largest component."""
        postings = self._postings(members)
        component_stats = postings.groupBy("shingle", "component").agg(
            F.sum("members").alias("n"), F.min("size").alias("size")
        )
        shingle_stats = component_stats.groupBy("shingle").agg(
            F.max(struct("n", "component")).alias("largest"),
            F.sum("n").alias("total"),
            F.min("size").alias("least"),
        )
        candidates = lookup_join(
            postings, shingle_stats, ["shingle"], salt_by=["leader"]
        )
        candidates = candidates.where(col("total") > col("largest.n"))
        candidates = candidates.where(
            self._reaches(col("room"), col("size"), col("least"))
        )
        return candidates.withColumn(
            "outsider", col("component") != col("largest.component")
        ).drop("largest")

    def _remaining_pairs(self, postings: DataFrame, members: DataFrame) -> DataFrame:
        """Return the document pairs for all cross-component group pairs that pass the filters.

        Each shingle's postings are salted into slices, and its ``outsider`` postings are replicated to every slice.
        Single-member groups also go through the bitmap filter, which prunes near misses around a large cluster.
        """
        bitmaps = self._sets.select(
            col("doc_id").alias("leader"),
            lit(1).cast("bigint").alias("members"),
            "bitmap",
        )
        postings = lookup_join(postings, bitmaps, ["leader", "members"])
        hamming_distance = sum(
            expr(f"bit_count(bitmap[{word}] ^ other.bitmap[{word}])")
            for word in range(BITMAP_WORDS)
        )
        max_overlap = shiftright(
            expr("size + other.size") - coalesce(hamming_distance, lit(0)), 1
        )
        n_slices = expr(f"total div {POSTINGS_PER_SLICE} + 1")
        other_posting = struct(
            "signature", "component", "size", "room", "bitmap"
        ).alias("other")
        slice_ids = explode(sequence(lit(0), n_slices - 1)).alias("slice")
        replicated = postings.where("outsider").select(
            "shingle", other_posting, slice_ids
        )
        joined = postings.withColumn("slice", pmod(xxhash64("leader"), n_slices)).join(
            replicated, ["shingle", "slice"]
        )
        joined = joined.where(
            (~col("outsider") | (col("component") < col("other.component")))
            & self._may_link()
        )
        joined = joined.where(
            self._reaches(max_overlap, col("size"), col("other.size"))
        )
        group_key = struct("signature", "component")
        group_pairs = (
            joined.select(group_key, struct("other.signature", "other.component"))
            .toDF("one", "other")
            .distinct()
        )
        group_docs = members.select(group_key, "doc_id")
        return (
            group_pairs.join(group_docs.toDF("one", "a"), "one")
            .join(group_docs.toDF("other", "b"), "other")
            .select("a", "b")
        )

    def _merged(self, members: DataFrame, candidates: DataFrame) -> DataFrame:
        """Verify candidate pairs against the threshold and return ``members`` with matching components merged."""
        pairs = self._scratch.store(
            candidates.toDF("a", "b").where(col("a") != col("b")).distinct()
        )
        if pairs.isEmpty():
            return members
        verified = pairs
        for side in ("b", "a"):
            side_members = members.select("doc_id", "component").join(
                pairs.select(side).distinct().toDF("doc_id"), "doc_id"
            )
            sets = self._sets.join(
                broadcast_if_small(self._scratch.store(side_members)), "doc_id"
            )
            lookup = sets.select(
                col("doc_id").alias(side),
                struct("component", "size", "shingles").alias(2 * side),
            )
            verified = lookup_join(
                verified,
                lookup,
                [side],
                salt_by=["a", "b"],
                hot=detect_hot_keys(pairs, [side]),
            )
        overlap = F.size(array_intersect("aa.shingles", "bb.shingles")).cast("bigint")
        verified = verified.where(
            (100 + self._percent) * overlap >= self._percent * expr("aa.size + bb.size")
        )
        roots = connected_components(
            verified.select("aa.component", "bb.component"), self._scratch
        )
        with_roots = lookup_join(
            members, roots.toDF("component", "root"), ["component"], salt_by=["doc_id"]
        )
        return self._scratch.store(
            with_roots.withColumn("component", coalesce("root", "component")).drop(
                "root"
            )
        )

    def components(self) -> DataFrame:
        """Return ``doc_id`` and ``component`` for every set whose prefix contains a shared shingle."""
        members = self._scratch.store(self._members())
        prev_n_candidates = float("inf")
        for iteration in count():
            members = self._merged(members, self._pivot_pairs(members, iteration))
            postings = self._scratch.store(self._contested(members))
            pair_count = when(
                col("outsider"), col("members").cast("double") * col("total")
            )
            n_postings, n_candidates = postings.agg(
                F.count("*"), F.sum(pair_count)
            ).first()
            if not n_candidates:
                break
            if (
                n_candidates <= MAX_CANDIDATES_PER_POSTING * n_postings
                or 2 * n_candidates > prev_n_candidates
            ):
                members = self._merged(
                    members, self._remaining_pairs(postings, members)
                )
                break
            prev_n_candidates = n_candidates
        return members.select("doc_id", "component")


def _cluster_documents(corpus: Corpus, shingle_words: int, percent: int) -> DataFrame:
    if shingle_words < 1 or not 0 < percent <= 100:
        raise ValueError("shingle_words must be positive and percent between 1 and 100")
    with Scratch(corpus.rows.sparkSession) as scratch:
        shingled = scratch.store(
            _build_shingle_sets(corpus, shingle_words, percent, scratch)
        )
        by_digest = shingled.where(col("digest").isNotNull()).groupBy("digest", "size")
        first_values = [first(name).alias(name) for name in ("shingles", "bitmap")]
        sets = scratch.store(
            by_digest.agg(F.min("doc_id").alias("doc_id"), *first_values)
        )
        components = _GroupedPrefixJoin(sets, percent, scratch).components()
        clusters = sets.join(components, "doc_id", "left").select(
            "digest", coalesce("component", "doc_id")
        )
        clustered = lookup_join(
            shingled.drop("shingles"),
            clusters.toDF("digest", "class"),
            ["digest"],
            salt_by=["doc_id"],
        )
        result = clustered.select("doc_id", "size", coalesce("class", "doc_id"))
        return store_result(
            result.toDF("doc_id", "n_shingles", "component_id"), "near-duplicates"
        )


def cluster_near_duplicates(
    docs: DataFrame, shingle_words: int = 5, percent: int = 80
) -> DataFrame:
    """Return each document's ``doc_id``, ``n_shingles`` and ``component_id``, the smallest id in its cluster.

    Clusters are the connected components of matching documents. Two documents match when their shingle sets (see
    :func:`~shelfscope.llm.shingles.shingle_sets`) have a Jaccard similarity greater than or equal to ``percent / 100``.
    Null or blank text has no shingles and never matches. Null and duplicate ids are handled by :meth:`Corpus.of`, and
    other columns are ignored.
    """
    return _cluster_documents(Corpus.of(docs), shingle_words, percent)


def drop_near_duplicates(
    docs: DataFrame, shingle_words: int = 5, percent: int = 80
) -> DataFrame:
    """Keep the lowest-id document in each cluster from :func:`cluster_near_duplicates`, preserving all columns."""
    corpus = Corpus.of(docs)
    duplicate_ids = (
        _cluster_documents(corpus, shingle_words, percent)
        .where(col("doc_id") != col("component_id"))
        .select("doc_id")
    )
    return corpus.rows.join(broadcast_if_small(duplicate_ids), "doc_id", "left_anti")
