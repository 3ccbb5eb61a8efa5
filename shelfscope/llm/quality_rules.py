"""Quality rules from how far a document's distributions lie from its language's, with built-in functions only.

A document has two histograms: one of character classes, and one of common words with a last bin for all others. Each
language's reference is learned from the whole corpus. A document is kept if some language is close to it in both
Jensen-Shannon distances, so a wrong or missing language label costs nothing.
"""

from collections.abc import Sequence
from dataclasses import dataclass
from functools import reduce
from math import log

from pyspark.sql import Column, DataFrame, Row
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_append,
    array_distinct,
    array_join,
    array_min,
    array_remove,
    avg,
    broadcast,
    coalesce,
    col,
    collect_list,
    desc,
    explode,
    get,
    greatest,
    inline,
    length,
    lit,
    log2,
    posexplode,
    regexp_count,
    regexp_replace,
    replace,
    sequence,
    size,
    sort_array,
    sqrt,
    struct,
    transform,
    when,
    xxhash64,
    zip_with,
)

from shelfscope.functions.binding import bind, make_struct
from shelfscope.llm.scratch import store_result
from shelfscope.operators.relational import top_per_key

REPEAT_WORDS = 5
SYMBOL = r"[#*$%&|<>]"
# A character counts in the first class that fits. White space comes before these, and everything else after them.
CHARACTER_CLASSES = {
    "small or caseless letters": r"[a-z \p{Ll}\p{Lo}\p{M}]+",
    "other letters": r"\p{L}+",
    "digits": r"\p{N}+",
    "punctuation of prose": r"""[-.,;:'"()?’“”«»،؛؟、。]+""",
}


@dataclass(frozen=True)
class RuleSettings:
    """The limits of the rules and the size of the references. Distances run from 0 (alike) to 1 (disjoint)."""

    min_words: int = 10
    max_repeat_percent: int = 20
    max_character_distance: float = 0.3
    # Word choice alone varies a good deal between honest texts, so it is limited only together with the characters.
    max_total_distance: float = 0.42
    # Shorter texts have too few observations for a histogram to say anything.
    character_guard: int = 50
    word_guard: int = 30
    words_per_language: int = 16
    max_common_word_length: int = 5
    max_languages: int = 128
    # A language needs this many documents that look like it, or a few odd ones would vouch for themselves.
    min_language_docs: int = 5


def _normalize_whitespace(text: Column) -> Column:
    return reduce(
        lambda so_far, space: replace(so_far, lit(space), lit(" ")), "\t\n\v\f\r", text
    )


def _words(spaced: Column) -> Column:
    return array_remove(F.split(spaced, " "), "")


def _count_repeated_words(words: Column) -> Column:
    """How many words lie in a run that the text holds more than once. Hashes clear most texts without sorting."""
    starts = sequence(lit(1), size(words) - REPEAT_WORDS + 1)
    hashes = transform(starts, lambda at: xxhash64(F.slice(words, at, REPEAT_WORDS)))
    runs = transform(
        starts,
        lambda at: make_struct(
            text=array_join(F.slice(words, at, REPEAT_WORDS), " "), at=at
        ),
    )

    def twice(ordered: Column) -> Column:
        def has_twin(run: Column, place: Column) -> Column:
            return (run.text == get(ordered, place - 1).text) | (
                run.text == get(ordered, place + 1).text
            )

        return sort_array(F.filter(ordered, has_twin).at)

    def covered(places: Column) -> Column:
        added = transform(
            places,
            lambda at, place: F.least(at - get(places, place - 1), lit(REPEAT_WORDS)),
        )
        return aggregate(added, lit(0), lambda total, more: total + more)

    none = (size(words) <= REPEAT_WORDS) | (
        size(array_distinct(hashes)) == size(words) - REPEAT_WORDS + 1
    )
    return when(none, 0).otherwise(bind(bind(sort_array(runs), twice), covered))


def _count_duplicate_lines(text: Column) -> Column:
    lines = F.filter(F.split(text, "\n"), lambda line: line.rlike(r"\S"))
    return bind(lines, lambda bound: size(bound) - size(array_distinct(bound)))


def _with_character_counts(rows: DataFrame) -> DataFrame:
    """Add ``word_chars``, ``n_symbols`` and the histogram ``characters``, by removing one class after another."""
    rows = rows.withColumn("word_chars", length(replace("spaced", lit(" "))))
    left = [length("spaced"), col("word_chars")]
    rest = "spaced"
    for number, pattern in enumerate(CHARACTER_CLASSES.values()):
        rows = rows.withColumn(f"rest_{number}", regexp_replace(rest, pattern, ""))
        left.append(length(rest := f"rest_{number}"))
    counts = [before - after for before, after in zip(left, left[1:])]
    n_symbols = regexp_count(rest, lit(SYMBOL))
    return rows.withColumns(
        {"characters": array(*counts, left[-1]), "n_symbols": n_symbols}
    )


def _word_histogram(words: Column, vocabulary: Sequence[str]) -> Column:
    def of(common: Column) -> Column:
        listed = lit(list(vocabulary)).cast("array<string>")
        counts = transform(
            listed, lambda word: size(common) - size(array_remove(common, word))
        )
        return array_append(counts, size(words) - size(common))

    return bind(F.filter(words, lambda word: word.isin(list(vocabulary))), of)


def _array_sum(counts: Column) -> Column:
    return aggregate(counts, lit(0.0), lambda total, count: total + count)


def jensen_shannon(counts: Column, reference: Column) -> Column:
    """The distance between a histogram and a distribution, in bits; null for an empty histogram.

    A sample lies away from the distribution that it was drawn from, the more so the smaller it is. The divergence is
    lowered by that expected amount before its root is taken.
    """

    def half(share: Column, other: Column) -> Column:
        return when(share > 0, share * log2(2 * share / (share + other)) / 2).otherwise(
            0.0
        )

    def of(n: Column) -> Column:
        terms = zip_with(
            counts,
            reference,
            lambda count, share: half(count / n, share) + half(share, count / n),
        )
        expected = (size(F.filter(counts, lambda count: count > 0)) - 1) / (
            8 * log(2) * n
        )
        return when(n > 0, sqrt(greatest(_array_sum(terms) - expected, lit(0.0))))

    return bind(_array_sum(counts), of)


def common_words(docs: DataFrame, settings: RuleSettings) -> list[str]:
    """The most frequent short words of each of the largest languages, as they are written."""
    sizes = (
        docs.groupBy("lang")
        .count()
        .orderBy(desc("count"), "lang")
        .limit(settings.max_languages)
    )
    words = docs.select(
        "lang", explode(F.split(_normalize_whitespace(col("text")), " ")).alias("word")
    )
    counts = (
        words.where(length("word").between(1, settings.max_common_word_length))
        .groupBy("lang", "word")
        .count()
    )
    counts = counts.join(broadcast(sizes.select("lang")), "lang")
    top = top_per_key(
        counts, ["lang"], [desc("count"), "word"], settings.words_per_language
    )
    return sorted({row.word for row in top.collect() if row.word.isalpha()})


def profile_documents(
    docs: DataFrame, vocabulary: Sequence[str], settings: RuleSettings
) -> DataFrame:
    """Each row's counts, whether they fail the base rules, and its two histograms."""
    split = _with_character_counts(
        docs.withColumn("spaced", _normalize_whitespace(col("text")))
    )
    words = col("all_words")
    counted = split.withColumn("all_words", _words(col("spaced"))).select(
        "doc_id",
        "lang",
        size(words).cast("bigint").alias("n_words"),
        col("word_chars").cast("bigint"),
        col("n_symbols").cast("bigint"),
        _count_duplicate_lines(col("text")).cast("bigint").alias("n_dup_lines"),
        _count_repeated_words(words).cast("bigint").alias("n_repeat_words"),
        "characters",
        _word_histogram(words, vocabulary).alias("words"),
    )
    repetitive = 100 * col("n_repeat_words") > settings.max_repeat_percent * col(
        "n_words"
    )
    return counted.withColumn(
        "base_failed", (col("n_words") < settings.min_words) | repetitive
    )


def _build_reference_distributions(
    profiles: DataFrame, settings: RuleSettings
) -> list[Row]:
    """The mean distributions of the largest languages. Decimal sums keep them independent of the order of rows."""
    both = [
        make_struct(kind=lit(kind), counts=col(kind), n=_array_sum(col(kind)))
        for kind in ("characters", "words")
    ]
    bins = profiles.select("lang", inline(array(*both))).select(
        "*", posexplode("counts").alias("bin", "count")
    )
    share = avg((col("count") / col("n")).cast("decimal(8, 7)")).cast("double")
    means = bins.groupBy("lang", "kind", "bin").agg(
        F.count("*").alias("docs"), share.alias("share")
    )
    languages = means.groupBy("lang", "docs").pivot("kind", ["characters", "words"])
    listed = languages.agg(sort_array(collect_list(struct("bin", "share")))["share"])
    large = listed.where(col("docs") >= settings.min_language_docs)
    return large.orderBy(desc("docs"), "lang").take(settings.max_languages)


def evaluate_profiles(
    profiles: DataFrame, references: Sequence[Row], settings: RuleSettings
) -> DataFrame:
    """Add ``kept``, the ``nearest_lang`` and the two distances to it, each null where its guard applies."""

    def compare(reference: Column) -> Column:
        def guarded(kind: str, least: int) -> Column:
            return when(
                _array_sum(col(kind)) >= least,
                jensen_shannon(col(kind), reference[kind]),
            )

        def ranked(far: Column) -> Column:
            total = far[0] + far[1]
            excess = greatest(
                far[0] / settings.max_character_distance,
                total / settings.max_total_distance,
            )
            return make_struct(
                excess=excess, lang=reference.lang, characters=far[0], words=far[1]
            )

        distances = guarded("characters", settings.character_guard), guarded(
            "words", settings.word_guard
        )
        return bind(array(*distances), ranked)

    known = array(
        *(
            struct(lit(one.lang), lit(one.characters), lit(one.words))
            for one in references
        )
    )
    known = known.cast(
        "array<struct<lang: string, characters: array<double>, words: array<double>>>"
    )
    nearest = col("nearest")
    return profiles.withColumn(
        "nearest", array_min(transform(known, compare))
    ).withColumns(
        {
            "kept": ~col("base_failed") & coalesce(nearest.excess <= 1, lit(True)),
            "nearest_lang": when(nearest.excess.isNotNull(), nearest.lang),
            "character_distance": nearest.characters,
            "word_distance": nearest.words,
        }
    )


def apply_quality_rules(
    docs: DataFrame, settings: RuleSettings = RuleSettings()
) -> DataFrame:
    """Judge every row of ``doc_id``, ``text`` and ``lang``; other columns are ignored and repeated rows each count.

    Words lie between ASCII white space, and a null text has none. Returns ``doc_id``; ``n_words``; ``word_chars``;
    ``n_symbols``; ``n_dup_lines``, the lines with a word that equal an earlier one; ``n_repeat_words``, the words in
    runs of five that the text repeats; ``base_failed``, for too few words or too many repeated ones; and the columns
    of :func:`judge_profiles`.

    References are the mean histograms of all documents that pass the base rules, taken a second time without those
    that the first means reject. Documents without a language make up the language ``und``. Where there is no
    reference, the base rules alone decide.
    """
    docs = docs.select(
        "doc_id", *(col(name).cast("string") for name in ("text", "lang"))
    )
    docs = docs.fillna({"text": "", "lang": "und"})
    profiles = store_result(
        profile_documents(docs, common_words(docs, settings), settings), "profiles"
    )
    rough = evaluate_profiles(
        profiles,
        _build_reference_distributions(profiles.where(~col("base_failed")), settings),
        settings,
    )
    judged = evaluate_profiles(
        profiles,
        _build_reference_distributions(rough.where("kept"), settings),
        settings,
    )
    return judged.drop("lang", "characters", "words", "nearest")
