"""Quality rules that compare each text with what is usual in its language, in SQL functions alone.

Shouting, menus, symbol soup and keyword lists all stand out in one of two histograms: that of the
character classes, and that of the language's commonest words. Each is compared with the language's
reference by the Jensen-Shannon distance, which runs from 0 (the same) to 1 (nothing in common).
"""

import math
from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tillbook.distributed.joins import broadcast_if_small
from tillbook.llm.documents import (
    WHITESPACE_CHARS,
    index_range,
    let,
    text_or_empty,
    split_words,
)
from tillbook.workspace import materialize

NUM_COMMON_WORDS = 24
# A longer run of letters counts among the other words, which bounds the size of a reference.
MAX_COMMON_WORD_LENGTH = 32
# A text that does not read like its stated language is also held against this many of the largest.
MAX_OTHER_LANGUAGES = 8
# Shares are rounded before their median is taken, which bounds the values that it has to count.
PROPORTION_DECIMALS = 4
REPEAT_WINDOW = 3
SYMBOL_PATTERN = "[#*$%&|<>]"
# The first two hold "a" to "z" and the space. Whatever none matches is one more class.
CHARACTER_CLASSES = (
    r"\p{Ll}",
    WHITESPACE_CHARS,
    r"\p{Lu}\p{Lt}",
    r"\p{Lo}\p{Lm}\p{M}",
    r"\p{N}",
    r""".,;:'"\p{Pd}\p{Ps}\p{Pe}\p{Pi}\p{Pf}""",
    "!?",
)


@dataclass(frozen=True)
class QualityThresholds:
    """When a text fails.

    A distance counts only for texts of ``min_characters``, or of ``min_terms`` runs of letters. Its
    limit is widened by ``chance_factor`` times the divergence that chance alone gives a text of
    that length, so that short texts are not dropped for being a small sample.
    """

    min_words: int = 50
    max_repeat_percent: int = 50
    max_char_distance: float = 0.18
    max_word_distance: float = 0.35
    min_characters: int = 200
    min_terms: int = 50
    chance_factor: float = 1.0


def build_language_profiles(
    docs: DataFrame, common_words: int = NUM_COMMON_WORDS
) -> DataFrame:
    """Learn from all texts, for each non-null ``lang``, the histograms that are usual in it.

    Returns ``lang``, its number of ``terms``, its ``common_words``, ties in code point order, and
    their ``word_counts``, then that of all other words. ``class_shares`` has each character class's
    median share of a text, which the junk in the corpus hardly moves.
    """
    if not 0 < common_words < 128:
        raise ValueError("common_words must be from 1 to 127")
    texts = docs.filter("lang IS NOT NULL").select(
        "lang", text_or_empty().alias("text")
    )
    text = F.col("text")
    counts = materialize(
        texts.select("lang", F.explode(_extract_terms(text)).alias("term"))
        .groupBy("lang", "term")
        .count()
    )
    rank = F.row_number().over(
        Window.partitionBy("lang").orderBy(F.desc("count"), "term")
    )
    common = (
        counts.filter(F.length("term") <= MAX_COMMON_WORD_LENGTH)
        .withColumn("rank", rank)
        .filter(F.col("rank") <= common_words)
        .groupBy("lang")
        .agg(
            F.sort_array(F.collect_list(F.struct("rank", "term", "count"))).alias(
                "common"
            )
        )
    )
    classes = (
        texts.select(
            "lang", F.posexplode(_normalize_counts(_count_character_classes(text)))
        )
        .groupBy("lang", "pos")
        .agg(F.median(F.round("col", PROPORTION_DECIMALS)).alias("share"))
        .groupBy("lang")
        .agg(
            F.sort_array(F.collect_list(F.struct("pos", "share"))).share.alias(
                "class_shares"
            )
        )
    )
    totals = counts.groupBy("lang").agg(F.sum("count").alias("terms"))
    words = common.join(totals, "lang").select(
        "lang",
        "terms",
        F.col("common.term").alias("common_words"),
        _append_remainder_bin(F.col("common.count"), F.col("terms")).alias(
            "word_counts"
        ),
    )
    return materialize(classes.join(words, "lang", "left"))


def evaluate_quality(
    docs: DataFrame,
    references: DataFrame | None = None,
    limits: QualityThresholds = QualityThresholds(),
) -> DataFrame:
    """Measure every whole text and decide whether to keep it.

    ``references`` come from ``language_references``, by default of ``docs`` itself. Each row gets:

    - ``n_words``, their ``word_chars``, ``n_symbols``, ``n_dup_lines`` (lines with a word that
      equal an earlier line) and ``n_repeat_words`` (words in runs of three that occur twice or
      more);
    - ``base_failed``, if it has too few words or too many of them repeat;
    - ``char_distance`` and ``word_distance``, each null if the text is too short to tell;
    - ``kept``, unless it failed the base rule or a distance is above its limit.

    A text whose words don't fit its language, or whose language is null or has no reference, is
    measured against the nearest of the largest languages. Without any reference, the base rule
    alone decides. Null texts are empty and fail it. Rows are judged one by one, whatever their ids;
    other columns are ignored, and an empty table gives no rows.
    """
    references = build_language_profiles(docs) if references is None else references
    reference = F.struct("class_shares", "common_words", "word_counts")
    by_language = broadcast_if_small(
        references.select("lang", reference.alias("own")), 10_000
    )
    largest = references.orderBy(F.desc("terms"), "lang").limit(MAX_OTHER_LANGUAGES)
    others = largest.agg(F.collect_list(reference)).scalar()
    text = F.col("text")
    words = F.col("words")
    terms = F.col("terms")

    parsed = (
        docs.select("doc_id", "lang", text_or_empty().alias("text"))
        .join(by_language, "lang", "left")
        .withColumns(
            {
                "words": split_words(text),
                "terms": _extract_terms(text),
                "others": others,
            }
        )
        .withColumn("classes", _count_character_classes(text))
        .withColumn("characters", _array_sum(F.col("classes")).cast("long"))
    )
    sample = {"char": F.col("characters"), "word": F.size(terms)}
    bins = {"char": F.size("classes"), "word": F.size(F.get("others", 0).word_counts)}
    bases = {"char": limits.max_char_distance, "word": limits.max_word_distance}
    parsed = parsed.withColumns(
        {
            f"{kind}_limit": _adjust_threshold_for_sample_size(
                base, bins[kind], sample[kind], limits.chance_factor
            )
            for kind, base in bases.items()
        }
    )
    char_distance = _nearest_profile_distance(
        _char_distance, F.col("classes"), F.col("char_limit")
    )
    word_distance = _nearest_profile_distance(
        _word_distance, terms, F.col("word_limit")
    )
    measured = parsed.select(
        "doc_id",
        F.size(words).cast("long").alias("n_words"),
        (
            sample["char"] - F.col("classes")[CHARACTER_CLASSES.index(WHITESPACE_CHARS)]
        ).alias("word_chars"),
        F.regexp_count(text, F.lit(SYMBOL_PATTERN)).cast("long").alias("n_symbols"),
        _count_duplicate_lines(text).cast("long").alias("n_dup_lines"),
        _count_repeated_words(words).cast("long").alias("n_repeat_words"),
        F.when(sample["char"] >= limits.min_characters, char_distance).alias(
            "char_distance"
        ),
        F.when(sample["word"] >= limits.min_terms, word_distance).alias(
            "word_distance"
        ),
        "char_limit",
        "word_limit",
    )
    too_short = F.col("n_words") < limits.min_words
    repetitive = 100 * F.col("n_repeat_words") > limits.max_repeat_percent * F.col(
        "n_words"
    )
    diverges = F.expr(
        "(char_distance > char_limit OR word_distance > word_limit) IS TRUE"
    )
    return (
        measured.withColumn("base_failed", too_short | repetitive)
        .withColumn("kept", ~F.col("base_failed") & ~diverges)
        .drop("char_limit", "word_limit")
    )


def jensen_shannon_distance(counts: Column, reference_counts: Column) -> Column:
    """The distance between two histograms, in bits; null if either is empty."""

    def entropy_term(share: Column) -> Column:
        return F.when(share == 0, 0.0).otherwise(share * F.log2(share))

    def contribution(own: Column, usual: Column) -> Column:
        return (entropy_term(own) + entropy_term(usual)) / 2 - entropy_term(
            (own + usual) / 2
        )

    return F.sqrt(
        F.abs(
            _array_sum(
                F.zip_with(
                    _normalize_counts(counts),
                    _normalize_counts(reference_counts),
                    contribution,
                )
            )
        )
    )


def _array_sum(values: Column) -> Column:
    return F.aggregate(values, F.lit(0.0), lambda total, value: total + value)


def _normalize_counts(counts: Column) -> Column:
    def divided(bound: Column) -> Column:
        return let(
            _array_sum(bound),
            lambda total: F.transform(bound, lambda n: F.try_divide(n, total)),
        )

    return let(counts, divided)


def _append_remainder_bin(counts: Column, total: Column) -> Column:
    """Add a last bin for the part of ``total`` that the others leave."""
    return let(
        counts,
        lambda bound: F.concat(
            bound, F.array((total - _array_sum(bound)).cast("long"))
        ),
    )


def _adjust_threshold_for_sample_size(
    limit: float, bins: Column, sample: Column, chance_factor: float
) -> Column:
    """A sample of n from k bins diverges from its source by (k - 1) / (8 n ln 2) on average."""
    by_chance = F.try_divide(bins - 1, 8 * math.log(2) * sample)
    return F.sqrt(limit**2 + chance_factor * by_chance)


def _extract_terms(text: Column) -> Column:
    return F.regexp_extract_all(F.lower(text), F.lit(r"[\p{L}\p{M}]+"), 0)


def _count_character_classes(text: Column) -> Column:
    """Plain letters and spaces are taken out first, which leaves little for the slower classes."""

    def counts(spaces: Column, rest: Column, rest_length: Column) -> Column:
        lower, blank, *others = (
            rest_length - F.length(F.regexp_replace(rest, f"[{members}]+", ""))
            for members in CHARACTER_CLASSES
        )
        plain = F.octet_length(text) - F.octet_length(rest)
        listed = F.array(lower + plain - spaces, blank + spaces, *others)
        return _append_remainder_bin(listed, plain + rest_length)

    def with_spaces(spaces: Column) -> Column:
        return let(
            F.regexp_replace(text, "[a-z ]+", ""),
            lambda rest: let(
                F.length(rest), lambda length: counts(spaces, rest, length)
            ),
        )

    return let(
        F.octet_length(text) - F.octet_length(F.replace(text, F.lit(" "))), with_spaces
    )


def _char_distance(classes: Column, reference: Column) -> Column:
    return jensen_shannon_distance(classes, reference.class_shares)


def _word_distance(terms: Column, reference: Column) -> Column:
    """Each term's rank is written as one byte, since a string is counted fastest."""
    common = reference.common_words

    def ranks_in(listed: Column) -> Column:
        return F.concat_ws(
            "", F.transform(terms, lambda term: F.char(F.find_in_set(term, listed)))
        )

    def histogram(found: Column) -> Column:
        without = F.transform(
            common, lambda _, n: F.octet_length(F.replace(found, F.char(n + 1)))
        )
        return F.transform(without, lambda left: F.octet_length(found) - left)

    ranks = F.replace(let(F.concat_ws(",", common), ranks_in), F.char(F.lit(0)))
    counts = _append_remainder_bin(let(ranks, histogram), F.size(terms))
    return jensen_shannon_distance(counts, reference.word_counts)


def _nearest_profile_distance(
    distance: Callable[[Column, Column], Column], sample: Column, limit: Column
) -> Column:
    """The distance to the row's ``own`` reference or, above the limit, to the nearest of all."""

    def choose(bound: Column, own: Column) -> Column:
        to_others = F.transform("others", lambda other: distance(bound, other))
        return F.when(own <= limit, own).otherwise(F.least(own, F.array_min(to_others)))

    def measure(bound: Column) -> Column:
        to_own = let(F.col("own"), lambda reference: distance(bound, reference))
        return let(to_own, lambda own: choose(bound, own))

    return let(sample, measure)


def _count_duplicate_lines(text: Column) -> Column:
    lines = F.filter(
        F.split(text, "\n"), lambda line: line.rlike(f"[^{WHITESPACE_CHARS}]")
    )
    return let(lines, lambda bound: F.size(bound) - F.size(F.array_distinct(bound)))


def _count_repeated_words(words: Column) -> Column:
    """Sorting puts equal runs of words side by side, however long the text is.

    All runs are sorted as numbers, a hash above the position. Only the few that share a hash are
    then sorted by their words, which decides.
    """

    def starts_of_repeats(bound: Column) -> Column:
        def run_at(start: Column) -> list[Column]:
            return [bound[start + step] for step in range(REPEAT_WINDOW)]

        def numbered(start: Column) -> Column:
            return F.shiftleft(F.xxhash64(*run_at(start)), 32) + start

        def spelled(number: Column) -> Column:
            start = number.bitwiseAND(0xFFFFFFFF).cast("int")
            return F.struct(
                F.concat_ws(" ", *run_at(start)).alias("run"), start.alias("start")
            )

        numbers = F.transform(
            index_range(F.size(bound) - (REPEAT_WINDOW - 1)), numbered
        )
        suspects = _filter_to_duplicate_keys(
            numbers, lambda number: F.shiftright(number, 32)
        )
        return _filter_to_duplicate_keys(
            F.transform(suspects, spelled), lambda item: item.run
        ).start

    starts = let(words, starts_of_repeats)
    covered = F.transform(
        starts, lambda start: F.sequence(start, start + REPEAT_WINDOW - 1)
    )
    return F.size(F.array_distinct(F.flatten(covered)))


def _filter_to_duplicate_keys(items: Column, key: Callable[[Column], Column]) -> Column:
    """The items whose ``key``, by which they sort first, another item has too."""

    def neighbours(ordered: Column) -> Column:
        def has_twin(item: Column, place: Column) -> Column:
            before = F.get(ordered, place - 1)
            after = F.get(ordered, place + 1)
            return (key(before) == key(item)) | (key(after) == key(item))

        return F.filter(ordered, has_twin)

    return let(F.sort_array(items), neighbours)
