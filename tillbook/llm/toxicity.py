"""Score toxicity with a weighted lexicon, and learn the lexicon from labelled texts."""

from collections import Counter
from collections.abc import Iterator, Sequence
from dataclasses import replace
from itertools import chain

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tillbook.functions.expressions import named_exprs
from tillbook.llm.documents import valid_utf8_text, build_shingles, split_words
from tillbook.llm.lexicon import STEM_WILDCARD, Lexicon, LexiconMatcher, normalize_text
from tillbook.llm.workers import prepare_workers
from tillbook.workspace import materialize

MAX_EXAMPLES = 20_000
MAX_TERMS = 20_000
STEM_LENGTHS = (4, 5, 6, 7)
# Term selection thresholds: toxic document frequency, fraction of occurrences in toxic texts, and
# G-test statistic against the base rate (the fraction of all words that are in toxic texts).
MIN_TOXIC_TEXTS = 3
MIN_TOXIC_FRACTION = 0.7
MIN_EVIDENCE = 22.0
# A word is benign if under this fraction of its texts are toxic, regardless of term frequency.
BENIGN_THRESHOLD = 0.25
# A term's weight is the toxic fraction of its occurrences, smoothed by this non-toxic pseudocount.
WEIGHT_PRIOR_USES = 3

# English phrases in which a common insult has a benign meaning.
BENIGN_PHRASES = (
    "circus clown",
    "clown fish",
    "dumb waiter",
    "garbage collection",
    "garbage collector",
    "idiot proof",
    "jerk chicken",
    "knee jerk",
    "soap scum",
    "trash bag",
    "trash bin",
    "trash can",
)


def score_toxicity(docs: DataFrame, lexicon: Lexicon) -> DataFrame:
    """Return ``doc_id``, lexicon ``matches``, match ``density`` and ``score`` for each row.

    The score increases with density from 0 towards 1, and is 0.5 at the lexicon's threshold. It
    depends only on the full text, so null ids, duplicate rows and other columns do not affect it.
    Null and empty texts score 0, and empty input returns no rows.
    """
    return docs.select("doc_id", _match_lexicon(docs, lexicon).alias("found")).select(
        "doc_id", "found.*"
    )


def drop_toxic(docs: DataFrame, lexicon: Lexicon) -> DataFrame:
    """Keep the rows that ``score_toxicity`` scores below 0.5, preserving all columns."""
    return docs.filter(_match_lexicon(docs, lexicon).score < 0.5)


def learn_lexicon(
    docs: DataFrame,
    labels: DataFrame,
    exceptions: Sequence[str] = BENIGN_PHRASES,
    max_examples: int = MAX_EXAMPLES,
    max_terms: int = MAX_TERMS,
) -> Lexicon:
    """Learn terms, weights and the threshold from ``labels(doc_id, toxic)``.

    Samples at most ``max_examples`` labelled documents by id hash, and keeps the top ``max_terms``
    words and stems by G-test statistic. Words that start with a toxic stem but occur mostly in
    non-toxic texts are added to ``exceptions``.

    Null labels and ids are dropped, and a document with conflicting labels is treated as toxic.
    Unless both classes are present, the lexicon is empty and matches nothing.
    """
    examples = _sample_training_examples(docs, labels, max_examples)
    word_count = F.size(split_words(F.col("text")))
    toxic_word_count = F.sum(F.when(F.col("toxic"), word_count).otherwise(0))
    base_rate = examples.agg(F.try_divide(toxic_word_count, F.sum(word_count))).first()[
        0
    ]
    if base_rate in (None, 0, 1):
        return Lexicon({}, tuple(exceptions))

    term_counts = _count_terms(examples)
    term = F.col("term")
    freq = F.col("uses")
    toxic_freq = F.col("toxic_uses")
    g_stat = 2 * (
        _log_likelihood_term(toxic_freq, freq * base_rate)
        + _log_likelihood_term(freq - toxic_freq, freq * (1 - base_rate))
    )
    is_benign = F.col("toxic_texts") < BENIGN_THRESHOLD * F.col("texts")
    toxic_terms = (
        term_counts.filter((F.col("toxic_texts") >= MIN_TOXIC_TEXTS) & ~is_benign)
        .filter(
            (toxic_freq >= max(MIN_TOXIC_FRACTION, base_rate) * freq)
            & (g_stat >= MIN_EVIDENCE)
        )
        .orderBy(g_stat.desc(), term)
        .limit(max_terms)
        .select(term, toxic_freq / (freq + WEIGHT_PRIOR_USES))
    )
    benign_words = (
        term_counts.filter(is_benign & ~term.endswith(STEM_WILDCARD))
        .select(
            term.alias("word"), "texts", F.explode(_generate_stems(term)).alias("term")
        )
        .join(F.broadcast(toxic_terms), "term", "left_semi")
        .orderBy(F.desc("texts"), "word")
        .limit(max_terms)
    )
    learned_exceptions = sorted({row.word for row in benign_words.collect()})
    lexicon = Lexicon(dict(toxic_terms.collect()), (*exceptions, *learned_exceptions))
    scored_df = examples.select(
        _match_lexicon(examples, lexicon).density.alias("density"), "toxic"
    )
    return replace(
        lexicon, threshold=_find_best_threshold(scored_df) or lexicon.threshold
    )


def _match_lexicon(docs: DataFrame, lexicon: Lexicon) -> Column:
    prepare_workers(docs.sparkSession)

    @F.arrow_udf("matches long, density double, score double")
    def score_texts(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        matcher = LexiconMatcher(lexicon)
        for texts in batches:
            matches, density = np.reshape(
                list(map(matcher.match, texts.to_pylist())), (-1, 2)
            ).T
            columns = [
                matches.astype(np.int64),
                density,
                density / (density + lexicon.threshold),
            ]
            yield pa.StructArray.from_arrays(columns, ["matches", "density", "score"])

    return score_texts(valid_utf8_text())


def _sample_training_examples(
    docs: DataFrame, labels: DataFrame, max_examples: int
) -> DataFrame:
    """Sample ``text, toxic`` examples, keeping one text per near-duplicate cluster and label.

    Otherwise every rare word in a heavily duplicated toxic text would itself appear toxic.
    """
    sampled_labels = (
        labels.dropna(subset=["doc_id", "toxic"])
        .groupBy("doc_id")
        .agg(F.max(F.col("toxic").cast("boolean")).alias("toxic"))
        .orderBy(F.xxhash64("doc_id"), "doc_id")
        .limit(max_examples)
    )
    texts = docs.select("doc_id", valid_utf8_text().alias("text"))
    texts = texts.join(F.broadcast(sampled_labels), "doc_id")
    hashes = F.transform(
        build_shingles(split_words(F.col("text")), 5), lambda x: F.xxhash64(x)
    )
    minhash = F.coalesce(F.array_min(hashes), F.xxhash64("text"))
    return materialize(
        texts.groupBy(minhash.alias("family"), "toxic").agg(F.min("text").alias("text"))
    )


def _count_terms(examples: DataFrame) -> DataFrame:
    """Compute term and document frequencies for each word and stem, overall and in toxic texts."""
    prepare_workers(examples.sparkSession)

    @F.arrow_udf("map<string, int>")
    def count_terms_per_text(texts: pa.Array) -> pa.Array:
        map_type = pa.map_(pa.string(), pa.int32())
        return pa.concat_arrays(
            [
                pa.array([_extract_term_counts(text)], map_type)
                for text in texts.to_pylist()
            ]
        )

    agg_exprs = named_exprs(
        texts="count(*)",
        toxic_texts="count_if(toxic)",
        uses="sum(uses)",
        toxic_uses="sum(IF(toxic, uses, 0))",
    )
    return materialize(
        examples.select(
            "toxic", F.explode(count_terms_per_text("text")).alias("term", "uses")
        )
        .groupBy("term")
        .agg(*agg_exprs)
        .filter(F.col("texts") >= MIN_TOXIC_TEXTS)
    )


def _extract_term_counts(text: str) -> Counter:
    words = normalize_text(text).split()
    stems = (
        word[:n] + STEM_WILDCARD
        for n in STEM_LENGTHS
        for word in words
        if n <= len(word)
    )
    return Counter(chain(words, stems))


def _generate_stems(word: Column) -> Column:
    lengths = F.filter(F.lit(list(STEM_LENGTHS)), lambda n: n <= F.length(word))
    return F.transform(
        lengths, lambda n: F.concat(F.left(word, n), F.lit(STEM_WILDCARD))
    )


def _log_likelihood_term(observed: Column, expected: Column) -> Column:
    return F.when(observed > 0, observed * F.log(observed / expected)).otherwise(0.0)


def _find_best_threshold(scored_df: DataFrame) -> float | None:
    """Return the midpoint between adjacent densities that minimizes classification errors."""
    # Learned densities are below 1, so rounding limits the collect to about 100,000 rows.
    gain_by_density = scored_df.groupBy(F.round("density", 5)).agg(
        F.expr("sum(IF(toxic, -1, 1))")
    )
    densities, gains = np.reshape(sorted(gain_by_density.collect()), (-1, 2)).T
    if len(densities) < 2:
        return None
    best_idx = gains.cumsum()[:-1].argmax()
    return float(densities[best_idx : best_idx + 2].mean())
