"""Single-pass weighted lexicon matching that handles common text obfuscations."""

import re
import unicodedata
from collections import defaultdict
from collections.abc import Mapping, Sequence
from dataclasses import dataclass

import ahocorasick

# Maps Cyrillic and Greek letters to their Latin lookalikes.
HOMOGLYPHS = {
    **dict(zip("АВЕЅІЈКМНОРСТУХ", "abesijkmhopctyx")),
    **dict(zip("авԁеѕіјкӏмнорстухһ", "abdesijklmhopctyxh")),
    **dict(zip("ΑΒΕΖΗΙΚΜΝΟΡΤΥΧ", "abezhikmnoptyx")),
    **dict(zip("αβεηικνορτυχω", "abenikvoptuxw")),
}
# Maps leetspeak digits and symbols to letters. "1" is left as is because it can be "i" or "l".
LEETSPEAK_TABLE = str.maketrans("034578@$!|", "oeastbas11")
# Added to the word count to smooth the density, so a single match cannot flag a short text.
LENGTH_PRIOR_WORDS = 200
STEM_WILDCARD = "*"

# Matches homoglyphs, the soft hyphen, combining diacritics and zero-width characters.
_HOMOGLYPH_PATTERN = re.compile(
    rf"[{''.join(HOMOGLYPHS)}\u00ad\u0300-\u036f\u200b-\u200f\u2060\ufeff]"
)
_LEETSPEAK_PATTERN = re.compile(r"[0134578@$!|]+")
_SEPARATOR_PATTERN = re.compile(r"[^\w ]")


def normalize_text(text: str) -> str:
    """Deobfuscate text and normalize it to lowercase words separated by single spaces."""
    if not text.isascii():
        text = unicodedata.normalize("NFKC", text)
        text = _HOMOGLYPH_PATTERN.sub(lambda found: HOMOGLYPHS.get(found[0], ""), text)
    text = _LEETSPEAK_PATTERN.sub(_decode_leetspeak, text.lower())
    return " ".join(_SEPARATOR_PATTERN.sub(" ", text).replace("_", " ").split())


def _decode_leetspeak(found: re.Match) -> str:
    """Decode leetspeak next to a letter, skipping standalone numbers and trailing punctuation."""
    matched, text, (start, end) = found[0], found.string, found.span()
    after_letter = text[start - 1 : start].isalpha()
    before_letter = text[end : end + 1].isalpha()
    if after_letter and before_letter:
        to_decode = matched
    elif before_letter:
        to_decode = matched.lstrip("!|")
    elif after_letter:
        to_decode = matched if matched == "$$" else matched.rstrip("@$!|")
    else:
        to_decode = ""
    return matched.replace(to_decode, to_decode.translate(LEETSPEAK_TABLE), 1)


@dataclass(frozen=True)
class Lexicon:
    """Weighted words and phrases, plus an allowlist of phrases in which matches are ignored.

    A term matches whole words, or word prefixes if it ends in ``*``. A text is toxic when its
    density, ``sum(matched weights) / (word count + LENGTH_PRIOR_WORDS)``, is at least ``threshold``.
    """

    weights: Mapping[str, float]
    exceptions: Sequence[str] = ()
    threshold: float = 1 / LENGTH_PRIOR_WORDS


class LexiconMatcher:
    """An Aho-Corasick automaton over the terms and exceptions of a lexicon."""

    def __init__(self, lexicon: Lexicon):
        patterns = defaultdict(list)
        for term, weight in [
            *lexicon.weights.items(),
            *dict.fromkeys(lexicon.exceptions).items(),
        ]:
            if normalized := normalize_text(term):
                pattern = (
                    f" {normalized}"
                    if term.endswith(STEM_WILDCARD)
                    else f" {normalized} "
                )
                patterns[_collapse_ambiguous_letters(pattern)].append((pattern, weight))
        self._automaton = ahocorasick.Automaton()
        for key, variants in patterns.items():
            self._automaton.add_word(key, variants)
        self._automaton.make_automaton()

    def match(self, text: str) -> tuple[int, float]:
        """Return the match count and density, using the highest-weight term per start offset."""
        normalized = f" {normalize_text(text)} "
        candidates = (
            self._automaton.iter(_collapse_ambiguous_letters(normalized))
            if len(self._automaton)
            else ()
        )
        matches = []
        for end_index, variants in candidates:
            for pattern, weight in variants:
                start = end_index + 1 - len(pattern)
                char_pairs = zip(pattern, normalized[start : end_index + 1])
                if all(actual in (expected, "1") for expected, actual in char_pairs):
                    matches.append((start, weight is not None, end_index, weight))
        weights, exception_end = {}, -1
        for start, is_term, end_index, weight in sorted(
            matches, key=lambda match: match[:2]
        ):
            if not is_term:
                exception_end = max(exception_end, end_index)
            elif end_index > exception_end:
                weights[start] = max(weight, weights.get(start, 0.0))
        return len(weights), sum(weights.values()) / (
            normalized.count(" ") - 1 + LENGTH_PRIOR_WORDS
        )


def _collapse_ambiguous_letters(text: str) -> str:
    """Map "l" and "1" to "i" for automaton lookup. Candidate matches must then be verified."""
    return text.replace("l", "i").replace("1", "i")
