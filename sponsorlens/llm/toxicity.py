"""Score toxicity with a weighted lexicon, matched in a single Aho-Corasick pass over the normalised text."""

from collections.abc import Mapping, Sequence
from dataclasses import dataclass, field
from typing import NamedTuple

import ahocorasick
import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from sponsorlens.llm import arrays
from sponsorlens.llm.folding import fold
from sponsorlens.llm.workers import with_text_results

THRESHOLD = 0.7

# Common English insults and abuse in descending order of severity, as a baseline for any corpus.
_TERMS_BY_WEIGHT = {
    12.0: "kill yourself, fuck you, fuck off, motherfuck*, piece of shit, asshole*, dickhead*, cunt*",
    8.0: "idiot*, moron*, imbecile*, cretin*, dumbass*, scum, scumbag*, bastard*, bitch*, whore*, slut*",
    5.0: "stupid, loser*, pathetic, worthless, disgusting, shut up, hate you, go to hell, fuck*",
    3.0: "trash, garbage, clown*, jerk, fool, dumb, ugly, freak, creep, shit*",
}
BASE_WEIGHTS = {
    term: weight
    for weight, terms in _TERMS_BY_WEIGHT.items()
    for term in terms.split(", ")
}

# Allowlist of harmless phrases that contain one of those terms.
BASE_EXCEPTIONS = (
    "idiot proof",
    "idiot light*",
    "pond scum",
    "soap scum",
    "bastard file",
    "pathetic fallacy",
    "winners and losers",
    "trash can*",
    "trash bag*",
    "take out the trash",
    "garbage collect*",
    "garbage truck*",
    "circus clown*",
    "clownfish",
    "clown fish",
    "knee jerk",
    "jerk chicken",
    "april fool*",
    "freak accident*",
    "scope creep",
    "shitake",
)

# Reference word count for length normalisation. Half of it is added to every text's length as smoothing.
_REFERENCE_WORDS = 100

_RESULT_SCHEMA = pa.schema(
    {"score": pa.float64(), "matched_terms": pa.list_(pa.string())}
)


class Matches(NamedTuple):
    """Matched term ids concatenated across texts, their per-text bounds, and each text's word count."""

    terms: np.ndarray
    bounds: np.ndarray
    word_counts: np.ndarray


class TermMatcher:
    """Matches whole words and phrases, or prefixes for terms ending in `*`, except within exception phrases."""

    def __init__(self, terms: Sequence[str], exceptions: Sequence[str] = ()):
        pattern_to_term_ids: dict[str, list[int]] = {}
        for term_id, pattern in enumerate(_build_patterns(terms)):
            # Normalisation maps "1" to "i", but it may also stand for "l".
            for variant in {pattern, pattern.replace("l", "i")}:
                pattern_to_term_ids.setdefault(variant, []).append(term_id)
        pattern_to_term_ids |= {pattern: [] for pattern in _build_patterns(exceptions)}
        self._automaton = ahocorasick.Automaton()
        for pattern, term_ids in pattern_to_term_ids.items():
            if pattern.strip():
                self._automaton.add_word(pattern, (len(pattern), term_ids))
        self._automaton.make_automaton()

    def match(self, texts: pa.Array) -> Matches:
        """Find all term occurrences in each text, without truncation."""
        normalised_texts = fold(
            [(text or b"").decode(errors="replace") for text in texts.to_pylist()]
        )
        ids_per_text = [self._terms_in(text) for text in normalised_texts]
        flat_term_ids = np.array(
            [term_id for term_ids in ids_per_text for term_id in term_ids], np.int32
        )
        word_counts = np.array(
            [text.count(" ") - 1 for text in normalised_texts], np.int64
        )
        return Matches(
            flat_term_ids,
            arrays.sizes_to_bounds([len(term_ids) for term_ids in ids_per_text]),
            word_counts,
        )

    def _terms_in(self, text: str) -> list[int]:
        candidates: list[tuple[int, list[int]]] = []
        exception_end = -1
        for end, (length, term_ids) in (
            self._automaton.iter(text) if len(self._automaton) else ()
        ):
            start = end - length + 1
            word_end = text.index(" ", end)
            if not term_ids:
                exception_end = word_end
                while candidates and candidates[-1][0] >= start:
                    candidates.pop()
            elif word_end > exception_end:
                candidates.append((start, term_ids))
        return [term_id for _, term_ids in candidates for term_id in term_ids]


def _build_patterns(terms: Sequence[str]) -> list[str]:
    return [
        pattern.rstrip() if term.endswith("*") else pattern
        for term, pattern in zip(terms, fold(terms))
    ]


def length_factors(word_counts: np.ndarray, power: float) -> np.ndarray:
    """Return the length-normalisation factor that scales match weights for each word count."""
    return (0.5 + word_counts / _REFERENCE_WORDS) ** -power


def logistic(values: np.ndarray) -> np.ndarray:
    return 0.5 * (1 + np.tanh(values / 2))


@dataclass(frozen=True)
class Lexicon:
    """Weighted terms. A text's toxicity log-odds are `bias` plus the length-normalised sum of its match weights.

    A `length_power` of 1 scores by term density, and 0 scores by raw term count.
    """

    weights: Mapping[str, float] = field(default_factory=lambda: BASE_WEIGHTS)
    exceptions: Sequence[str] = BASE_EXCEPTIONS
    bias: float = -4.0
    length_power: float = 0.5

    def score(self, docs: DataFrame) -> DataFrame:
        """Add `score` (0 to 1) and `matched_terms` (one per occurrence), computed over each full `text`.

        Existing columns with these names are replaced, and only `text` is read. Null or empty text
        gets the same score as any text with no matches.
        """
        matcher = docs.sparkSession.sparkContext.broadcast(
            TermMatcher(list(self.weights), self.exceptions)
        )
        terms = pa.array(list(self.weights), pa.string())
        weights = np.array(list(self.weights.values()), float)

        def score_texts(texts: pa.Array) -> tuple[np.ndarray, pa.Array]:
            matches = matcher.value.match(texts)
            weight_sums = arrays.segment_sums(weights[matches.terms], matches.bounds)
            scores = logistic(
                self.bias
                + weight_sums * length_factors(matches.word_counts, self.length_power)
            )
            return scores, arrays.list_array(terms.take(matches.terms), matches.bounds)

        return with_text_results(
            docs, "text", score_texts, _RESULT_SCHEMA, slice_bytes=2**18
        )
