"""Extract toxicity signals from text: matched terms and the voters (labeling functions) that fire.

Terms are matched against the text's lowercase tokens, each delimited by spaces. For example,
``" idiot "`` matches a word, ``" shut up "`` a phrase, and ``" idio"`` any word with that stem.
"""

import re
from collections import Counter, defaultdict
from dataclasses import dataclass
from itertools import pairwise
from typing import NamedTuple

import ahocorasick
import pyarrow as pa
import pyarrow.compute as pc

from tallywatch.llm.toxicity.lexicons import ABUSE_LEXICONS, CIVILITY_LEXICONS, PATTERNS

ANY_ABUSE = "any abuse"
LEARNED = "learned terms"
SUSPECT = "different learned or suspect terms"

_WORD = re.compile(r"[^\W_]+")


class MinedTerms(NamedTuple):
    """Terms mined from labeled texts. ``suspect`` terms have too little support to count alone."""

    learned: frozenset[str] = frozenset()
    suspect: frozenset[str] = frozenset()


@dataclass(frozen=True)
class Voter:
    """Labeling function that votes given enough hits on one lexicon or pattern, or else abstains.

    ``guess`` holds the prior probabilities that it votes on non-toxic and toxic text, respectively.
    """

    source: str
    guess: tuple[float, float]
    min_hits: int = 1
    min_density: float = 0.0

    @property
    def name(self) -> str:
        density_suffix = (
            f", in {self.min_density:.1%} of words" if self.min_density else ""
        )
        return f"{self.source}: {self.min_hits} or more{density_suffix}"


VOTERS = (
    *[Voter(name, (0.01, 0.2)) for name in ABUSE_LEXICONS],
    *[Voter(name, (0.1, 0.05)) for name in CIVILITY_LEXICONS],
    *[Voter(name, (0.03, 0.08)) for name in PATTERNS],
    Voter(ANY_ABUSE, (0.005, 0.3), min_hits=2),
    Voter(ANY_ABUSE, (0.005, 0.3), min_hits=3, min_density=0.005),
    Voter(LEARNED, (0.01, 0.5)),
    Voter(LEARNED, (0.005, 0.4), min_hits=2),
    Voter(SUSPECT, (0.005, 0.4), min_hits=2, min_density=0.004),
)


def tokenize_words(text: str) -> list[str]:
    return _WORD.findall(text.lower())


class LexiconMatcher:
    """Matches the terms of all lexicons in a single Aho-Corasick pass over each text."""

    def __init__(self, mined_terms: MinedTerms):
        self._mined = mined_terms.learned | mined_terms.suspect
        self._sources = defaultdict(list)
        for name, lexicon in (ABUSE_LEXICONS | CIVILITY_LEXICONS).items():
            for term in lexicon.split(", "):
                self._sources[f" {term} "] += (
                    [name, ANY_ABUSE] if name in ABUSE_LEXICONS else [name]
                )
        for term in mined_terms.learned:
            self._sources[term].append(LEARNED)
        self._automaton = ahocorasick.Automaton()
        for term in self._sources.keys() | self._mined:
            self._automaton.add_word(term, term)
        self._automaton.make_automaton()

    def __call__(self, texts: list[str]) -> list[list[str]]:
        """Return each text's matched terms and the names of the voters that fire, sorted."""
        text_array = pa.array(texts, pa.large_string())
        masks = [
            pc.match_substring_regex(text_array, pattern).to_pylist()
            for pattern in PATTERNS.values()
        ]
        return [
            self._signs(text, pattern_matches)
            for text, *pattern_matches in zip(texts, *masks)
        ]

    def _signs(self, text: str, pattern_matches: list[bool]) -> list[str]:
        words = tokenize_words(text)
        match_counts = Counter(
            term for _, term in self._automaton.iter(f" {' '.join(words)} ")
        )
        term_hits = {
            term: n_hits
            for term, n_hits in match_counts.items()
            if term in self._sources
        }
        source_hits = defaultdict(int, zip(PATTERNS, pattern_matches))
        source_hits[SUSPECT] = _count_independent_terms(
            self._mined.intersection(match_counts)
        )
        for term, n_hits in term_hits.items():
            for source in self._sources[term]:
                source_hits[source] += n_hits
        fired_voters = (
            voter.name
            for voter in VOTERS
            if source_hits[voter.source]
            >= max(voter.min_hits, voter.min_density * len(words))
        )
        return sorted([*term_hits, *fired_voters])


def _count_independent_terms(terms: frozenset[str]) -> int:
    """Count terms, excluding prefixes of other terms, since a single word could match both."""
    return len(terms) - sum(
        next_term.startswith(term) for term, next_term in pairwise(sorted(terms))
    )
