"""Find lexicon matches in texts, flag ambiguous ones, and weight each match by its context."""

import re
from collections import Counter
from collections.abc import Iterator, Sequence
from typing import NamedTuple

import numpy as np
import pyarrow as pa

from fieldobs.llm.arrays import Spans, letters, letters_and_digits, group_indices
from fieldobs.llm.lexicon import NO_MATCH, STEM_MARK, LexiconMatcher

# Weights for a match that is quoted or merely mentioned, and for one that targets a person.
QUOTED_WEIGHT = 0.02
TARGETED_WEIGHT = 2.0

# Maximum distance, in words, at which a confident match supports an ambiguous one.
SUPPORT_WORDS = 8

_WINDOW_CHARACTERS = 60
_OPEN_QUOTE = re.compile(
    r"""(?:(?<![^\s(\[:])["'](?!\W)|[“„«‘])(?:[^"'“”„«»‘’\n]|(?<=\w)['’](?=\w))*\Z"""
)
_CLOSE_QUOTE = re.compile(r"""[^"“”„«»\n]*?(?:(?<!\s)["'’](?!\w)|[”“»])""")
_MENTION = re.compile(
    r"\b(?:the (?:word|term|slur|insult)s?|das wort|le mot|la palabra|was called an?)\W+\Z"
)

# Second-person forms in English, German, French and Spanish, and the words that may link one to an insult.
_SECOND_PERSON_WORDS = "you|your|u|ur|du|bist|tu|vous|eres|usted"
_LINKING_WORDS = "are|re|r|a|an|such|so|all|just|really|little|total|complete|ein|eine|es|êtes|un|une|una"
_DIRECT_ADDRESS = re.compile(
    rf"\b(?:{_SECOND_PERSON_WORDS})(?:[ '’]+(?:{_LINKING_WORDS}))*[ ,]+\Z"
)

# Symbols used in place of a letter inside a word.
_OBFUSCATION_CHARS = [ord(char) for char in "*@$!"]


class Sightings(NamedTuple):
    """Lexicon matches: ascending word indices (``places``), matched ``terms`` and an ambiguity mask (``doubtful``).

    A match is confident if the word spells the term, allowing look-alike characters, or if it is a fuzzy match with
    exactly one digit or symbol. Any other fuzzy match is ambiguous, since it could be a harmless word.
    """

    places: np.ndarray
    terms: np.ndarray
    doubtful: np.ndarray

    def take(self, selection: np.ndarray) -> "Sightings":
        return Sightings(*(column[selection] for column in self))


def context_factor(before: str, after: str) -> float:
    """Return the weight of a match, given the lowercased text before and after it."""
    if _MENTION.search(before) or (
        _CLOSE_QUOTE.match(after) and _OPEN_QUOTE.search(before)
    ):
        return QUOTED_WEIGHT
    return TARGETED_WEIGHT if _DIRECT_ADDRESS.search(before) else 1.0


class TokenizedTexts:
    """Lowercased texts tokenized into words: alphanumeric runs that may contain isolated obfuscation characters."""

    def __init__(self, texts: pa.Array) -> None:
        lowered = [text.lower() for text in texts.to_pylist()]
        self._joined = "".join(lowered)
        self._texts = Spans.of_code_points(lowered)
        in_word = letters_and_digits()[self._texts.data]
        single_char_gaps = (
            np.flatnonzero(in_word[:-2] & ~in_word[1:-1] & in_word[2:]) + 1
        )
        obfuscated_positions = single_char_gaps[
            np.isin(self._texts.data[single_char_gaps], _OBFUSCATION_CHARS)
        ]
        in_word[
            np.setdiff1d(
                obfuscated_positions, [self._texts.starts, self._texts.ends - 1]
            )
        ] = True
        self._words, self.words_per_text = self._texts.runs(in_word)
        self._signs = np.flatnonzero(in_word & ~letters()[self._texts.data])
        self.owners = group_indices(self.words_per_text)

    def sightings(self, matcher: LexiconMatcher) -> Sightings:
        terms, edits = matcher.match(self._words)
        indices = np.flatnonzero(terms != NO_MATCH)
        words = self._words.take(indices)
        n_non_letters = np.searchsorted(self._signs, words.ends) - np.searchsorted(
            self._signs, words.starts
        )
        return Sightings(
            indices, terms[indices], (edits[indices] > 0) & (n_non_letters != 1)
        ).take(n_non_letters < words.lengths)

    def factors(self, matches: Sightings) -> np.ndarray:
        """Return each match's context factor. Ambiguous matches get 0 unless targeted or near a confident match.

        Confident matches that are quoted or merely mentioned provide no support.
        """
        factors = np.array(
            [context_factor(*windows) for windows in self._windows(matches.places)]
        )
        positions = self.spaced(matches.places)
        confident = positions[~matches.doubtful & (factors > QUOTED_WEIGHT)]
        has_support = np.searchsorted(
            confident, positions + SUPPORT_WORDS, "right"
        ) > np.searchsorted(confident, positions - SUPPORT_WORDS)
        return factors * (
            ~matches.doubtful | has_support | (factors == TARGETED_WEIGHT)
        )

    def spaced(self, word_indices: np.ndarray) -> np.ndarray:
        """Add a large per-text offset to word indices so that no window crosses a text boundary."""
        return word_indices + (self.owners[word_indices] << 40)

    def spellings(self, word_indices: np.ndarray) -> list[str]:
        words = self._words.take(word_indices)
        return [
            self._joined[start:end]
            for start, end in zip(words.starts.tolist(), words.ends.tolist())
        ]

    def possible_terms(self, stem_lengths: Sequence[int]) -> Iterator[Counter[str]]:
        """Yield the word and stem frequencies of each text."""
        for word_indices in np.split(
            np.arange(len(self._words)), np.cumsum(self.words_per_text)[:-1]
        ):
            words = self.spellings(word_indices)
            stems = [
                word[:size] + STEM_MARK
                for size in stem_lengths
                for word in words
                if len(word) > size
            ]
            yield Counter(words + stems)

    def _windows(self, word_indices: np.ndarray) -> Iterator[tuple[str, str]]:
        words = self._words.take(word_indices)
        texts = self._texts.take(self.owners[word_indices])
        window_starts = np.maximum(words.starts - _WINDOW_CHARACTERS, texts.starts)
        window_ends = np.minimum(words.ends + _WINDOW_CHARACTERS, texts.ends)
        for window_start, start, end, window_end in np.column_stack(
            [window_starts, words.starts, words.ends, window_ends]
        ).tolist():
            yield self._joined[window_start:start], self._joined[end:window_end]
