"""Detect license texts and notices anywhere in a document using the Dice coefficient over word bigrams.

Text is tokenized into lowercase alphanumeric words. A span that contains c of a template's m bigrams and has f
unmatched positions scores 2c / (m + c + f). Reaching a threshold t requires c >= mt / (2 - t) and
f <= 2m(1 - t) / t. The second bound splits a text into passages whose boundaries no match can cross, and the first
prunes templates that are too large for a passage. Each remaining template is scored against its best-matching span.
Expressions that follow an SPDX tag are parsed with the SPDX grammar instead.
"""

import re
from collections.abc import Iterator, Sequence
from itertools import pairwise
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import array_intersect, get, lit

from fieldobs.llm.arrays import (
    group_offsets,
    iter_groups,
    is_first,
    letters_and_digits,
    extract_lowercase_words,
    group_indices,
    lookup_sorted,
    positions_in_group,
    sorted_unique,
)
from fieldobs.llm.license_templates import (
    CATEGORIES,
    DEFAULT_TEMPLATES,
    Template,
    family_category,
)
from fieldobs.llm.spdx import TAG, parse_declared_licenses
from fieldobs.llm.workers import with_text_columns

# Maps spelling variants to their canonical form.
_SPELLING_VARIANTS = {
    b"licence": b"license",
    b"licenced": b"licensed",
    b"sublicence": b"sublicense",
    b"https": b"http",
}

_WORD = re.compile(r"[^\W_]+")

# Optional version range suffix of an SPDX identifier.
_VERSION_RANGE = re.compile(r"(?:-only|-or-later|\+)\Z", re.IGNORECASE)

# Templates whose limits on unmatched positions are within this factor share passages, split by the largest limit.
_TIER_FACTOR = 8

_MATCH_SCHEMA = "license string, category string, dice double, first_word long, last_word long, binding boolean"

# Floating-point tolerance, so that a score exactly at the threshold still matches.
_EPSILON = 1e-9


class _Match(NamedTuple):
    margin: float
    template: int
    dice: float
    first_word: int
    last_word: int
    license: str
    category: str
    binding: bool = True


def scan_licenses(
    docs: DataFrame,
    templates: Sequence[Template] = DEFAULT_TEMPLATES,
    *,
    text: str = "text",
    threshold: float = 0.9,
) -> DataFrame:
    """Add ``licenses`` (the matches in text order) and ``license_category`` (their most restrictive category).

    Each match has the template's ``license`` and ``category``, a ``dice`` score of at least ``threshold``, and
    zero-based ``first_word`` and ``last_word`` positions. When matches overlap, the one that exceeds the threshold by
    the most bigrams is kept, with ties broken by template order. Each license in an SPDX expression is a match with a
    ``dice`` of 1. If OR offers a less restrictive option, the match is not ``binding`` and doesn't affect the category.

    Null, empty or unlicensed text gets no matches and a null category. No shuffle is needed. Duplicate rows are
    preserved, and empty input gives empty output. Existing columns with the same names as the outputs are overwritten.
    """
    if not 0 < threshold <= 1:
        raise ValueError("The threshold must be above 0 and at most 1")
    broadcast_index = docs.sparkSession.sparkContext.broadcast(
        _TemplateIndex(templates, threshold)
    )
    schema = f"licenses array<struct<{_MATCH_SCHEMA}>>"
    scanned = with_text_columns(
        docs, text, schema, lambda texts: [broadcast_index.value.scan(texts)]
    )
    categories = F.filter("licenses", lambda match: match.binding).category
    return scanned.withColumn(
        "license_category", get(array_intersect(lit(list(CATEGORIES)), categories), 0)
    )


class _TemplateIndex:
    """Template vocabulary, sorted bigrams and an inverted index from each bigram to the templates containing it."""

    def __init__(self, templates: Sequence[Template], threshold: float) -> None:
        if unknown := {template.category for template in templates} - set(CATEGORIES):
            raise ValueError(
                f"Unknown licence categories: {', '.join(sorted(unknown))}"
            )
        self.templates = list(templates)
        self.threshold = threshold - _EPSILON
        texts = pa.array([template.text for template in templates], pa.string())
        words, _ = extract_lowercase_words(texts, letters_and_digits())
        vocab = sorted(
            {*words.to_pylist(), *_SPELLING_VARIANTS, *_SPELLING_VARIANTS.values()}
        )
        word_to_id = {word: word_id for word_id, word in enumerate(vocab)}
        self.spellings = pa.array(vocab, pa.large_binary())
        self.word_numbers = np.array(
            [*(word_to_id[_SPELLING_VARIANTS.get(word, word)] for word in vocab), -1]
        )

        text_ids, _, codes = self._bigrams(texts)
        self.bigrams = sorted_unique(codes)
        bigrams, self.holders = np.divmod(
            sorted_unique(lookup_sorted(self.bigrams, codes) << 32 | text_ids), 2**32
        )
        self.holder_bounds = group_offsets(np.bincount(bigrams))
        self.sizes = np.bincount(self.holders, minlength=len(templates))
        self.fewest_shared = self.sizes * self.threshold / (2 - self.threshold)
        self.most_foreign = (
            2 * self.sizes * (1 - self.threshold) / self.threshold
        ).astype(np.int64)
        self.tiers = np.emath.logn(_TIER_FACTOR, self.most_foreign + 1).astype(np.int64)
        self.in_tier = np.zeros(
            (self.tiers.max(initial=0) + 1, len(self.bigrams)), bool
        )
        self.in_tier[self.tiers[self.holders], bigrams] = True
        self.known = {
            template.license.lower(): (template.license, template.category)
            for template in templates
        }

    def scan(self, texts: pa.Array) -> list[list[dict]]:
        matches_by_text: list[list[_Match]] = [[] for _ in range(len(texts))]
        for text_id, template_id, positions, bigrams in self._candidates(texts):
            matches_by_text[text_id] += self._matches(template_id, positions, bigrams)
        for text_id in np.flatnonzero(
            pc.match_substring(texts, TAG, ignore_case=True)
        ).tolist():
            matches_by_text[text_id] += self._declared(texts[text_id].as_py())
        return [
            [match._asdict() for match in _drop_overlapping_matches(matches)]
            for matches in matches_by_text
        ]

    def _bigrams(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Return the text index, word position and integer code of each bigram with both words in the vocabulary."""
        words, word_counts = extract_lowercase_words(texts, letters_and_digits())
        ids = self.word_numbers[
            pc.index_in(words, self.spellings).fill_null(-1).to_numpy()
        ]
        text_ids = group_indices(word_counts)
        i = np.flatnonzero(
            (ids[:-1] >= 0) & (ids[1:] >= 0) & (text_ids[:-1] == text_ids[1:])
        )
        return (
            text_ids[i],
            i - group_offsets(word_counts)[text_ids[i]],
            ids[i] * len(self.spellings) + ids[i + 1],
        )

    def _candidates(
        self, texts: pa.Array
    ) -> Iterator[tuple[int, int, list[int], list[int]]]:
        """Yield (text index, template index, positions, bigrams) per passage-template pair within the size bounds."""
        text_ids, positions, codes = self._bigrams(texts)
        bigrams = lookup_sorted(self.bigrams, codes)
        text_ids = text_ids[bigrams >= 0]
        positions = positions[bigrams >= 0]
        bigrams = bigrams[bigrams >= 0]
        for tier, has_bigram in enumerate(self.in_tier):
            mask = has_bigram[bigrams]
            yield from self._in_passages(
                self.tiers == tier, text_ids[mask], positions[mask], bigrams[mask]
            )

    def _in_passages(
        self,
        template_mask: np.ndarray,
        text_ids: np.ndarray,
        positions: np.ndarray,
        bigrams: np.ndarray,
    ) -> Iterator[tuple[int, int, list[int], list[int]]]:
        gaps = np.diff(positions, prepend=0) - 1
        passages = np.cumsum(
            is_first(text_ids)
            | (gaps > self.most_foreign[template_mask].max(initial=0))
        )
        distinct_passages, distinct_bigrams = np.divmod(
            sorted_unique(passages << 32 | bigrams), 2**32
        )
        posting_counts = np.diff(self.holder_bounds)[distinct_bigrams]
        entries = group_indices(posting_counts)
        template_ids = self.holders[
            self.holder_bounds[distinct_bigrams[entries]]
            + positions_in_group(posting_counts)
        ]
        is_eligible = (
            np.bincount(distinct_passages)[distinct_passages[entries]]
            >= self.fewest_shared[template_ids]
        )
        is_eligible &= template_mask[template_ids]
        pairs = (distinct_passages[entries] << 32 | template_ids)[is_eligible]
        entries = entries[is_eligible]
        distinct_pairs, overlaps = np.unique(pairs, return_counts=True)
        has_min_overlap = np.isin(
            pairs,
            distinct_pairs[overlaps >= self.fewest_shared[distinct_pairs % 2**32]],
        )

        entries = entries[has_min_overlap]
        for pair, indices in iter_groups(pairs[has_min_overlap]):
            passage, template_id = divmod(pair, 2**32)
            hits = np.arange(*np.searchsorted(passages, [passage, passage + 1]))
            hits = hits[np.isin(bigrams[hits], distinct_bigrams[entries[indices]])]
            yield int(text_ids[hits[0]]), template_id, positions[
                hits
            ].tolist(), bigrams[hits].tolist()

    def _matches(
        self, template_id: int, positions: list[int], bigrams: list[int]
    ) -> Iterator[_Match]:
        """Yield the best-matching span, if any, starting at each run of consecutive template bigrams.

        The size of a span is its number of distinct template bigrams plus its number of unmatched positions.
        """
        template_size = int(self.sizes[template_id])
        max_unmatched = int(self.most_foreign[template_id])
        for first in [
            0,
            *(i + 1 for i, (a, b) in enumerate(pairwise(positions)) if b > a + 1),
        ]:
            seen, best = set(), None
            for last in range(first, len(positions)):
                unmatched = positions[last] - positions[first] - (last - first)
                if unmatched > max_unmatched or len(seen) == template_size:
                    break
                seen.add(bigrams[last])
                total_size = template_size + len(seen) + unmatched
                margin = 2 * len(seen) - self.threshold * total_size
                if margin > (best[0] if best else 0):
                    best = (
                        margin,
                        template_id,
                        2 * len(seen) / total_size,
                        positions[first],
                        positions[last] + 1,
                    )
            if best:
                yield _Match(
                    *best,
                    self.templates[template_id].license,
                    self.templates[template_id].category,
                )

    def _declared(self, text: str) -> Iterator[_Match]:
        """Yield the licenses declared in SPDX expressions. These take precedence over template matches."""
        n_words = offset = 0
        for declared in parse_declared_licenses(
            text, lambda spdx_id: -CATEGORIES.index(self._named(spdx_id)[1])
        ):
            if declared.start >= offset:
                first = n_words + len(_WORD.findall(text, offset, declared.start))
                n_words = first + len(_WORD.findall(text, declared.start, declared.end))
                offset = declared.end
                yield _Match(
                    np.inf,
                    0,
                    1.0,
                    first,
                    n_words - 1,
                    *self._named(declared.identifier),
                    declared.binding,
                )

    def _named(self, spdx_id: str) -> tuple[str, str]:
        base_id = _VERSION_RANGE.sub("", spdx_id)
        return self.known.get(spdx_id.lower()) or self.known.get(
            base_id.lower(), (base_id, family_category(base_id))
        )


def _drop_overlapping_matches(matches: list[_Match]) -> list[_Match]:
    selected, covered_positions = [], set()
    for match in sorted(
        matches, key=lambda match: (-match.margin, match.template, match.first_word)
    ):
        span = range(match.first_word, match.last_word + 1)
        if covered_positions.isdisjoint(span):
            selected.append(match)
            covered_positions.update(span)
    return sorted(selected, key=lambda match: match.first_word)
