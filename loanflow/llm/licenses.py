"""Licence notice detection using a positional inverted index of rare words.

Each template is indexed by its words with the highest inverse document frequency (IDF) across the
templates. Each occurrence of an indexed word in a text implies a template start position. When
enough positions agree, the candidate span is checked for the template's key phrases and then
aligned with the template. The scan runs in a single pass without a shuffle.
"""

import math
import re
from collections import Counter
from collections.abc import Iterator, Mapping, Sequence
from difflib import SequenceMatcher
from itertools import pairwise
from typing import NamedTuple

import numpy as np
from pyspark.sql import DataFrame

from loanflow.llm.arrays import KeyIndex, mark_run_starts
from loanflow.llm.frames import Columns, Texts, map_texts
from loanflow.llm.license_templates import PHRASES, TEMPLATES
from loanflow.llm.words import ALPHANUMERIC, Words

# Maximum gap, in words, between implied start positions that belong to the same candidate.
SLACK_WORDS = 6
_MIN_RARE_WORDS = 4
_FINDINGS_TYPE = (
    "array<struct<label: string, start_word: long, end_word: long, score: double>>"
)


def scan_licenses(
    docs: DataFrame,
    templates: Sequence[tuple[str, str]] = TEMPLATES,
    phrases: Mapping[str, str] = PHRASES,
    min_score: float = 0.7,
) -> DataFrame:
    """Scan each row for licence text and return its ``n_words``, ``phrases`` and ``notices``.

    ``phrases`` and ``notices`` are lists of ``(label, start_word, end_word, score)``. A phrase
    matches wherever its words appear consecutively. A notice's score is the IDF-weighted fraction
    of template words matched in order, and is at least ``min_score``. Words are runs of ASCII
    letters, digits and non-ASCII characters, with A-Z lowercased.

    Null text is treated as empty. Every input row gets a result, even with a null or duplicate id.
    """
    index = LicenseIndex(templates, phrases, min_score)
    return map_texts(
        docs,
        index.scan,
        f"n_words long, phrases {_FINDINGS_TYPE}, notices {_FINDINGS_TYPE}",
    )


class _Template(NamedTuple):
    label: str
    words: list[int]
    weights: np.ndarray
    key_phrases: list[np.ndarray]
    quorum: int


class LicenseIndex:
    """Inverted index mapping rare words to (template, position) postings."""

    def __init__(
        self,
        templates: Sequence[tuple[str, str]],
        phrases: Mapping[str, str],
        min_score: float,
    ):
        self._min_score = min_score
        self._phrases = [
            (label, _hash_words(phrase)) for phrase, label in phrases.items()
        ]
        template_hashes = [_hash_words(text).tolist() for _, text in templates]
        doc_frequency = Counter(
            word for words in template_hashes for word in set(words)
        )
        self._templates, keys, postings = [], [], []
        for template_id, ((label, text), words) in enumerate(
            zip(templates, template_hashes)
        ):
            weights = np.array(
                [math.log(1 + len(templates) / doc_frequency[word]) for word in words]
            )
            rare_positions = np.argsort(-weights, kind="stable")[
                : max(len(words) // 3, _MIN_RARE_WORDS)
            ]
            keys += [words[position] for position in rare_positions]
            postings += [(template_id, position) for position in rare_positions]
            key_phrases = [
                _hash_words(phrase) for phrase in re.findall(r"\[(.+?)]", text)
            ]
            quorum = math.ceil(len(rare_positions) / 3)
            self._templates.append(
                _Template(label, words, weights, key_phrases, quorum)
            )
        self._rare_words = KeyIndex(np.array(keys, np.uint64))
        self._postings = np.array(postings, np.int64).reshape(-1, 2)

    def scan(self, texts: Texts) -> Columns:
        words = Words(texts, ALPHANUMERIC)
        phrases = [[] for _ in texts]
        notices = [[] for _ in texts]
        for label, phrase in self._phrases:
            for position in _find_phrase_positions(phrase, words.hashes):
                text_idx = words.owners[position]
                start = position - words.bounds[text_idx]
                if start + len(phrase) <= words.counts[text_idx]:
                    phrases[text_idx].append((label, start, start + len(phrase), 1.0))
        for text_idx, template, start, end in self._candidates(words):
            span_hashes = words.hashes[words.of_text(text_idx)][start:end]
            notice = self._verify(template, span_hashes, start)
            if notice and notice not in notices[text_idx][-1:]:
                notices[text_idx].append(notice)
        return {"n_words": words.counts, "phrases": phrases, "notices": notices}

    def _candidates(self, words: Words) -> Iterator[tuple[int, _Template, int, int]]:
        """Yield spans where enough of a template's rare words occur at the expected offsets."""
        hit_positions, posting_indices = self._rare_words.matches(words.hashes)
        text_indices, (template_ids, positions) = (
            words.owners[hit_positions],
            self._postings[posting_indices].T,
        )
        starts = hit_positions - words.bounds[text_indices] - positions
        order = np.lexsort((starts, template_ids, text_indices))
        text_indices, template_ids, starts, positions = (
            a[order] for a in (text_indices, template_ids, starts, positions)
        )
        is_group_start = mark_run_starts(text_indices) | mark_run_starts(template_ids)
        is_group_start[1:] |= np.diff(starts) > SLACK_WORDS
        for first, end in pairwise(
            [*np.flatnonzero(is_group_start).tolist(), len(is_group_start)]
        ):
            template = self._templates[template_ids[first]]
            if (
                end - first >= template.quorum
                and len(set(positions[first:end])) >= template.quorum
            ):
                # Verify closely spaced notices one template length at a time.
                for start in range(
                    starts[first], starts[end - 1] + 1, len(template.words)
                ):
                    span_end = min(starts[end - 1], start + len(template.words)) + len(
                        template.words
                    )
                    yield text_indices[first], template, max(
                        start - SLACK_WORDS, 0
                    ), span_end + SLACK_WORDS

    def _verify(
        self, template: _Template, span_hashes: np.ndarray, offset: int
    ) -> tuple | None:
        if not all(
            len(_find_phrase_positions(phrase, span_hashes))
            for phrase in template.key_phrases
        ):
            return None
        matcher = SequenceMatcher(
            None, template.words, span_hashes.tolist(), autojunk=False
        )
        blocks = matcher.get_matching_blocks()[:-1]
        matched = [
            position
            for block in blocks
            for position in range(block.a, block.a + block.size)
        ]
        score = template.weights[matched].sum() / template.weights.sum()
        if not blocks or score < self._min_score:
            return None
        return (
            template.label,
            offset + blocks[0].b,
            offset + blocks[-1].b + blocks[-1].size,
            score,
        )


def _hash_words(text: str) -> np.ndarray:
    hashes = Words([text.encode()], ALPHANUMERIC).hashes
    if not len(hashes):
        raise ValueError(f"A licence template or phrase needs words: {text!r}")
    return hashes


def _find_phrase_positions(phrase: np.ndarray, words: np.ndarray) -> np.ndarray:
    positions = np.flatnonzero(
        words[: max(len(words) - len(phrase) + 1, 0)] == phrase[0]
    )
    for offset in range(1, len(phrase)):
        positions = positions[words[positions + offset] == phrase[offset]]
    return positions
