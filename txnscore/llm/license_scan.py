"""Detect license notices anywhere in a text using patience alignment against templates.

Alignment is expensive, so a vectorized prefilter first finds windows that contain enough of a template's words.
This is a necessary condition for a match, so the prefilter has no false negatives. No data is shuffled.
"""

from __future__ import annotations

import math
from bisect import bisect_left
from collections.abc import Iterator, Sequence
from dataclasses import dataclass
from functools import partial
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql.functions import array_max, array_position, coalesce, col, get, lit

from txnscore.functions.columns import evaluate_once
from txnscore.llm.arrays import group_by_segment, to_struct_array
from txnscore.llm.corpus import TEXT, nest_rows, unnest_rows, make_text_udf
from txnscore.llm.license_templates import TEMPLATES, Template
from txnscore.llm.patience import align
from txnscore.llm.words import NOT_ALPHANUMERIC, Words

# Maximum notice length relative to its template, allowing for names, years and other insertions.
_MAX_SPAN_RATIO = 1.5


def scan_licenses(
    docs: DataFrame,
    templates: Sequence[Template] = TEMPLATES,
    min_coverage: float = 0.75,
) -> DataFrame:
    """Add each text's ``notices``, plus the ``license``, ``terms`` and ``coverage`` of the highest-coverage notice.

    A notice is a span that aligns with at least ``min_coverage`` of a template's words, including all required words,
    ignoring case and punctuation. Each notice has those three fields and a code point range ``[start, end)``.
    When notices overlap, the one with the highest score (matched minus unmatched template words) is kept, with ties
    broken by position and then template order. Texts with no notice, including null and empty texts, get an empty
    list, null license and terms, and coverage 0. All rows are preserved, including duplicates and null IDs.
    """
    if not 0 < min_coverage <= 1:
        raise ValueError(
            f"min_coverage must be above 0 and at most 1, not {min_coverage}"
        )
    scan_udf = make_text_udf(
        partial(_scan_batch, catalogue=_Catalogue.of(templates, min_coverage)),
        "array<struct<license: string, terms: string, coverage: double, start: int, end: int>>",
    )
    notices = col("notices")
    best = get(
        notices,
        (array_position(notices["coverage"], array_max(notices["coverage"])) - 1).cast(
            "int"
        ),
    )
    return unnest_rows(
        nest_rows(docs).withColumn("notices", evaluate_once(scan_udf(TEXT))),
        best["license"].alias("license"),
        best["terms"].alias("terms"),
        coalesce(best["coverage"], lit(0.0)).alias("coverage"),
        notices,
    )


class _Pattern(NamedTuple):
    """A template's word IDs, required positions, minimum match count (``needed``) and maximum span (``reach``)."""

    words: list[int]
    required: frozenset[int]
    needed: int
    reach: int


class _Notice(NamedTuple):
    first: int
    stop: int
    template: int
    aligned: int


@dataclass(frozen=True)
class _Catalogue:
    templates: Sequence[Template]
    vocabulary: pa.Array
    patterns: list[_Pattern]

    @classmethod
    def of(cls, templates: Sequence[Template], min_coverage: float) -> _Catalogue:
        texts = pa.array(
            [
                text
                for template in templates
                for text in (template.text, template.required)
            ],
            pa.string(),
        )
        words = Words.split(texts, NOT_ALPHANUMERIC, lower=True)
        vocabulary, all_word_ids = words.vocabulary()
        encoded_texts = [
            ids.tolist() for ids in np.split(all_word_ids, words.bounds[1:-1])
        ]
        patterns = []
        for template, word_ids, required_ids in zip(
            templates, encoded_texts[::2], encoded_texts[1::2]
        ):
            if not word_ids:
                raise ValueError(f"the template of {template.license} has no words")
            required = frozenset(
                pos for pos, word_id in enumerate(word_ids) if word_id in required_ids
            )
            patterns.append(
                _Pattern(
                    word_ids,
                    required,
                    math.ceil(min_coverage * len(word_ids)),
                    int(_MAX_SPAN_RATIO * len(word_ids)),
                )
            )
        return cls(templates, vocabulary, patterns)


def _scan_batch(texts: pa.Array, catalogue: _Catalogue) -> pa.Array:
    words = Words.split(texts, NOT_ALPHANUMERIC, lower=True)
    word_ids = (
        pc.index_in(words.strings(), catalogue.vocabulary).fill_null(-1).to_numpy()
    )
    known_positions = np.flatnonzero(word_ids >= 0)
    known_ids = word_ids[known_positions]
    is_present = np.bincount(known_ids, minlength=len(catalogue.vocabulary)) > 0
    candidates = [
        _Notice(start, stop, template_id, n_aligned)
        for template_id, pattern in enumerate(catalogue.patterns)
        if is_present[pattern.words].sum() >= pattern.needed
        and all(is_present[pattern.words[pos]] for pos in pattern.required)
        for start, stop, n_aligned in _find_alignments(
            pattern,
            _find_candidate_starts(pattern, known_positions, known_ids),
            word_ids,
            words,
        )
    ]

    template_lengths = np.array([len(pattern.words) for pattern in catalogue.patterns])
    is_covered = np.zeros(len(words), bool)
    notices = []
    for notice in sorted(
        candidates,
        key=lambda notice: (
            template_lengths[notice.template] - 2 * notice.aligned,
            notice,
        ),
    ):
        if not is_covered[notice.first : notice.stop].any():
            is_covered[notice.first : notice.stop] = True
            notices.append(notice)
    word_starts, word_stops, template_ids, n_aligned = (
        np.array(sorted(notices), np.int64).reshape(-1, 4).T
    )
    char_starts, char_ends = words.character_spans(word_starts, word_stops)
    notice_structs = to_struct_array(
        license=pa.array(
            [template.license for template in catalogue.templates], pa.string()
        ).take(template_ids),
        terms=pa.array(
            [template.terms for template in catalogue.templates], pa.string()
        ).take(template_ids),
        coverage=n_aligned / template_lengths[template_ids],
        start=char_starts,
        end=char_ends,
    )
    return group_by_segment(notice_structs, words.text_of(word_starts), len(texts))


def _find_candidate_starts(
    pattern: _Pattern, known_positions: np.ndarray, known_ids: np.ndarray
) -> np.ndarray:
    """Return the starts of windows with enough template words, capping each word at its count in the template."""
    in_template = np.flatnonzero(np.isin(known_ids, pattern.words, kind="table"))
    positions = known_positions[in_template]
    word_ids = known_ids[in_template]
    end_positions = positions[pattern.needed - 1 :]
    starts = positions[
        np.flatnonzero(end_positions - positions[: len(end_positions)] < pattern.reach)
    ]
    if not len(starts):
        return starts
    match_counts = np.zeros(len(starts), np.int64)
    for word_id, count in zip(*np.unique(pattern.words, return_counts=True)):
        hits = positions[word_ids == word_id]
        match_counts += np.minimum(
            np.searchsorted(hits, starts + pattern.reach)
            - np.searchsorted(hits, starts),
            count,
        )
    return starts[match_counts >= pattern.needed]


def _find_alignments(
    pattern: _Pattern, starts: np.ndarray, word_ids: np.ndarray, words: Words
) -> Iterator[tuple[int, int, int]]:
    """Yield the start, exclusive stop and aligned word count of each word span that matches the template."""
    stops = np.minimum(
        starts + pattern.reach, words.bounds[words.text_of(starts) + 1]
    ).tolist()
    starts, i = starts.tolist(), 0
    while i < len(starts):
        window_start, pairs = starts[i], align(
            word_ids[starts[i] : stops[i]].tolist(), pattern.words
        )
        i += 1
        if len(pairs) >= pattern.needed and pattern.required <= {
            template_pos for _, template_pos in pairs
        }:
            match_start = window_start + pairs[0][0]
            match_stop = window_start + pairs[-1][0] + 1
            yield match_start, match_stop, len(pairs)
            # A window that starts too early can truncate the match, so retry partial matches from their first word.
            i = max(
                i,
                bisect_left(
                    starts,
                    match_stop if len(pairs) == len(pattern.words) else match_start,
                ),
            )
