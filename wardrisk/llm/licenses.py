"""Detect licences by matching document passages against templates, using the Dice coefficient over word bigrams.

An intersection is no larger than the smaller set, so a passage needs at least t / (2 - t) of a template's bigrams to
reach a coefficient of t. This bound prunes most candidate templates and passage start positions for each document.
"""

import re
from bisect import bisect_right
from collections.abc import Iterator, Sequence
from typing import NamedTuple

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_except,
    array_intersect,
    col,
    lit,
    regexp_extract,
    sort_array,
    transform,
    try_element_at,
)

from wardrisk.llm import ragged
from wardrisk.llm.license_templates import (
    LICENSE_NAMES,
    TERMS,
    VERSIONED_NAME_PATTERN,
    Template,
    default_templates,
)
from wardrisk.llm.texts import Spans, TextBatch, apply_text_udf

# Canonical forms of words that vary between variants of a notice. An empty string marks a stop word, which is dropped.
WORD_NORMALIZATIONS = {
    **dict.fromkeys(
        (
            "a",
            "an",
            "and",
            "international",
            "is",
            "of",
            "or",
            "terms",
            "the",
            "this",
            "v",
            "version",
        ),
        "",
    ),
    **dict.fromkeys(
        ("available", "distributed", "licenced", "published", "released"), "licensed"
    ),
    "https": "http",
    "licence": "license",
    "v2": "2",
    "v3": "3",
}

# Maximum passage length as a multiple of the size bound, to allow for repeated bigrams.
MAX_LENGTH_RATIO = 2
# Templates up to this many bigrams must match within one sentence, or a heading could be mistaken for the version.
SENTENCE_BIGRAMS = 12
# Templates are broadcast to every executor. The full SPDX list uses about a tenth of this limit.
MAX_TEMPLATE_CHARS = 50_000_000
MAX_MATRIX_CELLS = 1 << 19

MATCHES_SCHEMA = "array<struct<start: long, end: long, license: string, terms: string, dice: double, kind: string>>"
MATCH_ARROW_TYPE = pa.struct(
    dict.fromkeys(("start", "end"), pa.int64())
    | {
        "license": pa.string(),
        "terms": pa.string(),
        "dice": pa.float64(),
        "kind": pa.string(),
    }
)

_IDENTIFIER = rb"[A-Za-z0-9]++(?:[.:-][A-Za-z0-9]++)*+"
_OPERAND = rb"[ \t(]*+" + _IDENTIFIER + rb"\+?[ \t)]*+"
_SPDX_TAG = re.compile(
    rb"SPDX-License-Identifier:(%b(?:(?:AND|OR|WITH|and|or|with)\b%b)*+)"
    % (_OPERAND, _OPERAND)
)
_SPDX_LICENSE = re.compile(
    rb"(?i)(?:and|or)(?=[ \t(])|with%b|(%b)" % (_OPERAND, _IDENTIFIER)
)
_SENTENCE_END = re.compile(rb"(?<!\b[Vv])\.\s|\n[^\w\n]*+\n")

# A name counts as a grant after a grant phrase or on its own line. A negated name or notice is only a mention.
CONTEXT_BYTES = 48
_GRANT_PREFIX = re.compile(
    rb"(?i)(?:\bunder|\b(?:governed|covered) by|licen[cs]e\W?\s*[:=])(?:\W|the|terms|of|an?)*\Z"
)
_NEGATION_PREFIX = re.compile(
    rb"(?i)(?:\bnot|\bnever|\bno longer|n't)(?: \w+ under(?: the)?)?\s*\Z"
)
_LINE_START = re.compile(rb"(?i)(?:\A|\n)\W*(?:the\W+)?\Z")
_LINE_END = re.compile(rb"(?:[^\w\n]|\(\w+\))*(?:\n|\Z)")


def scan_licenses(
    docs: DataFrame,
    templates: Sequence[Template] | None = None,
    threshold: float = 0.85,
) -> DataFrame:
    """Find licence texts, notices and names anywhere in each document, without truncation or a shuffle.

    Text is split into lower-case alphanumeric tokens, with stop words removed and synonyms normalised. A passage
    matches if its Dice coefficient is at least ``threshold``. Matches are ranked by shared bigrams weighted by the
    coefficient, then by licence name. A match is dropped if higher-ranked ones cover at least half of its words, so a
    full licence text suppresses the other licences it cites. Every licence in an SPDX tag expression counts as declared.

    Adds ``matches`` in text order, each with ``start`` and exclusive ``end`` in code points, ``license``, ``terms``,
    ``dice`` and ``kind``: text, notice, tag, or mention for a reference that is not a grant. ``licenses`` lists the
    granted licences, ``terms`` holds their most restrictive terms, and ``mentions`` lists the rest. A family such as
    ``GPL`` is listed only if none of its versions is. Null, empty and unmatched texts get empty arrays and null terms.
    Duplicate rows get the same result, and an empty input returns an empty DataFrame.
    """
    templates = default_templates() if templates is None else templates
    if not 0 < threshold <= 1:
        raise ValueError("the threshold must lie above 0 and be at most 1")
    if sum(len(template.text) for template in templates) > MAX_TEMPLATE_CHARS:
        raise ValueError(
            f"scan for at most {MAX_TEMPLATE_CHARS} characters of templates at a time"
        )
    scanner = docs.sparkSession.sparkContext.broadcast(
        LicenseScanner(templates, threshold)
    )
    matches = apply_text_udf(
        docs.sparkSession,
        lambda batch: scanner.value.scan(batch),
        col("text"),
        MATCHES_SCHEMA,
    )

    def list_licenses(matches_col: Column) -> Column:
        families = transform(
            matches_col["license"],
            lambda license: regexp_extract(license, VERSIONED_NAME_PATTERN, 1),
        )
        return sort_array(array_except(matches_col["license"], families))

    grants = F.filter("matches", lambda match: match["kind"] != "mention")
    strictest_terms = try_element_at(
        array_intersect(lit(list(TERMS)), grants["terms"]), lit(-1)
    )
    mentions = array_except(list_licenses(col("matches")), grants["license"])
    summary_cols = {
        "licenses": list_licenses(grants),
        "terms": strictest_terms,
        "mentions": mentions,
    }
    return docs.withColumn("matches", matches).withColumns(summary_cols)


class Match(NamedTuple):
    """A template match over word indices ``first`` to ``last``, inclusive. Better matches sort first."""

    rank: float
    license: str
    first: int
    last: int
    dice: float
    template: Template


class LicenseScanner:
    """Match texts against template bigram sets, using an inverted index from bigram to templates."""

    def __init__(self, templates: Sequence[Template], threshold: float) -> None:
        self._threshold = threshold
        variant_hashes, canonical_hashes = (
            _word_hashes(words)
            for words in (WORD_NORMALIZATIONS, WORD_NORMALIZATIONS.values())
        )
        self._variants = pd.Index(variant_hashes)
        self._readings = canonical_hashes
        self._is_filler = np.array(
            [not canonical for canonical in WORD_NORMALIZATIONS.values()] + [False]
        )
        terms_by_license = {name: entry[0] for name, entry in LICENSE_NAMES.items()} | {
            t.license: t.terms for t in templates
        }
        self._declarable = {
            name.lower(): (name, terms_by_license[name]) for name in terms_by_license
        }

        self._templates = [template._replace(text="") for template in templates]
        bigrams = [
            ragged.ngram_hashes(self._normalize(TextBatch.of(pa.array([t.text])))[0], 2)
            for t in templates
        ]
        self._sets = list(map(ragged.distinct, bigrams))
        self._longest = [
            int(MAX_LENGTH_RATIO * len(hashes) * (2 - threshold) / threshold)
            for hashes in bigrams
        ]
        sizes = np.array(list(map(len, self._sets)), int)
        self._least_shared = np.maximum(
            np.ceil(sizes * threshold / (2 - threshold) - 1e-9), 1
        )
        vocabulary, bigram_ids = np.unique(
            np.concatenate([np.empty(0, np.uint64), *self._sets]), return_inverse=True
        )
        self._known = pd.Index(vocabulary)
        self._holder_bounds = ragged.lengths_to_bounds(np.bincount(bigram_ids))
        self._holders = ragged.owners(ragged.lengths_to_bounds(sizes))[
            np.argsort(bigram_ids)
        ]

    def scan(self, batch: TextBatch) -> pa.ListArray:
        hashes, words = self._normalize(batch)
        bigrams = ragged.ngram_hashes(hashes, 2)
        matches = [[] for _ in range(len(batch))]
        contents = batch.cut_out(batch.bounds[:-1], batch.bounds[1:])
        for doc_idx, template_ids in self.candidates(bigrams, words.bounds):
            first, end = words.bounds[doc_idx : doc_idx + 2]
            starts, ends = (
                offsets[first:end] - batch.bounds[doc_idx] for offsets in words[:2]
            )
            sentence_ids = np.searchsorted(
                [
                    boundary.start()
                    for boundary in _SENTENCE_END.finditer(contents[doc_idx])
                ],
                starts,
            )
            for match in _suppress_overlapping_matches(
                self._matches(bigrams[first : end - 1], sentence_ids, template_ids),
                end - first,
            ):
                start = int(starts[match.first])
                stop = int(ends[match.last])
                template = match.template
                kind = _classify_by_context(
                    template.kind, contents[doc_idx], start, stop
                )
                matches[doc_idx].append(
                    (start, stop, template.license, template.terms, match.dice, kind)
                )
        all_matches = (
            self._with_tags(content, doc_matches)
            for content, doc_matches in zip(contents, matches)
        )
        return pa.array(
            list(map(_to_code_point_offsets, contents, all_matches)),
            pa.list_(MATCH_ARROW_TYPE),
        )

    def candidates(
        self, bigrams: np.ndarray, bounds: np.ndarray
    ) -> Iterator[tuple[int, np.ndarray]]:
        """Return (document index, template ids) pairs for the templates that meet the minimum bigram overlap."""
        bigram_ids = self._known.get_indexer(bigrams)
        positions = np.flatnonzero(bigram_ids >= 0)
        doc_indices, bigram_ids = np.divmod(
            ragged.distinct(
                ragged.owners(bounds)[positions] << 32 | bigram_ids[positions]
            ),
            1 << 32,
        )
        counts = self._holder_bounds[bigram_ids + 1] - self._holder_bounds[bigram_ids]
        postings = self._holders[
            ragged.concat_ranges(self._holder_bounds[bigram_ids], counts)
        ]
        pairs, overlaps = np.unique(
            doc_indices.repeat(counts) << 32 | postings, return_counts=True
        )
        doc_indices, template_ids = np.divmod(
            pairs[overlaps >= self._least_shared[pairs % (1 << 32)]], 1 << 32
        )
        group_starts = np.flatnonzero(ragged.run_start_mask(doc_indices))
        return zip(
            doc_indices[group_starts].tolist(), np.split(template_ids, group_starts[1:])
        )

    def _matches(
        self, bigrams: np.ndarray, sentence_ids: np.ndarray, template_ids: np.ndarray
    ) -> Iterator[Match]:
        """For each template, yield the best match starting at each run of its bigrams, if it meets the threshold.

        Other start positions can be skipped because adding a template bigram never lowers the Dice coefficient.
        """
        order = np.argsort(bigrams, kind="stable")
        prev_occurrence = np.empty_like(order)
        positions = np.arange(len(order))
        prev_occurrence[order] = np.where(
            ragged.run_start_mask(bigrams[order]), -1, np.roll(order, 1)
        )
        sentence_ends = np.searchsorted(sentence_ids, sentence_ids[:-1], "right") - 1
        for template_id in template_ids.tolist():
            template = self._templates[template_id]
            bigram_set = self._sets[template_id]
            width = self._longest[template_id]
            limits = np.minimum(
                positions + width,
                (
                    sentence_ends
                    if len(bigram_set) <= SENTENCE_BIGRAMS
                    else len(positions)
                ),
            )
            hits = (
                bigram_set.take(np.searchsorted(bigram_set, bigrams), mode="clip")
                == bigrams
            ) & (limits > positions)
            starts = np.flatnonzero(hits & ragged.run_start_mask(hits))
            cum_hits = ragged.lengths_to_bounds(hits)
            starts = starts[
                cum_hits[limits[starts]] - cum_hits[starts]
                >= self._least_shared[template_id]
            ]
            for chunk in np.array_split(
                starts, 1 + len(starts) * width // MAX_MATRIX_CELLS
            ):
                windows = chunk[:, None] + positions[:width]
                is_new = prev_occurrence.take(windows, mode="clip") < chunk[:, None]
                can_end = hits.take(windows, mode="clip") & (
                    windows < limits[chunk, None]
                )
                overlaps = np.cumsum(is_new & can_end, axis=1)
                coefficients = (
                    can_end
                    * 2
                    * overlaps
                    / (np.cumsum(is_new, axis=1) + len(bigram_set))
                )
                last_argmax = (
                    windows.shape[1] - 1 - coefficients[:, ::-1].argmax(axis=1)
                )
                for row, (start, offset) in enumerate(
                    zip(chunk.tolist(), last_argmax.tolist())
                ):
                    if (dice := float(coefficients[row, offset])) >= self._threshold:
                        rank = -int(overlaps[row, offset]) * dice
                        yield Match(
                            rank,
                            template.license,
                            start,
                            start + offset + 1,
                            dice,
                            template,
                        )

    def _with_tags(self, content: bytes, matches: list[tuple]) -> list[tuple]:
        """Add the licences declared by SPDX tags, replacing any template matches that overlap a tag."""
        tags = list(_SPDX_TAG.finditer(content))
        starts = [*(tag.start() for tag in tags), len(content)]
        ends = [tag.end() for tag in tags]
        merged = [
            match
            for match in matches
            if match[1] <= starts[bisect_right(ends, match[0])]
        ]
        for id_match in (
            m
            for tag in tags
            for m in _SPDX_LICENSE.finditer(content, *tag.span(1))
            if m[1]
        ):
            name = re.sub("-only$|-or-later$", "", id_match[1].decode())
            merged.append(
                (
                    *id_match.span(),
                    *self._declarable.get(name.lower(), (name, "unknown")),
                    1.0,
                    "tag",
                )
            )
        return merged

    def _normalize(self, batch: TextBatch) -> tuple[np.ndarray, Spans]:
        tokens = batch.terms()
        hashes = batch.ascii_lower().hashes(tokens)
        variant_idx = self._variants.get_indexer(hashes)
        keep_idx = np.flatnonzero(~self._is_filler[variant_idx])
        spans = Spans(
            tokens.starts[keep_idx],
            tokens.ends[keep_idx],
            np.searchsorted(keep_idx, tokens.bounds),
        )
        return (
            np.where(variant_idx >= 0, self._readings[variant_idx], hashes)[keep_idx],
            spans,
        )


def _word_hashes(words: Sequence[str]) -> np.ndarray:
    batch = TextBatch.of(pa.array(list(words)))
    return batch.hashes(
        Spans(batch.bounds[:-1], batch.bounds[1:], np.arange(len(batch) + 1))
    )


def _suppress_overlapping_matches(
    matches: Iterator[Match], n_words: int
) -> Iterator[Match]:
    covered = np.zeros(n_words, bool)
    for match in sorted(matches):
        if covered[match.first : match.last + 1].mean() < 0.5:
            covered[match.first : match.last + 1] = True
            yield match


def _classify_by_context(kind: str, content: bytes, start: int, end: int) -> str:
    prefix = content[max(start - CONTEXT_BYTES, 0) : start]
    if kind != "text" and _NEGATION_PREFIX.search(prefix):
        return "mention"
    if kind != "name":
        return kind
    is_standalone = _LINE_START.search(prefix) and _LINE_END.match(
        content[end : end + CONTEXT_BYTES]
    )
    return "notice" if is_standalone or _GRANT_PREFIX.search(prefix) else "mention"


def _to_code_point_offsets(content: bytes, matches: list[tuple]) -> list[tuple]:
    """Sort matches by position and convert their start and end offsets from bytes to code points."""
    if not matches or content.isascii():
        return sorted(matches)
    continuations = np.flatnonzero(np.frombuffer(content, np.uint8) >> 6 == 0b10)
    return [
        (*(match[:2] - np.searchsorted(continuations, match[:2])).tolist(), *match[2:])
        for match in sorted(matches)
    ]
