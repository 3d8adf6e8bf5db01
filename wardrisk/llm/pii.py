"""PII detection using weak supervision.

1. Regexes extract candidate spans, and regex, gazetteer and context labeling functions vote on each (``pii_labelers``).
2. Expectation-maximisation over all votes estimates each labeler's reliability for each PII kind.
3. The resulting soft labels train a logistic span classifier, which also uses word shape and context features.
4. The classifier's spans are added to the base spans, which are decided by format or checksum validation alone.

All corpus-level processing uses DataFrame expressions.
"""

from __future__ import annotations

import json
import math
from collections.abc import Callable
from dataclasses import dataclass

import numpy as np
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_compact,
    array_contains,
    array_join,
    broadcast,
    ceil,
    coalesce,
    col,
    collect_list,
    concat,
    desc,
    exp,
    flatten,
    from_json,
    get,
    greatest,
    inline,
    length,
    lit,
    log2,
    lower,
    pmod,
    regexp_extract,
    regexp_extract_all,
    regexp_replace,
    row_number,
    size,
    sort_array,
    split,
    struct,
    substring,
    substring_index,
    transform,
    upper,
    when,
    xxhash64,
)

from wardrisk.llm.frames import join_lookup, without_broadcast, document_key, store
from wardrisk.llm.pii_labelers import BASE_KINDS, KINDS, LABELERS, Kind
from wardrisk.llm.weak_supervision import LabelModel, fit_logistic
from wardrisk.workspace import ScratchScope

CONTEXT_CHARS = 32

SPANS_SCHEMA = "array<struct<kind: string, start: int, end: int, base: boolean, probability: double>>"

# Weight vector layout. Each kind has three weights per labeler (one per possible vote) and two for whether any vote is
# positive. The remaining weights are for hashed features.
FEATURES_PER_KIND = 3 * len(LABELERS) + 2
HASHED_FEATURE_OFFSET = FEATURES_PER_KIND * len(KINDS)
NUM_FEATURES = 4096

# Soft label for a span with no positive votes. Abstentions alone would leave it at the class prior for its kind.
UNSUPPORTED_LABEL = 0.05


@dataclass(frozen=True)
class SpanClassifier:
    """Logistic span classifier, holding the estimated labeler ``reliabilities`` per kind and the trained ``weights``."""

    reliabilities: dict[str, dict[str, float]]
    weights: list[float]

    @classmethod
    def fit(
        cls,
        candidates: DataFrame,
        examples_per_pattern: int = 200,
        penalty: float = 2.0,
    ) -> SpanClassifier:
        """Fit the classifier on the output of ``find_candidate_spans``.

        Reliabilities are estimated from candidate counts grouped by kind and votes, a table of under 1,500 rows. The
        classifier is trained on a deterministic stratified sample of at most ``examples_per_pattern`` candidates per
        group, so that rare vote patterns are learnt as well in a large corpus as in a small one.
        """
        pattern_cols = ("kind", "votes")
        with ScratchScope():
            pattern_counts = store(candidates.groupBy(*pattern_cols).count())
            sample_hash = xxhash64("document", "start")
            presampled = candidates.join(broadcast(pattern_counts), list(pattern_cols))
            presampled = presampled.where(
                ~_is_base_kind()
                & (pmod(sample_hash, "count") < 2 * examples_per_pattern)
            )
            row_num = row_number().over(
                Window.partitionBy(*pattern_cols).orderBy(sample_hash)
            )
            sample = presampled.withColumn("turn", row_num).where(
                col("turn") <= examples_per_pattern
            )
            count_rows = sorted(pattern_counts.collect())
            examples = sorted(sample.select(*pattern_cols, "slots").collect())

        def to_column_arrays(rows: list, *widths: int) -> list[np.ndarray]:
            return [
                np.array([row[i] for row in rows], int).reshape(-1, width)
                for i, width in enumerate(widths)
            ]

        kinds, votes, counts = to_column_arrays(count_rows, 1, len(LABELERS), 1)
        label_model = LabelModel.fit(kinds.ravel(), votes, counts.ravel(), len(KINDS))
        # Initialise the weights at half the label model's log-odds, leaving the rest to be learnt from span features.
        unsupported_logit = math.log(UNSUPPORTED_LABEL / (1 - UNSUPPORTED_LABEL))
        weights = np.zeros(NUM_FEATURES)
        for kind_weights, (*labeler_logits, prior_logit) in zip(
            weights[:HASHED_FEATURE_OFFSET].reshape(len(KINDS), -1),
            label_model.log_odds() / 2,
        ):
            kind_weights[:] = [
                *np.outer(labeler_logits, [-1, 0, 1]).ravel(),
                unsupported_logit,
                prior_logit,
            ]
        if examples:
            kinds, votes, feature_indices = to_column_arrays(
                examples, 1, len(LABELERS), len(examples[0].slots)
            )
            targets = np.where(
                (votes > 0).any(axis=1),
                label_model.posterior(kinds.ravel(), votes),
                UNSUPPORTED_LABEL,
            )
            weights = fit_logistic(feature_indices, targets, weights, penalty)
        reliabilities = {
            kind.name: dict(zip(LABELERS, row))
            for kind, row in zip(KINDS, label_model.reliabilities.tolist())
        }
        return cls(reliabilities, weights.round(4).tolist())

    def probability(self, feature_indices: Column) -> Column:
        weights = from_json(lit(json.dumps(self.weights)), "array<double>")
        logit = aggregate(
            feature_indices, lit(0.0), lambda acc, index: acc + get(weights, index)
        )
        return 1 / (1 + exp(-logit))


def find_personal_data(
    docs: DataFrame, classifier: SpanClassifier | None = None, threshold: float = 0.5
) -> DataFrame:
    """Add a ``spans`` column with the PII detected in each document's full text, sorted by kind and start offset.

    Each span has a ``kind``, ``start`` and exclusive ``end`` offsets in code points, a ``base`` flag and a
    ``probability``. Base spans are the leftmost matches of email addresses, IP addresses, card numbers and
    international phone numbers that pass validation; different kinds may overlap. Spans of other kinds are included if
    they score above ``threshold`` and do not overlap a base span. If ``classifier`` is omitted, one is trained on
    ``docs``. Null or empty text has no spans, duplicate rows are counted once and get the same spans, and empty input
    yields empty output. Only candidate spans are shuffled for classification.
    """
    with ScratchScope() as scratch:
        candidates = store(find_candidate_spans(docs))
        classifier = classifier or SpanClassifier.fit(candidates)
        is_valid = col("votes")[list(LABELERS).index("regex_strict_form")] == 1
        probability = when(_is_base_kind(), is_valid.cast("double")).otherwise(
            classifier.probability(col("slots"))
        )
        scored = candidates.withColumns(
            {"base": _is_base_kind(), "probability": probability}
        )
        accepted = scored.where(
            when(_is_base_kind(), is_valid).otherwise(col("probability") > threshold)
        )

        doc_window = Window.partitionBy("document")
        prev_base_end = F.max(when(col("base"), col("end"))).over(
            doc_window.orderBy("start")
        )
        next_base_start = F.min(when(col("base"), col("start"))).over(
            doc_window.orderBy(desc("start"))
        )
        overlaps = coalesce(
            (prev_base_end > col("start")) | (next_base_start < col("end")), lit(False)
        )
        resolved = accepted.withColumn("overlaps", overlaps).where(
            "base OR NOT overlaps"
        )

        spans = sort_array(
            collect_list(struct("kind", "start", "end", "base", "probability"))
        )
        kind_names = lit([kind.name for kind in KINDS])
        named_spans = transform(
            spans, lambda span: span.withField("kind", get(kind_names, span["kind"]))
        )
        spans_by_doc = without_broadcast(
            scratch.keep(
                store(resolved.groupBy("document").agg(named_spans.alias("spans")))
            )
        )
    return join_lookup(
        docs,
        document_key(),
        spans_by_doc,
        lambda row: {"spans": coalesce(row["spans"], array().cast(SPANS_SCHEMA))},
    )


def redact(docs: DataFrame) -> DataFrame:
    """Replace each of the ``spans`` in ``text`` with a placeholder such as ``[EMAIL]``. Nested spans are skipped."""

    def to_sort_key(span: Column) -> Column:
        return struct(
            span["start"].alias("start"),
            (-span["end"]).alias("minus_end"),
            span["kind"].alias("kind"),
        )

    def replace_spans(characters: Column) -> Column:
        def slice_text(start: Column, end: Column) -> Column:
            return array_join(
                F.slice(characters, start + 1, greatest(end - start, lit(0))), ""
            )

        def append_span(acc: Column, span: Column) -> Column:
            segment = concat(
                slice_text(acc["end"], span["start"]),
                lit("["),
                upper(span["kind"]),
                lit("]"),
            )
            updated = struct(
                concat(acc["text"], segment).alias("text"),
                (-span["minus_end"]).alias("end"),
            )
            return when(-span["minus_end"] > acc["end"], updated).otherwise(acc)

        return aggregate(
            sort_array(transform("spans", to_sort_key)),
            struct(lit("").alias("text"), lit(0).alias("end")),
            append_span,
            lambda acc: concat(acc["text"], slice_text(acc["end"], size(characters))),
        )

    redacted = transform(array(split("text", "")), replace_spans)[0]
    return docs.withColumn(
        "text", when(size("spans") > 0, redacted).otherwise(col("text"))
    )


def find_candidate_spans(docs: DataFrame) -> DataFrame:
    """Return one row per match: ``document``, ``kind`` (index), ``start``, ``end``, ``votes`` and ``slots`` (feature indices)."""
    hint_cols = {
        hint: f"hint_{i}"
        for i, hint in enumerate(dict.fromkeys(kind.hint for kind in KINDS))
    }
    hint_flags = (
        col("text").rlike(hint).alias(name) for hint, name in hint_cols.items()
    )
    with_hints = docs.select(document_key().alias("document"), "text", *hint_flags)
    matches_by_kind = (
        when(col(hint_cols[kind.hint]), _matches(i, kind))
        for i, kind in enumerate(KINDS)
    )
    matches = with_hints.select(
        "document", inline(flatten(array_compact(array(*matches_by_kind))))
    )

    # The end offset is the cumulative length of the matches of that kind and the gaps preceding them.
    end = (
        F.sum("advance")
        .over(Window.partitionBy("document", "kind").orderBy("number"))
        .cast("int")
    )
    with_offsets = matches.distinct().withColumn("end", end)
    before = col("before")
    match = col("match")
    after = col("after")
    votes = (
        _by_kind(lambda kind: labeler(kind, before, match, after))
        for labeler in LABELERS.values()
    )
    with_votes = with_offsets.withColumns(
        {"start": col("end") - length(match), "votes": array(*votes)}
    )
    return with_votes.select(
        "document",
        "kind",
        "start",
        "end",
        "votes",
        _feature_indices(before, match, after).alias("slots"),
    )


def _matches(kind_index: int, kind: Kind) -> Column:
    def build_match_structs(parts: Column) -> Column:
        def to_struct(match: Column, match_index: Column) -> Column:
            gap = get(parts["gaps"], match_index)
            return struct(
                lit(kind_index).alias("kind"),
                match_index.alias("number"),
                (length(gap) + length(match)).alias("advance"),
                substring(gap, -CONTEXT_CHARS, CONTEXT_CHARS).alias("before"),
                match.alias("match"),
                substring(get(parts["gaps"], match_index + 1), 1, CONTEXT_CHARS).alias(
                    "after"
                ),
            )

        return transform(parts["matches"], to_struct)

    def add_context(matches: Column) -> Column:
        parts = struct(
            matches.alias("matches"), split("text", kind.pattern).alias("gaps")
        )
        return when(size(matches) > 0, transform(array(parts), build_match_structs)[0])

    return transform(
        array(regexp_extract_all("text", lit(kind.pattern), 0)), add_context
    )[0]


def _by_kind(build_expr: Callable[[Kind], Column]) -> Column:
    return coalesce(
        *(when(col("kind") == i, build_expr(kind)) for i, kind in enumerate(KINDS))
    )


def _is_base_kind() -> Column:
    return col("kind") < len(BASE_KINDS)


def _feature_indices(before: Column, match: Column, after: Column) -> Column:
    """Return the indices of a span's active features in the classifier's weight vector."""
    shape = match
    for pattern, symbol in ((r"\p{Ll}+", "a"), (r"\p{Lu}+", "A"), ("[0-9]+", "9")):
        shape = regexp_replace(shape, pattern, symbol)
    features = (
        substring(shape, 1, 8),
        ceil(2 * log2(length(match))),
        substring_index(match, " ", 1),
        substring_index(match, " ", -1),
        lower(regexp_extract(before, r"\p{L}*\P{L}*\z", 0)),
        lower(regexp_extract(after, r"^\P{L}*\p{L}*", 0)),
    )
    hashes = (xxhash64("kind", lit(i), feature) for i, feature in enumerate(features))
    kind_offset = col("kind") * FEATURES_PER_KIND
    return array(
        *(kind_offset + 3 * i + 1 + col("votes")[i] for i in range(len(LABELERS))),
        kind_offset + 3 * len(LABELERS) + array_contains("votes", 1).cast("int"),
        *(
            pmod(h, lit(NUM_FEATURES - HASHED_FEATURE_OFFSET)).cast("int")
            + HASHED_FEATURE_OFFSET
            for h in hashes
        ),
    )
