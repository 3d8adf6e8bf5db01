"""Tests for PII detection and redaction. All names, addresses, numbers and credentials are synthetic."""

import hashlib
import random
import re
from itertools import product

import numpy as np
import pytest

from tests.llm.corpora import EDGE_CASE_TEXTS, documents, collect_by_doc_id, prose
from wardrisk.llm.frames import read_table, store
from wardrisk.llm.pii import (
    SpanClassifier,
    find_personal_data,
    find_candidate_spans,
    redact,
)
from wardrisk.llm.pii_labelers import GIVEN_NAMES
from wardrisk.llm.queries import pii_report
from wardrisk.llm.weak_supervision import LabelModel, fit_logistic


def extract_digits(match: str) -> list[int]:
    return [int(digit) for digit in re.findall("[0-9]", match)]


def passes_luhn(match: str) -> bool:
    return (
        sum(
            sum(divmod(digit * (1 + i % 2), 10))
            for i, digit in enumerate(extract_digits(match)[::-1])
        )
        % 10
        == 0
    )


BASE_DETECTORS = {
    "email": (r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+", lambda match: True),
    "ip": (
        r"[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)",
        lambda match: max(map(int, match.split("."))) <= 255,
    ),
    "card": (
        r"[0-9]([\x20-]?[0-9])+",
        lambda match: 16 <= len(extract_digits(match)) <= 19 and passes_luhn(match),
    ),
    "phone": (
        r"\+[0-9][\x20().0-9-]+[0-9]",
        lambda match: 8 <= len(extract_digits(match)) <= 15,
    ),
}


def base_spans(text: str | None) -> list[tuple]:
    matches = [
        (kind, match)
        for kind, (pattern, _) in BASE_DETECTORS.items()
        for match in re.finditer(pattern, text or "")
    ]
    return [
        (kind, *match.span())
        for kind, match in matches
        if BASE_DETECTORS[kind][1](match[0])
    ]


def make_labelled_texts(seed: int, count: int) -> list[tuple[str, list[tuple]]]:
    """Generate (text, PII spans) pairs with one candidate span per text; negative examples have no PII spans."""
    rng = random.Random(seed)

    def sample_candidate() -> tuple[str, str, str | None]:
        word = prose(rng.random(), 1).title()
        given_name = rng.choice(["Maria", "Klaus", "Priya", "James"])
        area = rng.randint(200, 665)
        line = rng.randint(1000, 9999)
        key = rng.randbytes(12).hex()
        return rng.choice(
            [
                (
                    rng.choice(["Dr. ", "signed by ", "Dear ", "with "]),
                    f"{given_name} {word}",
                    "name",
                ),
                (
                    "at the ",
                    f"{word} {rng.choice(['University', 'Company', 'River'])}",
                    None,
                ),
                (rng.choice(["call ", "fax: "]), f"({area}) 555-{line}", "local_phone"),
                ("serial ", f"1{area % 100:02}-055-{line}", None),
                ("SSN ", f"{area}-45-{line}", "national_id"),
                ("invoice ", f"900-45-{line}", None),
                (rng.choice(["password=", 'token = "']), key, "secret"),
                ("commit ", key, None),
                ("lives at ", f"{area} {word} Street", "address"),
                ("IBAN ", "GB82 WEST 1234 5698 7654 32", "account"),
                ("mail ", f"{word[:2].encode().hex()}@post.invalid", "email"),
            ]
        )

    cases = [
        (f"{prose(rng.random(), 12)} {cue}", span, kind)
        for cue, span, kind in (sample_candidate() for _ in range(count))
    ]
    return [
        (
            f"{prefix}{span} {prose(rng.random(), 5)}",
            [(kind, len(prefix), len(prefix + span))] * bool(kind),
        )
        for prefix, span, kind in cases
    ]


def test_base_spans_match_reference_regexes(spark):
    rng = random.Random(0)
    fragments = [
        "a",
        "x@y.z",
        "@",
        ".",
        "-",
        "_",
        " ",
        "+",
        "+1",
        "(",
        "0",
        "25",
        "256",
        "0255",
        "1.2.",
        "1.2.3.4",
    ]
    fragments += [
        "😀",
        "\n",
        "4111 1111 1111 1111",
        "4111-1111-1111-1112",
        "0000",
        "+44 20 7946",
    ]
    texts = [
        "".join(rng.choices(fragments, k=rng.randint(1, 25))) for _ in range(1500)
    ] + EDGE_CASE_TEXTS
    spans_by_doc = collect_by_doc_id(
        find_personal_data(documents(spark, texts)), "spans"
    )
    assert [
        [span[:3] for span in spans if span.base] for spans in spans_by_doc
    ] == list(map(base_spans, texts))
    assert {span.kind for spans in spans_by_doc for span in spans} >= set(
        BASE_DETECTORS
    )


def test_long_runs_avoid_quadratic_time_and_stack_overflow(spark):
    runs = [
        "a" * 300_000 + "@",
        "1" * 300_000,
        "1 " * 150_000,
        "+1" * 150_000,
        "Ab " * 3000,
        "a1" * 150_000,
    ]
    texts = [f"{run}; x@y.z" for run in runs] + [
        "x@y" + ".z" * 100_000,
        "1.1.1.1, " * 20_000,
    ]
    spans_by_doc = collect_by_doc_id(
        find_personal_data(documents(spark, texts)), "spans"
    )
    assert [sum(span.base for span in spans) for spans in spans_by_doc] == [1] * 7 + [
        20_000
    ]


def test_expectation_maximisation_recovers_reliabilities_for_each_kind():
    rng = np.random.default_rng(0)
    reliabilities = np.array([[0.95, 0.85, 0.75, 0.71], [0.71, 0.75, 0.97, 0.8]])
    kinds = rng.integers(2, size=100_000)
    true_labels = np.where(rng.random(len(kinds)) < np.array([0.45, 0.7])[kinds], 1, -1)
    votes = true_labels[:, None] * np.where(
        rng.random((len(kinds), 4)) < reliabilities[kinds], 1, -1
    )
    votes *= rng.random(votes.shape) < 0.7
    patterns, counts = np.unique(
        np.column_stack([kinds, votes]), axis=0, return_counts=True
    )
    model = LabelModel.fit(patterns[:, 0], patterns[:, 1:], counts, n_kinds=2)
    assert model.reliabilities == pytest.approx(reliabilities, abs=0.015)
    assert model.prevalences == pytest.approx([0.45, 0.7], abs=0.015)
    majority_vote_accuracy = np.mean((votes.sum(axis=1) > 0) == (true_labels > 0))
    assert (
        np.mean((model.posterior(kinds, votes) > 0.5) == (true_labels > 0))
        > majority_vote_accuracy + 0.03
    )


def test_logistic_regression_fits_soft_targets():
    feature_indices = np.array([[0, 1]] * 500 + [[0, 2]] * 500)
    targets = np.repeat([0.9, 0.2], 500)
    weights = fit_logistic(feature_indices, targets, [0, 0, 0, 5.0], penalty=0.01)
    assert 1 / (1 + np.exp(-weights[0] - weights[1:3])) == pytest.approx(
        [0.9, 0.2], abs=0.001
    )
    assert weights[3] == 5


def test_precision_and_recall_on_held_out_texts(spark):
    train_df = documents(spark, [text for text, _ in make_labelled_texts(0, 1500)])
    classifier = SpanClassifier.fit(store(find_candidate_spans(train_df)))
    texts, true_spans = zip(*make_labelled_texts(1, 600))
    spans_by_doc = collect_by_doc_id(
        find_personal_data(documents(spark, texts), classifier), "spans"
    )
    predicted = {
        (doc_id, *span[:3])
        for doc_id, spans in enumerate(spans_by_doc)
        for span in spans
    }
    expected = {
        (doc_id, *span) for doc_id, spans in enumerate(true_spans) for span in spans
    }
    assert len(predicted & expected) >= 0.95 * max(len(predicted), len(expected))


def test_context_cues_detect_names_absent_from_gazetteer_and_training_data(
    spark, data_dir
):
    classifier = SpanClassifier.fit(
        store(find_candidate_spans(read_table(spark, data_dir, "documents")))
    )
    names = [
        "Kevin Brown",
        "Oluwaseun Adeyemi",
        "Hiroshi Tanaka",
        "Craig McDonald",
        "Siobhán O'Connor",
        "Ji-woo Park",
    ]
    names += [
        "Ruth Lloyd-Jones",
        "Ines van der Berg",
        "Dmitri A. Volkov",
        "Nguyen Thi Lan",
        "Łukasz D’Angelo",
    ]
    assert not set(" ".join(names).split()) & set(GIVEN_NAMES)
    cues = [
        "Dear ",
        "Patient name: ",
        "Dr. ",
        "signed by ",
        "Mr. ",
        "Hello, ",
        "My name is ",
        "Regards,\n",
        "To: ",
    ]
    cases = [
        *product(cues, names),
        *product(["Mrs ", "Dear Dr. ", "Ask Prof. "], ["Okafor", "O'Neill", "MacLeod"]),
    ]
    negatives = [
        "Dear Valued Customer",
        "the patient flew to New York",
        "File name: Annual Report",
        "Dr. who",
    ]
    negatives += [
        "signed by Acme Corporation",
        "The Blue River",
        "Dear Sir",
        "Machine Learning",
        "Contact Support",
    ]
    texts = [
        f"{prose(1, 5)}. {cue}{name}'s {prose(2, 5)}" for cue, name in cases
    ] + negatives
    spans_by_doc = collect_by_doc_id(
        find_personal_data(documents(spark, texts), classifier), "spans"
    )
    span_texts = [
        [text[span.start : span.end] for span in spans]
        for text, spans in zip(texts, spans_by_doc)
    ]
    assert span_texts == [[name] for _, name in cases] + [[]] * len(negatives)


def test_redact_replaces_spans_with_placeholders(spark):
    texts = [
        "😀 mail a@b.co or call +1 (212) 555-0100.",
        "Dr. Maria Lopez, 8.8.8.8@dns.org",
        "nothing here",
        "",
        None,
    ]
    expected = [
        "😀 mail [EMAIL] or call [PHONE].",
        "Dr. [NAME], [EMAIL]",
        "nothing here",
        "",
        None,
    ]
    assert (
        collect_by_doc_id(redact(find_personal_data(documents(spark, texts))), "text")
        == expected
    )


def test_pii_report_counts_and_hashes_base_spans(spark, data_dir):
    columns = (
        "n_email",
        "n_ip",
        "n_card",
        "n_phone",
        "base_sha256",
        "spans",
        "n_spans",
        "has_personal_data",
    )
    texts = collect_by_doc_id(read_table(spark, data_dir, "documents"), "text")
    report = collect_by_doc_id(pii_report(spark, data_dir), *columns)
    for text, (*counts, digest, spans, n_spans, has_personal_data) in zip(
        texts, report
    ):
        assert (2 * n_spans, has_personal_data) == (spans.count(":"), bool(spans))
        serialized_spans = ",".join(
            f"{kind}:{start}:{end}" for kind, start, end in base_spans(text)
        )
        assert counts == [serialized_spans.count(kind) for kind in BASE_DETECTORS]
        assert digest == hashlib.sha256(
            serialized_spans.encode()
        ).hexdigest() and spans.startswith(serialized_spans)
        assert spans.count("secret") == len(
            re.findall("password=|token = ", text, re.IGNORECASE)
        )
        assert not spans or re.search("[0-9@]", text)
