import random
from collections import Counter
from os.path import commonprefix

import numpy as np
from hypothesis import given
from hypothesis import strategies as st

from tests.llm.corpora import (
    EDGE_CASE_TEXTS,
    documents,
    collect_by_doc_id,
    prose,
    words,
)
from tests.support import executed_plan
from wardrisk.llm import ragged
from wardrisk.llm.quality import QualityRules, judge_quality
from wardrisk.llm.suffix_arrays import find_maximal_repeats


def count_repeated_positions(tokens: list[str], length: int) -> int:
    ngrams = [
        tuple(tokens[start : start + length])
        for start in range(len(tokens) - length + 1)
    ]
    counts = Counter(ngrams)
    return len(
        {
            start + offset
            for start, ngram in enumerate(ngrams)
            if counts[ngram] > 1
            for offset in range(length)
        }
    )


@given(st.lists(st.lists(st.integers(0, 2), max_size=40), min_size=1, max_size=4))
def test_maximal_repeats_match_brute_force(sequences):
    bounds, spans = (
        ragged.lengths_to_bounds([len(sequence) for sequence in sequences]),
        set(),
    )
    for offset, sequence in zip(bounds, sequences):
        for i in range(len(sequence)):
            lcp_lengths = [
                len(commonprefix([sequence[i:], sequence[j:]]))
                for j in range(len(sequence))
                if j != i
            ]
            spans |= {
                (offset + i, offset + i + length) for length in lcp_lengths if length
            }
    maximal_spans = [
        span
        for span in spans
        if not any(a <= span[0] and span[1] <= b for a, b in spans - {span})
    ]
    starts, lengths = find_maximal_repeats(
        np.array(sum(sequences, []), np.uint64), bounds
    )
    assert list(zip(starts, starts + lengths)) == sorted(maximal_spans)


def test_quality_metrics_match_brute_force(spark):
    rng, fragments = random.Random(0), [
        "a",
        "b",
        "B",
        "é#",
        "a b a b",
        "<😀>",
        "\n",
        "\n\n",
        "\r\n",
    ]
    texts = [
        " ".join(rng.choices(fragments, k=length)) for length in range(120)
    ] + EDGE_CASE_TEXTS

    def compute_expected_metrics(text: str) -> tuple:
        tokens = words(text)
        lines = [line for line in text.split("\n") if words(line)]
        longest_repeat = max(
            (
                length
                for length in range(1, len(tokens))
                if count_repeated_positions(tokens, length)
            ),
            default=0,
        )
        counts = (
            len(tokens),
            len("".join(tokens)),
            sum(map(text.count, "#<>")),
            len(lines) - len(set(lines)),
        )
        return (
            *counts,
            count_repeated_positions(tokens, 3),
            count_repeated_positions(tokens, 8),
            longest_repeat,
        )

    quality_df = judge_quality(documents(spark, texts))
    assert collect_by_doc_id(quality_df, *quality_df.columns[2:9]) == [
        compute_expected_metrics(text or "") for text in texts
    ]
    plan = executed_plan(quality_df.where("kept").select("text"))
    assert "Exchange" not in plan and plan.count("ArrowEvalPython") == 1


def test_quality_thresholds_are_inclusive(spark):
    def make_repetitive_text(length: int, times: int = 1) -> str:
        passages = [prose(seed, length) for seed in range(times)] * 2
        text = " ".join(f"{passage} only{i}" for i, passage in enumerate(passages))
        return f"{text} {prose(99, 100 - len(words(text)))}"

    cases = {
        prose(0, 50): (False, True),
        prose(0, 49): (True, False),
        make_repetitive_text(5, times=5): (False, True),
        make_repetitive_text(3, times=9): (True, False),
        make_repetitive_text(10, times=2): (False, True),
        make_repetitive_text(11, times=2): (False, False),
        make_repetitive_text(15): (False, True),
        make_repetitive_text(16): (False, False),
        None: (True, False),
    }
    quality_df = judge_quality(
        documents(spark, cases), QualityRules(max_longest_repeat=15)
    )
    assert collect_by_doc_id(quality_df, "base_failed", "kept") == list(cases.values())


def test_handles_very_long_texts(spark):
    texts = [
        "spam " * 300_000,
        f"{prose(1, 20)} {prose(2, 300_000)} {prose(1, 20)}",
        "x" * 2_000_000,
    ]
    actual = collect_by_doc_id(
        judge_quality(documents(spark, texts)),
        "n_covered_words",
        "longest_repeat",
        "kept",
    )
    assert actual == [(300_000, 299_999, False), (40, 20, True), (0, 0, False)]
