import random

import pytest

from tests.llm.corpora import (
    EDGE_CASE_TEXTS,
    documents,
    collect_by_doc_id,
    prose,
    words,
)
from wardrisk.llm.line_dedup import dedup_lines


def within_edit_distance(left: str, right: str, max_edits: int) -> bool:
    if left == right or max_edits == 0 or abs(len(left) - len(right)) > max_edits:
        return left == right
    prefix_len = next(
        (i for i, (a, b) in enumerate(zip(left, right)) if a != b),
        min(len(left), len(right)),
    )
    return any(
        within_edit_distance(
            left[prefix_len + a :], right[prefix_len + b :], max_edits - 1
        )
        for a, b in ((1, 1), (1, 0), (0, 1))
    )


def brute_force_line_dedup(texts: list[str | None], max_edits: int) -> list[tuple]:
    seen_lines, results = [], []
    for text in texts:
        lines, removed = [] if text is None else text.split("\n"), []
        for line_idx, line in enumerate(lines):
            if words(line):
                removed += [line_idx] * any(
                    within_edit_distance(line, other, max_edits) for other in seen_lines
                )
                seen_lines.append(line)
        deduped_text = "\n".join(
            line for line_idx, line in enumerate(lines) if line_idx not in removed
        )
        results.append((None if text is None else deduped_text, len(lines), removed))
    return results


def apply_random_edits(line: str, rng: random.Random, n_edits: int) -> str:
    for _ in range(n_edits):
        pos = rng.choice(
            [
                0,
                len(line) - 1,
                len(line),
                rng.randint(0, len(line)),
                rng.randint(0, len(line)),
            ]
        )
        line = (
            line[:pos]
            + rng.choice(["", "a", "é", "😀"])
            + line[pos + rng.randint(0, 1) :]
        )
    return line


@pytest.mark.parametrize(
    ("edits", "lengths"),
    [(0, range(1, 30)), (1, [*range(1, 70), 255, 256, 700]), (2, range(1, 20))],
)
def test_matches_brute_force_pairwise_comparison(spark, edits, lengths):
    rng = random.Random(edits)
    base_lines = [
        "".join(rng.choices("abé😀 ", k=length)) for length in lengths for _ in range(2)
    ]
    lines = [
        apply_random_edits(base_line, rng, n_edits)
        for base_line in base_lines
        for n_edits in (0, 1, 1, 1, 2, 3)
    ]
    rng.shuffle(lines)
    texts = [
        "\n".join(lines[i : i + 7]) for i in range(0, len(lines), 7)
    ] + EDGE_CASE_TEXTS * 2
    result_df = dedup_lines(documents(spark, texts), edits)
    assert collect_by_doc_id(
        result_df, "text", "n_lines", "removed_lines"
    ) == brute_force_line_dedup(texts, edits)


def test_removes_near_duplicates_of_already_removed_lines(spark):
    result_df = dedup_lines(documents(spark, ["cart\n\ncare", "core\n\nacrt"]))
    assert collect_by_doc_id(result_df, "text") == ["cart\n", "\nacrt"]


def test_detects_single_edit_anywhere_in_very_long_line(spark):
    line = prose(1, 40_000)
    texts = [
        line,
        line[:-1],
        "x" + line,
        line[:150_000] + "#" + line[150_001:],
        "#" + line[1:-1] + "#",
    ]
    assert collect_by_doc_id(dedup_lines(documents(spark, texts)), "removed_lines") == [
        [],
        [0],
        [0],
        [0],
        [],
    ]


def test_keeps_only_first_of_many_lines_differing_at_one_position(spark):
    texts = [
        f"This is visitor number {chr(0x4E00 + i)} of the site today"
        for i in range(3000)
    ]
    assert (
        collect_by_doc_id(dedup_lines(documents(spark, texts)), "text")
        == texts[:1] + [""] * 2999
    )
