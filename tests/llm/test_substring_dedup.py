import random
from itertools import groupby

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given
from hypothesis import strategies as st

from tests.llm.corpora import EDGE_CASE_TEXTS, documents, collect_by_doc_id, prose
from wardrisk.llm.substring_dedup import (
    GEAR_TABLE,
    chunk_documents,
    chunk_texts,
    dedup_substrings,
    gear_hashes,
)
from wardrisk.llm.texts import TextBatch


def split_into_chunks(*texts: str | None, radius: int = 20) -> list[bytes]:
    batch = TextBatch.of(pa.array(texts, pa.string()))
    return batch.cut_out(*chunk_texts(batch, radius)[:2])


def reference_substring_dedup(texts: list[str | None]) -> list[str | None]:
    seen, results = set(), []
    for text in texts:
        flagged_chunks = []
        for chunk in split_into_chunks(text):
            flagged_chunks.append((chunk in seen, chunk))
            seen.add(chunk)
        runs = [
            (is_duplicate, b"".join(chunk for _, chunk in run))
            for is_duplicate, run in groupby(flagged_chunks, lambda pair: pair[0])
        ]
        results.append(
            text
            and b"".join(
                run for is_duplicate, run in runs if not is_duplicate or len(run) < 96
            ).decode()
        )
    return results


def word_windows(text: str) -> set[tuple[str, ...]]:
    words = text.split()
    return {tuple(words[start : start + 51]) for start in range(len(words) - 50)}


@given(st.binary(max_size=100))
def test_gear_hashes_match_sequential_rolling_hash(data):
    state, expected = 0, []
    for byte in data:
        state = (2 * state + int(GEAR_TABLE[byte])) % 2**16
        expected.append(state)
    assert gear_hashes(np.frombuffer(data, np.uint8)).tolist() == expected


@given(
    st.lists(st.none() | st.text(max_size=200), min_size=1, max_size=4),
    st.integers(1, 24),
)
def test_chunks_respect_character_boundaries_and_are_independent_of_batch(
    texts, radius
):
    batch_chunks = split_into_chunks(*texts, radius=radius)
    assert batch_chunks == [
        chunk for text in texts for chunk in split_into_chunks(text, radius=radius)
    ]
    assert "".join(chunk.decode() for chunk in batch_chunks) == "".join(
        filter(None, texts)
    )


def test_insertion_changes_only_nearby_chunks():
    cjk_text = "".join(
        map(chr, random.Random(0).choices(range(0x4E00, 0x5E00), k=4000))
    )
    for text in (prose(0, 2000), cjk_text):
        assert len(split_into_chunks(text)) > 200
        assert (
            len(
                set(split_into_chunks(text[:1000] + "inserted" + text[1000:]))
                - set(split_into_chunks(text))
            )
            <= 4
        )


def test_dedup_substrings_matches_sequential_reference(spark):
    rng = random.Random(0)
    passages = [prose(-seed, 10 * seed) for seed in range(1, 12)]
    texts = [
        " ".join(rng.choice([*passages, prose(100 + seed, 30)]) for _ in range(4))
        for seed in range(60)
    ]
    texts += EDGE_CASE_TEXTS * 2 + [prose(99, 150_000)] * 2 + ["a" * 10**6] * 2
    actual = collect_by_doc_id(
        dedup_substrings(documents(spark, texts)),
        "text",
        "removed_spans",
        "removed_chars",
    )
    assert [row[0] for row in actual] == reference_substring_dedup(texts)
    for text, (deduped_text, spans, removed_chars) in zip(texts, actual):
        assert removed_chars == len(text or "") - len(deduped_text or "")
        for start, end in reversed(spans):
            text = text[:start] + text[end:]
        assert text == deduped_text


def test_detects_all_duplicate_passages_over_fifty_words_and_keeps_first_occurrence(
    spark,
):
    texts = [
        f"{prose(1000 + doc_id, doc_id % 37)} {prose(doc_id % 300, 51)} {prose(2000 + doc_id, 20)}"
        for doc_id in range(600)
    ]
    removed_chars = collect_by_doc_id(
        dedup_substrings(documents(spark, texts)), "removed_chars"
    )
    assert max(removed_chars[:300]) == 0 and min(removed_chars[300:]) > 100


@pytest.mark.parametrize("lengths", [(60, 90), (90, 60), (60, 51)])
def test_removes_duplicate_windows_across_periodic_runs_of_different_lengths(
    spark, lengths
):
    phrases = ["a", "of", "the", "漢字", "again and again", "nineteen-byte-words"]
    runs = [f"{phrase} " * n_repeats for phrase in phrases for n_repeats in lengths]
    texts = [
        f"{prose(doc_id, 10)} {run}{prose(100 + doc_id, 10)}"
        for doc_id, run in enumerate(runs)
    ]
    deduped_texts = collect_by_doc_id(dedup_substrings(documents(spark, texts)), "text")
    for earlier, later, deduped_text in zip(
        texts[::2], texts[1::2], deduped_texts[1::2]
    ):
        assert word_windows(earlier) & word_windows(later)
        assert not word_windows(earlier) & word_windows(deduped_text)
    for doc_id, deduped_text in enumerate(deduped_texts):
        assert deduped_text.startswith(
            f"{prose(doc_id, 10)} "
        ) and deduped_text.endswith(f" {prose(100 + doc_id, 10)}")
    assert all(
        f" {phrase} " in deduped_text
        for phrase, deduped_text in zip(phrases, deduped_texts[::2])
    )


def test_long_periodic_run_produces_few_chunk_rows(spark):
    lengths = [
        row.length
        for row in chunk_documents(documents(spark, ["ab " * 100_000]), 20).collect()
    ]
    assert len(lengths) < 10 and sum(lengths) == 300_000
