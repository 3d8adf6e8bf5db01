import math
from collections import Counter
from itertools import count, product

import numpy as np
import pyarrow as pa
import pytest

from tests.llm.corpora import (
    EDGE_CASE_TEXTS,
    documents,
    replace_random_words,
    collect_by_doc_id,
    prose,
)
from tests.support import collect_by_key, executed_plan
from wardrisk.llm import decontamination, wand
from wardrisk.llm.decontamination import (
    ItemIndex,
    LeakRules,
    find_leaks,
    index_items,
    split_answers,
)
from wardrisk.llm.texts import TextBatch
from wardrisk.llm.wand import InvertedIndex
from wardrisk.sources.tables import create_small_table

ITEMS_SCHEMA = "item_id long, question string, answer string"


def find_leaked_item_ids(spark, texts, items) -> list[list[int]]:
    return collect_by_doc_id(
        find_leaks(
            documents(spark, texts), create_small_table(spark, items, ITEMS_SCHEMA)
        ),
        "leaks.item_id",
    )


def contains_item(text: str, question: str, answer: str) -> bool:
    fields = [field.split() for field in (question, answer) if field]
    match_counts = []
    for field in fields:
        ngram_size = min(3, len(field))
        starts = [
            i
            for i in range(len(field) - ngram_size + 1)
            if f" {' '.join(field[i : i + ngram_size])} " in f" {text} "
        ]
        match_counts.append(
            len({start + offset for start in starts for offset in range(ngram_size)})
        )
    has_min_matches = sum(match_counts) >= min(8, sum(map(len, fields)))
    return has_min_matches and any(
        2 * n_words >= len(field) for n_words, field in zip(match_counts, fields)
    )


def brute_force_leaks(text: str, items) -> list[int]:
    words, leaked_ids = text.split(), []
    for item_id, *fields in items:
        stride = next(
            64 * 4**power
            for power in count()
            if 64 * 4**power >= len(" ".join(fields).split())
        )
        passages = (
            " ".join(words[start : start + 2 * stride])
            for start in range(0, len(words), stride)
        )
        leaked_ids += [item_id] * any(
            contains_item(passage, *fields) for passage in passages
        )
    return leaked_ids


@pytest.mark.parametrize("threshold", [1, 200, 600, 900])
def test_block_max_wand_matches_exhaustive_scoring(monkeypatch, threshold):
    monkeypatch.setattr(wand, "BLOCK_POSTINGS", 3)
    rng = np.random.default_rng(0)
    entry_term_mask = rng.random((300, 800)) < 2 / np.arange(2, 802)
    weights = (
        entry_term_mask
        * rng.uniform(0.5, 1, entry_term_mask.shape)
        * np.log(np.arange(2, 802))
    )
    weights = np.ceil(1000 * weights / weights.sum(axis=1, keepdims=True)).astype(int)
    entries, terms = np.nonzero(weights)
    index = InvertedIndex(terms, entries, weights[entries, terms])
    query_term_mask = entry_term_mask & (rng.random(entry_term_mask.shape) < 0.8) | (
        rng.random(entry_term_mask.shape) < 0.03
    )
    queries, terms = np.nonzero(query_term_mask & entry_term_mask.any(axis=0))
    hits = [
        row
        for batch in index.retrieve(queries, index.look_up(terms), threshold)
        for row in zip(*batch)
    ]
    scores = query_term_mask @ weights.T
    assert len(hits) > 30 and sorted(hits) == [
        (*pair, scores[*pair]) for pair in np.argwhere(scores >= threshold)
    ]


def test_skips_blocks_of_low_weight_postings():
    weights = np.where(np.arange(3200) == 3000, 10, 1)
    index = InvertedIndex(np.zeros(3200, int), np.arange(3200), weights)
    steps = list(index.retrieve(np.array([0]), np.array([0]), 10))
    assert [entry for _, entries, _ in steps for entry in entries] == [3000]
    assert len(steps) < 3200 / wand.BLOCK_POSTINGS + wand.BLOCK_POSTINGS


def test_weights_are_bm25_and_threshold_is_minimum_leak_score(spark):
    texts = ["a a b c", "a b d d d e", "a f g h i"]
    items_df = create_small_table(
        spark, [(i, text, None) for i, text in enumerate(texts)], ITEMS_SCHEMA
    )
    indexed_df = index_items(items_df, LeakRules(term_words=1, min_matched_words=3))
    for item_id, (entry,) in collect_by_key(indexed_df, "item_id", "entries").items():
        counts, scores = Counter(texts[item_id].split()), {}
        for word, term_freq in counts.items():
            doc_freq = sum(word in text for text in texts)
            idf = math.log(1 + (3 - doc_freq + 0.5) / (doc_freq + 0.5))
            scores[word] = (
                idf
                * term_freq
                * 2.2
                / (term_freq + 1.2 * (0.25 + 0.75 * counts.total() / 5))
            )
        assert sorted(posting.weight for posting in entry.postings) == pytest.approx(
            sorted(scores.values())
        )
        sorted_weights = sorted(
            scores[word] / counts[word] for word in counts.elements()
        )
        assert entry.threshold == pytest.approx(sum(sorted_weights[:3]))


@pytest.mark.parametrize("term_words", [1, 2, 3])
def test_matches_brute_force_on_random_text_with_small_vocabulary(spark, term_words):
    rng = np.random.default_rng(0)

    def random_text(length: int) -> str:
        return " ".join(rng.choice(list("aaabbcdefgh"), length))

    item_lengths = [
        *product([0, 1, 2, 3, 4, 5, 7, 12, 20], repeat=2),
        (70, 2),
        (50, 30),
    ]
    items = [
        (i, random_text(question_len), random_text(answer_len))
        for i, (question_len, answer_len) in enumerate(item_lengths)
    ]
    texts = [random_text(length) for length in range(0, 600, 9)]
    result_df = find_leaks(
        documents(spark, texts),
        create_small_table(spark, items, ITEMS_SCHEMA),
        LeakRules(term_words=term_words),
    )
    expected = [brute_force_leaks(text, items) for text in texts]
    assert 0.2 < sum(map(len, expected)) / len(texts) / len(items) < 0.8
    assert [
        sorted(leak_ids + short_ids)
        for leak_ids, short_ids in collect_by_doc_id(
            result_df, "leaks.item_id", "short_items"
        )
    ] == expected


def test_verifies_only_retrieved_candidates_and_unrelated_items_add_no_work(
    spark, monkeypatch
):
    related = [(i, prose(i, 20), prose(-i, 9)) for i in range(1, 20)]
    unrelated = [(i, f"q{i} " * 20, f"a{i} " * 9) for i in range(20, 5000)]
    texts = TextBatch.of(
        pa.array([f"{prose(100, 70)} {question}" for _, question, _ in related])
    )
    original_retrieve = InvertedIndex.retrieve
    cursor_counts = []
    monkeypatch.setattr(
        InvertedIndex,
        "retrieve",
        lambda *args: cursor_counts.append(len(args[1])) or original_retrieve(*args),
    )
    for items in (related, related + unrelated):
        index = ItemIndex(
            index_items(
                create_small_table(spark, items, ITEMS_SCHEMA), LeakRules()
            ).toArrow(),
            LeakRules(),
        )
        assert index.search(texts).flatten().field("item_id").to_pylist() == list(
            range(1, 20)
        )
    assert cursor_counts == [19 * 19] * 2
    monkeypatch.setattr(InvertedIndex, "retrieve", lambda *args: [])
    assert not len(index.search(texts).flatten())


def test_verifies_question_and_answer_overlap(spark):
    question, answer = prose(1, 24), prose(2, 6)
    variants = [
        f"{question} {answer}",
        f"“{question.upper().replace(' ', ',\n')}”—{answer}!",
        question,
        f"{replace_random_words(question, 0, 2)} {answer}",
        " ".join(sorted(f"{question} {answer}".split())),
        answer,
    ]
    docs = documents(
        spark, [f"{prose(3, 50)} {variant} {prose(4, 50)}" for variant in variants]
    )
    result_df = find_leaks(
        docs, create_small_table(spark, [(7, question, answer)], ITEMS_SCHEMA)
    )
    assert collect_by_doc_id(result_df, "contaminated") == [True] * 4 + [False] * 2
    overlaps = [
        (leak.question_overlap, leak.answer_overlap)
        for (leak,) in collect_by_doc_id(result_df, "leaks")[:4]
    ]
    assert overlaps[:3] == [(1, 1), (1, 1), (1, 0)] and 0.7 < overlaps[3][0] < 1
    assert "Exchange" not in executed_plan(result_df)


@pytest.mark.parametrize("shard_words", [10**6, 400])
def test_finds_items_of_any_length_at_any_offset(spark, monkeypatch, shard_words):
    monkeypatch.setattr(decontamination, "SHARD_WORDS", shard_words)
    items = [
        (length, prose(length, length), None)
        for length in (4, 9, 31, 63, 64, 65, 257, 700)
    ]
    cases = [(item, offset) for item in items for offset in (0, 1, 63, 64, 65, 127)]
    texts = [
        f"{prose(1000, offset)} {text} {prose(1001, offset % 2)}"
        for (_, text, _), offset in cases
    ]
    texts += [
        " ".join(text for _, text, _ in items),
        f"{prose(1002, 200_000)} {items[1][1]}",
        prose(1003, 500),
    ]
    expected = [[item[0]] for item, _ in cases] + [[item[0] for item in items], [9], []]
    assert find_leaked_item_ids(spark, texts, items) == expected


def test_matches_do_not_cross_document_boundaries(spark):
    item_words = prose(1, 30).split()
    items = [(1, " ".join(item_words), "")]
    assert (
        find_leaked_item_ids(
            spark, [" ".join(item_words[:14]), " ".join(item_words[14:28])] * 20, items
        )
        == [[]] * 40
    )
    halves_df = documents(
        spark, [" ".join(item_words[:15]), " ".join(item_words[15:])] * 20
    )
    assert (
        collect_by_doc_id(
            find_leaks(halves_df, create_small_table(spark, items, ITEMS_SCHEMA)),
            "leaks.question_overlap",
        )
        == [[0.5]] * 40
    )


def test_matches_brute_force_on_partial_quotes(spark):
    item_lengths = [
        (13, 18),
        (8, 24),
        (40, 8),
        (40, 0),
        (0, 16),
        (100, 30),
        (20, 1),
        (20, 2),
        (2, 2),
    ]
    items = [
        (i, prose(i, question_len), prose(100 + i, answer_len))
        for i, (question_len, answer_len) in enumerate(item_lengths)
    ]
    quotes = []
    for _, question, answer in items:
        words = f"{question} {answer}".split()
        quotes += [
            question,
            answer,
            " ".join(word if i % 6 < 3 else "gap" for i, word in enumerate(words)),
        ]
        quotes += [
            " ".join(words[i : i + size])
            for size in (7, 8, 19, 20, 50)
            for i in range(0, len(words), 3)
        ]
    texts = [
        f"{prose(1000, i % 70)} {quote} {prose(1001, i % 3 * 40)}"
        for i, quote in enumerate(quotes)
    ]
    expected = [
        [item_id for item_id, *fields in items if contains_item(text, *fields)]
        for text in texts
    ]
    assert 100 < sum(map(bool, expected)) < len(texts) - 100
    assert find_leaked_item_ids(spark, texts, items) == expected


def test_finds_quote_of_lowest_weight_terms_with_low_score(spark):
    common_prefix = prose(0, 10)
    items = [(0, f"{common_prefix} {prose(1, 10)}", prose(2, 20))]
    items += [(i, f"{common_prefix} {prose(i, 20)}", None) for i in range(3, 50)]
    ((leak,),) = collect_by_doc_id(
        find_leaks(
            documents(spark, [common_prefix]),
            create_small_table(spark, items, ITEMS_SCHEMA),
        ),
        "leaks",
    )
    assert (leak.item_id, leak.question_overlap, leak.answer_overlap) == (
        0,
        0.5,
        0,
    ) and 0 < leak.score < 0.01


def test_finds_item_in_cjk_text_without_spaces(spark):
    ideographs = "".join(
        map(chr, np.random.default_rng(0).integers(0x4E00, 0xA000, 400))
    )
    item = f"{ideographs[:12]}のは12か{ideographs[12:24]}"
    texts = [
        f"{ideographs[100:200]}{variant}{ideographs[200:]}"
        for variant in (item, f"{item[:9]}、{item[9:]}。", "")
    ]
    assert find_leaked_item_ids(spark, texts, [(1, item, None)]) == [[1], [1], []]


def test_handles_duplicate_null_empty_and_short_items(spark):
    text = prose(1, 20)
    items = [
        (1, None, text),
        (1, None, text),
        (None, text, None),
        (2, None, None),
        (3, "", "?!"),
        (4, "one", None),
    ]
    assert find_leaked_item_ids(spark, [text, *EDGE_CASE_TEXTS], items) == [
        [1, None]
    ] + [[]] * len(EDGE_CASE_TEXTS)
    assert find_leaked_item_ids(spark, [text], []) == [[]]
    result_df = find_leaks(
        documents(spark, [text, "Just ONE."]),
        create_small_table(spark, items, ITEMS_SCHEMA),
    )
    assert collect_by_doc_id(result_df, "contaminated", "short_items") == [
        (True, []),
        (False, [4]),
    ]


def test_split_answers_uses_last_sentence_or_line_as_answer(spark):
    texts = ["Sum 1.5 and 2. What is it? 3.5.\n", "Pick one\nB", "No answer. ", None]
    expected = [
        ("Sum 1.5 and 2. What is it? ", "3.5.\n"),
        ("Pick one\n", "B"),
        ("No answer. ", None),
        (None, None),
    ]
    assert (
        collect_by_doc_id(split_answers(documents(spark, texts)), "question", "answer")
        == expected
    )
