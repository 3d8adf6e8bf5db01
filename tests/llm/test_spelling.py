import random
from collections import Counter, defaultdict
from itertools import combinations, permutations

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql.functions import lit

from tests.llm.corpora import EDGE_CASE_TEXTS, documents
from tests.support import (
    LARGE_DATA_CONF,
    collect_by_key,
    list_scratch_dirs,
    sql_settings,
)
from wardrisk.llm import spelling
from wardrisk.llm.count_trie import CountTrie, EncodedWords, find_near_pairs
from wardrisk.llm.spelling import cluster_spelling_variants, extract_words
from wardrisk.sources.tables import create_small_table

COLUMNS = ("form", "root", "n", "n_near", "form_n")


def one_edit_apart(first: str, second: str) -> bool:
    shorter, longer = sorted((first, second), key=len)
    if len(shorter) == len(longer):
        return sum(map(str.__ne__, shorter, longer)) == 1
    prefix_length = next(
        (i for i, letter in enumerate(shorter) if letter != longer[i]), len(shorter)
    )
    return shorter[prefix_length:] == longer[prefix_length + 1 :]


def reference_spelling_groups(counts: dict[str, int], pairs=None) -> dict[str, tuple]:
    """Compute spelling groups by comparing all word pairs, or only the candidate ``pairs`` if given."""
    neighbours = defaultdict(list)
    for first, second in combinations(counts, 2) if pairs is None else pairs:
        if one_edit_apart(first, second):
            neighbours[first].append(second)
            neighbours[second].append(first)
    top_neighbour = {
        word: min(candidates, key=lambda candidate: (-counts[candidate], candidate))
        for word, candidates in neighbours.items()
    }
    corrections = {
        word: form
        for word, form in top_neighbour.items()
        if counts[form] >= 10 * counts[word]
    }

    def find_root(word: str) -> str:
        return find_root(corrections[word]) if word in corrections else word

    return {
        word: (
            corrections.get(word),
            find_root(word),
            n,
            len(neighbours[word]),
            counts.get(corrections.get(word)),
        )
        for word, n in counts.items()
    }


def collect_spelling_groups(spark, counts: dict, **options) -> dict[str, tuple]:
    counts_df = create_small_table(spark, counts.items(), "word string, n int")
    occurrences_df = counts_df.selectExpr(
        "explode(array_repeat(word, n)) AS word", "n", "1 AS form", "2 AS counts"
    )
    return collect_by_key(
        cluster_spelling_variants(occurrences_df, **options), "word", *COLUMNS
    )


@settings(deadline=None)
@given(
    st.lists(st.tuples(*[st.integers(0, 2)] * 4), min_size=1, max_size=40, unique=True)
)
def test_trie_search_returns_exactly_the_leaves_within_one_insertion_and_one_deletion(
    vectors,
):
    counts = np.array(vectors)
    trie = CountTrie(counts)
    leaf_to_row = np.argsort(trie.leaves)
    actual = [
        sorted(pair)
        for matches in trie.search(counts, range(4))
        for pair in zip(matches.path, leaf_to_row[matches.node])
    ]
    surplus = (counts[:, None] - counts).clip(min=0).sum(axis=2)
    assert (
        sorted(actual)
        == np.argwhere(np.triu((surplus <= 1) & (surplus.T <= 1))).tolist()
    )


@settings(deadline=None)
@given(
    st.lists(
        st.text("abcé😀", min_size=1, max_size=4), min_size=1, max_size=60, unique=True
    )
)
def test_find_near_pairs_returns_each_pair_once(words):
    encoded_words = EncodedWords(words, np.arange(0x20000) % 3, 3)
    actual = [
        sorted(pair)
        for batch in find_near_pairs(encoded_words, np.arange(len(words)), range(3))
        for pair in zip(*batch)
    ]
    pairs = combinations(range(len(words)), 2)
    assert sorted(actual) == [
        [first, second]
        for first, second in pairs
        if one_edit_apart(words[first], words[second])
    ]


@pytest.mark.parametrize("subtrie_words", [spelling.SUBTRIE_WORDS, 40])
def test_clusters_match_brute_force_with_many_anagrams(spark, subtrie_words):
    rng = random.Random(1)
    words = sorted(map("".join, permutations("abcdé😀")))[::2]
    for word in rng.choices(words, k=900):
        position = rng.randrange(len(word))
        words.append(
            word[:position]
            + rng.choice(["", *"abfghijklmno"])
            + word[position + rng.randrange(2) :]
        )
    counts = {word: rng.choice([2, 2, 3, 20, 20, 200]) for word in words}
    with sql_settings(spark, LARGE_DATA_CONF):
        assert collect_spelling_groups(
            spark, counts, min_length=5, subtrie_words=subtrie_words
        ) == reference_spelling_groups(counts)


def test_corrections_resolve_to_root_and_ties_break_lexicographically(spark):
    counts = {
        "spelinx": 2,
        "speling": 20,
        "spelling": 200,
        "spellings": 2000,
        "spillings": 20000,
        "shillings": 200000,
    }
    counts |= {
        "tiebreak": 2,
        "tiebreaké": 20,
        "tiebreakz": 20,
        "almostit": 2,
        "almostin": 19,
    }
    actual = collect_spelling_groups(
        spark, counts | {"spellingz": 1, "spelin": 900, None: 5, "": 5}
    )
    assert actual == reference_spelling_groups(counts)
    assert actual["spelinx"] == ("speling", "shillings", 2, 1, 20)
    assert actual["tiebreak"] == ("tiebreakz", "tiebreakz", 2, 2, 20)
    assert actual["almostit"] == (None, "almostit", 2, 1, None)


def test_handles_very_long_words(spark):
    counts = {
        "a" * 200_000: 2,
        "a" * 200_001: 20,
        "a" * 99_999 + "b" + "a" * 100_000: 2,
    }
    assert collect_spelling_groups(spark, counts) == reference_spelling_groups(counts)


def test_extract_words_handles_edge_case_and_duplicate_rows(spark):
    docs = documents(spark, [*EDGE_CASE_TEXTS, "ÉCOLE's 2×2 naïve"]).withColumns(
        {"word": lit(1), "run": lit(2)}
    )
    word_counts = Counter(
        row.word for row in extract_words(docs.union(docs), 3).collect()
    )
    assert word_counts == dict.fromkeys(["one", "Ünï", "École", "naïve"], 2)


def test_empty_input_returns_no_rows_and_cleans_up_intermediate_dirs(spark):
    dirs_before = list_scratch_dirs(spark)
    assert (
        cluster_spelling_variants(extract_words(documents(spark, []))).collect() == []
    )
    assert len(list_scratch_dirs(spark) - dirs_before) == 1
