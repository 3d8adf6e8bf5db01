import random
import re
from collections import Counter

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql.functions import lit

from tests.llm.corpora import EDGE_CASE_TEXTS
from tests.support import (
    LARGE_DATA_CONF,
    assert_same_rows,
    run_sql,
    list_scratch_dirs,
    sql_settings,
)
from wardrisk.llm import phrase_counts, queries, queries_sql
from wardrisk.llm.collocations import mine_collocations, rank_collocations
from wardrisk.llm.phrase_counts import (
    ScanSchedule,
    frequent_phrases,
    spell_wanted,
    count_active_phrases,
)
from wardrisk.sources.tables import create_small_table

SCHEMA = "lang string, text string"


def random_text(seed: int, length: int) -> str:
    rng = random.Random(seed)
    tokens = [
        "The",
        "the",
        "of",
        "É",
        "é",
        "漢",
        "new york",
        "as well as",
        "a\tb\tc d e",
        "end.",
        "so,so",
        "\n",
        "x\ry",
    ]
    return " ".join(
        rng.choices(
            [*tokens, *(f"rare{i}" for i in range(99))], [30] * 13 + [1] * 99, k=length
        )
    )


ROWS = [
    (["en", "en", "fr", None, "und"][seed % 5], random_text(seed % 70, 40))
    for seed in range(90)
]
ROWS += [("odd", text) for text in EDGE_CASE_TEXTS] * 6


def reference_phrase_counts(rows) -> Counter:
    counts = Counter()
    for lang, text in rows:
        for segment in re.split(
            r"[.,;:!?\x0A-\x0D]", (text or "").encode().lower().decode()
        ):
            words = re.findall(r"[^\x20\x09]+", segment)
            spans = [
                (i, i + size)
                for i in range(len(words))
                for size in range(5)
                if i + size <= len(words)
            ]
            counts.update(
                (lang or "und", " ".join(words[start:end])) for start, end in spans
            )
    return counts


def reference_collocation_ranking(rows, min_count: int, top_k: int) -> list[tuple]:
    counts, ranked = reference_phrase_counts(rows), []
    for lang in {lang for lang, _ in counts}:
        candidates = {
            phrase: n
            for (phrase_lang, phrase), n in counts.items()
            if phrase_lang == lang and " " in phrase and n >= min_count
        }
        scored = []
        for phrase, n in candidates.items():
            superphrase_counts = [
                m
                for longer, m in candidates.items()
                if longer != phrase and f" {phrase} " in f" {longer} "
            ]
            splits = [
                (counts[lang, phrase[:i]], counts[lang, phrase[i + 1 :]])
                for i, char in enumerate(phrase)
                if char == " "
            ]
            score, _, part_counts = min(
                (2_000_000 * n // sum(part_counts), k, part_counts)
                for k, part_counts in enumerate(splits)
            )
            if 100 * max(superphrase_counts, default=0) < 80 * n:
                scored.append((phrase, n, *part_counts, counts[lang, ""], score))
        scored.sort(key=lambda row: (-row[-1], -row[1], row[0].encode()))
        ranked += [(lang, rank, *row) for rank, row in enumerate(scored[:top_k], 1)]
    return sorted(ranked)


def collect_sorted_rows(df) -> list[tuple]:
    return sorted(map(tuple, df.collect()))


@pytest.mark.parametrize(
    ("n_shards", "schedule_bits"), [(1, 20), (4, 20), (3, 9), (2, 0)]
)
def test_counts_are_exact_regardless_of_shard_count_and_schedule_collisions(
    spark, n_shards, schedule_bits
):
    result_df = frequent_phrases(
        create_small_table(spark, ROWS, SCHEMA), 5, 4, n_shards, schedule_bits
    )
    expected = [
        (*key, count)
        for key, count in reference_phrase_counts(ROWS).items()
        if count >= 5
    ]
    assert collect_sorted_rows(result_df.drop("n_words")) == sorted(expected)


def test_phrase_is_counted_for_one_cycle_once_both_subphrases_are_frequent(spark):
    batches = [pa.record_batch({"lang": ["en"], "seed": [7], "text": ["a b c"]})]
    match_all_schedule = ScanSchedule(spark, 0, 1, 3)
    match_all_schedule.record(create_small_table(spark, [(0,)], "key long"))
    phrase_batches = spell_wanted(
        batches, match_all_schedule, spark.sparkContext.broadcast(np.ones(1, np.uint8))
    )
    keys = {
        row["phrase"]: row["key"]
        for batch in phrase_batches
        for row in batch.to_pylist()
    }
    schedule = ScanSchedule(spark, bits=20, n_shards=3, max_words=3)
    counted_per_scan = []
    for newly_frequent in (["a", "b"], ["c", "a b"], ["b c"], [], [], [], []):
        counted_keys = {
            key
            for batch in count_active_phrases(batches, schedule)
            for key in batch["key"].to_pylist()
        }
        counted_per_scan.append(
            "|".join(
                sorted(
                    phrase
                    for phrase, key in keys.items()
                    if phrase and key in counted_keys
                )
            )
        )
        schedule.record(
            create_small_table(
                spark, [(keys[phrase],) for phrase in newly_frequent], "key long"
            )
        )
    assert counted_per_scan == [
        "a|b|c",
        "a|a b|b|c",
        "a|a b|b|b c|c",
        "a b|a b c|b c",
        "a b c|b c",
        "a b c",
        "",
    ]


def test_uniform_corpus_needs_fewer_scans_than_one_cycle_per_phrase_length(
    spark, monkeypatch
):
    original_store = phrase_counts.store
    stored_columns = []
    monkeypatch.setattr(
        phrase_counts,
        "store",
        lambda df: stored_columns.append(df.columns) or original_store(df),
    )
    docs = create_small_table(
        spark, [("en", f"once upon a time. {i}") for i in range(200)], SCHEMA
    )
    assert (
        frequent_phrases(docs, 5, 4, n_shards=4).where("n_words = 4").first()["count"]
        == 200
    )
    assert sum("phrase" not in columns for columns in stored_columns) == 4 + 3


def test_ranking_matches_reference_and_ignores_extra_columns(spark):
    docs = create_small_table(spark, ROWS, SCHEMA).withColumns(
        dict.fromkeys(["shard", "phrase", "count", "seed"], lit(1))
    )
    with sql_settings(spark, LARGE_DATA_CONF):
        assert collect_sorted_rows(
            mine_collocations(docs, min_count=5, top=25)
        ) == reference_collocation_ranking(ROWS, 5, 25)


def test_counts_overlapping_occurrences_in_very_long_text(spark):
    result_df = mine_collocations(
        create_small_table(spark, [("en", "la " * 400_000)], SCHEMA)
    )
    assert collect_sorted_rows(result_df) == [
        ("en", 1, "la la la la", 399_997, 400_000, 399_998, 400_000, 999_994)
    ]


def test_score_is_exact_when_products_exceed_64_bits(spark):
    phrase_count = 10**18 + 1
    left_count = 2**62 + 1
    right_count = 2**62 + 5
    rows = [
        ("en", "", 0, 2**63 - 1),
        ("en", "x", 1, left_count),
        ("en", "y", 1, right_count),
        ("en", "x y", 2, phrase_count),
    ]
    counts_df = create_small_table(
        spark, rows, "lang string, phrase string, n_words int, count long"
    )
    assert rank_collocations(
        counts_df, 10, 80
    ).first().score == 2_000_000 * phrase_count // (left_count + right_count)


@pytest.mark.parametrize("rows", [[], [(None, None), ("en", ""), ("en", " . ")]])
def test_input_without_words_returns_no_rows_and_cleans_up_intermediate_dirs(
    spark, rows
):
    dirs_before = list_scratch_dirs(spark)
    assert mine_collocations(create_small_table(spark, rows, SCHEMA)).collect() == []
    assert len(list_scratch_dirs(spark) - dirs_before) == 1


def test_top_collocations(spark, data_dir):
    assert_same_rows(
        queries.top_collocations(spark, data_dir),
        run_sql(queries_sql.TOP_COLLOCATIONS_SQL, data_dir),
    )


@pytest.mark.parametrize("bytes_per_bucket", [1 << 24, 1 << 12])
def test_rare_phrases_are_counted_in_batches_and_never_materialized_as_rows(
    spark, monkeypatch, bytes_per_bucket
):
    original_store = phrase_counts.store
    row_counts = []

    def store_and_count(df):
        row_counts.append((stored_df := original_store(df)).count())
        return stored_df

    monkeypatch.setattr(phrase_counts, "store", store_and_count)
    monkeypatch.setattr(phrase_counts, "BYTES_PER_BUCKET", bytes_per_bucket)
    rows = [
        ("en", " ".join(f"so on w{row}x{word}" for word in range(200)))
        for row in range(100)
    ]
    result_df = frequent_phrases(create_small_table(spark, rows, SCHEMA), 5, 2)
    assert collect_sorted_rows(result_df.drop("n_words")) == sorted(
        (*key, n) for key, n in reference_phrase_counts(rows).items() if n >= 5
    )
    assert max(row_counts) < 500
