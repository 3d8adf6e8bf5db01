"""Run the jobs on the sample tables and validate their output against reference SQL and labels."""

import re
from collections import Counter

import pytest
from pyspark.sql.functions import avg, col, expr

from tests.llm.corpora import collect_by_doc_id, words
from tests.llm.test_line_dedup import brute_force_line_dedup
from tests.llm.test_substring_dedup import word_windows
from tests.support import assert_same_rows, run_sql
from wardrisk.llm import queries, queries_sql
from wardrisk.llm.frames import read_table


def test_url_verdicts_match_sql(spark, data_dir):
    actual = queries.url_verdicts(spark, data_dir).withColumn(
        "verdict", expr("if(rule IS NULL, NULL, verdict)")
    )
    assert_same_rows(
        actual.drop("pattern"), run_sql(queries_sql.SITE_VERDICTS_SQL, data_dir)
    )


def test_near_duplicate_components_match_sql(spark, data_dir):
    expected = run_sql(queries_sql.NEAR_DUPLICATE_COMPONENTS_SQL, data_dir)
    assert_same_rows(queries.near_duplicate_components(spark, data_dir), expected)


def test_quality_report_matches_sql_and_labels(spark, data_dir):
    actual = queries.quality_report(spark, data_dir)
    expected = run_sql(queries_sql.QUALITY_MEASURES_SQL, data_dir)
    assert_same_rows(actual.select(expected.column_names), expected)
    high_quality_df = actual.join(
        read_table(spark, data_dir, "labels"), "doc_id"
    ).where("quality = 1 AND NOT base_failed")
    assert high_quality_df.agg(avg(col("kept").cast("int"))).first()[0] > 0.99


def test_benchmark_contamination_finds_all_verbatim_copies_with_few_extra_matches(
    spark, data_dir
):
    items = read_table(spark, data_dir, "benchmark").collect()
    texts = collect_by_doc_id(read_table(spark, data_dir, "documents"), "text")
    verbatim = {
        (doc_id, item.item_id)
        for doc_id, text in enumerate(texts)
        for item in items
        if item.text in text
    }
    leaks = collect_by_doc_id(
        queries.benchmark_contamination(spark, data_dir), "leaks.item_id"
    )
    detected = {
        (doc_id, item_id)
        for doc_id, item_ids in enumerate(leaks)
        for item_id in item_ids
    }
    assert verbatim and verbatim <= detected and len(detected) < 1.2 * len(verbatim)


def test_license_report_flags_documents_with_license_notices(spark, data_dir):
    texts = collect_by_doc_id(read_table(spark, data_dir, "documents"), "text")
    expected = [
        bool(re.search("[Ll]icensed under|MIT License|rights reserved", text))
        for text in texts
    ]
    assert (
        any(expected)
        and list(
            map(
                bool,
                collect_by_doc_id(queries.license_report(spark, data_dir), "licenses"),
            )
        )
        == expected
    )


def test_deduplicated_lines_match_brute_force(spark, tiny_data_dir):
    texts = collect_by_doc_id(read_table(spark, tiny_data_dir, "documents"), "text")
    actual = queries.deduplicated_lines(spark, tiny_data_dir)
    assert collect_by_doc_id(
        actual, "text", "n_lines", "removed_lines"
    ) == brute_force_line_dedup(texts, 1)


def test_passage_dedup_removes_all_repeated_windows_and_only_previously_seen_text(
    spark, data_dir
):
    texts = collect_by_doc_id(read_table(spark, data_dir, "documents"), "text")
    actual = collect_by_doc_id(
        queries.deduplicated_passages(spark, data_dir), "text", "removed_spans"
    )
    seen_windows = set()
    seen_words = set()
    n_docs_with_repeats = 0
    for text, (deduped_text, spans) in zip(texts, actual, strict=True):
        n_docs_with_repeats += bool(word_windows(text) & seen_windows)
        assert not word_windows(deduped_text) & seen_windows
        for start, end in spans:
            assert set(words(text[start:end])[1:-1]) <= seen_words.union(
                words(text[:start])
            )
        seen_windows |= word_windows(text)
        seen_words.update(words(text))
    assert n_docs_with_repeats > 50


def test_source_mix_matches_iterative_redistribution(spark, data_dir):
    docs = collect_by_doc_id(read_table(spark, data_dir, "documents"), "source", "text")
    sizes = Counter(source for source, text in docs for _ in words(text))
    weights = {source: (3, 1, 2)[i % 3] for i, source in enumerate(sorted(sizes))}
    targets, excess = dict.fromkeys(sizes, 0.0), 1.5 * sizes.total()
    while excess > 1e-6:
        active_weights = {
            source: weight
            for source, weight in weights.items()
            if targets[source] < 2 * sizes[source]
        }
        allocations = {
            source: targets[source]
            + excess * active_weights.get(source, 0) / sum(active_weights.values())
            for source in sizes
        }
        targets = {
            source: min(share, 2 * sizes[source])
            for source, share in allocations.items()
        }
        excess = sum(allocations.values()) - sum(targets.values())

    sampled_words = Counter()
    max_doc_sizes = Counter()
    mix_rows = collect_by_doc_id(
        queries.source_mix(spark, data_dir), "size", "source_size", "target", "taken"
    )
    for (source, text), (size, source_size, target, taken) in zip(
        docs, mix_rows, strict=True
    ):
        assert (size, source_size, target) == (
            len(words(text)),
            sizes[source],
            pytest.approx(targets[source]),
        )
        assert taken in (0, size, 2 * size)
        sampled_words[source], max_doc_sizes[source] = sampled_words[
            source
        ] + taken, max(max_doc_sizes[source], size)
    assert all(
        abs(sampled_words[source] - target) <= max_doc_sizes[source] / 2
        for source, target in targets.items()
    )
