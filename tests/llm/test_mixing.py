import random
from collections import Counter

import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import lit

from tests.llm.corpora import collect_by_doc_id
from tests.support import LARGE_DATA_CONF, collect_by_key, sql_settings
from wardrisk.llm.mixing import cyclic_weights, mix_sources, explode_copies
from wardrisk.sources.tables import create_small_table


def make_corpus(spark, doc_specs: list[tuple[str | None, int]]):
    rows = [
        (doc_id, "w " * size or None, source)
        for doc_id, (source, size) in enumerate(doc_specs)
    ]
    return create_small_table(spark, rows, "doc_id long, text string, source string")


def targets_by_source(mixed_df) -> dict:
    return collect_by_key(
        mixed_df.select("source", "target").distinct(), "source", "target"
    )


def test_redistributes_excess_until_no_source_exceeds_cap(spark):
    docs = make_corpus(spark, [("a", 10), ("b", 100), ("c", 445), (None, 445)])
    # Source a is allocated 700 of 1000 words but capped at 20; b then gets a third of the remaining 980, capped at 200.
    mixed_df = mix_sources(
        docs, {"a": 7, "b": 1, "c": 1.5, None: 0.5}, total_share=1, max_epochs=2
    )
    assert targets_by_source(mixed_df) == pytest.approx(
        {"a": 20, "b": 200, "c": 585, None: 195}
    )


def test_unweighted_or_empty_sources_get_zero_target_even_when_budget_is_unmet(spark):
    docs = make_corpus(
        spark, [("a", 10), ("a", 0), ("empty", 0), ("unlisted", 50), ("zero", 50)]
    )
    mixed_df = mix_sources(
        docs, {"a": 1, "empty": 5, "zero": 0, "absent": 9}, total_share=1, max_epochs=3
    )
    assert targets_by_source(mixed_df) == {
        "a": 30,
        "empty": 0,
        "unlisted": 0,
        "zero": 0,
    }
    assert collect_by_doc_id(mixed_df, "copies", "taken") == [
        (3, 30),
        (3, 0),
        (0, 0),
        (0, 0),
        (0, 0),
    ]
    assert sorted(
        explode_copies(mixed_df).where("doc_id = 0").select("epoch").collect()
    ) == [(0,), (1,), (2,)]


def test_sources_meet_targets_within_half_a_document_regardless_of_partitioning(spark):
    rng = random.Random(0)
    doc_specs = [
        (rng.choice(["hot", "hot", "hot", "b", "c", None]), rng.randint(0, 40))
        for _ in range(3000)
    ]
    docs = make_corpus(spark, doc_specs)
    weights = {"hot": 1, "b": 5, "c": 0.9, None: 0.4}
    mixed_df = mix_sources(docs, weights, total_share=1, max_epochs=2)
    sampled_words = collect_by_key(
        mixed_df.groupBy("source").agg(F.sum("taken").alias("taken")), "source", "taken"
    )
    assert sampled_words == pytest.approx(targets_by_source(mixed_df), abs=20)
    assert sum(targets_by_source(mixed_df).values()) == pytest.approx(
        sum(size for _, size in doc_specs)
    )
    copies = collect_by_doc_id(mixed_df, "source", "copies")
    assert set(Counter(copies)) == {
        ("hot", 0),
        ("hot", 1),
        ("b", 2),
        ("c", 1),
        ("c", 2),
        (None, 0),
        (None, 1),
    }
    with sql_settings(spark, LARGE_DATA_CONF):
        assert (
            collect_by_doc_id(
                mix_sources(docs.repartition(7), weights, 1, 2), "source", "copies"
            )
            == copies
        )
    assert (
        collect_by_doc_id(mix_sources(docs, weights, 1, 2, seed=1), "source", "copies")
        != copies
    )


def test_sample_approximates_target_with_null_doc_ids(spark):
    docs = make_corpus(spark, [("a", size) for size in range(1, 201)]).withColumn(
        "doc_id", lit(None).cast("long")
    )
    mixed_df = mix_sources(docs, {"a": 1}, total_share=0.5)
    assert mixed_df.agg(F.sum("taken")).first()[0] == pytest.approx(20_100 / 2, abs=100)


@pytest.mark.parametrize("hot_id", ["7", "NULL"])
def test_sampling_cutoff_can_fall_within_heavily_duplicated_rows(spark, hot_id):
    columns = (
        f"if(id % 10 = 0, id, {hot_id}) AS doc_id",
        "'a b c d' AS text",
        "if(id < 3000, 'hot', 'b') AS source",
    )
    docs = spark.range(4000).selectExpr(
        *columns, "id % 5 AS turn", "map(1, 2) AS `odd.name`", "'x' AS size"
    )

    def mix_and_count_rows(df):
        mixed_df = mix_sources(df, {"hot": 1, "b": 1}, total_share=0.75, max_epochs=2)
        assert mixed_df.columns == [
            *docs.columns,
            "source_size",
            "target",
            "copies",
            "taken",
        ]
        return Counter(mixed_df.select("source", "doc_id", "turn", "taken").collect())

    actual = mix_and_count_rows(docs)
    assert actual.total() == 4000
    assert [
        sum(row.taken for row in actual.elements() if row.source == source)
        for source in ("hot", "b")
    ] == [6000, 6000]
    with sql_settings(spark, LARGE_DATA_CONF):
        assert mix_and_count_rows(docs.repartition(7)) == actual


def test_cyclic_weights_order_sources_by_code_point_with_nulls_last(spark):
    sources = ["", "Z", "a", "a10", "a2", "\uffee", "😀", None]
    with sql_settings(spark, LARGE_DATA_CONF):
        weights = cyclic_weights(
            make_corpus(spark, [(source, 1) for source in sources[::-1] * 2]), (3, 1, 2)
        )
        assert collect_by_key(weights, "source", "weight") == dict(
            zip(sources, [3, 1, 2] * 3)
        )
