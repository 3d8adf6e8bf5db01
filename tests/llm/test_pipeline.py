from collections import Counter

import pytest

import corpus_pipeline
from tests.llm.corpora import replace_random_words, prose
from wardrisk.llm.frames import store
from wardrisk.llm.token_files import TokenFiles
from wardrisk.sources.tables import create_small_table

SCHEMA = (
    "doc_id long, text string, source string, kept string, copies string, row string"
)

TEXTS = {
    1: prose(1, 100),
    2: prose(2, 100),
    3: prose(3, 100),
    4: prose(4, 100),
    5: None,
    6: "too short",
    7: "buy now " * 100,
    8: prose(1, 100),
    9: replace_random_words(prose(2, 100), 0, 1),
    10: f"{prose(10, 80)} {prose(99, 25)}",
}


@pytest.fixture
def folder(spark, tmp_path) -> str:
    rows = [
        (doc_id, text, None if doc_id == 1 else "web", "a", "b", None)
        for doc_id, text in TEXTS.items()
    ]
    create_small_table(spark, rows + rows[2:3], SCHEMA).write.parquet(
        f"{tmp_path}/documents.parquet"
    )
    create_small_table(
        spark, [(1, prose(99, 25))], "item_id long, text string"
    ).write.parquet(f"{tmp_path}/benchmark.parquet")
    return str(tmp_path)


def test_each_stage_consumes_previous_stage_output(spark, folder):
    docs = input_df = spark.read.parquet(f"{folder}/documents.parquet")
    doc_ids_by_stage = []
    for _, stage in corpus_pipeline.STAGES[:-1]:
        docs = store(stage(spark, docs, folder))
        assert docs.dtypes == input_df.dtypes and set(docs.collect()) <= set(
            input_df.collect()
        )
        doc_ids_by_stage.append(sorted(row.doc_id for row in docs.collect()))
    assert doc_ids_by_stage[:3] == [
        [1, 2, 3, 3, 4, 8, 9, 10],
        [1, 2, 3, 4, 10],
        [1, 2, 3, 4],
    ]
    # The 600-word budget splits into 450 for web and 150 for the null source. Half a document rounds down.
    assert (
        set(doc_ids_by_stage[3]) == {1, 2, 3, 4}
        and len(doc_ids_by_stage[3]) == 5
        and Counter(doc_ids_by_stage[3])[1] == 1
    )

    manifest_df = corpus_pipeline.run(spark, folder, f"{folder}/out").orderBy("start")
    assert [row.doc_id for row in manifest_df.collect()] == doc_ids_by_stage[3]
    written_df = TokenFiles(spark, f"{folder}/out/tokens").documents().orderBy("start")
    assert written_df.drop("ids").collect() == manifest_df.drop("ids_crc32").collect()


def test_every_stage_handles_empty_input(spark, folder):
    for _, stage in corpus_pipeline.STAGES:
        assert stage(spark, create_small_table(spark, [], SCHEMA), folder).count() == 0


# Null and empty texts, a duplicate row, two texts sharing an ID, two IDs sharing a text, and a very long text.
EDGE_CASE_ROWS = [
    (1, None),
    (2, ""),
    (3, TEXTS[1]),
    (3, TEXTS[1]),
    (3, TEXTS[2]),
    (4, TEXTS[1]),
    (None, TEXTS[3]),
]
EDGE_CASE_ROWS += [(5, prose(5, 60_000))]


@pytest.mark.parametrize(
    ("stage", "least", "most"),
    [
        ("quality_rules", [3, 3, 3, 4, None, 5], None),
        ("near_dedup", [1, 2, 3, 3, None, 5], None),
        ("decontamination", [1, 2, 3, 3, 3, 4, None, 5], None),
        ("source_mixing", [1, 2, 3, 3, 3, 4, None, 5], [1, 2, 3, 3, 3, 4, None, 5] * 2),
        ("token_output", [1, 2, 3, 3, 3, 4, None, 5], None),
    ],
)
def test_every_stage_handles_edge_case_rows(spark, folder, stage, least, most):
    docs = create_small_table(
        spark, [(*row, None, "a", None, "b") for row in EDGE_CASE_ROWS], SCHEMA
    )
    rows = dict(corpus_pipeline.STAGES)[stage](spark, store(docs), folder).collect()
    assert (
        Counter(least) <= Counter(row.doc_id for row in rows) <= Counter(most or least)
    )
    assert stage != "token_output" or [
        row.n_tokens for row in rows if row.doc_id in (1, 2)
    ] == [1, 1]
