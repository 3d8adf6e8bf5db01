"""Pipeline stages from raw documents to token files. Each takes a session, the input documents and the data directory.

All stages except the last preserve the input columns. These are packed into a struct so that they cannot collide with
columns added by an operator. Every stage processes texts of any length without truncation and returns no rows for empty
input.
"""

from collections.abc import Callable, Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, struct

from wardrisk.llm.decontamination import find_leaks, split_answers
from wardrisk.llm.frames import read_table, store
from wardrisk.llm.mixing import cyclic_weights, mix_sources, explode_copies, word_count
from wardrisk.llm.near_dedup import drop_near_duplicates
from wardrisk.llm.quality import judge_quality
from wardrisk.llm.queries import (
    MAX_EPOCHS,
    MIX_BUDGET_RATIO,
    SOURCE_WEIGHTS,
    write_tokens,
)
from wardrisk.workspace import ScratchScope, release

Stage = Callable[[SparkSession, DataFrame, str], DataFrame]


def keep_good_quality(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Drop documents that fail the quality rules, including null and empty texts. Duplicate rows are kept."""
    return judge_quality(_pack_rows(docs, "text")).where("kept").select("row.*")


def keep_one_of_each(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Deduplicate documents at ``near_dedup.SIMILARITY_THRESHOLD``, keeping one row with each cluster's smallest id.

    Null and empty texts never match other documents, so one row is kept for each of their ids.
    """
    return drop_near_duplicates(docs)


def keep_uncontaminated(
    spark: SparkSession, docs: DataFrame, data_dir: str
) -> DataFrame:
    """Drop documents that contain an item from the ``benchmark`` table. Null, empty and duplicate texts are kept."""
    benchmark_items = split_answers(read_table(spark, data_dir, "benchmark"))
    return (
        find_leaks(_pack_rows(docs, "doc_id", "text"), benchmark_items)
        .where("NOT contaminated")
        .select("row.*")
    )


def mix(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Resample by source weight, emitting each row zero, one or two times. Copies keep their id.

    Null and empty texts count as zero words and are sampled like any other row of their source. Rows are materialized
    with their sizes first, so word counts are computed only once.
    """
    with_sizes = store(
        docs.select(
            "doc_id", "source", word_count().alias("size"), struct("*").alias("row")
        )
    )
    mix_plan = mix_sources(
        with_sizes,
        cyclic_weights(with_sizes, SOURCE_WEIGHTS),
        MIX_BUDGET_RATIO,
        MAX_EPOCHS,
        size=col("size"),
    )
    return explode_copies(mix_plan).select("row.*")


def tokenize(
    spark: SparkSession, docs: DataFrame, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Write every row to token files, and return its ``doc_id``, ``start``, ``n_tokens`` and ``ids_crc32``.

    A null or empty text yields only the end-of-text token. Rows with the same id are written consecutively.
    """
    return write_tokens(docs, output_dir)


def run_stages(
    spark: SparkSession, data_dir: str, stages: Sequence[tuple[str, Stage]]
) -> DataFrame:
    """Run the stages on the ``documents`` table. Each result is written as Parquet and read by the next stage.

    A stage's input and intermediate tables are released as soon as its result is materialized.
    """
    docs = read_table(spark, data_dir, "documents")
    for _, stage in stages:
        with ScratchScope() as scratch:
            stage_input, docs = docs, scratch.keep(store(stage(spark, docs, data_dir)))
        release(stage_input)
    return docs


def _pack_rows(docs: DataFrame, *required_cols: str) -> DataFrame:
    return docs.select(*required_cols, struct("*").alias("row"))
