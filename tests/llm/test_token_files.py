import os
import zlib
from itertools import accumulate
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.errors import AnalysisException
from tokenizers import Tokenizer

from tests.llm.corpora import EDGE_CASE_TEXTS, documents, collect_by_doc_id, prose
from tests.support import LARGE_DATA_CONF, executed_plan, sql_settings
from wardrisk.llm import pfor
from wardrisk.llm.frames import read_table
from wardrisk.llm.queries import token_manifest
from wardrisk.llm.texts import TextBatch
from wardrisk.llm.token_files import TokenFiles
from wardrisk.llm.tokenizing import TextEncoder
from wardrisk.sources.tables import create_small_table

TEXT_FRAGMENTS = [
    " ",
    "  ",
    "\n",
    "\r\n",
    "\t",
    "\x1c",
    "\x85",
    "\u00a0",
    "\u2003",
    "\u3000",
    "\x00",
    "'s",
    "'",
    "l",
]
TEXT_FRAGMENTS += [
    ".",
    "!!",
    "the",
    "The",
    "é",
    "漢",
    "😀",
    "12",
    "<|endoftext|>",
    "a" * 22,
    "qzx" * 7,
]


def vocabulary_path(name: str = "byte_bpe_50k.json") -> str:
    return str(Path(os.environ["TOKENIZER_DIR"]) / name)


@given(
    st.lists(st.integers(0, 40) | st.integers(0, 2**32 - 1), max_size=80),
    st.integers(1, 9),
    st.sampled_from([1, 50, 90, 100]),
    st.integers(0, 700),
    st.integers(0, 700),
)
def test_pfor_round_trips_full_segments_and_ranges(
    numbers, repeats, percentile, start, stop
):
    values = numbers * repeats
    segment = pfor.encode(np.array(values, np.uint32), percentile)
    assert pfor.decode(segment).tolist() == values
    assert pfor.decode(segment, start, stop).tolist() == values[start:stop]


def test_pfor_block_matches_expected_byte_layout():
    values = np.array([1000, 1001] * 64)
    values[5] = 1000 + 2 * 300 + 1
    header = b"PFR1" + (128).to_bytes(4, "little") + bytes(4)
    block = (
        (1000).to_bytes(4, "little")
        + bytes([1, 1, 2])
        + b"\xaa" * 16
        + bytes([5])
        + (300).to_bytes(2, "little")
    )
    assert pfor.encode(values) == header + block


def test_range_decode_reads_only_overlapping_blocks():
    values = np.arange(1280) ** 2
    segment = bytearray(pfor.encode(values))
    # Corrupt the first blocks, which are outside the requested range.
    segment[48:400] = b"\xff" * 352
    assert (pfor.decode(bytes(segment), 1000, 1100) == values[1000:1100]).all()
    with pytest.raises(ValueError, match="not a segment"):
        pfor.decode(bytes(20))


@pytest.mark.parametrize("name", ["byte_bpe_50k.json", "word_bpe_49k.json"])
def test_word_cache_does_not_change_token_ids(name):
    tokenizer = Tokenizer.from_file(vocabulary_path(name))
    encoder = TextEncoder(Path(vocabulary_path(name)).read_text())

    @settings(max_examples=400, deadline=None)
    @given(
        st.lists(
            st.lists(st.sampled_from(TEXT_FRAGMENTS) | st.text(max_size=3)).map(
                "".join
            ),
            min_size=1,
            max_size=5,
        )
    )
    def assert_matches_tokenizer(texts):
        ids, offsets = encoder.encode(TextBatch.of(pa.array(texts)))
        expected = [
            tokenizer.encode(text, add_special_tokens=False).ids for text in texts
        ]
        assert [
            token_ids.tolist() for token_ids in np.split(ids, offsets[1:-1])
        ] == expected

    assert_matches_tokenizer()


def test_writes_all_rows_in_doc_id_order(spark, tmp_path):
    texts = [
        *EDGE_CASE_TEXTS,
        prose(0, 120_000),
        *(prose(seed, seed) for seed in range(200)),
    ]
    rows = [
        (None, "no id"),
        *sorted([*enumerate(texts, -5), (20, texts[25])], key=lambda row: row[0]),
    ]
    docs = create_small_table(spark, rows[::-1], "doc_id long, text string").selectExpr(
        "*", "1 AS version", "2 AS shard"
    )
    with sql_settings(spark, LARGE_DATA_CONF):
        TokenFiles.write(docs, str(tmp_path / "out"), vocabulary_path(), end_id=70_000)

    tokenizer = Tokenizer.from_file(vocabulary_path())
    ids = [
        [*tokenizer.encode(text or "", add_special_tokens=False).ids, 70_000]
        for _, text in rows
    ]
    starts = accumulate(map(len, ids), initial=0)
    expected = [
        (row[0], start, len(token_ids), token_ids)
        for row, start, token_ids in zip(rows, starts, ids)
    ]
    assert (
        TokenFiles(spark, str(tmp_path / "out")).documents().orderBy("start").collect()
        == expected
    )

    shards = sorted((tmp_path / "out" / "segments").glob("part-*"))
    stream = [
        pfor.decode(packed)
        for shard in shards
        for packed in pq.read_table(shard)["packed"].to_pylist()
    ]
    assert len(shards) > 1 and np.concatenate(stream).tolist() == sum(ids, [])


def test_range_read_returns_requested_tokens_and_prunes_shards(spark, tmp_path):
    docs = documents(spark, [prose(seed, 40) for seed in range(80)])
    with sql_settings(spark, LARGE_DATA_CONF):
        files = TokenFiles.write(docs, str(tmp_path), vocabulary_path(), end_id=2)
    stream = sum(collect_by_doc_id(files.documents(), "ids"), [])
    for start, stop in [
        (0, 1),
        (127, 129),
        (1000, 6000),
        (len(stream) - 3, 10**12),
        (50, 50),
        (10**9, 10**10),
    ]:
        parts = sorted(files.between(start, stop).collect())
        assert sum((part.ids for part in parts), []) == stream[start:stop]
        assert all(
            part.ids and part.ids == stream[part.start :][: len(part.ids)]
            for part in parts
        )
    assert "LessThanOrEqual(shard,0)" in executed_plan(files.between(0, 1))


def test_heavily_duplicated_row_is_spread_across_shards(spark, tmp_path):
    docs = spark.range(4000, numPartitions=16).selectExpr(
        "if(id % 4 = 0, id, 2001) AS doc_id", "'same' AS text"
    )
    with sql_settings(spark, LARGE_DATA_CONF):
        files = TokenFiles.write(docs, str(tmp_path), vocabulary_path(), end_id=2)
    written = files.documents().orderBy("start").collect()
    assert [row.doc_id for row in written] == sorted(
        row.doc_id for row in docs.collect()
    )
    assert [row.start for row in written] == list(range(0, 8000, 2))
    assert max(pq.read_table(tmp_path / "shards")["shard_ids"].to_pylist()) < 2000


def test_empty_corpus_writes_empty_stream_that_cannot_be_overwritten(spark, tmp_path):
    assert (
        TokenFiles.write(documents(spark, []), str(tmp_path), vocabulary_path(), 2)
        .documents()
        .count()
        == 0
    )
    with pytest.raises(AnalysisException, match="already exists"):
        TokenFiles.write(
            documents(spark, ["text"]), str(tmp_path), vocabulary_path(), 2
        )


def test_manifest_matches_reference_tokenizer(spark, tiny_data_dir):
    tokenizer = Tokenizer.from_file(vocabulary_path())
    texts = collect_by_doc_id(read_table(spark, tiny_data_dir, "documents"), "text")
    ids = [
        np.array([*tokenizer.encode(text, add_special_tokens=False).ids, 2], "<u4")
        for text in texts
    ]
    expected = list(
        zip(accumulate(map(len, ids), initial=0), map(len, ids), map(zlib.crc32, ids))
    )
    assert (
        collect_by_doc_id(
            token_manifest(spark, tiny_data_dir), "start", "n_tokens", "ids_crc32"
        )
        == expected
    )
