"""Substring deduplication: remove passages that occurred earlier in the corpus, found by content-defined chunking."""

from collections.abc import Iterator
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import arrow_udf, col, collect_set, sort_array, struct
from xxhash import xxh3_128_digest

from wardrisk.llm import ragged
from wardrisk.llm.frames import (
    join_lookup,
    without_broadcast,
    document_key,
    find_duplicate_occurrences,
    store,
    expand_struct,
)
from wardrisk.llm.texts import Spans, TextBatch, to_struct_array
from wardrisk.workspace import ScratchScope, ship_package

# One random number per byte value. The 16-bit hash shifts by one bit per byte, so its window is 16 bytes.
GEAR_TABLE = ragged.mix64(np.arange(256)).astype(np.uint16)
GEAR_WINDOW_BYTES = 16

CHUNK_SCHEMA = "digest binary, place struct<document: struct<doc_id: long, version: long>, start: int>, length int"
REMOVAL_SCHEMA = "text string, removed_chars long, removed_spans array<struct<start: long, end: long>>"


def dedup_substrings(
    docs: DataFrame, radius: int = 20, min_passage_bytes: int = 96
) -> DataFrame:
    """Split each text into chunks and remove passages whose chunks all occurred earlier.

    Chunk boundaries depend only on nearby bytes, so a passage is chunked the same way at any position and an insertion
    affects only adjacent chunks. Chunks are about twice ``radius`` bytes long and are compared by 128-bit digest. The
    first occurrence is kept, even within the same document. Later ones are removed if consecutive duplicate chunks
    total at least ``min_passage_bytes``, which preserves common phrases. About one chunk remains at each end of a
    duplicate passage, because it overlaps the surrounding text.

    Replaces ``text`` with the deduplicated text and adds ``removed_chars`` and ``removed_spans``, in code points of the
    original text with exclusive ends. Null and empty texts are unchanged, long texts are not truncated, and empty input
    yields no rows. Only digests are shuffled to find duplicates, and those of a passage shared by very many documents
    are first pre-aggregated to one per task.
    """
    if radius < 1:
        raise ValueError("the radius must be at least one byte")
    with ScratchScope() as scratch:
        duplicates = find_duplicate_occurrences(
            store(chunk_documents(docs, radius)), "digest"
        )
        chunks = sort_array(collect_set(struct("place.start", "length"))).alias(
            "chunks"
        )
        by_document = scratch.keep(
            store(
                duplicates.groupBy(col("place.document").alias("document")).agg(chunks)
            )
        )
    annotated = join_lookup(
        docs,
        document_key(),
        without_broadcast(by_document),
        lambda row: {"removed_spans": row["chunks"]},
    )

    def remove_duplicates(texts: pa.Array, duplicate_chunks: pa.Array) -> pa.Array:
        return _remove_passages(texts, duplicate_chunks, min_passage_bytes)

    return expand_struct(
        annotated, arrow_udf(remove_duplicates, REMOVAL_SCHEMA)("text", "removed_spans")
    )


def chunk_documents(docs: DataFrame, radius: int) -> DataFrame:
    """Return one row per chunk with its ``digest``, ``place`` (document and byte offset) and ``length`` in bytes.

    In a run of identical chunks, all but the first are known duplicates and collapse to one row with their total length.
    """
    ship_package(docs.sparkSession)
    return docs.select(document_key().alias("document"), "text").mapInArrow(
        partial(_hash_chunks, radius=radius), CHUNK_SCHEMA
    )


def gear_hashes(data: np.ndarray) -> np.ndarray:
    """Compute the rolling hash ``h = (h << 1) + GEAR_TABLE[byte]`` at each byte, doubling the window at each step."""
    hashes, window = GEAR_TABLE.take(data), 1
    while window < GEAR_WINDOW_BYTES:
        hashes[window:] += hashes[:-window] << window
        window *= 2
    return hashes


def chunk_texts(texts: TextBatch, radius: int) -> Spans:
    """Split after each byte whose gear hash is the minimum within ``radius`` bytes on either side.

    Unlike a bit mask with a minimum chunk size, this rule does not depend on the previous boundary, so two copies of a
    passage resynchronize immediately. Whitespace scores lower than all other bytes, which keeps words intact in
    space-delimited languages, and multi-byte characters are never split. A short repeating pattern is split at every
    repetition, so runs of different lengths produce the same chunks.
    """
    # Pad between texts so that each text's chunk boundaries are independent of its neighbors in the batch.
    padding = max(radius, GEAR_WINDOW_BYTES)
    lengths = np.column_stack(
        [np.full(len(texts), padding), np.diff(texts.bounds)]
    ).ravel()
    is_text = np.repeat(
        np.arange(len(lengths) + 1) % 2 == 1, np.append(lengths, padding)
    )
    padded_data = np.zeros(len(is_text), np.uint8)
    padded_data[is_text] = texts.data
    padded = TextBatch(padded_data, np.array([0, len(padded_data)]))

    is_excluded = ~(is_text & np.roll(padded.starts_character(), -1))
    scores = (
        gear_hashes(padded_data) >> 1
        | ~padded.is_space() * np.uint16(1 << 15)
        | is_excluded * np.uint16(0xFFFF)
    )
    window_min, width = scores, 1
    while width < radius:
        step = min(width, radius - width)
        window_min = np.minimum(window_min[:-step], window_min[step:])
        width = width + step
    center_scores = scores[radius:-radius]
    is_chunk_end = (
        center_scores <= np.minimum(window_min[: -radius - 1], window_min[radius + 1 :])
    ) & ~is_excluded[radius:-radius]
    chunks = texts.cut_before(np.roll(is_chunk_end[is_text[radius:-radius]], 1))
    return _extend_run_boundaries(texts, chunks, radius + GEAR_WINDOW_BYTES)


def _extend_run_boundaries(
    texts: TextBatch, chunks: Spans, context_bytes: int
) -> Spans:
    """Extend a repeating run's boundaries to both ends, where adjacent text can mask minima for ``context_bytes``."""
    is_duplicate = _consecutive_duplicate_mask(texts, chunks)
    text_indices = ragged.owners(chunks.bounds)
    is_boundary = np.zeros(len(texts.data), bool)
    is_boundary[chunks.starts] = True
    for direction, is_run_edge in (
        (-1, ~is_duplicate & np.roll(is_duplicate, -1)),
        (1, is_duplicate & ~np.roll(is_duplicate, -1)),
    ):
        starts = chunks.starts[is_run_edge]
        lengths = (chunks.ends - chunks.starts)[is_run_edge]
        text_idx = text_indices[is_run_edge]
        for _ in range(context_bytes):
            next_starts = starts + direction * lengths
            active = np.flatnonzero(
                (texts.bounds[text_idx] < next_starts)
                & (next_starts + lengths < texts.bounds[text_idx + 1])
            )
            # The preceding byte must also match, or a boundary could split the word before the run.
            active = active[
                _byte_ranges_equal(
                    texts.data,
                    starts[active] - 1,
                    next_starts[active] - 1,
                    lengths[active] + 1,
                )
            ]
            if not len(active):
                break
            starts = next_starts[active]
            lengths = lengths[active]
            text_idx = text_idx[active]
            is_boundary[starts] = is_boundary[starts + lengths] = True
    return texts.cut_before(is_boundary)


def _consecutive_duplicate_mask(texts: TextBatch, chunks: Spans) -> np.ndarray:
    """Return a mask of the chunks that are identical to the previous chunk in the same text."""
    starts, ends, bounds = chunks
    is_duplicate = ~(
        ragged.run_start_mask(ends - starts)
        | ragged.run_start_mask(ragged.owners(bounds))
    )
    candidates = np.flatnonzero(is_duplicate)
    is_duplicate[candidates] = _byte_ranges_equal(
        texts.data,
        starts[candidates],
        starts[candidates - 1],
        ends[candidates] - starts[candidates],
    )
    return is_duplicate


def _byte_ranges_equal(
    data: np.ndarray, starts: np.ndarray, other_starts: np.ndarray, lengths: np.ndarray
) -> np.ndarray:
    mismatches = (
        data[ragged.concat_ranges(starts, lengths)]
        != data[ragged.concat_ranges(other_starts, lengths)]
    )
    return ragged.sums(mismatches, ragged.lengths_to_bounds(lengths)) == 0


def _hash_chunks(
    batches: Iterator[pa.RecordBatch], radius: int
) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for row_offset, texts in TextBatch.of(batch["text"]).portions():
            chunks = chunk_texts(texts, radius)
            is_duplicate = _consecutive_duplicate_mask(texts, chunks)
            rows = np.flatnonzero(~(is_duplicate & np.roll(is_duplicate, 1)))
            lengths = ragged.sums(
                chunks.ends - chunks.starts, np.append(rows, len(is_duplicate))
            )
            starts = chunks.starts[rows]
            ends = chunks.ends[rows]
            text_idx = ragged.owners(chunks.bounds)[rows]
            offsets = (starts - texts.bounds[text_idx]).astype(np.int32)
            yield pa.record_batch(
                {
                    "digest": pa.array(
                        list(map(xxh3_128_digest, texts.cut_out(starts, ends))),
                        pa.binary(),
                    ),
                    "place": to_struct_array(
                        document=batch["document"].take(row_offset + text_idx),
                        start=offsets,
                    ),
                    "length": lengths.astype(np.int32),
                }
            )


def _remove_passages(
    texts: pa.Array, duplicate_chunks: pa.ListArray, min_bytes: int
) -> pa.StructArray:
    """Remove duplicate passages of at least ``min_bytes``. Only texts with duplicate chunks are converted to Python."""
    affected_rows = np.flatnonzero(duplicate_chunks.is_valid())
    deduped_texts = []
    removed_spans = [[] for _ in range(len(texts))]
    for row in affected_rows.tolist():
        starts, lengths = (
            field.to_numpy() for field in duplicate_chunks[row].values.flatten()
        )
        is_passage_start = starts != np.append(-1, (starts + lengths)[:-1])
        passages = np.column_stack(
            [
                starts[is_passage_start],
                (starts + lengths)[np.roll(is_passage_start, -1)],
            ]
        )
        split_points = [
            0,
            *passages[passages[:, 1] - passages[:, 0] >= min_bytes].ravel().tolist(),
            None,
        ]
        content = texts[row].as_buffer().to_pybytes()
        parts = [
            content[start:end].decode()
            for start, end in zip(split_points, split_points[1:])
        ]
        deduped_texts.append("".join(parts[::2]))
        removed_spans[row] = list(
            map(
                tuple,
                np.cumsum([len(part) for part in parts])[:-1].reshape(-1, 2).tolist(),
            )
        )
    take_indices = np.arange(len(texts))
    take_indices[affected_rows] = len(texts) + np.arange(len(affected_rows))
    return to_struct_array(
        text=pa.concat_arrays([texts, pa.array(deduped_texts, texts.type)]).take(
            take_indices
        ),
        removed_chars=np.array(
            [sum(end - start for start, end in spans) for spans in removed_spans],
            np.int64,
        ),
        removed_spans=pa.array(
            removed_spans,
            pa.list_(pa.struct([("start", pa.int64()), ("end", pa.int64())])),
        ),
    )
