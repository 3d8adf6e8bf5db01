"""Vectorized word splitting and hashing on the UTF-8 bytes of an Arrow batch of texts, avoiding Python loops."""

from __future__ import annotations

from collections.abc import Callable, Iterator
from dataclasses import dataclass
from functools import cached_property
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, SparkSession
from pyspark.sql.functions import arrow_udf

from wardrisk.llm import ragged
from wardrisk.workspace import ship_package

# Tasks process each batch in sub-batches of this size, so peak memory is bounded by the longest text.
SUB_BATCH_BYTES = 1 << 19

LOW_BYTE_MASKS = np.array([(1 << 8 * count) - 1 for count in range(9)], np.uint64)


class Spans(NamedTuple):
    """Byte ranges in ascending order. The spans of text ``i`` are at indices ``bounds[i]:bounds[i + 1]``."""

    starts: np.ndarray
    ends: np.ndarray
    bounds: np.ndarray


@dataclass(frozen=True)
class TextBatch:
    """Texts in one byte buffer. Text ``i`` is ``data[bounds[i]:bounds[i + 1]]``, and nulls are treated as empty."""

    data: np.ndarray
    bounds: np.ndarray

    @classmethod
    def of(cls, column: pa.Array) -> TextBatch:
        binary = column.cast(pa.large_binary())
        binary = binary.fill_null(b"") if binary.null_count else binary
        _, offsets, data = binary.buffers()
        bounds = np.frombuffer(offsets, np.int64)[binary.offset :]
        return cls(np.frombuffer(data or b"", np.uint8), bounds).between(0, len(binary))

    def __len__(self) -> int:
        return len(self.bounds) - 1

    def between(self, start: int, stop: int) -> TextBatch:
        bounds = self.bounds[start : stop + 1]
        return TextBatch(self.data[bounds[0] : bounds[-1]], bounds - bounds[0])

    def portions(self) -> Iterator[tuple[int, TextBatch]]:
        """Yield consecutive sub-batches of whole texts, each with the index of its first text."""
        for start, stop in ragged.portions(self.bounds, SUB_BATCH_BYTES):
            yield start, self.between(start, stop)

    def ascii_lower(self) -> TextBatch:
        return TextBatch(
            self.data + (self.data - ord("A") < 26) * np.uint8(32), self.bounds
        )

    def lower(self) -> TextBatch:
        strings = pa.LargeStringArray.from_buffers(
            len(self), pa.py_buffer(self.bounds), pa.py_buffer(self.data)
        )
        return TextBatch.of(pc.utf8_lower(strings))

    def is_space(self) -> np.ndarray:
        return (self.data == ord(" ")) | (self.data - ord("\t") < 5)

    def starts_character(self) -> np.ndarray:
        return self.data >> 6 != 0b10

    def words(self) -> Spans:
        """Return the spans of words delimited by ASCII whitespace."""
        return self.runs(~self.is_space())

    def terms(self) -> Spans:
        """Return the spans of alphanumeric terms.

        All non-ASCII characters count as alphanumeric except Latin-1, general and CJK punctuation. Chinese and Japanese
        are written without spaces, so each ideograph or kana is a separate term.
        """
        data = self.data
        is_term_byte = (
            ((data | 32) - ord("a") < 26) | (data - ord("0") < 10) | (data >= 0x80)
        )
        lead_offsets = np.flatnonzero((data == 0xC2) | (data - 0xE2 < 2))
        is_latin1 = data[lead_offsets] == 0xC2
        is_punct = is_latin1 | np.isin(
            data[lead_offsets].astype(int) << 8 | data[lead_offsets + 1],
            [0xE280, 0xE281, 0xE380],
        )
        is_term_byte[
            ragged.concat_ranges(
                lead_offsets[is_punct], np.where(is_latin1, 2, 3)[is_punct]
            )
        ] = False
        cjk_starts = np.flatnonzero(data - 0xE3 < 7)
        return self.runs(is_term_byte, cjk_starts, cjk_starts + 3)

    def runs(self, mask: np.ndarray, *split_points: np.ndarray) -> Spans:
        """Return the maximal runs of bytes selected by ``mask``, split at text boundaries and at ``split_points``."""
        before = np.concatenate([[False], mask])
        after = np.concatenate([mask, [False]])
        is_start = after & ~before
        is_end = before & ~after
        for offsets in (self.bounds, *split_points):
            is_start[offsets], is_end[offsets] = after[offsets], before[offsets]
        starts = np.flatnonzero(is_start)
        return Spans(
            starts, np.flatnonzero(is_end), np.searchsorted(starts, self.bounds)
        )

    def cut_before(self, mask: np.ndarray) -> Spans:
        """Split the buffer into contiguous spans, starting a new one at each text and each byte set in ``mask``."""
        is_boundary = np.append(mask, True)
        is_boundary[self.bounds] = True
        boundaries = np.flatnonzero(is_boundary)
        return Spans(
            boundaries[:-1], boundaries[1:], np.searchsorted(boundaries, self.bounds)
        )

    def octets(self, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
        """Return the first eight bytes of each range as a zero-padded integer. An empty range yields zero."""
        return (
            self._octet_at[np.minimum(starts, ends)]
            & LOW_BYTE_MASKS[np.clip(ends - starts, 0, 8)]
        )

    def hashes(self, spans: Spans) -> np.ndarray:
        """Return a 64-bit hash of the bytes of each span."""
        starts, ends, _ = spans
        hashes = ragged.mix64(
            self.octets(starts, ends)
            + (ends - starts).astype(np.uint64) * ragged.GOLDEN_GAMMA
        )
        long_spans = np.flatnonzero(ends - starts > 8)
        n_tail_blocks = (ends[long_spans] - starts[long_spans] - 1) // 8
        block_idx = ragged.concat_ranges(1, n_tail_blocks)
        span_idx = np.repeat(long_spans, n_tail_blocks)
        tail_blocks = self.octets(
            starts[span_idx] + 8 * block_idx, ends[span_idx]
        ) ^ ragged.mix64(block_idx)
        hashes[long_spans] += ragged.sums(
            ragged.mix64(tail_blocks), ragged.lengths_to_bounds(n_tail_blocks)
        )
        return hashes

    def cut_out(self, starts: np.ndarray, ends: np.ndarray) -> list[bytes]:
        content = self.data.tobytes()
        return [
            content[start:end] for start, end in zip(starts.tolist(), ends.tolist())
        ]

    @cached_property
    def _octet_at(self) -> np.ndarray:
        padded = np.concatenate([self.data, np.zeros(8, np.uint8)])
        return np.ndarray(len(self.data) + 1, "<u8", padded, strides=(1,))


def apply_text_udf(
    spark: SparkSession,
    func: Callable[[TextBatch], pa.Array],
    text: Column,
    data_type: str,
) -> Column:
    """Apply ``func`` as an Arrow UDF, without a shuffle. It must return one value per text in a sub-batch."""
    ship_package(spark)

    def process_batch(column: pa.Array) -> pa.Array:
        return pa.concat_arrays(
            [func(sub_batch) for _, sub_batch in TextBatch.of(column).portions()]
        )

    return arrow_udf(process_batch, data_type)(text)


def to_struct_array(**fields: np.ndarray | pa.Array) -> pa.StructArray:
    return pa.StructArray.from_arrays(list(fields.values()), names=list(fields))


def to_list_array(values: np.ndarray | pa.Array, bounds: np.ndarray) -> pa.ListArray:
    return pa.ListArray.from_arrays(bounds.astype(np.int32), values)
