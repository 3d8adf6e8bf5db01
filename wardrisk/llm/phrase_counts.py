"""Count frequent phrases using dynamic itemset counting (Brin et al., 1997).

The corpus is hash-partitioned into shards, which are scanned round-robin. Single words are counted from the first scan.
A longer phrase becomes active on the first scan after both of its subphrases reach the threshold, without waiting for
the cycle to end, and stays active until it has been counted in every shard. One scan thus counts all phrase lengths.

Candidates are never materialized: a task determines whether each occurrence is active from its subphrases. Nearly all
counters stay below the threshold, so they are keyed by 64-bit hash, and a final cycle resolves the text of the frequent
phrases only. With a billion counters, the probability that a given phrase has a hash collision is 1 in 18 billion.

There are nearly as many counters as words, so they are shuffled and stored as packed binary arrays per hash bucket. The
number of buckets scales with the corpus. Only the counters of frequent phrases are unpacked into individual rows.
"""

from collections import defaultdict
from collections.abc import Iterator
from functools import partial, reduce
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import Broadcast
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bit_or,
    call_function,
    coalesce,
    col,
    explode,
    expr,
    lit,
    pmod,
    shiftright,
    xxhash64,
)

from wardrisk.llm import ragged
from wardrisk.llm.frames import store
from wardrisk.llm.texts import TextBatch, to_list_array
from wardrisk.operators.parcels import group_indices_by_value
from wardrisk.workspace import ScratchScope, release, scratch_folder, ship_package

# Phrases never span any of these characters.
PHRASE_DELIMITERS = b".,;:!?\n\v\f\r"
UNKNOWN_LANGUAGE = "und"

NUM_SHARDS = 3

# Approximate bytes of compressed text per one-byte schedule slot. The bit limit caps the schedule's broadcast size.
BYTES_PER_SLOT = 8
MAX_SCHEDULE_BITS = 27

# Per task: the number of occurrences buffered before counting, and the cache capacity for already resolved phrases.
COUNT_BATCH_SIZE = 1 << 22
PHRASE_CACHE_SIZE = 1 << 20

# Approximate bytes of compressed text whose counters are merged by a single task.
BYTES_PER_BUCKET = 16 << 20

# Every task emits the text of each unresolved phrase it finds, so the search starts on a 1-in-N sample of one shard.
FIRST_SEARCH_STEP = 8

_COUNTER_KEY_COLUMNS = ("key", "n_words", "first_scan")
_BUCKET_KEY_COLUMNS = ("bucket", "n_words", "first_scan")
_PACKED_COUNTS_SCHEMA = (
    "bucket int, n_words int, first_scan int, keys binary, counts binary"
)
_IS_DELIMITER = np.isin(np.arange(256), list(PHRASE_DELIMITERS))


class ScanSchedule:
    """Track the scan after which each phrase reached the threshold, in a hash table of ``2 ** bits`` slots.

    A slot stores the earliest scan among its phrases and is never overwritten. A collision can therefore activate a
    phrase early or unnecessarily, but every activated phrase is counted exactly once per shard.
    """

    def __init__(
        self, spark: SparkSession, bits: int, n_shards: int, max_words: int
    ) -> None:
        self.n_shards = n_shards
        self.max_words = max_words
        # `scan` is the index of the next scan. Each slot holds the first scan at which it is known to be frequent, or 0.
        self.scan = 0
        self.slots = spark.sparkContext.broadcast(
            np.zeros(1 << bits, np.min_scalar_type(n_shards * max_words + 1))
        )

    def record(self, frequent_keys: DataFrame) -> bool:
        """Finish a scan, recording the keys that reached the threshold in it. Return True if any slot was newly set."""
        previous_slots, self.scan = self.slots, self.scan + 1
        is_frequent = np.unpackbits(
            slot_bitmap(frequent_keys, len(previous_slots.value)),
            count=len(previous_slots.value),
            bitorder="little",
        )
        is_new = is_frequent & (previous_slots.value == 0)
        if is_new.any():
            self.slots = frequent_keys.sparkSession.sparkContext.broadcast(
                np.where(is_new, self.scan, previous_slots.value)
            )
            previous_slots.destroy()
        return self.slots is not previous_slots


def frequent_phrases(
    docs: DataFrame,
    min_count: int,
    max_words: int,
    n_shards: int = NUM_SHARDS,
    schedule_bits: int = MAX_SCHEDULE_BITS,
) -> DataFrame:
    """Return all phrases of up to ``max_words`` words that occur at least ``min_count`` times in a language.

    The output columns are ``lang``, ``phrase``, ``n_words`` and ``count``. A phrase is a sequence of consecutive words
    that does not span any of the ``PHRASE_DELIMITERS``, ASCII-lowercased and joined by single spaces. Overlapping
    occurrences are all counted. The empty phrase occurs once per word of its language. Neither ``n_shards`` nor
    ``schedule_bits``, which limits the schedule's size, affects the result.
    """
    if min(min_count, max_words, n_shards) < 1 or not 0 <= schedule_bits <= 30:
        raise ValueError(
            "min_count, max_words and n_shards must be at least 1, and schedule_bits at most 30"
        )
    ship_package(docs.sparkSession)
    with ScratchScope() as scratch:
        shards, n_bytes = _write_shards(docs, n_shards)
        bits = min((n_bytes // BYTES_PER_SLOT).bit_length(), schedule_bits)
        schedule = ScanSchedule(docs.sparkSession, bits, n_shards, max_words)
        n_buckets = max(
            docs.sparkSession.sparkContext.defaultParallelism,
            n_bytes // BYTES_PER_BUCKET,
        )
        counters = _count_in_cycles(shards, schedule, min_count, n_buckets)
        phrases = _resolve_phrase_text(counters, shards, schedule).select(
            "lang", "phrase", "n_words", "count"
        )
        schedule.slots.destroy()
        return scratch.keep(phrases)


def slot_bitmap(counters: DataFrame, n_slots: int) -> np.ndarray:
    """Return a packed bitmap of the slots that any ``key`` maps to. Collects at most one row per 64 slots."""
    slot = pmod("key", lit(n_slots)).cast("int")
    packed = counters.groupBy(shiftright(slot, 6)).agg(
        bit_or(call_function("shiftleft", expr("1L"), slot))
    )
    indices, bitmasks = (column.to_numpy() for column in packed.toArrow().columns)
    bitmap = np.zeros(n_slots // 64 + 1, "<i8")
    bitmap[indices] = bitmasks
    return bitmap.view(np.uint8)


def count_active_phrases(
    batches: Iterator[pa.RecordBatch], schedule: ScanSchedule
) -> Iterator[pa.RecordBatch]:
    """Yield partial counts for the phrases active in this scan. Input rows need ``seed``, the hash of their language.

    Each output batch holds phrases with the same length and first scan, sorted by key.
    """
    frequent_from = schedule.slots.value
    oldest_active_scan = schedule.scan - schedule.n_shards + 1
    buffers, n_buffered = defaultdict(list), 0

    def flush_counts() -> Iterator[pa.RecordBatch]:
        while buffers:
            group_key, chunks = buffers.popitem()
            keys, counts = np.unique(np.concatenate(chunks), return_counts=True)
            columns = [
                keys,
                *(np.full(len(keys), value, np.int32) for value in group_key),
                counts,
            ]
            yield pa.record_batch(columns, names=[*_COUNTER_KEY_COLUMNS, "count"])

    for words in _Words.of(batches):
        for n_words, (_, keys, first_scans) in enumerate(
            words.candidates(frequent_from, schedule.max_words)
        ):
            active_idx = np.flatnonzero(first_scans >= max(oldest_active_scan, 0))
            for first_scan, group_idx in group_indices_by_value(
                first_scans[active_idx].astype(int)
            ):
                buffers[n_words, first_scan].append(keys[active_idx[group_idx]])
            n_buffered += len(active_idx)
        if n_buffered >= COUNT_BATCH_SIZE:
            yield from flush_counts()
            n_buffered = 0
    yield from flush_counts()


def spell_wanted(
    batches: Iterator[pa.RecordBatch], schedule: ScanSchedule, wanted: Broadcast
) -> Iterator[pa.RecordBatch]:
    """Yield key, language and text, at least once, for each counted phrase whose slot is set in bitmap ``wanted``."""
    frequent_from = schedule.slots.value
    # Direct-mapped cache of emitted keys. Each entry starts with a key that maps elsewhere, to prevent false hits.
    key_cache = np.arange(PHRASE_CACHE_SIZE) + 1
    for words in _Words.of(batches):
        for n_words, (positions, keys, _) in enumerate(
            words.candidates(frequent_from, schedule.max_words)
        ):
            slots = keys & len(frequent_from) - 1
            is_new = (wanted.value.take(slots >> 3) >> (slots & 7) & 1 > 0) & (
                _entries(key_cache, keys) != keys
            )
            keys, first_idx = np.unique(keys[is_new], return_index=True)
            key_cache[keys % len(key_cache)], positions = (
                keys,
                positions[is_new][first_idx],
            )
            yield pa.record_batch(
                {
                    "key": keys,
                    "lang": words.languages(positions),
                    "phrase": words.phrases(positions, n_words),
                }
            )


class _Candidates(NamedTuple):
    """Same-length phrase occurrences: start positions, hashes, and the scan from which all subphrases were frequent."""

    at: np.ndarray
    keys: np.ndarray
    since: np.ndarray


class _Words:
    """Tokenized texts for a batch of rows with ``lang`` and ``seed`` columns."""

    def __init__(self, rows: pa.RecordBatch, texts: TextBatch) -> None:
        is_delimiter = _IS_DELIMITER.take(texts.data)
        self._rows = rows
        self._texts = texts
        self._spans = texts.runs(~(is_delimiter | texts.is_space()))
        self._opens_piece = np.zeros(len(self._spans.starts) + 1, bool)
        self._opens_piece[
            np.searchsorted(self._spans.starts, np.flatnonzero(is_delimiter))
        ] = True
        self._opens_piece[self._spans.bounds] = True

    @classmethod
    def of(cls, batches: Iterator[pa.RecordBatch]) -> Iterator["_Words"]:
        for batch in batches:
            for offset, texts in TextBatch.of(batch["text"]).portions():
                yield cls(batch.slice(offset, len(texts)), texts.ascii_lower())

    def candidates(
        self, frequent_from: np.ndarray, max_words: int
    ) -> Iterator[_Candidates]:
        """For each length starting at 0, yield the occurrences of phrases whose subphrases are all frequent."""
        hashes = self._texts.hashes(self._spans)
        keys = self._rows["seed"].to_numpy().repeat(np.diff(self._spans.bounds))
        positions = np.arange(len(hashes))
        first_scans = np.zeros(len(hashes), frequent_from.dtype)
        yield _Candidates(positions, keys, first_scans)
        for n_words in range(max_words):
            if n_words:
                slot_scans = _entries(frequent_from, keys)
                is_adjacent = (np.diff(positions) == 1) & ~self._opens_piece.take(
                    positions[1:]
                )
                pair_idx = np.flatnonzero(
                    is_adjacent & (slot_scans[:-1] > 0) & (slot_scans[1:] > 0)
                )
                first_scans = np.maximum(first_scans, slot_scans)
                positions = positions.take(pair_idx)
                keys = keys.take(pair_idx)
                first_scans = np.maximum(first_scans[:-1], first_scans[1:]).take(
                    pair_idx
                )
            keys = ragged.mix64(
                keys.view(np.uint64) + hashes[n_words:].take(positions)
            ).view(np.int64)
            yield _Candidates(positions, keys, first_scans)

    def languages(self, positions: np.ndarray) -> pa.Array:
        return self._rows["lang"].take(
            np.searchsorted(self._spans.bounds, positions, "right") - 1
        )

    def phrases(self, positions: np.ndarray, n_words: int) -> pa.Array:
        if not n_words:
            return pa.repeat("", len(positions))
        offsets = np.append(
            np.column_stack(self._spans[:2]), len(self._texts.data)
        ).astype(np.int32)
        words_and_gaps = pa.StringArray.from_buffers(
            len(offsets) - 1, *map(pa.py_buffer, (offsets, self._texts.data))
        )
        return pc.binary_join_element_wise(
            *(words_and_gaps.take(2 * (positions + i)) for i in range(n_words)), " "
        )


def _entries(table: np.ndarray, keys: np.ndarray) -> np.ndarray:
    return table.take(keys & len(table) - 1)


def _write_shards(docs: DataFrame, n_shards: int) -> tuple[DataFrame, int]:
    """Write the texts partitioned by ``shard``, so each scan reads one partition. Return them and their size in bytes."""
    lang = coalesce(col("lang").cast("string"), lit(UNKNOWN_LANGUAGE)).alias("lang")
    texts = docs.where("text != ''").select(
        lang, "text", pmod(F.hash("text"), lit(n_shards)).alias("shard")
    )
    folder = scratch_folder(docs.sparkSession)
    texts.write.partitionBy("shard").parquet(folder.path)
    shards, (n_bytes, _, _) = (
        docs.sparkSession.read.schema(texts.schema).parquet(folder.path),
        folder.signature(),
    )
    return shards.withColumn("seed", xxhash64("lang")), n_bytes


def _count_in_cycles(
    shards: DataFrame, schedule: ScanSchedule, min_count: int, n_buckets: int
) -> DataFrame:
    """Return the counters that reach ``min_count``. Scanning stops one cycle after the last new frequent subphrase."""
    counters, n_scans = None, schedule.n_shards
    while schedule.scan < n_scans:
        shard = shards.where(col("shard") == schedule.scan % schedule.n_shards).select(
            "seed", "text"
        )
        count_fn = partial(_count_and_pack, schedule=schedule, n_buckets=n_buckets)
        packed_counts = shard.mapInArrow(count_fn, _PACKED_COUNTS_SCHEMA).withColumn(
            "carried", lit(False)
        )
        if counters is not None:
            packed_counts = packed_counts.union(
                counters.drop("crossed").withColumn("carried", lit(True))
            )
        merged = _merge_packed_counts(
            packed_counts, n_buckets, min_count, schedule.scan + 1 - schedule.n_shards
        )
        previous_counters = counters
        counters = store(merged)
        if previous_counters is not None:
            release(previous_counters)
        subphrases = counters.where(col("n_words").between(1, schedule.max_words - 1))
        if schedule.record(subphrases.select(explode("crossed").alias("key"))):
            n_scans = schedule.scan + schedule.n_shards
    return counters.drop("crossed").mapInArrow(
        _unpack_to_rows, "key long, n_words int, count long"
    )


def _count_and_pack(
    batches: Iterator[pa.RecordBatch], schedule: ScanSchedule, n_buckets: int
) -> Iterator[pa.RecordBatch]:
    """Count active phrases and pack them by bucket. Buckets are equal key ranges, so each is a slice of a sorted batch."""
    for batch in count_active_phrases(batches, schedule):
        keys = batch["key"].to_numpy()
        counts = batch["count"].to_numpy()
        buckets = ((keys >> 32) + (1 << 31)) * n_buckets >> 32
        starts = np.flatnonzero(ragged.run_start_mask(buckets))
        group_columns = {
            name: batch[name].take(starts) for name in _BUCKET_KEY_COLUMNS[1:]
        }
        yield pa.record_batch(
            {"bucket": buckets[starts].astype(np.int32)}
            | group_columns
            | _pack_counts(keys, counts, starts)
        )


def _merge_packed_counts(
    packed_counts: DataFrame, n_buckets: int, min_count: int, last_complete_scan: int
) -> DataFrame:
    """Merge the packed counts into one row per bucket key, listing the keys that just ``crossed`` the threshold.

    Counters started at or before ``last_complete_scan`` have covered every shard, and are pruned unless frequent.
    """

    def merge_group(group: pa.Table) -> pa.Table:
        keys, counts = _unpack_counts(group)
        order = np.argsort(keys, kind="stable")
        starts = np.flatnonzero(ragged.run_start_mask(keys := keys.take(order)))
        keys = keys.take(starts)
        counts = np.add.reduceat(counts.take(order), starts)
        previous_keys, previous_counts = _unpack_counts(group.filter(group["carried"]))
        is_frequent = counts >= min_count
        newly_frequent = np.setdiff1d(
            keys[is_frequent],
            previous_keys[previous_counts >= min_count],
            assume_unique=True,
        )
        if group["first_scan"][0].as_py() <= last_complete_scan:
            keys = keys[is_frequent]
            counts = counts[is_frequent]
        merged = {name: group[name][:1] for name in _BUCKET_KEY_COLUMNS} | _pack_counts(
            keys, counts, np.zeros(1, int)
        )
        return pa.table(
            merged
            | {
                "crossed": to_list_array(
                    newly_frequent, np.array([0, len(newly_frequent)])
                )
            }
        ).slice(0, min(len(keys), 1))

    by_bucket_key = packed_counts.repartitionById(n_buckets, "bucket").groupBy(
        *_BUCKET_KEY_COLUMNS
    )
    return by_bucket_key.applyInArrow(
        merge_group, f"{_PACKED_COUNTS_SCHEMA}, crossed array<long>"
    )


def _unpack_to_rows(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for packed_row in (
        batch.slice(i, 1) for batch in batches for i in range(len(batch))
    ):
        keys, counts = _unpack_counts(packed_row)
        yield pa.record_batch(
            {
                "key": keys,
                "n_words": pa.repeat(packed_row["n_words"][0], len(keys)),
                "count": counts,
            }
        )


def _pack_counts(
    keys: np.ndarray, counts: np.ndarray, starts: np.ndarray
) -> dict[str, list[bytes]]:
    """Split keys and counts at ``starts`` and serialize each chunk, using the smallest dtype that fits its counts."""
    downcast_counts = (
        chunk.astype(np.min_scalar_type(chunk.max(initial=0)))
        for chunk in np.split(counts, starts[1:])
    )
    columns = {"keys": np.split(keys, starts[1:]), "counts": downcast_counts}
    return {
        name: [chunk.tobytes() for chunk in chunks] for name, chunks in columns.items()
    }


def _unpack_counts(
    packed_counts: pa.Table | pa.RecordBatch,
) -> tuple[np.ndarray, np.ndarray]:
    keys = [np.empty(0, np.int64)]
    counts = [np.empty(0, np.int64)]
    for key_bytes, count_bytes in zip(packed_counts["keys"], packed_counts["counts"]):
        keys.append(np.frombuffer(key_bytes.as_buffer(), np.int64))
        counts.append(
            np.frombuffer(
                buffer := count_bytes.as_buffer(), f"u{buffer.size // len(keys[-1])}"
            )
        )
    return np.concatenate(keys), np.concatenate(counts, dtype=np.int64)


def _resolve_phrase_text(
    counters: DataFrame, shards: DataFrame, schedule: ScanSchedule
) -> DataFrame:
    """Add ``lang`` and ``phrase`` to the counters. Each pass searches only for the keys that are still unresolved."""
    in_first_shard, *other_shard_filters = (
        col("shard") == shard_id for shard_id in range(schedule.n_shards)
    )
    resolved = []
    in_sample = pmod(xxhash64("text"), lit(FIRST_SEARCH_STEP)) == 0
    for predicate in (
        in_first_shard & in_sample,
        in_first_shard & ~in_sample,
        *other_shard_filters,
    ):
        unresolved_slots = shards.sparkSession.sparkContext.broadcast(
            slot_bitmap(counters, len(schedule.slots.value))
        )
        resolve_fn = partial(spell_wanted, schedule=schedule, wanted=unresolved_slots)
        phrase_texts = shards.where(predicate).mapInArrow(
            resolve_fn, "key long, lang string, phrase string"
        )
        joined = store(counters.join(phrase_texts.distinct(), "key", "left"))
        unresolved_slots.destroy()
        resolved.append(joined.where("phrase IS NOT NULL"))
        counters = joined.where("phrase IS NULL").drop("lang", "phrase")
        if counters.isEmpty():
            break
    return reduce(DataFrame.union, resolved)
