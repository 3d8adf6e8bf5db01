"""Benchmark decontamination: find training documents that contain test items.

Questions and answers are separate entries in a BM25 index. Every passage of every document is run as a query using
block-max WAND, and the retrieved candidates are verified by n-gram overlap with the item's question and answer.

Each entry's threshold is derived from the leak rules. It is the summed weight of the lowest-weighted terms, taking the
minimum number that a leak must share with the entry, so retrieval misses nothing that verification would accept.

Passages overlap by half and are at least twice as long as the items they are compared with, so any copy of an item is
fully contained in one passage. Items of very different lengths therefore use separate indexes.
"""

import math
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import Broadcast
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    arrow_udf,
    avg,
    ceil,
    coalesce,
    col,
    collect_list,
    collect_set,
    concat,
    count,
    explode_outer,
    expr,
    greatest,
    least,
    lit,
    log1p,
    pmod,
    regexp_extract,
    sort_array,
    substr,
    transform,
    when,
)

from wardrisk.llm import ragged
from wardrisk.llm.frames import (
    join_lookup,
    without_broadcast,
    document_key,
    store,
    unique_column_name,
)
from wardrisk.llm.shared_runs import count_matched_words
from wardrisk.llm.texts import TextBatch, to_list_array, apply_text_udf, to_struct_array
from wardrisk.llm.wand import InvertedIndex
from wardrisk.workspace import ScratchScope

# Approximate number of words per broadcast index shard. The corpus is scanned once per shard.
SHARD_WORDS = 1_000_000

# Each entry's weights are scaled so that its threshold equals this integer, then rounded up.
THRESHOLD = 1 << 20

# Growth factor between successive passage lengths.
STRIDE_FACTOR = 4

_LEAK_FIELDS = (
    "item_id: long, score: double, question_overlap: double, answer_overlap: double"
)
_LEAKS_SCHEMA = f"array<struct<{_LEAK_FIELDS}, is_short: boolean>>"


@dataclass(frozen=True)
class LeakRules:
    """Indexing parameters and leak detection thresholds."""

    # Stride, in words, of the shortest passages.
    stride: int = 64
    # N-gram size of index terms, at most ``run_words``. Unigrams find the same leaks but retrieve far more candidates.
    term_words: int = 2
    k1: float = 1.2
    b: float = 0.75
    # An item word is matched if it is part of an n-gram of this size that also occurs in the passage.
    run_words: int = 3
    # A leak must match this fraction of the question or answer, and ``min_matched_words`` in total (or the whole item).
    min_overlap: float = 0.5
    min_matched_words: int = 8
    # Shorter items can match by chance, so they are reported separately from leaks.
    min_item_words: int = 4

    def __post_init__(self) -> None:
        if not (
            1 <= self.term_words <= self.run_words
            and 0 < self.min_overlap <= 1
            and self.stride >= 1
        ):
            raise ValueError(
                "terms need 1 to run_words words, min_overlap must lie in (0, 1] and stride be positive"
            )

    def is_leak(self, matched_counts: np.ndarray, lengths: np.ndarray) -> np.ndarray:
        """Check whether matched word counts qualify as a leak. The last axis holds (question, answer)."""
        has_min_words = matched_counts.sum(axis=-1) >= np.minimum(
            self.min_matched_words, lengths.sum(axis=-1)
        )
        return has_min_words & (
            matched_counts / np.maximum(lengths, 1) >= self.min_overlap
        ).any(axis=-1)

    def terms_needed(self, length: Column, other_length: Column) -> Column:
        """Return the number of matching terms at which a field must be retrieved so that no leak is missed.

        The result is null if the field needs no index entry. A field too short to be a leak on its own is covered by
        the item's other field, which must supply the remaining matched words.
        """
        min_total = least(lit(self.min_matched_words), length + other_length)

        def min_field_matches(field_len: Column, other_len: Column) -> Column:
            return greatest(
                ceil(self.min_overlap * field_len - 1e-9), min_total - other_len
            )

        def relies_on_other(field_len: Column, other_len: Column) -> Column:
            return (field_len > 0) & (
                min_total - field_len > min_field_matches(field_len, other_len)
            )

        run_len = least(lit(self.run_words), length)
        term_len = least(lit(self.term_words), length)
        min_words = greatest(
            run_len,
            least(
                min_field_matches(length, other_length),
                when(relies_on_other(other_length, length), min_total - other_length),
            ),
        )
        return when(
            (length > 0) & ~relies_on_other(length, other_length),
            ceil(min_words * (run_len - term_len + 1) / run_len),
        )


def split_answers(benchmark: DataFrame) -> DataFrame:
    """Split each item's ``text`` into an ``answer`` (the last sentence or line) and a ``question`` (the rest)."""
    question = regexp_extract("text", r"(?s)^.*(?:[.!?]\s|\n)(?=\s*\S)", 0)
    answer = substr("text", F.length(question) + 1)
    is_unsplit = question == ""
    return benchmark.withColumns(
        {
            "question": when(is_unsplit, col("text")).otherwise(question),
            "answer": when(~is_unsplit, answer),
        }
    )


def find_leaks(
    docs: DataFrame, items: DataFrame, rules: LeakRules = LeakRules()
) -> DataFrame:
    """Search full document texts for ``items``, which have an integer ``item_id``, a ``question`` and an ``answer``.

    Texts are tokenized into lowercase alphanumeric words, so matching ignores punctuation, case and line breaks. In
    Chinese and Japanese, each character is a word. A text contains an item if any passage satisfies ``rules``.

    Adds ``contaminated`` and ``leaks``. ``leaks`` lists each matched item in ascending id order, with the best
    ``score`` among the matching passages (normalized by the entry's self-score) and their best question and answer
    overlaps. The overlap is null for a field with no words. Items shorter than ``min_item_words`` do not count as
    contamination, and their ids are reported in ``short_items``.

    Null or empty texts and items with no words never match, and an empty input produces an empty result. Texts and
    items may be any length. Duplicate items count once. Documents are not shuffled if the benchmark fits in one shard.
    """
    spark = docs.sparkSession
    no_matches = array().cast(_LEAKS_SCHEMA)
    matches_col = unique_column_name(docs, "held")

    def search_shard(shard: Broadcast) -> Column:
        return apply_text_udf(
            spark, lambda texts: shard.value.search(texts), col("text"), _LEAKS_SCHEMA
        )

    with ScratchScope() as scratch:
        matches, shard, prior_matches = no_matches, None, None
        for rows in _index_shards(items, rules):
            if shard is not None:
                shard_matches = store(
                    docs.select(
                        document_key().alias("document"),
                        explode_outer(matches).alias("item"),
                    )
                )
                prior_matches = (
                    shard_matches
                    if prior_matches is None
                    else prior_matches.union(shard_matches)
                )
                shard.destroy()
            shard = spark.sparkContext.broadcast(ItemIndex(rows, rules))
            matches = search_shard(shard)
        with_matches = docs.withColumn(matches_col, matches)
        if prior_matches is not None:
            matches_by_doc = (
                prior_matches.dropna()
                .groupBy("document")
                .agg(collect_set("item").alias("items"))
            )
            with_matches = join_lookup(
                with_matches,
                document_key(),
                without_broadcast(scratch.keep(store(matches_by_doc))),
                lambda prior: {
                    matches_col: sort_array(
                        concat(matches_col, coalesce(prior["items"], no_matches))
                    )
                },
            )
    leaks = transform(
        F.filter(matches_col, lambda item: ~item["is_short"]),
        lambda item: item.dropFields("is_short"),
    )
    short_items = F.filter(matches_col, lambda item: item["is_short"])["item_id"]
    with_leaks = with_matches.withColumns(
        {"leaks": leaks, "short_items": short_items}
    ).drop(matches_col)
    return with_leaks.withColumn("contaminated", F.size("leaks") > 0)


def index_items(items: DataFrame, rules: LeakRules) -> DataFrame:
    """Build one row per distinct non-empty item, with ``question`` and ``answer`` word hashes and index ``entries``.

    Each entry has its n-gram size ``term_words``, ``postings`` of (term, BM25 ``weight``), and a ``threshold``.
    """
    fields = (
        apply_text_udf(items.sparkSession, _word_hash_lists, col(name), "array<long>")
        for name in ("question", "answer")
    )
    tokenized = (
        items.select(col("item_id").cast("long"), *fields)
        .toDF("item_id", "question", "answer")
        .distinct()
    )
    keyed = store(
        tokenized.selectExpr(
            "*",
            "xxhash64(*, size(answer)) AS item",
            "size(question) + size(answer) n_words",
        )
    )

    length = F.size("words")
    entry_cols = ("item", "field", "term_words", "needed", "length")
    term_words = least(lit(rules.term_words), length)
    size_cols = {
        "term_words": term_words,
        "needed": rules.terms_needed(length, col("n_words") - length),
    }
    entries = keyed.selectExpr(
        "item", "n_words", "posexplode(array(question, answer)) AS (field, words)"
    )
    entries = entries.withColumns(
        size_cols | {"length": length - term_words + 1}
    ).where("needed IS NOT NULL")
    terms = entries.select(
        *entry_cols, explode_outer(_term_lists("words", "term_words")).alias("term")
    )
    postings = store(
        terms.groupBy(*entry_cols, "term").agg(count("*").alias("frequency"))
    )
    n_entries, mean_length = entries.agg(count("*"), avg("length")).first()

    doc_freq = count("*")
    term_freq = col("frequency")
    term_idf = store(
        postings.groupBy("term").agg(
            log1p((n_entries - doc_freq + 0.5) / (doc_freq + 0.5)).alias("idf")
        )
    )
    saturation = rules.k1 * (1 - rules.b + rules.b * col("length") / (mean_length or 1))
    weight = col("idf") * term_freq * (rules.k1 + 1) / (term_freq + saturation)
    sorted_weights_sql = "sort_array(flatten(collect_list(array_repeat(weight / frequency, int(frequency)))))"
    threshold_sql = f"aggregate(slice({sorted_weights_sql}, 1, int(needed)), 0D, (total, each) -> total + each) AS threshold"
    entry_struct = expr(
        f"struct(term_words, collect_list(struct(term, weight)) AS postings, {threshold_sql}) AS entry"
    )
    weighted_entries = (
        postings.join(term_idf, "term")
        .withColumn("weight", weight)
        .groupBy(*entry_cols)
        .agg(entry_struct)
    )
    return keyed.join(
        weighted_entries.groupBy("item").agg(collect_list("entry").alias("entries")),
        "item",
    )


class ItemIndex:
    """An in-memory search index over one bounded shard of ``index_items`` rows, queried within a task."""

    def __init__(self, rows: pa.Table, rules: LeakRules) -> None:
        self._rules = rules
        self._item_ids = rows["item_id"].combine_chunks()
        self._fields = [
            _flatten_lists(rows[name].combine_chunks())
            for name in ("question", "answer")
        ]
        self._lengths = np.column_stack([np.diff(bounds) for _, bounds in self._fields])
        strides = np.full(len(rows), rules.stride)
        while (too_short := strides < self._lengths.sum(axis=1)).any():
            strides[too_short] *= STRIDE_FACTOR

        entry_lists = rows["entries"].combine_chunks()
        entries = entry_lists.flatten()
        self._item_of = pc.list_parent_indices(entry_lists).to_numpy()
        entry_ids = pc.list_parent_indices(entries.field("postings")).to_numpy()
        terms, weights = (
            column.to_numpy()
            for column in entries.field("postings").flatten().flatten()
        )
        weights = np.ceil(
            weights / entries.field("threshold").to_numpy()[entry_ids] * THRESHOLD
        ).astype(np.int64)
        self._own_scores = np.bincount(entry_ids, weights)
        index_keys = np.column_stack(
            [strides[self._item_of], entries.field("term_words")]
        )
        self._indexes = {}
        for index_key in np.unique(index_keys, axis=0).tolist():
            mask = (index_keys == index_key).all(axis=1)[entry_ids]
            self._indexes[*index_key] = InvertedIndex(
                terms[mask], entry_ids[mask], weights[mask]
            )

    def search(self, texts: TextBatch) -> pa.ListArray:
        words, bounds = _hash_words(texts)
        keys = [np.empty(0, np.int64)]
        metrics = [np.empty((0, 3))]
        for passages, items, scores in self.retrieve(words, bounds):
            field_counts = (
                count_matched_words(
                    field, items, words, passages, self._rules.run_words
                )
                for field in self._fields
            )
            matched_counts = np.column_stack(list(field_counts))
            is_leak = self._rules.is_leak(matched_counts, self._lengths[items])
            keys.append(
                (np.searchsorted(bounds, passages[is_leak, 0], "right") - 1) << 32
                | items[is_leak]
            )
            metrics.append(
                np.column_stack(
                    [scores, matched_counts / np.maximum(self._lengths[items], 1)]
                )[is_leak]
            )
        keys, key_indices = np.unique(np.concatenate(keys), return_inverse=True)
        best, items = np.zeros((len(keys), 3)), keys & 0xFFFFFFFF
        np.maximum.at(best, key_indices, np.concatenate(metrics))
        matches = to_struct_array(
            item_id=self._item_ids.take(items),
            score=best[:, 0].round(4),
            question_overlap=pa.array(best[:, 1], mask=self._lengths[items, 0] == 0),
            answer_overlap=pa.array(best[:, 2], mask=self._lengths[items, 1] == 0),
            is_short=self._lengths[items].sum(axis=1) < self._rules.min_item_words,
        )
        return to_list_array(
            matches, np.searchsorted(keys >> 32, np.arange(len(texts) + 1))
        )

    def retrieve(
        self, words: np.ndarray, bounds: np.ndarray
    ) -> Iterator[tuple[np.ndarray, ...]]:
        """Yield batches of (passage, item, score) that reach an entry's threshold. Passages are (start, end) pairs."""
        word_to_text = ragged.owners(bounds)
        for (stride, term_words), index in self._indexes.items():
            terms = index.look_up(_ngram_hashes(words, term_words))
            positions = np.flatnonzero(terms >= 0)
            text_starts = bounds[word_to_text[positions]]
            ends = bounds[word_to_text[positions] + 1]
            # Each term falls in up to two passages, identified by start offset. No passage starts in a text's last
            # stride unless that is also its first.
            starts = positions - (positions - text_starts) % stride - [[0], [stride]]
            is_valid = (starts == text_starts) | (starts > text_starts) & (
                starts + stride < ends
            )
            passage_terms = ragged.distinct((starts << 32 | terms[positions])[is_valid])
            retrieved = index.retrieve(
                passage_terms >> 32, passage_terms & 0xFFFFFFFF, THRESHOLD
            )
            for starts, entries, scores in ragged.coalesce_batches(
                retrieved, len(words)
            ):
                ends = np.minimum(starts + 2 * stride, bounds[word_to_text[starts] + 1])
                yield np.column_stack([starts, ends]), self._item_of[
                    entries
                ], scores / self._own_scores[entries]


def _index_shards(items: DataFrame, rules: LeakRules) -> Iterator[pa.Table]:
    indexed = store(index_items(items, rules))
    n_shards = math.ceil((indexed.agg(F.sum("n_words")).first()[0] or 0) / SHARD_WORDS)
    for shard_id in range(n_shards):
        if rows := indexed.where(pmod("item", lit(n_shards)) == shard_id).toArrow():
            yield rows.sort_by([("item_id", "ascending"), ("item", "ascending")])


def _hash_words(texts: TextBatch) -> tuple[np.ndarray, np.ndarray]:
    lowercased = texts.lower()
    terms = lowercased.terms()
    return lowercased.hashes(terms).view(np.int64), terms.bounds


def _word_hash_lists(texts: TextBatch) -> pa.ListArray:
    return to_list_array(*_hash_words(texts))


def _ngram_hashes(words: np.ndarray, size: int) -> np.ndarray:
    return ragged.ngram_hashes(words.view(np.uint64), size).view(np.int64)


def _term_lists(words_col: str, term_words: str) -> Column:
    def hash_terms(fields: pa.Array, sizes: pa.Array) -> pa.Array:
        terms = [
            _ngram_hashes(field.values.to_numpy(), size)
            for field, size in zip(fields, sizes.to_pylist())
        ]
        return pa.array(terms, pa.list_(pa.int64()))

    return arrow_udf(hash_terms, "array<long>")(words_col, term_words)


def _flatten_lists(listed: pa.ListArray) -> tuple[np.ndarray, np.ndarray]:
    return listed.flatten().to_numpy(), ragged.lengths_to_bounds(
        listed.value_lengths().to_numpy()
    )
