"""Quality filters that reject short or repetitive documents."""

from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import col

from wardrisk.llm import ragged
from wardrisk.llm.frames import expand_struct
from wardrisk.llm.suffix_arrays import find_maximal_repeats
from wardrisk.llm.texts import Spans, TextBatch, apply_text_udf, to_struct_array

SYMBOLS = b"#*$%&|<>"

METRICS_SCHEMA = (
    "n_words long, word_chars long, n_symbols long, n_dup_lines long, n_repeat_words long, "
    "n_covered_words long, longest_repeat long"
)

WINDOW_WORDS = 3


@dataclass(frozen=True)
class QualityRules:
    """Length and repetition thresholds. A repeat is a word sequence that occurs at least twice in a document."""

    min_words: int = 50
    # Maximum percentage of words covered by repeats of three or more words.
    max_repeat_percent: int = 50
    # Repeats this long rarely occur by chance, and may cover at most ``max_covered_fraction`` of a document.
    long_repeat_words: int = 8
    max_covered_fraction: float = 0.4
    max_longest_repeat: int = 400


def judge_quality(docs: DataFrame, rules: QualityRules = QualityRules()) -> DataFrame:
    """Compute repetition metrics with a word-level suffix array and apply the quality rules, without a shuffle.

    Adds these columns:

    * ``n_words``, ``word_chars`` (code points in words) and ``n_symbols`` (characters among ``#*$%&|<>``);
    * ``n_dup_lines``: non-blank lines that duplicate an earlier line;
    * ``n_repeat_words`` and ``n_covered_words``: words covered by any occurrence of a repeat of at least three words
      and at least ``long_repeat_words`` words, respectively; ``longest_repeat``, in words;
    * ``base_failed``: the document has too few words, or ``n_repeat_words`` is too high;
    * ``kept``: not ``base_failed``, and the covered fraction and longest repeat are within their limits (inclusive).

    Null or empty text gets zero for all metrics and fails as too short. Words and lines are compared by 64-bit
    hashes. Worst-case time and memory are O(n log n) for a text of n words. Duplicate rows get the same result, and
    empty input yields empty output.
    """
    compute_metrics = partial(
        _compute_quality_metrics, long_repeat_words=rules.long_repeat_words
    )
    with_metrics = expand_struct(
        docs,
        apply_text_udf(docs.sparkSession, compute_metrics, col("text"), METRICS_SCHEMA),
    )
    n_words = col("n_words")
    base_failed = (n_words < rules.min_words) | (
        100 * col("n_repeat_words") > rules.max_repeat_percent * n_words
    )
    coverage_ok = col("n_covered_words") <= rules.max_covered_fraction * n_words
    repeat_length_ok = col("longest_repeat") <= rules.max_longest_repeat
    return with_metrics.withColumns(
        {
            "base_failed": base_failed,
            "kept": ~base_failed & coverage_ok & repeat_length_ok,
        }
    )


def _compute_quality_metrics(
    texts: TextBatch, long_repeat_words: int
) -> pa.StructArray:
    words = texts.words()
    starts, lengths = find_maximal_repeats(texts.hashes(words), words.bounds)
    longest_repeat = np.zeros(len(texts), np.int64)
    np.maximum.at(
        longest_repeat, ragged.owners(np.searchsorted(starts, words.bounds)), lengths
    )

    def count_covered_words(min_length: int) -> np.ndarray:
        repeat_starts = starts[lengths >= min_length]
        repeat_ends = (starts + lengths)[lengths >= min_length]
        newly_covered = np.minimum(
            repeat_ends - repeat_starts, np.diff(repeat_ends, prepend=0)
        )
        return ragged.sums(newly_covered, np.searchsorted(repeat_starts, words.bounds))

    return to_struct_array(
        n_words=np.diff(words.bounds),
        word_chars=ragged.sums(
            texts.starts_character() & ~texts.is_space(), texts.bounds
        ),
        n_symbols=ragged.sums(
            np.any([texts.data == symbol for symbol in SYMBOLS], axis=0), texts.bounds
        ),
        n_dup_lines=_count_duplicate_lines(texts, words),
        n_repeat_words=count_covered_words(WINDOW_WORDS),
        n_covered_words=count_covered_words(long_repeat_words),
        longest_repeat=longest_repeat,
    )


def _count_duplicate_lines(texts: TextBatch, words: Spans) -> np.ndarray:
    lines = texts.runs(texts.data != ord("\n"))
    has_words = np.searchsorted(words.starts, lines.starts) < np.searchsorted(
        words.starts, lines.ends
    )
    text_indices = ragged.owners(lines.bounds)[has_words]
    keys = texts.hashes(lines)[has_words] + ragged.mix64(text_indices)
    sort_order = np.argsort(keys)
    return np.bincount(
        text_indices[sort_order][~ragged.run_start_mask(keys[sort_order])],
        minlength=len(texts),
    )
