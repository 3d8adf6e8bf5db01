"""Line deduplication: remove exact and near duplicates of earlier lines.

Near duplicates are found by joining on deletion neighbourhoods (Bocek et al., 2007). Each variant of a line has one gap
marker per allowed edit, replacing zero or one characters. Two lines share a variant if and only if they are within the
maximum edit distance. Each line therefore only needs to be compared with the earliest line for each of its variants,
which avoids generating all pairs within a group of similar lines.

A line has twice as many variants as characters. For a single edit, variants that cannot match another line are pruned
first by running the same join with half of the line deleted, then with progressively smaller blocks. This leaves a
short window in which a line may differ from others.
"""

from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_distinct,
    array_except,
    coalesce,
    col,
    collect_set,
    concat_ws,
    explode,
    flatten,
    get,
    greatest,
    levenshtein,
    lit,
    ltrim,
    octet_length,
    overlay,
    posexplode_outer,
    replace,
    sequence,
    shiftright,
    size,
    sort_array,
    split,
    struct,
    substring,
    transform,
    when,
    xxhash64,
)

from wardrisk.llm.frames import (
    join_lookup,
    without_broadcast,
    document_key,
    find_duplicate_occurrences,
    store,
)
from wardrisk.workspace import ScratchScope

# Lines never contain a newline, so it is a safe sentinel for the gaps in a variant.
GAP_MARKER = "\n"
WHITESPACE_CHARS = " \t\v\f\r"

# Maximum number of bytes affected by one edit, and the bucket size for byte lengths in the prefilter.
MAX_BYTES_PER_CHAR = 4
PREFILTER_STEP = 32

WINDOW_CHARS = 16
NUM_BLOCKS = 16
# Lengths are rounded down to a multiple of this so that lines of similar length get the same block boundaries.
LENGTH_STEP = 8


def dedup_lines(docs: DataFrame, max_edits: int = 1) -> DataFrame:
    """Remove each line within Levenshtein distance ``max_edits`` of an earlier line.

    Lines are split on ``\\n`` and ordered by document, then line number. The earlier line may be in the same document,
    and counts even if it is itself removed. Blank lines are always kept. Replaces ``text`` with the remaining lines,
    and adds ``n_lines`` (the original line count) and ``removed_lines`` (0-based line numbers). A null text stays null
    and has zero lines; a document with every line removed gets an empty text. An empty input returns an empty DataFrame.

    For ``max_edits <= 1`` the cost is linear in the text size, regardless of line length. For larger values a line has
    about ``(2 * length) ** max_edits`` variants, which is only practical for short lines such as titles.
    """
    if max_edits < 0:
        raise ValueError("max_edits cannot be negative")
    with ScratchScope() as scratch:
        lines_df = _explode_lines(docs)
        line = col("line")
        digest = struct(xxhash64(line), xxhash64(lit(1), line)).alias("digest")
        hashed_df = store(
            lines_df.select(
                "place", digest, _half_hashes(line.cast("binary")).alias("halves")
            )
        )
        exact_duplicates_df = store(
            find_duplicate_occurrences(
                hashed_df.select("place", "digest"), "digest"
            ).select("place")
        )
        duplicates_df = exact_duplicates_df
        if max_edits:
            unique_df = hashed_df.join(exact_duplicates_df, "place", "left_anti")
            duplicates_df = exact_duplicates_df.union(
                _find_near_duplicate_lines(lines_df, unique_df, max_edits)
            )
        line_numbers = sort_array(collect_set("place.number")).alias("numbers")
        removals_df = scratch.keep(
            store(
                duplicates_df.groupBy(col("place.document").alias("document")).agg(
                    line_numbers
                )
            )
        )
    return join_lookup(
        docs, document_key(), without_broadcast(removals_df), _columns_after_removal
    )


def _explode_lines(docs: DataFrame) -> DataFrame:
    split_df = docs.select(
        document_key().alias("document"), split("text", "\n").alias("lines")
    )
    exploded_df = split_df.select(
        "document", posexplode_outer("lines").alias("number", "line")
    )
    non_blank_df = exploded_df.where(ltrim("line", lit(WHITESPACE_CHARS)) != "")
    return non_blank_df.select(struct("document", "number").alias("place"), "line")


def _half_hashes(line_bytes: Column) -> Column:
    """Return a null-padded array of hashes of a line's two halves. A single edit leaves at least one half unchanged.

    This prefilter runs on every line, so it works on bytes to avoid counting characters. A line just above a length
    bucket boundary is also hashed for the bucket below, where a near duplicate may fall.
    """
    lengths = (
        F.length(line_bytes),
        greatest(F.length(line_bytes) - MAX_BYTES_PER_CHAR, lit(0)),
    )
    own_bucket, lower_bucket = (length - length % PREFILTER_STEP for length in lengths)

    def hash_halves(bucket: Column) -> list[Column]:
        half_length = greatest(shiftright(bucket - MAX_BYTES_PER_CHAR, 1), lit(0))
        return [
            xxhash64(bucket, start, substring(line_bytes, start, half_length))
            for start in (lit(1), -half_length)
        ]

    return array(
        *hash_halves(own_bucket),
        *(when(lower_bucket < own_bucket, h) for h in hash_halves(lower_bucket)),
    )


def _find_near_duplicate_lines(
    lines_df: DataFrame, unique_df: DataFrame, max_edits: int
) -> DataFrame:
    """Return the ``place`` of each line within ``max_edits`` of an earlier one. Lines in ``unique_df`` must be distinct."""
    if max_edits == 1:
        halves_df = store(
            unique_df.select("place", explode("halves").alias("context")).dropna()
        )
        unique_df = _filter_shared_contexts(halves_df)
    line_keys_df = without_broadcast(store(unique_df.select("place")))
    candidate_lines_df = store(
        lines_df.join(line_keys_df, "place", "left_semi").distinct()
    )
    full_windows_df = candidate_lines_df.selectExpr(
        "place", "0L AS context", "0 AS head", "0 AS tail", "line AS window"
    )

    variants_df = (
        _shrink_windows(full_windows_df) if max_edits == 1 else full_windows_df
    )
    for _ in range(max_edits):
        variants_df = variants_df.withColumn(
            "window", explode(_expand_gap_variants(col("window")))
        )
    keyed_df = variants_df.select(
        xxhash64("context", "window").alias("variant"), "place", "head", "tail"
    )
    candidate_pairs_df = store(
        find_duplicate_occurrences(keyed_df, "variant").drop("variant").distinct()
    )
    pairs_df = candidate_pairs_df.join(candidate_lines_df, "place").join(
        candidate_lines_df.toDF("earliest", "other"), "earliest"
    )
    return pairs_df.where(
        _within_edit_distance(col("line"), col("other"), max_edits)
    ).select("place")


def _shrink_windows(windows_df: DataFrame) -> DataFrame:
    """Iteratively shrink windows to at most ``WINDOW_CHARS``, keeping those that share a context with another line.

    A window is a line minus its first ``head`` and last ``tail`` characters; ``context`` is the hash of those parts.
    A window of exactly ``WINDOW_CHARS`` is also split further, because its near duplicate may be one character longer.
    """
    levels = [windows_df]
    while not (
        long_windows_df := levels[-1].where(F.length("window") >= WINDOW_CHARS)
    ).isEmpty():
        deletions = explode(_block_deletions(col("window"), col("context")))
        subwindows_df = long_windows_df.withColumn("block", deletions).selectExpr(
            "place",
            "block.context",
            "head + block.head AS head",
            "tail + block.tail AS tail",
            "block.window",
        )
        levels.append(store(_filter_shared_contexts(subwindows_df)))
    return reduce(DataFrame.unionByName, levels).where(
        F.length("window") <= WINDOW_CHARS
    )


def _filter_shared_contexts(df: DataFrame) -> DataFrame:
    shared_contexts_df = store(
        df.groupBy("context").count().where("count > 1").select("context")
    )
    return df.join(shared_contexts_df, "context", "left_semi")


def _block_deletions(window: Column, context: Column) -> Column:
    """Split ``window`` into blocks and return each with the hash and lengths of its surrounding prefix and suffix.

    The prefix is measured from the start and the suffix from the end. Windows that are one edit apart therefore get
    the same context hash when the block containing the edit is deleted.
    """

    def build_all_deletions(length: Column) -> Column:
        buckets = array(*(n - n % LENGTH_STEP for n in (length, length - 1)))
        valid_buckets = F.filter(
            array_distinct(buckets), lambda bucket: bucket >= WINDOW_CHARS
        )
        return flatten(
            transform(
                valid_buckets, lambda bucket: build_bucket_deletions(length, bucket)
            )
        )

    def build_bucket_deletions(length: Column, bucket: Column) -> Column:
        def delete_block(block_idx: Column) -> Column:
            head = (bucket / NUM_BLOCKS * block_idx).cast("int")
            tail = bucket - (bucket / NUM_BLOCKS * (block_idx + 1)).cast("int")
            context_hash = xxhash64(
                context, bucket, block_idx, F.left(window, head), F.right(window, tail)
            )
            subwindow = substring(window, head + 1, length - head - tail)
            return struct(
                context_hash.alias("context"),
                head.alias("head"),
                tail.alias("tail"),
                subwindow.alias("window"),
            )

        return transform(sequence(lit(0), lit(NUM_BLOCKS - 1)), delete_block)

    return transform(array(F.length(window)), build_all_deletions)[0]


def _expand_gap_variants(variant: Column) -> Column:
    def insert_gap(position: Column) -> Column:
        return array(
            *(
                overlay(variant, lit(GAP_MARKER), position, n_deleted)
                for n_deleted in (0, 1)
            )
        )

    return array_distinct(
        flatten(transform(sequence(lit(1), F.length(variant) + 1), insert_gap))
    )


def _within_edit_distance(left: Column, right: Column, max_edits: int) -> Column:
    """Verify a candidate pair on the actual lines. Strip the common prefix and suffix, as Levenshtein is quadratic."""
    head, tail = col("head"), col("tail")
    windows = (
        substring(line, head + 1, F.length(line) - head - tail)
        for line in (left, right)
    )
    affixes_match = left.startswith(F.left(right, head)) & left.endswith(
        F.right(right, tail)
    )
    return affixes_match & (levenshtein(*windows) <= max_edits)


def _columns_after_removal(removal: Column) -> dict[str, Column]:
    text = col("text")
    removed_indices = removal["numbers"]

    def join_remaining_lines(lines: Column) -> Column:
        keep_indices = array_except(sequence(lit(0), size(lines) - 1), removed_indices)
        return concat_ws("\n", transform(keep_indices, lambda idx: get(lines, idx)))

    n_newlines = octet_length(text) - octet_length(replace(text, lit("\n")))
    deduped_text = transform(array(split(text, "\n")), join_remaining_lines)[0]
    return {
        "text": when(removed_indices.isNull(), text).otherwise(deduped_text),
        "n_lines": coalesce(n_newlines + 1, lit(0)),
        "removed_lines": coalesce(removed_indices, array().cast("array<int>")),
    }
