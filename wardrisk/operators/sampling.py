"""Stratified train/test splits and cross-validation folds with exact class counts.

Both rank a narrow projection to find the few boundary rows within each class. The assignment is then a plain column
expression, so the wide table is never shuffled and the result does not depend on its order or partitioning.
"""

from collections.abc import Mapping, Sequence
from fractions import Fraction
from itertools import accumulate
from math import ceil

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count_if, lit, when, xxhash64

from wardrisk.operators.ordered import add_row_number

CLASSES = (0, 1)


def class_counts(df: DataFrame, label_col: str) -> dict[int, int]:
    """Count the rows per class. Raises ``ValueError`` if any label is not 0 or 1."""
    total, *counts = df.agg(
        F.count("*"), *(count_if(col(label_col) == label) for label in CLASSES)
    ).first()
    if sum(counts) != total:
        raise ValueError(f"{label_col} must be 0 or 1 in every row")
    return dict(zip(CLASSES, counts))


def stratified_train_sizes(
    counts: Mapping[int, int], test_share: float
) -> dict[int, int]:
    """Allocate training rows to classes by the largest remainder method. The total test size is rounded up."""
    total = sum(counts.values())
    n_train = total - ceil(Fraction(str(test_share)) * total)
    quotas = {
        label: divmod(n_train * count, max(total, 1)) for label, count in counts.items()
    }
    n_unallocated = n_train - sum(quotient for quotient, _ in quotas.values())
    rounded_up = sorted(quotas, key=lambda label: (-quotas[label][1], label))[
        :n_unallocated
    ]
    return {
        label: quotient + (label in rounded_up)
        for label, (quotient, _) in quotas.items()
    }


def fold_sizes(counts: Mapping[int, int], n_folds: int) -> dict[int, list[int]]:
    """Return the row count per class and fold, using a round-robin allocation that continues across classes."""
    sizes, offset = {}, 0
    for label in sorted(counts):
        sizes[label] = [
            len(range((fold - offset) % n_folds, counts[label], n_folds))
            for fold in range(n_folds)
        ]
        offset += counts[label]
    return sizes


def assign_split(
    df: DataFrame, label_col: str, key_col: str, test_share: float = 0.3, seed: int = 42
) -> DataFrame:
    """Add ``split`` ('train' or 'test') and ``class_test_rows``, the number of test rows in the row's class.

    Rows are ordered by a seeded hash of ``key_col``, which must hold unique integers. The hash is collision-free on
    64-bit integers, so there are no ties.
    """
    if not 0 < test_share < 1:
        raise ValueError("test_share must lie between 0 and 1")
    counts = class_counts(df, label_col)
    train_sizes = stratified_train_sizes(counts, test_share)
    key_hash = xxhash64(lit(seed), col(key_col).cast("bigint"))
    bucket = _bucket_within_class(
        df, label_col, key_hash, {label: [size] for label, size in train_sizes.items()}
    )
    n_test_rows = lit([counts[label] - train_sizes[label] for label in CLASSES])[
        col(label_col).cast("int")
    ]
    return df.withColumns(
        {
            "split": when(bucket == 0, "train").otherwise("test"),
            "class_test_rows": n_test_rows.cast("bigint"),
        }
    )


def assign_folds(
    df: DataFrame, label_col: str, key_col: str, n_folds: int = 5
) -> DataFrame:
    """Add ``fold`` by splitting each class into contiguous ascending ranges of ``key_col``, which must be unique."""
    if n_folds < 2:
        raise ValueError("cross-validation needs at least two folds")
    sizes = fold_sizes(class_counts(df, label_col), n_folds)
    boundaries = {
        label: list(accumulate(class_sizes[:-1]))
        for label, class_sizes in sizes.items()
    }
    return df.withColumn(
        "fold", _bucket_within_class(df, label_col, col(key_col), boundaries)
    )


def _bucket_within_class(
    df: DataFrame,
    label_col: str,
    sort_key: Column,
    boundaries: Mapping[int, Sequence[int]],
) -> Column:
    """Return each row's bucket index, given the 0-based start rank per class of every bucket after the first."""
    ranked = add_row_number(
        df.select(col(label_col).alias("class"), sort_key.alias("order")),
        ["class"],
        ["order"],
        "place",
    )
    boundary_ranks = sorted({rank for ranks in boundaries.values() for rank in ranks})
    boundary_rows = ranked.where(col("place").isin(boundary_ranks)).collect()
    lower_bounds = {(row["class"], row["place"]): row["order"] for row in boundary_rows}
    bucket = lit(0)
    for label, ranks in boundaries.items():
        for rank in ranks:
            if (label, rank) in lower_bounds:
                bucket += (
                    (col(label_col) == label) & (sort_key >= lower_bounds[label, rank])
                ).cast("int")
    return bucket
