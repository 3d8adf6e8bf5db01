"""Cox proportional-hazards model with Breslow's method for ties, fitted by Newton's method.

The risk set at a given time contains the patients whose own time is no earlier, so risk-set sums are cumulative sums
in descending time order. Patients are range-partitioned and sorted once. For each event time, a marker row with the
event count follows that time's patients, so a heavily tied time can span any number of partitions without causing skew.

Each step takes two passes. The first computes per-partition totals, and the second offsets each partition by the total
of the preceding partitions.
"""

from collections.abc import Callable, Iterator, Sequence
from dataclasses import dataclass
from functools import partial
from itertools import groupby
from math import ceil

import numpy as np
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import DataFrame
from pyspark.sql.functions import col, desc, expr, lit, spark_partition_id

from wardrisk.functions.arrays import feature_array, to_matrix
from wardrisk.models.numerics import newton_minimize
from wardrisk.preprocessing.scaling import feature_moments
from wardrisk.workspace import checkpoint, release, ship_package

# Partitions are read in batches, so they can exceed RANGE_ROWS once MAX_RANGES is hit. Each returns a few small matrices.
RANGE_ROWS = 500_000
MAX_RANGES = 4_096

# Per batch: hazard-weighted rows, unweighted rows and event counts. Each row is a 1 followed by the covariates.
type Batches = Iterator[tuple[np.ndarray, np.ndarray, np.ndarray]]


@dataclass(frozen=True)
class HazardModel:
    """Each covariate's log hazard ratio, with its standard error from the inverse Hessian of the objective."""

    covariates: Sequence[str]
    weights: np.ndarray
    std_errors: np.ndarray
    n_patients: int
    n_events: int


def fit_hazards(
    patients: DataFrame, key: str, covariates: Sequence[str], l2: float = 1.0
) -> HazardModel:
    """Minimise the negative log partial likelihood plus ``l2`` times half the squared weights.

    ``patients`` is a materialized table with a unique ``key``, a ``time``, an ``event`` flag (false if censored), and
    covariates with no missing values. A patient is at risk up to and including their time. If there are no events,
    all weights are 0.
    """
    if l2 <= 0:
        raise ValueError("l2 must be positive, or the optimum may not exist")
    width = len(covariates)
    moments_by_event = feature_moments(patients, covariates, col("event"))
    n_patients = sum(moments.count for moments in moments_by_event.values())
    if True not in moments_by_event:
        return HazardModel(
            covariates, np.zeros(width), np.full(width, l2**-0.5), n_patients, 0
        )

    # Centring on the event rows' mean makes their linear predictors sum to 0, leaving only the risk-set terms.
    ranges = _SortedRanges(
        patients, key, covariates, moments_by_event[True].mean, n_patients
    )

    def objective(trials: np.ndarray) -> list[np.ndarray]:
        (weights,) = trials
        loss, gradient, hessian = ranges.risk_set_terms(weights)
        penalised = (
            loss + l2 * weights @ weights / 2,
            gradient + l2 * weights,
            hessian + l2 * np.eye(width),
        )
        return [np.array([term]) for term in penalised]

    try:
        fitted = newton_minimize(
            objective, np.zeros((1, width)), tolerance=1e-12, max_passes=100
        )
        variances = np.diag(np.linalg.inv(objective(fitted)[2][0]))
    finally:
        release(ranges.rows.unpersist())
    return HazardModel(
        covariates,
        fitted[0],
        np.sqrt(variances),
        n_patients,
        moments_by_event[True].count,
    )


class _SortedRanges:
    def __init__(
        self,
        patients: DataFrame,
        key: str,
        covariates: Sequence[str],
        centre: np.ndarray,
        n_rows: int,
    ) -> None:
        ship_package(patients.sparkSession)
        self.centre = centre
        self.n_ranges = min(max(2, ceil(n_rows / RANGE_ROWS)), MAX_RANGES)
        patient_rows = patients.select(
            "time",
            lit(0).alias("events"),
            key,
            expr(feature_array(covariates)).alias("x"),
        )
        markers = (
            patients.where("event")
            .groupBy("time")
            .count()
            .select("*", lit(None), lit(centre.tolist()))
        )
        sort_cols = desc("time"), "events", key
        sorted_df = (
            patient_rows.union(markers)
            .repartitionByRange(self.n_ranges, *sort_cols)
            .sortWithinPartitions(*sort_cols)
        )
        self.rows = checkpoint(
            sorted_df.select(spark_partition_id().alias("range"), "events", "x")
        ).persist()

    def risk_set_terms(
        self, weights: np.ndarray
    ) -> tuple[float, np.ndarray, np.ndarray]:
        """Return the sum over events of the log of the risk set's total hazard, with its gradient and Hessian."""
        (totals,) = self._by_range(weights, _range_totals, 1)
        prefix_sums = np.concatenate(
            [np.zeros_like(totals[:1]), np.cumsum(totals[:-1], axis=0)]
        )
        prefix_sums_bc = self.rows.sparkSession.sparkContext.broadcast(prefix_sums)
        logs, means, squared_means = self._by_range(
            weights, partial(_event_terms, prefix_sums_bc), 3
        ).sum(axis=1)
        prefix_sums_bc.destroy()
        return logs[0, 0], means[0, 1:], (means - squared_means)[1:, 1:]

    def _by_range(
        self,
        weights: np.ndarray,
        summarize: Callable[[int, Batches], np.ndarray],
        n_matrices: int,
    ) -> np.ndarray:
        """Apply ``summarize`` to every range partition in one pass and collect the square matrices it returns."""
        centre, dim = self.centre, len(self.centre) + 1

        def summarize_partition(
            batches: Iterator[pa.RecordBatch],
        ) -> Iterator[pa.RecordBatch]:
            for range_id, range_batches in groupby(
                batches, lambda batch: batch["range"][0].as_py()
            ):
                sums = summarize(
                    range_id,
                    (
                        _weight_by_hazard(batch, centre, weights)
                        for batch in range_batches
                    ),
                )
                yield pa.record_batch({"range": [range_id], "sums": [sums.tobytes()]})

        matrices = np.zeros((n_matrices, self.n_ranges, dim, dim))
        for range_id, sums in self.rows.mapInArrow(
            summarize_partition, "range bigint, sums binary"
        ).collect():
            matrices[:, range_id] = np.frombuffer(sums).reshape(n_matrices, dim, dim)
        return matrices


def _weight_by_hazard(
    batch: pa.RecordBatch, centre: np.ndarray, weights: np.ndarray
) -> tuple[np.ndarray, ...]:
    x = to_matrix(batch["x"], len(centre)) - centre
    events = batch["events"].to_numpy()
    rows = np.column_stack([np.ones(len(x)), x])
    return rows * (np.exp(x @ weights) * (events == 0))[:, None], rows, events


def _range_totals(number: int, batches: Batches) -> np.ndarray:
    """Return the total hazard and the hazard-weighted first and second moments as one matrix."""
    return sum(weighted.T @ rows for weighted, rows, _ in batches)


def _event_terms(carried: Broadcast, number: int, batches: Batches) -> np.ndarray:
    """Sum the risk sets' log total hazard, mean moments and outer product of means over one partition's events."""
    running_totals = carried.value[number]
    terms = logs, means, squared_means = np.zeros((3, *running_totals.shape))
    for weighted, rows, events in batches:
        markers = np.flatnonzero(events)
        hazard_increments = np.zeros(len(events))
        at_risk = running_totals[0] + np.cumsum(weighted, axis=0)[markers]
        hazard_increments[markers] = events[markers] / at_risk[:, 0]
        # A patient is in the risk set of every subsequent marker row, so the moments are summed per patient.
        cumulative_hazard = np.cumsum(hazard_increments[::-1])[::-1]
        logs[0, 0] += events[markers] @ np.log(at_risk[:, 0])
        means += (
            hazard_increments.sum() * running_totals
            + (weighted.T * cumulative_hazard) @ rows
        )
        squared_means += (
            at_risk.T * (hazard_increments[markers] / at_risk[:, 0])
        ) @ at_risk
        running_totals = running_totals + weighted.T @ rows
    return terms
