"""Dataclasses for defining a study in Python or JSON."""

from __future__ import annotations

import hashlib
import json
from collections import Counter
from dataclasses import asdict, dataclass
from typing import Any

from wardrisk.sources.events import EVENT_TABLES

STATISTICS = ("mean", "min", "max", "sum")
ID_COLUMNS = ("subject_id", "hadm_id", "stay_id")
PATIENT_ATTRIBUTES = ("gender",)
ADMISSION_ATTRIBUTES = ("race", "insurance", "admission_type")
ATTRIBUTES = PATIENT_ATTRIBUTES + ADMISSION_ATTRIBUTES

# Matching enumerates every upper/lower case variant of a code, so the number of letters is capped.
MAX_CODE_LENGTH = 6


@dataclass(frozen=True)
class CodeRule:
    """Matches diagnosis codes by prefix (or in full if ``exact``), optionally restricted to one ICD version."""

    code: str
    version: int | None = None
    exact: bool = False

    def __post_init__(self) -> None:
        if not isinstance(self.code, str) or not self.code:
            raise ValueError(
                f"a diagnosis code must be non-empty text, not {self.code!r}"
            )
        if sum(char.isalpha() for char in self.code) > MAX_CODE_LENGTH:
            raise ValueError(
                f"diagnosis code {self.code!r} has more than {MAX_CODE_LENGTH} letters"
            )


@dataclass(frozen=True)
class CodeSet:
    """A medical condition, defined by the diagnoses that match any of ``rules`` and none of ``unless``."""

    name: str
    rules: tuple[CodeRule, ...]
    unless: tuple[CodeRule, ...] = ()

    @classmethod
    def of_prefixes(cls, name: str, *prefixes: str) -> CodeSet:
        return cls(name, tuple(CodeRule(prefix) for prefix in prefixes))


@dataclass(frozen=True)
class TimeWindow:
    """A time range in hours relative to the start of a stay. Both bounds are inclusive."""

    start_hours: float
    end_hours: float

    def __post_init__(self) -> None:
        if self.end_hours < self.start_hours:
            raise ValueError(
                f"a window cannot end ({self.end_hours} h) before it starts ({self.start_hours} h)"
            )

    @property
    def hours(self) -> float:
        return self.end_hours - self.start_hours

    def spanning(self, other: TimeWindow) -> TimeWindow:
        """Return the smallest window that covers both this window and ``other``."""
        return TimeWindow(
            min(self.start_hours, other.start_hours),
            max(self.end_hours, other.end_hours),
        )


@dataclass(frozen=True)
class OutcomeRule:
    """An outcome derived from a single lab marker.

    A follow-up reading triggers the rule if it is at least ``min_rise`` above the lowest follow-up reading in the
    preceding ``lookback_hours``, or at least ``min_ratio`` times the baseline (the minimum in the baseline window).
    """

    label: str
    baseline: str
    items: tuple[int, ...]
    baseline_window: TimeWindow
    followup_window: TimeWindow
    min_rise: float
    lookback_hours: float
    min_ratio: float

    def __post_init__(self) -> None:
        if not self.items:
            raise ValueError("an outcome needs at least one laboratory item")
        if self.lookback_hours <= 0:
            raise ValueError("lookback_hours must be positive")

    @property
    def whole_window(self) -> TimeWindow:
        """The window covering both the baseline and follow-up windows."""
        return self.baseline_window.spanning(self.followup_window)


@dataclass(frozen=True)
class Measurement:
    """A feature computed by aggregating an event table's values. If ``items`` is empty, all events are included."""

    name: str
    source: str
    statistic: str
    items: tuple[int, ...] = ()

    def __post_init__(self) -> None:
        if self.source not in EVENT_TABLES:
            raise ValueError(
                f"{self.name}: source {self.source!r} is not one of {', '.join(EVENT_TABLES)}"
            )
        if self.statistic not in STATISTICS:
            raise ValueError(
                f"{self.name}: statistic {self.statistic!r} is not one of {', '.join(STATISTICS)}"
            )


@dataclass(frozen=True)
class Study:
    """Configuration for a study's cohort, labels and feature table.

    ``inclusion`` is matched against the stay's own admission, ``exclusion`` against all of the patient's admissions.
    """

    name: str
    inclusion: CodeSet
    exclusion: CodeSet
    min_age: int
    min_stay_hours: float
    outcome: OutcomeRule
    feature_window: TimeWindow
    measurements: tuple[Measurement, ...]
    comorbidities: tuple[CodeSet, ...]

    def __post_init__(self) -> None:
        name_counts = Counter(
            name.lower() for name in [*self.table_columns, "intime", "outtime"]
        )
        duplicates = sorted(name for name, count in name_counts.items() if count > 1)
        if duplicates:
            raise ValueError(
                f"study {self.name!r} uses a column name twice: {', '.join(duplicates)}"
            )

    @property
    def table_columns(self) -> list[str]:
        """The feature table's columns, in order."""
        return [
            *ID_COLUMNS,
            "admission_age",
            *ATTRIBUTES,
            self.outcome.label,
            self.outcome.baseline,
            *(measurement.name for measurement in self.measurements),
            *(condition.name for condition in self.comorbidities),
        ]

    @property
    def fingerprint(self) -> str:
        """A SHA-256 hash of the study definition, for detecting changes."""
        return hashlib.sha256(
            json.dumps(asdict(self), sort_keys=True).encode()
        ).hexdigest()

    def to_json(self) -> str:
        return json.dumps(asdict(self), indent=2)

    @classmethod
    def from_json(cls, text: str) -> Study:
        """Parse a study from JSON. Unknown or missing required keys raise an error, so typos do not go unnoticed."""
        try:
            settings = json.loads(text)
            parsed_fields = {
                "inclusion": _parse_code_set(settings["inclusion"]),
                "exclusion": _parse_code_set(settings["exclusion"]),
                "outcome": _parse_outcome_rule(settings["outcome"]),
                "feature_window": TimeWindow(**settings["feature_window"]),
                "measurements": tuple(
                    map(_parse_measurement, settings["measurements"])
                ),
                "comorbidities": tuple(map(_parse_code_set, settings["comorbidities"])),
            }
            return cls(**(settings | parsed_fields))
        except KeyError as error:
            raise ValueError(
                f"the study definition lacks the setting {error}"
            ) from error
        except TypeError as error:
            raise ValueError(f"the study definition is malformed: {error}") from error


def _parse_code_set(settings: dict[str, Any]) -> CodeSet:
    def parse_rules(entries: list[str | dict[str, Any]]) -> tuple[CodeRule, ...]:
        return tuple(
            CodeRule(**entry) if isinstance(entry, dict) else CodeRule(entry)
            for entry in entries
        )

    parsed_fields = {
        "rules": parse_rules(settings["rules"]),
        "unless": parse_rules(settings.get("unless", [])),
    }
    return CodeSet(**(settings | parsed_fields))


def _parse_outcome_rule(settings: dict[str, Any]) -> OutcomeRule:
    windows = {
        name: TimeWindow(**settings[name])
        for name in ("baseline_window", "followup_window")
    }
    return OutcomeRule(**(settings | windows | {"items": tuple(settings["items"])}))


def _parse_measurement(settings: dict[str, Any]) -> Measurement:
    return Measurement(**(settings | {"items": tuple(settings.get("items", []))}))
