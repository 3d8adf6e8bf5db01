"""Builder for small synthetic hospital datasets used in tests."""

from collections import defaultdict
from datetime import datetime, timedelta
from itertools import count
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql.pandas.types import to_arrow_schema

from wardrisk.sources.schemas import SCHEMAS

# The day before daylight saving time starts in the test session's time zone.
START = datetime(2150, 3, 7, 12)


def at(hours: float | None) -> datetime | None:
    return None if hours is None else START + timedelta(hours=hours)


class HospitalDataBuilder:
    """Accumulates synthetic rows for the source tables. Times are given in hours after ``START``."""

    def __init__(self) -> None:
        self.rows: dict[str, list[dict]] = defaultdict(list)
        self._ids = count(1)

    def add(self, table: str, **values) -> None:
        self.rows[table].append(values)

    def patient(self, age=50, anchor_year=2150, **stay_kwargs) -> int:
        """Add a patient with one admission and one ICU stay, and return the ID shared by all three."""
        subject_id = self.stay(None, **stay_kwargs)
        self.add(
            "patients",
            subject_id=subject_id,
            gender="F",
            anchor_age=age,
            anchor_year=anchor_year,
        )
        return subject_id

    def stay(
        self,
        subject_id,
        start=0,
        end=72,
        codes=((10, "K859"),),
        discharged=100,
        admission_known=True,
    ) -> int:
        """Add an admission with one ICU stay, and return the ID shared by both."""
        stay_id = next(self._ids)
        ids = {"subject_id": subject_id or stay_id, "hadm_id": stay_id}
        if admission_known:
            self.add(
                "admissions",
                **ids,
                dischtime=at(discharged),
                race="WHITE",
                admission_type="URGENT",
            )
        self.add("icustays", **ids, stay_id=stay_id, intime=at(start), outtime=at(end))
        for version, code in codes:
            self.add("diagnoses_icd", **ids, icd_code=code, icd_version=version)
        return stay_id

    def labs(self, subject_id: int, *readings: tuple, item=50912, delay=1) -> None:
        """Add a lab event for each (value, hour) reading."""
        for value, hour in readings:
            times = {
                "charttime": at(hour),
                "storetime": None if None in (hour, delay) else at(hour + delay),
            }
            self.add(
                "labevents",
                labevent_id=next(self._ids),
                subject_id=subject_id,
                itemid=item,
                valuenum=value,
                **times,
            )

    def chart(self, stay_id: int, item: int, *readings: tuple) -> None:
        for value, hour in readings:
            self.add(
                "chartevents",
                stay_id=stay_id,
                itemid=item,
                charttime=at(hour),
                valuenum=value,
            )

    def outputs(self, stay_id: int, *readings: tuple) -> None:
        for value, hour in readings:
            self.add("outputevents", stay_id=stay_id, charttime=at(hour), value=value)

    def write(self, output_dir: Path) -> str:
        """Write every table in ``SCHEMAS`` as Parquet, including empty ones, and return the directory path."""
        output_dir.mkdir(parents=True, exist_ok=True)
        for name, schema in SCHEMAS.items():
            pq.write_table(
                pa.Table.from_pylist(self.rows[name], to_arrow_schema(schema)),
                output_dir / f"{name}.parquet",
            )
        return str(output_dir)
