"""Schema definitions for hospital source tables and partner-provided tables."""

from collections.abc import Iterable

from pyspark.sql.types import (
    DataType,
    DoubleType,
    IntegerType,
    LongType,
    StringType,
    StructField,
    StructType,
    TimestampNTZType,
)

from wardrisk.studies.definition import ATTRIBUTES, ID_COLUMNS, Study
from wardrisk.studies.pancreatitis import LABEL, STUDY

BIGINT = LongType()
INT = IntegerType()
DOUBLE = DoubleType()
TEXT = StringType()
TIME = TimestampNTZType()


def _schema(**types: DataType) -> StructType:
    return StructType(
        [StructField(name, data_type) for name, data_type in types.items()]
    )


def feature_schema(study: Study) -> StructType:
    """Build the schema of a study's feature table."""
    int_cols = [
        "admission_age",
        study.outcome.label,
        *(condition.name for condition in study.comorbidities),
    ]
    types = (
        dict.fromkeys(ID_COLUMNS, BIGINT)
        | dict.fromkeys(ATTRIBUTES, TEXT)
        | dict.fromkeys(int_cols, INT)
    )
    return _schema(**{name: types.get(name, DOUBLE) for name in study.table_columns})


def case_schema(columns: Iterable[str]) -> StructType:
    """Build the schema of model-ready cases. The feature columns depend on which ones preprocessing retained."""
    base_types = dict.fromkeys(ID_COLUMNS, BIGINT) | {LABEL: INT}
    return _schema(
        **base_types, **{name: DOUBLE for name in columns if name not in base_types}
    )


HOSPITAL_SCHEMAS = {
    "patients": _schema(
        subject_id=BIGINT, gender=TEXT, anchor_age=INT, anchor_year=INT
    ),
    "admissions": _schema(
        hadm_id=BIGINT,
        subject_id=BIGINT,
        admittime=TIME,
        dischtime=TIME,
        race=TEXT,
        insurance=TEXT,
        admission_type=TEXT,
    ),
    "icustays": _schema(
        stay_id=BIGINT, subject_id=BIGINT, hadm_id=BIGINT, intime=TIME, outtime=TIME
    ),
    "diagnoses_icd": _schema(
        subject_id=BIGINT, hadm_id=BIGINT, seq_num=INT, icd_code=TEXT, icd_version=INT
    ),
    "labevents": _schema(
        labevent_id=BIGINT,
        subject_id=BIGINT,
        itemid=INT,
        charttime=TIME,
        storetime=TIME,
        valuenum=DOUBLE,
        comments=TEXT,
    ),
    "chartevents": _schema(
        stay_id=BIGINT, itemid=INT, charttime=TIME, storetime=TIME, valuenum=DOUBLE
    ),
    "outputevents": _schema(
        stay_id=BIGINT, itemid=INT, charttime=TIME, storetime=TIME, value=DOUBLE
    ),
}

FEATURE_SCHEMA = feature_schema(STUDY)

PARTNER_SCHEMAS = {
    "feature_extract": FEATURE_SCHEMA,
    "extract_lines": _schema(
        line_id=BIGINT, file_name=TEXT, received_at=TIME, line=TEXT
    ),
    "risk_scores": _schema(
        model=TEXT,
        stay_id=BIGINT,
        label=INT,
        probability=DOUBLE,
        prediction=INT,
        margin=DOUBLE,
        scored_at=TIME,
    ),
}

SCHEMAS = HOSPITAL_SCHEMAS | PARTNER_SCHEMAS
CASE_TABLES = ("model_cases", "holdout_cases")
